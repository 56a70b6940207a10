"""Mix sources to target weights along a low-discrepancy schedule.

Every source's documents form one shuffled stream of words, cut into blocks of equal length, which are
shorter in small sources. Slots of a van der Corput sequence are mapped to sources, to each as often
as its target has blocks; the r-th slot of a source takes its r-th block, starting over at the end
of the stream. At any point of the schedule the mix is therefore within a few blocks of its weights,
without any randomness, and no source is too small to get slots.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.llm.common import document_key, join_decisions, stored, words

# Masks of the bits that change places when the bits of a number are reversed: neighbours first, then pairs, and so on.
SWAPS = ((1, 0x5555555555555555), (2, 0x3333333333333333), (4, 0x0F0F0F0F0F0F0F0F), (8, 0x00FF00FF00FF00FF),
         (16, 0x0000FFFF0000FFFF), (32, 0x00000000FFFFFFFF))
# Words in a block, so the number of slots grows with the mix.
BLOCK_WORDS = 1000
# Blocks that a source's target has at least, unless they would be shorter than a word.
LEAST_BLOCKS = 1000
# Slots are ranked within spans of this many.
SPAN = 1 << 12
# Ranges of the unit interval by which slots find their source with an equality join.
CELLS = 4096
# Top bits of the shuffle order that split a source's stream into separately summed stretches.
STRETCH_BITS = 12


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float, max_repeat: int, block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Words that the mix should take from each source.

    ``sizes`` has ``source`` and ``source_size``. Sources in code-point order, null last, get the
    ``weights`` in turn and divide ``share`` times all words among them. No target exceeds
    ``max_repeat`` times its source; what is over goes to the other sources by weight. The
    result adds ``source_no``, ``target``, the source's ``block_words``, the ``slots`` of the whole
    mix and the bounds ``low`` and ``high`` of the source's part of the unit interval.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    listed = (
        sizes.withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("source_no") % len(weights)))
        .withColumn("most", F.col("source_size").cast("double") * max_repeat)
        .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(float(share)))
    )
    # Sources fill up in the order of most / weight. The level (words per weight) is set by the
    # first source that does not fill up; later ones would only give lower levels.
    by_level = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    full = F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    levels = listed.withColumn("level", (F.col("wanted") - full) / left)
    fitting = F.when(F.col("level") <= F.col("most") / F.col("weight"), F.col("level"))
    targets = levels.withColumn("level", F.max(fitting).over(everything)).withColumn(
        "target", F.least(F.col("most"), F.coalesce(F.col("level") * F.col("weight"), F.col("most")))
    )
    length = F.greatest(F.floor(F.least(F.lit(float(block_words)), F.col("target") / LEAST_BLOCKS)), F.lit(1))
    so_far = F.sum("blocks").over(Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0))
    return (
        targets.withColumn("block_words", length)
        .withColumn("blocks", F.col("target") / F.col("block_words"))
        .withColumn("slots", F.sum("blocks").over(everything))
        .withColumn("high", F.when(F.col("slots") > 0, so_far / F.col("slots")).otherwise(0.0))
        .withColumn("low", F.when(F.col("slots") > 0, (so_far - F.col("blocks")) / F.col("slots")).otherwise(0.0))
        .select("source", "source_no", "source_size", "target", "block_words", "slots", "low", "high")
    )


def points(slot: Column) -> Column:
    """Van der Corput points: the bits of the slot number, reversed, as a fraction of 1.

    They are exact below 2**52 slots; any run of 2**k slots that starts at a multiple of 2**k has one point in every
    2**k-th of the unit interval."""
    bits = slot
    for width, mask in SWAPS:
        bits = F.shiftrightunsigned(bits, width).bitwiseAND(F.lit(mask)).bitwiseOR(F.shiftleft(bits.bitwiseAND(F.lit(mask)), width))
    return F.shiftrightunsigned(bits, 12) / F.lit(2.0**52)


def schedule(spark: SparkSession, sources: DataFrame, max_repeat: int) -> DataFrame:
    """Which block of which source each slot takes: ``source_no, block, slot``.

    ``sources`` has the columns of :func:`source_targets`. The rank of a slot among its source's slots
    is the block's number, counted on through repeated passes.
    """
    slots = sources.agg(F.max("slots")).first()[0] or 0
    numbered = (
        spark.range(math.ceil(slots))
        .select(F.col("id").alias("slot"), points(F.col("id")).alias("point"))
        .withColumn("cell", F.floor(F.col("point") * CELLS))
    )
    parts = sources.where("high > low").withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS)))
    )
    blocks = F.ceil(F.col("source_size") / F.col("block_words"))
    given = (
        numbered.join(parts, "cell").where("point >= low and point < high")
        .select("source_no", "slot", F.floor(F.col("slot") / SPAN).alias("span"), blocks.alias("blocks"))
    )
    # Ranks are counted on from span to span, so no task sorts all slots of a source.
    earlier = Window.partitionBy("source_no").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = given.groupBy("source_no", "span").agg(F.count("*").alias("n")).select(
        "source_no", "span", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    within = F.row_number().over(Window.partitionBy("source_no", "span").orderBy("slot")) - 1
    return (
        given.withColumn("within", within).join(spans, ["source_no", "span"])
        .withColumn("rank", F.col("earlier") + F.col("within"))
        .where(F.col("rank") < F.col("blocks") * max_repeat)
        .select("source_no", (F.col("rank") % F.col("blocks")).alias("block"), "slot")
    )


def mix_sources(
    spark: SparkSession, docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
    max_repeat: int = 2, block_words: int = BLOCK_WORDS, size: Column | None = None,
) -> DataFrame:
    """What the mix takes from each document: one row per row of ``docs``.

    Columns: ``document_key, doc_id, size`` (words, or the given column), ``source_size, target``
    (of the document's source), ``taken`` (words taken, repeats counted) and ``first_slot`` (null
    if nothing is taken). Documents without words are listed and give nothing; a null source is a
    source of its own; an empty table gives an empty result. Reruns agree: the order within a
    source is a hash of the row.
    """
    slim = stored(spark, docs.select(
        document_key(docs).alias("document_key"), "doc_id", "source",
        (F.size(words(F.col("text"))) if size is None else size).cast("long").alias("size"),
    ), "source-mix").withColumn("stretch", F.shiftrightunsigned("document_key", 64 - STRETCH_BITS))
    stretches = slim.groupBy("source", "stretch").agg(F.sum("size").alias("stretch_size"))
    before = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sources = stored(spark, source_targets(
        stretches.groupBy("source").agg(F.sum("stretch_size").alias("source_size")), weights, share, max_repeat,
        block_words), "source-mix")
    starts = stretches.withColumn("stretch_start", F.coalesce(F.sum("stretch_size").over(before), F.lit(0)))
    # Positions are numbered by source number from here on, which is never null.
    starts = starts.join(sources, starts.source.eqNullSafe(sources.source)).select(
        starts.source, "stretch", "stretch_start", "source_no", "source_size", "target", "block_words"
    )
    within = (
        Window.partitionBy("source", "stretch").orderBy("document_key", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = slim.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = (
        placed.join(starts, placed.source.eqNullSafe(starts.source) & (placed.stretch == starts.stretch))
        .withColumn("start", F.col("stretch_start") + F.col("within"))
        .select("document_key", "doc_id", "size", "source_no", "source_size", "target", "block_words", "start")
    )
    taken_blocks = schedule(spark, sources, max_repeat).groupBy("source_no", "block").agg(
        F.count("*").alias("times"), F.min("slot").alias("slot")
    )
    end, first = F.col("start") + F.col("size"), F.floor(F.col("start") / F.col("block_words"))
    pieces = (
        placed.where("size > 0")
        .withColumn("block", F.explode(F.sequence(first, F.floor((end - 1) / F.col("block_words")))))
        .withColumn("words", F.least(end, (F.col("block") + 1) * F.col("block_words"))
                    - F.greatest(F.col("start"), F.col("block") * F.col("block_words")))
        .join(taken_blocks, ["source_no", "block"], "left")
    )
    # A start within a source is held by one document that has words, so it identifies the row.
    mixed = pieces.groupBy("document_key", "doc_id", "size", "source_no", "source_size", "target", "start").agg(
        F.sum(F.col("words") * F.coalesce(F.col("times"), F.lit(0))).alias("taken"), F.min("slot").alias("first_slot")
    )
    out = ["document_key", "doc_id", "size", "source_size", "target", "taken", "first_slot"]
    empty = placed.where("size = 0").select(*out[:5], F.lit(0).cast("long").alias("taken"),
                                            F.lit(None).cast("long").alias("first_slot"))
    return mixed.select(out).unionByName(empty)


def mixed_documents(spark: SparkSession, docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus as whole documents with the columns of ``docs``.

    A document appears as often as the mix takes it, rounded to whole texts, since a text cut at
    a block's end would be of less use than one more or less. Equal rows share what is taken
    from them.
    """
    takes = mix_sources(spark, docs, **settings).groupBy("document_key").agg(
        F.round(F.sum("taken") / F.greatest(F.sum("size"), F.lit(1))).cast("int").alias("copies")
    ).where("copies > 0")
    joined, names = join_decisions(docs, takes)
    copy = names["copies"]
    return joined.withColumn(copy, F.explode(F.array_repeat(F.lit(0), F.col(copy)))).select(docs.columns)

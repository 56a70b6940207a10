"""Find benchmark items inside documents, exact or slightly changed.

A document is compared with an item through windows as long as the item. Windows that can be
similar share a shingle with the item, which also tells where they start. Where words were added or left
out, shingles before and after the place disagree about the start, and the best window may lie
between; all of those are tried too. Each window is judged by the exact weighted similarity of its shingles and the item's. SimHashes only tell how far a found
window is from its item: similar windows may differ in any number of bits, so none is left out by them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.llm.common import document_key, join_decisions, stored
from tripwise.operators.joins import prepare_lookup

SHINGLE = 5
BITS = 64


def _words(text: Column) -> Column:
    """Letters and digits in lower case: punctuation and layout do not hide a passage."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _shingles(tokens: str, width: int | Column) -> Column:
    """Hashes of all shingles of ``width`` words; none if the text is shorter."""
    width = F.lit(width) if isinstance(width, int) else width
    last = F.size(tokens) - width
    return F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.xxhash64(F.slice(tokens, i + 1, width))))


def _simhash(hashes: str) -> Column:
    """A bit is set if it is in over half of the hashes."""
    def bit(b: Column) -> Column:
        return F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, b).cast("int"))

    return F.aggregate(
        F.sequence(F.lit(0), F.lit(BITS - 1)), F.lit(0).cast("long"),
        lambda out, b: out.bitwiseOR(F.when(2 * bit(b) > F.size(hashes), F.call_function(
            "shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))))


def _fingerprinted(windows: DataFrame) -> DataFrame:
    """Add ``fingerprint`` and ``shingles`` to rows with ``tokens`` and the shingle ``width``."""
    return (
        windows.withColumn("hashes", F.transform("tokens", lambda w: F.xxhash64(w)))
        .withColumn("fingerprint", _simhash("hashes"))
        .withColumn("shingles", _shingles("tokens", F.col("width")))
        .drop("hashes")
    )


def _starts_between(starts: DataFrame, similarity: float) -> DataFrame:
    """Add the starts between neighbouring ones that one changed passage can explain.

    Windows as similar as asked differ from their item in less than ``1 - similarity`` of its words, so shingles of one
    passage disagree by no more than that."""
    order = Window.partitionBy("document_key", "item_key").orderBy("start")
    before = F.lag("start").over(order)
    near = F.col("start") - before <= F.greatest(F.ceil((1 - similarity) * F.col("item_words")), F.lit(1))
    first = F.when(near, before + 1).otherwise(F.col("start"))
    return starts.withColumn("first", first).withColumn("start", F.explode(F.sequence("first", "start"))).drop("first")


def find_items(
    spark: SparkSession, docs: DataFrame, items: DataFrame, similarity: float = 0.8, least_words: int = 1,
) -> DataFrame:
    """Pairs of a document and an item that it contains.

    Columns: ``document_key, doc_id, item_id, similarity, start_word, distance``; the best window per pair. The
    similarity is the weighted Jaccard of five-word shingles, weighted by how often each occurs; items
    with fewer words are one shingle. ``distance`` is the number of bits in which the SimHashes differ.
    Items of fewer than ``least_words`` words are not looked for: as everyday phrases, they say nothing
    about a document. Items without words are never found, documents without words contain nothing; repeated rows
    give one pair; either table may be empty.
    """
    listed = items.select("item_id", _words(F.col("text")).alias("tokens")).where(
        F.size("tokens") >= max(1, least_words)).distinct()
    listed = stored(spark, _fingerprinted(
        listed.withColumn("item_key", F.xxhash64("item_id", F.col("item_id").isNull(), "tokens"))
        .withColumn("width", F.least(F.size("tokens"), F.lit(SHINGLE)))
    ).withColumn("item_words", F.size("tokens")).drop("tokens"), "decontamination")
    split = docs.select(document_key(docs).alias("document_key"), "doc_id", _words(F.col("text")).alias("tokens"))
    item_shingles = prepare_lookup(stored(spark, listed.select(
        "item_key", "item_words", "width", F.posexplode("shingles").alias("item_at", "shingle")), "decontamination"))
    starts = None
    for width in [r["width"] for r in listed.select("width").distinct().collect()]:  # at most five
        held = split.select("document_key", F.posexplode(_shingles("tokens", width)).alias("at", "shingle"))
        found = held.join(item_shingles.where(F.col("width") == width), "shingle").select(
            "document_key", "item_key", "item_words", "width", F.greatest(F.col("at") - F.col("item_at"), F.lit(0)).alias("start"))
        starts = found if starts is None else starts.unionByName(found)
    if starts is None:
        starts = listed.select(F.lit(0).cast("long").alias("document_key"), "item_key", "item_words", "width",
                               F.lit(0).alias("start")).limit(0)
    starts = stored(spark, _starts_between(starts.distinct(), similarity), "decontamination")
    windows = _fingerprinted(
        split.join(prepare_lookup(starts), "document_key")
        .select("document_key", "doc_id", "item_key", "item_words", "width", "start",
                F.expr("slice(tokens, start + 1, item_words)").alias("tokens"))
    ).drop("tokens").distinct()
    windows = stored(spark, windows, "decontamination")
    window = ["document_key", "item_key", "start"]
    weights = windows.select(*window, F.explode("shingles").alias("shingle")).groupBy(*window, "shingle").agg(
        F.count("*").alias("n"))
    item_weights = listed.select("item_key", F.explode("shingles").alias("shingle")).groupBy("item_key", "shingle").agg(
        F.count("*").alias("item_n"))
    common = weights.join(item_weights, ["item_key", "shingle"]).groupBy(*window).agg(
        F.sum(F.least("n", "item_n")).alias("common"))
    sizes = windows.select(*window, "doc_id", "fingerprint", F.size("shingles").alias("total"))
    item_sizes = listed.select("item_key", "item_id", F.col("fingerprint").alias("item_print"), F.size("shingles").alias("item_total"))
    verified = (
        common.join(sizes, window).join(item_sizes, "item_key")
        .withColumn("similarity", F.col("common") / (F.col("total") + F.col("item_total") - F.col("common")))
        .where(F.col("similarity") >= similarity)
        .withColumn("distance", F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))))
    )
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"), "distance"))
    return verified.groupBy("document_key", "doc_id", "item_id").agg(best.alias("best")).select(
        "document_key", "doc_id", "item_id", "best.similarity", (-F.col("best.before")).alias("start_word"), "best.distance")


def without_items(spark: SparkSession, docs: DataFrame, items: DataFrame, **settings) -> DataFrame:
    """The documents that contain no benchmark item."""
    found = find_items(spark, docs, items, **settings).select("document_key").distinct()
    return join_decisions(docs, prepare_lookup(stored(spark, found, "decontamination")), "left_anti")[0].select(docs.columns)

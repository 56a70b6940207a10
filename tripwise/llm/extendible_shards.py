"""Shard a corpus by extendible hashing: split only the buckets that are too large.

A directory maps prefixes of the documents' hashes to shards. It starts with one bucket for all;
a bucket over the byte limit is split on the next hash bit, until every shard fits. Growing
corpora so keep most of their shards, and shard sizes stay bounded whatever the document sizes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.llm.common import document_key, free_name, stored

HASH_BITS = 63
# Bits by which a pass over still oversized buckets deepens the directory at most.
STEP_BITS = 8


def _totals(cells: DataFrame, top: int, depth: int) -> DataFrame:
    """Bytes below every prefix of ``top`` to ``depth`` bits, from cells of ``depth`` bits."""
    return (
        cells.withColumn("depth", F.explode(F.sequence(F.lit(top), F.lit(depth))))
        .withColumn("prefix", F.expr(f"shiftright(cell, {depth} - depth)"))
        .groupBy("depth", "prefix")
        .agg(F.sum("bytes").alias("bytes"), F.sum("documents").alias("documents"),
             F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))
    )


def build_directory(spark: SparkSession, sized: DataFrame, limit: int) -> DataFrame:
    """The shards for documents given by ``hash`` (63 bits) and ``bytes``.

    One row per shard: ``depth`` (bits), ``prefix``, ``bytes``, ``documents``, ``pages``. Documents with
    the same hash cannot be told apart by more bits; if such a bucket is still too large, its
    rows are dealt over several pages. A single document over the limit has a shard of its own.
    """
    total = sized.agg(F.sum("bytes")).first()[0] or 0
    depth = min(HASH_BITS, max(0, math.ceil(math.log2(max(1.0, total / limit)))) + 4)
    top, open_rows, found = 0, sized, None
    while True:
        cells = open_rows.groupBy(F.shiftright("hash", HASH_BITS - depth).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("documents"),
            F.min("hash").alias("lowest"), F.max("hash").alias("highest"),
        )
        totals = stored(spark, _totals(cells, top, depth).withColumn(
            "fits", (F.col("bytes") <= limit) | (F.col("lowest") == F.col("highest"))), "shards")
        fitting = totals.where("fits")
        above = fitting.select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        shards = fitting.withColumn("parent", F.shiftright("prefix", 1)).join(above, ["depth", "parent"], "left_anti")
        found = shards if found is None else found.unionByName(shards)
        oversized = totals.where(f"depth = {depth} and not fits").select(F.col("prefix").alias("cell"))
        if depth == HASH_BITS or oversized.isEmpty():
            break
        open_rows = open_rows.withColumn("cell", F.shiftright("hash", HASH_BITS - depth)).join(
            oversized, "cell", "left_semi").drop("cell")
        top, depth = depth + 1, min(HASH_BITS, depth + STEP_BITS)
    pages = F.when((F.col("bytes") > limit) & (F.col("documents") > 1), F.ceil(2 * F.col("bytes") / limit)).otherwise(1)
    return found.select("depth", "prefix", "bytes", "documents",
                        F.least(pages, F.col("documents")).cast("long").alias("pages"))


# Rows that are numbered in one task.
RUN_BITS = 16


def numbered_copies(spark: SparkSession, rows: DataFrame, key: str, number: str) -> DataFrame:
    """``rows`` with the column ``number``, which counts from 0 without gaps within each ``key``.

    The rows are written with their place first, so that places stay the same. Short runs of places are numbered
    apart from one another, however many rows share a key.
    """
    place, run, before = (free_name(rows, c) for c in ("row_place", "row_run", "rows_before"))
    kept = stored(spark, rows.withColumn(place, F.monotonically_increasing_id()), "shards").withColumn(
        run, F.shiftright(place, RUN_BITS))
    sizes = kept.groupBy(key, run).agg(F.count("*").alias(before))
    earlier = F.sum(before).over(Window.partitionBy(key).orderBy(run)) - F.col(before)
    within = F.row_number().over(Window.partitionBy(key, run).orderBy(place)) - 1
    return kept.withColumn(number, within).join(sizes.withColumn(before, earlier), [key, run]).withColumn(
        number, (F.col(number) + F.col(before)).cast("long")).drop(place, run, before)


def shard_documents(spark: SparkSession, docs: DataFrame, limit: int = 64 << 20) -> DataFrame:
    """``docs`` with the columns ``shard`` (text) and ``shard_depth`` added.

    ``limit`` bounds a shard's bytes of text. A shard's name is its hash prefix in bits, a dot and
    its page. Null and empty texts count no bytes. Repeated rows are dealt evenly over the pages of their shard. Columns of ``docs`` that have these names already
    are replaced. An empty table gives an empty result.
    """
    hashed = F.shiftrightunsigned(document_key(docs), 64 - HASH_BITS)
    sized = stored(spark, docs.select(
        hashed.alias("hash"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes")), "shards")
    directory = stored(spark, build_directory(spark, sized, limit), "shards")
    slot_bits = directory.agg(F.max("depth")).first()[0] or 0
    slot_bits = min(slot_bits, math.ceil(math.log2(max(1, directory.count()))) + 2)
    # One row per slot of the directory: usually one shard, more where buckets were split deeper.
    spread = F.expr(
        f"sequence(shiftleft(prefix, greatest({slot_bits} - depth, 0)), "
        f"shiftleft(prefix + 1, greatest({slot_bits} - depth, 0)) - 1)"
    )
    slot = F.expr(f"shiftright(slot_below, greatest(depth - {slot_bits}, 0))")
    key, found = free_name(docs, "directory_slot"), free_name(docs, "directory_shards")
    slots = stored(spark, directory.withColumn("slot_below", F.explode(spread)).groupBy(slot.alias(key)).agg(
        F.collect_list(F.struct("depth", "prefix", "pages")).alias(found)), "shards")
    own = free_name(docs, "directory_hash")
    mine = F.element_at(F.filter(found, lambda s: F.call_function(
        "shiftright", F.col(own), (F.lit(HASH_BITS) - s["depth"]).cast("int")) == s["prefix"]), 1)
    placed = (
        docs.withColumn(own, hashed)
        .withColumn(key, F.shiftright(own, HASH_BITS - slot_bits))
        .join(slots, key)
        .withColumn(found, mine)
    )
    shard, number, one = F.col(found), free_name(docs, "copy_number"), F.lit(0).cast("long")
    if directory.where("pages > 1").isEmpty():
        paged = placed.withColumn(number, one)
    else:
        repeated = numbered_copies(spark, placed.where(shard["pages"] > 1), own, number)
        paged = placed.where(shard["pages"] == 1).withColumn(number, one).unionByName(repeated)
    bits = F.when(shard["depth"] > 0, F.lpad(F.bin(shard["prefix"]), shard["depth"], "0")).otherwise("")
    page = F.pmod(F.col(number), shard["pages"])
    rest = [c for c in docs.columns if c.lower() not in ("shard", "shard_depth")]
    return paged.select(*rest, F.concat(bits, F.lit("."), page.cast("string")).alias("shard"),
                        shard["depth"].alias("shard_depth"))

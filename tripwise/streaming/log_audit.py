"""Which stretches of a log were read, and what is missing between them.

The state is one row per unbroken range of offsets, with its first and last arrival and the rows read.
Batches may come in any order and repeat each other: ranges that overlap or touch become one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.streaming.runner import VersionedTable, launch

LOG = ["layer", "topic", "partition"]
RANGES = (
    "layer string, topic string, partition int, first_offset bigint, last_offset bigint, first_arrival timestamp, "
    "last_arrival timestamp, stored_rows bigint"
)
# Offsets that one task puts in order; a log partition has as many such blocks as it needs.
BLOCK = 1 << 16
MERGED = (F.min, "first_offset"), (F.max, "last_offset"), (F.min, "first_arrival"), (F.max, "last_arrival"), (F.sum, "stored_rows")


def batch_ranges(batch: DataFrame) -> DataFrame:
    """Unbroken ranges of the offsets in one batch, cut at the borders of blocks."""
    block = F.floor(F.col("offset") / BLOCK).alias("_block")
    offsets = batch.groupBy(*LOG, block, "offset").agg(
        F.min("arrival_ts").alias("first_arrival"), F.max("arrival_ts").alias("last_arrival"), F.count("*").alias("stored_rows"))
    run = F.col("offset") - F.row_number().over(Window.partitionBy(*LOG, "_block").orderBy("offset"))
    named = offsets.withColumns({"_run": run, "first_offset": F.col("offset"), "last_offset": F.col("offset")})
    return named.groupBy(*LOG, "_block", "_run").agg(*[f(c).alias(c) for f, c in MERGED]).drop("_block", "_run")


def join_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges that overlap or follow one another without a gap as one; each range is one row here."""
    order = Window.partitionBy(*LOG).orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first_offset") > reached + 1, F.lit(True)).cast("long")
    run = F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return ranges.withColumn("_starts", starts).withColumn("_run", run).groupBy(*LOG, "_run").agg(
        *[f(c).alias(c) for f, c in MERGED]).drop("_run")


def run_log_audit(spark: SparkSession, log: DataFrame, out_dir: str, checkpoint: str, every: str | None = None):
    """Record the positions of ``log`` (``layer, topic, partition, offset, arrival_ts``) until drained, or with
    ``every`` as long as the query runs. Restart with the same folders to resume."""
    table = VersionedTable(spark, os.path.join(out_dir, "ranges"), RANGES, keep=2)

    def write(batch: DataFrame, batch_id: int) -> None:
        new, known = batch_ranges(batch), table.latest(before=batch_id)
        table.commit(join_ranges(new if known is None else known.unionByName(new)), batch_id)

    return launch(log.select(*LOG, "offset", "arrival_ts").writeStream.foreachBatch(write), checkpoint, every)


def read_gaps(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per unbroken range: how many offsets are missing before it, and how many rows were read again."""
    ranges = VersionedTable(spark, os.path.join(out_dir, "ranges"), RANGES).latest()
    before = F.lag("last_offset").over(Window.partitionBy(*LOG).orderBy("first_offset"))
    return ranges.select(
        *LOG, "first_offset", "last_offset", (F.col("first_offset") - before - 1).alias("missing_before"), "first_arrival",
        "last_arrival", (F.col("stored_rows") - (F.col("last_offset") - F.col("first_offset") + 1)).alias("rereads"))

"""Exact streaming lifetime totals straight from the raw trip log.

Per micro-batch: decode and validate, quarantine rejects, look up the vehicle type, fan
out, and aggregate the batch per (entity_type, entity_id) into an increments partition
keyed by batch id (a retry overwrites it). The increments are added to the running totals, of
which only the hash buckets that hold the batch's keys are rewritten, once per batch id. Re-read positions are
removed before any of this, so they count once; a resend under a new
offset is a new message and counts again. Re-reads are found exactly, whatever the order
of the input (see ``OffsetRanges``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.operators.messages import POSITION
from tripwise.streaming.preprocess import enrich_accepted, slim_classified, snapshot_dimension, write_batch_partition
from tripwise.streaming.runner import BucketedTable, OffsetRanges, launch

KEYS = ["entity_type", "entity_id"]
SCHEMA = (
    "entity_type string, entity_id string, trip_count bigint, total_duration double, total_distance double, "
    "total_revenue double"
)
SUMS = ("trip_count", "total_duration", "total_distance", "total_revenue")


def batch_increments(records: DataFrame) -> DataFrame:
    return records.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("duration_min").alias("total_duration"),
        F.sum("distance_km").alias("total_distance"),
        F.sum("price").alias("total_revenue"),
    )


def add_increments(current: DataFrame | None, increments: DataFrame) -> DataFrame:
    both = increments if current is None else current.unionByName(increments)
    return both.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUMS])


def _totals(spark: SparkSession, out_dir: str) -> BucketedTable:
    return BucketedTable(spark, os.path.join(out_dir, "totals"), KEYS, SCHEMA)


def run_lifetime_job(
    spark: SparkSession,
    raw: DataFrame,
    drivers: DataFrame,
    out_dir: str,
    checkpoint: str,
    every: str | None = None,
):
    """Run the lifetime totals job over everything available in ``raw`` and stop (or, with
    ``every``, keep running on that processing-time trigger)."""
    lookup = snapshot_dimension(spark, drivers, os.path.join(out_dir, "driver_snapshot"))
    classified = slim_classified(raw)
    positions = OffsetRanges(spark, os.path.join(out_dir, "positions"), POSITION, "partition int, offset bigint")
    totals = _totals(spark, out_dir)
    increments_path = os.path.join(out_dir, "increments")
    quarantine_path = os.path.join(out_dir, "quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = positions.fresh(batch, batch_id)
        rejected = batch.filter(F.col("reason").isNotNull()).select(*POSITION, "arrival_ts", "value", "reason")
        write_batch_partition(rejected, quarantine_path, batch_id)
        records = enrich_accepted(batch.filter(F.col("reason").isNull()), lookup)
        write_batch_partition(batch_increments(records), increments_path, batch_id)
        delta = spark.read.schema(f"{SCHEMA}, batch string").parquet(increments_path).filter(
            F.col("batch") == f"{batch_id:012d}").drop("batch")
        totals.merge(delta, batch_id, add_increments)
        batch.unpersist()

    return launch(classified.writeStream.foreachBatch(write), checkpoint, every)


def read_lifetime(spark: SparkSession, out_dir: str) -> DataFrame:
    return _totals(spark, out_dir).read().select(
        *KEYS,
        F.col("trip_count").cast("long").alias("trip_count"),
        (F.col("total_duration") / F.col("trip_count")).alias("avg_duration"),
        "total_distance",
        "total_revenue",
    )

"""Preprocessing job: raw trip log -> validated, enriched, fanned-out entity records.

Decode and validate every message, quarantine the rejects with their reason, look up the
driver's vehicle type in a snapshot of the dimension taken once at start, fan each
accepted trip out to four entity records and write the enriched layer partitioned by
entity type. Re-reads of a log position are removed exactly, in any input order. Each micro-batch overwrites only its own ``batch`` partitions,
so a retried batch rewrites its output instead of adding to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.operators.joins import DEFAULT_BROADCAST_LIMIT, prepare_lookup
from tripwise.operators.messages import POSITION, classify_raw_trips
from tripwise.operators.trips import driver_dimension, fan_out
from tripwise.schemas import MEASURES, UNKNOWN
from tripwise.streaming.runner import OffsetRanges, launch

ENRICHED_COLUMNS = ["partition", "offset", "entity_type", "entity_id", "start_time", *MEASURES]


def batch_label(batch_id: int) -> str:
    return f"{batch_id:012d}"


def write_batch_partition(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Overwrite this batch's partitions of ``path`` (and only those)."""
    (
        df.withColumn("batch", F.lit(batch_label(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch")
        .parquet(path)
    )


def snapshot_dimension(spark: SparkSession, drivers: DataFrame, path: str, broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Materialise the unique driver dimension once, as of job start, and prepare it as a
    lookup side (broadcast only if its measured size allows)."""
    driver_dimension(drivers).write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path).select(
        F.col("driver_id").alias("_dim_driver_id"), F.coalesce("vehicle_type", F.lit(UNKNOWN)).alias("_dim_vehicle_type")
    )
    return prepare_lookup(stored, broadcast_limit)


def slim_classified(raw: DataFrame) -> DataFrame:
    """Decoded raw messages with only the columns the streaming jobs use; the message text
    is kept for rejected rows only, so accepted rows stay small in every shuffle."""
    classified = classify_raw_trips(raw, keep_value=True)
    return classified.select(
        *POSITION, "arrival_ts", "driver_id", "driver_key", "passenger_id", "h3_region", "start_time", *MEASURES,
        "reason", F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
    )


def enrich_accepted(accepted: DataFrame, lookup: DataFrame) -> DataFrame:
    """Accepted, decoded trips with vehicle type, fanned out to four entity records."""
    joined = accepted.join(lookup, accepted["driver_key"] == lookup["_dim_driver_id"], "left").withColumn(
        "vehicle_type", F.coalesce(F.col("_dim_vehicle_type"), F.lit(UNKNOWN))
    )
    return fan_out(joined, (*POSITION, "arrival_ts", "start_time", *MEASURES))


def run_preprocessing(
    spark: SparkSession,
    raw: DataFrame,
    drivers: DataFrame,
    out_dir: str,
    checkpoint: str,
    every: str | None = None,
):
    """Run the preprocessing job over everything available in ``raw`` and stop (or, with
    ``every``, keep running on that processing-time trigger).

    Writes ``out_dir/enriched`` (partitioned by entity_type and batch) and
    ``out_dir/quarantine`` (rejected messages with their reason). Restart with the same
    ``checkpoint`` to resume.
    """
    lookup = snapshot_dimension(spark, drivers, os.path.join(out_dir, "driver_snapshot"))
    classified = slim_classified(raw)
    positions = OffsetRanges(spark, os.path.join(out_dir, "positions"), POSITION, "partition int, offset bigint")
    enriched_path = os.path.join(out_dir, "enriched")
    quarantine_path = os.path.join(out_dir, "quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = positions.fresh(batch, batch_id)
        accepted = batch.filter(F.col("reason").isNull())
        write_batch_partition(enrich_accepted(accepted, lookup), enriched_path, batch_id, ("entity_type",))
        rejected = batch.filter(F.col("reason").isNotNull()).select(*POSITION, "arrival_ts", "value", "reason")
        write_batch_partition(rejected, quarantine_path, batch_id)
        batch.unpersist()

    return launch(classified.writeStream.foreachBatch(write), checkpoint, every)


def read_enriched(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "enriched"))


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "quarantine"))

"""Aggregate consumer job: window results -> lifetime totals and the expiring serving table.

Reads the four aggregate topics as one stream, decodes them (undecodable messages are skipped and
counted per batch) and removes re-read positions exactly. Two tables are kept, of which a
micro-batch rewrites only the hash buckets that hold its keys:

* ``totals``, the lifetime sums per entity;
* ``sessions``, every entity's list of sessions: runs of writes with no idle gap longer than the time
  to live. Sessions of one entity never overlap. A write, however late, extends a session, joins two,
  or starts one; the last session is what the serving table shows. No history is read again.

A retried batch finds its commits done and changes nothing. Sums are additive and sessions depend
only on the set of writes, so any split of the input into micro-batches gives the same tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.operators import sessions as SS
from tripwise.operators.messages import TOPIC_POSITION, dispatch_aggregates
from tripwise.schemas import IDLE_TTL_SECONDS
from tripwise.session import utc_literal
from tripwise.streaming.preprocess import write_batch_partition
from tripwise.streaming.runner import BucketedTable, OffsetRanges, launch

KEYS = ["entity_type", "entity_id"]
TOTALS_SCHEMA = (
    "entity_type string, entity_id string, trip_count bigint, weighted_duration double, total_distance double, "
    "total_revenue double"
)
SESSIONS_SCHEMA = (
    "entity_type string, entity_id string, session_start timestamp, session_end timestamp, trip_count bigint, "
    "weighted_duration double, total_distance double, total_revenue double"
)
SUM_COLUMNS = ("trip_count", "weighted_duration", "total_distance", "total_revenue")


def _sums(results: DataFrame) -> DataFrame:
    """Additive form of window results: counts and sums, the average carried as a sum."""
    return results.select(
        *KEYS,
        F.col("trip_count").cast("long").alias("trip_count"),
        (F.col("avg_duration") * F.col("trip_count")).alias("weighted_duration"),
        "total_distance",
        "total_revenue",
    )


def add_sums(current: DataFrame | None, delta: DataFrame) -> DataFrame:
    both = delta if current is None else current.unionByName(delta)
    return both.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUM_COLUMNS])


def totals_view(sums: DataFrame) -> DataFrame:
    """Lifetime totals from the additive table; NULL average for a zero count."""
    avg = F.when(F.col("trip_count") != 0, F.col("weighted_duration") / F.col("trip_count"))
    return sums.select(
        *KEYS, F.col("trip_count").cast("long").alias("trip_count"), avg.alias("avg_duration"), "total_distance", "total_revenue"
    )


def merge_sessions(current: DataFrame | None, new: DataFrame, ttl_seconds: int = IDLE_TTL_SECONDS) -> DataFrame:
    """Join sessions of one entity that lie no more than the time to live apart."""
    both = new if current is None else current.unionByName(new)
    order = Window.partitionBy(*KEYS).orderBy("session_start", "session_end")
    reached = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("session_start") > reached + F.expr(f"INTERVAL {int(ttl_seconds)} SECONDS"), F.lit(True))
    run = F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return both.withColumn("_starts", apart.cast("long")).withColumn("_run", run).groupBy(*KEYS, "_run").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        *[F.sum(c).alias(c) for c in SUM_COLUMNS]).drop("_run")


def serving_rows(sessions: DataFrame, ttl_seconds: int = IDLE_TTL_SECONDS) -> DataFrame:
    """Serving-table columns from each entity's last session (expired keys included)."""
    last = sessions.groupBy(*KEYS).agg(F.max(F.struct("session_end", *SUM_COLUMNS)).alias("s")).select(*KEYS, "s.*")
    avg = F.coalesce(F.when(F.col("trip_count") != 0, F.col("weighted_duration") / F.col("trip_count")), F.lit(0.0))
    return last.select(
        F.concat_ws(":", *KEYS).alias("metric_key"), *KEYS, "trip_count", avg.alias("avg_duration"), "total_distance",
        "total_revenue", F.col("session_end").alias("last_write"),
        (F.col("session_end") + F.expr(f"INTERVAL {int(ttl_seconds)} SECONDS")).alias("expires_at"),
    )


def _tables(spark: SparkSession, out_dir: str) -> tuple[BucketedTable, BucketedTable]:
    return (BucketedTable(spark, os.path.join(out_dir, "totals"), KEYS, TOTALS_SCHEMA),
            BucketedTable(spark, os.path.join(out_dir, "sessions"), KEYS, SESSIONS_SCHEMA))


def run_consumer(spark: SparkSession, aggregates: DataFrame, out_dir: str, checkpoint: str, every: str | None = None):
    """Run the consumer over everything available in ``aggregates`` and stop (or, with
    ``every``, keep running on that processing-time trigger).

    Tables under ``out_dir``: ``totals``, ``sessions`` and ``batch_stats`` (decoded and skipped message
    counts per batch).
    """
    decoded = dispatch_aggregates(aggregates, dedup=False, keep_skipped=True)
    positions = OffsetRanges(spark, os.path.join(out_dir, "positions"), TOPIC_POSITION, "topic string, partition int, offset bigint")
    totals, sessions = _tables(spark, out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = positions.fresh(batch, batch_id)
        stats = batch.agg(
            F.sum(F.col("decoded").cast("long")).alias("decoded"),
            F.sum((~F.col("decoded")).cast("long")).alias("skipped"),
        )
        write_batch_partition(stats, os.path.join(out_dir, "batch_stats"), batch_id)
        good = batch.filter(F.col("decoded"))
        totals.merge(add_sums(None, _sums(good)), batch_id, add_sums)
        writes = good.select(*KEYS, F.col("arrival_ts").alias("ts"), "trip_count", "avg_duration", "total_distance", "total_revenue")
        sessions.merge(SS.sessions(writes, KEYS).select(*KEYS, "session_start", "session_end", *SUM_COLUMNS), batch_id, merge_sessions)
        batch.unpersist()

    return launch(decoded.writeStream.foreachBatch(write), checkpoint, every)


def read_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    return totals_view(_tables(spark, out_dir)[0].read())


def read_serving(spark: SparkSession, out_dir: str, as_of=None) -> DataFrame:
    """The serving table; with ``as_of``, only entries live at that time."""
    table = serving_rows(_tables(spark, out_dir)[1].read())
    return table if as_of is None else table.filter(utc_literal(as_of) <= F.col("expires_at"))


METRICS = ("trip_count", "avg_duration", "total_distance", "total_revenue")


def look_up(spark: SparkSession, out_dir: str, requests: DataFrame, as_of) -> DataFrame:
    """One row per requested ``metric_key``: whether it is live at ``as_of``, and its metrics if so."""
    live = read_serving(spark, out_dir, as_of).select("metric_key", *METRICS, "expires_at", F.lit(True).alias("_live"))
    return requests.join(live, "metric_key", "left").select(
        "metric_key", F.coalesce("_live", F.lit(False)).alias("found"), *METRICS, "expires_at")


def live_key_counts(spark: SparkSession, out_dir: str, as_of) -> DataFrame:
    """How many keys of each entity type are live at ``as_of``; ``read_serving`` lists them."""
    return read_serving(spark, out_dir, as_of).groupBy("entity_type").agg(F.count("*").alias("live_keys"))


def read_states(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every key ever written, live or expired, with its lifetime and latest-session metrics."""
    lifetime = read_totals(spark, out_dir).select(*KEYS, *[F.col(m).alias(f"lifetime_{m}") for m in METRICS])
    latest = read_serving(spark, out_dir).select(
        "metric_key", *KEYS, *[F.col(m).alias(f"session_{m}") for m in METRICS], "last_write", "expires_at")
    return latest.join(lifetime, KEYS).select(
        "metric_key", *KEYS, *[f"lifetime_{m}" for m in METRICS], *[f"session_{m}" for m in METRICS], "last_write", "expires_at")

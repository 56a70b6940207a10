"""Jobs over window results and the serving stores: lifetime totals, daily rollups, the
upsert into the totals store, idle-expiring views, sessions, snapshots and cache queries."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.operators import messages as MSG
from tripwise.operators import serving as SV
from tripwise.operators import sessions as SS
from tripwise.operators import totals as TT
from tripwise.schemas import IDLE_TTL_SECONDS
from tripwise.session import first_utc, run_dir, use_utc, utc_literal
from tripwise.sources.tables import read_table
from tripwise.streaming.day_ledger import SUMS, DayLedger
from tripwise.streaming.runner import BucketedTable

ENTITY_KEYS = ["entity_type", "entity_id"]
WRITE_COLUMNS = ("trip_count", "avg_duration", "total_distance", "total_revenue")


def window_results(spark: SparkSession, data_dir: str, entity: str | None = None) -> DataFrame:
    """Decoded window-result messages, one per distinct (topic, partition, offset)."""
    use_utc(spark)
    return MSG.dispatch_aggregates(read_table(spark, data_dir, "aggregated_messages"), entity)


def as_writes(results: DataFrame) -> DataFrame:
    """Window results seen as cache writes at their arrival time."""
    return results.select(*ENTITY_KEYS, F.col("arrival_ts").alias("ts"), *WRITE_COLUMNS)


def lifetime_totals(results: DataFrame) -> DataFrame:
    """Lifetime totals store contents: additive merge, NULL average for a zero count."""
    return TT.merge_metrics(results, ENTITY_KEYS)


def aggregate_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the consumer job's lifetime totals (all window results merged)."""
    return lifetime_totals(window_results(spark, data_dir))


def daily_metrics_from_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = window_results(spark, data_dir).withColumn("day", F.to_date("arrival_ts"))
    return TT.merge_metrics(daily, [*ENTITY_KEYS, "day"])


TOTALS_STORE = (
    "metric_key string, entity_type string, entity_id string, trip_count bigint, avg_duration double, total_distance double, "
    "total_revenue double"
)


def commit_upsert(spark: SparkSession, current: DataFrame, increments: DataFrame, store_dir: str, batch_id: int) -> DataFrame:
    """Apply one batch of increments, numbered from 1, to the totals store in one commit.

    Only the hash buckets with entities of the batch are written; ``current`` seeds a store without a commit.
    A batch that is retried, however late, leaves the store unchanged. Returns the store's newest table."""
    store = BucketedTable(spark, store_dir, ENTITY_KEYS, TOTALS_STORE)
    if store.last_commit() is None:
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in store.read().schema]
        store.merge(current.select(columns), 0, lambda _, seed: seed)
    empty = store.read().limit(0)
    store.merge(increments, batch_id, lambda stored, new: TT.upsert_totals(empty if stored is None else stored, new))
    return store.read()


def upsert_metrics(spark: SparkSession, data_dir: str, store_dir: str | None = None, batch_id: int = 1) -> DataFrame:
    """The totals store after applying every decoded window result once, committed as a
    new version of the store."""
    current = read_table(spark, data_dir, "metric_totals")
    target = store_dir or os.path.join(run_dir(spark, "upsert_metrics"), "metric_totals")
    return commit_upsert(spark, current, window_results(spark, data_dir), target, batch_id)


def carry_forward_totals(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Add window results to the totals store one UTC day of arrival at a time.

    Each day is one commit on top of the last. Returns, per day, the entities with results that day:
    the trips added and the totals after it. With the same ``folder`` a later call goes on from there: it
    adds new days, and what has since arrived for days that were committed before.
    """
    ledger = DayLedger(spark, os.path.join(folder or run_dir(spark, "carry_forward_totals"), "ledger"))
    stored = read_table(spark, data_dir, "metric_totals").select(
        *ENTITY_KEYS, F.col("trip_count").cast("long").alias("trip_count"),
        (F.col("avg_duration") * F.col("trip_count")).alias("weighted_duration"), "total_distance", "total_revenue").fillna(0)
    ledger.open_with(stored)
    results = window_results(spark, data_dir).withColumn("day", F.to_date("arrival_ts"))
    days = results.groupBy("day", *ENTITY_KEYS).agg(
        F.sum("trip_count").cast("long").alias("trip_count"), F.sum(F.col("avg_duration") * F.col("trip_count")).alias("weighted_duration"),
        F.sum("total_distance").alias("total_distance"), F.sum("total_revenue").alias("total_revenue")).persist()
    for day in ledger.changed(days):
        ledger.post(day, days.where(F.col("day") == F.lit(day)))
    days.unpersist()
    return totals_by_day(ledger.postings(), stored)


def totals_by_day(postings: DataFrame, stored: DataFrame) -> DataFrame:
    """The totals of every entity after each day that added to it, starting from ``stored``."""
    start = stored.select(*ENTITY_KEYS, F.lit(None).cast("date").alias("day"), *SUMS)
    # An entity has one row per day at most, and its stored row comes first.
    so_far = Window.partitionBy(*ENTITY_KEYS).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    sums = start.unionByName(postings.select(*ENTITY_KEYS, "day", *SUMS)).select(
        "day", F.concat_ws(":", *ENTITY_KEYS).alias("metric_key"), *ENTITY_KEYS, F.col("trip_count").alias("added_trips"),
        *[F.sum(c).over(so_far).alias(c) for c in SUMS])
    average = F.when(F.col("trip_count") != 0, F.col("weighted_duration") / F.col("trip_count"))
    return sums.where("day IS NOT NULL").withColumn("avg_duration", average).select(
        "day", "metric_key", *ENTITY_KEYS, "added_trips", *WRITE_COLUMNS)


def latest_arrival(spark: SparkSession, data_dir: str) -> dt.datetime | None:
    use_utc(spark)
    return first_utc(read_table(spark, data_dir, "aggregated_messages"), F.max("arrival_ts"))


def write_serving_table(view: DataFrame, path: str) -> None:
    """Write the serving table partitioned by entity type, for lookups by key.

    Files are sorted by key and carry Bloom filters, so a lookup reads the one block of rows that may hold the
    key, however large the table is."""
    view.sortWithinPartitions("entity_type", "metric_key").write.mode("overwrite").option(
        "parquet.bloom.filter.enabled#metric_key", "true").partitionBy("entity_type").parquet(path)


def served_metric(spark: SparkSession, path: str, entity: str, entity_id: str, as_of: dt.datetime) -> DataFrame:
    """The live metrics of one entity in a table of :func:`write_serving_table`; no row if absent or expired."""
    return spark.read.parquet(path).where(
        (F.col("entity_type") == entity) & (F.col("metric_key") == f"{entity}:{entity_id}") & (F.col("expires_at") >= utc_literal(as_of)))


def expiring_metrics(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None, table_dir: str | None = None) -> DataFrame:
    """Live serving rows at ``as_of`` (default: the latest arrival), written partitioned by
    entity type and read back."""
    when = as_of or latest_arrival(spark, data_dir)
    view = SS.expiring_metrics(as_writes(window_results(spark, data_dir)), utc_literal(when))
    target = table_dir or os.path.join(run_dir(spark, "expiring_metrics"), "serving")
    write_serving_table(view, target)
    stored = spark.read.parquet(target)
    return stored.select(
        "metric_key", "entity_type", "entity_id", "trip_count", "avg_duration", "total_distance",
        "total_revenue", "last_write", "expires_at",
    )


def passenger_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    writes = as_writes(window_results(spark, data_dir, "passenger")).withColumnRenamed("entity_id", "passenger_id")
    return SS.activity_sessions(writes, "passenger_id")


def fold_snapshots(spark: SparkSession, writes: DataFrame, folder: str) -> DataFrame:
    """Fold writes day by day (UTC day of the write) into per-day snapshots under ``folder``.

    The writes are staged once, partitioned by day; each day's fold reads only its own
    partition and the previous day's stored snapshot, and overwrites its own snapshot, so
    re-folding a day replaces it. Returns the last snapshot.
    """
    staged = os.path.join(folder, "writes")
    writes.withColumn("day", F.to_date("ts")).write.mode("overwrite").partitionBy("day").parquet(staged)
    # One value per day of history: the fold's schedule, not data.
    days = sorted(r["day"] for r in spark.read.parquet(staged).select("day").distinct().collect())
    previous = None
    for day in days:
        day_writes = spark.read.parquet(staged).filter(F.col("day") == F.lit(day))
        snapshot = SS.fold_day(previous, day_writes)
        path = os.path.join(folder, "snapshots", f"day={day.isoformat()}")
        snapshot.write.mode("overwrite").parquet(path)
        previous = spark.read.parquet(path)
    if previous is None:
        return SS.snapshot_all_at_once(writes)
    return previous.select(*SS.SNAPSHOT_COLUMNS)


def snapshot_fold(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    writes = as_writes(window_results(spark, data_dir))
    target = folder or run_dir(spark, "snapshot_fold")
    return fold_snapshots(spark, writes, target)


def _cache(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "cache_entries")


def last_cache_write(spark: SparkSession, data_dir: str) -> dt.datetime | None:
    """Time of the newest cache write: the latest expiry minus the idle TTL."""
    latest = first_utc(_cache(spark, data_dir), F.max("expires_at"))
    return None if latest is None else latest - dt.timedelta(seconds=IDLE_TTL_SECONDS)


def _as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime | None) -> Column:
    return utc_literal(as_of or last_cache_write(spark, data_dir))


def metrics_api_get(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None, requests: DataFrame | None = None) -> DataFrame:
    """Live cached metrics for the requested (entity, id) pairs; by default every entity in
    the lifetime totals store is requested."""
    if requests is None:
        requests = read_table(spark, data_dir, "metric_totals").select(
            F.col("entity_type").alias("entity"), F.col("entity_id").alias("id")
        )
    return SV.get_metrics(_cache(spark, data_dir), requests, _as_of(spark, data_dir, as_of))


def metrics_api_list(spark: SparkSession, data_dir: str, entity: str = "driver", as_of: dt.datetime | None = None) -> DataFrame:
    return SV.list_keys(_cache(spark, data_dir), entity, _as_of(spark, data_dir, as_of))


def metrics_api_count(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return SV.count_keys(_cache(spark, data_dir), _as_of(spark, data_dir, as_of))


def purge_expired_cache(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None, table_dir: str | None = None) -> DataFrame:
    """Write the entries live at ``as_of`` as the new cache table and return it."""
    kept = SV.purge_expired(_cache(spark, data_dir), _as_of(spark, data_dir, as_of))
    target = table_dir or os.path.join(run_dir(spark, "purge_expired_cache"), "cache")
    kept.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def cache_drift_audit(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return SV.drift_audit(
        _cache(spark, data_dir), read_table(spark, data_dir, "metric_totals"), _as_of(spark, data_dir, as_of)
    )

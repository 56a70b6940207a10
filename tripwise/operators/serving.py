"""Queries over the expiring serving cache (metric_key, value JSON, expires_at).

A cache entry is live at ``as_of`` when it never expires (NULL) or ``as_of <= expires_at``.
Lookups are filters and a semi join on metric_key; listings are prefix filters that Parquet
can push down. Nothing is ordered or collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.functions.coerce import optional_number, whole_count
from tripwise.operators.joins import DEFAULT_BROADCAST_LIMIT, prepare_lookup
from tripwise.operators.messages import CACHE_SCHEMA, with_message


def is_live(as_of: Column) -> Column:
    return F.col("expires_at").isNull() | (as_of <= F.col("expires_at"))


def live_entries(cache: DataFrame, as_of: Column) -> DataFrame:
    return cache.filter(is_live(as_of))


def key_entity(metric_key: Column) -> Column:
    """Entity type of a key: the text before its first ':'; NULL when there is none."""
    return F.when(F.instr(metric_key, ":") > 0, F.substring_index(metric_key, ":", 1))


def get_metrics(
    cache: DataFrame,
    requests: DataFrame,
    as_of: Column,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Live cached metrics of the requested (entity, id) pairs; absent, expired and
    undecodable keys give no row; repeated requests answer once."""
    keys = requests.select(F.concat(F.col("entity"), F.lit(":"), F.col("id")).alias("metric_key")).distinct()
    hits = live_entries(cache, as_of).join(prepare_lookup(keys, broadcast_limit), "metric_key", "left_semi")
    msg = F.col("_msg")
    decoded = with_message(hits, CACHE_SCHEMA).filter(msg.isNotNull())
    return decoded.select(
        "metric_key",
        whole_count(optional_number(msg["trip_count"])).alias("trip_count"),
        optional_number(msg["avg_duration"]).alias("avg_duration"),
        optional_number(msg["total_distance"]).alias("total_distance"),
        optional_number(msg["total_revenue"]).alias("total_revenue"),
    )


def list_keys(cache: DataFrame, entity: str, as_of: Column) -> DataFrame:
    """Live keys of one entity type: exact, case-sensitive prefix ``entity + ':'``."""
    return live_entries(cache, as_of).filter(F.col("metric_key").startswith(entity + ":")).select("metric_key")


def count_keys(cache: DataFrame, as_of: Column) -> DataFrame:
    """Number of live keys per entity type (keys without ':' are left out)."""
    typed = live_entries(cache, as_of).select(key_entity(F.col("metric_key")).alias("entity_type"))
    return typed.filter(F.col("entity_type").isNotNull()).groupBy("entity_type").agg(
        F.count(F.lit(1)).alias("key_count")
    )


def purge_expired(cache: DataFrame, as_of: Column) -> DataFrame:
    """Entries still live at ``as_of``, unchanged (values kept even when not JSON)."""
    return live_entries(cache, as_of).select("metric_key", "value", "expires_at")


def drift_audit(cache: DataFrame, totals: DataFrame, as_of: Column) -> DataFrame:
    """Full outer comparison of live, decodable cache entries with the lifetime store."""
    msg = F.col("_msg")
    cached = (
        with_message(live_entries(cache, as_of), CACHE_SCHEMA)
        .filter(msg.isNotNull())
        .select(
            "metric_key",
            whole_count(optional_number(msg["trip_count"])).alias("cache_trip_count"),
            optional_number(msg["total_revenue"]).alias("cache_revenue"),
            F.lit(True).alias("in_cache"),
        )
    )
    table = totals.select(
        "metric_key",
        F.col("trip_count").cast("long").alias("table_trip_count"),
        F.col("total_revenue").alias("table_revenue"),
        F.lit(True).alias("in_table"),
    )
    joined = cached.join(table, "metric_key", "full_outer")
    return joined.select(
        "metric_key",
        F.coalesce("in_cache", F.lit(False)).alias("in_cache"),
        F.coalesce("in_table", F.lit(False)).alias("in_table"),
        "cache_trip_count",
        "table_trip_count",
        "cache_revenue",
        "table_revenue",
        (F.col("table_trip_count") - F.col("cache_trip_count")).alias("trip_count_diff"),
        (F.col("table_revenue") - F.col("cache_revenue")).alias("revenue_diff"),
    )

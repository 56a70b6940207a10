"""Idle-gap sessions over window-result writes: the expiring serving view, passenger
activity sessions and the day-by-day snapshot fold.

A key's writes form one session until a gap of more than 24 hours (exactly 24 hours
continues it). Writes are first reduced to one summary row per key and UTC day with a
partial hash aggregate. All writes of one day lie within 24 hours of each other, so a day
never splits a session; sessions are then found with a window over at most one row per
day per key. A key with millions of writes therefore costs one row per day after the
first, skew-proof aggregation, and no task ever holds a key's raw writes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.schemas import IDLE_TTL_SECONDS

_DAY_MICROS = 86_400 * 1_000_000


def _gap(seconds: int) -> Column:
    return F.expr(f"INTERVAL {int(seconds)} SECONDS")


def day_summaries(writes: DataFrame, keys: list[str], ts: str = "ts") -> DataFrame:
    """One row per key and UTC day: first and last write, write count and summed metrics.

    ``writes`` carries trip_count, avg_duration, total_distance, total_revenue per write.
    """
    day = F.floor(F.unix_micros(F.col(ts)) / F.lit(_DAY_MICROS)).alias("day_no")
    return (
        writes.filter(F.col(ts).isNotNull())
        .groupBy(*keys, day)
        .agg(
            F.min(ts).alias("first_write"),
            F.max(ts).alias("last_write"),
            F.count(F.lit(1)).alias("writes"),
            F.sum("trip_count").alias("trip_count"),
            F.sum(F.col("avg_duration") * F.col("trip_count")).alias("weighted_duration"),
            F.sum("total_distance").alias("total_distance"),
            F.sum("total_revenue").alias("total_revenue"),
        )
    )


def merge_day_summaries(days: DataFrame, keys: list[str]) -> DataFrame:
    """Combine day summaries of the same key and day (from several batches) into one row."""
    return days.groupBy(*keys, "day_no").agg(
        F.min("first_write").alias("first_write"),
        F.max("last_write").alias("last_write"),
        F.sum("writes").alias("writes"),
        F.sum("trip_count").alias("trip_count"),
        F.sum("weighted_duration").alias("weighted_duration"),
        F.sum("total_distance").alias("total_distance"),
        F.sum("total_revenue").alias("total_revenue"),
    )


def sessions_from_days(days: DataFrame, keys: list[str], gap_seconds: int = IDLE_TTL_SECONDS) -> DataFrame:
    """Sessions from day summaries (one row per key and day)."""
    order = Window.partitionBy(*keys).orderBy("day_no")
    prev_last = F.lag("last_write").over(order)
    new_session = F.when(prev_last.isNull() | (F.col("first_write") > prev_last + _gap(gap_seconds)), 1).otherwise(0)
    numbered = days.withColumn("_new", new_session).withColumn(
        "session_no", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(*keys, "session_no").agg(
        F.min("first_write").alias("session_start"),
        F.max("last_write").alias("session_end"),
        F.sum("writes").alias("writes"),
        F.sum("trip_count").alias("trip_count"),
        F.sum("weighted_duration").alias("weighted_duration"),
        F.sum("total_distance").alias("total_distance"),
        F.sum("total_revenue").alias("total_revenue"),
    )


def sessions(writes: DataFrame, keys: list[str], ts: str = "ts", gap_seconds: int = IDLE_TTL_SECONDS) -> DataFrame:
    """One row per key and session: session_no (1 = oldest), first/last write, sums."""
    return sessions_from_days(day_summaries(writes, keys, ts), keys, gap_seconds)


def current_sessions(per_session: DataFrame, keys: list[str], as_of: Column, ttl_seconds: int = IDLE_TTL_SECONDS) -> DataFrame:
    """Serving rows: each key's latest session, kept while ``as_of <= last write + ttl``."""
    latest = Window.partitionBy(*keys)
    current = per_session.withColumn("_last", F.max("session_no").over(latest)).filter(
        F.col("session_no") == F.col("_last")
    )
    expires = F.col("session_end") + _gap(ttl_seconds)
    avg = F.coalesce(
        F.when(F.col("trip_count") != 0, F.col("weighted_duration") / F.col("trip_count")), F.lit(0.0)
    )
    return current.filter(as_of <= expires).select(
        F.concat_ws(":", *keys).alias("metric_key"),
        *keys,
        F.col("trip_count").cast("long").alias("trip_count"),
        avg.alias("avg_duration"),
        "total_distance",
        "total_revenue",
        F.col("session_end").alias("last_write"),
        expires.alias("expires_at"),
    )


def expiring_metrics(
    writes: DataFrame,
    as_of: Column,
    keys: tuple[str, str] = ("entity_type", "entity_id"),
    ts: str = "ts",
    ttl_seconds: int = IDLE_TTL_SECONDS,
) -> DataFrame:
    """Live serving rows at ``as_of``: totals of each key's current session.

    Writes after ``as_of`` are ignored. A key is live while ``as_of <= last_write + ttl``;
    expired keys give no row. The average is count-weighted and 0 for a zero count.
    """
    keys = list(keys)
    upto = writes.filter(F.col(ts) <= as_of)
    return current_sessions(sessions(upto, keys, ts, ttl_seconds), keys, as_of, ttl_seconds)


def activity_sessions(writes: DataFrame, key: str, ts: str = "ts", gap_seconds: int = IDLE_TTL_SECONDS) -> DataFrame:
    """Sessions per key: first and last write, number of writes and summed trip_count."""
    s = sessions(writes, [key], ts, gap_seconds)
    return s.select(
        key,
        "session_start",
        "session_end",
        F.col("writes").cast("long").alias("writes"),
        F.col("trip_count").cast("long").alias("trip_count"),
    )


SNAPSHOT_COLUMNS = (
    "entity_type",
    "entity_id",
    "lifetime_trip_count",
    "lifetime_revenue",
    "session_trip_count",
    "session_revenue",
    "last_write",
)


def snapshot_all_at_once(writes: DataFrame, ts: str = "ts", gap_seconds: int = IDLE_TTL_SECONDS) -> DataFrame:
    """Final snapshot from the whole history in one distributed pass."""
    keys = ["entity_type", "entity_id"]
    s = sessions(writes, keys, ts, gap_seconds)
    w = Window.partitionBy(*keys)
    ranked = s.withColumn("_last", F.max("session_no").over(w)).withColumn(
        "_life_count", F.sum("trip_count").over(w)
    ).withColumn("_life_rev", F.sum("total_revenue").over(w))
    return ranked.filter(F.col("session_no") == F.col("_last")).select(
        *keys,
        F.col("_life_count").cast("long").alias("lifetime_trip_count"),
        F.col("_life_rev").alias("lifetime_revenue"),
        F.col("trip_count").cast("long").alias("session_trip_count"),
        F.col("total_revenue").alias("session_revenue"),
        F.col("session_end").alias("last_write"),
    )


def fold_day(previous: DataFrame | None, day_writes: DataFrame, ts: str = "ts", gap_seconds: int = IDLE_TTL_SECONDS) -> DataFrame:
    """Fold one UTC day of writes into the previous snapshot (None for the first day).

    The day's writes reduce to one summary per key (they never span a 24-hour gap). A key
    whose first write of the day comes more than ``gap_seconds`` after its last write
    starts a new session; otherwise the day's totals extend the current session.
    """
    keys = ["entity_type", "entity_id"]
    day = day_writes.groupBy(*keys).agg(
        F.min(ts).alias("d_first"),
        F.max(ts).alias("d_last"),
        F.sum("trip_count").alias("d_count"),
        F.sum("total_revenue").alias("d_revenue"),
    )
    if previous is None:
        return day.select(
            *keys,
            F.col("d_count").cast("long").alias("lifetime_trip_count"),
            F.col("d_revenue").alias("lifetime_revenue"),
            F.col("d_count").cast("long").alias("session_trip_count"),
            F.col("d_revenue").alias("session_revenue"),
            F.col("d_last").alias("last_write"),
        )
    joined = previous.join(day, keys, "full_outer")
    has_day = F.col("d_first").isNotNull()
    has_prev = F.col("last_write").isNotNull()
    restart = has_day & (~has_prev | (F.col("d_first") > F.col("last_write") + _gap(gap_seconds)))
    zero = F.lit(0)
    return joined.select(
        *keys,
        (F.coalesce("lifetime_trip_count", zero) + F.coalesce("d_count", zero)).cast("long").alias("lifetime_trip_count"),
        (F.coalesce("lifetime_revenue", F.lit(0.0)) + F.coalesce("d_revenue", F.lit(0.0))).alias("lifetime_revenue"),
        F.when(~has_day, F.col("session_trip_count"))
        .when(restart, F.col("d_count"))
        .otherwise(F.col("session_trip_count") + F.col("d_count"))
        .cast("long")
        .alias("session_trip_count"),
        F.when(~has_day, F.col("session_revenue"))
        .when(restart, F.col("d_revenue"))
        .otherwise(F.col("session_revenue") + F.col("d_revenue"))
        .alias("session_revenue"),
        F.greatest("last_write", "d_last").alias("last_write"),
    )

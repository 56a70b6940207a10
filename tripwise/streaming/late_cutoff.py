"""Start-time windows with a lateness bound.

A window closes when the first trip arrives that started at least ``bound`` after the window's end;
trips of the window that arrive later are late. Closing times follow from the stored arrival times
alone, so the order and the micro-batches in which trips are read change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.operators import windows as W
from tripwise.operators.joins import prepare_lookup
from tripwise.operators.trips import fan_out, normalized_enriched_trips
from tripwise.schemas import MEASURES, WINDOW_SECONDS

KEYS = ["entity_type", "entity_id"]


def _window_start(time: Column) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / WINDOW_SECONDS) * WINDOW_SECONDS)


def mark_late(trips: DataFrame, bound: str) -> DataFrame:
    """Trips with a start time, their ``window_start``, and whether they are ``late``.

    The closing times are ordered in one task, which holds one row per 5 minutes of history.
    """
    timed = trips.filter(F.col("start_time").isNotNull()).withColumn("window_start", _window_start(F.col("start_time")))
    # A trip closes all windows that end at or before this time.
    closed_to = _window_start(F.col("start_time") - F.expr(f"INTERVAL {bound}"))
    arrivals = timed.groupBy(closed_to.alias("at")).agg(F.min("arrival_ts").alias("arrival")).withColumn(
        "closing", F.lit(None).cast("timestamp"))
    ends = timed.select("window_start").distinct().select(
        (F.col("window_start") + F.expr(f"INTERVAL {WINDOW_SECONDS} SECONDS")).alias("at"),
        F.lit(None).cast("timestamp").alias("arrival"), F.col("window_start").alias("closing"))
    from_here = Window.orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    closings = arrivals.unionByName(ends).withColumn("closes_at", F.min("arrival").over(from_here)).filter(
        F.col("closing").isNotNull()).select(F.col("closing").alias("window_start"), "closes_at")
    late = F.coalesce(F.col("arrival_ts") > F.col("closes_at"), F.lit(False))
    return timed.join(prepare_lookup(closings), "window_start").withColumn("late", late).drop("closes_at")


def late_trip_report(trips: DataFrame, bound: str) -> DataFrame:
    """Per start-time window: its trips, and how many of them are late."""
    return mark_late(trips.select("start_time", "arrival_ts"), bound).groupBy("window_start").agg(
        F.count("*").alias("trips"), F.sum(F.col("late").cast("long")).alias("dropped_trips")
    ).select("window_start", (F.col("window_start") + F.expr(f"INTERVAL {WINDOW_SECONDS} SECONDS")).alias("window_end"),
             "trips", "dropped_trips")


def windows_without_late_trips(trips: DataFrame, drivers: DataFrame, bound: str) -> DataFrame:
    """Metrics per entity and start-time window over the trips that are not late."""
    kept = mark_late(trips, bound).filter(~F.col("late"))
    records = fan_out(normalized_enriched_trips(kept, drivers), ("start_time", *MEASURES))
    return W.window_metrics(records, KEYS, time_col="start_time")

"""Tumbling-window trip metrics: trip count, average duration, total distance, total revenue
and earliest start time per key and window.

Windows are epoch-aligned and half-open (a time on a boundary opens the later window), as
Spark's ``window()`` defines them. The same plan serves a batch table and a watermarked
stream. Aggregation is a partial hash aggregate before the shuffle, so one very hot key
costs one partial row per task, not one row per trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.schemas import WINDOW


def metric_aggregates(earliest: str | None = "start_time") -> list[Column]:
    """The shared reducer: a count, three sums and (optionally) the earliest start."""
    aggs = [
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("duration_min").alias("total_duration"),
        F.sum("distance_km").alias("total_distance"),
        F.sum("price").alias("total_revenue"),
    ]
    if earliest:
        aggs.append(F.min(earliest).alias("start_time"))
    return aggs


def finish_metrics(df: DataFrame, keys: list[str], with_window: bool = True, earliest: bool = True) -> DataFrame:
    """Turn accumulated sums into the published columns (avg = total duration / count)."""
    cols = list(keys)
    if with_window:
        cols += [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]
    cols += [
        F.col("trip_count"),
        (F.col("total_duration") / F.col("trip_count")).alias("avg_duration"),
        F.col("total_distance"),
        F.col("total_revenue"),
    ]
    if earliest:
        cols.append(F.col("start_time"))
    return df.select(*cols)


def window_metrics(records: DataFrame, keys: list[str], time_col: str = "start_time", duration: str = WINDOW) -> DataFrame:
    """Metrics per ``keys`` and tumbling window over ``time_col``.

    Records whose ``time_col`` is NULL belong to no window. ``start_time`` in the output is
    the earliest non-null start time of the window's records.
    """
    grouped = records.filter(F.col(time_col).isNotNull()).groupBy(*keys, F.window(time_col, duration).alias("window"))
    return finish_metrics(grouped.agg(*metric_aggregates()), keys)


def lifetime_metrics(records: DataFrame, keys: list[str]) -> DataFrame:
    """Totals per key over all records, timed or not."""
    agg = records.groupBy(*keys).agg(*metric_aggregates(earliest=None))
    return finish_metrics(agg, keys, with_window=False, earliest=False)

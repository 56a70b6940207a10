"""Two-level aggregation: merge window results into coarser totals.

Window results carry a count and a count-weighted mean, so merging adds counts and totals
and re-weights the mean: ``avg = sum(avg * count) / sum(count)``. The merge is commutative
and associative, so it gives the same totals whatever the order or batching of its input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def merged_aggregates() -> list[Column]:
    return [
        F.sum("trip_count").alias("trip_count"),
        F.sum(F.col("avg_duration") * F.col("trip_count")).alias("_weighted_duration"),
        F.sum("total_distance").alias("total_distance"),
        F.sum("total_revenue").alias("total_revenue"),
    ]


def weighted_average(zero_count_avg: Column | None = None) -> Column:
    """avg_duration from merged sums; ``zero_count_avg`` when the merged count is 0
    (NULL for the lifetime store, 0 for the serving view)."""
    avg = F.try_divide(F.col("_weighted_duration"), F.col("trip_count").cast("double"))
    avg = F.when(F.col("trip_count") != 0, avg)
    if zero_count_avg is not None:
        avg = F.coalesce(avg, zero_count_avg)
    return avg


def merge_metrics(results: DataFrame, keys: list[str], zero_count_avg: Column | None = None) -> DataFrame:
    """Merge window results (trip_count, avg_duration, total_distance, total_revenue) per key."""
    agg = results.groupBy(*keys).agg(*merged_aggregates())
    return agg.select(
        *keys,
        F.col("trip_count").cast("long").alias("trip_count"),
        weighted_average(zero_count_avg).alias("avg_duration"),
        "total_distance",
        "total_revenue",
    )


def upsert_totals(current: DataFrame, increments: DataFrame) -> DataFrame:
    """Apply decoded window increments to a lifetime totals table.

    ``current`` has entity_type, entity_id, trip_count, avg_duration, total_distance,
    total_revenue and is unique on (entity_type, entity_id). Keys without increments keep
    their stored row exactly; new keys are inserted; for the others counts and totals add
    up and the average is re-weighted (a NULL stored average counts as 0). One shuffle:
    the union is aggregated by key, partial aggregation first.
    """
    stored = ("trip_count", "avg_duration", "total_distance", "total_revenue")
    cur = current.select(
        "entity_type",
        "entity_id",
        F.coalesce(F.col("trip_count").cast("long"), F.lit(0)).alias("trip_count"),
        F.coalesce("avg_duration", F.lit(0.0)).alias("avg_duration"),
        F.coalesce("total_distance", F.lit(0.0)).alias("total_distance"),
        F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"),
        F.struct(*[F.col(c).alias(c) for c in stored]).alias("_stored"),
        F.lit(0).alias("_increment"),
    )
    inc = increments.select(
        "entity_type",
        "entity_id",
        F.col("trip_count").cast("long").alias("trip_count"),
        "avg_duration",
        "total_distance",
        "total_revenue",
        F.lit(None).cast(cur.schema["_stored"].dataType).alias("_stored"),
        F.lit(1).alias("_increment"),
    )
    agg = cur.unionByName(inc).groupBy("entity_type", "entity_id").agg(
        *merged_aggregates(),
        F.sum("_increment").alias("_increments"),
        F.max("_stored").alias("_stored"),
    )
    unchanged = F.col("_increments") == 0
    return agg.select(
        F.concat_ws(":", "entity_type", "entity_id").alias("metric_key"),
        "entity_type",
        "entity_id",
        F.when(unchanged, F.col("_stored.trip_count").cast("long")).otherwise(F.col("trip_count").cast("long")).alias("trip_count"),
        F.when(unchanged, F.col("_stored.avg_duration")).otherwise(weighted_average()).alias("avg_duration"),
        F.when(unchanged, F.col("_stored.total_distance")).otherwise(F.col("total_distance")).alias("total_distance"),
        F.when(unchanged, F.col("_stored.total_revenue")).otherwise(F.col("total_revenue")).alias("total_revenue"),
    )

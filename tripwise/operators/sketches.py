"""Approximate summaries with mergeable sketches (partial aggregation before the shuffle).

HyperLogLog++ (``approx_count_distinct``) for distinct passengers and the Greenwald-Khanna
style quantile summary of ``percentile_approx`` for fares and arrival delays. Both merge
per-task sketches, so a hot key costs one sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.operators.trips import zone_label

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
QUANTILES = [0.5, 0.9, 0.99]


def approx_distinct_passengers(trips: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct passengers per start zone and UTC day."""
    rows = trips.filter(F.col("start_time").isNotNull() & F.col("passenger_id").isNotNull())
    return rows.groupBy(zone_label(F.col("start_location_id")).alias("h3_region"), F.to_date("start_time").alias("day")).agg(
        F.approx_count_distinct("passenger_id", rsd).alias("passengers")
    )


def price_quantiles(priced: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per vehicle type: exact count and approximate p50, p90, p99 of finite prices."""
    finite = priced.filter(
        F.col("price").isNotNull() & ~F.isnan("price") & (F.abs("price") != F.lit(float("inf")))
    )
    q = F.percentile_approx("price", QUANTILES, accuracy)
    agg = finite.groupBy("vehicle_type").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    return agg.select("vehicle_type", "trips", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def arrival_delay_quantiles(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per UTC day of arrival: trips and approximate quantiles of arrival delay in seconds."""
    timed = trips.filter(F.col("start_time").isNotNull()).select(
        F.to_date("arrival_ts").alias("day"),
        ((F.unix_micros("arrival_ts") - F.unix_micros("start_time")) / F.lit(1_000_000.0)).alias("delay_s"),
    )
    q = F.percentile_approx("delay_s", QUANTILES, accuracy)
    agg = timed.groupBy("day").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    return agg.select("day", "trips", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50_s", "p90_s", "p99_s"))])


def heavy_hitters(trips: DataFrame, share: float = 0.01) -> DataFrame:
    """Drivers holding at least ``share`` of all trips, with their trip counts.

    Counts per driver come from a partial + final hash aggregate, so they are exact (an
    exact count is within any allowed estimation error); the total is one scalar.
    """
    total = trips.count()
    counts = trips.groupBy(F.coalesce("driver_id", F.lit("unknown")).alias("driver_id")).agg(
        F.count(F.lit(1)).alias("trips_estimate")
    )
    return counts.filter(F.col("trips_estimate") >= F.lit(share * total))

"""Reports, sketches, models and replay jobs over the trips export."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.operators import backfill as B
from tripwise.operators import models as M
from tripwise.operators import reports as R
from tripwise.operators import sketches as S
from tripwise.operators import timelines as TL
from tripwise.operators import trips as T
from tripwise.operators.warehouse import TripWarehouse, load_warehouse
from tripwise.plans.trip_metrics import _trips, normalize_trips, passenger_totals
from tripwise.schemas import TRIPS
from tripwise.session import run_dir, utc_literal
from tripwise.sources.jsonl import append_jsonl, read_jsonl
from tripwise.sources.streams import date_files_in_order
from tripwise.sources.tables import read_table


def driver_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.driver_daily_activity(normalize_trips(spark, data_dir))


def driver_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.driver_utilisation(_trips(spark, data_dir))


def zone_repositioning(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.zone_repositioning(_trips(spark, data_dir))


def zone_supply_demand(spark: SparkSession, data_dir: str, max_wait_minutes: int = 60) -> DataFrame:
    """Pickups and waiting drivers per zone and 5-minute window."""
    return TL.zone_supply_demand(_trips(spark, data_dir), max_wait_minutes)


def warehouse_load(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Load the trips export into a warehouse, one arrival day at a time, and return its trips table.

    With the same ``folder`` a later call adds only trips that are not there yet."""
    warehouse = TripWarehouse(spark, folder or run_dir(spark, "warehouse_load"))
    return load_warehouse(warehouse, _trips(spark, data_dir), read_table(spark, data_dir, "drivers"))


def passenger_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.passenger_retention(_trips(spark, data_dir))


def fare_outliers(spark: SparkSession, data_dir: str, limit: float = 5.0) -> DataFrame:
    """Trips that cost far more or less than trips of the same length and vehicle type."""
    trips = T.with_vehicle_type(_trips(spark, data_dir), T.driver_dimension(read_table(spark, data_dir, "drivers")))
    return R.fare_outliers(trips, limit)


def vehicle_type_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily metrics by each driver's current vehicle type and by the type at the trip's start."""
    return R.vehicle_type_restatement(_trips(spark, data_dir), read_table(spark, data_dir, "drivers"))


def top_drivers_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return R.top_drivers_by_revenue(normalize_trips(spark, data_dir), k)


def passenger_top_spenders(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return R.top_spenders(passenger_totals(spark, data_dir), k)


def location_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.location_hour_profile(normalize_trips(spark, data_dir))


def unknown_driver_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.unknown_driver_share(_trips(spark, data_dir), read_table(spark, data_dir, "drivers"))


def approx_distinct_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_distinct_passengers(_trips(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    priced = T.with_vehicle_type(
        _trips(spark, data_dir).select("driver_id", "price"),
        T.driver_dimension(read_table(spark, data_dir, "drivers")),
    )
    return S.price_quantiles(priced)


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.arrival_delay_quantiles(_trips(spark, data_dir))


def heavy_hitter_drivers(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    return S.heavy_hitters(_trips(spark, data_dir), share)


def fare_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    priced = T.with_vehicle_type(
        _trips(spark, data_dir).select("driver_id", "price", "distance_km", "duration_min"),
        T.driver_dimension(read_table(spark, data_dir, "drivers")),
    )
    return M.fare_linear_fit(priced)


def demand_forecast(spark: SparkSession, data_dir: str, half_life_days: float = M.FORECAST_HALF_LIFE_DAYS) -> DataFrame:
    """Next-day trips per start zone and hour: exponentially weighted daily history."""
    timed = normalize_trips(spark, data_dir).filter(F.col("start_time").isNotNull())
    span = timed.agg(F.min(F.to_date("start_time")).alias("a"), F.max(F.to_date("start_time")).alias("b")).first()
    return M.demand_forecast(timed, span["a"], span["b"], half_life_days)


def trip_time_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.time_extent(_trips(spark, data_dir))


def trip_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = _trips(spark, data_dir)
    return B.time_buckets(trips, B.first_start(trips))


def trips_in_range(
    spark: SparkSession,
    data_dir: str,
    t0: dt.datetime = dt.datetime(2024, 3, 10),
    t1: dt.datetime = dt.datetime(2024, 3, 17),
) -> DataFrame:
    """Trips starting in [t0, t1) (UTC); defaults select one week."""
    return B.in_range(_trips(spark, data_dir), utc_literal(t0), utc_literal(t1))


def encode_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.encode_trips(_trips(spark, data_dir))


def publish_replay(messages: DataFrame, log_dir: str) -> None:
    """Write replay messages to a file-based raw log in publish order.

    Messages are range-partitioned on (bucket, start_time, trip_id) and sorted within each
    file, so file ``part-i`` holds a contiguous run of buckets that all precede those of
    ``part-i+1``; a file stream with one file per trigger replays them bucket by bucket.
    The range split is sampled, so no task holds more than a slice of the replay, and a
    bucket never becomes a folder of its own (a year of 5-minute buckets would be 100k).
    Streams take files by their time, so the files' times are set to follow their order; object
    stores that keep their own times need the files to be listed by name instead.
    """
    (
        messages.repartitionByRange("bucket", "start_time", "trip_id")
        .sortWithinPartitions("bucket", "start_time", "trip_id")
        .write.mode("errorifexists")
        .parquet(log_dir)
    )
    date_files_in_order(messages.sparkSession, log_dir)


def trip_replay_backfill(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Publish timed trips as JSON messages to a raw log bucket by bucket, then return the
    published messages (trip_id, bucket, value) in start-time order."""
    trips = _trips(spark, data_dir)
    messages = B.replay_messages(trips, B.first_start(trips))
    target = log_dir or os.path.join(run_dir(spark, "trip_replay_backfill"), "raw_log")
    publish_replay(messages, target)
    published = spark.read.parquet(target)
    return published.orderBy("start_time", "trip_id").select("trip_id", F.col("bucket").cast("long"), "value")


def jsonl_round_trip(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Append the trips as JSON lines to an empty folder and read them back."""
    target = folder or os.path.join(run_dir(spark, "jsonl_round_trip"), "trips_jsonl")
    append_jsonl(_trips(spark, data_dir), target)
    return read_jsonl(spark, target, TRIPS)


"""A trips table for analysts, loaded day by day, beside the history of the drivers.

Trips are partitioned by the day they started and, below it, the day they arrived. A load looks only at what its own
arrival day has left there before, so that it can be repeated, or completed after a stop, at any time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.operators.joins import DEFAULT_BROADCAST_LIMIT, prepare_lookup
from tripwise.schemas import TRIPS, UNKNOWN
from tripwise.session import utc_literal
from tripwise.streaming.runner import VersionedTable, folder_names

COLUMNS = [
    "trip_id", "start_day", "driver_id", "version_from", "vehicle_type", "passenger_id", "start_location_id", "end_location_id",
    "start_time", "duration_min", "distance_km", "price", "payment_type", "arrival_ts",
]


def driver_history(drivers: DataFrame) -> DataFrame:
    """One row per driver and stretch of time with the same vehicle type.

    ``version_from`` belongs to the stretch, ``version_to`` no longer; it is null for the current one. Of records with
    the same time only the greatest type counts.
    """
    recorded = drivers.groupBy("driver_id", "updated_at").agg(F.max("vehicle_type").alias("vehicle_type"))
    order = Window.partitionBy("driver_id").orderBy("updated_at")
    begins = (F.row_number().over(order) == 1) | ~F.col("vehicle_type").eqNullSafe(F.lag("vehicle_type").over(order))
    return recorded.withColumn("begins", begins).where("begins").select(
        "driver_id", "vehicle_type", F.col("updated_at").alias("version_from"), F.lead("updated_at").over(order).alias("version_to"))


class TripWarehouse:
    """The tables ``drivers`` and ``trips`` below a folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.trips_dir = spark, f"{folder.rstrip('/')}/trips"
        self.drivers = VersionedTable(spark, f"{folder.rstrip('/')}/drivers")

    def write_history(self, drivers: DataFrame) -> DataFrame:
        """Write the drivers' history anew; trips loaded from now on follow it."""
        self.drivers.commit(driver_history(drivers), (self.drivers.latest_version() or 0) + 1)
        return self.drivers.latest()

    def trips(self) -> DataFrame:
        """All trips loaded so far, with the day of their arrival."""
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRIPS.fields)
        schema = f"{fields}, version_from timestamp, vehicle_type string, start_day date, arrival_day date"
        if not folder_names(self.spark, self.trips_dir):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.trips_dir)

    def load_day(self, trips: DataFrame, history: DataFrame, day: dt.date) -> None:
        """Add the trips that arrived on ``day`` (UTC) and are not there yet, each with its driver's version at the start."""
        begin = dt.datetime.combine(day, dt.time())
        arrived = trips.where((F.col("arrival_ts") >= utc_literal(begin)) & (
            F.col("arrival_ts") < utc_literal(begin + dt.timedelta(days=1)))).dropDuplicates(["trip_id"])
        loaded = self.trips().where(F.col("arrival_day") == F.lit(day)).select("trip_id")
        versions = history.withColumnRenamed("driver_id", "recorded_driver")
        at_start = (F.col("driver_id") == F.col("recorded_driver")) & (F.col("start_time") >= F.col("version_from")) & (
            F.col("version_to").isNull() | (F.col("start_time") < F.col("version_to")))
        typed = arrived.join(loaded, "trip_id", "left_anti").join(versions, at_start, "left").select(
            *TRIPS.fieldNames(), "version_from", F.coalesce("vehicle_type", F.lit(UNKNOWN)).alias("vehicle_type"),
            F.to_date("start_time").alias("start_day"), F.lit(day).alias("arrival_day"))
        typed.hint("rebalance", "start_day").write.mode("append").partitionBy("start_day", "arrival_day").parquet(self.trips_dir)


def load_warehouse(
    warehouse: TripWarehouse, trips: DataFrame, drivers: DataFrame, broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Load every arrival day of ``trips``, oldest first, and return the trips table.

    Every day's join broadcasts the drivers' history anew, if all days together stay within ``broadcast_limit`` bytes."""
    # One row per day.
    days = sorted(r["day"] for r in trips.select(F.to_date("arrival_ts").alias("day")).distinct().collect())
    history = prepare_lookup(warehouse.write_history(drivers), broadcast_limit // max(1, len(days)))
    for day in days:
        warehouse.load_day(trips, history, day)
    return warehouse.trips().select(COLUMNS)

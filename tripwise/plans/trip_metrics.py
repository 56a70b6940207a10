"""Historical trip metrics from the trips export and the driver dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwise.operators import trips as T
from tripwise.operators import windows as W
from tripwise.operators.reports import entity_reconciliation
from tripwise.schemas import MEASURES
from tripwise.session import use_utc
from tripwise.sources.tables import read_table


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "trips")


def trips_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trips export with its declared schema, which every one of its files must have."""
    use_utc(spark)
    return read_table(spark, data_dir, "trips", every_file=True)


def driver_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per driver with the current (latest recorded) vehicle type."""
    use_utc(spark)
    return T.driver_dimension(read_table(spark, data_dir, "drivers"))


def normalize_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.normalize_trips(_trips(spark, data_dir))


def enrich_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.enrich_vehicle_type(_trips(spark, data_dir), read_table(spark, data_dir, "drivers"))


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.normalized_enriched_trips(_trips(spark, data_dir), read_table(spark, data_dir, "drivers"))


def entity_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.entity_fan_out(_trips(spark, data_dir), read_table(spark, data_dir, "drivers"))


def route_entity(spark: SparkSession, data_dir: str, entity: str = "vehicle_type") -> DataFrame:
    """The fan-out records of one entity type (default: vehicle type), tag removed."""
    return T.route_entity(entity_fan_out(spark, data_dir), entity)


def driver_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.window_metrics(normalize_trips(spark, data_dir), ["driver_id"])


def passenger_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.window_metrics(normalize_trips(spark, data_dir), ["passenger_id"])


def location_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.window_metrics(normalize_trips(spark, data_dir), ["h3_region"])


def vehicle_type_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.window_metrics(_enriched(spark, data_dir), ["vehicle_type"])


def hourly_vehicle_type_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.window_metrics(_enriched(spark, data_dir), ["vehicle_type"], duration="1 hour")


def _fanned(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.fan_out(_enriched(spark, data_dir), ("trip_id", "start_time", "arrival_ts", *MEASURES))


def all_entity_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entity grouping per 5-minute start window, as one grouped aggregation."""
    return W.window_metrics(_fanned(spark, data_dir), ["entity_type", "entity_id"])


def arrival_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity and 5-minute arrival window, untimed trips included (processing-time view)."""
    return W.window_metrics(_fanned(spark, data_dir), ["entity_type", "entity_id"], time_col="arrival_ts")


def lifetime_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.lifetime_metrics(_fanned(spark, data_dir), ["entity_type", "entity_id"])


def entity_totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return entity_reconciliation(lifetime_metrics(spark, data_dir))


def passenger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime totals per passenger over all normalised trips."""
    return W.lifetime_metrics(normalize_trips(spark, data_dir), ["passenger_id"])

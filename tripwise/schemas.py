"""Declared schemas and the entity table that drives every per-entity computation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TRIPS = StructType(
    [
        StructField("trip_id", LongType()),
        StructField("driver_id", StringType()),
        StructField("passenger_id", StringType()),
        StructField("start_location_id", IntegerType()),
        StructField("end_location_id", IntegerType()),
        StructField("start_time", TimestampType()),
        StructField("duration_min", DoubleType()),
        StructField("distance_km", DoubleType()),
        StructField("price", DoubleType()),
        StructField("payment_type", StringType()),
        StructField("arrival_ts", TimestampType()),
    ]
)

DRIVERS = StructType(
    [
        StructField("driver_id", StringType()),
        StructField("vehicle_type", StringType()),
        StructField("updated_at", TimestampType()),
    ]
)

RAW_LOG = StructType(
    [
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("arrival_ts", TimestampType()),
        StructField("value", StringType()),
    ]
)

TOPIC_LOG = StructType([StructField("topic", StringType())] + RAW_LOG.fields)

METRIC_TOTALS = StructType(
    [
        StructField("metric_key", StringType()),
        StructField("entity_type", StringType()),
        StructField("entity_id", StringType()),
        StructField("trip_count", IntegerType()),
        StructField("avg_duration", DoubleType()),
        StructField("total_distance", DoubleType()),
        StructField("total_revenue", DoubleType()),
    ]
)

CACHE_ENTRIES = StructType(
    [
        StructField("metric_key", StringType()),
        StructField("value", StringType()),
        StructField("expires_at", TimestampType()),
    ]
)

# Every table this library reads, with the schema it is declared to have.
TABLES = {
    "trips": TRIPS,
    "drivers": DRIVERS,
    "trip_messages": RAW_LOG,
    "enriched_messages": TOPIC_LOG,
    "aggregated_messages": TOPIC_LOG,
    "metric_totals": METRIC_TOTALS,
    "cache_entries": CACHE_ENTRIES,
}

MEASURES = ("duration_min", "distance_km", "price")
AGGREGATE_MEASURES = ("trip_count", "avg_duration", "total_distance", "total_revenue")


@dataclass(frozen=True)
class Entity:
    """One of the four groupings: its type name and the key field used on the wire."""

    name: str
    key_field: str


# The four entity types: name (topic suffix and key prefix) and the record field holding its id.
ENTITIES = (
    Entity("driver", "driver_id"),
    Entity("passenger", "passenger_id"),
    Entity("vehicle_type", "vehicle_type"),
    Entity("h3", "h3_region"),
)
ENTITY_NAMES = tuple(e.name for e in ENTITIES)
KEY_FIELD = {e.name: e.key_field for e in ENTITIES}

UNKNOWN = "unknown"
WINDOW = "5 minutes"
WINDOW_SECONDS = 300
IDLE_TTL_SECONDS = 86_400

# Output schema of a window result in long form.
WINDOW_METRICS_COLUMNS = (
    "entity_type",
    "entity_id",
    "window_start",
    "window_end",
    "trip_count",
    "avg_duration",
    "total_distance",
    "total_revenue",
    "start_time",
)

"""Jobs over the message logs: decoding, quarantine, de-duplication and data quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.operators import messages as MSG
from tripwise.operators import windows as W
from tripwise.operators.backfill import JSON_TIME_FORMAT
from tripwise.plans.trip_metrics import all_entity_window_metrics
from tripwise.schemas import ENTITIES, KEY_FIELD
from tripwise.session import use_utc
from tripwise.sources.tables import read_table


def _log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def decode_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return MSG.decode_raw_trips(_log(spark, data_dir, "trip_messages"))


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return MSG.rejected_trips(_log(spark, data_dir, "trip_messages"))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw trip messages per UTC day of arrival and rejection reason."""
    rejected = MSG.rejected_trips(_log(spark, data_dir, "trip_messages"))
    return rejected.groupBy(F.to_date("arrival_ts").alias("day"), "reason").agg(F.count(F.lit(1)).alias("messages"))


def lenient_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return MSG.lenient_measures(_log(spark, data_dir, "trip_messages"))


def dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the re-read removal: one row per distinct (partition, offset)."""
    return MSG.distinct_positions(_log(spark, data_dir, "trip_messages"))


def duplicate_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return MSG.duplicate_trips(_log(spark, data_dir, "trip_messages"))


def message_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return MSG.message_quality(_log(spark, data_dir, "trip_messages"))


def raw_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return MSG.raw_field_inventory(_log(spark, data_dir, "trip_messages"))


def parse_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return MSG.parse_enriched(_log(spark, data_dir, "enriched_messages"))


def earliest_start_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest parsable start time per entity over the enriched layer (order-independent)."""
    records = parse_enriched(spark, data_dir)
    return records.groupBy("entity_type", "entity_id").agg(F.min("start_time").alias("start_time"))


def enriched_window_metrics(records: DataFrame, entity: str) -> DataFrame:
    """Per entity id and 5-minute arrival window, from parsed enriched records."""
    key = KEY_FIELD[entity]
    keyed = records.withColumnRenamed("entity_id", key)
    return W.window_metrics(keyed, [key], time_col="arrival_ts")


def enriched_window_metrics_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of all four entity types per 5-minute arrival window, from the enriched layer."""
    return W.window_metrics(parse_enriched(spark, data_dir), ["entity_type", "entity_id"], time_col="arrival_ts")


def dispatch_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    return MSG.dispatch_aggregates(_log(spark, data_dir, "aggregated_messages"))


def decode_cache_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return MSG.decode_cache_entries(read_table(spark, data_dir, "cache_entries"))


def window_result_value() -> Column:
    """Six-field JSON value of a window result, its key field named after the entity type."""
    value = None
    for e in ENTITIES:
        body = F.to_json(
            F.struct(
                F.col("entity_id").alias(e.key_field),
                F.col("trip_count"),
                F.col("avg_duration"),
                F.col("total_distance"),
                F.col("total_revenue"),
                F.col("start_time"),
            ),
            {"ignoreNullFields": "false", "timestampFormat": JSON_TIME_FORMAT},
        )
        cond = F.col("entity_type") == e.name
        value = F.when(cond, body) if value is None else value.when(cond, body)
    return value


def encode_window_results(results: DataFrame) -> DataFrame:
    """Window results as aggregate-layer messages: topic, entity id, window start, value."""
    return results.select(
        F.concat(F.lit("aggregated."), F.col("entity_type")).alias("topic"),
        "entity_id",
        "window_start",
        window_result_value().alias("value"),
    )


def encode_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode_window_results(all_entity_window_metrics(spark, data_dir))

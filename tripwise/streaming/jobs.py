"""Named streaming jobs over the stored logs: each reads its table as a stream, runs the
job to the end of the available input with its own checkpoint under the shared folder,
and returns what the job wrote."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripwise.operators import trips as T
from tripwise.operators.messages import POSITION, TOPIC_POSITION, parse_enriched
from tripwise.plans.message_checks import window_result_value
from tripwise.schemas import KEY_FIELD, MEASURES, RAW_LOG, TOPIC_LOG, TRIPS
from tripwise.session import first_utc, run_dir, use_utc, utc_literal
from tripwise.sources.streams import folder_stream, table_stream
from tripwise.sources.tables import read_table
from tripwise.streaming import consumer, lifetime, preprocess
from tripwise.streaming.daily_flow import DailyFlow
from tripwise.streaming.late_cutoff import late_trip_report, windows_without_late_trips
from tripwise.streaming.log_audit import read_gaps, run_log_audit
from tripwise.streaming.runner import OffsetRanges, drain
from tripwise.streaming.window_jobs import publish_windows, read_feed, run_window_job

KEYS = ["entity_type", "entity_id"]
RAW_TOPIC = "trips_stream"
WINDOW_COLUMNS = ["window_start", "window_end", "trip_count", "avg_duration", "total_distance", "total_revenue", "start_time"]


def _dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    base = run_dir(spark, job)
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")


def enrich_trip_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocessing job over the raw trip log; returns the enriched layer it wrote."""
    use_utc(spark)
    out, ck = _dirs(spark, "enrich_trip_stream")
    raw = table_stream(spark, data_dir, "trip_messages")
    preprocess.run_preprocessing(spark, raw, read_table(spark, data_dir, "drivers"), out, ck)
    return preprocess.read_enriched(spark, out).select(*preprocess.ENRICHED_COLUMNS)


def dedup_redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw log, write each position once, return what was written. Positions already
    written are kept in files, so a stream of any length and order runs in bounded memory."""
    use_utc(spark)
    out, ck = _dirs(spark, "dedup_redelivered_messages")
    positions = OffsetRanges(spark, os.path.join(out, "positions"), POSITION, "partition int, offset bigint")
    messages = os.path.join(out, "messages")

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = positions.fresh(batch, batch_id)
        preprocess.write_batch_partition(fresh, messages, batch_id)
        fresh.unpersist()

    drain(table_stream(spark, data_dir, "trip_messages").writeStream.foreachBatch(write), ck)
    return spark.read.schema(RAW_LOG).parquet(messages).select("partition", "offset", "arrival_ts", "value")


def _entity_window_job(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    use_utc(spark)
    out, ck = _dirs(spark, f"{entity}_window_job")
    key = KEY_FIELD[entity]
    records = parse_enriched(table_stream(spark, data_dir, "enriched_messages"), entity, dedup=False)

    def encode(windows: DataFrame) -> DataFrame:
        return encode_window_messages(windows.withColumnRenamed(key, "entity_id").withColumn("entity_type", F.lit(entity)))

    layer = (os.path.join(os.path.dirname(out), "aggregated"), encode)
    run_window_job(spark, records.withColumnRenamed("entity_id", key), [key], out, ck, positions=TOPIC_POSITION, layer=layer)
    windows = publish_windows(spark, [key], out, layer=layer)
    return windows.select(key, *WINDOW_COLUMNS)


def driver_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _entity_window_job(spark, data_dir, "driver")


def passenger_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _entity_window_job(spark, data_dir, "passenger")


def vehicle_type_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _entity_window_job(spark, data_dir, "vehicle_type")


def location_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _entity_window_job(spark, data_dir, "h3")


def _trip_records(trips: DataFrame, drivers: DataFrame) -> DataFrame:
    return T.fan_out(T.normalized_enriched_trips(trips, drivers), ("trip_id", "start_time", "arrival_ts", *MEASURES))


def stream_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips read as a stream; one final row per entity and 5-minute arrival window."""
    use_utc(spark)
    out, ck = _dirs(spark, "stream_window_metrics")
    records = _trip_records(table_stream(spark, data_dir, "trips"), read_table(spark, data_dir, "drivers"))
    layer = (os.path.join(os.path.dirname(out), "aggregated"), encode_window_messages)
    run_window_job(spark, records, KEYS, out, ck, layer=layer)
    return publish_windows(spark, KEYS, out, layer=layer).select(*KEYS, *WINDOW_COLUMNS)


def running_window_feed(spark: SparkSession, data_dir: str, folder: str | None = None, every: str | None = None) -> DataFrame:
    """Windows of all four entities that the enriched log has moved past, as a never-ending job publishes them.

    Nothing has to vouch for complete input: a window closes when every partition of its topic has a
    later message. With the same ``folder`` a later call goes on where the last one stopped. With ``every`` the job
    keeps running beside the caller, and the result is what it has published so far."""
    use_utc(spark)
    base = folder or run_dir(spark, "running_window_feed")
    out = os.path.join(base, "out")
    records = parse_enriched(table_stream(spark, data_dir, "enriched_messages"), dedup=False, keep_skipped=True)
    run_window_job(spark, records, KEYS, out, os.path.join(base, "checkpoint"), positions=TOPIC_POSITION, every=every, closing=True,
                   layer=(os.path.join(base, "aggregated"), encode_window_messages))
    return read_window_feed(spark, base)


def read_window_feed(spark: SparkSession, folder: str) -> DataFrame:
    """What :func:`running_window_feed` has published in ``folder`` so far."""
    return read_feed(spark, KEYS, os.path.join(folder, "out")).select(*KEYS, "window_start", "window_end", "closed_at", *WINDOW_COLUMNS[2:])


def aggregate_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumer job over the aggregate topics; returns the lifetime totals it committed."""
    use_utc(spark)
    out, ck = _dirs(spark, "aggregate_sink_job")
    consumer.run_consumer(spark, table_stream(spark, data_dir, "aggregated_messages"), out, ck)
    return consumer.read_totals(spark, out)


def stream_serving_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumer job; returns its serving table read at the latest arrival time."""
    use_utc(spark)
    out, ck = _dirs(spark, "stream_serving_view")
    consumer.run_consumer(spark, table_stream(spark, data_dir, "aggregated_messages"), out, ck)
    as_of = first_utc(read_table(spark, data_dir, "aggregated_messages"), F.max("arrival_ts"))
    return consumer.read_serving(spark, out, as_of)


def stream_lifetime_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    out, ck = _dirs(spark, "stream_lifetime_metrics")
    raw = table_stream(spark, data_dir, "trip_messages")
    lifetime.run_lifetime_job(spark, raw, read_table(spark, data_dir, "drivers"), out, ck)
    return lifetime.read_lifetime(spark, out)


def encode_window_messages(windows: DataFrame, partitions: int = 3) -> DataFrame:
    """Window results as aggregate-layer messages without their offsets: topic, a partition chosen by
    entity id, arrival just after the window end, and the six-field JSON value."""
    return windows.select(
        F.concat(F.lit("aggregated."), F.col("entity_type")).alias("topic"),
        F.pmod(F.xxhash64("entity_id"), F.lit(partitions)).cast("int").alias("partition"),
        (F.col("window_end") + F.expr("INTERVAL 2 SECONDS")).alias("arrival_ts"),
        window_result_value().alias("value"),
    )


def end_to_end_trip_metrics(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Raw trip log -> preprocessing -> arrival-window job -> aggregate layer -> consumer.

    Every stage is a checkpointed stream writing files the next stage reads as a stream.
    Returns the lifetime totals; the serving table sits beside them in the consumer output. With the
    same ``folder`` a later call goes on from any stage at which the last one stopped, and adds what is new.
    """
    use_utc(spark)
    base = folder or run_dir(spark, "end_to_end_trip_metrics")
    out = {name: os.path.join(base, name) for name in ("pre", "windows", "aggregated", "consumer")}
    ck = {name: os.path.join(base, "checkpoints", name) for name in ("pre", "windows", "aggregated", "consumer")}
    raw = table_stream(spark, data_dir, "trip_messages")
    preprocess.run_preprocessing(spark, raw, read_table(spark, data_dir, "drivers"), out["pre"], ck["pre"])

    enriched_dir = os.path.join(out["pre"], "enriched")
    enriched_schema = preprocess.read_enriched(spark, out["pre"]).schema
    enriched_stream = folder_stream(spark, enriched_dir, enriched_schema).drop("batch")
    layer = (out["aggregated"], encode_window_messages)
    run_window_job(spark, enriched_stream, KEYS, out["windows"], ck["windows"], layer=layer)
    publish_windows(spark, KEYS, out["windows"], layer=layer)
    layer_schema = StructType([*TOPIC_LOG.fields, StructField("batch", StringType())])
    aggregated = folder_stream(spark, out["aggregated"], layer_schema).drop("batch")
    consumer.run_consumer(spark, aggregated, out["consumer"], ck["consumer"])
    return consumer.read_totals(spark, out["consumer"])


def daily_flow_run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The whole flow one day at a time, with an account of each day; resumes in the same ``folder``."""
    use_utc(spark)
    flow = DailyFlow(spark, folder or run_dir(spark, "daily_flow_run"))
    flow.run(read_table(spark, data_dir, "trip_messages"), read_table(spark, data_dir, "drivers"))
    return flow.accounts()


def log_gap_audit(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Messages lost from the raw, enriched and aggregated logs: the ranges read and what is missing between them."""
    use_utc(spark)
    base = folder or run_dir(spark, "log_gap_audit")
    logs = None
    for layer, name in (("raw", "trip_messages"), ("enriched", "enriched_messages"), ("aggregated", "aggregated_messages")):
        log = table_stream(spark, data_dir, name)
        topic = F.lit(RAW_TOPIC) if layer == "raw" else F.col("topic")
        rows = log.select(F.lit(layer).alias("layer"), topic.alias("topic"), "partition", "offset", "arrival_ts")
        logs = rows if logs is None else logs.unionByName(rows)
    run_log_audit(spark, logs, os.path.join(base, "out"), os.path.join(base, "checkpoint"))
    return read_gaps(spark, os.path.join(base, "out"))


def _arrived_trips(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """The trips as a stream wrote them, batch by batch."""
    use_utc(spark)
    out, ck = _dirs(spark, job)

    def write(batch: DataFrame, batch_id: int) -> None:
        preprocess.write_batch_partition(batch, out, batch_id)

    drain(table_stream(spark, data_dir, "trips").writeStream.foreachBatch(write), ck)
    return spark.read.schema(TRIPS).parquet(out).drop("batch")


def late_trip_cutoff_stream(spark: SparkSession, data_dir: str, bound: str = "1 hour") -> DataFrame:
    """Start-time windows per entity, without the trips that arrive after their window closed."""
    trips = _arrived_trips(spark, data_dir, "late_trip_cutoff_stream")
    windows = windows_without_late_trips(trips, read_table(spark, data_dir, "drivers"), bound)
    return windows.select(*KEYS, *WINDOW_COLUMNS)


def stream_late_trip_report(spark: SparkSession, data_dir: str, bound: str = "10 minutes") -> DataFrame:
    """Per start-time window, how many trips the lateness bound drops."""
    return late_trip_report(_arrived_trips(spark, data_dir, "stream_late_trip_report"), bound)


def served_metric_lookups(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Run the consumer, then look every entity of the totals store up in its serving table.

    Only writes up to ``as_of`` (default: the latest arrival) count."""
    use_utc(spark)
    out, ck = _dirs(spark, "served_metric_lookups")
    when = as_of or first_utc(read_table(spark, data_dir, "aggregated_messages"), F.max("arrival_ts"))
    arrived = table_stream(spark, data_dir, "aggregated_messages").filter(F.col("arrival_ts") <= utc_literal(when))
    consumer.run_consumer(spark, arrived, out, ck)
    return consumer.look_up(spark, out, read_table(spark, data_dir, "metric_totals").select("metric_key"), when)


def serving_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer; return lifetime and current-session metrics of every key ever written."""
    use_utc(spark)
    out, ck = _dirs(spark, "serving_states")
    consumer.run_consumer(spark, table_stream(spark, data_dir, "aggregated_messages"), out, ck)
    return consumer.read_states(spark, out)

"""Decode the three message logs and the serving cache into typed rows.

Every log row is (partition, offset, arrival_ts, value) plus a topic for the layered logs.
A log position repeated after a consumer restart is the same message, so every decoder
counts each position once. Decoding is a narrow projection (one ``from_json`` per row,
JVM-side); de-duplication happens after the projection so the shuffle carries the small
decoded columns instead of multi-kilobyte message texts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType, VariantType

from tripwise.functions.coerce import (
    aggregate_measure,
    is_json_integer,
    is_plain,
    iso_timestamp,
    json_type,
    lenient_measure,
    message_schema,
    optional_number,
    parse_object,
    strict_measure,
    variant_type,
    whole_count,
)
from tripwise.schemas import AGGREGATE_MEASURES, ENTITIES, KEY_FIELD, MEASURES, UNKNOWN

RAW_TRIP_SCHEMA = message_schema(
    ("driver_id", "passenger_id", "start_location_id", "start_time"),
    ("trip_id", *MEASURES),
)
ENRICHED_SCHEMA = message_schema((*[e.key_field for e in ENTITIES], "start_time"), MEASURES)
AGGREGATED_SCHEMA = message_schema((*[e.key_field for e in ENTITIES], "start_time"), AGGREGATE_MEASURES)
CACHE_SCHEMA = message_schema(("start_time",), AGGREGATE_MEASURES)

POSITION = ["partition", "offset"]
TOPIC_POSITION = ["topic", "partition", "offset"]

NOT_OBJECT = "not_object"
BAD_MEASURE = "bad_measure"


def distinct_positions(log: DataFrame, keys: list[str] = POSITION) -> DataFrame:
    """One row per log position.

    Re-reads of a position are identical copies of the whole row, so removing repeated
    rows removes repeated positions. Grouping on every column (``keys`` included) keeps
    this a partial + final hash aggregate, where de-duplicating on ``keys`` alone would
    need ``first()`` over text columns and fall back to sort-based aggregation.
    """
    missing = [k for k in keys if k not in log.columns]
    if missing:
        raise ValueError(f"position columns {missing} are not in the rows")
    return log.distinct()


def pinned(df: DataFrame, *columns) -> DataFrame:
    """Add ``columns``, evaluated exactly once per row.

    They are produced by a one-element generator. A filter or projection above cannot be
    pushed through a generator or merged into it, so a later condition on these columns
    reads them instead of re-evaluating (for example) a JSON parse inside the filter.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def pin_all(df: DataFrame) -> DataFrame:
    """The same rows, every column computed once below anything placed on top."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def with_message(log: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``value`` once into ``_msg``, pinned (see :func:`pinned`) so that it runs once per row whatever
    filters follow."""
    return pinned(log, parse_object(F.col("value"), schema).alias("_msg"))


def with_measures(log: DataFrame, schema: StructType, measures: tuple[str, ...], read: Callable[[Column, Column], Column]) -> DataFrame:
    """:func:`with_message`, with each of the ``measures`` as a number in ``_n_<field>``.

    ``read(variant, type)`` says what a measure is worth. Variants are slow to read, and nearly all measures are
    plain numbers, which every reading takes as they stand. So measures are parsed as text, and only a message with
    any other value is parsed again, into variants."""
    texts = StructType([StructField(f.name, StringType()) if f.name in measures else f for f in schema])
    variants = StructType([f for f in schema if f.name in measures])
    msg, exact = F.col("_msg"), F.col("_exact")
    plain = reduce(and_, (is_plain(msg[m]) for m in measures))
    parsed = pinned(with_message(log, texts), F.when(
        ~plain, F.from_json("value", variants, {"allowSingleQuotes": "false"})).alias("_exact"))
    typed = pinned(parsed, *[variant_type(exact[m]).alias(f"_t_{m}") for m in measures])
    return typed.select("*", *[
        F.when(exact.isNull(), F.coalesce(msg[m].try_cast("double"), F.lit(0.0))).otherwise(read(exact[m], F.col(f"_t_{m}"))).alias(f"_n_{m}")
        for m in measures])


def classify_raw_trips(log: DataFrame, keep_value: bool = False) -> DataFrame:
    """Decode every raw trip row (no de-duplication) and say why a row is rejected.

    Output: partition, offset, arrival_ts, [value], driver_id, passenger_id, h3_region,
    start_time, duration_min, distance_km, price, trip_id_json (variant) and ``reason``
    (NULL when accepted, else 'not_object' or 'bad_measure').
    """
    msg = F.col("_msg")
    bad = F.lit(False)
    for m in MEASURES:
        bad = bad | F.col(m).isNull()
    decoded = with_measures(log, RAW_TRIP_SCHEMA, MEASURES, strict_measure).select(
        *POSITION,
        "arrival_ts",
        *(["value"] if keep_value else []),
        msg.isNull().alias("_not_object"),
        F.coalesce(msg["driver_id"], F.lit(UNKNOWN)).alias("driver_id"),
        F.coalesce(msg["passenger_id"], F.lit(UNKNOWN)).alias("passenger_id"),
        F.coalesce(msg["start_location_id"], F.lit(UNKNOWN)).alias("h3_region"),
        iso_timestamp(msg["start_time"]).alias("start_time"),
        *[F.col(f"_n_{m}").alias(m) for m in MEASURES],
        msg["trip_id"].alias("trip_id_json"),
        msg["driver_id"].alias("driver_key"),
    )
    reason = F.when(F.col("_not_object"), F.lit(NOT_OBJECT)).when(bad, F.lit(BAD_MEASURE))
    return pin_all(decoded.withColumn("reason", reason).drop("_not_object"))


def decode_raw_trips(log: DataFrame) -> DataFrame:
    """Accepted raw trip messages as typed trips, one row per distinct position.

    Positions are de-duplicated before the accept filter: a filter on a de-duplicated
    column stays above the aggregate, so each message is decoded exactly once.
    """
    cols = [*POSITION, "arrival_ts", "driver_id", "passenger_id", "h3_region", "start_time", *MEASURES]
    decoded = distinct_positions(classify_raw_trips(log).select(*cols, "reason"))
    return decoded.filter(F.col("reason").isNull()).select(*cols)


def rejected_trips(log: DataFrame) -> DataFrame:
    """Quarantine: distinct positions that decoding rejects, value unchanged, with the reason.

    Only rejected rows carry their message text into the de-duplication shuffle."""
    classified = classify_raw_trips(log, keep_value=True).select(
        *POSITION, "arrival_ts", F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"), "reason"
    )
    return distinct_positions(classified).filter(F.col("reason").isNotNull())


def lenient_measures(log: DataFrame) -> DataFrame:
    """Lenient measure reading of every distinct JSON-object message: unreadable values give 0."""
    msg = F.col("_msg")
    decoded = with_measures(log, RAW_TRIP_SCHEMA, MEASURES, lenient_measure).filter(msg.isNotNull())
    out = decoded.select(*POSITION, *[F.col(f"_n_{m}").alias(m) for m in MEASURES])
    return distinct_positions(out)


def message_quality(log: DataFrame) -> DataFrame:
    """Hourly counts of accepted, not_object, bad_measure and re-read rows (by arrival hour)."""
    per_row = classify_raw_trips(log).select(
        *POSITION,
        F.date_trunc("hour", "arrival_ts").alias("hour"),
        F.coalesce("reason", F.lit("accepted")).alias("outcome"),
    )
    per_position = per_row.groupBy(*POSITION, "hour", "outcome").agg(F.count(F.lit(1)).alias("_rows"))
    outcome = per_position.groupBy("hour", "outcome").agg(
        F.count(F.lit(1)).alias("messages"), F.sum(F.col("_rows") - 1).alias("_rereads")
    )
    rereads = outcome.groupBy("hour").agg(F.sum("_rereads").alias("messages")).withColumn("outcome", F.lit("reread"))
    return (
        outcome.select("hour", "outcome", "messages")
        .unionByName(rereads.select("hour", "outcome", "messages"))
        .filter(F.col("messages") > 0)
        .withColumn("messages", F.col("messages").cast("long"))
    )


def duplicate_trips(log: DataFrame) -> DataFrame:
    """Trips whose id reached the log at two or more distinct positions."""
    msg = F.col("_msg")
    decoded = with_message(log, RAW_TRIP_SCHEMA).filter(msg.isNotNull() & is_json_integer(msg["trip_id"]))
    positions = distinct_positions(
        decoded.select(
            *POSITION,
            "arrival_ts",
            F.try_variant_get(msg["trip_id"], "$", "bigint").alias("trip_id"),
            F.sha2(F.col("value"), 256).alias("_payload"),
        )
    )
    report = positions.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
        (F.min("_payload") == F.max("_payload")).alias("same_payload"),
    )
    return report.filter(F.col("messages") >= 2)


def raw_field_inventory(log: DataFrame) -> DataFrame:
    """Top-level field names of JSON-object messages and their JSON value types, with counts."""
    fields = parse_object(F.col("value"), MapType(StringType(), VariantType()))
    pairs = F.transform(
        F.map_entries(fields),
        lambda e: F.struct(e["key"].alias("field"), json_type(e["value"]).alias("json_type")),
    )
    per_message = pinned(log.select(*POSITION, "value"), F.array_distinct(pairs).alias("_pairs")).drop("value").filter(F.col("_pairs").isNotNull())
    exploded = distinct_positions(per_message).select(F.inline("_pairs"))
    return exploded.groupBy("field", "json_type").agg(F.count(F.lit(1)).alias("messages"))


def _entity_from_topic(topic_col, layer: str):
    suffix = F.substring_index(topic_col, ".", -1)
    valid = F.lit(False)
    for e in ENTITIES:
        valid = valid | (topic_col == F.lit(f"{layer}.{e.name}"))
    return F.when(valid, suffix)


def _key_for(entity_type, msg):
    out = None
    for e in ENTITIES:
        branch = msg[e.key_field]
        out = F.when(entity_type == e.name, branch) if out is None else out.when(entity_type == e.name, branch)
    return out


def parse_enriched(log: DataFrame, entity: str | None = None, dedup: bool = True, keep_skipped: bool = False) -> DataFrame:
    """Enriched-layer records of the four entity topics (or one), typed, one per position.

    entity_id is the topic's key field as given, 'unknown' when absent or null. A record
    whose measure cannot be read strictly is dropped. With ``keep_skipped`` every row of the four
    topics is returned with a boolean ``decoded`` column instead.
    """
    if entity is not None:
        log = log.filter(F.col("topic") == F.lit(f"enriched.{entity}"))
    typed = log.withColumn("entity_type", _entity_from_topic(F.col("topic"), "enriched")).filter(
        F.col("entity_type").isNotNull()
    )
    msg = F.col("_msg")
    decoded = with_measures(typed, ENRICHED_SCHEMA, MEASURES, strict_measure)
    if not keep_skipped:
        decoded = decoded.filter(msg.isNotNull())
    out = decoded.select(
        *TOPIC_POSITION,
        "arrival_ts",
        "entity_type",
        F.coalesce(_key_for(F.col("entity_type"), msg), F.lit(UNKNOWN)).alias("entity_id"),
        iso_timestamp(msg["start_time"]).alias("start_time"),
        *[F.col(f"_n_{m}").alias(m) for m in MEASURES],
        *([msg.isNotNull().alias("_object")] if keep_skipped else []),
    )
    ok = F.col("_object") if keep_skipped else F.lit(True)
    for m in MEASURES:
        ok = ok & F.col(m).isNotNull()
    out = pin_all(out)
    out = out.withColumn("decoded", ok).drop("_object") if keep_skipped else out.filter(ok)
    return distinct_positions(out, TOPIC_POSITION) if dedup else out


def dispatch_aggregates(log: DataFrame, entity: str | None = None, dedup: bool = True, keep_skipped: bool = False) -> DataFrame:
    """Window-result messages of the four aggregate topics as one typed long stream.

    Skipped: other topics, non-objects, a missing or null key field, a non-numeric measure.
    Absent or null measures are 0. One row per distinct (topic, partition, offset).
    With ``keep_skipped`` every row of the four topics is returned with a boolean
    ``decoded`` column instead of dropping the undecodable ones.
    """
    if entity is not None:
        log = log.filter(F.col("topic") == F.lit(f"aggregated.{entity}"))
    typed = log.withColumn("entity_type", _entity_from_topic(F.col("topic"), "aggregated")).filter(
        F.col("entity_type").isNotNull()
    )
    msg = F.col("_msg")
    decoded = with_measures(typed, AGGREGATED_SCHEMA, AGGREGATE_MEASURES, aggregate_measure)
    if not keep_skipped:
        decoded = decoded.filter(msg.isNotNull())
    out = decoded.select(
        *TOPIC_POSITION,
        "arrival_ts",
        "entity_type",
        _key_for(F.col("entity_type"), msg).alias("entity_id"),
        *[(whole_count if m == "trip_count" else lambda x: x)(F.col(f"_n_{m}")).alias(m) for m in AGGREGATE_MEASURES],
        iso_timestamp(msg["start_time"]).alias("start_time"),
    )
    ok = F.col("entity_id").isNotNull()
    for m in AGGREGATE_MEASURES:
        ok = ok & F.col(m).isNotNull()
    out = pin_all(out)
    out = (out.withColumn("decoded", ok) if keep_skipped else out.filter(ok)).select(
        *TOPIC_POSITION,
        "arrival_ts",
        "entity_type",
        "entity_id",
        F.concat_ws(":", "entity_type", "entity_id").alias("metric_key"),
        "trip_count",
        "avg_duration",
        "total_distance",
        "total_revenue",
        "start_time",
        *(["decoded"] if keep_skipped else []),
    )
    return distinct_positions(out, TOPIC_POSITION) if dedup else out


def decode_cache_entries(cache: DataFrame) -> DataFrame:
    """Every serving-cache entry as typed metrics with its expiry; undecodable values flagged."""
    msg = F.col("_msg")
    has_sep = F.instr("metric_key", ":") > 0
    decoded = with_message(cache, CACHE_SCHEMA)
    return decoded.select(
        "metric_key",
        F.when(has_sep, F.substring_index("metric_key", ":", 1)).alias("entity_type"),
        F.when(has_sep, F.expr("substr(metric_key, instr(metric_key, ':') + 1)")).alias("entity_id"),
        msg.isNotNull().alias("decoded"),
        whole_count(optional_number(msg["trip_count"])).alias("trip_count"),
        optional_number(msg["avg_duration"]).alias("avg_duration"),
        optional_number(msg["total_distance"]).alias("total_distance"),
        optional_number(msg["total_revenue"]).alias("total_revenue"),
        iso_timestamp(msg["start_time"]).alias("start_time"),
        "expires_at",
    )

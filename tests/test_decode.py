"""Decoding raw trip messages: defaults, strict and lenient coercion, rejection reasons."""

import datetime as dt

import pytest

from tripwise.operators import messages as MSG

# Made up for the test: one well-formed message that each case changes in one place.
BASE = {
    "driver_id": '"d1"',
    "passenger_id": '"p1"',
    "start_location_id": "6",
    "start_time": '"2024-01-01T00:01:00"',
    "duration_min": "10",
    "distance_km": "2.5",
    "price": "15",
}


def message(**changes):
    fields = dict(BASE)
    for k, v in changes.items():
        if v is None:
            fields.pop(k, None)
        else:
            fields[k] = v
    return "{" + ", ".join(f'"{k}": {v}' for k, v in fields.items()) + "}"


def decode(spark, values):
    rows = [(0, i, dt.datetime(2024, 1, 1), v) for i, v in enumerate(values)]
    log = spark.createDataFrame(rows, "partition int, offset bigint, arrival_ts timestamp, value string")
    return {r["offset"]: r for r in MSG.classify_raw_trips(log).collect()}


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("null", 0.0), ('""', 0.0), ("false", 0.0), ("[]", 0.0), ("{}", 0.0), ("NaN", 0.0), ('"NaN"', 0.0),
        ('"2.5"', 2.5), ('" 2.5 "', 2.5), ("true", 1.0), ("-3", -3.0), ("0", 0.0), ("1e2", 100.0),
    ],
)
def test_accepted_price_values(spark, raw, expected):
    row = decode(spark, [message(price=raw)])[0]
    assert row["reason"] is None
    assert row["price"] == expected


@pytest.mark.parametrize("raw", ['"abc"', "[1]", "Infinity", "-Infinity", '"Infinity"', '{"a": 1}', '"true"', '"1_000"'])
def test_rejected_price_values(spark, raw):
    row = decode(spark, [message(price=raw)])[0]
    assert row["reason"] == "bad_measure"


def test_absent_price_counts_as_zero(spark):
    row = decode(spark, [message(price=None)])[0]
    assert row["reason"] is None and row["price"] == 0.0


@pytest.mark.parametrize("raw", ["[1]", "null", "{bad", "", "5", '"x"', '{"price": 1} trailing'])
def test_non_objects_are_rejected(spark, raw):
    assert decode(spark, [raw])[0]["reason"] == "not_object"


def test_ids_and_zone_labels(spark):
    rows = decode(
        spark,
        [
            message(driver_id=None),
            message(driver_id="null"),
            message(start_location_id="null"),
            message(start_location_id="6.0"),
            message(start_location_id='"6"'),
            message(driver_id='"d1 "', extra='"ignored"'),
        ],
    )
    assert rows[0]["driver_id"] == "unknown"
    assert rows[1]["driver_id"] == "unknown"
    assert rows[2]["h3_region"] == "unknown"
    assert rows[3]["h3_region"] == "6.0"
    assert rows[4]["h3_region"] == "6"
    assert rows[5]["driver_id"] == "d1 " and rows[5]["reason"] is None


@pytest.mark.parametrize(
    "raw, expected",
    [
        ('"2024-01-01T00:01:00"', dt.datetime(2024, 1, 1, 0, 1)),
        ('"2024-01-01T00:01:00.250000"', dt.datetime(2024, 1, 1, 0, 1, 0, 250000)),
        ('"junk"', None),
        ('""', None),
        ("null", None),
        (None, None),
    ],
)
def test_start_time_parsing_never_rejects(spark, raw, expected):
    row = decode(spark, [message(start_time=raw)])[0]
    assert row["reason"] is None
    assert row["start_time"] == expected


def test_lenient_reading_never_rejects(spark):
    values = [message(price='"abc"'), message(price="Infinity"), message(price="[1]"), message(price='"4.5"'), "[1]"]
    rows = [(0, i, dt.datetime(2024, 1, 1), v) for i, v in enumerate(values)]
    log = spark.createDataFrame(rows, "partition int, offset bigint, arrival_ts timestamp, value string")
    got = {r["offset"]: r["price"] for r in MSG.lenient_measures(log).collect()}
    assert got == {0: 0.0, 1: 0.0, 2: 0.0, 3: 4.5}


def test_accepted_plus_rejected_is_every_distinct_position(spark, sf001):
    from tripwise.sources.tables import read_table

    log = read_table(spark, sf001, "trip_messages")
    accepted = MSG.decode_raw_trips(log).select("partition", "offset")
    rejected = MSG.rejected_trips(log).select("partition", "offset")
    distinct = log.select("partition", "offset").distinct()
    assert accepted.intersect(rejected).count() == 0
    assert accepted.union(rejected).subtract(distinct).count() == 0
    assert accepted.count() + rejected.count() == distinct.count()


def test_quality_report_adds_up_to_stored_rows(spark, sf001):
    from pyspark.sql import functions as F

    from tripwise.sources.tables import read_table

    log = read_table(spark, sf001, "trip_messages")
    report = MSG.message_quality(log).groupBy("hour").agg(F.sum("messages").alias("n"))
    stored = log.groupBy(F.date_trunc("hour", "arrival_ts").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    assert report.exceptAll(stored).count() == 0 and stored.exceptAll(report).count() == 0


def test_only_unusual_measures_are_read_as_variants(spark):
    values = [message(), message(price="0.25", distance_km=None), message(price="true"), message(price='"2"', duration_min='""'), message(price="-0.0")]
    log = spark.createDataFrame(list(enumerate(values)), "offset int, value string")
    rows = MSG.with_measures(log, MSG.RAW_TRIP_SCHEMA, MSG.MEASURES, MSG.strict_measure).orderBy("offset").collect()
    assert [r["_exact"] is not None for r in rows] == [False, False, True, True, True]
    assert [(r["_n_duration_min"], r["_n_distance_km"], r["_n_price"]) for r in rows] == [
        (10, 2.5, 15), (10, 0, 0.25), (10, 2.5, 1), (0, 2.5, 2), (10, 2.5, 0)]

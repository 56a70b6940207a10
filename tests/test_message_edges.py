"""Messages at the edge of what decoding accepts, and times that must not follow the local zone."""

import datetime as dt
import json
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tripwise.operators.messages import classify_raw_trips, decode_cache_entries, dispatch_aggregates, raw_field_inventory
from tripwise.operators import serving
from tripwise.plans import message_checks, serving_views, trip_metrics, trip_reports
from tripwise.session import run_dir, utc_literal

# Made-up texts: the first three are JSON objects, the others are not.
VALUES = [
    '{"price": 1}', ' {} ', '{"price": NaN, "notes": "}]"}',
    "{'price': 1}", '{"price": 1}{"price": 2}', '{"price": 1} junk}', '{"a": 1} trailing', '{"price":1},{"price":2}',
    '{"price":1}]', '{"price":1}],[{"price":2}', "[1]", "null", "", "{bad", "5", None,
    '{"price": 1}],"values":[{"price": 2}', '{"price": 1}],"other":[{"price": 2}',
]


def log(spark, values, **more):
    rows = spark.createDataFrame(list(enumerate(values)), "offset long, value string")
    return rows.withColumns({"partition": F.lit(0), "arrival_ts": utc_literal(dt.datetime(2024, 3, 4)), **more})


def test_only_whole_json_objects_are_messages(spark):
    got = {r["offset"]: r["reason"] for r in classify_raw_trips(log(spark, VALUES)).collect()}
    assert [got[i] != "not_object" for i in range(len(VALUES))] == [True] * 3 + [False] * (len(VALUES) - 3)
    fields = {r["field"]: r["messages"] for r in raw_field_inventory(log(spark, VALUES)).groupBy("field").agg(
        F.sum("messages").alias("messages")).collect()}
    assert fields == {"price": 2, "notes": 1}


@pytest.mark.parametrize("count", ["NaN", "1e30", "Infinity", "-Infinity", '"1e30"'])
def test_impossible_counts_skip_the_message(spark, count):
    values = [f'{{"driver_id": "d", "trip_count": {count}}}', '{"driver_id": "d", "trip_count": 2, "avg_duration": NaN}',
              '{"driver_id": "d", "trip_count": 2}']
    rows = dispatch_aggregates(log(spark, values, topic=F.lit("aggregated.driver"))).collect()
    assert [(r["offset"], r["trip_count"]) for r in rows] == [(2, 2)]
    cache = log(spark, values).select(F.lit("driver:d").alias("metric_key"), "value", F.col("arrival_ts").alias("expires_at"))
    assert sorted(str(r["trip_count"]) for r in decode_cache_entries(cache).collect()) == ["2", "2", "None"]
    asked = spark.createDataFrame([("driver", "d")], "entity string, id string")
    now = utc_literal(dt.datetime(2024, 3, 4))
    assert sorted(str(r["trip_count"]) for r in serving.get_metrics(cache, asked, now).collect()) == ["2", "2", "None"]
    stored = spark.createDataFrame([("driver:d", 2, 1.0)], "metric_key string, trip_count int, total_revenue double")
    assert sorted(str(r["trip_count_diff"]) for r in serving.drift_audit(cache, stored, now).collect()) == ["0", "0", "None"]


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/New_York"])
def test_times_are_utc_in_any_local_zone(spark, sf001, monkeypatch, zone):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        day = F.to_date("start_time").cast("string")
        trips = trip_reports.trips_in_range(spark, sf001).agg(F.min(day), F.max(day)).first()
        assert tuple(trips) == ("2024-03-10", "2024-03-16")
        last = serving_views.latest_arrival(spark, sf001)
        newest = serving_views.read_table(spark, sf001, "aggregated_messages").filter(F.col("arrival_ts") >= utc_literal(last))
        assert newest.count() > 0 and newest.filter(F.col("arrival_ts") > utc_literal(last)).count() == 0
        assert trip_reports.trip_time_buckets(spark, sf001).agg(F.min("bucket")).first()[0] == 0
    finally:
        monkeypatch.setenv("TZ", "UTC")
        time.tzset()


def test_upserts_add_up_and_retries_change_nothing(spark):
    kinds = "entity_type string, entity_id string, metric_key string, trip_count long, avg_duration double, total_distance double, total_revenue double"
    start = spark.createDataFrame([("driver", "a", "driver:a", 10, 2.0, 5.0, 7.0)], kinds)
    more = spark.createDataFrame([("driver", "a", "driver:a", 1, 4.0, 1.0, 1.0), ("driver", "b", "driver:b", 1, 4.0, 1.0, 1.0)], kinds)
    store = run_dir(spark, "upsert-test")
    for batch, total in ((1, 11), (2, 12), (2, 12), (1, 12)):
        got = {r["entity_id"]: r["trip_count"] for r in serving_views.commit_upsert(spark, start, more, store, batch).collect()}
        assert got == {"a": total, "b": total - 10}


def test_encoded_windows_decode_to_the_windows(spark, sf001):
    field = {"driver": "driver_id", "passenger": "passenger_id", "vehicle_type": "vehicle_type", "h3": "h3_region"}
    windows = trip_metrics.all_entity_window_metrics(spark, sf001).filter("entity_type != 'passenger'")
    want = {(r["entity_type"], r["entity_id"], r["window_start"]): r for r in windows.collect()}
    got = message_checks.encode_aggregates(spark, sf001).filter("topic != 'aggregated.passenger'").collect()
    assert len(got) == len(want)
    for row in got:
        kind = row["topic"].removeprefix("aggregated.")
        value, window = json.loads(row["value"]), want[kind, row["entity_id"], row["window_start"]]
        start = window["start_time"] and window["start_time"].strftime("%Y-%m-%dT%H:%M:%S.%f")
        assert value.pop(field[kind]) == row["entity_id"] and value.pop("start_time") == start
        assert value == pytest.approx({c: window[c] for c in ("trip_count", "avg_duration", "total_distance", "total_revenue")}, nan_ok=True)


def test_delay_quantiles_are_within_one_percent_of_their_rank(spark, sf001):
    trips = pd.read_parquet(f"{sf001}/trips.parquet").dropna(subset=["start_time"])
    delays = (trips["arrival_ts"] - trips["start_time"]).dt.total_seconds().groupby(trips["arrival_ts"].dt.date)
    got = {r["day"]: r for r in trip_reports.arrival_delay_quantiles(spark, sf001).collect()}
    assert set(got) == set(delays.groups)
    for day, own in delays:
        assert got[day]["trips"] == len(own)
        for column, q in (("p50_s", 0.5), ("p90_s", 0.9), ("p99_s", 0.99)):
            found = got[day][column]
            # Values of the same size share the ranks from the first to the last of them.
            below, upto = (own < found - 1e-6).sum(), (own <= found + 1e-6).sum()
            assert upto > below
            assert below - 1 <= q * len(own) + 0.01 * len(own) and upto + 1 >= q * len(own) - 0.01 * len(own)

"""Serving-cache lookups: exact keys, no wildcards, liveness at a given time."""

import datetime as dt

from pyspark.sql import functions as F

from tripwise.operators import serving as SV

T0 = dt.datetime(2024, 3, 10)


def cache(spark):
    # Made-up cache entries, including an undecodable value and a key without ':'.
    rows = [
        ("driver:d1", '{"trip_count": 3, "avg_duration": 5.0, "total_distance": 2.0, "total_revenue": 9.5, "driver_id": "d1"}', T0 + dt.timedelta(hours=1)),
        ("driver:D1", '{"trip_count": 1}', T0 + dt.timedelta(hours=1)),
        ("driver:d1 ", '{"trip_count": 2}', T0 - dt.timedelta(hours=1)),
        ("driver:*", "{bad", None),
        ("h3:6", '{"trip_count": 4, "h3_region": "6"}', None),
        ("nocolon", '{"trip_count": 1}', None),
    ]
    return spark.createDataFrame(rows, "metric_key string, value string, expires_at timestamp")


def at(hours=0):
    return F.lit(T0 + dt.timedelta(hours=hours)).cast("timestamp")


def test_list_is_exact_prefix_without_wildcards(spark):
    keys = {r["metric_key"] for r in SV.list_keys(cache(spark), "driver", at()).collect()}
    assert keys == {"driver:d1", "driver:D1", "driver:*"}
    assert SV.list_keys(cache(spark), "*", at()).count() == 0
    assert SV.list_keys(cache(spark), "Driver", at()).count() == 0


def test_count_matches_list(spark):
    counts = {r["entity_type"]: r["key_count"] for r in SV.count_keys(cache(spark), at()).collect()}
    assert counts == {"driver": 3, "h3": 1}


def test_get_answers_live_decodable_exact_keys_once(spark):
    requests = spark.createDataFrame(
        [("driver", "d1"), ("driver", "d1"), ("driver", "d1 "), ("driver", "*"), ("h3", "6"), ("driver", "zz")], "entity string, id string"
    )
    got = {r["metric_key"]: r for r in SV.get_metrics(cache(spark), requests, at()).collect()}
    assert set(got) == {"driver:d1", "h3:6"}
    assert got["driver:d1"]["trip_count"] == 3 and got["driver:d1"]["total_revenue"] == 9.5
    assert got["h3:6"]["avg_duration"] is None
    later = {r["metric_key"] for r in SV.get_metrics(cache(spark), requests, at(2)).collect()}
    assert later == {"h3:6"}


def test_purge_keeps_live_entries_unchanged(spark):
    kept = {r["metric_key"]: r["value"] for r in SV.purge_expired(cache(spark), at()).collect()}
    assert set(kept) == {"driver:d1", "driver:D1", "driver:*", "h3:6", "nocolon"}
    assert kept["driver:*"] == "{bad"

"""Idle-gap sessions: expiry renewal and reset, exact 24-hour gaps, the daily fold."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tripwise.operators import sessions as SS

T0 = dt.datetime(2024, 3, 4)
SCHEMA = "entity_type string, entity_id string, ts timestamp, trip_count long, avg_duration double, total_distance double, total_revenue double"


def writes(spark, hours, key="a"):
    return spark.createDataFrame([("driver", key, T0 + dt.timedelta(hours=h), 1, 10.0, 1.0, 2.0) for h in hours], SCHEMA)


def at(hours):
    return F.lit(T0 + dt.timedelta(hours=hours)).cast("timestamp")


def test_expiry_renewed_by_each_write(spark):
    row = SS.expiring_metrics(writes(spark, [0, 20, 40]), at(41)).first()
    assert row["trip_count"] == 3 and row["expires_at"] == T0 + dt.timedelta(hours=64)


def test_expiry_resets_after_a_longer_gap(spark):
    row = SS.expiring_metrics(writes(spark, [0, 25]), at(25)).first()
    assert row["trip_count"] == 1


def test_exactly_24_hours_continues_the_session(spark):
    row = SS.expiring_metrics(writes(spark, [0, 24]), at(24)).first()
    assert row["trip_count"] == 2


def test_expired_key_gives_no_row(spark):
    assert SS.expiring_metrics(writes(spark, [0]), at(25)).count() == 0
    assert SS.expiring_metrics(writes(spark, [0]), at(24)).count() == 1


def test_writes_after_as_of_are_ignored(spark):
    row = SS.expiring_metrics(writes(spark, [0, 1, 30]), at(2)).first()
    assert row["trip_count"] == 2


def brute_sessions(hours):
    sessions, current = [], []
    for h in sorted(hours):
        if current and h - current[-1] > 24:
            sessions.append(current)
            current = []
        current.append(h)
    if current:
        sessions.append(current)
    return sessions


def test_sessions_match_brute_force(spark):
    rng = random.Random(7)
    hours = sorted(rng.choice([0.5, 3, 12, 23.99, 24, 24.01, 30, 60]) + 100 * i for i in range(3) for _ in range(6))
    hours = sorted({round(h, 4) for h in [rng.uniform(0, 400) for _ in range(60)] + hours})
    got = SS.activity_sessions(writes(spark, hours).withColumnRenamed("entity_id", "k"), "k").orderBy("session_start").collect()
    expected = brute_sessions(hours)
    assert [r["writes"] for r in got] == [len(s) for s in expected]
    assert [r["session_start"] for r in got] == [T0 + dt.timedelta(hours=s[0]) for s in expected]


def test_day_by_day_fold_equals_folding_at_once(spark):
    rng = random.Random(11)
    rows = []
    for key in ("a", "b", "c"):
        for _ in range(40):
            rows.append(("driver", key, T0 + dt.timedelta(hours=rng.uniform(0, 24 * 12)), rng.randint(0, 3), 5.0, 1.0, rng.uniform(0, 9)))
    all_writes = spark.createDataFrame(rows, SCHEMA)
    days = sorted({r[2].date() for r in rows})
    snapshot = None
    for day in days:
        day_rows = all_writes.filter(F.to_date("ts") == F.lit(day))
        snapshot = SS.fold_day(snapshot, day_rows)
        snapshot = spark.createDataFrame(snapshot.collect(), snapshot.schema)
    at_once = SS.snapshot_all_at_once(all_writes)
    a = {r["entity_id"]: r for r in snapshot.collect()}
    b = {r["entity_id"]: r for r in at_once.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k]["lifetime_trip_count"] == b[k]["lifetime_trip_count"]
        assert a[k]["session_trip_count"] == b[k]["session_trip_count"]
        assert abs(a[k]["session_revenue"] - b[k]["session_revenue"]) < 1e-9
        assert a[k]["last_write"] == b[k]["last_write"]

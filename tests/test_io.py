"""Declared-schema scans, JSON-lines round trips and the producer's encoding laws."""

import datetime as dt
import hashlib
import json
import math
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from tripwise.operators import trips as T
from tripwise.plans import serving_views, trip_metrics, trip_reports
from tripwise.schemas import TRIPS
from tripwise.session import utc_literal
from tripwise.sources.jsonl import append_jsonl, read_jsonl
from tripwise.sources.tables import SchemaMismatch, read_table


def test_scan_rejects_a_file_with_other_types(spark):
    folder = tempfile.mkdtemp(prefix="tripwise-test-")
    spark.createDataFrame([(1, "x")], "trip_id string, driver_id string").write.parquet(os.path.join(folder, "trips.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "trips")


@pytest.mark.parametrize("odd_one", [0, 1, 2])
def test_scan_rejects_one_file_without_a_column(spark, sf001, odd_one):
    folder = tempfile.mkdtemp(prefix="tripwise-test-")
    trips = read_table(spark, sf001, "trips").limit(30)
    for part in range(3):
        own = trips.drop("price") if part == odd_one else trips
        own.coalesce(1).write.parquet(os.path.join(folder, "made"), mode="overwrite")
        file = next(f for f in os.listdir(os.path.join(folder, "made")) if f.endswith(".parquet"))
        os.makedirs(os.path.join(folder, "trips.parquet"), exist_ok=True)
        shutil.copy(os.path.join(folder, "made", file), os.path.join(folder, "trips.parquet", f"{part}.parquet"))
    with pytest.raises(SchemaMismatch, match=f"{odd_one}.parquet.*missing column price"):
        trip_metrics.trips_scan(spark, folder)


def test_a_lookup_reads_few_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tripwise-test-"), "serving")
    key = F.concat(F.lit("driver:"), F.sha2(F.col("id").cast("string"), 256))
    view = spark.range(200_000).repartition(4).select(
        key.alias("metric_key"), F.lit("driver").alias("entity_type"), utc_literal(dt.datetime(2024, 3, 5)).alias("expires_at"))
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop.set("parquet.block.size", str(256 * 1024))
    try:
        serving_views.write_serving_table(view, path)
    finally:
        hadoop.unset("parquet.block.size")
    asked = hashlib.sha256(b"77").hexdigest()
    found = serving_views.served_metric(spark, path, "driver", asked, dt.datetime(2024, 3, 4))
    assert [r["metric_key"] for r in found.collect()] == [f"driver:{asked}"]
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    assert scan.metrics().apply("numOutputRows").value() < 20_000
    assert serving_views.served_metric(spark, path, "driver", asked, dt.datetime(2024, 3, 6)).count() == 0


def test_jsonl_round_trip_keeps_every_value(spark, odd):
    trips = read_table(spark, odd, "trips")
    folder = os.path.join(tempfile.mkdtemp(prefix="tripwise-test-"), "jsonl")
    append_jsonl(trips, folder)
    back = read_jsonl(spark, folder, TRIPS)
    assert back.schema == trips.schema
    assert back.exceptAll(trips).count() == 0 and trips.exceptAll(back).count() == 0


def test_jsonl_keeps_nan_unicode_and_microseconds(spark):
    rows = [(1, "drv ü ", None, 3, None, dt.datetime(2024, 3, 4, 1, 2, 3, 456789), float("nan"), None, -1.5, "card", dt.datetime(2024, 3, 4))]
    df = spark.createDataFrame(rows, TRIPS)
    folder = os.path.join(tempfile.mkdtemp(prefix="tripwise-test-"), "jsonl")
    append_jsonl(df, folder)
    r = read_jsonl(spark, folder, TRIPS).first()
    assert r["driver_id"] == "drv ü " and r["start_time"].microsecond == 456789 and math.isnan(r["duration_min"])
    assert r["distance_km"] is None and r["passenger_id"] is None


def test_replay_buckets_every_timed_trip(spark, sf001):
    published = trip_reports.trip_replay_backfill(spark, sf001)
    trips = read_table(spark, sf001, "trips")
    assert published.count() == trips.filter("start_time IS NOT NULL").count()
    buckets = trip_reports.trip_time_buckets(spark, sf001)
    per_bucket = published.groupBy("bucket").count()
    assert per_bucket.join(buckets, "bucket").filter("count <> trip_count").count() == 0
    last = trips.agg(F.max("start_time")).first()[0]
    t0 = trips.agg(F.min("start_time")).first()[0]
    assert buckets.agg(F.max("bucket")).first()[0] == int((last - t0).total_seconds() // 300)


def test_ranges_compose(spark, sf001):
    a, b, c = dt.datetime(2024, 3, 5), dt.datetime(2024, 3, 9, 12, 30), dt.datetime(2024, 3, 20)
    whole = trip_reports.trips_in_range(spark, sf001, a, c)
    parts = trip_reports.trips_in_range(spark, sf001, a, b).unionAll(trip_reports.trips_in_range(spark, sf001, b, c))
    assert whole.exceptAll(parts).count() == 0 and parts.exceptAll(whole).count() == 0
    assert trip_reports.trips_in_range(spark, sf001, c, a).count() == 0


def test_driver_dimension_latest_row_wins(spark):
    t = dt.datetime(2024, 1, 1)
    drivers = spark.createDataFrame(
        [("d1", "standard", t), ("d1", "premium", t + dt.timedelta(days=1)), ("d2", None, t), ("d2", "x", t),
         ("d3", None, t), ("d1", "premium", t + dt.timedelta(days=1))],
        "driver_id string, vehicle_type string, updated_at timestamp",
    )
    got = {r["driver_id"]: r["vehicle_type"] for r in T.driver_dimension(drivers).collect()}
    assert got == {"d1": "premium", "d2": "x", "d3": None}

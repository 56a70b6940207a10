"""Window boundaries, zero-filled averages, additive merges and cross-entity laws."""

import datetime as dt

from pyspark.sql import functions as F

from tripwise.operators import totals as TT
from tripwise.operators import windows as W
from tripwise.plans import trip_metrics


def trips(spark, rows):
    return spark.createDataFrame(
        rows, "driver_id string, start_time timestamp, duration_min double, distance_km double, price double"
    )


def test_window_edges(spark):
    t = dt.datetime(2024, 1, 1)
    df = trips(
        spark,
        [
            ("d", t, 1.0, 1.0, 1.0),
            ("d", t + dt.timedelta(minutes=4, seconds=59, microseconds=999999), 1.0, 1.0, 1.0),
            ("d", t + dt.timedelta(minutes=5), 1.0, 1.0, 1.0),
        ],
    )
    got = {r["window_start"]: r["trip_count"] for r in W.window_metrics(df, ["driver_id"]).collect()}
    assert got == {t: 2, t + dt.timedelta(minutes=5): 1}


def test_zero_filled_average(spark):
    from tripwise.operators.trips import zero_fill

    t = dt.datetime(2024, 1, 1)
    df = trips(spark, [("d", t, 10.0, 1.0, 1.0), ("d", t, None, 1.0, 1.0)]).withColumn(
        "duration_min", zero_fill(F.col("duration_min"))
    )
    row = W.window_metrics(df, ["driver_id"]).first()
    assert row["trip_count"] == 2 and row["avg_duration"] == 5.0


def test_weighted_merge(spark):
    rows = spark.createDataFrame(
        [("driver", "a", 2, 10.0, 5.0, 30.0), ("driver", "a", 3, 20.0, 7.0, 45.0), ("driver", "z", 0, 0.0, 0.0, 0.0)],
        "entity_type string, entity_id string, trip_count long, avg_duration double, total_distance double, total_revenue double",
    )
    got = {r["entity_id"]: r for r in TT.merge_metrics(rows, ["entity_type", "entity_id"]).collect()}
    assert (got["a"]["trip_count"], got["a"]["avg_duration"], got["a"]["total_distance"], got["a"]["total_revenue"]) == (5, 16.0, 12.0, 75.0)
    assert got["z"]["avg_duration"] is None
    zero = TT.merge_metrics(rows, ["entity_type", "entity_id"], F.lit(0.0)).filter("entity_id = 'z'").first()
    assert zero["avg_duration"] == 0.0


def test_upsert_keeps_untouched_rows_and_inserts_new(spark):
    schema = "entity_type string, entity_id string, trip_count long, avg_duration double, total_distance double, total_revenue double"
    current = spark.createDataFrame([("driver", "a", 2, 10.0, 5.0, 30.0), ("driver", "b", 0, None, 0.0, 0.0)], schema)
    inc = spark.createDataFrame([("driver", "a", 3, 20.0, 7.0, 45.0), ("driver", "c", 1, 4.0, 1.0, 2.0)], schema)
    got = {r["entity_id"]: r for r in TT.upsert_totals(current, inc).collect()}
    assert (got["a"]["trip_count"], got["a"]["avg_duration"]) == (5, 16.0)
    assert got["b"]["trip_count"] == 0 and got["b"]["avg_duration"] is None
    assert got["c"]["metric_key"] == "driver:c" and got["c"]["avg_duration"] == 4.0


def test_every_entity_type_adds_up_to_the_same_totals(spark, sf001):
    rows = trip_metrics.entity_totals_reconciliation(spark, sf001).collect()
    counts = {r["trip_count"] for r in rows}
    assert len(rows) == 4 and len(counts) == 1
    assert counts.pop() == trip_metrics.normalize_trips(spark, sf001).count()
    revenues = [r["total_revenue"] for r in rows]
    assert max(revenues) - min(revenues) < 1e-6 * abs(max(revenues))


def test_hourly_equals_merged_five_minute_windows(spark, sf001):
    hourly = trip_metrics.hourly_vehicle_type_metrics(spark, sf001)
    five = trip_metrics.vehicle_type_window_metrics(spark, sf001)
    merged = (
        five.withColumn("window_start", F.date_trunc("hour", "window_start"))
        .groupBy("vehicle_type", "window_start")
        .agg(F.sum("trip_count").alias("trip_count"), F.sum("total_revenue").alias("total_revenue"))
    )
    joined = hourly.join(merged, ["vehicle_type", "window_start"], "full_outer").filter(
        (hourly["trip_count"] != merged["trip_count"]) | (F.abs(hourly["total_revenue"] - merged["total_revenue"]) > 1e-6)
        | hourly["trip_count"].isNull() | merged["trip_count"].isNull()
    )
    assert joined.count() == 0


def test_lifetime_equals_merged_arrival_windows(spark, sf001):
    life = trip_metrics.lifetime_metrics(spark, sf001)
    merged = TT.merge_metrics(trip_metrics.arrival_window_metrics(spark, sf001), ["entity_type", "entity_id"])
    diff = life.join(merged, ["entity_type", "entity_id"], "full_outer").filter(
        (life["trip_count"] != merged["trip_count"]) | life["trip_count"].isNull() | merged["trip_count"].isNull()
        | (F.abs(life["avg_duration"] - merged["avg_duration"]) > 1e-9)
    )
    assert diff.count() == 0


def test_upsert_commit_is_idempotent(spark, sf001, tmp_path):
    from tripwise.plans import serving_views

    first = serving_views.upsert_metrics(spark, sf001, store_dir=str(tmp_path / "store"), batch_id=1).collect()
    again = serving_views.upsert_metrics(spark, sf001, store_dir=str(tmp_path / "store"), batch_id=1).collect()
    assert sorted(first) == sorted(again)

"""Rankings, sketches and models checked against brute-force computations."""

import datetime as dt
import math
import random

import numpy as np
import pandas as pd

from tripwise.operators import models as M
from tripwise.operators import reports as R
from tripwise.plans import trip_metrics, trip_reports


def test_top_drivers_match_brute_force(spark, sf001):
    norm = trip_metrics.normalize_trips(spark, sf001).toPandas()
    norm = norm[norm.start_time.notna() & (norm.driver_id != "unknown")]
    norm["day"] = norm.start_time.dt.date
    daily = norm.groupby(["day", "driver_id"], as_index=False).agg(total_revenue=("price", "sum"))
    daily = daily.sort_values(["day", "total_revenue", "driver_id"], ascending=[True, False, True])
    daily["rank"] = daily.groupby("day").cumcount() + 1
    expected = daily[daily["rank"] <= 10][["day", "rank", "driver_id"]].astype(str).values.tolist()
    got = trip_reports.top_drivers_by_revenue(spark, sf001).toPandas()
    got = got.sort_values(["day", "rank"])[["day", "rank", "driver_id"]].astype(str).values.tolist()
    assert sorted(got) == sorted(expected)


def test_top_k_with_ties_and_many_slices(spark):
    rows = [("d", f"id{i:03d}", float(i % 7)) for i in range(300)]
    df = spark.createDataFrame(rows, "day string, driver_id string, total_revenue double")
    from pyspark.sql import functions as F

    got = R.top_k_per_group(df, ["day"], [F.col("total_revenue").desc(), F.col("driver_id").asc()], 5, "driver_id", slices=32)
    ids = [r["driver_id"] for r in got.orderBy("rank").collect()]
    expected = sorted(rows, key=lambda r: (-r[2], r[1]))[:5]
    assert ids == [r[1] for r in expected]


def test_quantiles_within_rank_error(spark, sf001):
    got = {r["vehicle_type"]: r for r in trip_reports.approx_price_quantiles(spark, sf001).collect()}
    priced = trip_metrics.enrich_vehicle_type(spark, sf001).join(
        trip_metrics.trips_scan(spark, sf001).select("trip_id", "price").dropDuplicates(["trip_id"]), "trip_id"
    ).toPandas()
    priced = priced[priced.price.notna() & np.isfinite(priced.price)]
    for vt, group in priced.groupby("vehicle_type"):
        values = np.sort(group.price.to_numpy())
        n = len(values)
        assert got[vt]["trips"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[vt][col]
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            target = q * n
            assert lo - 0.005 * n - 1 <= target <= hi + 0.005 * n + 1


def test_distinct_passengers_within_five_percent(spark, sf001):
    got = trip_reports.approx_distinct_passengers(spark, sf001).toPandas()
    trips = trip_metrics.trips_scan(spark, sf001).toPandas()
    trips = trips[trips.start_time.notna() & trips.passenger_id.notna()]
    trips["h3_region"] = trips.start_location_id.map(lambda v: "unknown" if pd.isna(v) else str(int(v)))
    trips["day"] = trips.start_time.dt.date
    exact = trips.groupby(["h3_region", "day"]).passenger_id.nunique()
    for r in got.itertuples():
        e = exact[(r.h3_region, r.day)]
        assert abs(r.passengers - e) <= 0.05 * e


def test_heavy_hitters_bounds(spark, sf001):
    trips = trip_metrics.trips_scan(spark, sf001).toPandas()
    counts = trips.driver_id.fillna("unknown").value_counts()
    n = len(trips)
    got = {r["driver_id"]: r["trips_estimate"] for r in trip_reports.heavy_hitter_drivers(spark, sf001).collect()}
    for d, c in counts.items():
        if c >= 0.01 * n:
            assert d in got
        if c < 0.009 * n:
            assert d not in got
    for d, est in got.items():
        assert abs(est - counts[d]) <= 0.001 * n


def test_fare_fit_matches_least_squares(spark):
    rng = random.Random(3)
    rows = []
    for vt, (a, b, c) in {"standard": (2.0, 1.5, 0.3), "premium": (4.0, 2.5, 0.6)}.items():
        for _ in range(200):
            x1, x2 = rng.uniform(0.5, 20), rng.uniform(3, 60)
            rows.append((vt, a + b * x1 + c * x2 + rng.gauss(0, 1), x1, x2))
    rows += [("tiny", 1.0, 1.0, 1.0), ("tiny", 2.0, 2.0, 2.0), ("tiny", 3.0, 3.0, 3.0)]  # collinear: no unique fit
    rows += [("standard", float("nan"), 1.0, 1.0), ("standard", None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "vehicle_type string, price double, distance_km double, duration_min double")
    got = {r["vehicle_type"]: r for r in M.fare_linear_fit(df).collect()}
    assert "tiny" not in got
    for vt in ("standard", "premium"):
        sub = [r for r in rows if r[0] == vt and r[1] is not None and not math.isnan(r[1])]
        x = np.array([[1.0, r[2], r[3]] for r in sub])
        y = np.array([r[1] for r in sub])
        coef, *_ = np.linalg.lstsq(x, y, rcond=None)
        resid = y - x @ coef
        r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
        g = got[vt]
        assert g["rows"] == len(sub)
        assert np.allclose([g["intercept"], g["per_km"], g["per_min"], g["r2"]], [*coef, r2], rtol=1e-7, atol=1e-7)


def test_demand_forecast_matches_brute_force(spark, sf001):
    got = trip_reports.demand_forecast(spark, sf001).toPandas()
    norm = trip_metrics.normalize_trips(spark, sf001).toPandas()
    norm = norm[norm.start_time.notna()]
    norm["day"] = norm.start_time.dt.date
    norm["hour"] = norm.start_time.dt.hour
    first, last = norm.day.min(), norm.day.max()
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    weights = {d: 0.5 ** ((last - d).days / M.FORECAST_HALF_LIFE_DAYS) for d in days}
    counts = norm.groupby(["h3_region", "hour", "day"]).size()
    expected = {}
    for (zone, hour, day), c in counts.items():
        expected[(zone, hour)] = expected.get((zone, hour), 0.0) + weights[day] * c
    total = sum(weights.values())
    assert len(got) == len(expected)
    for r in got.itertuples():
        assert math.isclose(r.forecast_trips, expected[(r.h3_region, r.hour_of_day)] / total, rel_tol=1e-9)
        assert r.forecast_day == last + dt.timedelta(days=1)

"""Properties: merging window results equals aggregating directly, whatever the order and
partitioning of the input; accepted plus rejected messages are all messages."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripwise.operators import messages as MSG
from tripwise.operators import totals as TT
from tripwise.operators import windows as W

T0 = dt.datetime(2024, 3, 4)

trip = st.tuples(
    st.sampled_from(["a", "b", "c", "a "]),
    st.integers(min_value=0, max_value=3 * 24 * 60),
    st.floats(min_value=-5, max_value=60, allow_nan=False),
    st.floats(min_value=0, max_value=30, allow_nan=False),
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows, parts):
    data = [(k, T0 + dt.timedelta(minutes=m), d, p, 1.0) for k, m, d, p in rows]
    return spark.createDataFrame(data, "driver_id string, start_time timestamp, duration_min double, price double, distance_km double").repartition(parts)


@SETTINGS
@given(rows=st.lists(trip, min_size=1, max_size=40), parts=st.integers(min_value=1, max_value=5))
def test_merged_windows_equal_direct_totals(spark, rows, parts):
    df = frame(spark, rows, parts)
    windows = W.window_metrics(df, ["driver_id"]).withColumn("entity_type", W.F.lit("driver")).withColumnRenamed("driver_id", "entity_id")
    merged = {r["entity_id"]: r for r in TT.merge_metrics(windows, ["entity_type", "entity_id"]).collect()}
    direct = {r["driver_id"]: r for r in W.lifetime_metrics(df, ["driver_id"]).collect()}
    assert merged.keys() == direct.keys()
    for k in direct:
        assert merged[k]["trip_count"] == direct[k]["trip_count"]
        assert abs(merged[k]["avg_duration"] - direct[k]["avg_duration"]) < 1e-9 * max(1.0, abs(direct[k]["avg_duration"]))
        assert abs(merged[k]["total_revenue"] - direct[k]["total_revenue"]) < 1e-9 * max(1.0, abs(direct[k]["total_revenue"]))


@SETTINGS
@given(rows=st.lists(trip, min_size=1, max_size=40), parts=st.integers(min_value=1, max_value=5), seed=st.integers(0, 2**16))
def test_merge_ignores_order_and_partitioning(spark, rows, parts, seed):
    df = frame(spark, rows, 1)
    windows = W.window_metrics(df, ["driver_id"]).withColumnRenamed("driver_id", "entity_id").withColumn("entity_type", W.F.lit("driver"))
    a = TT.merge_metrics(windows, ["entity_type", "entity_id"]).collect()
    shuffled = windows.orderBy(W.F.rand(seed)).repartition(parts)
    b = TT.merge_metrics(shuffled, ["entity_type", "entity_id"]).collect()
    key = lambda r: r["entity_id"]
    for x, y in zip(sorted(a, key=key), sorted(b, key=key)):
        assert x["trip_count"] == y["trip_count"] and abs(x["total_revenue"] - y["total_revenue"]) < 1e-9 * max(1.0, abs(x["total_revenue"]))


json_value = st.one_of(
    st.sampled_from(["null", "true", "false", '""', '"abc"', '" 2.5 "', "[]", "{}", "[1]", "NaN", "Infinity", '"NaN"', "-0.0"]),
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(repr),
)


@SETTINGS
@given(values=st.lists(st.tuples(json_value, json_value, st.booleans()), min_size=1, max_size=20))
def test_accepted_plus_rejected_is_every_message(spark, values):
    # Made-up raw messages with random measure values and some repeated positions.
    rows = []
    for i, (price, dist, repeat) in enumerate(values):
        value = f'{{"driver_id": "d{i}", "price": {price}, "distance_km": {dist}}}' if i % 5 else "{bad"
        rows.append((0, i, T0, value))
        if repeat:
            rows.append((0, i, T0, value))
    log = spark.createDataFrame(rows, "partition int, offset bigint, arrival_ts timestamp, value string")
    accepted = {r["offset"] for r in MSG.decode_raw_trips(log).collect()}
    rejected = {r["offset"] for r in MSG.rejected_trips(log).collect()}
    assert not accepted & rejected
    assert accepted | rejected == set(range(len(values)))

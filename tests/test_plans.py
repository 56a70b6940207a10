"""Physical plans: one shuffle for all four entity groupings, a broadcast lookup, filters
and column pruning reaching the Parquet scan, and no Python evaluation anywhere."""

import datetime as dt

import pytest

from tripwise.plans import message_checks, serving_views, trip_metrics, trip_reports


def plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_all_entity_windows_shuffle_trips_once(spark, sf001):
    text = plan(trip_metrics.all_entity_window_metrics(spark, sf001))
    # One exchange for the trips aggregate, one for making the small dimension unique.
    tree = text.split("\n\n")[0]
    assert tree.count("+- Exchange (") == 2
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert "partial_count" in text


def test_range_filter_and_pruning_reach_the_scan(spark, sf001):
    text = plan(trip_reports.trips_in_range(spark, sf001, dt.datetime(2024, 3, 10), dt.datetime(2024, 3, 17)))
    assert "PushedFilters: [IsNotNull(start_time), GreaterThanOrEqual(start_time" in text
    pruned = plan(trip_metrics.driver_window_metrics(spark, sf001))
    read_schema = [line for line in pruned.splitlines() if "ReadSchema" in line][0]
    assert "payment_type" not in read_schema and "end_location_id" not in read_schema


def test_serving_listing_pushes_the_key_prefix(spark, sf001):
    text = plan(serving_views.metrics_api_list(spark, sf001, "driver", dt.datetime(2024, 3, 20)))
    assert "StringStartsWith(metric_key,driver:)" in text


@pytest.mark.parametrize(
    "job",
    [
        trip_metrics.all_entity_window_metrics,
        trip_metrics.arrival_window_metrics,
        message_checks.decode_raw_trips,
        message_checks.parse_enriched,
        message_checks.raw_field_inventory,
        serving_views.expiring_metrics,
        serving_views.upsert_metrics,
        trip_reports.fare_linear_fit,
        trip_reports.top_drivers_by_revenue,
    ],
)
def test_no_python_evaluation(spark, sf001, job):
    text = plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


@pytest.mark.parametrize(
    "job", [message_checks.decode_raw_trips, message_checks.rejected_trips, message_checks.parse_enriched, message_checks.dispatch_aggregates]
)
def test_each_message_is_parsed_once(spark, sf001, job):
    # Filters must not copy the JSON parse into their conditions; the parse sits in one
    # generator, which shows up a fixed few times in the plan text.
    text = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert text.count("from_json(") <= 3

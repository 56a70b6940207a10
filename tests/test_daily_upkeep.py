"""Totals that are kept day by day: late results, stops at any stage, and the account of each day."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tripwise.plans import serving_views
from tripwise.session import utc_literal
from tripwise.streaming import jobs
from tripwise.streaming.daily_flow import DailyFlow

NOON = dt.datetime(2024, 3, 6, 12)


def tables_until(spark, data, end, *logs):
    """A copy of the tables in which the logs hold arrivals before ``end`` only, for the first days of the month."""
    folder = tempfile.mkdtemp(prefix="tripwise-test-")
    for name in ("drivers", "metric_totals", "trip_messages", "aggregated_messages"):
        table = spark.read.parquet(os.path.join(data, f"{name}.parquet"))
        if name in logs:
            table = table.where(F.col("arrival_ts") < utc_literal(end))
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_half_a_day_and_then_the_whole_day_equal_one_run(spark, sf001):
    half, whole = (tables_until(spark, sf001, end, "aggregated_messages") for end in (NOON, NOON + dt.timedelta(days=2)))
    folder = tempfile.mkdtemp(prefix="tripwise-test-")
    serving_views.carry_forward_totals(spark, half, folder)
    continued = serving_views.carry_forward_totals(spark, whole, folder)
    once = serving_views.carry_forward_totals(spark, whole)
    assert_same_rows(continued.toPandas(), once.toPandas())
    ledger = serving_views.DayLedger(spark, os.path.join(folder, "ledger"))
    kept = ledger.totals.read().agg(F.sum("trip_count"), F.count("*")).first()
    expected = serving_views.upsert_metrics(spark, whole).agg(F.sum("trip_count"), F.count("*")).first()
    assert tuple(kept) == tuple(expected)


def test_a_posting_that_was_stopped_half_way_is_completed(spark):
    kinds = "entity_type string, entity_id string, trip_count long, weighted_duration double, total_distance double, total_revenue double"
    day, folder = dt.date(2024, 3, 4), tempfile.mkdtemp(prefix="tripwise-test-")
    ledger = serving_views.DayLedger(spark, folder)
    ledger.post(day, spark.createDataFrame([("driver", "a", 2, 1.0, 1.0, 1.0)], kinds))
    # The day is written, but not yet in the totals.
    ledger._day(day).commit(spark.createDataFrame([("driver", "a", 5, 1.0, 1.0, 1.0), ("driver", "b", 1, 1.0, 1.0, 1.0)], kinds), 2)
    totals = serving_views.DayLedger(spark, folder).totals.read()
    assert {(r["entity_id"], r["trip_count"]) for r in totals.collect()} == {("a", 5), ("b", 1)}


@pytest.mark.parametrize("stage", ["aggregate", "add_to_totals", "account"])
def test_the_daily_flow_resumes_at_any_stage_and_takes_in_late_messages(spark, sf001, monkeypatch, stage):
    half, whole = (tables_until(spark, sf001, end, "trip_messages") for end in (NOON, NOON + dt.timedelta(days=1)))
    folder = tempfile.mkdtemp(prefix="tripwise-test-")
    done = getattr(DailyFlow, stage)

    def stops(self, day, size):
        if day == dt.date(2024, 3, 5):
            raise InterruptedError("stopped for the test")
        done(self, day, size)

    with monkeypatch.context() as patch:
        patch.setattr(DailyFlow, stage, stops)
        with pytest.raises(InterruptedError):
            jobs.daily_flow_run(spark, half, folder)
    jobs.daily_flow_run(spark, half, folder)
    account = jobs.daily_flow_run(spark, whole, folder).toPandas()
    assert_same_rows(jobs.daily_flow_run(spark, whole, folder).toPandas(), account)

    # What the last day must say, from all messages at once.
    totals = jobs.end_to_end_trip_metrics(spark, whole).toPandas().groupby("entity_type").agg(
        trips=("trip_count", "sum"), revenue=("total_revenue", "sum"), entities=("entity_id", "count"))
    last = account[account.day == account.day.max()].set_index("entity_type").sort_index()
    assert (last.trips_so_far == totals.trips).all() and (abs(last.revenue_so_far - totals.revenue) < 1e-6).all()
    assert (account.groupby("entity_type").new_entities.sum() == totals.entities).all()
    account = account.sort_values("day")
    grown = account.groupby("entity_type").trips_so_far.diff().fillna(account.trips_so_far)
    assert (grown == account.messages - account.rejected).all()


def test_the_whole_flow_resumes_in_its_folder(spark, sf001):
    half, whole = (tables_until(spark, sf001, end, "trip_messages") for end in (NOON, NOON + dt.timedelta(days=1)))
    folder = tempfile.mkdtemp(prefix="tripwise-test-")
    jobs.end_to_end_trip_metrics(spark, half, folder)
    # The log grows: the stream finds the later messages in a new file of the same table.
    spark.read.parquet(os.path.join(whole, "trip_messages.parquet")).where(F.col("arrival_ts") >= utc_literal(NOON)).write.mode(
        "append").parquet(os.path.join(half, "trip_messages.parquet"))
    continued = jobs.end_to_end_trip_metrics(spark, half, folder)
    assert_same_rows(continued.toPandas(), jobs.end_to_end_trip_metrics(spark, whole).toPandas())

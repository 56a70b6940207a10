"""Totals carried from day to day, lookups in the consumer's table, and checks across layers."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tripwise.plans import  serving_views
from tripwise.streaming import consumer, jobs

ENTITY = ["entity_type", "entity_id"]


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_daily_commits_end_at_the_upserted_totals_and_can_be_repeated(spark, data_root, table):
    data, folder = os.path.join(data_root, table), tempfile.mkdtemp(prefix="tripwise-test-")
    days = serving_views.carry_forward_totals(spark, data, folder).toPandas()
    assert_same_rows(serving_views.carry_forward_totals(spark, data, folder).toPandas(), days)
    columns = ["metric_key", *ENTITY, "trip_count", "avg_duration", "total_distance", "total_revenue"]
    last = days.sort_values("day").groupby("metric_key").tail(1)[columns].reset_index(drop=True)
    totals = serving_views.upsert_metrics(spark, data).select(columns).toPandas()
    assert_same_rows(last, totals[totals.metric_key.isin(last.metric_key)].reset_index(drop=True))


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_lookups_and_states_agree_with_the_expiring_view(spark, data_root, table):
    data = os.path.join(data_root, table)
    metrics = ["metric_key", "trip_count", "avg_duration", "total_distance", "total_revenue", "expires_at"]
    live = serving_views.expiring_metrics(spark, data).select(metrics)
    found = jobs.served_metric_lookups(spark, data)
    requested = spark.read.parquet(os.path.join(data, "metric_totals.parquet")).select("metric_key")
    assert found.count() == requested.count()
    assert_same_rows(found.filter("found").select(metrics).toPandas(), live.join(requested, "metric_key", "left_semi").toPandas())
    assert found.filter("NOT found AND (trip_count IS NOT NULL OR expires_at IS NOT NULL)").count() == 0
    states = jobs.serving_states(spark, data)
    newest = states.agg(F.max("last_write")).first()[0]
    current = states.filter(F.col("expires_at") >= F.lit(newest)).select(
        "metric_key", *[F.col(f"session_{m}").alias(m) for m in consumer.METRICS], "expires_at")
    assert_same_rows(current.toPandas(), live.toPandas())

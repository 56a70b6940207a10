"""A window job that never ends: windows close by themselves, and later records correct them."""

import os
import tempfile
import time

import pandas as pd
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck
from tests.test_streaming import slices
from tripwise.plans import message_checks
from tripwise.plans.reference_sql import reference_sql
from tripwise.schemas import TOPIC_LOG
from tripwise.sources.streams import folder_stream
from tripwise.sources.tables import read_table
from tripwise.streaming import consumer, jobs
from tripwise.streaming.log_audit import read_gaps, run_log_audit
from tripwise.streaming.runner import OffsetRanges

KEY = ["entity_type", "entity_id", "window_start"]


def expected_feed(spark, data):
    """The closed windows, with closing times computed window by window from the whole log."""
    log = pd.read_parquet(os.path.join(data, "enriched_messages.parquet"), columns=["topic", "partition", "arrival_ts"])
    log["arrival_ts"] = log.arrival_ts.dt.tz_localize(None)
    windows = message_checks.enriched_window_metrics_all(spark, data).toPandas()
    closed = {}
    for entity, own in log[log.topic.str.startswith("enriched.")].groupby(log.topic.str.removeprefix("enriched.")):
        arrivals = [part.sort_values().reset_index(drop=True) for _, part in own.groupby("partition").arrival_ts]
        for end in windows[windows.entity_type == entity].window_end.unique():
            places = [a.searchsorted(end) for a in arrivals]
            if all(i < len(a) for i, a in zip(places, arrivals, strict=True)):
                closed[entity, end] = max(a[i] for i, a in zip(places, arrivals, strict=True))
    windows.insert(4, "closed_at", [closed.get(k) for k in zip(windows.entity_type, windows.window_end, strict=True)])
    return windows.dropna(subset="closed_at").astype({"closed_at": "datetime64[us]"}).reset_index(drop=True)


def test_the_feed_holds_every_closed_window(spark, sf001, odd):
    for data in (sf001, odd):
        assert_same_rows(jobs.running_window_feed(spark, data).toPandas(), expected_feed(spark, data))


def test_late_records_and_stops_change_nothing(spark, sf001):
    data, folder = (tempfile.mkdtemp(prefix="tripwise-test-") for _ in range(2))
    parts = tempfile.mkdtemp(prefix="tripwise-test-")
    # Every part spans the whole period, so most records come after their window was published.
    slices(read_table(spark, sf001, "enriched_messages"), parts, 3, "offset")
    for part in sorted(os.listdir(parts)):
        spark.read.parquet(os.path.join(parts, part)).write.mode("append").parquet(os.path.join(data, "enriched_messages.parquet"))
        feed = jobs.running_window_feed(spark, data, folder)
    want = expected_feed(spark, sf001)
    assert_same_rows(feed.toPandas(), want)

    # The written layer adds up to the same totals, and its offsets have no gaps.
    layer = folder_stream(spark, os.path.join(folder, "aggregated"), TOPIC_LOG)
    consumer.run_consumer(spark, layer, os.path.join(folder, "consumer"), os.path.join(folder, "cc"))
    totals = consumer.read_totals(spark, os.path.join(folder, "consumer")).toPandas().groupby("entity_type").trip_count.sum()
    assert (totals == want.groupby("entity_type").trip_count.sum()).all()
    numbers = spark.read.parquet(os.path.join(folder, "aggregated")).groupBy("topic", "partition").agg(
        F.min("offset").alias("first"), F.max("offset").alias("last"), F.count_distinct("offset").alias("n")).collect()
    assert numbers and all(r["first"] == 0 and r["last"] == r["n"] - 1 for r in numbers)


def test_a_running_job_publishes_without_being_asked(spark, sf001):
    folder = tempfile.mkdtemp(prefix="tripwise-test-")
    want = expected_feed(spark, sf001)
    try:
        deadline, found = time.time() + 120, 0
        while found < len(want) and time.time() < deadline:
            if not spark.streams.active:
                feed = jobs.running_window_feed(spark, sf001, folder, every="1 second")
            time.sleep(1)
            found = jobs.read_window_feed(spark, folder).count()
        assert found == len(want) and spark.streams.active
        assert feed.columns == list(want.columns)
    finally:
        for query in spark.streams.active:
            query.stop()


def test_offset_ranges_find_rereads_in_any_order(spark):
    ranges = OffsetRanges(spark, tempfile.mkdtemp(prefix="tripwise-test-") + "/r", ["partition", "offset"], "partition int, offset bigint")
    seen = set()
    batches = [[5, 6, 7, 7], [1, 2, 6], [], [4, 3, 3, 200_000, 70_000], [*range(65_500, 65_600)], [65_550, 200_000, 8, 1]]
    for number, offsets in enumerate(batches):
        rows = spark.createDataFrame([(0, o) for o in offsets] + [(1, o) for o in offsets], "partition int, offset long")
        for _ in range(2):  # a retry gets the same answer
            fresh = ranges.fresh(rows, number)
            assert sorted(r["offset"] for r in fresh.where("partition = 1").collect()) == sorted(set(offsets) - seen)
            fresh.unpersist()
        seen |= set(offsets)
    kept = ranges.ranges().where("partition = 0").orderBy("offset").collect()
    assert [(r["offset"], r["last_offset"]) for r in kept] == [(1, 8), (65_500, 65_599), (70_000, 70_000), (200_000, 200_000)]


def test_gaps_do_not_depend_on_batches(spark, odd):
    base = tempfile.mkdtemp(prefix="tripwise-test-")
    log = read_table(spark, odd, "enriched_messages").withColumn("layer", F.lit("enriched"))
    slices(log, os.path.join(base, "in"), 4, "offset")
    stream = folder_stream(spark, os.path.join(base, "in", "*"), log.schema, max_files_per_trigger=1)
    run_log_audit(spark, stream, os.path.join(base, "out"), os.path.join(base, "ck"))
    want = duck(odd).execute(reference_sql()["log_gap_audit"]).df()
    assert_same_rows(read_gaps(spark, os.path.join(base, "out")).toPandas(), want[want.layer == "enriched"].reset_index(drop=True))


def test_no_batch_leaves_a_cached_table(spark, sf001):
    held = spark.sparkContext._jsc.getPersistentRDDs
    before = held().size()
    folder = tempfile.mkdtemp(prefix="tripwise-test-")
    slices(read_table(spark, sf001, "aggregated_messages"), os.path.join(folder, "in"), 3, "offset")
    log = folder_stream(spark, os.path.join(folder, "in", "*"), TOPIC_LOG, max_files_per_trigger=1)
    consumer.run_consumer(spark, log, os.path.join(folder, "out"), os.path.join(folder, "ck"))
    jobs.running_window_feed(spark, sf001)
    assert held().size() == before

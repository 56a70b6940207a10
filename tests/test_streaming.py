"""Streaming jobs: stream equals batch over several micro-batches, restarts lose nothing,
replayed input changes nothing."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tripwise.plans import serving_views, trip_metrics
from tripwise.schemas import RAW_LOG, TOPIC_LOG
from tripwise.sources.streams import folder_stream
from tripwise.sources.tables import read_table
from tripwise.streaming import consumer, lifetime
from tripwise.session import utc_literal
from tripwise.streaming.jobs import  dedup_redelivered_messages, encode_window_messages


T0 = dt.datetime(2024, 3, 4)


def split_by_time(df, folder, column, parts, only=None):
    """Write ``df`` as ``parts`` files under ``folder``, each a consecutive range of
    ``column`` (exact quantile bounds); ``only`` limits which ranges (1-based) are written."""
    seconds = F.unix_micros(column)
    bounds = df.select(seconds.alias("_us")).approxQuantile("_us", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in only or range(1, parts + 1):
        lo, hi = edges[i - 1], edges[i]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (seconds > F.lit(lo))
        if hi is not None:
            cond = cond & (seconds <= F.lit(hi))
        df.filter(cond).coalesce(1).write.parquet(os.path.join(folder, f"part{i:02d}"))


def test_lifetime_stream_survives_restart_and_replay(spark, sf001):
    base = tempfile.mkdtemp(prefix="tripwise-test-")
    feed, out, ck = (os.path.join(base, n) for n in ("feed", "out", "ck"))
    log = read_table(spark, sf001, "trip_messages")
    drivers = read_table(spark, sf001, "drivers")
    files = os.path.join(feed, "*")
    split_by_time(log, feed, "arrival_ts", 4, only=[1, 2])
    lifetime.run_lifetime_job(spark, folder_stream(spark, files, RAW_LOG, max_files_per_trigger=1), drivers, out, ck)
    split_by_time(log, feed, "arrival_ts", 4, only=[3, 4])
    lifetime.run_lifetime_job(spark, folder_stream(spark, files, RAW_LOG, max_files_per_trigger=1), drivers, out, ck)
    before = lifetime.read_lifetime(spark, out).collect()
    lifetime.run_lifetime_job(spark, folder_stream(spark, files, RAW_LOG, max_files_per_trigger=1), drivers, out, ck)
    assert sorted(lifetime.read_lifetime(spark, out).collect()) == sorted(before)
    got = lifetime.read_lifetime(spark, out)
    from tripwise.streaming.jobs import stream_lifetime_metrics

    expected = stream_lifetime_metrics(spark, sf001)
    diff = got.join(expected, ["entity_type", "entity_id"], "full_outer").filter(
        (got["trip_count"] != expected["trip_count"]) | got["trip_count"].isNull() | expected["trip_count"].isNull()
        | (F.abs(got["total_revenue"] - expected["total_revenue"]) > 1e-6)
    )
    assert diff.count() == 0


def test_consumer_over_several_batches_equals_batch_views(spark, sf001):
    base = tempfile.mkdtemp(prefix="tripwise-test-")
    feed, out, ck = (os.path.join(base, n) for n in ("feed", "out", "ck"))
    split_by_time(read_table(spark, sf001, "aggregated_messages"), feed, "arrival_ts", 3)
    consumer.run_consumer(spark, folder_stream(spark, os.path.join(feed, "*"), TOPIC_LOG, max_files_per_trigger=1), out, ck)
    totals = consumer.read_totals(spark, out)
    expected = serving_views.aggregate_totals(spark, sf001)
    diff = totals.join(expected, ["entity_type", "entity_id"], "full_outer").filter(
        (totals["trip_count"] != expected["trip_count"]) | totals["trip_count"].isNull() | expected["trip_count"].isNull()
        | (F.abs(totals["total_revenue"] - expected["total_revenue"]) > 1e-6)
    )
    assert diff.count() == 0
    as_of = serving_views.latest_arrival(spark, sf001)
    serving = consumer.read_serving(spark, out, as_of).drop("avg_duration", "total_distance", "total_revenue")
    view = serving_views.expiring_metrics(spark, sf001, as_of).drop("avg_duration", "total_distance", "total_revenue")
    assert serving.exceptAll(view).count() == 0 and view.exceptAll(serving).count() == 0


def slices(df, folder, parts, *by):
    """Write ``df`` as ``parts`` files by a hash, so that each spans the whole period."""
    sliced = df.withColumn("_s", F.pmod(F.xxhash64(*by), F.lit(parts)))
    for i in range(parts):
        sliced.filter(F.col("_s") == i).drop("_s").coalesce(1).write.parquet(os.path.join(folder, f"part{i:02d}"))


def assert_same_windows(got, expected):
    cols = ["entity_type", "entity_id", "window_start", "window_end", "trip_count", "start_time"]
    assert got.select(cols).exceptAll(expected.select(cols)).count() == 0
    assert expected.select(cols).exceptAll(got.select(cols)).count() == 0


def test_tables_in_several_files_stream_whole(spark, sf001):
    base = tempfile.mkdtemp(prefix="tripwise-test-")
    log = read_table(spark, sf001, "trip_messages")
    log.repartition(5).write.parquet(os.path.join(base, "trip_messages.parquet"))
    got = dedup_redelivered_messages(spark, base)
    assert got.count() == log.select("partition", "offset").distinct().count()


def test_first_batches_without_usable_messages(spark, sf001):
    base = tempfile.mkdtemp(prefix="tripwise-test-")
    bad = spark.range(1).select(F.lit(0).alias("partition"), F.col("id").alias("offset"), utc_literal(T0).alias("arrival_ts"),
                                F.lit("{bad").alias("value"))
    raw, layer = os.path.join(base, "raw"), os.path.join(base, "aggregated")
    good = bad.withColumns({"offset": F.lit(1).cast("long"), "value": F.lit('{"price": 2, "driver_id": "d"}')})
    count = good.withColumn("value", F.lit('{"driver_id": "d", "trip_count": 3}'))
    for part, (trip, window) in enumerate(((bad, bad), (good, count))):
        trip.write.mode("append").parquet(raw)
        window.withColumn("topic", F.lit("aggregated.driver")).write.mode("append").parquet(layer)
        lifetime.run_lifetime_job(spark, folder_stream(spark, raw, RAW_LOG), read_table(spark, sf001, "drivers"), f"{base}/l", f"{base}/lc")
        consumer.run_consumer(spark, folder_stream(spark, layer, TOPIC_LOG), f"{base}/c", f"{base}/cc")
        assert lifetime.read_lifetime(spark, f"{base}/l").count() == 4 * part
        assert [r["trip_count"] for r in consumer.read_totals(spark, f"{base}/c").collect()] == [3] * part


def test_consumer_with_out_of_order_batches_equals_batch_view(spark, sf001):
    base = tempfile.mkdtemp(prefix="tripwise-test-")
    feed, out, ck = (os.path.join(base, n) for n in ("feed", "out", "ck"))
    log = read_table(spark, sf001, "aggregated_messages")
    # Slices by a hash of the position, so every batch spans the whole period.
    sliced = log.withColumn("_s", F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(3)))
    for i in range(3):
        sliced.filter(F.col("_s") == i).drop("_s").coalesce(1).write.parquet(os.path.join(feed, f"part{i:02d}"))
    consumer.run_consumer(spark, folder_stream(spark, os.path.join(feed, "*"), TOPIC_LOG, max_files_per_trigger=1), out, ck)
    as_of = serving_views.latest_arrival(spark, sf001)
    got = consumer.read_serving(spark, out, as_of)
    view = serving_views.expiring_metrics(spark, sf001, as_of)
    cols = ["metric_key", "trip_count", "last_write", "expires_at"]
    assert got.select(cols).exceptAll(view.select(cols)).count() == 0
    assert view.select(cols).exceptAll(got.select(cols)).count() == 0
    diff = got.join(view, "metric_key").filter(F.abs(got["total_revenue"] - view["total_revenue"]) > 1e-6)
    assert diff.count() == 0


def test_preprocessing_restart_writes_each_record_once(spark, sf001):
    from tripwise.streaming import preprocess

    base = tempfile.mkdtemp(prefix="tripwise-test-")
    feed, out, ck = (os.path.join(base, n) for n in ("feed", "out", "ck"))
    log = read_table(spark, sf001, "trip_messages")
    drivers = read_table(spark, sf001, "drivers")
    files = os.path.join(feed, "*")
    split_by_time(log, feed, "arrival_ts", 3, only=[1])
    preprocess.run_preprocessing(spark, folder_stream(spark, files, RAW_LOG, max_files_per_trigger=1), drivers, out, ck)
    split_by_time(log, feed, "arrival_ts", 3, only=[2, 3])
    preprocess.run_preprocessing(spark, folder_stream(spark, files, RAW_LOG, max_files_per_trigger=1), drivers, out, ck)
    enriched = preprocess.read_enriched(spark, out).select(*preprocess.ENRICHED_COLUMNS)
    from tripwise.streaming.jobs import enrich_trip_stream

    expected = enrich_trip_stream(spark, sf001)
    assert enriched.exceptAll(expected).count() == 0 and expected.exceptAll(enriched).count() == 0
    rejected = preprocess.read_quarantine(spark, out).select("partition", "offset")
    assert rejected.count() == rejected.distinct().count() > 0


def test_late_cutoff_keeps_everything_with_unbounded_lateness(spark, sf001):
    from tripwise.plans import trip_metrics
    from tripwise.streaming.jobs import late_trip_cutoff_stream

    cols = ["entity_type", "entity_id", "window_start", "trip_count"]
    loose = late_trip_cutoff_stream(spark, sf001, "3650 days")
    expected = trip_metrics.all_entity_window_metrics(spark, sf001)
    assert loose.select(cols).exceptAll(expected.select(cols)).count() == 0
    assert expected.select(cols).exceptAll(loose.select(cols)).count() == 0
    tight = late_trip_cutoff_stream(spark, sf001, "1 minute")
    joined = tight.alias("t").join(expected.alias("e"), ["entity_type", "entity_id", "window_start"], "left")
    assert joined.filter("e.trip_count IS NULL OR t.trip_count > e.trip_count").count() == 0
    kept = tight.filter("entity_type = 'driver'").agg(F.sum("trip_count")).first()[0]
    total = expected.filter("entity_type = 'driver'").agg(F.sum("trip_count")).first()[0]
    assert 0 < kept < total


def test_late_trips_follow_from_arrival_times_alone(spark):
    from tripwise.streaming.late_cutoff import mark_late

    # Made up: minutes of start and arrival. The trip that starts at 15 arrives at 16 and, with a bound
    # of 10 minutes, closes the window that ends at 5.
    minutes = [(1, 2), (2, 16), (3, 17), (15, 16), (15, 400)]
    rows = [(T0 + dt.timedelta(minutes=s), T0 + dt.timedelta(minutes=a)) for s, a in minutes]
    for parts in (1, 5):
        trips = spark.createDataFrame(rows[::-1], "start_time timestamp, arrival_ts timestamp").repartition(parts)
        late = mark_late(trips, "10 minutes").filter("late").collect()
        assert [r["arrival_ts"] for r in late] == [T0 + dt.timedelta(minutes=17)]


def test_window_job_message_layer_decodes_to_its_windows(spark, sf001):
    from tripwise.operators.messages import dispatch_aggregates
    from tripwise.operators.totals import merge_metrics
    from tripwise.streaming.jobs import encode_window_messages

    windows = spark.createDataFrame(
        [("driver", "d 1", T0, T0 + dt.timedelta(minutes=5), 3, 10.5, 4.0, 30.25, T0), ("h3", "6.0", T0, T0 + dt.timedelta(minutes=5), 2, 7.0, 1.5, 9.0, None)],
        "entity_type string, entity_id string, window_start timestamp, window_end timestamp, trip_count long, "
        "avg_duration double, total_distance double, total_revenue double, start_time timestamp",
    )
    messages = encode_window_messages(windows).withColumn("offset", F.monotonically_increasing_id())
    decoded = dispatch_aggregates(messages)
    got = {r["entity_id"]: r for r in decoded.collect()}
    assert got["d 1"]["trip_count"] == 3 and got["d 1"]["total_revenue"] == 30.25 and got["d 1"]["start_time"] == T0
    assert got["6.0"]["entity_type"] == "h3" and got["6.0"]["start_time"] is None
    merged = merge_metrics(decoded, ["entity_type", "entity_id"]).filter("entity_id = 'd 1'").first()
    assert merged["avg_duration"] == 10.5

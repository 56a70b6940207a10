"""The whole flow from raw messages to lifetime totals, one day of arrivals after another.

Each day passes through four stages: decode and enrich, windows, totals, account. The first two depend on
nothing but the day, so those of a few days run side by side; totals are added strictly day by day.

Every stage stores its result under the day and the number of messages that the day had. A run that was
stopped therefore goes on with the stage that is missing, a day without new messages is not touched again,
and a day that has grown is done anew, of which the ledger adds only what has changed to the totals.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.operators.messages import POSITION, distinct_positions
from tripwise.schemas import ENTITY_NAMES, MEASURES
from tripwise.streaming.day_ledger import KEYS, SUMS, DayLedger
from tripwise.streaming.preprocess import enrich_accepted, slim_classified, snapshot_dimension
from tripwise.streaming.runner import VersionedTable, day_folders
from tripwise.streaming.window_jobs import partial_windows

# Days that are decoded side by side.
DAYS_AT_ONCE = 4
DECODED = (
    "partition int, offset bigint, arrival_ts timestamp, driver_id string, driver_key string, passenger_id string, "
    "h3_region string, start_time timestamp, duration_min double, distance_km double, price double, reason string, value string"
)
WINDOWS = (
    "entity_type string, entity_id string, trip_count bigint, total_duration double, total_distance double, "
    "total_revenue double, start_time timestamp, window_start timestamp, window_end timestamp"
)
ACCOUNT = "entity_type string, messages bigint, rejected bigint, windows bigint"


class DailyFlow:
    """One flow with its folders; :meth:`run` does what is missing."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.ledger = DayLedger(spark, os.path.join(folder, "ledger"))

    def stage(self, name: str, day: dt.date, schema: str) -> VersionedTable:
        return VersionedTable(self.spark, os.path.join(self.folder, name, f"day={day}"), schema)

    def run(self, raw: DataFrame, drivers: DataFrame) -> None:
        """Bring all days of ``raw`` up to date, oldest first."""
        dated = raw.withColumn("day", F.to_date("arrival_ts"))
        # One row per day.
        sizes = {r["day"]: r["count"] for r in dated.select(*POSITION, "day").distinct().groupBy("day").count().collect()}
        due = {day: sizes[day] for day in sorted(sizes) if not self.stage("accounts", day, ACCOUNT).complete(sizes[day])}
        if not due:
            return
        # The days that are due are laid out by day in one pass over the log.
        staged = os.path.join(self.folder, "raw", f"upto={sum(sizes.values())}")
        dated.where(F.col("day").isin(list(due))).hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(staged)
        lookup = snapshot_dimension(self.spark, drivers, os.path.join(self.folder, "driver_snapshot"))

        def prepare(day: dt.date) -> None:
            self.enrich(day, due[day], self.spark.read.schema(raw.schema).parquet(f"{staged}/day={day}"), lookup)
            self.aggregate(day, due[day])

        with ThreadPoolExecutor(DAYS_AT_ONCE) as pool:
            for day, prepared in [(day, pool.submit(prepare, day)) for day in due]:
                prepared.result()
                self.add_to_totals(day, due[day])
                self.account(day, due[day])

    def enrich(self, day: dt.date, size: int, messages: DataFrame, lookup: DataFrame) -> None:
        """Decode the day; rejected messages are kept with their reason and text, as its quarantine."""
        decoded = self.stage("decoded", day, DECODED)
        decoded.commit(distinct_positions(slim_classified(messages)), size)
        accepted = decoded.latest(before=size + 1).where("reason IS NULL")
        records = enrich_accepted(accepted, lookup).select(*POSITION, "arrival_ts", *KEYS, "start_time", *MEASURES)
        self.stage("enriched", day, "").commit(records, size, partition_by=["entity_type"])

    def aggregate(self, day: dt.date, size: int) -> None:
        """Sums of the day's 5-minute windows, as the aggregated layer."""
        path = self.stage("enriched", day, (
            "partition int, offset bigint, arrival_ts timestamp, entity_id string, start_time timestamp, duration_min double, "
            "distance_km double, price double, entity_type string"))
        self.stage("aggregated", day, WINDOWS).commit(partial_windows(path.latest(before=size + 1), KEYS), size)

    def add_to_totals(self, day: dt.date, size: int) -> None:
        windows = self.stage("aggregated", day, WINDOWS).latest(before=size + 1)
        self.ledger.post(day, windows.withColumnRenamed("total_duration", "weighted_duration").groupBy(*KEYS).agg(
            *[F.sum(c).alias(c) for c in SUMS]))

    def account(self, day: dt.date, size: int) -> None:
        decoded = self.stage("decoded", day, DECODED).latest(before=size + 1)
        counts = decoded.agg(F.count("*").alias("messages"), F.count("reason").alias("rejected"))
        windows = self.stage("aggregated", day, WINDOWS).latest(before=size + 1).groupBy("entity_type").agg(F.count("*").alias("windows"))
        rows = counts.withColumn("entity_type", F.explode(F.array(*map(F.lit, ENTITY_NAMES)))).join(
            F.broadcast(windows), "entity_type", "left").fillna(0, "windows")
        self.stage("accounts", day, ACCOUNT).commit(rows.select("entity_type", "messages", "rejected", "windows").coalesce(1), size)

    def accounts(self) -> DataFrame:
        """Per day and entity type: what came in, what was rejected, and the totals after the day."""
        root = os.path.join(self.folder, "accounts")
        newest = [f"{root}/day={day}/v={self.stage('accounts', day, ACCOUNT).latest_version():012d}" for day in day_folders(self.spark, root)]
        rows = self.spark.read.schema(f"{ACCOUNT}, day date").option("basePath", root).parquet(*newest)
        posted = self.ledger.postings()
        first = posted.groupBy(*KEYS).agg(F.min("day").alias("day")).groupBy("day", "entity_type").agg(F.count("*").alias("new_entities"))
        sums = posted.groupBy("day", "entity_type").agg(
            F.sum("trip_count").alias("trips"), F.sum("total_distance").alias("distance"), F.sum("total_revenue").alias("revenue"))
        so_far = Window.partitionBy("entity_type").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
        return rows.join(first, ["day", "entity_type"], "left").join(sums, ["day", "entity_type"], "left").fillna(
            0, ["new_entities", "trips", "distance", "revenue"]).select(
            "day", "entity_type", "messages", "rejected", "windows", "new_entities",
            *[F.sum(c).over(so_far).alias(f"{c}_so_far") for c in ("trips", "distance", "revenue")])

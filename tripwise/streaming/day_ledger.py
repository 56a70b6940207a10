"""Lifetime totals kept day by day, where any day can be posted again.

The ledger remembers what each day added. When a day is posted a second time, because more of it has
arrived, only the difference goes into the totals. Half a day followed by the whole day
therefore gives the same totals as the whole day at once, and a day without news changes nothing.

A posting is first written under the day, with the next number of the ledger, and then added to the
totals under the same number. One that was stopped in between is completed by the next call.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.streaming.runner import BucketedTable, VersionedTable, day_folders, local_rows

KEYS = ["entity_type", "entity_id"]
SUMS = ("trip_count", "weighted_duration", "total_distance", "total_revenue")
SCHEMA = (
    "entity_type string, entity_id string, trip_count bigint, weighted_duration double, total_distance double, "
    "total_revenue double"
)


def _added(current: DataFrame | None, change: DataFrame) -> DataFrame:
    both = change if current is None else current.unionByName(change)
    return both.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUMS])


class DayLedger:
    """Postings per day and the lifetime totals that they add up to, under one folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.days_dir = spark, f"{root.rstrip('/')}/days"
        self.totals = BucketedTable(spark, f"{root.rstrip('/')}/totals", KEYS, SCHEMA)
        self._recover()

    def _day(self, day: dt.date) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.days_dir}/day={day}", SCHEMA)

    def days(self) -> list[dt.date]:
        return day_folders(self.spark, self.days_dir)

    def _recover(self) -> None:
        last = self.totals.last_commit() or 0
        for day in self.days():
            number = self._day(day).latest_version()
            if number is not None and number > last:
                self._apply(day, number)

    def _apply(self, day: dt.date, number: int) -> None:
        new, old = self._day(day).latest(before=number + 1), self._day(day).latest(before=number)
        if old is not None:
            new = _added(new, old.select(*KEYS, *[(-F.col(c)).alias(c) for c in SUMS]))
            new = new.where(" OR ".join(f"{c} != 0" for c in SUMS))
        self.totals.merge(new, number, _added)

    def open_with(self, totals: DataFrame) -> None:
        """Start from existing totals; does nothing once the ledger has any."""
        if self.totals.last_commit() is None:
            self.totals.merge(totals, 0, _added)

    def changed(self, days: DataFrame) -> list[dt.date]:
        """The days of ``days`` (``day``, keys and sums) that differ from what was posted, oldest first."""
        posted = self.postings().join(F.broadcast(days.select("day").distinct()), "day")
        both = days.select("day", *KEYS, *SUMS, F.lit(1).alias("_side")).unionByName(posted.withColumn("_side", F.lit(-1)))
        # Sums of the same rows in another order may differ in their last digits.
        apart = F.abs(F.sum("_side")) + F.abs(F.sum(F.col("trip_count") * F.col("_side")))
        for c in SUMS[1:]:
            apart = apart + (F.abs(F.sum(F.col(c) * F.col("_side"))) > 1e-9 * F.sum(F.abs(c))).cast("int")
        found = both.groupBy("day", *KEYS).agg(apart.alias("_apart")).where("_apart > 0").select("day").distinct()
        return sorted(r["day"] for r in found.collect())

    def post(self, day: dt.date, sums: DataFrame) -> None:
        """Make ``sums`` (one row per entity) what the day adds to the totals."""
        number = (self.totals.last_commit() or 0) + 1
        self._day(day).commit(sums.select(*KEYS, *SUMS), number)
        self._apply(day, number)

    def postings(self) -> DataFrame:
        """What every day adds, as last posted: ``day``, keys and sums."""
        days = [(day, self._day(day).latest_version()) for day in self.days()]
        paths = [f"{self.days_dir}/day={day}/v={number:012d}" for day, number in days if number is not None]
        if not paths:
            return local_rows(self.spark, [], f"{SCHEMA}, day date")
        return self.spark.read.schema(f"{SCHEMA}, day date, v string").option("basePath", self.days_dir).parquet(*paths).drop("v")

"""Running bounded streams to completion and committing versioned tables from micro-batches."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def drain(writer: DataStreamWriter, checkpoint: str, timeout_s: float | None = None) -> StreamingQuery:
    """Process everything available now (in as many micro-batches as the source's limits
    give), then stop. Restarting with the same checkpoint resumes where this run ended."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query


def launch(writer: DataStreamWriter, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Start a job. With ``every`` None, process what is available and stop (a backfill or
    a bounded replay); otherwise keep running with a processing-time trigger of that
    interval (for example "5 seconds") and return the running query."""
    if every is None:
        return drain(writer, checkpoint)
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=every).start()


def local_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A few rows of bookkeeping (numbers, texts) as a table, without a task in Python."""
    names = [field.split(" ")[0] for field in schema.split(", ")]
    text = json.dumps([dict(zip(names, row, strict=True)) for row in rows])
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{schema.replace(' ', ':').replace(',:', ', ')}>>")))


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folder_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in a folder; none if it does not exist."""
    root, fs = _hadoop_path(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []


def day_folders(spark: SparkSession, folder: str) -> list[dt.date]:
    """The days that have a ``day=`` folder, oldest first."""
    return sorted(dt.date.fromisoformat(n[4:]) for n in folder_names(spark, folder) if n.startswith("day="))


class VersionedTable:
    """A Parquet table replaced as a whole by each micro-batch, one folder per version.

    ``commit(df, version)`` writes ``v=<version>`` and is skipped when that version is
    already complete (its ``_SUCCESS`` marker exists), so a retried micro-batch never
    applies twice. Readers take the highest complete version. Works on any Hadoop-
    compatible shared file system. With ``keep``, a run deletes the versions that it wrote
    itself beyond the newest ``keep``; otherwise all are kept.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str | None = None, keep: int | None = None):
        self.spark = spark
        self.root = root
        self.keep = keep
        self._own: list[int] = []
        # With a schema, a version without rows can be read too.
        self.schema = schema

    def _path(self, version: int) -> str:
        return f"{self.root.rstrip('/')}/v={version:012d}"

    def complete(self, version: int) -> bool:
        marker, fs = _hadoop_path(self.spark, f"{self._path(version)}/_SUCCESS")
        return bool(fs.exists(marker))

    def _candidates(self) -> list[int]:
        return sorted((int(n[2:]) for n in folder_names(self.spark, self.root) if n.startswith("v=")), reverse=True)

    def versions(self) -> list[int]:
        """Every complete version, oldest first."""
        return sorted(v for v in self._candidates() if self.complete(v))

    def latest_version(self, before: int | None = None) -> int | None:
        """The newest complete version (below ``before`` if given). Checks markers from the
        newest folder down, so the cost does not grow with the number of versions."""
        for v in self._candidates():
            if (before is None or v < before) and self.complete(v):
                return v
        return None

    def latest(self, before: int | None = None) -> DataFrame | None:
        version = self.latest_version(before)
        if version is None:
            return None
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(self._path(version))

    def commit(self, df: DataFrame, version: int, partition_by: list[str] | None = None) -> bool:
        if self.complete(version):
            return False
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self._path(version))
        self._own.append(version)
        while self.keep and len(self._own) > self.keep:
            path, fs = _hadoop_path(self.spark, self._path(self._own.pop(0)))
            fs.delete(path, True)
        return True


class OffsetRanges:
    """Exact removal of re-read log positions across micro-batches, whatever their order.

    What was read is kept as ranges of offsets without a gap, per log partition. A log that is read in
    order has one range per partition, however long it is; a batch that arrives out of order
    leaves gaps, which close when the missing messages turn up. Nothing is dropped as late.

    Offsets are compared in blocks of ``BLOCK``, so a log partition that holds most of the messages is
    spread over many tasks. One row per range and block takes part, not one per earlier message.
    """

    BLOCK = 1 << 16

    def __init__(self, spark: SparkSession, root: str, keys: list[str], key_schema: str):
        self.spark = spark
        *self.log, self.offset = keys
        self.table = VersionedTable(spark, root, f"{key_schema}, last_offset bigint", keep=2)

    def _block(self, offset: Column) -> Column:
        return F.shiftright(offset, 16)

    def fresh(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Rows of ``batch``, one per position, whose position no earlier batch had.

        The result is persisted; unpersist it when done. A retried batch gets the same answer. Keep
        ``batch`` slim: every column rides through the de-duplication shuffle."""
        rows = batch.withColumn("_block", self._block(F.col(self.offset))).withColumn("_last", F.lit(None).cast("long"))
        known = self.table.latest(before=batch_id)
        if known is not None:
            blocks = F.sequence(self._block(F.col(self.offset)), self._block(F.col("last_offset")))
            start, end = F.col("_block") * self.BLOCK, F.col("_block") * self.BLOCK + (self.BLOCK - 1)
            touched = rows.select(*self.log, "_block").distinct()
            clipped = known.withColumn("_block", F.explode(blocks)).join(touched, [*self.log, "_block"], "left_semi").select(
                *self.log, "_block", F.greatest(self.offset, start).alias(self.offset), F.least("last_offset", end).alias("_last"))
            rows = rows.unionByName(clipped, allowMissingColumns=True)
        # Ranges come before the rows at their first offset.
        order = Window.partitionBy(*self.log, "_block").orderBy(self.offset, F.col("_last").isNull())
        marked = rows.withColumn("_read_to", F.max("_last").over(order.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
            "_before", F.lag(self.offset).over(order))
        new = F.col("_last").isNull() & F.coalesce(F.col("_read_to") < F.col(self.offset), F.lit(True)) & F.coalesce(
            F.col("_before") < F.col(self.offset), F.lit(True))
        fresh = marked.where(new).select(*batch.columns).persist()
        self.table.commit(self.joined(known, self.unbroken(fresh)), batch_id)
        return fresh

    def unbroken(self, positions: DataFrame) -> DataFrame:
        """Ranges within blocks of distinct positions."""
        order = Window.partitionBy(*self.log, self._block(F.col(self.offset))).orderBy(self.offset)
        run = (F.col(self.offset) - F.row_number().over(order)).alias("_run")
        block = self._block(F.col(self.offset)).alias("_block")
        return positions.select(*self.log, self.offset, block, run).groupBy(*self.log, "_block", "_run").agg(
            F.min(self.offset).alias(self.offset), F.max(self.offset).alias("last_offset")).drop("_block", "_run")

    def joined(self, known: DataFrame | None, new: DataFrame) -> DataFrame:
        """Disjoint ranges, those without a gap between them joined; one row per range takes part."""
        ranges = new if known is None else known.unionByName(new)
        order = Window.partitionBy(*self.log).orderBy(self.offset)
        starts = F.coalesce(F.lag("last_offset").over(order) + 1 < F.col(self.offset), F.lit(True)).cast("long")
        run = F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0))
        return ranges.withColumn("_starts", starts).withColumn("_run", run).groupBy(*self.log, "_run").agg(
            F.min(self.offset).alias(self.offset), F.max("last_offset").alias("last_offset")).drop("_run")

    def ranges(self) -> DataFrame | None:
        """First and last offset of every range read so far."""
        return self.table.latest()


class BucketedTable:
    """A keyed Parquet table of which each commit rewrites only the hash buckets that it touches.

    A commit writes the new content of its buckets, then a list that names, for every bucket, the commit
    that wrote it last. The list makes the commit visible at once; a commit that stopped
    before it leaves the table as it was. Commits are numbered by the caller and apply in that order; one
    that is not above the last completed one is a repetition and changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: str, buckets: int = 16):
        self.spark, self.keys, self.schema, self.buckets = spark, keys, schema, buckets
        self.data = f"{root.rstrip('/')}/data"
        self.lists = VersionedTable(spark, f"{root.rstrip('/')}/lists", "bucket int, written bigint", keep=2)

    def _read(self, where: dict[int, int]) -> DataFrame | None:
        if not where:
            return None
        paths = [f"{self.data}/written={v}/bucket={b}" for b, v in sorted(where.items())]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _where(self, before: int | None = None) -> dict[int, int]:
        current = self.lists.latest(before)
        # One row per bucket.
        return {} if current is None else {r["bucket"]: r["written"] for r in current.collect()}

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def read(self, before: int | None = None) -> DataFrame:
        """The newest content, or that before a commit."""
        found = self._read(self._where(before))
        return self.spark.createDataFrame([], self.schema) if found is None else found

    def last_commit(self) -> int | None:
        return self.lists.latest_version()

    def merge(self, change: DataFrame, commit: int, combine: Callable[[DataFrame | None, DataFrame], DataFrame]) -> bool:
        """Replace the buckets of ``change`` by ``combine(their content, change)``; False if ``commit`` was done before."""
        last = self.last_commit()
        if last is not None and commit <= last:
            return False
        where = self._where(before=commit)
        change = change.persist()
        touched = [r["bucket"] for r in change.select(self.bucket().alias("bucket")).distinct().collect()]
        merged = combine(self._read({b: where[b] for b in touched if b in where}), change)
        if touched:
            merged.withColumn("bucket", self.bucket()).hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(
                f"{self.data}/written={commit}")
        now = where | dict.fromkeys(touched, commit)
        self.lists.commit(local_rows(self.spark, sorted(now.items()), "bucket int, written bigint"), commit)
        change.unpersist()
        return True

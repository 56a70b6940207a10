"""Streaming sources: a stored table or a folder of log files read as an unbounded stream."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripwise.schemas import TABLES
from tripwise.sources.tables import table_path


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or a folder of files) as a stream with its
    declared schema. New files in the table's folder are picked up in later micro-batches."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return folder_stream(spark, table_path(data_dir, name), TABLES[name], max_files_per_trigger)
    # A stream reads folders only; the filter leaves this one file of the data folder.
    reader = spark.readStream.schema(TABLES[name]).option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(data_dir)


def folder_stream(spark: SparkSession, folder: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read every Parquet file under ``folder`` as a stream (one file per trigger if asked)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def date_files_in_order(spark: SparkSession, folder: str) -> None:
    """Give the files of a folder times in the order of their names, one millisecond apart.

    A stream takes files by their time, and tasks that write side by side end in any order."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = sorted((f.getPath() for f in fs.listStatus(root) if f.getPath().getName().startswith("part-")), key=lambda p: p.getName())
    start = int(time.time() * 1000) - len(files)
    for number, file in enumerate(files):
        fs.setTimes(file, start + number, -1)


def kafka_log_stream(spark: SparkSession, servers: str, topics: list[str], **options: str) -> DataFrame:
    """A message log from Kafka in the log-table shape (topic, partition, offset,
    arrival_ts, value), from the earliest offset when the checkpoint has none.

    Needs the spark-sql-kafka connector on the classpath; the file-based logs above have
    the same shape, so every job accepts either.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().selectExpr(
        "topic", "partition", "offset", "timestamp AS arrival_ts", "CAST(value AS STRING) AS value"
    )


def kafka_sink(messages: DataFrame, servers: str, checkpoint: str):
    """Publish (topic, value) rows to Kafka, one topic per row; returns the started query.

    Needs the spark-sql-kafka connector on the classpath."""
    return (
        messages.selectExpr("topic", "CAST(value AS STRING) AS value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("checkpointLocation", checkpoint)
        .start()
    )

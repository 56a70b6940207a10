"""JSON-lines folders: append rows, read them back with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def append_jsonl(df: DataFrame, path: str) -> None:
    """Append every row as one JSON object per line; nulls are written, not dropped."""
    (
        df.write.mode("append")
        .option("ignoreNullFields", "false")
        .option("timestampFormat", JSON_TIME_FORMAT)
        .json(path)
    )


def read_jsonl(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a JSON-lines folder with ``schema``; a line that does not fit fails the read."""
    return (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .option("timestampFormat", JSON_TIME_FORMAT)
        .option("allowNonNumericNumbers", "true")
        .json(path)
    )

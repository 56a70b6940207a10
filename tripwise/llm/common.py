"""What the corpus operators share: words, row keys, safe column names, written tables."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.session import run_dir

# Functions sent to executors carry their code along, so this package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

# Words are runs of anything but space, tab, line feed, vertical tab, form feed and return.
BLANKS = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def document_key(docs: DataFrame) -> Column:
    """A 64-bit key of a document row's id, source and text; never null.

    Rows that agree in all three share the key, so decisions that depend on nothing else can be
    joined back to the rows, whatever ids are null or repeated.
    """
    parts = [F.col(c) for c in ("doc_id", "source", "text")]
    return F.xxhash64(*parts, *[p.isNull() for p in parts])


def kind_counts(spans: str, kinds: tuple[str, ...]) -> list[Column]:
    """``n_<kind>`` for an array of spans with a ``kind``."""
    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return [count(kind) for kind in kinds]


def span_texts(spans: str, base: tuple[str, ...]) -> list[Column]:
    """``base_sha256``, a digest of the spans of ``base`` kinds to compare scans by, and ``spans``, all as text."""
    def text(found: Column) -> Column:
        return F.array_join(F.transform(
            found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return [F.sha2(text(F.filter(spans, lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
            text(F.col(spans)).alias("spans")]


def hash_sample(df: DataFrame, order: Column, size: int) -> DataFrame:
    """At most ``size`` rows, those with the least hash ``order``; the same ones in every run.

    Rows beyond about twice the share that is needed are dropped where they are read, so what
    tasks send on does not grow with their number.
    """
    share = min(1.0, (2 * size + 100) / max(1, df.count()))
    return df.where(F.abs(order / F.lit(2.0**63)) <= share).orderBy(F.abs(order / F.lit(2.0**63)), order).limit(size)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (names are not case-sensitive)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"{name}_"
    return name


def join_decisions(docs: DataFrame, decisions: DataFrame, how: str = "inner") -> tuple[DataFrame, dict[str, str]]:
    """Join per-key ``decisions`` (column ``document_key`` and others) to whole document rows.

    Returns the joined rows and the names that the decision columns have there, chosen so that
    they clash with no column of ``docs``.
    """
    names: dict[str, str] = {}
    for c in decisions.columns:
        names[c] = free_name(docs, f"decided_{c}")
    right = decisions.select([F.col(c).alias(n) for c, n in names.items()])
    key = names["document_key"]
    return docs.withColumn(key, document_key(docs)).join(right, key, how), names


# Removes the shuffle files of a query when it ends. Safe here: what was written is never recomputed.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(spark: SparkSession, df: DataFrame, job: str, *partition_by: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint root and read it back.

    The written table cuts the lineage, survives lost executors and has a known size, which lets
    Spark broadcast it only where it is small.
    """
    return written(spark, df, run_dir(spark, job), *partition_by)


def written(spark: SparkSession, df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """:func:`stored` in a folder of the caller's choice, which must not exist yet."""
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path, partitionBy=list(partition_by) or None)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def working_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """A new folder of the shared checkpoint root for tables that are of no use after the block, which removes it."""
    folder = run_dir(spark, job)
    try:
        yield folder
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

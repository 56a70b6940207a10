"""Session settings the jobs rely on, and where jobs keep state they write themselves."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job in this library expects: UTC session time, ANSI off-by-default behaviour
# is not relied on (all risky casts use try_* functions), AQE with skew handling on.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str = "local[*]", app: str = "tripwise", **conf: str) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    merged = dict(RECOMMENDED_CONF)
    merged.update(conf)
    for key, value in merged.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def utc_micros(value: dt.datetime) -> int:
    """Microseconds since the epoch of a UTC time, given with or without its zone."""
    aware = value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    return (aware - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def utc_literal(value: dt.datetime | None) -> Column:
    """A timestamp literal that means ``value`` in UTC, wherever the program runs."""
    return F.lit(None).cast("timestamp") if value is None else F.timestamp_micros(F.lit(utc_micros(value)))


def first_utc(df: DataFrame, time: Column) -> dt.datetime | None:
    """The timestamp ``time`` (an aggregate over ``df``) as a UTC datetime without a zone."""
    micros = df.agg(F.unix_micros(time)).first()[0]
    return None if micros is None else dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)


def use_utc(spark: SparkSession) -> None:
    """Day, hour and window boundaries are defined in UTC; pin the session time zone."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor and the driver can reach). Only a
    local-mode session without one gets a fresh private folder, as tests and laptops need.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder for state and "
                "intermediate tables"
            )
        root = tempfile.mkdtemp(prefix="tripwise-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder under the shared checkpoint root for one run of ``job``."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "runs", job, uuid.uuid4().hex)

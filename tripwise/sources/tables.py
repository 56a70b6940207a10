"""Scan the stored tables with their declared schemas.

A data folder holds one Parquet file (or folder) per table, named ``<table>.parquet``.
Scans use the declared schema from :mod:`tripwise.schemas`; the file footer is checked
against it first, so a file whose columns differ in name or type fails instead of being
silently coerced or filled with nulls. By default one footer stands for all files of a table;
``every_file`` checks them all.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripwise.schemas import TABLES


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def check_schema(found: StructType, declared: StructType, name: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    want = {f.name: f.dataType for f in declared.fields}
    problems = []
    for col, dtype in want.items():
        if col not in have:
            problems.append(f"missing column {col}")
        elif have[col] != dtype:
            problems.append(f"column {col} is {have[col].simpleString()}, declared {dtype.simpleString()}")
    for col in have:
        if col not in want:
            problems.append(f"unexpected column {col}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


# Footers that are read at once.
FOOTERS_AT_ONCE = 16


def check_every_file(spark: SparkSession, path: str, declared: StructType, name: str) -> None:
    """Fail if any file of a table differs from the declared schema, and say which. Reads footers only."""
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        files = spark.read.schema(declared).parquet(path).inputFiles()
        for file, found in zip(files, pool.map(lambda f: spark.read.parquet(f).schema, files), strict=True):
            check_schema(found, declared, f"{name} ({file.rsplit('/', 1)[-1]})")


def read_table(spark: SparkSession, data_dir: str, name: str, validate: bool = True, every_file: bool = False) -> DataFrame:
    """Read one table with its declared schema; validate the stored footer, or those of all its files, first."""
    path = table_path(data_dir, name)
    declared = TABLES[name]
    if every_file:
        check_every_file(spark, path, declared, name)
    elif validate:
        # Reading the schema only touches Parquet footers, not data pages.
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)

"""Prepare a training corpus: quality rules, near duplicates, benchmark leaks, source mix, shards.

Each stage is a function of the session, the documents that its predecessor kept and the folder
with the other tables. :func:`run` applies them in order and writes every stage's output, so a lost
executor costs a part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwise.llm.common import stored
from tripwise.llm.decontamination import without_items
from tripwise.llm.extendible_shards import shard_documents
from tripwise.llm.line_frequency import clean_documents
from tripwise.llm.simhash_dedup import without_near_duplicates
from tripwise.llm.source_mix import mixed_documents
from tripwise.sources.tables import table_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop poor documents, and from the others the lines that many documents of their host share."""
    return clean_documents(spark, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(spark, docs)


# Benchmark items with fewer words are phrases that any text may hold.
LEAST_ITEM_WORDS = 8


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the ``benchmark`` table."""
    items = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return without_items(spark, docs, items, least_words=LEAST_ITEM_WORDS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixed_documents(spark, docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's shard; shards hold at most 64 MB of text."""
    return shard_documents(spark, docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), "corpus-pipeline")
    return docs

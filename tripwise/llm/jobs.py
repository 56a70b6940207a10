"""The corpus operators applied to the stored tables, with production parameters.

Every job takes the session and the folder that holds one ``<table>.parquet`` per table, and
covers the whole table. Tables read: ``documents``, ``benchmark``, ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm import (
    decontamination, extendible_shards, filter_audit, katz_model, language_id, license_scan, line_frequency,
    personal_data, secret_scan, simhash_dedup, source_mix,
)
from tripwise.sources.tables import table_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document, and whether the quality rules keep it."""
    judged = line_frequency.judge_documents(spark, table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "removed_words")


def shard_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, with shards of at most 64 MB of text."""
    docs = table(spark, data_dir, "documents")
    return extendible_shards.shard_documents(spark, docs).select(
        "doc_id", "shard", "shard_depth", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"))


def mix_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document goes into a mix of 1.5 times the corpus, weighted by source."""
    mixed = source_mix.mix_sources(spark, table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "first_slot")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    found = decontamination.find_items(spark, table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.drop("document_key")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash of every document, and the least id among its near duplicates."""
    grouped = simhash_dedup.near_duplicate_groups(spark, table(spark, data_dir, "documents"))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a language model learnt from six sevenths of the corpus finds every text."""
    return katz_model.score_documents(spark, table(spark, data_dir, "documents"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every text."""
    return secret_scan.secret_digests(table(spark, data_dir, "documents"))


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paragraph that holds a licence notice, with its licence family."""
    return license_scan.scan_licenses(spark, table(spark, data_dir, "documents"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every text."""
    return personal_data.personal_data_digests(spark, table(spark, data_dir, "documents"))


def identify_corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every text, learnt from two thirds of the labelled documents; the others test the model."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return language_id.held_out_languages(spark, table(spark, data_dir, "documents"), held_out)


def audit_corpus_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each language, alone and after one another, in every order."""
    return filter_audit.audit_filters(spark, table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))

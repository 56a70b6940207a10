"""Quality rules: lines that many documents of a host share, and texts that repeat themselves.

Lines are normalised and hashed, and the distinct documents that hold each are counted per host.
Lines above the limit (menus, footers, notices) are removed; a document of which too little is
left is rejected. Program code repeats short lines by nature, so its lines neither count nor go. Before that, plain rules reject texts that are very short or mostly repeats.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.common import document_key, free_name, join_decisions, stored, words

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
# A line of code ends in a brace, a bracket or a semicolon, assigns a value, or begins with a statement's keyword.
CODE_LINE = (
    r"[;{})]:?\s*$|^\s*[\w.\[\]]+\s*[-+*/:]?=|^\s*(import|from|return|def|class|else|try|#include)\b"
)
# A text is code if at least this share of its lines are.
CODE_SHARE = 0.5


@dataclass(frozen=True)
class LineLimits:
    """A line is removed if it is in more documents of a host than ``min_documents``, however large the
    host is. A document is rejected if less than ``min_left`` of its words are left, if it has under
    ``min_words`` words, or if over ``max_repeat_percent`` of them are in repeats."""

    min_documents: int = 10
    min_left: float = 0.3
    min_words: int = 20
    max_repeat_percent: int = 30


LINE_LIMITS = LineLimits()


def normalised_line(line: Column) -> Column:
    """Lower case, numbers as zero, blanks collapsed: lines that differ in a date or page match."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"[0-9]+", "0"), r"[\x20\x09-\x0D]+", " "))


def is_code(lines: str) -> Column:
    """Whether most of an array of lines are program code."""
    code = F.size(F.filter(lines, lambda x: x.rlike(CODE_LINE)))
    return (code > 0) & (code >= CODE_SHARE * F.size(lines))


def _windows(tokens: str, width: int) -> Column:
    """Hashes of all windows of ``width`` words; of the whole text if it is shorter."""
    last = F.greatest(F.size(tokens) - width, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.slice(tokens, i + 1, F.lit(width))))


def text_measures(docs: DataFrame) -> DataFrame:
    """One slim row per document: its measures, and its lines as hashes with their word counts.

    Columns: ``document_key, doc_id, host, text_key, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    lines``. ``text_key`` is a hash of all words in order, which copies of a text share whatever their layout.
    Program code has no ``lines``.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        document_key(docs).alias("document_key"), "doc_id",
        F.xxhash64(F.col("source"), F.col("source").isNull()).alias("host"), text.alias("text"),
        words(F.col("text")).alias("tokens"), lines.alias("whole_lines"),
    )
    measured = (
        split.withColumn("windows", F.when(F.size("tokens") > REPEAT_WINDOW, _windows("tokens", REPEAT_WINDOW)))
        .withColumn("repeats", F.size("windows") > F.size(F.array_distinct("windows")))
        # Sorted by hash, windows that occur twice are neighbours.
        .withColumn("by_hash", F.when(F.col("repeats"), F.array_sort(
            F.transform("windows", lambda x, i: F.struct(x.alias("h"), i.alias("at"))))))
        .withColumn("found", F.array_sort(F.transform(F.filter("by_hash", lambda x, i: (
            x["h"] == F.get("by_hash", i + 1)["h"]).eqNullSafe(True) | (
            (i > 0) & (x["h"] == F.get("by_hash", F.greatest(i - 1, F.lit(0)))["h"]))), lambda x: x["at"])))
        # A window covers its words up to the next found window.
        .withColumn("covered", F.transform("found", lambda at, i: F.least(
            F.lit(REPEAT_WINDOW), F.coalesce(F.get("found", i + 1) - at, F.lit(REPEAT_WINDOW)))))
    )
    return measured.select(
        "document_key", "doc_id", "host", F.xxhash64("tokens").alias("text_key"),
        F.size("tokens").cast("long").alias("n_words"),
        F.length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size("whole_lines") - F.size(F.array_distinct("whole_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate("covered", F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.transform(F.when(is_code("whole_lines"), F.slice("whole_lines", 1, 0)).otherwise(F.col("whole_lines")), lambda x: F.struct(
            F.xxhash64(normalised_line(x)).alias("line"), F.size(words(x)).alias("words"))).alias("lines"),
    )


def frequent_lines(measures: DataFrame, limits: LineLimits) -> DataFrame:
    """``host, line`` of every line above the limit.

    Documents are told apart by their whole text, so many copies of one text count once and do
    not condemn their own lines; removing copies is another operator's work.
    """
    held = measures.select("host", "text_key", F.explode("lines.line").alias("line"))
    counts = held.distinct().groupBy("host", "line").agg(F.count("*").alias("documents"))
    return counts.where(F.col("documents") > limits.min_documents).select("host", "line")


def judge_documents(spark: SparkSession, docs: DataFrame, limits: LineLimits = LINE_LIMITS) -> DataFrame:
    """One row per document with its measures and the verdict.

    Columns: ``document_key, doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept, removed_words, removed_lines`` (hashes). A null or empty text has no words and fails; a null source
    is a host of its own; equal rows get equal verdicts; an empty table gives an empty result.
    """
    measures = stored(spark, text_measures(docs), "line-frequency")
    hits = (
        measures.select("document_key", "host", F.explode("lines").alias("held"))
        .select("document_key", "host", "held.line", "held.words")
        .join(frequent_lines(measures, limits), ["host", "line"])
        .groupBy("document_key", "line").agg(F.first("words").alias("words"))
        .groupBy("document_key").agg(F.collect_list("line").alias("removed_lines"))
    )
    removed = F.aggregate(
        F.filter("lines", lambda x: F.array_contains("removed_lines", x["line"])), F.lit(0), lambda a, x: a + x["words"])
    failed = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words"))
    return (
        measures.join(hits, "document_key", "left")
        .withColumn("removed_words", F.coalesce(removed, F.lit(0)).cast("long"))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (
            F.col("n_words") - F.col("removed_words") >= F.lit(limits.min_left) * F.col("n_words")))
        .select("document_key", "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                "base_failed", "kept", "removed_words", "removed_lines")
    )


def clean_documents(
    spark: SparkSession, docs: DataFrame, limits: LineLimits = LINE_LIMITS, length_column: str = "n_chars",
) -> DataFrame:
    """The kept documents, without their frequent lines, in the columns of ``docs``.

    ``length_column``, where ``docs`` has it, is brought in line with the shortened text.
    """
    verdicts = judge_documents(spark, docs, limits).where("kept").select("document_key", "removed_lines").distinct()
    joined, names = join_decisions(docs, verdicts)
    gone = names["removed_lines"]
    left = F.array_join(F.filter(F.split("text", "\n"), lambda x: ~F.array_contains(
        F.col(gone), F.xxhash64(normalised_line(x)))), "\n")
    cleaned = joined.withColumn("text", F.when(F.col(gone).isNull(), F.col("text")).otherwise(left))
    if length_column in docs.columns:
        kind = docs.schema[length_column].dataType
        cleaned = cleaned.withColumn(length_column, F.when(F.col(gone).isNull(), F.col(length_column)).otherwise(
            F.length("text").cast(kind)))
    return cleaned.select(docs.columns)

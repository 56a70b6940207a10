"""How quality filters interact: what each removes, alone and after others, in every order.

A filter that runs late looks harmless, as others have removed its documents before; which filters
are worth keeping only shows when all orders are compared. Each filter keeps a sorted list of the
documents that fail it, per part of the corpus. What a filter removes after others is its list without
the union of theirs. Lists are merged range by range of ids, and only sizes leave a range.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.common import stored, words

# Rows of an id range; lists are merged one range at a time.
RANGE_ROWS = 50_000
# What a row of postings says about its id, beside the filters that it fails.
FIRST, GOOD, TOXIC = 1, 2, 4

SIZES = "part string, filter int, before int, removed long, good long, toxic long, reached long, documents long"


def text_filters(text: Column) -> dict[str, Column]:
    """When a text fails: few words, few different words, many capitals, symbols of markup and tables."""
    text = F.coalesce(text, F.lit(""))
    found = words(text)
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(found) < 200,
        "B": 100 * F.size(F.array_distinct(found)) < 50 * F.size(found),
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def is_in(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of the sorted ``ids`` are in the sorted ``others``.

    The search for each id goes on from the place of the last one, so it gallops over stretches
    of ``others`` that hold none of them.
    """
    if not len(others):
        return np.zeros(len(ids), dtype=bool)
    return others[np.minimum(np.searchsorted(others, ids), len(others) - 1)] == ids


def unions(lists: list[np.ndarray]) -> list[np.ndarray]:
    """The union of every choice of ``lists``; bit k of a choice's number stands for list k."""
    out = [np.empty(0, dtype=np.int64)]
    for k, ids in enumerate(lists):
        for choice in range(1 << k):
            new = ids[~is_in(ids, out[choice])]
            out.append(np.insert(out[choice], np.searchsorted(out[choice], new), new))
    return out


def range_sizes(part: str, documents: np.ndarray, failing: list[np.ndarray], good: np.ndarray, toxic: np.ndarray) -> list[tuple]:
    """What each filter removes from one id range after every choice of others."""
    removed_by = unions(failing)
    rows = []
    for k, ids in enumerate(failing):
        for before, gone in enumerate(removed_by):
            if not before >> k & 1:
                left = ids[~is_in(ids, gone)]
                rows.append((part, k, before, len(left), int(is_in(left, good).sum()), int(is_in(left, toxic).sum()),
                             len(gone) + len(left), len(documents)))
    return rows


def merge_postings(postings: DataFrame, n_filters: int, repeats: int, range_rows: int) -> DataFrame:
    """Sizes per range of ids; ``postings`` has ``doc_id, part, failed, marks``, part only in documents."""

    def audit(table: pa.Table) -> list[tuple]:
        ids, failed, marks = (table[c].to_numpy() for c in ("doc_id", "failed", "marks"))
        part = table["part"].combine_chunks().dictionary_encode()
        code = part.indices.fill_null(-1).to_numpy(zero_copy_only=False)
        first, good, toxic = (np.unique(ids[marks & m > 0]) for m in (FIRST, GOOD, TOXIC))
        rows = []
        for k, name in enumerate(part.dictionary.to_pylist()):
            mine = np.flatnonzero(code == k)
            documents = np.unique(ids[mine])
            failing = [np.unique(ids[mine[failed[mine] >> f & 1 > 0]]) for f in range(n_filters)]
            failing[repeats] = documents[~is_in(documents, first)]
            rows += range_sizes(name, documents, failing, good, toxic)
        return rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        names = [c.split(" ")[0] for c in SIZES.split(", ")]
        for batch in batches:
            held.append(batch)
            if sum(len(b) for b in held) < range_rows:
                continue
            # The last id may go on in the next batch.
            cut = int(np.searchsorted(batch.column("doc_id").to_numpy(), batch.column("doc_id")[-1].as_py()))
            if cut:
                held[-1] = batch.slice(0, cut)
                yield _as_batch(audit(pa.Table.from_batches(held)), names)
                held = [batch.slice(cut)]
        if held:
            yield _as_batch(audit(pa.Table.from_batches(held)), names)

    return postings.repartition("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, SIZES)


def _as_batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int32(), pa.int32(), *[pa.int64()] * 5]
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def audit_filters(
    spark: SparkSession, docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column] | None = None,
    repeats: str = "E", part: str = "lang", range_rows: int = RANGE_ROWS,
) -> DataFrame:
    """What each filter removes at each step of each order in which the filters can run.

    ``filters`` maps one-letter names to conditions over ``docs`` that are true for failing documents; by default
    :func:`text_filters`. The filter ``repeats`` comes on top: it fails documents whose text
    another one with a smaller ``doc_id`` has. One row per value of ``part``, order and step, with
    document counts: ``kept`` after the step, ``removed`` by it, ``redundant`` (failing, but gone
    already), ``unique_fails`` (failing nothing else), ``good_lost`` and ``toxic_lost`` (removed, with ``quality`` or
    ``toxic`` 1 in ``labels``) and ``shapley``, what the filter removes summed over all orders.

    Null parts and texts count as empty; a condition that is null fails nothing. Rows of one part that
    share an id are one document, which fails what any of them fails (but repeats only if no text
    of that id is new). Rows without an id are left out. Without documents there are no rows. There are as many
    orders as permutations, so more than six filters are not practical.
    """
    filters = filters or text_filters(F.col("text"))
    letters = [*filters, repeats]
    failed = sum((F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(filters.values())), F.lit(0))
    judged = stored(spark, docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(part, F.lit("")).alias("part"), failed.alias("failed"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")), "filter-audit")
    marks = labels.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.when(F.col("quality") == 1, GOOD).otherwise(0) + F.when(F.col("toxic") == 1, TOXIC).otherwise(0)).alias("marks"))
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id", F.lit(FIRST).alias("marks"))
    postings = judged.select("doc_id", "part", "failed", F.lit(0).alias("marks")).unionByName(
        first.unionByName(marks.where("marks > 0")).select("doc_id", F.lit(None).cast("string").alias("part"), F.lit(0).alias("failed"), "marks"))
    sizes = merge_postings(postings, len(letters), len(letters) - 1, range_rows)
    return by_order(spark, sizes, letters)


def by_order(spark: SparkSession, sizes: DataFrame, letters: list[str]) -> DataFrame:
    """Sum the sizes of all id ranges, and lay them out by order and step."""
    others = len(letters) - 1
    summed = sizes.groupBy("part", "filter", "before").agg(
        *[F.sum(c).alias(c) for c in ("removed", "good", "toxic", "reached", "documents")])
    # In how many orders exactly these filters run before.
    orders = F.get(F.array(*[F.lit(math.factorial(n) * math.factorial(others - n)) for n in range(others + 1)]), F.bit_count("before"))
    after_all = F.bit_count("before") == others
    totals = summed.groupBy("part", "filter").agg(
        F.max("removed").alias("failing"), F.sum(orders * F.col("removed")).alias("shapley"),
        F.max(F.when(after_all, F.col("removed"))).alias("unique_fails"))
    steps = [("".join(order), step + 1, letters.index(letter), sum(1 << letters.index(x) for x in order[:step]))
             for order in permutations(letters) for step, letter in enumerate(order)]
    schedule = spark.createDataFrame(steps, "filter_order string, step int, filter int, before int")
    return summed.join(totals, ["part", "filter"]).join(F.broadcast(schedule), ["filter", "before"]).select(
        "part", "filter_order", "step", (F.col("documents") - F.col("reached")).alias("kept"), "removed",
        (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails", F.col("good").alias("good_lost"),
        F.col("toxic").alias("toxic_lost"), "shapley")

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import WORD, collected, documents, odd_rows, prose
from tripwise.llm.source_mix import mix_sources, mixed_documents, points


def fair_targets(sizes, weights, share, repeat):
    """Share out by weight, cut at the caps, share out again what was cut."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target = dict.fromkeys(order, 0.0)
    left, open_ = share * sum(sizes.values()), set(order)
    while left > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(0, target[s] - repeat * sizes[s]) for s in open_)
        for s in list(open_):
            if target[s] >= repeat * sizes[s]:
                target[s] = repeat * sizes[s]
                open_.remove(s)
    return target


def test_sources_get_their_targets(spark):
    rows = odd_rows() + [(i, prose(i, 20 + i % 90), f"s{i % 7}") for i in range(300)] + [
        (1000 + i, prose(i, 30), "s0") for i in range(300)]
    docs = documents(spark, rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(WORD.findall(text or ""))
    want = fair_targets(sizes, (5, 2, 1), 1.5, 2)
    got = mix_sources(spark, docs)
    result = got.collect()
    assert sorted((r["doc_id"], r["size"]) for r in result if r["doc_id"] is not None) == sorted(
        (i, len(WORD.findall(t or ""))) for i, t, _ in rows if i is not None)
    by_size = {sizes[s]: s for s in sizes}
    for r in result:
        source = by_size[r["source_size"]]
        assert r["target"] == pytest.approx(want[source])
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[source] += r["taken"]
    for source, words in want.items():
        assert taken[source] == pytest.approx(words, rel=0.01, abs=10)
    assert collected(got) == collected(mix_sources(spark, docs))


def test_mixed_corpus_repeats_whole_documents(spark):
    docs = documents(spark, [(i, prose(i, 50), "ab"[i % 2]) for i in range(200)])
    mixed = mixed_documents(spark, docs, weights=(3, 1), share=1.0)
    assert mixed.columns == docs.columns
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["a"] == pytest.approx(150, abs=2) and counts["b"] == pytest.approx(50, abs=2)
    assert mixed.exceptAll(docs).join(docs, "doc_id", "left_anti").count() == 0


def test_small_sources_get_their_share_of_a_large_mix(spark):
    rows = [(i, f"text {i}", "large") for i in range(100)] + [(i, f"text {i}", f"small {i % 20}") for i in range(100, 500)]
    size = F.when(F.col("source") == "large", 5_000_000).otherwise(F.lit(50))
    taken = defaultdict(int)
    for r in mix_sources(spark, documents(spark, rows), size=size).collect():
        taken["large" if r["doc_id"] < 100 else r["doc_id"] % 20] += r["taken"]
    assert taken.pop("large") == pytest.approx(1.5 * 500_020_000, rel=0.01)
    assert len(taken) == 20 and all(n == pytest.approx(2000, rel=0.01) for n in taken.values())


@pytest.mark.parametrize("start", [0, 19_000 << 20, (1 << 51) + (5 << 20)])
def test_points_stay_even_in_very_large_mixes(spark, start):
    n = 1 << 16
    cells = spark.range(start, start + n).select(F.floor(points(F.col("id")) * n).alias("cell"))
    assert tuple(cells.agg(F.count_distinct("cell"), F.min("cell"), F.max("cell")).first()) == (n, 0, n - 1)


def test_empty_table(spark):
    assert mix_sources(spark, documents(spark, [])).count() == 0
    assert mixed_documents(spark, documents(spark, [(1, None, None)])).count() == 0

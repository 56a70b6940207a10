import random
from collections import Counter

import pytest

from tests.llm.corpus import documents, odd_rows, prose
from tripwise.llm.decontamination import find_items, without_items


def similarity(a, b):
    def shingles(text):
        words = text.lower().split()
        width = min(5, len(b.split()))
        return Counter(tuple(words[i : i + width]) for i in range(len(words) - width + 1))

    x, y = shingles(a), shingles(b)
    return sum((x & y).values()) / sum((x | y).values())


def test_finds_exact_and_changed_passages(spark):
    items = {i: prose(1000 + i, n) for i, n in enumerate((16, 40, 60, 100, 3, 60))}
    words = items[3].split()
    changed = " ".join([*words[:50], "neu", *words[51:]])
    broken = " ".join(w if i % 4 else "neu" for i, w in enumerate(items[2].split()))
    rows = odd_rows() + [
        (1, prose(1, 90) + items[0].upper() + prose(2, 30), "a"), (2, items[1].replace(" ", ", "), "a"),
        (3, prose(3, 40) + changed, "b"), (4, broken, "b"), (5, prose(5, 80), "b"),
        (6, prose(6, 20) + items[1] + prose(7, 20) + items[5] + items[5], "c"), (7, "x y " + items[4] + " z", "c"),
    ]
    table = spark.createDataFrame([*items.items(), (None, None), (90, ""), (91, "?!")], "item_id long, text string")
    got = find_items(spark, documents(spark, rows), table).collect()
    found = {(r["doc_id"], r["item_id"]): r["similarity"] for r in got}
    assert set(found) == {(1, 0), (2, 1), (3, 3), (6, 1), (6, 5), (7, 4)}
    assert found[3, 3] == pytest.approx(similarity(changed, items[3])) and found[3, 3] < 1
    assert all(s == 1 for pair, s in found.items() if pair != (3, 3))
    docs = documents(spark, rows)
    clean = without_items(spark, docs, table)
    assert clean.columns == docs.columns
    assert clean.count() == len(rows) - 5


def test_finds_passages_that_end_in_other_words(spark):
    items = {i: prose(2000 + i, 150) for i in range(60)}
    rows = [(i, " ".join(text.split()[:134]) + " " + prose(3000 + i, 16), "a") for i, text in items.items()]
    assert all(similarity(text, items[i]) >= 0.8 for i, text, _ in rows)
    got = find_items(spark, documents(spark, rows), spark.createDataFrame([*items.items()], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == {(i, i) for i in items}


def best_similarity(text, item):
    """The best window of a text, with every start tried."""
    words, n = text.split(), len(item.split())
    return max(similarity(" ".join(words[i : i + n]), item) for i in range(max(1, len(words) - n + 1)))


def test_finds_passages_with_words_added_at_the_ends_and_inside(spark):
    items, rows, best = {}, [], {}
    rng = random.Random(5)
    for i in range(80):
        words = prose(4000 + i, 120).split()
        items[i] = " ".join(words)
        added = rng.randint(1, 6)
        middle = rng.randint(40, 80)
        changed = [*prose(5000 + i, 3).split(), *words[3:middle], *prose(6000 + i, added).split(), *words[middle:-4], *prose(7000 + i, 4).split()]
        text = " ".join([*prose(8000 + i, 30).split(), *changed, *prose(9000 + i, 30).split()])
        rows.append((i, text, "a"))
        best[i] = best_similarity(text, items[i])
    got = find_items(spark, documents(spark, rows), spark.createDataFrame([*items.items()], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]): pytest.approx(r["similarity"]) for r in got} == {(i, i): s for i, s in best.items() if s >= 0.8}
    assert 10 < len(got)


def test_short_items_can_be_left_out(spark):
    items = spark.createDataFrame([(1, "ja"), (2, "eins zwei drei vier fünf")], "item_id long, text string")
    docs = documents(spark, [(1, "ja und nein", "a"), (2, "Eins, zwei, drei, vier, fünf", "a")])
    assert [r["doc_id"] for r in find_items(spark, docs, items, least_words=5).collect()] == [2]
    assert find_items(spark, docs, items).count() == 2


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = documents(spark, odd_rows())
    assert find_items(spark, docs, none).count() == 0
    assert without_items(spark, docs, none).count() == docs.count()
    some = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert find_items(spark, documents(spark, []), some).count() == 0

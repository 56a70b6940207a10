"""The audit equals running the filters one after another in every order."""

import random
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import WORD, collected
from tripwise.llm.filter_audit import audit_filters

DOCS = "doc_id long, text string, lang string, part string, failed int, `Marks` int"
LABELS = "doc_id long, quality int, toxic int, part string"


def failures(rows):
    """The filters that each document fails, computed from its text."""
    smallest = {}
    for i, text, _ in rows:
        smallest[text or ""] = min(i, smallest.get(text or "", i))
    out = {}
    for i, text, _ in rows:
        text = text or ""
        found = WORD.findall(text)
        out[i] = {f for f, bad in {
            "A": len(found) < 200, "B": 100 * len(set(found)) < 50 * len(found),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in text for c in "#$%&*|"),
            "E": smallest[text] < i}.items() if bad}
    return out


def plain_audit(rows, labels, failed):
    marks = {i: (quality, toxic) for i, quality, toxic in labels}
    out = []
    for part in {lang or "" for _, _, lang in rows}:
        docs = [i for i, _, lang in rows if (lang or "") == part]
        steps, shapley = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(docs)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if f in failed[i]}
                left -= gone
                shapley[f] += len(gone)
                failing = [i for i in docs if f in failed[i]]
                steps.append((f, ("".join(order), step, len(left), len(gone), len(failing) - len(gone),
                                  sum(failed[i] == {f} for i in docs), sum(marks.get(i, (0, 0))[0] == 1 for i in gone),
                                  sum(marks.get(i, (0, 0))[1] == 1 for i in gone))))
        out += [(part, *s, shapley[f]) for f, s in steps]
    return sorted(out, key=repr)


def corpus(n):
    rng = random.Random(3)
    kinds = ["short", "different " + " ".join(map(str, range(300))), "Same " * 250, "LOUD " + " ".join(map(str, range(250))),
             "LOUD | " * 3, "# " + " ".join(map(str, range(220))), "", None]
    rows = [(i * 3, rng.choice(kinds) if rng.random() < 0.6 else f"{i} {rng.choice(kinds)}", rng.choice(["en", "de", None])) for i in range(n)]
    return rows, [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i, _, _ in rows if rng.random() < 0.7] + [(10_000, 1, 1)]


@pytest.mark.parametrize("range_rows", [10, 50_000])
def test_equals_running_the_filters(spark, range_rows):
    rows, labels = corpus(200)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7" if range_rows == 10 else "10000")
    docs = spark.createDataFrame([(*r, "x", 9, 9) for r in rows], DOCS)
    found = audit_filters(spark, docs, spark.createDataFrame([(*r, "x") for r in labels], LABELS), range_rows=range_rows)
    assert collected(found) == plain_audit(rows, labels, failures(rows))
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_odd_rows(spark):
    rows = [(None, "no id", "en"), (1, "x" * 400_000, None), (2, "y", "en"), (2, "y", "en"), (3, "y", "en")]
    docs = spark.createDataFrame([(*r, None, None, None) for r in rows], DOCS)
    labels = spark.createDataFrame([(None, 1, 1, None), (3, 1, None, None), (3, 1, None, None)], LABELS)
    found = audit_filters(spark, docs, labels)
    unique = [rows[1], rows[2], rows[4]]
    assert collected(found) == plain_audit(unique, [(3, 1, None)], failures(unique))


def test_own_conditions_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a", "en", "", 0, 0), (2, "a", "en", "", 0, 0), (3, None, "en", "", 0, 0)], DOCS)
    none = spark.createDataFrame([], LABELS)
    found = audit_filters(spark, docs, none, {"N": F.col("text") == "a"}, repeats="R")
    assert {(r["filter_order"], r["step"]): r["removed"] for r in found.collect()} == {
        ("NR", 1): 2, ("NR", 2): 0, ("RN", 1): 1, ("RN", 2): 1}
    assert audit_filters(spark, docs.limit(0), none).count() == 0

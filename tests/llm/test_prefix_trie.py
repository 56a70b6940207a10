"""The trie equals one built node by node, however the sorted conversations are cut into parts."""

import hashlib
import random

import pytest

from tests.llm.corpus import collected
from tripwise.llm.prefix_trie import NODE_COLUMNS, prefix_trie

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, rank int, part string, `Key` string"


def plain_trie(conversations):
    """Every prefix with all its members, from dictionaries."""
    said = [(c, tuple((r or "", t or "") for r, t in turns or ())) for c, turns in conversations if c is not None]
    members = {}
    for conv_id, turns in said:
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append((conv_id, turns))
    rows = []
    for prefix, found in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(c for c, turns in found if turns == prefix))
        rows.append((min(found)[0], len(prefix), min(members[prefix[:-1]])[0] if prefix else None, len(found), len(children),
                     len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def made_up(seed, n):
    """Conversations of few different turns, so that many share openings; all invented."""
    rng = random.Random(seed)
    turns = [("user", "häufig"), ("user", "a"), ("assistant", "a"), ("assistant", None), (None, "Straße")]
    return [(i * 7 % 1000 - 20, [rng.choices(turns, (9, 2, 2, 1, 1))[0] for _ in range(rng.randint(0, 6))]) for i in range(n)]


@pytest.mark.parametrize("part_rows", [7, 100_000])
def test_equals_a_plain_trie(spark, part_rows):
    rows = made_up(1, 150) + [(5000 + i, [("user", "häufig"), ("assistant", "a")]) for i in range(60)]
    table = spark.createDataFrame([(*r, 1, "p", "k") for r in rows], SCHEMA)
    assert collected(prefix_trie(spark, table, part_rows)) == plain_trie(rows)


def test_odd_rows(spark):
    rows = [(1, None), (2, []), (3, [(None, None)]), (3, [(None, None)]), (4, [("", "")]), (None, [("user", "lost")]),
            (5, [("user", "long " * 50_000)]), (6, [("a", "b:c")]), (7, [("a:b", "c")]), (8, [("user", "x")] * 3000)]
    table = spark.createDataFrame([(*r, 1, None, None) for r in rows], SCHEMA)
    found = prefix_trie(spark, table, 2)
    assert found.columns == list(NODE_COLUMNS)
    # The conversation of 3,000 equal turns is one long branch, too slow for the plain version.
    assert found.where("depth > 1").count() == 2999
    short = [r if r[0] != 8 else (8, r[1][:1]) for r in rows]
    again = prefix_trie(spark, spark.createDataFrame([(*r, 1, None, None) for r in short], SCHEMA), 2)
    assert collected(again) == plain_trie(short)


def test_no_conversations(spark):
    assert prefix_trie(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_only_turnless_conversations(spark):
    rows = [(9, []), (4, None)]
    assert collected(prefix_trie(spark, spark.createDataFrame([(*r, 1, None, None) for r in rows], SCHEMA))) == plain_trie(rows)

"""Small corpora for the tests. All texts, names and numbers in these tests are made up."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_chars long, size int, `Group` string, fingerprint string, line string"
SYLLABLES = ("ba", "ré", "do", "ki", "lu", "me", "ça", "no", "pi", "ta")


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    out = ["".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4))) for _ in range(n)]
    return "".join(w + ("\n" if i % 9 == 8 else " ") for i, w in enumerate(out))


def documents(spark, rows):
    """A documents table of ``(doc_id, text, source)`` with more columns whose names may clash."""
    full = [(i, t, s, None if t is None else len(t), 1, "g", "f", "l") for i, t, s in rows]
    return spark.createDataFrame(full, SCHEMA)


def odd_rows():
    """Nulls in every column, empty and long texts, repeated rows, ties."""
    return [
        (None, "no id here", "a"), (None, None, None), (900, None, "a"), (901, "", "b"), (902, " \n\t ", None),
        (903, "ein Wort", "b"), (904, prose(904, 60), None), (904, prose(904, 60), None), (905, prose(905, 6000), "a"),
        (906, "x" * 30_000, "c"), (907, "ja " * 500, "c"), (904, prose(906, 40), "a"),
    ]


def collected(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)

import hashlib
import re

import numpy as np
import pytest

from tests.llm.corpus import documents, odd_rows, prose
from tripwise.llm.personal_data import KINDS, estimate_reliabilities, find_personal_data, luhn, personal_data_digests

# Invented addresses and numbers.
TEXTS = [
    "Mail a.b+c@mail.example.com, x@y @z.de q@@r.st a@b.com@c.org.", "İ 1.2.3.4.5.6.7.8 999.1.1.1 0255.1.1.1 1.2.3",
    "4111 1111 1111 1111 4111-1111-1111-1112 4111  1111 12345678901234567890", "+1 (310) 555-4510 +49.30.1234567- +1 23 +",
    "x" * 9000 + "@" + "y" * 9000, "1" * 9000 + ".1.1", "a@" * 5000, "+1" + " " * 9000, "1." * 5000 + " 5500005555555559.",
]
RULES = (
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m))),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15),
)


def plain_spans(text):
    return [f"{kind}:{m.start()}:{m.end()}" for kind, (rule, fits) in zip(KINDS, RULES, strict=True)
            for m in re.finditer(rule, text or "") if fits(m[0])]


def test_exact_spans_agree_with_plain_expressions(spark):
    rows = [r for r in odd_rows() if r[0] not in (None, 904)] + [(i, t, "s") for i, t in enumerate(TEXTS)]
    got = {r["doc_id"]: r for r in personal_data_digests(spark, documents(spark, rows)).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        spans = plain_spans(text)
        assert set(spans) <= set(got[i]["spans"].split(",")) or not spans
        assert got[i]["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [got[i][f"n_{k}"] for k in KINDS] == [sum(s.startswith(k) for s in spans) for k in KINDS]
    assert luhn("4111111111111111") and not luhn("4111111111111112")


def test_classifier_adds_what_the_labelers_agree_on(spark):
    rows = [(i, f"{prose(i, 9)} phone +1 ({200 + i}) 555-{1000 + i} {prose(i + 500, 9)}", "s") for i in range(150)]
    rows += [(i, f"{prose(i, 9)} phone ({i}) 555-{1000 + i} {prose(i + 500, 9)}", "s") for i in range(200, 300)]
    rows += [(i, f"{prose(i, 9)} order no {i} 555 {1000 + i} {prose(i + 500, 9)}", "s") for i in range(300, 400)]
    got = {r["doc_id"]: {s["kind"] for s in r["found"]} for r in find_personal_data(spark, documents(spark, rows), certain=0.5).collect()}
    assert all(got[i] == {"phone"} for i in range(150))
    assert not any(got[i] for i in range(300, 400))
    assert find_personal_data(spark, documents(spark, [])).count() == 0


def test_loosely_written_data_is_reported(spark):
    """Invented numbers and addresses, as many loosely written as well-formed ones."""
    rows = [(i, f"{prose(i, 9)} phone +1 ({200 + i}) 555-{1000 + i} or a{i}@mail.example.com {prose(i + 500, 9)}", "s") for i in range(150)]
    rows += [(i, f"{prose(i, 9)} phone ({i}) 555-{1000 + i} {prose(i + 500, 9)}", "s") for i in range(200, 350)]
    rows += [(i, f"{prose(i, 9)} mail a{i} [at] example [dot] com {prose(i + 500, 9)}", "s") for i in range(400, 550)]
    rows += [(i, f"{prose(i, 9)} order no {i} 555 {1000 + i} {prose(i + 500, 9)}", "s") for i in range(600, 700)]
    got = {r["doc_id"]: {s["kind"] for s in r["found"]} for r in find_personal_data(spark, documents(spark, rows)).collect()}
    assert all(got[i] == {"phone", "email"} for i in range(150))
    assert all(got[i] == {"likely_phone"} for i in range(200, 350))
    assert all(got[i] == {"likely_email"} for i in range(400, 550))
    assert not any(got[i] for i in range(600, 700))


def test_reliabilities_are_recovered():
    rng = np.random.default_rng(1)
    truth = rng.random(20_000) < 0.4
    right = np.array([0.95, 0.85, 0.7])
    cast = np.where(rng.random((len(truth), 3)) < right, truth[:, None], ~truth[:, None]).astype(int)
    cast[rng.random(cast.shape) < 0.2] = -1
    patterns, at, n = np.unique(cast, axis=0, return_inverse=True, return_counts=True)
    likely, rates = estimate_reliabilities(patterns, n.astype(float))
    for side, vote in ((0, 2), (1, 1)):
        assert rates[side, :, vote] / rates[side, :, 1:].sum(1) == pytest.approx(right, abs=0.04)
    assert ((likely[at.ravel()] > 0.5) == truth).mean() > 0.9

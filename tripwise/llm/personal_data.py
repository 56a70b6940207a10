"""Find personal data with labelers that vote, and a classifier trained on what they agree on.

Exact expressions find the well-formed e-mail and IP addresses, card and phone numbers; these are
always reported. Looser expressions propose further spans. Labelers (expressions, gazetteers,
context) vote on every span or abstain. Expectation-maximisation estimates from the votes alone
how reliable each labeler is and how likely each span is personal. A span classifier trained on
those likelihoods then decides about the proposed spans, also where no labeler spoke.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.common import hash_sample, kind_counts, span_texts, stored

KINDS = ("email", "ip", "card", "phone")
LABELERS = ("form", "checksum", "cue words", "counter-cues", "neighbours")
FEATURES = 1 << 12
# Spans that the classifier is trained on, evenly from each kind, chosen by a hash.
TRAINING_SPANS = 8_000
# Proposed spans are reported from this probability on.
CERTAIN = 0.9
CONTEXT = 40

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# No match can start inside a run of digits where none starts at its beginning.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOOSE = {
    "email": re.compile(r"(?<!\w)\w{1,64}\x20?[\[(]at[\])]\x20?\w{1,64}(?:\x20?(?:[\[(]dot[\])]|\.)\x20?[A-Za-z]{2,12}){1,4}(?!\w)"),
    "phone": re.compile(r"(?<![\w+.(-])(?:00[0-9]{1,3}[\x20-]?)?\(?[0-9]{2,5}\)?[\x20-][0-9]{3,4}[\x20-][0-9]{3,5}(?![\w.-])"),
}
# Words near a span that speak for each kind, in the corpus's languages, and words that speak against all.
CUES = {
    "email": "mail email contact contacto kontakt courriel correo write schreiben",
    "ip": "ip address host server login client adresse",
    "card": "card visa mastercard amex credit karte kreditkarte carte tarjeta payment",
    "phone": "phone tel telephone telefon call mobile fax fon téléphone teléfono anruf",
}
COUNTER_CUES = "version isbn issn doi page seite order invoice figure chapter release build nr ref"


def luhn(digits: str) -> bool:
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def exact_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """``(kind number, start, end)`` of well-formed data, and of what has the form but fails its check."""
    good, bad, passed = [], [], 0
    for at in DOMAIN.finditer(text):
        begin = at.start()
        while begin > passed and text[begin - 1] in LOCAL_PART:
            begin -= 1
        if begin < at.start():
            good.append((0, begin, at.end()))
            passed = at.end()
    for m in ADDRESS.finditer(text):
        fits = all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))
        (good if fits else bad).append((1, *m.span()))
    for m in CARD.finditer(text):
        if 13 <= len(digits := _digits(m[0])) <= 19:
            (good if luhn(digits) else bad).append((2, *m.span()))
    for m in PHONE.finditer(text):
        (good if 9 <= len(_digits(m[0])) <= 15 else bad).append((3, *m.span()))
    return good, bad


def votes(text: str, kind: int, start: int, end: int, formed: bool) -> list[int]:
    """One vote per labeler: 1 for personal, 0 against, -1 for none. ``formed`` spans match an exact or a loose expression."""
    digits = _digits(text[start:end])
    around = re.findall(r"\w+", f"{text[max(0, start - CONTEXT):start]} {text[end:end + CONTEXT]}".lower())
    touching = (text[start - 1:start] + text[end:end + 1]).strip(" \t\r\n.,;:!?()\"'")
    return [
        int(formed),
        int(luhn(digits)) if len(digits) >= 13 else -1,
        1 if set(around) & set(CUES[KINDS[kind]].split()) else -1,
        0 if set(around) & set(COUNTER_CUES.split()) else -1,
        0 if touching else -1,
    ]


def features(text: str, kind: int, start: int, end: int) -> list[int]:
    """Hashed features of a span: its shape in characters and what stands next to it."""
    shape = re.sub(r"[0-9]", "9", re.sub(r"[^\W\d_]", "a", text[start:end]))
    short = re.sub(r"(.)\1+", r"\1\1", shape)
    near = re.findall(r"\w+", text[max(0, start - CONTEXT):start].lower())[-2:]
    named = [f"kind {kind}", f"shape {kind} {short}", f"length {kind} {len(shape)}",
             f"digits {kind} {len(_digits(shape))}",
             *(f"near {kind} {w}" for w in near)]
    return sorted({crc32(x.encode()) % FEATURES for x in named})


SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("exact", pa.bool_()),
                  ("votes", pa.string()), ("features", pa.list_(pa.int64()))])
SPAN_SQL = "array<struct<kind:string,start:long,end:long,exact:boolean,votes:string,features:array<long>>>"


def propose_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, proposed``: every exact or possible span of each text, with votes and features."""

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in (t.as_py() or "" for t in batch.column("text")):
                good, bad = exact_spans(text)
                taken = [(i, j) for _, i, j in good]
                loose = [(KINDS.index(k), *m.span()) for k, rule in LOOSE.items() for m in rule.finditer(text)]
                formed = {*good, *loose}
                more = [x for x in {*bad, *loose} if not any(x[1] < j and i < x[2] for i, j in taken)]
                rows.append([{
                    "kind": KINDS[k], "start": i, "end": j, "exact": exact,
                    "votes": ",".join(map(str, votes(text, k, i, j, (k, i, j) in formed))), "features": features(text, k, i, j),
                } for exact, spans in ((True, good), (False, more)) for k, i, j in sorted(spans)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(SPAN))], names=["doc_id", "proposed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(propose, f"doc_id {kind}, proposed {SPAN_SQL}")


def estimate_reliabilities(cast: np.ndarray, weights: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over distinct vote patterns (rows of ``cast``) and their numbers.

    Returns the probability that each pattern's spans are personal, and how often each labeler is
    silent, against and for, ``[personal or not, labeler, vote + 1]``. Silence counts as a vote, as
    some labelers only ever speak for or against.
    """
    votes_cast = np.stack([cast == v for v in (-1, 0, 1)], axis=2).astype(float)
    likely = (1 + (cast == 1).sum(1)) / (2 + (cast >= 0).sum(1))
    # Each labeler is taken to be right three times out of four until the votes say otherwise.
    before = np.array([[[2.0, 1.0, 3.0]], [[2.0, 3.0, 1.0]]])
    for _ in range(rounds):
        sides = np.stack([likely, 1 - likely]) * weights
        rates = np.einsum("sp,plv->slv", sides, votes_cast) + before
        rates /= rates.sum(2, keepdims=True)
        prior = (sides.sum(1) + 1) / (weights.sum() + 2)
        logs = np.log(prior)[:, None] + np.einsum("slv,plv->sp", np.log(rates), votes_cast)
        likely = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
    return likely, rates


def train_classifier(rows: list[tuple[list[int], float]], rounds: int = 300) -> np.ndarray:
    """Weights of a logistic regression on hashed features and probable labels."""
    used = np.unique(np.concatenate([on for on, _ in rows]))
    x = np.zeros((len(rows), len(used)), dtype=np.float32)
    for i, (on, _) in enumerate(rows):
        x[i, np.searchsorted(used, on)] = 1
    target = np.array([p for _, p in rows], dtype=np.float32)
    weights = np.zeros(len(used), dtype=np.float32)
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-x @ weights)) - target
        weights -= 2.0 * (x.T @ error / len(rows) + 1e-4 * weights)
    out = np.zeros(FEATURES)
    out[used] = weights
    return out


def find_personal_data(spark: SparkSession, docs: DataFrame, training_spans: int = TRAINING_SPANS, certain: float = CERTAIN) -> DataFrame:
    """``doc_id`` and ``found`` (array of ``kind, start, end`` in code points) per row of ``docs``.

    Spans are ordered by kind, then start. Added spans have the kinds ``likely_<kind>`` and follow the
    exact ones. Votes are counted over all documents; the classifier is trained on at most
    ``training_spans`` spans, evenly from each kind. Null and empty texts have no spans; repeated rows and null
    ids are treated like others; without any span nothing is trained; an empty table gives an
    empty result.
    """
    proposed = stored(spark, propose_spans(docs), "personal-data")
    spans = proposed.select(F.explode("proposed").alias("s")).select("s.*")
    patterns = spans.groupBy("kind", "votes").agg(F.count("*").alias("n")).collect()  # a few hundred at most
    likely = {}
    for kind in {r["kind"] for r in patterns}:
        own = [r for r in patterns if r["kind"] == kind]
        cast = np.array([[int(v) for v in r["votes"].split(",")] for r in own])
        found, _ = estimate_reliabilities(cast, np.array([r["n"] for r in own], dtype=float))
        likely |= {(kind, r["votes"]): float(p) for r, p in zip(own, found, strict=True)}
    chosen = []
    for kind in KINDS:
        order = F.xxhash64("features", "votes", "start", "end")
        chosen += hash_sample(spans.where(F.col("kind") == kind), order, training_spans // len(KINDS)).select(
            "kind", "votes", "features").collect()
    weights = train_classifier([(r["features"], likely[r["kind"], r["votes"]]) for r in chosen]) if chosen else np.zeros(FEATURES)
    found = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[{"kind": s["kind"] if s["exact"] else f"likely_{s['kind']}", "start": s["start"], "end": s["end"]}
                     for s in spans.as_py() if s["exact"] or 1 / (1 + np.exp(-weights[s["features"]].sum())) >= certain]
                    for spans in batch.column("proposed")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, found)], names=["doc_id", "found"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return proposed.mapInArrow(decide, f"doc_id {kind}, found array<struct<kind:string,start:long,end:long>>")


def personal_data_digests(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Counts per exact kind, all spans as text, and a digest of the exact spans to compare scans by."""
    return find_personal_data(spark, docs).select("doc_id", *kind_counts("found", KINDS), *span_texts("found", KINDS))

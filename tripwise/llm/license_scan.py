"""Find licence notices in texts with a trained paragraph classifier.

Passages that hold most of a known notice are looked up by its five-word shingles, across line breaks
and comment marks and with any version number. A logistic regression over word n-grams, trained on
variations of the notices against lines of the corpus itself, then names a passage's licence family
or calls it unknown; its probabilities are calibrated on examples it has not seen. A named passage
is reported only if it really holds one of the family's notices.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.common import hash_sample

# Public licence notices by family: the short forms that files and pages carry, and opening or
# closing paragraphs of the full texts.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files, to deal in the Software without restriction.",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation.",
    ),
    "BSD": (
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met.",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
}
UNKNOWN = "unknown"
SHINGLE = 5
SIMILARITY = 0.8
# Variations made of each notice, and paragraphs of the corpus that stand for everything else.
VARIATIONS = 40
OTHER_PARAGRAPHS = 4_000
# Shingles of a notice that may be missing in a row, as around two changed words, before it counts as ended.
GAP = 2 * SHINGLE
# What stands around words: punctuation and comment marks.
MARKS = ".,;:!?()[]{}<>\"'*#/%|=-\\"
NUMBER = re.compile(r"[0-9]+(?:\.[0-9]+)*")
VERSION = re.compile(r"\bv(?:ersion)?\W*([0-9]+(?:\.[0-9]+)*)", re.IGNORECASE)


def words_of(text: str) -> list[str]:
    """Words in lower case without the marks around them, all numbers as zero: versions of a licence match."""
    return [w for w in (x.strip(MARKS) for x in NUMBER.sub("0", text.lower()).split()) if w]


def ngrams(words: list[str]) -> set[str]:
    return {*words, *map(" ".join, zip(words, words[1:], strict=False))}


@dataclass(frozen=True)
class LicenseModel:
    """Weights per n-gram of the notices, one column per class; unknown is the last class."""

    classes: tuple[str, ...]
    row_of: dict[str, int]
    weights: np.ndarray
    temperature: float

    def probabilities(self, rows: list[int]) -> np.ndarray:
        logits = (self.weights[rows].sum(0) + self.weights[-1]) / self.temperature
        odds = np.exp(logits - logits.max())
        return odds / odds.sum()


def varied(notice: str, others: list[list[str]], rng: random.Random) -> list[str]:
    """A notice as it is found: some words lost, some text of the page around it."""
    kept = [w for w in words_of(notice) if rng.random() > 0.05]
    around = rng.choice(others)[:rng.randint(0, 12)] if others and rng.random() < 0.5 else []
    return around + kept if rng.random() < 0.5 else kept + around


def train_license_model(others: list[str], notices: dict[str, tuple[str, ...]], rounds: int = 400) -> LicenseModel:
    """Fit on every other example, then calibrate the probabilities on the rest."""
    rng = random.Random(7)
    classes = (*notices, UNKNOWN)
    plain = [w for w in map(words_of, others) if w] or [["text"]]
    known = {g for texts in notices.values() for t in texts for g in ngrams(words_of(t))}
    row_of = {g: i for i, g in enumerate(sorted(known))}
    examples = [(k, varied(t, plain, rng)) for k, name in enumerate(notices) for t in notices[name] for _ in range(VARIATIONS)]
    # Pieces of notices are no notices: single words from them do not make a licence.
    pieces = [rng.sample(words, min(3, len(words))) + rng.choice(plain)[:10]
              for texts in notices.values() for t in texts for words in [words_of(t)] for _ in range(VARIATIONS // 4)]
    examples += [(len(notices), w) for w in (*plain, *pieces)]
    x = np.zeros((len(examples), len(row_of) + 1), dtype=np.float32)
    x[:, -1] = 1
    for i, (_, words) in enumerate(examples):
        x[i, [row_of[g] for g in ngrams(words) if g in row_of]] = 1
    y = np.eye(len(classes), dtype=np.float32)[[k for k, _ in examples]]
    weights = np.zeros((x.shape[1], len(classes)), dtype=np.float32)

    def soft(logits: np.ndarray) -> np.ndarray:
        odds = np.exp(logits - logits.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)

    for _ in range(rounds):
        weights -= x[::2].T @ (soft(x[::2] @ weights) - y[::2]) / len(x[::2]) + 1e-4 * weights
    logits, truth = x[1::2] @ weights, y[1::2].astype(bool)
    temperature = min(np.geomspace(0.05, 4, 40), key=lambda t: -np.log(soft(logits / t)[truth] + 1e-12).sum())
    return LicenseModel(classes, row_of, weights, float(temperature))


def _shingles(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))}


def notice_similarity(words: list[str], notices: list[set[tuple[str, ...]]]) -> float:
    """The largest share of a notice's five-word shingles that the paragraph holds."""
    own = _shingles(words)
    return max(len(own & n) / len(n) for n in notices)


class NoticeIndex:
    """Finds passages that hold most of a notice by its shingles."""

    def __init__(self, notices: dict[str, tuple[str, ...]], similarity: float) -> None:
        self.holders = defaultdict(list)
        self.listed = []
        for family, text in ((f, t) for f, texts in notices.items() for t in texts):
            words = words_of(text)
            own = _shingles(words)
            opening = tuple(words[:SHINGLE])
            once = sum(tuple(words[i : i + SHINGLE]) == opening for i in range(len(words))) == 1
            for shingle in own:
                self.holders[shingle].append((len(self.listed), once and shingle == opening))
            self.listed.append((family, similarity * len(own)))
        self.firsts = {s[0] for s in self.holders if s}
        self.widths = {len(s) for s in self.holders if s}

    def passages(self, words: list[str]) -> list[tuple[str, int, int]]:
        """Family, first word and end of each passage."""
        hits = defaultdict(list)
        for at in [i for i, w in enumerate(words) if w in self.firsts]:
            for width in self.widths:
                shingle = tuple(words[at : at + width])
                for notice, opens in self.holders.get(shingle, ()) if len(shingle) == width else ():
                    # A notice ends where its shingles stop, or where it starts anew.
                    if not hits[notice] or opens or at - hits[notice][-1][-1][0] > GAP:
                        hits[notice].append([])
                    hits[notice][-1].append((at, shingle))
        return [(self.listed[notice][0], group[0][0], group[-1][0] + len(group[-1][1]))
                for notice, groups in hits.items() for group in groups
                if len({shingle for _, shingle in group}) >= self.listed[notice][1]]


def paragraphs(text: str) -> Iterator[tuple[list[str], list[int]]]:
    """The words of consecutive lines that have any, and the number of each word's line."""
    words, places = [], []
    for number, line in enumerate(text.split("\n")):
        own = words_of(line)
        if own:
            words += own
            places += [number] * len(own)
        elif words:
            yield words, places
            words, places = [], []
    if words:
        yield words, places


def versioned(family: str, notice: str) -> str:
    """The family with the version that the notice states, if the family's name has one."""
    name, _, version = family.rpartition("-")
    stated = [v if "." in v else f"{v}.0" for v in VERSION.findall(notice)]
    return family if not NUMBER.fullmatch(version) or not stated or version in stated else f"{name}-{stated[0]}"


def scan_licenses(
    spark: SparkSession, docs: DataFrame, notices: dict[str, tuple[str, ...]] = NOTICES, similarity: float = SIMILARITY,
    other_paragraphs: int = OTHER_PARAGRAPHS,
) -> DataFrame:
    """One row per licence notice.

    Columns: ``doc_id, paragraph`` (number of its first line, from 0), ``family, probability, similarity`` and
    ``notice`` (its lines). A notice may run over lines, but not over an empty one. Notices of one
    family that share a line count as one. Null and empty texts hold none; repeated rows give repeated
    results; null ids are kept. At most ``other_paragraphs`` lines of the corpus, chosen by a hash,
    serve as examples of other text; an empty table gives an empty result.
    """
    # One line of each document, at a place given by the hash.
    order, lines = F.xxhash64("text", "doc_id"), F.split("text", "\n")
    sample = docs.where("text is not null").select(
        order.alias("order"), F.get(lines, F.pmod(order, F.size(lines)).cast("int")).alias("line"))
    others = [r["line"] for r in hash_sample(sample, F.col("order"), other_paragraphs).collect()]
    index = NoticeIndex(notices, similarity)
    model = train_license_model([o for o in others if not _shingles(words_of(o)) & index.holders.keys()], notices)
    templates = {name: [_shingles(words_of(t)) for t in texts] for name, texts in notices.items()}
    schema = {"doc_id": None, "paragraph": pa.int64(), "family": pa.string(), "probability": pa.float64(),
              "similarity": pa.float64(), "notice": pa.string()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                text = text.as_py() or ""
                for words, places in paragraphs(text):
                    joined = []
                    for family, begin, end in sorted(index.passages(words)):
                        if joined and joined[-1][0] == family and places[begin] <= places[joined[-1][2] - 1]:
                            joined[-1][2] = max(end, joined[-1][2])
                        else:
                            joined.append([family, begin, end])
                    for _, begin, end in sorted(joined, key=lambda x: x[1:]):
                        passage = words[begin:end]
                        odds = model.probabilities([model.row_of[g] for g in ngrams(passage) if g in model.row_of])
                        name = model.classes[int(odds.argmax())]
                        if name != UNKNOWN and (near := notice_similarity(passage, templates[name])) >= similarity:
                            notice = "\n".join(text.split("\n")[places[begin] : places[end - 1] + 1])
                            found.append((doc_id.as_py(), places[begin], versioned(name, notice), float(odds.max()), near, notice))
            columns = list(zip(*found, strict=True)) or [()] * len(schema)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t or batch.schema.field("doc_id").type) for c, t in zip(columns, schema.values(), strict=True)],
                names=list(schema))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, paragraph long, family string, probability double, similarity double, notice string")

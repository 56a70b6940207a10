"""Piece probabilities, the sum over all segmentations, and accuracy on texts that were held out."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, odd_rows
from tripwise.llm import language_id
from tripwise.llm.language_id import LanguageModel, WordScores, held_out_languages, identify_languages, log_likelihoods, train_languages

# Made-up languages: the same words with other endings.
ENDINGS = {"aa": ("ung", "heit", "ß"), "bb": ("tion", "ment", "é"), "cc": ("ing", "ed", "th")}


def written_in(lang, seed):
    rng = np.random.default_rng(seed)
    stems = ("ba", "do", "ki", "lu", "me", "no")
    return " ".join("".join(rng.choice(stems, 2)) + rng.choice(ENDINGS[lang]) for _ in range(rng.integers(4, 40)))


def every_segmentation(word, piece):
    """The probability of a word as a plain sum over all ways to cut it."""
    if not word:
        return 1.0
    return sum(piece[word[:k]] * every_segmentation(word[k:], piece) for k in range(1, len(word) + 1) if word[:k] in piece)


def test_scores_sum_over_all_segmentations():
    pieces = sorted({b" a", b"an", b"ana", b"na", b" an", "é".encode(), b"n\xc3"} | {bytes([b]) for b in range(256)})
    rng = np.random.default_rng(1)
    p = rng.dirichlet(np.ones(len(pieces)), 2).T
    model = LanguageModel(pieces, ["x", "y"], p, np.zeros(2))
    texts = ["Banana, ananas!", "né 12 a", None, "½ 7", "a" * 40]
    found, n_words = log_likelihoods(texts, WordScores(model))
    for k in range(2):
        piece = dict(zip(pieces, p[:, k], strict=True))
        for text, words in enumerate((["banana", "ananas"], ["né", "a"], [], [], ["a" * 16, "a" * 16, "a" * 8])):
            assert found[text, k] == pytest.approx(sum(np.log(every_segmentation(b" " + w.encode(), piece)) for w in words))
            assert n_words[text] == len(words)


def test_long_texts_are_read_whole(monkeypatch):
    pieces = [bytes([b]) for b in range(256)]
    model = LanguageModel(pieces, ["x"], np.full((256, 1), 1 / 256), np.zeros(1))
    text = "ab cde f " * 3000
    whole = log_likelihoods([text, "z"], WordScores(model))
    monkeypatch.setattr(language_id, "CHUNK", 1000)
    parts = log_likelihoods([text, "z"], WordScores(model))
    assert np.allclose(whole[0], parts[0]) and list(parts[1]) == [9000, 1]


def test_held_out_texts_are_recognised(spark):
    rows = [(i, written_in(lang, i), lang) for i in range(240) for lang in [list(ENDINGS)[i % 3]]]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, score string")
    found = held_out_languages(spark, docs, F.col("doc_id") % 4 == 1).collect()
    assert len(found) == 240 and sum(r["held_out"] for r in found) == 60
    assert all(r["lang_pred"] == rows[r["doc_id"]][2] and 0.9 < r["score"] <= 1 for r in found)


def test_stored_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    truth = {r["doc_id"]: r["lang"] for r in docs.select("doc_id", "lang").collect()}
    found = held_out_languages(spark, docs, F.crc32(F.col("doc_id").cast("string")) % 3 == 1).where("held_out AND lang_pred != 'und'").collect()
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in found) >= 0.95 * len(found)


def test_odd_rows(spark):
    docs = documents(spark, odd_rows()).withColumn("lang", F.when(F.col("doc_id") > 903, "xx"))
    found = held_out_languages(spark, docs, F.col("doc_id") == 905)
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    got = sorted((r["doc_id"] or 0, r["lang_pred"]) for r in found.collect())
    assert len(got) == len(odd_rows()) and (900, "und") in got and (902, "und") in got and (906, "xx") in got
    unlabelled = train_languages(spark, docs.where("lang IS NULL"))
    assert {tuple(r) for r in identify_languages(docs, unlabelled).collect()} == {("und", 0.0)}
    assert held_out_languages(spark, docs.limit(0), F.lit(False)).count() == 0

import math
from collections import Counter
from zlib import crc32

import pyarrow as pa
import pytest

from tests.llm.corpus import WORD, documents, odd_rows, prose
from tripwise.llm import katz_model
from tripwise.llm.katz_model import discounts, hashed_tokens, score_documents


def tokens(text):
    return ["".join(c.lower() if c.isascii() else c for c in w) for w in WORD.findall(text or "")] + [None]


def corpus():
    verse = prose(1, 30).split()
    return odd_rows() + [(i, " ".join(verse[i % 7:]) + " " + prose(i, 15), "s") for i in range(200)]


def held_out(doc_id):
    return doc_id is not None and crc32(str(doc_id).encode()) % 7 == 2


class Katz:
    """The model by its definition, word by word."""

    def __init__(self, texts):
        self.words = Counter(w for t in texts for w in t)
        self.pairs = Counter(p for t in texts for p in zip([None, *t], t, strict=False))
        self.size = sum(self.words.values()) + len(self.words) + 1
        factors = discounts(Counter(self.pairs.values()))
        self.after = {}
        for (before, word), n in self.pairs.items():
            kept = n * (factors[n - 1] if n <= len(factors) else 1)
            self.after.setdefault(before, {})[word] = kept / (self.words[before] + 1)

    def single(self, word):
        return (self.words[word] + 1) / self.size

    def probability(self, before, word):
        after = self.after.get(before, {})
        if word in after:
            return after[word]
        return self.single(word) * (1 - sum(after.values())) / (1 - sum(map(self.single, after)))


@pytest.mark.parametrize("share", [5e-7, 1e-3, 2])
def test_scores_agree_with_the_definition(spark, share):
    rows = corpus()
    katz = Katz([tokens(t) for i, t, _ in rows if not held_out(i)])
    got = score_documents(spark, documents(spark, rows), frequent_share=share).collect()
    got = sorted(got, key=lambda r: (repr(r["doc_id"]), r["n_tokens"]))
    want = sorted(((i, tokens(t)) for i, t, _ in rows), key=lambda r: (repr(r[0]), len(r[1])))
    for row, (i, words) in zip(got, want, strict=True):
        assert (row["doc_id"], row["held_out"], row["n_tokens"]) == (i, held_out(i), len(words))
        assert row["train_tokens"] == sum(katz.words.values())
        assert row["n_known"] == sum(katz.words[w] > 0 for w in words)
        assert row["base_score"] == pytest.approx(sum(math.log10(katz.single(w)) for w in words))
        assert row["score"] == pytest.approx(sum(
            math.log10(katz.probability(b, w)) for b, w in zip([None, *words], words, strict=False)))
    unseen = [r for r in got if r["held_out"] and r["doc_id"] < 200]
    assert sum(r["score"] for r in unseen) > 0.8 * sum(r["base_score"] for r in unseen)


def test_probabilities_add_up_to_one_in_every_context():
    katz = Katz([tokens(t) for _, t, _ in corpus()])
    for before in [None, "never seen", *list(katz.words)[::50]]:
        assert sum(katz.probability(before, w) for w in [*katz.words, "never seen"]) == pytest.approx(1)


def test_discounts_and_empty_tables(spark):
    assert discounts({1: 100, 2: 40, 3: 20, 4: 12, 5: 8, 6: 5}) == pytest.approx([5 / 7, 9 / 14, 5 / 7, 16 / 21, 9 / 14])
    assert discounts({}) == [1.0] * 5
    assert score_documents(spark, documents(spark, [])).count() == 0
    alone = score_documents(spark, documents(spark, [(i, "a b", "s") for i in range(50) if held_out(i)]))
    assert {(r["train_tokens"], r["score"]) for r in alone.collect()} == {(0, 0.0)}


def test_no_table_of_pairs_stays_on_disk(spark, monkeypatch):
    kept, stored = [], katz_model.stored
    monkeypatch.setattr(katz_model, "stored", lambda *args: kept.append(stored(*args)) or kept[-1])
    rows = corpus()
    assert score_documents(spark, documents(spark, rows)).count() == len(rows)
    assert 0 < sum(table.count() for table in kept) <= len(rows)


def test_equal_words_have_equal_hashes_wherever_they_stand(monkeypatch):
    texts = ["", None, " ", "Ab ba", "ab", "ba\x0b\x0cAB\r", "x" * 50 + " \u00c4b \u00e4b ab", "\0 \0\0 a\u00a0b", "ba "] * 3
    monkeypatch.setattr(katz_model, "SLICE", 16)
    hashes, ends = hashed_tokens(pa.array(["left out", *texts]).slice(1))
    wanted = [w for t in texts for w in tokens(t)]
    assert ends.tolist() == [sum(len(tokens(t)) for t in texts[:i + 1]) for i in range(len(texts))]
    assert len(set(zip(wanted, hashes.tolist(), strict=True))) == len(set(wanted)) == len(set(hashes.tolist()))


def test_tasks_count_a_few_texts_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(katz_model, "GATHER", 100)
    monkeypatch.setattr(katz_model, "TEXTS", 2)
    docs = documents(spark, [(i, "a b c d", "s") for i in range(300)]).coalesce(1)
    sizes = katz_model._counted(docs, lambda tokens: pa.RecordBatch.from_pydict({"n": [len(tokens)]}), "n long").collect()
    assert sum(r["n"] for r in sizes) == 300 * 5
    assert max(r["n"] for r in sizes) <= 100 + 2 * 5


def test_what_tasks_send_back_does_not_grow_with_their_number(spark, monkeypatch):
    """Every text has words in almost every task; a row for each text and task would be 300 times 40."""
    text = " ".join(f"w{i}" for i in range(200))
    docs = documents(spark, [(i, text, "s") for i in range(300)]).coalesce(2)
    sent, plain = [], type(docs).mapInArrow

    def counted(df, function, schema):
        rows = plain(df, function, schema)
        if function.__name__ == "score_others":
            sent.append(rows.count())
        return rows

    monkeypatch.setattr(type(docs), "mapInArrow", counted)
    monkeypatch.setattr(katz_model, "COMPARED", 300 * len(text) // 40)
    scores = score_documents(spark, docs, frequent_share=2).collect()
    assert {(r["n_tokens"], r["n_known"]) for r in scores} == {(201, 201)}
    assert len({round(r["score"], 6) for r in scores}) == 1
    assert len(sent) == 1
    assert sent[0] < 1000

"""Which language a text is written in, by the pieces that its words can be built from.

Every language has a probability for each piece of a fixed public vocabulary. A word can be cut
into pieces in many ways; the forward algorithm adds up the probabilities of all of them, so no
single tokenisation has to be right. The language whose pieces make a text most likely wins.
Piece probabilities are learnt from labelled documents by expectation-maximisation.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.common import hash_sample, stored

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Runs of letters; longer ones count as several words, which keeps probabilities within a double's range.
WORDS = re.compile(r"[^\W\d_]{1,16}")
BREAK = re.compile(r"[\W\d_]")
LONGEST_PIECE = 16
# Characters of text whose words are scored at once.
CHUNK = 1 << 20
# Words whose lattices are computed at once.
WORD_BLOCK = 1 << 14
# Scores of words that a task keeps for the texts to come.
KEPT_SCORES = 1 << 22
# Labelled documents of each language to learn from, and rounds of learning.
TRAIN_DOCUMENTS = 2_000
ROUNDS = 3
# Share of a language's probability that goes to pieces of all languages, and to all pieces evenly.
SHARED, EVEN = 0.01, 0.001
# Factor per byte that keeps the products of small probabilities representable.
SCALE = 1000.0
UNDETERMINED = "und"
FIRST_BITS = 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def read_vocabulary(path: str) -> list[bytes]:
    """The pieces of a rank file that can occur in lower-case words, which start with a blank; all single bytes."""
    with open(path, "rb") as lines:
        pieces = {base64.b64decode(line.split()[0]) for line in lines if line.strip()}
    usable = re.compile(rb" ?[a-z\x80-\xff]+")
    kept = {p for p in pieces if len(p) <= LONGEST_PIECE and usable.fullmatch(p)}
    return sorted(kept | {bytes([b]) for b in range(256)})


def piece_index(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the pieces in ascending order, and the piece that each one belongs to."""
    out = np.zeros(len(pieces), dtype=np.uint64)
    for k in range(LONGEST_PIECE):
        at = np.array([i for i, p in enumerate(pieces) if len(p) > k], dtype=np.int64)
        out[at] = out[at] * _BASE + np.array([pieces[i][k] + 1 for i in at], dtype=np.uint64)
    order = np.argsort(out)
    return out[order], order


class Lattice:
    """All pieces in words of about one length: ``ids[k][w, i]`` is the piece of k + 1 bytes at byte i of word w.

    ``len(pieces)`` stands for no piece. Word w ends after byte ``length[w]``.
    """

    def __init__(self, data: np.ndarray, begin: np.ndarray, length: np.ndarray, index: tuple[np.ndarray, np.ndarray]) -> None:
        hashes, order = index
        # Most runs of bytes are no piece; a table of the hashes' first bits tells so at once.
        possible = np.zeros(1 << FIRST_BITS, dtype=bool)
        possible[hashes >> np.uint64(64 - FIRST_BITS)] = True
        self.length = length + 1
        width = int(self.length.max())
        column = np.arange(width - 1)
        text = np.zeros((len(begin), width), dtype=np.uint64)
        text[:, 0] = ord(" ") + 1
        inside = column < length[:, None]
        text[:, 1:][inside] = data[(begin[:, None] + column)[inside]].astype(np.uint64) + np.uint64(1)
        self.ids, running = [], np.zeros_like(text)
        none = len(hashes)
        for k in range(min(LONGEST_PIECE, width)):
            running = running[:, : width - k] * _BASE + text[:, k:]
            # Beyond its end a word has zero bytes, which no piece has.
            at = np.nonzero(possible[running >> np.uint64(64 - FIRST_BITS)] & (text[:, k:] > 0))
            found = np.minimum(np.searchsorted(hashes, running[at]), none - 1)
            ids = np.full(running.shape, none)
            ids[at] = np.where(hashes[found] == running[at], order[found], none)
            self.ids.append(ids)

    def forward(self, piece: np.ndarray) -> np.ndarray:
        """Scaled probability of the first i bytes of each word, for each column of ``piece``."""
        words, width = self.ids[0].shape
        out = np.zeros((width + 1, words, piece.shape[1]))
        out[0] = 1
        for i in range(1, width + 1):
            for k in range(min(i, len(self.ids))):
                out[i] += out[i - k - 1] * piece[self.ids[k][:, i - k - 1]]
        return out

    def expected(self, piece: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, counted ``weight`` times, for one column of ``piece``."""
        before = self.forward(piece)[:, :, 0]
        piece = piece[:, 0]
        words, width = self.ids[0].shape
        after = np.zeros((width + 1, words))
        after[self.length, np.arange(words)] = weight / before[self.length, np.arange(words)]
        out = np.zeros(len(piece))
        for i in reversed(range(width)):
            for k in range(min(width - i, len(self.ids))):
                rest = after[i + k + 1] * piece[self.ids[k][:, i]]
                after[i] += rest
                out += np.bincount(self.ids[k][:, i], before[i] * rest, len(piece))
        return out


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities per language (one column each) and the languages' log shares of the labelled documents."""

    pieces: list[bytes]
    languages: list[str]
    probabilities: np.ndarray
    prior: np.ndarray

    def scaled(self) -> np.ndarray:
        """Probabilities times ``SCALE`` per byte, with a last row of zeros for what is no piece."""
        bytes_ = np.array([len(p) for p in self.pieces])
        return np.vstack([self.probabilities * (SCALE ** bytes_)[:, None], np.zeros(len(self.languages))])


def lattices(words: pa.StringArray, index: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[np.ndarray, Lattice]]:
    """Blocks of words of similar length, as positions in ``words`` and their lattice."""
    offsets = np.frombuffer(words.buffers()[1], dtype=np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2] or b"", dtype=np.uint8)
    length = np.diff(offsets)
    by_length = np.argsort(length, kind="stable")
    for i in range(0, len(words), WORD_BLOCK):
        at = by_length[i : i + WORD_BLOCK]
        yield at, Lattice(data, offsets[at], length[at], index)


def letters_only(word: str) -> str:
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def word_blocks(texts: Iterator[str | None]) -> Iterator[tuple[pa.StringArray, np.ndarray, np.ndarray]]:
    """The words of whole texts, a bounded number at a time: distinct words, and for each occurrence its word and text."""
    found, owners, size = [], [], 0

    def block():
        coded = pa.array(found, pa.string()).dictionary_encode()
        plain = pa.array([letters_only(w) for w in coded.dictionary.to_pylist()], pa.string())
        text, n = np.array(owners, dtype=np.int64).reshape(-1, 2).T
        return plain, coded.indices.to_numpy(), np.repeat(text, n)

    for t, text in enumerate(texts):
        text, start = (text or "").lower(), 0
        while start < len(text):
            # A long text is cut between words, and within a word only if that has half a chunk of letters.
            stop = min(start + CHUNK, len(text))
            if stop < len(text):
                gap = BREAK.search(text, stop - CHUNK // 2, stop)
                stop = gap.start() if gap else stop
            new = WORDS.findall(text, start, stop)
            found += new
            owners.append((t, len(new)))
            size, start = size + stop - start, stop
            if size >= CHUNK:
                yield block()
                found, owners, size = [], [], 0
    yield block()


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang, word, n`` over all words of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            code = langs.indices.to_numpy()
            for words, word, text in word_blocks(iter(batch.column("text").to_pylist())):
                pairs, n = np.unique(code[text].astype(np.int64) * max(1, len(words)) + word, return_counts=True)
                lang, word = np.divmod(pairs, max(1, len(words)))
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(lang)), words.take(pa.array(word)), pa.array(n)], names=["lang", "word", "n"])

    return docs.select("lang", "text").mapInArrow(count, "lang string, word string, n long").where("word != ''").groupBy(
        "lang", "word").agg(F.sum("n").alias("n"))


def expected_pieces(counts: DataFrame, model: LanguageModel) -> DataFrame:
    """``lang, piece, n``: how often each piece is expected in a language's words."""

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece, index = model.scaled(), piece_index(model.pieces)
        sums = np.zeros_like(piece)
        for batch in batches:
            lang = np.array([model.languages.index(x) for x in batch.column("lang").to_pylist()])
            for k in np.unique(lang):
                mine = np.flatnonzero(lang == k)
                n = batch.column("n").to_numpy()[mine]
                for at, lattice in lattices(batch.column("word").take(pa.array(mine)), index):
                    sums[:, k] += lattice.expected(piece[:, [k]], n[at])
        at, k = np.nonzero(sums[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(k), pa.array(at), pa.array(sums[at, k])], names=["lang", "piece", "n"])

    return counts.mapInArrow(expect, "lang long, piece long, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n"))


def train_languages(
    spark: SparkSession, labelled: DataFrame, vocabulary: str | None = None, documents: int = TRAIN_DOCUMENTS, rounds: int = ROUNDS,
) -> LanguageModel:
    """Learn piece probabilities from ``labelled`` documents (``text, lang``; rows without ``lang`` are left out).

    At most ``documents`` of each language are read, chosen by a hash of their text. ``vocabulary`` is a
    rank file; by default the multilingual one in the folder that ``TOKENIZER_DIR`` names. The driver and
    every task hold one number per piece and language.
    """
    pieces = read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    labelled = labelled.where("lang IS NOT NULL").select("lang", "text")
    # One row per language.
    shares = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(shares)
    if not languages:
        return LanguageModel(pieces, [], np.zeros((len(pieces), 0)), np.zeros(0))
    samples = None
    for lang in languages:
        chosen = hash_sample(labelled.where(F.col("lang") == lang), F.xxhash64("text"), documents)
        samples = chosen if samples is None else samples.unionByName(chosen)
    counts = stored(spark, word_counts(samples), "language-id")
    prior = np.log([shares[x] / sum(shares.values()) for x in languages])
    model = LanguageModel(pieces, languages, np.full((len(pieces), len(languages)), 1 / len(pieces)), prior)
    for _ in range(rounds):
        sums = np.zeros_like(model.probabilities)
        for lang, piece, n in expected_pieces(counts, model).toPandas().itertuples(index=False):
            sums[piece, lang] = n
        own = sums / np.maximum(sums.sum(axis=0), 1e-9)
        mixed = (1 - SHARED - EVEN) * own + SHARED * own.mean(axis=1, keepdims=True) + EVEN / len(pieces)
        model = LanguageModel(pieces, languages, mixed / mixed.sum(axis=0), prior)
    return model


class WordScores:
    """Log probabilities of words in each language; those of frequent words are computed once per task."""

    def __init__(self, model: LanguageModel) -> None:
        self.piece, self.index = model.scaled(), piece_index(model.pieces)
        self.kept = np.empty((KEPT_SCORES // max(1, len(model.languages)), len(model.languages)))
        self.row: dict[str, int] = {}

    def of(self, words: pa.StringArray) -> np.ndarray:
        names = words.to_pylist()
        at = np.fromiter((self.row.get(w, -1) for w in names), dtype=np.int64, count=len(names))
        new = np.flatnonzero(at < 0)
        out = self.kept[at]
        for block, lattice in lattices(words.take(pa.array(new)), self.index):
            ends = lattice.forward(self.piece)[lattice.length, np.arange(len(block))]
            out[new[block]] = np.log(ends) - np.log(SCALE) * lattice.length[:, None]
        if len(self.row) + len(new) > len(self.kept):
            self.row = {}
        if len(new) <= len(self.kept) - len(self.row):
            self.kept[len(self.row) : len(self.row) + len(new)] = out[new]
            self.row |= zip([names[i] for i in new], range(len(self.row), len(self.row) + len(new)), strict=True)
        return out


def log_likelihoods(texts: list[str | None], scores: WordScores) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of each whole text in each language, and how many words it has."""
    total, n_words = np.zeros((len(texts), scores.kept.shape[1])), np.zeros(len(texts), dtype=np.int64)
    for words, word, text in word_blocks(iter(texts)):
        spelt = pc.binary_length(words).to_numpy() > 0
        by_word = scores.of(words) * spelt[:, None]
        for k in range(total.shape[1]):
            total[:, k] += np.bincount(text, by_word[word, k], len(texts))
        n_words += np.bincount(text, spelt[word], len(texts)).astype(np.int64)
    return total, n_words


def identify_languages(docs: DataFrame, model: LanguageModel, *keep: str) -> DataFrame:
    """``lang_pred`` and ``score`` of every row's whole ``text``, beside the columns in ``keep``.

    ``score`` is the probability of the language among those that the model knows. Texts without a
    letter, null and empty ones included, get ``und`` and a score of 0, as do all texts if the model knows
    no language. Equal texts get equal results; an empty table gives an empty result.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, word_scores = np.array([*model.languages, UNDETERMINED], dtype=object), WordScores(model)
        for batch in batches:
            scores, n_words = log_likelihoods(batch.column("text").to_pylist(), word_scores)
            best, score = np.full(len(batch), len(names) - 1), np.zeros(len(batch))
            if model.languages:
                known = n_words > 0
                scores += model.prior
                best[known] = scores.argmax(axis=1)[known]
                score[known] = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)[known]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in keep], pa.array(names[best], pa.string()), pa.array(score)],
                names=[*keep, "lang_pred", "score"])

    kept = docs.select(*keep)
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept.schema.fields)
    return docs.select(*keep, "text").mapInArrow(identify, f"{schema}lang_pred string, score double")


def held_out_languages(spark: SparkSession, docs: DataFrame, held_out: Column, vocabulary: str | None = None) -> DataFrame:
    """``doc_id, held_out, lang_pred, score``, learnt from the labelled documents that are not ``held_out``."""
    docs = docs.select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = train_languages(spark, docs.where("NOT held_out"), vocabulary)
    return identify_languages(docs, model, "doc_id", "held_out")

"""Katz backoff language model: learn it from one part of a corpus, score all of it.

The model is a word-pair model. A pair that training has seen keeps its Good-Turing discounted share
of its first word's successors. Any other pair backs off to the second word alone, times a weight
of the first word that makes the probabilities of all words add up to one:

    seen pair:  log p(word | before) = log kept(before, word) - log (n(before) + 1)
    other pair: log p(word | before) = log p(word) + backoff(before)

So a seen pair needs nothing but its count. No count is left out, and no table of all pairs is kept: every
occurrence in a text goes to the task of its pair, which counts those of the training texts and sends one number
back to where the text is summed up. Frequent words and pairs are looked up in memory instead.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.llm.common import document_key, stored, working_folder, written

# Words and pairs with at least this share of all training tokens are sent to every task: at most two million
# of each, since shares add up to one.
FREQUENT_SHARE = 5e-7
# Counts up to this one are discounted.
DISCOUNTED = 5
# The token that ends a text and comes before its first word.
END = 0x1E35A7BD3C6EF372
# Tokens whose counts a task gathers before it hands them on; it needs some hundred bytes of memory per token.
GATHER = 1 << 20
# Bytes of text whose words and pairs one task compares.
COMPARED = 10 << 20
# Texts whose tokens a task looks up at a time; it needs some hundred bytes of memory per token. They are numbered
# in 16 bits.
TEXTS = 2000
# Bytes of text that are hashed at a time.
SLICE = 1 << 20
# Every byte's part in the hash of a word, A-Z like a-z.
BYTES = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)
BYTES[ord("A"):ord("Z") + 1] = BYTES[ord("a"):ord("z") + 1]
IN_WORD = np.array([chr(b) not in " \t\n\v\f\r" for b in range(256)])
# An odd number has an inverse among 64-bit numbers.
STEP = 0x9E3779B97F4A7C15


def _word_hashes(text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in bytes of text, and where each word begins; a word also ends where a text ``starts``."""
    inside = np.concatenate([[False], IN_WORD[text], [False]])
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    begins[starts] = inside[1:][starts]
    ends[starts] = inside[:-1][starts]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    # A word's hash is the sum of its bytes' parts times powers of STEP, the difference of two running sums.
    powers = np.full(len(text) + 1, STEP, np.uint64).cumprod()
    sums = np.concatenate([np.zeros(1, np.uint64), (BYTES[text] * powers[:-1]).cumsum()])
    inverse = np.full(len(text) + 1, pow(STEP, -1, 1 << 64), np.uint64).cumprod()
    hashes = (sums[ends] - sums[begins]) * inverse[begins]
    for shift in (32, 29):
        hashes = (hashes ^ hashes >> np.uint64(shift)) * np.uint64(0xD6E8FEB86659FD93)
    return (hashes ^ hashes >> np.uint64(32)).view(np.int64), begins


def hashed_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all tokens of UTF-8 texts, and where each text ends."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    hashes, counts, first = [], [], 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE, "right")) - 1)
        starts = bounds[first:last + 1] - bounds[first]
        found, begins = _word_hashes(data[bounds[first]:bounds[last]], starts)
        until = np.searchsorted(begins, starts[1:])
        hashes.append(np.insert(found, until, END))
        counts.append(np.diff(until, prepend=0) + 1)
        first = last
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


def _turned(before: np.ndarray) -> np.ndarray:
    before = before.view(np.uint64)
    return (before << np.uint64(1) | before >> np.uint64(63)).view(np.int64)


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Each word and the one before it as one 64-bit key, from which either gives the other."""
    return _turned(before) ^ word


def _batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))


def _dealt(keys: np.ndarray, tasks: int, **columns: np.ndarray) -> Iterator[dict]:
    """The columns cut up by the task that a key belongs to, as bytes: one row per task instead of one per token."""
    task = ((keys.view(np.uint64) >> np.uint64(32)) * np.uint64(tasks) >> np.uint64(32)).astype(np.uint16 if tasks < 1 << 16 else np.int64)
    order = np.argsort(task, kind="stable")
    ends = np.bincount(task, minlength=tasks).cumsum().tolist()
    columns = {name: column[order] for name, column in columns.items()}
    for i, (start, end) in enumerate(zip([0, *ends], ends, strict=False)):
        if end > start:
            yield {"task": i, **{name: column[start:end].tobytes() for name, column in columns.items()}}


def _numbers(column: pa.Array) -> np.ndarray:
    """All 64-bit numbers in the rows of :func:`_dealt`."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int64)


def _lookup(table: DataFrame) -> list[np.ndarray]:
    """A small table in memory, sorted by its first column, to :func:`_find` the others by."""
    keys, *values = (c.to_numpy() for c in table.toArrow().columns)
    order = np.argsort(keys)
    # The first entry stands for nothing; with it, every search ends at some entry.
    return [np.concatenate([[np.iinfo(np.int64).min], keys[order]]), *(np.concatenate([[0.0], v[order]]) for v in values)]


def _find(lookup: list[np.ndarray], wanted: np.ndarray) -> tuple[np.ndarray, ...]:
    """Which of the wanted keys have an entry, and their values, zero without one."""
    keys, *values = lookup
    at = np.searchsorted(keys, wanted, "right") - 1
    known = keys[at] == wanted
    at[~known] = 0
    return known, *(v[at] for v in values)


def _counted(docs: DataFrame, count: Callable[[np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
    """``count`` over the tokens of the texts, about a million at a time."""

    def batches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in (b.slice(i, TEXTS) for b in batches for i in range(0, b.num_rows, TEXTS)):
            parts.append(hashed_tokens(batch.column("text"))[0])
            held += len(parts[-1])
            if held > GATHER:
                tokens, parts, held = np.concatenate(parts), [], 0
                yield count(tokens)
        if parts:
            yield count(np.concatenate(parts))

    return docs.select("text").mapInArrow(batches_of, schema)


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs over all texts: ``word, n``."""

    def count(tokens: np.ndarray) -> pa.RecordBatch:
        values, counts = np.unique(tokens, return_counts=True)
        return _batch(word=values, n=counts)

    return _counted(docs, count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_successors(docs: DataFrame, common: Broadcast, tasks: int, often: float) -> DataFrame:
    """What follows each word, in parts to be added up: ``key, n, covered, of_1`` to ``of_6``.

    ``of_i`` is the number of words that follow it ``i`` times, ``covered`` the sum of the add-one counts
    of all words that follow it. Rows with an ``n`` are pairs that occur that often, at least ``often`` times.
    ``common`` words are looked up; all pairs of another word meet in one task, where its count is the sum of theirs.
    """

    dealt = pa.schema({"task": pa.int32(), "before": pa.binary(), "word": pa.binary(), "n": pa.binary()})

    def count(tokens: np.ndarray) -> pa.RecordBatch:
        # All texts end alike, so the last token comes before the first.
        before = np.roll(tokens, 1)
        _, at, counts = np.unique(pair_keys(before, tokens), return_index=True, return_counts=True)
        before, word = before[at], tokens[at]
        meet = np.where(_find(common.value, word)[0], pair_keys(before, word), word)
        return pa.RecordBatch.from_pylist(list(_dealt(meet, tasks, before=before, word=word, n=counts)), dealt)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, dealt)
        if not rows.num_rows:
            return
        before, word, n = (_numbers(rows[c]) for c in ("before", "word", "n"))
        keys, at, pair = np.unique(pair_keys(before, word), return_index=True, return_inverse=True)
        pair_n = np.bincount(pair, n)
        known, word_n = _find(common.value, word[at])
        _, same = np.unique(word[at], return_inverse=True)
        word_n = np.where(known, word_n, np.bincount(same, pair_n)[same])
        words, context = np.unique(before[at], return_inverse=True)
        of = {f"of_{i}": np.bincount(context[pair_n == i], minlength=len(words)) for i in range(1, DISCOUNTED + 2)}
        yield _batch(key=words, n=pa.nulls(len(words), pa.int64()), covered=np.bincount(context, word_n + 1), **of)
        frequent = pair_n >= often
        none = np.zeros(frequent.sum(), np.int64)
        yield _batch(key=keys[frequent], n=pair_n[frequent].astype(np.int64), covered=none.astype(float), **dict.fromkeys(of, none))

    pairs = _counted(docs, count, "task int, before binary, word binary, n binary")
    return pairs.repartitionById(tasks, "task").mapInArrow(
        add_up, "key long, n long, covered double, " + ", ".join(f"of_{i} long" for i in range(1, DISCOUNTED + 2)))


def discounts(counts_of_counts: dict[int, int]) -> list[float]:
    """Katz's Good-Turing factors for the counts 1 to ``DISCOUNTED``; one where there is too little data for them."""
    n = [counts_of_counts.get(r, 0) for r in range(DISCOUNTED + 2)]
    if not n[1]:
        return [1.0] * DISCOUNTED
    common = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
    out = []
    for r in range(1, DISCOUNTED + 1):
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common) if n[r] and common < 1 else 1.0
        out.append(factor if 0 < factor <= 1 else 1.0)
    return out


def kept_counts(n: np.ndarray, factors: list[float]) -> np.ndarray:
    """The discounted counts of pairs that occur ``n`` times."""
    return n * np.array([1.0, *factors, 1.0])[np.minimum(n, DISCOUNTED + 1).astype(int)]


def score_documents(
    spark: SparkSession, docs: DataFrame, held_out: Column | None = None, frequent_share: float = FREQUENT_SHARE,
) -> DataFrame:
    """Score every document with a model learnt from those that are not ``held_out``.

    Columns: ``doc_id, held_out, n_tokens, n_known`` (tokens seen in training), ``train_tokens, base_score`` (of
    the add-one unigram model) and ``score`` (log10 probability of the text). Words are split at
    blanks, A-Z in lower case; every text ends with one more token, also a null or empty one. Unless
    given, every seventh document by the checksum of its id is held out; a null id is not. With
    nothing to learn from, every word is unseen. An empty table gives an empty result.
    ``frequent_share`` moves work between memory and the shuffle and changes no score.
    """
    if held_out is None:
        held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    chosen = docs.select(document_key(docs).alias("document_key"), "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         F.col("text").cast("binary").alias("text"))
    training = chosen.where("not held_out")
    with working_folder(spark, "katz-counts") as folder:
        words = written(spark, count_words(training), f"{folder}/words")
        tokens, types = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        everything, often = tokens + types + 1, frequent_share * tokens
        # A task gets two million tokens at most; few are shorter than four bytes and a blank.
        size = chosen.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // COMPARED + 1)
        common = spark.sparkContext.broadcast(_lookup(words.where(F.col("n") >= often)))
        successors = written(spark, count_successors(training, common, tasks, often), f"{folder}/successors")
        ranks = range(1, DISCOUNTED + 2)
        factors = discounts({i: n or 0 for i, n in zip(ranks, successors.agg(*(F.sum(f"of_{i}") for i in ranks)).first(), strict=True)})

        # A word has as many successors as occurrences. One more leaves something for the unseen in every context.
        lost = sum(((1 - f) * i * F.col(f"of_{i}") for i, f in enumerate(factors, 1)), F.lit(0.0))
        left = successors.where("n is null").groupBy(F.col("key").alias("word")).agg(
            F.sum(lost).alias("lost"), F.sum("covered").alias("covered"))
        base = F.log10(F.col("n") + 1)
        backoff = F.log10((F.col("lost") + 1) / (F.col("n") + 1)) - F.log10((F.lit(everything) - F.col("covered")) / F.lit(everything))
        contexts = written(spark, words.join(left, "word").select(
            "word", base.alias("base"), (base + backoff).alias("before"), (F.col("n") >= often).alias("frequent")), f"{folder}/contexts")
        return _scored(spark, chosen, contexts, successors.where("n is not null").select("key", F.col("n").cast("double")),
                       factors, tokens, everything, tasks, folder)


def _scored(spark: SparkSession, chosen: DataFrame, contexts: DataFrame, frequent_pairs: DataFrame, factors: list[float],
            tokens: int, everything: int, tasks: int, folder: str) -> DataFrame:
    """The scores of all texts.

    Sums are those of the counts in units of one ``everything``-th: a seen pair adds its kept count and takes off its
    first word's count, which every token is once; another pair adds what ``contexts`` have for its two words.
    """
    unit = math.log10(everything)
    shared = spark.sparkContext.broadcast((
        _lookup(contexts.where("frequent").select("word", "base", "before")), _lookup(frequent_pairs)))

    def pair_scores(n: np.ndarray) -> np.ndarray:
        return np.log10(kept_counts(np.maximum(n, 1), factors)) + unit

    dealt = pa.schema({"task": pa.int32(), "portion": pa.int64(), "is_pair": pa.bool_(), "held_out": pa.bool_(), "key": pa.binary(),
                       "text": pa.binary(), "before": pa.binary()})
    answers = pa.schema({"portion": pa.int64(), "kind": pa.string(), "text": pa.binary(), "value": pa.binary()})
    sums = ("n_tokens", "known", "base", "score")

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each portion of texts: their keys and sums over what is frequent, without ``is_pair``, and all other words and pairs."""
        words, pairs = shared.value
        for batch in (b.slice(i, TEXTS) for b in batches for i in range(0, b.num_rows, TEXTS)):
            hashes, ends = hashed_tokens(batch.column("text"))
            lengths, documents = np.diff(ends, prepend=0), batch.column("document_key").to_numpy()
            before = np.roll(hashes, 1)
            keys = pair_keys(before, hashes)
            known, base, _ = _find(words, hashes)
            seen, n = _find(pairs, keys)
            starts = np.concatenate([[0], ends[:-1]])
            score = np.where(seen, pair_scores(n), 0.0) - base
            frequent = np.stack([lengths, *(np.add.reduceat(v, starts) for v in (known.astype(float), base, score))])
            out = [{"task": int(documents[0] % tasks), "key": frequent.astype(float).tobytes(), "text": documents.tobytes()}]
            texts = np.repeat(np.arange(len(documents), dtype=np.uint16), lengths)
            new = np.repeat(batch.column("held_out").to_numpy(zero_copy_only=False), lengths)
            for held_out in (False, True):
                for is_pair, wanted, found in ((False, hashes, known), (True, keys, seen)):
                    other = np.flatnonzero(~found & (new == held_out))
                    columns = {"key": wanted[other], "text": texts[other]}
                    if is_pair and held_out:
                        # Only pairs of texts that are not learnt from can be unseen and need their first word.
                        columns["before"] = before[other]
                    out += ({"is_pair": is_pair, "held_out": held_out, **row} for row in _dealt(wanted[other], tasks, **columns))
            portion = batch.column("portion")[0].as_py()
            yield pa.RecordBatch.from_pylist([{"portion": portion, **row} for row in out], dealt)

    def score_others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What each word adds to the base score and each pair to the score, and rare words of unseen pairs, in a row per portion."""
        rows = pa.Table.from_batches(batches, dealt)
        frequent = rows.filter(pc.is_null(rows["is_pair"]))
        columns = [frequent["portion"], pa.nulls(len(frequent), pa.string()), frequent["text"], frequent["key"]]
        yield from pa.table(columns, schema=answers).to_batches()
        # Words, pairs of the training texts, pairs of the others; the last ones alone have a first word.
        rows = rows.filter(pc.is_valid(rows["is_pair"])).sort_by([("is_pair", "ascending"), ("held_out", "ascending")])
        if not rows.num_rows:
            return
        keys, before = _numbers(rows["key"]), _numbers(rows["before"].drop_null())
        sizes = pc.divide(pc.binary_length(rows["key"]), 8).to_numpy()
        is_pair, new = (np.repeat(rows[c].to_numpy(), sizes) for c in ("is_pair", "held_out"))
        texts, portions, ends = np.frombuffer(b"".join(rows["text"].to_pylist()), np.uint16), rows["portion"].to_pylist(), sizes.cumsum()
        del rows, frequent, columns
        _, same = np.unique(keys, return_inverse=True)
        n = np.bincount(same, ~new)[same]
        value = np.where(is_pair, pair_scores(n), np.log10(n + 1))
        unseen = np.flatnonzero(is_pair & (n == 0))
        first = before[unseen - (len(keys) - len(before))]
        second = keys[unseen] ^ _turned(first)
        words, _ = shared.value
        first_known, _, first_score = _find(words, first)
        second_known, second_score, _ = _find(words, second)
        value[unseen] = first_score + second_score
        for kind, at, values in (("word", np.flatnonzero(~is_pair), value[~is_pair]), ("pair", np.flatnonzero(is_pair), value[is_pair]),
                                 ("first", unseen[~first_known], first[~first_known]), ("second", unseen[~second_known], second[~second_known])):
            cuts = np.searchsorted(at, ends).tolist()
            yield pa.RecordBatch.from_pylist([
                {"portion": portion, "kind": kind, "text": texts[at[start:end]].tobytes(), "value": values[start:end].tobytes()}
                for portion, start, end in zip(portions, [0, *cuts], cuts, strict=False) if end > start], answers)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The sums of every text in some portions, and in rows with a ``word`` the rare words of its unseen pairs."""
        documents, totals, rare = {}, defaultdict(lambda: np.zeros((len(sums), TEXTS))), {"first": [], "second": []}
        for portion, kind, text, value in (row.values() for batch in batches for row in batch.to_pylist()):
            if kind in rare:
                rare[kind].append((portion, np.frombuffer(text, np.uint16), np.frombuffer(value, np.int64)))
                continue
            total, value = totals[portion], np.frombuffer(value, float)
            if kind is None:
                documents[portion] = np.frombuffer(text, np.int64)
                total[:, :len(documents[portion])] += value.reshape(len(sums), -1)
                continue
            text = np.frombuffer(text, np.uint16)
            added = np.bincount(text, value, TEXTS)
            if kind == "pair":
                total[3] += added
            else:
                # A word that training has seen adds more than nothing.
                total[1:] += np.stack([np.bincount(text, value > 0, TEXTS), added, -added])
        for portion, found in documents.items():
            yield _batch(document_key=found, word=pa.nulls(len(found), pa.int64()), is_first=np.zeros(len(found), bool),
                         **dict(zip(sums, totals[portion][:, :len(found)], strict=True)))
        for kind, found in rare.items():
            if found:
                word = np.concatenate([words for _, _, words in found])
                yield _batch(document_key=np.concatenate([documents[portion][text] for portion, text, _ in found]), word=word,
                             is_first=np.full(len(word), kind == "first"), **dict.fromkeys(sums, np.zeros(len(word))))

    others = written(spark, chosen.select("document_key", "held_out", "text", F.monotonically_increasing_id().alias("portion")).mapInArrow(
        look_up, "task int, portion long, is_pair boolean, held_out boolean, key binary, text binary, before binary",
    ).repartitionById(tasks, "task").mapInArrow(
        score_others, "portion long, kind string, text binary, value binary",
    ).repartition(tasks, "portion").mapInArrow(
        add_up, "document_key long, word long, is_first boolean, " + ", ".join(f"{c} double" for c in sums)), f"{folder}/others")
    # Words of unseen pairs that are not frequent. Those without an entry are unseen themselves and add nothing.
    looked_up = others.where("word is not null").select("document_key", "word", "is_first").join(
        contexts.where("not frequent").withColumnRenamed("base", "alone"), "word").select(
        "document_key", *(F.lit(0.0).alias(c) for c in sums[:-1]),
        F.when(F.col("is_first"), F.col("before")).otherwise(F.col("alone")).alias("score"))
    total = stored(spark, others.where("word is null").select("document_key", *sums).unionByName(looked_up)
                   .groupBy("document_key").agg(*(F.sum(c).alias(c) for c in sums)), "katz-scores")
    # Rows that are repeated whole share a key and so the sum of all of them.
    copies = F.count("*").over(Window.partitionBy("document_key"))
    n_tokens, known, base, score = (F.col(c) / F.col("copies") for c in sums)
    return chosen.select("document_key", "doc_id", "held_out", copies.alias("copies")).join(total, "document_key").select(
        "doc_id", "held_out", F.round(n_tokens).cast("long").alias("n_tokens"), F.round(known).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (base - n_tokens * unit).alias("base_score"), (score - n_tokens * unit).alias("score"))

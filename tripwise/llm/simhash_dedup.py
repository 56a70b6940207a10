"""Near-duplicate documents by SimHash, found with a Gray-order hierarchical index.

Texts become 64-bit fingerprints; those within a few bits of each other are linked, and linked
documents form groups. The top of the index is a set of groups of fingerprints that agree on
whole blocks of bits: two fingerprints within the distance agree on at least one such set of
blocks. Inside a group, fingerprints are sorted by Gray rank, which puts similar patterns side by
side; runs of them become nodes that keep the bits all their members share. A search adds up
the differences from node to node and drops whole runs once the sum exceeds the distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tripwise.llm.common import document_key, join_decisions, stored
from tripwise.llm.components import connected_components

HASH_SEED = 42
BITS = 64
# Fingerprints in a node of the index, and nodes in a node above.
NODE = 64
# Hashes whose bits are counted at once, which bounds the memory that a long text takes.
CHUNK = 1 << 16
# Groups with more fingerprints are split by a further block of bits.
LARGEST_GROUP = 100_000


def fingerprint(text: bytes | None, width: int) -> int:
    """SimHash of the ``width``-word shingles of a UTF-8 text, as a signed 64-bit number.

    A-Z count as lower case. Shorter texts are one shingle; texts without words give zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(width)), strict=False) if len(words) > width else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), CHUNK):
        part = hashes[i : i + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """``document_key, doc_id, fingerprint`` for every row of ``docs``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), width) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("document_key"), batch.column("doc_id"), pa.array(found, pa.int64())],
                names=["document_key", "doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(document_key(docs).alias("document_key"), "doc_id", F.col("text").cast("binary").alias("text")
                       ).mapInArrow(compute, f"document_key long, doc_id {kind}, fingerprint long")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _spread(bits: list[int], parts: int) -> list[int]:
    """Masks that divide the given bit positions into ``parts``."""
    return [_signed(sum(1 << b for b in bits[i::parts])) for i in range(parts)]


def block_groups(prints: DataFrame, distance: int, blocks: int, largest: int = LARGEST_GROUP) -> DataFrame:
    """``group, fingerprint`` such that any two prints within ``distance`` share a group.

    The bits are cut into ``blocks`` blocks. Of two prints within the distance, at most ``distance``
    blocks differ, so they agree on some set of ``blocks - distance`` blocks: each set is a table of
    groups. Groups larger than ``largest`` are split once more by the bits that are left, in
    ``distance + 1`` blocks of which one must agree. Groups of one are left out.
    """
    masks, rest = [], []
    positions = _spread(list(range(BITS)), blocks)
    for same in combinations(range(blocks), blocks - distance):
        mask = sum(positions[i] & ((1 << BITS) - 1) for i in same)
        masks.append(_signed(mask))
        rest.append(_spread([b for b in range(BITS) if not mask >> b & 1], distance + 1))
    keyed = prints.select("fingerprint", F.posexplode(F.array(*map(F.lit, masks))).alias("table", "mask")).select(
        "fingerprint", "table", F.xxhash64("table", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("group"))
    sizes = keyed.groupBy("group").agg(F.count("*").alias("members")).where("members > 1")
    parts = F.get(F.array(*[F.array(*map(F.lit, r)) for r in rest]), F.col("table"))
    split = F.transform(parts, lambda m, i: F.xxhash64(F.col("group"), i, F.col("fingerprint").bitwiseAND(m)))
    return keyed.join(sizes, "group").select(
        F.explode(F.when(F.col("members") > largest, split).otherwise(F.array("group"))).alias("group"), "fingerprint")


def _merge(all_set: np.ndarray, some_set: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bits set in all and in some members of each run of ``NODE``."""
    starts = np.arange(0, len(all_set), NODE)
    return np.bitwise_and.reduceat(all_set, starts), np.bitwise_or.reduceat(some_set, starts)


class GrayIndex:
    """Two levels of nodes over fingerprints in Gray order."""

    def __init__(self, prints: np.ndarray) -> None:
        rank = prints.copy()
        for shift in (1, 2, 4, 8, 16, 32):
            rank ^= rank >> np.uint64(shift)
        self.prints = prints[np.argsort(rank)]
        all_set, some_set = _merge(self.prints, self.prints)
        self.mask, self.pattern = ~(all_set ^ some_set), all_set
        all_set, some_set = _merge(all_set, some_set)
        self.top_mask, self.top_pattern = ~(all_set ^ some_set), all_set
        # Bits that a node shares and its parent does not: only these add to the parent's count.
        self.own = self.mask & ~np.repeat(self.top_mask, NODE)[: len(self.mask)]

    def near(self, print_: np.uint64, distance: int, open_: np.ndarray) -> np.ndarray:
        """Positions of the still ``open_`` fingerprints within ``distance`` of one."""
        sums = np.bitwise_count((self.top_pattern ^ print_) & self.top_mask)
        nodes = _members(np.flatnonzero(sums <= distance), len(self.mask))
        sums = sums[nodes // NODE] + np.bitwise_count((self.pattern[nodes] ^ print_) & self.own[nodes])
        found = _members(nodes[sums <= distance], len(self.prints))
        found = found[open_[found]]
        return found[np.bitwise_count(self.prints[found] ^ print_) <= distance]


def _members(nodes: np.ndarray, end: int) -> np.ndarray:
    found = (nodes[:, None] * NODE + np.arange(NODE)).ravel()
    return found[found < end]


def spanning_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect what is connected within one group; fewer than its members."""
    index, links = GrayIndex(prints), []
    open_ = np.ones(len(prints), dtype=bool)
    for start in range(len(prints)):
        reached = [start] if open_[start] else []
        open_[start] = False
        while reached:
            at = index.prints[reached.pop()]
            found = index.near(at, distance, open_)
            open_[found] = False
            reached.extend(found)
            links.extend((int(at), int(x)) for x in index.prints[found])
    return links


def near_links(groups: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` between fingerprints within ``distance``, spanning each group."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = (np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64))
        for batch in _with_end(batches):
            if batch is not None:
                kept = (np.concatenate([kept[0], batch.column("group").to_numpy()]),
                        np.concatenate([kept[1], batch.column("fingerprint").to_numpy().view(np.uint64)]))
            if not len(kept[0]):
                continue
            starts = np.flatnonzero(np.diff(kept[0], prepend=~kept[0][0]))
            # The last group may go on in the next batch.
            bounds = starts if batch is not None else np.append(starts, len(kept[0]))
            links = [x for i, j in zip(bounds, bounds[1:], strict=False) if j - i > 1
                     for x in spanning_links(kept[1][i:j], distance)]
            kept = (kept[0][bounds[-1]:], kept[1][bounds[-1]:])
            a, b = np.array(links, dtype=np.uint64).reshape(-1, 2).T.copy().view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return groups.repartition("group").sortWithinPartitions("group").mapInArrow(search, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicate_groups(
    spark: SparkSession, docs: DataFrame, width: int = 4, distance: int = 4, blocks: int = 6,
    largest_group: int = LARGEST_GROUP,
) -> DataFrame:
    """One row per document: ``document_key, doc_id, fingerprint, component_id, root``.

    Documents are linked if the SimHashes of their ``width``-word shingles differ in at most ``distance``
    bits; ``component_id`` is the least ``doc_id`` that links lead to, the document's own included, and
    ``root`` the least fingerprint.
    Texts without words (null or empty too) have fingerprint zero and are linked like others. A
    null ``doc_id`` belongs to its group and never names one that has another id. Each distinct
    fingerprint is searched once, however many documents have it. An empty table gives an empty result.
    """
    prints = stored(spark, fingerprints(docs, width), "simhash")
    distinct = stored(spark, prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "simhash")
    groups = block_groups(distinct.select("fingerprint"), distance, blocks, largest_group)
    roots = connected_components(spark, near_links(groups, distance))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(names, "root").select("fingerprint", "component_id", "root")
    return prints.join(named, "fingerprint").select("document_key", "doc_id", "fingerprint", "component_id", "root")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with one document of each group left: that with the least ``doc_id``."""
    grouped = near_duplicate_groups(spark, docs, **settings)
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("document_key"))).alias("first")
    chosen = grouped.groupBy("root").agg(first).select("first.document_key")
    joined, names = join_decisions(docs, chosen)
    # Rows that are repeated whole share a key; one of them stays.
    return joined.dropDuplicates([names["document_key"]]).select(docs.columns)

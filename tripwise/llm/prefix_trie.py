"""The trie of shared conversation openings, as a table with one row per node.

Inference servers cache the computed state of a prompt and reuse it for every conversation that
starts alike; the trie shows how much such a cache saves, and which openings a corpus repeats.

Conversations are sorted by their turns, so that those with a common opening stand side by side.
Neighbours' common lengths (LCPs) then say everything: the members of a prefix are the longest
run of rows around it in which no LCP is below its depth. A sparse table of range minima lets
every prefix find the left and the right end of its run by binary search, on its own.

The sorted table is cut into parts of bounded size. Few prefixes, those of the rows at the cuts, have members in
several parts; their shares are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.llm.common import stored
from tripwise.operators.joins import prepare_lookup

# Conversations in a part, of which each task holds one at a time.
PART_ROWS = 100_000
# Ids in a piece of the id list of a prefix whose members are spread over several parts.
PIECE_IDS = 500
NO_MEMBERS = hashlib.sha256(b"").hexdigest()
# monotonically_increasing_id() counts rows within a partition in its lower bits.
RANK_BITS = 33

SHARES = ("key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_tokens long, ends_sha256 string, pieces array<string>, part long")
NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def turn_digest(turn: Column) -> Column:
    """128 bits that stand for a turn's role and text, and the text's length in bytes."""
    role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
    said = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.struct(F.unhex(F.substring(F.sha2(said, 256), 1, 32)).alias("digest"),
                    F.octet_length(text).cast("long").alias("size"))


def sorted_parts(spark: SparkSession, conversations: DataFrame, part_rows: int) -> DataFrame:
    """``rank, part, conv_id, turns``: conversations in the order of their turns, then ids."""
    short = stored(spark, conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.transform(F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType)), turn_digest).alias("turns"),
    ), "prefix-trie")
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-short.count() // part_rows))
    # With the id in the order, copies of one conversation spread over as many parts as they need.
    ordered = short.repartitionByRange(parts, "turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    ranked = stored(spark, ordered.select(F.monotonically_increasing_id().alias("rank"), "conv_id", "turns"), "prefix-trie")
    return ranked.withColumn("part", F.shiftright("rank", RANK_BITS))


def with_neighbours(ranked: DataFrame) -> DataFrame:
    """Every part with the row before its first and the row after its last one."""
    # One row per part.
    edges = ranked.groupBy("part").agg(F.min("rank").alias("first"), F.max("rank").alias("last"))
    order = Window.orderBy("part")
    beside = edges.select("part", F.array(F.lag("last").over(order), F.lead("first").over(order)).alias("ranks"))
    guests = beside.select("part", F.explode("ranks").alias("rank"))
    neighbours = ranked.drop("part").join(prepare_lookup(guests.where("rank IS NOT NULL")), "rank")
    return ranked.unionByName(neighbours)


class RangeMinimum:
    """Sparse table: minima of all runs of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= len(values):
            half = 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(self.levels[-1][:-half], self.levels[-1][half:]))

    def least(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The least value from ``left`` to ``right``, both included."""
        level = np.frexp(right - left + 1)[1] - 1
        out = np.empty(len(left), dtype=self.levels[0].dtype)
        for k, minima in enumerate(self.levels):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(minima[left[at]], minima[right[at] + 1 - (1 << k)])
        return out

    def last_row(self, row: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The last row that has ``depth`` turns in common with ``row``; value i relates rows i - 1 and i."""
        for k in reversed(range(len(self.levels))):
            minima = self.levels[k]
            at = np.flatnonzero(row + 1 < len(minima))
            at = at[minima[row[at] + 1] >= depth[at]]
            row = row.copy()
            row[at] += 1 << k
        return row

    def first_row(self, row: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The first row that has ``depth`` turns in common with ``row``."""
        for k in reversed(range(len(self.levels))):
            start = row + 1 - (1 << k)
            at = np.flatnonzero(start >= 1)
            at = at[self.levels[k][start[at]] >= depth[at]]
            row = row.copy()
            row[at] -= 1 << k
        return row


def common_lengths(digests: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How many leading turns each row shares with the row before it; -1 for the first."""
    shared = np.minimum(length[1:], length[:-1])
    pair = np.repeat(np.arange(len(shared)), shared)
    turn = np.arange(len(pair)) - np.repeat(np.cumsum(shared) - shared, shared)
    differ = np.flatnonzero(digests[begin[pair] + turn] != digests[begin[pair + 1] + turn])
    rows, at = np.unique(pair[differ], return_index=True)
    shared[rows] = turn[differ[at]]
    return np.concatenate([[-1], shared])


def prefix_keys(digests: np.ndarray, depth: int) -> list[bytes]:
    """A key for each prefix of a row, up to ``depth`` turns."""
    state, keys = hashlib.blake2b(digest_size=16), []
    for turn in range(depth + 1):
        keys.append(state.digest())
        if turn < depth:
            state.update(digests[turn].tobytes())
    return keys


def part_nodes(table: pa.Table) -> pa.Table:
    """All prefixes of one part: whole nodes, and shares of those that go on in a neighbouring part."""
    table = table.sort_by("rank").combine_chunks()
    part = table["part"][0].as_py()
    turns = table["turns"].chunk(0)
    begin = turns.offsets.to_numpy()[:-1].astype(np.int64)
    length = np.diff(turns.offsets.to_numpy()).astype(np.int64)
    digests = np.array(turns.values.field("digest").to_pylist(), dtype="V16")
    total = np.concatenate([[0], np.cumsum(turns.values.field("size").to_numpy(zero_copy_only=False))])
    common = np.append(common_lengths(digests, begin, length), -1)

    # From here on, rows are those of the part; common[0] and common[n] relate to its neighbours.
    inside = np.flatnonzero(table["rank"].to_numpy() >> RANK_BITS == part)
    low, n = inside[0], len(inside)
    begin, length, common = begin[inside], length[inside], common[low : low + n + 1]
    ids = table["conv_id"].to_numpy()[inside]
    lcps, least_id = RangeMinimum(common[:-1]), RangeMinimum(ids)

    # A prefix is listed at its first row in the part.
    above = np.concatenate([[0], common[1:-1] + 1])
    count = length - above + 1
    node_of = np.cumsum(count) - count - above
    row = np.repeat(np.arange(n), count)
    depth = np.arange(len(row)) - node_of[row]
    left, right = lcps.first_row(row, depth), lcps.last_row(row, depth)
    parent = np.where(depth > 0, node_of[lcps.first_row(row, depth - 1)] + depth - 1, -1)

    continued = (left == 0) & (depth <= common[0])
    shared_bytes = np.concatenate([[0], np.cumsum(total[begin + np.maximum(common[:-1], 0)] - total[begin])])
    repeats = right - left + continued
    before = total[begin[row] + np.maximum(depth - 1, 0)] - total[begin[row]]
    saved = shared_bytes[right + 1] - shared_bytes[left + 1 - continued] - repeats * before
    leaves = np.concatenate([[0], np.cumsum(common[1:] < length)])
    children = np.bincount(parent[(parent >= 0) & ~continued], minlength=len(row))
    conv_id = least_id.least(left, right)

    keys = np.full(len(row) + 1, None, dtype=object)
    for edge, limit in ((0, common[0]), (n - 1, common[n])):
        known = prefix_keys(digests[begin[edge] : begin[edge] + length[edge]], max(limit, 0))
        for node in np.flatnonzero((left <= edge) & (edge <= right) & (depth <= limit)):
            keys[node] = known[depth[node]]

    ends, pieces = np.full(len(row), NO_MEMBERS, dtype=object), np.full(len(row), None, dtype=object)
    same = (common[1:-1] == length[1:]) & (length[1:] == length[:-1])
    starts = np.flatnonzero(np.concatenate([[True], ~same]))
    names = ids.astype(str)
    for a, b in zip(starts, np.append(starts[1:], n), strict=True):
        node = node_of[a] + length[a]
        if keys[node] is None:
            ends[node] = hashlib.sha256(",".join(names[a:b]).encode()).hexdigest()
        else:
            pieces[node] = [",".join(names[i : min(i + PIECE_IDS, b)]) for i in range(a, b, PIECE_IDS)]
    return pa.table({
        "key": pa.array(keys[:-1], pa.binary()), "parent_key": pa.array(keys[parent], pa.binary()), "conv_id": conv_id,
        "depth": depth, "parent_conv_id": pa.array(conv_id[parent], mask=parent < 0),
        "n_convs": right - left + 1, "n_children": children, "n_leaves": leaves[right + 1] - leaves[left],
        "saved_tokens": saved, "ends_sha256": pa.array(ends, pa.string()),
        "pieces": pa.array(pieces, pa.list_(pa.string())), "part": np.full(len(row), part)})


def hash_pieces(pieces: DataFrame) -> DataFrame:
    """``key, ends_sha256`` of id lists whose pieces (``key, part, piece, ids``) arrive in order, one at a time."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for k, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if k != key:
                    if key is not None:
                        done.append((key, state.hexdigest()))
                    key, state = k, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())],
                names=["key", "ends_sha256"])
        if key is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array([key], pa.binary()), pa.array([state.hexdigest()], pa.string())], names=["key", "ends_sha256"])

    return pieces.repartition("key").sortWithinPartitions("key", "part", "piece").select("key", "ids").mapInArrow(
        digest, "key binary, ends_sha256 string")


def prefix_trie(spark: SparkSession, conversations: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """One row per distinct sequence of the first ``depth`` turns of ``conversations``.

    ``conversations`` has an integer ``conv_id`` and ``turns``, an array of ``role`` and ``text``; other
    columns are ignored. A node's members are the conversations that start with its turns:
    ``n_convs`` counts them, and the least of their ids, ``conv_id``, names the node together with its
    depth. ``parent_conv_id`` is null for the root, which has no turn. ``n_leaves`` counts the childless
    nodes in a node's subtree. ``saved_tokens`` are the bytes that the subtree's turns take beyond their
    first use. ``ends_sha256`` is a digest of the ids, in ascending order, of members that end here.

    Null roles and texts count as empty, null ``turns`` as none; equal rows with one id count as
    often as they are there; rows without an id are left out. Without conversations there are no nodes.
    A conversation's turns must fit into one task's memory, at 24 bytes a turn.
    """
    ranked = sorted_parts(spark, conversations, part_rows)
    shares = stored(spark, with_neighbours(ranked).groupBy("part").applyInArrow(part_nodes, SHARES), "prefix-trie")
    cut = shares.where("key IS NOT NULL")
    ends = hash_pieces(cut.select("key", "part", F.posexplode("pieces").alias("piece", "ids")))
    merged = cut.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.min("parent_key").alias("parent_key"), F.min("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    ).join(ends, "key", "left").fillna(NO_MEMBERS, "ends_sha256")
    # At most the prefixes of two rows per part.
    merged = stored(spark, merged, "prefix-trie")
    names = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_name"))
    nodes = shares.where("key IS NULL").unionByName(merged, allowMissingColumns=True)
    return nodes.join(prepare_lookup(names), "parent_key", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_name", "parent_conv_id")).select(*NODE_COLUMNS)

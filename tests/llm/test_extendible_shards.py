from collections import defaultdict

from tests.llm.corpus import documents, odd_rows, prose
from tripwise.llm.extendible_shards import shard_documents


def test_every_shard_fits_and_only_full_ones_split(spark):
    rows = odd_rows() + [(i, prose(i, 10 + i % 50), "s") for i in range(500)] + [(7, prose(7, 50), "hot")] * 200
    docs = documents(spark, rows)
    limit = 8000
    got = shard_documents(spark, docs, limit)
    assert got.columns == [*docs.columns, "shard", "shard_depth"]
    assert got.drop("shard", "shard_depth").exceptAll(docs).count() == 0 and got.count() == len(rows)
    held = defaultdict(list)
    for r in got.collect():
        held[r["shard"]].append(len((r["text"] or "").encode()))
    assert all(sum(sizes) <= limit or len(sizes) == 1 for sizes in held.values())
    prefixes = defaultdict(int)
    for shard, sizes in held.items():
        prefixes[shard.split(".")[0]] += sum(sizes)
    for prefix in prefixes:
        # No prefix holds another, and together with its sibling's part each was too large.
        assert not any(other != prefix and other.startswith(prefix) for other in prefixes)
        if prefix:
            assert sum(n for other, n in prefixes.items() if other.startswith(prefix[:-1])) > limit


def test_documents_repeated_in_turn_stay_within_the_limit(spark):
    rows = [(i, "x" * 1000, "s") for _ in range(160) for i in range(4)]
    sizes = defaultdict(int)
    for r in shard_documents(spark, documents(spark, rows), 8000).collect():
        sizes[r["shard"]] += len(r["text"])
    assert sum(sizes.values()) == 640_000 and max(sizes.values()) <= 8000


def test_small_and_empty_tables_have_one_shard(spark):
    assert {r["shard"] for r in shard_documents(spark, documents(spark, odd_rows()), 1 << 30).collect()} == {".0"}
    assert shard_documents(spark, documents(spark, [])).count() == 0
    assert shard_documents(spark, documents(spark, [(1, None, None)]), 10).count() == 1

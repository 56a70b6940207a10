import numpy as np
from xxhash import xxh64_intdigest

from tests.llm.corpus import WORD, documents, odd_rows, prose
from tripwise.llm.simhash_dedup import GrayIndex, near_duplicate_groups, spanning_links, without_near_duplicates


def simhash(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = WORD.findall(lower)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance):
    """Component of each position, by comparing all pairs."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= distance:
                root[find(i)] = find(j)
    return [find(i) for i in range(len(prints))]


def corpus():
    rows = list(odd_rows())
    for i in range(12):
        text = prose(i, 120).split(" ")
        rows += [(10 * i + j, " ".join(text[:k] + ["NEU"] * (j > 0) + text[k:]).upper() if j == 2 else " ".join(text), "s")
                 for j, k in enumerate((0, 40, 100, 118))]
    return rows


def test_groups_agree_with_comparing_all_pairs(spark):
    rows = corpus()
    prints = [simhash(t) for _, t, _ in rows]
    roots = components(prints, 4)
    least = {r: min((i for (i, _, _), q in zip(rows, roots, strict=True) if q == r and i is not None), default=None)
             for r in roots}
    want = sorted(((i, p, least[r]) for (i, _, _), p, r in zip(rows, prints, roots, strict=True)), key=repr)
    for largest in (100_000, 1):  # the second splits every group further
        got = near_duplicate_groups(spark, documents(spark, rows), largest_group=largest).collect()
        assert sorted(((r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in got), key=repr) == want


def test_one_document_of_each_group_stays(spark):
    rows = corpus()
    docs = documents(spark, rows)
    kept = without_near_duplicates(spark, docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(components([simhash(t) for _, t, _ in rows], 4)))


def test_index_spans_dense_and_sparse_groups():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    near = [c ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, rng.integers(1, 5)).astype(np.uint64))
            for c in centres for _ in range(20)]
    prints = np.unique(np.concatenate([centres, np.array(near), rng.integers(0, 2**63, 4000, dtype=np.uint64)]))
    links = spanning_links(prints, 4)
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    want = components([int(p) for p in prints], 4)
    assert len(links) == len(prints) - len(set(want))
    index = GrayIndex(prints)
    assert sorted(index.prints) == sorted(prints)


def test_empty_table(spark):
    assert near_duplicate_groups(spark, documents(spark, [])).count() == 0

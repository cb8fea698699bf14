import random

import numpy as np
import pytest

from courtline.llm.groups import connected
from courtline.llm.similar_sets import Index, similar_groups


def run_set(text, size):
    words = [w for w in (text or "").lower().replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    size = min(size, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def by_hand(rows, size, p, q):
    """Every pair compared."""
    sets = {i: run_set(t, size) for i, t in rows}
    top = {i: i for i in sets}
    links = dict.fromkeys(sets, 0)

    def root(i):
        while top[i] != i:
            i = top[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            both = len(sets[a] & sets[b])
            if both and q * both >= p * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((root(a), root(b)))
                top[high] = low
    return {i: (len(sets[i]), root(i), links[i]) for i in ids}


def edited_copies(seed, words, copies, edits):
    """Made-up texts and copies of them with some words changed."""
    pick = random.Random(seed)
    rows = []
    for _ in range(12):
        text = [f"w{pick.randrange(5000)}" for _ in range(pick.randrange(3, words))]
        for _ in range(copies):
            new = list(text)
            for _ in range(pick.randrange(edits + 1)):
                new[pick.randrange(len(new))] = f"x{pick.randrange(5000)}"
            rows.append((len(rows) * 7 % 1009, " ".join(new)))
    return rows


@pytest.mark.parametrize("words,copies,edits,size,p,q,block", [
    (25, 12, 2, 3, 9, 10, 512), (400, 14, 9, 3, 9, 10, 512), (400, 14, 9, 5, 4, 5, 5), (60, 14, 3, 1, 4, 5, 512)])
def test_equals_comparing_all_pairs(spark, words, copies, edits, size, p, q, block):
    rows = edited_copies(words + size, words, copies, edits)
    got = similar_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), size, p, q, block).collect()
    want = by_hand(rows, size, p, q)
    assert any(links for _, _, links in want.values())
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in got} == want


def test_index_files_every_similar_pair_together():
    """Pairs at the very threshold, of all sizes, share an entry."""
    rng = np.random.default_rng(5)
    for p, q in ((4, 5), (9, 10)):
        index = Index(p, q)
        for _ in range(1500):
            n = int(rng.integers(1, 60)) if rng.random() < 0.7 else int(rng.integers(60, 2000))
            both = rng.integers(0, 1 << 63, n, dtype=np.uint64)
            extra = n * (q - p) // p
            left = int(rng.integers(0, extra + 1))
            rest = rng.integers(0, 1 << 63, extra, dtype=np.uint64)
            a, b = np.union1d(both, rest[:left]), np.union1d(both, rest[left:])
            if extra:
                assert len(np.intersect1d(index.entries(a), index.entries(b))), (p, q, n, left, extra)


def test_odd_rows(spark, odd_documents):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in similar_groups(odd_documents).collect()}
    assert got == by_hand([(r.doc_id, r.text) for r in odd_documents.collect()], 5, 4, 5)
    assert similar_groups(odd_documents.limit(0)).count() == 0


def test_groups_of_chains_rings_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    got = dict(connected(spark.createDataFrame(edges, "a long, b long")).collect())
    want = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {i: 200 for i in (200, 201, 202)}
    assert got == want

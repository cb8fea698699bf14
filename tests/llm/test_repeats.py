import hashlib
import random

import pytest

from courtline.llm.repeats import remove_repeats


def by_hand(rows, size):
    """Every string of the size in order; the bytes of those seen before go."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - size + 1):
            part = data[i:i + size]
            if part in seen:
                gone[i:i + size] = b"\1" * size
            seen.add(part)
        out[doc_id] = bytes(b for b, g in zip(data, gone) if not g), sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
    return out


def made_up_rows(seed, size):
    pick = random.Random(seed)
    passages = ["".join(pick.choice("abé ") for _ in range(pick.randrange(size // 2, 3 * size))) for _ in range(12)]
    return [(i * 3, "".join(pick.choice(passages) if pick.random() < 0.6 else str(pick.random()) for _ in range(pick.randrange(6))))
            for i in range(60)] + [(1, "ab" * 200), (2, None), (4, "")]


@pytest.mark.parametrize("size,gram,crowded", [(20, 6, 100_000), (20, 6, 1), (50, 12, 100_000)])
def test_equals_comparing_every_string(spark, size, gram, crowded):
    rows = made_up_rows(size, size)
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), size, gram, crowded).collect()
    want = by_hand(rows, size)
    assert {r.doc_id: (bytes(r.kept), len(r.spans)) for r in got} == want


def test_long_texts_are_cut_into_pieces_without_losing_strings(spark, monkeypatch):
    rows = made_up_rows(7, 40)
    joined = [(0, "".join(t or "" for _, t in rows)), *[(i + 1, t) for i, t in rows]]
    monkeypatch.setattr("courtline.llm.repeats.BLOCK", 100)
    from courtline.llm import repeats
    cut = [p for _, at, group in repeats._pieces([(joined[0][1]).encode()], 40) for p in group]
    assert max(map(len, cut)) <= 139
    got = remove_repeats(spark.createDataFrame(joined, "doc_id long, text string"), 40, 10).collect()
    assert {r.doc_id: (bytes(r.kept), len(r.spans)) for r in got} == by_hand(joined, 40)


def test_odd_rows(spark, odd_documents):
    got = {r.doc_id: bytes(r.kept) for r in remove_repeats(odd_documents).collect()}
    want = by_hand([(r.doc_id, r.text) for r in odd_documents.collect()], 100)
    assert {k: hashlib.sha256(v).digest() for k, v in got.items()} == {k: hashlib.sha256(v[0]).digest() for k, v in want.items()}
    assert remove_repeats(odd_documents.limit(0)).count() == 0

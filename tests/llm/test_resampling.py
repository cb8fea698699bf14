"""Importance resampling against a plain calculation (the texts are made up for the tests)."""

import math
import random
import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from courtline.llm import resampling


def _features(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def _plain(rows, target, share, least):
    def counts(texts):
        out = [0] * 10000
        for text in texts:
            for f in _features(text)[1]:
                out[crc32(f.encode()) % 10000] += 1
        return out
    s, t = counts(text for _, text in rows), counts(target)
    gains = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10000) / ((a + 1) * (sum(t) + 10000)))) for a, b in zip(s, t)]
    out, able = {}, []
    for doc_id, text in rows:
        words, features = _features(text)
        weight = sum(gains[crc32(f.encode()) % 10000] for f in features) // len(features) if features else 0
        h = int(sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc_id] = [len(features), weight, score, None]
        if len(words) >= least:
            able.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(able)[:len(able) * share // 100], 1):
        out[doc_id][3] = rank
    return sorted((doc_id, *values) for doc_id, values in out.items())


def _rows(frame):
    return sorted(tuple(r) for r in frame.select("doc_id", "n_features", "weight", "score", "rank").collect())


def test_equals_a_plain_calculation(spark, odd_documents):
    rng = random.Random(4)
    words = ["the", "Cat", "dog", "ñu", "x1", "東京", "a-b", "it's"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(30)))) for i in range(400)]
    target = ["the dog x1 the dog", None, "Cat 東京"]
    frames = [spark.createDataFrame(r, s) for r, s in ((rows, "doc_id long, text string"), ([(t,) for t in target], "text string"))]
    assert _rows(resampling.resample(*frames)) == _plain(rows, target, 25, 20)
    odd = [(r.doc_id, r.text) for r in odd_documents.collect()]
    assert _rows(resampling.resample(odd_documents, frames[1], share=60, least_words=1)) == _plain(odd, target, 60, 1)


def test_empty_tables_and_missing_ids(spark, odd_documents):
    target = spark.createDataFrame([("the dog",)], "text string")
    assert _rows(resampling.resample(odd_documents.limit(0), target)) == []
    lost = spark.createDataFrame([(None, "word " * 30), (1, "word " * 30), (1, "word " * 30)], "doc_id long, text string")
    found = resampling.resample(lost, target.limit(0), share=100).collect()
    assert sorted((r.doc_id or 0, r.score is None, r.rank) for r in found if r.doc_id) == [(1, False, 1), (1, False, 2)]
    assert [(r.score, r.rank) for r in found if r.doc_id is None] == [(None, None)]


@pytest.mark.parametrize(("samples", "segment_rows"), [(10, 50), (1000, 7), (1 << 16, 1 << 18)])
def test_ranks_do_not_depend_on_the_segments(spark, samples, segment_rows):
    rng = np.random.default_rng(1)
    rows = [(int(i) - 500, int(s)) for i, s in enumerate(rng.integers(-3, 3, 1000))]
    scored = spark.createDataFrame(rows, "doc_id long, score long").repartition(5)
    ranks = {r.doc_id: r.rank for r in resampling.draw(scored, 700, samples, segment_rows).collect()}
    expected = [i for i, _ in sorted(rows, key=lambda r: (-r[1], r[0]))]
    assert ranks == {i: n if n <= 700 else None for n, i in enumerate(expected, 1)}

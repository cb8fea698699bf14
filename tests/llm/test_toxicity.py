"""The two language models against a plain calculation (the texts are made up for the tests)."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from courtline.llm import toxicity

TOXIC = ["you bad bad thing", "bad thing you", "a bad word", "you"]
ORDINARY = ["a good thing", "you are a good friend", "a word of a friend", "", "good"]
CORPUS = [*TOXIC, *ORDINARY, "a rare name", "the name of a friend"]


def _plain(text):
    """Log-likelihood ratio of each word, by words alone and by pairs."""
    shown = Counter(w for t in CORPUS for w in set(t.split()))
    after = [defaultdict(Counter) for _ in "10"]
    for texts, found in zip((TOXIC, ORDINARY), after):
        for t in texts:
            for v, w in zip([None, *t.split()], t.split()):
                found[v][w] += 1
    kinds = [Counter(w for c in found.values() for w in c) for found in after]
    rest = 0.75 * sum(map(len, kinds)) / sum(sum(k.values()) for k in kinds)

    def single(c, w):
        shared = (shown[w] + 1) / (sum(shown.values()) + len(shown) + 1)
        return (1 - rest) * max(kinds[c][w] - 0.75, 0) / sum(n - 0.75 for n in kinds[c].values()) + rest * shared

    def double(c, v, w):
        n = sum(after[c][v].values())
        return max(after[c][v][w] - 0.75, 0) / n + 0.75 * len(after[c][v]) / n * single(c, w) if n else single(c, w)

    words = text.split()
    return [[math.log(single(0, w) / single(1, w)) for w in words],
            [math.log(double(0, v, w) / double(1, v, w)) for v, w in zip([None, *words], words)]]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(t.encode(), float(k)) for k, texts in ((1, TOXIC), (0, ORDINARY)) for t in texts]
    counts = spark.createDataFrame(rows, "text binary, label double").mapInArrow(
        toxicity._count_pairs, "word long, before long, toxic long, ordinary long").groupBy("word", "before").sum("toxic", "ordinary")
    found = toxicity.count_model(counts.toDF("word", "before", "toxic", "ordinary"),
                                 toxicity.corpus_words(spark.createDataFrame([(t,) for t in [*CORPUS, None]], "text string")))
    return toxicity.Scorer(spark.sparkContext.broadcast(found), np.array([0.3, 1.0, 0.5, -0.7, 0.2, 0.1, 0.4]))


@pytest.mark.parametrize("text", ["you bad thing", "a friend", "a rare name of nobody", "good bad good bad unknown words"])
def test_equals_a_plain_calculation(model, text):
    words, before, _ = toxicity.words_and_before([text.encode()])
    assert np.allclose(model.models.value.evidence(words, before), _plain(text), atol=1e-6)


def test_other_rows_change_no_score(spark, model):
    texts = [b"", None, *(t.encode() for t in CORPUS)] * 3
    alone = [model.scores([t])[0] for t in texts]
    assert alone == model.scores(texts).tolist() == model.scores(texts[::-1]).tolist()[::-1]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text binary")
    assert dict(toxicity.score_toxicity(frame.repartition(5), model).collect()) == dict(enumerate(alone))
    assert toxicity.score_toxicity(frame.limit(0), model).count() == 0

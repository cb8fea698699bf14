import random

import pytest

from courtline.llm import quality, toxicity


def ranked_right(rows):
    """How often a row of label 1 scores above one of label 0."""
    ones, zeros = ([s for s, y in rows if y == k] for k in (1, 0))
    return sum((a > b) + 0.5 * (a == b) for a in ones for b in zeros) / (len(ones) * len(zeros))


@pytest.fixture(scope="module")
def made_up(spark):
    """Invented words; a stand-in stem marks the texts labelled toxic, and signs those of low quality."""
    pick, rows = random.Random(6), []
    for i in range(900):
        words = ["".join(pick.choice("aeioulnrst") for _ in range(pick.randint(1, 4))) for _ in range(pick.randint(30, 90))]
        toxic, good = int(i % 5 == 0), int(i % 4 != 1)
        for _ in range(3 * toxic):
            words.insert(pick.randrange(len(words)), "zkwv" + pick.choice("aeiou") + pick.choice("lnrst"))
        rows.append((i, " ".join(w if good else w + "%%" for w in words), good, toxic))
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    return frame.select("doc_id", "text").cache(), frame.select("doc_id", "quality", "toxic").cache()


@pytest.mark.parametrize("name,fit,score", [
    ("toxic", toxicity.fit, toxicity.score_toxicity), ("quality", quality.fit, quality.score_quality)])
def test_tells_held_out_texts_apart(made_up, odd_documents, name, fit, score):
    documents, labels = made_up
    model = fit(documents, labels)
    held = labels.where("crc32(cast(cast(doc_id AS string) AS binary)) % 4 = 2")
    assert ranked_right([(r.score, r[name]) for r in score(documents, model).join(held, "doc_id").collect()]) > 0.97
    odd = score(odd_documents, model).collect()
    assert len(odd) == odd_documents.count() and all(0 <= r.score <= 1 for r in odd)


def test_held_out_labels_change_nothing(made_up):
    documents, labels = made_up
    flipped = labels.selectExpr("doc_id", "IF(crc32(cast(cast(doc_id AS string) AS binary)) % 4 = 2, 1 - quality, quality) AS quality")
    assert quality.fit(documents, labels) == quality.fit(documents, flipped)


def test_without_labels(made_up, odd_documents):
    _, labels = made_up
    for fit, score in ((toxicity.fit, toxicity.score_toxicity), (quality.fit, quality.score_quality)):
        assert {r.score for r in score(odd_documents, fit(odd_documents.limit(0), labels.limit(0))).collect()} == {0.5}

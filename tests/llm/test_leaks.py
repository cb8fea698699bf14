import random
import re
from collections import Counter

from courtline.llm import leaks
from courtline.llm.leaks import find_leaks


def runs(words):
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def by_hand(documents, items):
    """Every window as long as an item, compared with it."""
    found = {}
    for doc_id, text in documents:
        words = re.findall("[a-z0-9]+", (text or "").lower())
        for item_id, item in items:
            sought = re.findall("[a-z0-9]+", (item or "").lower())
            if len(sought) >= 5:
                scores = []
                for i in range(len(words) - len(sought) + 1):
                    a, b = runs(words[i:i + len(sought)]), runs(sought)
                    scores.append((a & b).total() / (a | b).total())
                if scores and max(scores) >= 0.8:
                    found[doc_id, item_id] = round(max(scores), 9), scores.index(max(scores))
    return found


def test_equals_comparing_every_window(spark, monkeypatch):
    pick = random.Random(11)
    text = lambda n: [f"w{pick.randrange(300)}" for _ in range(n)]
    items = [(i, " ".join(text(pick.choice([5, 8, 20, 50, 80])))) for i in range(30)] + [(90, "too short"), (91, None), (92, "")]
    documents = [(500, None), (501, ""), (502, "too short")]
    for i in range(80):
        passage = items[i % 30][1].split()
        for _ in range(i % 3):
            passage[pick.randrange(len(passage))] = "changed"
        documents.append((i, ", ".join([*text(pick.randrange(60)), *passage, *text(pick.randrange(40))]).upper()))
    pick = random.Random(3)
    for i in range(150):  # copied without some of their first and last words, down to the least similarity
        passage = items[i % 30][1].split()
        lost = max(0, len(passage) - 4) // 9
        first = pick.randrange(lost + 1)
        documents.append((1000 + i, " ".join([*text(9), *passage[first:len(passage) - lost + first], *text(9)])))
    frames = spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    want = by_hand(documents, items)
    assert len(want) > 30 and any(s < 1 for s, _ in want.values())
    for at_once in (5000, 7):
        monkeypatch.setattr(leaks, "ITEMS_AT_ONCE", at_once)
        got = {(r.doc_id, r.item_id): (round(r.similarity, 9), r.first_word) for r in find_leaks(*frames).collect()}
        assert got == want


def test_odd_rows(spark, odd_documents):
    items = odd_documents.selectExpr("doc_id item_id", "text", "1 AS doc_id")
    found = {(r.doc_id, r.item_id) for r in find_leaks(odd_documents, items).collect()}
    assert {(0, 0), (0, 1), (1, 0), (9, 9)} <= found
    assert find_leaks(odd_documents.limit(0), items).count() == 0
    assert find_leaks(odd_documents, items.limit(0)).count() == 0

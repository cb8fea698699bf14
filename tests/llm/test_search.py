import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from courtline.llm import search as search_module
from courtline.llm.search import Postings, search


def test_pruned_search_equals_scoring_everything():
    rng = np.random.default_rng(2)
    for _ in range(300):
        lists = []
        for _ in range(rng.integers(1, 7)):
            documents = np.flatnonzero(rng.random(900) < rng.choice([0.0, 0.01, 0.1, 0.6]))
            lists.append((documents, rng.choice([0.5, 1.0, 2.5, 4.0], len(documents)) * rng.random()))
        total = Counter()
        for documents, scores in lists:
            for d, s in zip(documents.tolist(), scores.tolist()):
                total[d] += s
        want = sorted(((s, d) for d, s in total.items()), key=lambda x: (-x[0], x[1]))[:10]
        words = np.repeat(np.arange(len(lists)), [len(d) for d, _ in lists])
        index = Postings(words, *(np.concatenate(x) for x in zip(*lists)), len(lists))
        documents, scores = index.best(np.arange(len(lists)), 10)
        assert list(zip(scores.tolist(), documents.tolist())) == want


def test_equals_bm25_over_all_documents(spark):
    pick = random.Random(4)
    rows = [(i, " ".join(f"W{int(pick.paretovariate(0.7)) % 400}" for _ in range(pick.randrange(1, 80)))) for i in range(400)]
    rows += [(1000, None), (1001, ""), (1002, rows[3][1])]
    words = {i: Counter(re.findall("[a-z0-9]+", (t or "").lower())) for i, t in rows}
    shown = Counter(w for c in words.values() for w in c)
    average = sum(c.total() for c in words.values()) / len(rows)
    weight = {w: math.log(1 + (len(rows) - n + 0.5) / (n + 0.5)) for w, n in shown.items()}
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    queries = frame.where("doc_id % 20 = 0").selectExpr("doc_id query_id", "text", "1 AS doc_id")
    got = {}
    for r in search(frame, queries).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((round(r.score, 6), r.doc_id))
    for query in (i for i, _ in rows if i % 20 == 0):
        scores = {d: sum(weight[w] * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * c.total() / average)) for w in words[query] if w in c) for d, c in words.items()}
        want = sorted(((round(s, 6), d) for d, s in scores.items() if s), key=lambda x: (-x[0], x[1]))[:10]
        assert [s for s, _ in got.get(query, [])] == [s for s, _ in want]
        assert sorted(d for s, d in got.get(query, []) if s > want[-1][0]) == sorted(d for s, d in want if s > want[-1][0])


def test_every_word_of_a_query_counts(spark):
    """Words that one document holds identify it, and a long query's last word counts like its first."""
    rows = [(i, f"common words of all texts and own{i}") for i in range(40)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    fillers = " ".join(f"own{i}" for i in range(20))
    queries = spark.createDataFrame([(1, "own7"), (2, f"{fillers} own33")], "query_id long, text string")
    found = {}
    for r in search(frame, queries, results=50).collect():
        found.setdefault(r.query_id, set()).add(r.doc_id)
    assert found == {1: {7}, 2: {*range(20), 33}}


def test_passes_change_nothing(spark, monkeypatch):
    frame = spark.createDataFrame([(i, f"a{i % 7} b{i % 5} c{i % 3}") for i in range(60)], "doc_id long, text string")
    queries = frame.selectExpr("doc_id query_id", "text")
    whole = sorted(search(frame, queries).collect())
    monkeypatch.setattr(search_module, "WORDS_AT_ONCE", 50)
    assert sorted(search(frame, queries).collect()) == whole


def test_odd_rows(spark, odd_documents):
    queries = odd_documents.selectExpr("doc_id query_id", "text")
    assert search(odd_documents, queries).where("query_id IN (2, 3)").count() == 0
    assert search(odd_documents.limit(0), queries).count() == 0
    assert search(odd_documents, queries.limit(0)).count() == 0
    nameless = odd_documents.selectExpr("nullif(doc_id, 0) AS doc_id", "text")
    assert search(nameless, nameless.selectExpr("doc_id query_id", "text")).where("doc_id IS NULL OR query_id IS NULL").count() == 0


def test_large_partitions_take_several_indexes(monkeypatch):
    monkeypatch.setattr(search_module, "INDEX_SIZE", 100)
    known = search_module.word_hashes([b"a"], search_module.ALNUM)[0]
    batches = [pa.RecordBatch.from_pydict({"doc_id": list(range(i, i + 10)), "text": [b"a"] * 10}) for i in range(0, 100, 10)]
    ask = search_module._search_shard(np.array([1]), [np.array([0], dtype=np.int32)], known, np.ones(1), 1, 1.0, 100)
    found = [sorted(b["doc_id"].to_pylist()) for b in ask(iter(batches))]
    assert found == [list(range(i, i + 20)) for i in range(0, 100, 20)]

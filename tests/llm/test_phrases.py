"""Collocations against a plain count (the texts are made up for the tests)."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from courtline.llm import phrases


def _plain(rows, least, longest, best):
    """All phrases counted and scored one by one."""
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        scored = []
        kept = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        for p, a in kept.items():
            if any(len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in kept.items()):
                continue
            score, k = min((1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


def _found(documents, least, best=phrases.BEST):
    counts = phrases.phrase_counts(documents, least)
    return sorted(tuple(r) for r in phrases.best_phrases(phrases.score_phrases(counts), best).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score").collect())


def test_equals_a_plain_count(spark):
    rng = random.Random(3)
    words = ["New", "york", "ci-ty", "the", "of", "é", "東京", "a", "x1", "\x01"]
    rows = []
    for i in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\r\n", "."]) for _ in range(rng.randrange(40)))
        rows.append((text + ("in New York city hall now" if i % 3 else ""), rng.choice(["en", "en", "de", None, "und"])))
    rows += [(None, "en"), ("", "xx"), ("one", "yy"), ("a a a a a a a a", "en")] * 4
    documents = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, key int")
    for least, best in ((2, 2000), (7, 5), (40, 2000)):
        assert _found(documents, least, best) == _plain(rows, least, 5, best)


def test_odd_and_missing_rows(spark, odd_documents):
    rows = [(r.text, r.lang) for r in odd_documents.collect()]
    assert _found(odd_documents, 2) == _plain(rows, 2, 5, 2000)
    assert _found(odd_documents.limit(0), 1) == []
    assert _found(spark.createDataFrame([(None, None)], "text string, lang string"), 1) == []


@pytest.mark.parametrize("tile", [2, 8, 512])
def test_tiles_and_lists_count_alike(tile):
    rng = np.random.default_rng(5)
    left, right = (rng.geometric(0.2, 5000) - 2 for _ in range(2))
    keys = ((left + 1) * 1000 + right + 1).astype(np.uint64)
    found, times = phrases.count_keys(keys, left, right, tile)
    assert dict(zip(found.tolist(), times.tolist())) == Counter(keys.tolist()) and len(found) == len(set(found.tolist()))

"""Mixing by target amounts (the texts are made up for the tests)."""

import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from courtline.llm import mixing


def _plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Shares what is over again and again until no source has too much."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_names, out = sum(sizes.values()), set(names), {}
    while open_names:
        total = sum(weight[s] for s in open_names)
        full = {s for s in open_names if left * weight[s] / total > most * sizes[s]}
        if not full:
            out |= {s: left * weight[s] / total for s in open_names}
            break
        out |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_names -= full
    return out


def _rows(rng, n, sources):
    return [(i, rng.choice(sources), int(rng.lognormvariate(4, 1.5))) for i in range(n)]


def _sizes(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, group string, size long")


def test_targets_are_shared_by_weight_up_to_a_limit(spark):
    rng = random.Random(1)
    rows = _rows(rng, 500, ["a", "b", "c", "c", "c", "c", "é", "z", None]) + [(-1, "", 3), (-2, "none", 0)]
    total = defaultdict(int)
    for _, s, n in rows:
        total[s] += n
    found = {r.group: (r.group_size, r.target) for r in mixing.weighted_targets(_sizes(spark, rows)).collect()}
    assert {s: n for s, (n, _) in found.items()} == total
    for s, wanted in _plain_targets(total).items():
        assert math.isclose(found[s][1], wanted, rel_tol=1e-9, abs_tol=1e-9)


def test_sources_come_near_their_targets(spark):
    rng = random.Random(2)
    sizes = _sizes(spark, _rows(rng, 2000, ["a"] * 6 + ["b", "c", None]))
    targets = mixing.weighted_targets(sizes)
    mixed = mixing.mix(sizes, {"group": targets})
    rows = mixed.collect()
    assert len(rows) == 2000 and all(0 <= r.copies <= 3 and abs(r.copies - r.rate) < 2 for r in rows)
    taken = defaultdict(int)
    for r in rows:
        taken[r.group] += r.size * r.copies
    missed = [abs(taken[r.group] / r.target - 1) for r in targets.collect()]
    assert max(missed) < 0.002, missed
    assert sorted(mixing.mix(sizes.repartition(7), {"group": targets}).collect(), key=lambda r: r.doc_id) == sorted(rows, key=lambda r: r.doc_id)
    # Long documents of a source keep their share.
    long = [(r.copies * r.size, r.rate * r.size) for r in rows if r.group == "a" and r.size > 200]
    assert abs(sum(a for a, _ in long) / sum(b for _, b in long) - 1) < 0.1


def test_two_columns_are_balanced_together(spark):
    """Rates meet both columns' targets and are products of one number per group, so they are the balanced ones."""
    cells = spark.createDataFrame(
        [("a", "x", 500), ("a", "y", 100), ("b", "x", 200), ("b", "y", 400), (None, "x", 50), (None, "y", 60)], "source string, lang string, size long")
    wanted = {"source": {"a": 700.0, "b": 500.0, None: 110.0}, "lang": {"x": 800.0, "y": 510.0}}
    tables = {c: spark.createDataFrame(list(t.items()), "group string, target double") for c, t in wanted.items()}
    rates = {(r.source, r.lang): (r.size, r.rate) for r in mixing.balanced_rates(cells, tables).collect()}
    for i, column in enumerate(wanted):
        for group, target in wanted[column].items():
            assert math.isclose(sum(n * w for key, (n, w) in rates.items() if key[i] == group), target, rel_tol=1e-5)
    odds = [rates[s, "x"][1] / rates[s, "y"][1] for s in ("a", "b", None)]
    assert max(odds) / min(odds) < 1 + 1e-6


def test_odd_and_empty_tables(spark, odd_documents):
    sizes = odd_documents.select("doc_id", F.col("source").alias("group"), mixing.count_words().alias("size"))
    assert [r.size for r in sizes.orderBy("doc_id").collect()] == [15, 15, 0, 0, 0, 1, 2, 6, 1, 4000, 5]
    for rows in (sizes, sizes.limit(0), sizes.where("size = 0"), sizes.unionByName(sizes)):
        mixed = mixing.mix(rows, {"group": mixing.weighted_targets(rows)})
        assert mixed.count() == rows.count() and mixed.where("copies is null or copies > 3 or copies < 0").isEmpty()

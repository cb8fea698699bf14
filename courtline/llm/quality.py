"""Text quality from a sparse set of rules, scored by Spark's own column expressions.

Small trees are grown over statistics of the text.  Each path from a tree's root is a rule, a
conjunction of thresholds.  A logistic regression with an L1 penalty weighs the rules and leaves few,
and these are written out as one column expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.labelled import held_out, learning_rows
from courtline.llm.tables import read_table, save

#: Labelled documents to learn from, at most.
LEARNING_ROWS = 12_000
TREES, DEPTH, PENALTY = 12, 3, 0.001
THRESHOLD = 0.7


def statistics(text: Column) -> dict[str, Column]:
    """What the rules look at; 0 for every share of an empty text."""
    text = F.coalesce(text, F.lit(""))
    length = F.greatest(F.length(text), F.lit(1))
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    count = F.greatest(F.size(words), F.lit(1))
    share = lambda kept: F.length(F.regexp_replace(text, kept, "")) / length
    return {
        "words": F.size(words).cast("double"),
        "word_length": F.length(text) / count,
        "distinct_words": F.size(F.array_distinct(words)) / count,
        "signs": share(r"[\p{L}\p{N}\s]+"),
        "capitals": share(r"\P{Lu}+"),
        "bars": (F.length(text) - F.length(F.replace(text, F.lit("|"), F.lit("")))) / length,
    }


def _paths(tree: str) -> set[frozenset[tuple[str, int, str]]]:
    """The conditions on the way to each node of a tree, from MLlib's description of it."""
    out, way = set(), []
    for line in tree.splitlines():
        step = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if step:
            depth = len(step[1])
            way = [w for w in way if w[0] < depth] + [(depth, (step[3], int(step[2]), step[4]))]
            out.add(frozenset(condition for _, condition in way))
    return out


@dataclass
class Rules:
    """Weighted conjunctions of (comparison, statistic, threshold), and a constant."""

    constant: float
    weighted: list[tuple[float, list[tuple[str, str, float]]]]

    def score(self, frame: DataFrame) -> Column:
        """The probability of good quality, from a frame that has the statistics as columns."""
        total = F.lit(self.constant)
        for weight, rule in self.weighted:
            total = total + F.when(holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: list[tuple[str, str, float]]) -> Column:
    out = F.lit(True)
    for comparison, name, threshold in rule:
        out = out & ((F.col(name) <= threshold) if comparison == "<=" else (F.col(name) > threshold))
    return out


def fit(documents: DataFrame, labels: DataFrame, rows: int = LEARNING_ROWS) -> Rules:
    """The rules learnt from ``labels (doc_id, quality)``.

    With one class or none among the labels there are no rules, and the constant gives that class's share,
    one half without labels.
    """
    names = list(statistics(F.lit("")))
    seen = save(learning_rows(documents, labels, "quality", rows).select(
        "label", *(c.alias(n) for n, c in statistics(F.col("text")).items())))
    count, good = seen.agg(F.count("label"), F.sum("label")).first()
    if not count or good in (0, count):
        return Rules(0.0 if not count else 6.0 if good else -6.0, [])
    vectors = VectorAssembler(inputCols=names, outputCol="vector").transform(seen)
    forest = RandomForestClassifier(
        featuresCol="vector", labelCol="label", numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=max(1, min(20, count // 50)),
        featureSubsetStrategy="onethird", seed=7).fit(vectors)
    paths = set().union(*(_paths(tree.toDebugString) for tree in forest.trees))
    rules = sorted(([(sign, names[i], float(at)) for sign, i, at in sorted(path)] for path in paths), key=lambda r: (len(r), r))
    if not rules:
        return Rules(0.0, [])
    marks = VectorAssembler(inputCols=[f"rule{i}" for i in range(len(rules))], outputCol="marks").transform(
        seen.select("label", *(holds(rule).cast("double").alias(f"rule{i}") for i, rule in enumerate(rules))))
    fitted = LogisticRegression(featuresCol="marks", labelCol="label", elasticNetParam=1.0, regParam=PENALTY, maxIter=60).fit(marks)
    return Rules(float(fitted.intercept), [(float(w), rule) for w, rule in zip(fitted.coefficients.toArray(), rules) if w])


def score_quality(documents: DataFrame, rules: Rules) -> DataFrame:
    """``doc_id, score`` of every text, higher for good ones.  Null text counts as empty."""
    measured = documents.select("doc_id", *(c.alias(n) for n, c in statistics(F.col("text")).items()))
    return measured.select("doc_id", rules.score(measured).alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of all documents, learnt from three quarters of the labels."""
    documents = read_table(spark, folder, "documents")
    scored = score_quality(documents, fit(documents, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

"""Toxic texts, told from ordinary ones by two Kneser-Ney models.

Each class has its own counts of words and of word pairs, taken from labelled documents.  Both are
discounted and back off step by step.  Pairs back off to the class's words, weighed by how many
different words precede them there, so that passages copied between documents count once.  Words back
off to counts that the classes share: in how many documents of the whole corpus a word occurs.

Every word thus has a probability in both classes.  The shared counts have the same weight in both, so a word that no
labelled document holds is equally likely in either and cancels in the comparison.  The models that tasks
carry therefore need the labelled documents' words and pairs alone, while the shared counts come from all documents.

A text's evidence is the difference of its two log-likelihoods per word, by words alone and by pairs, each
over the whole text and over its worst stretches of a few words; a logistic curve makes a probability of these.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.labelled import held_out, learning_rows
from courtline.llm.rolling import ALNUM, BASE, blocks, mix, word_hashes
from courtline.llm.tables import read_table, save

#: Labelled documents to learn from, at most.  A quarter of them fit the logistic curve, the others the counts.
LEARNING_ROWS = 8_000
DISCOUNT = 0.75
#: Words of the stretches whose worst is measured.
STRETCHES = 1, 8
THRESHOLD = 0.3
#: Evidence is added up in whole steps of this size, so no sum depends on the order of rows.
STEP = 2.0 ** -24
CLASSES = "toxic", "ordinary"
MEASURES = 2 * (1 + len(STRETCHES))


def words_and_before(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words, the word before each (0 for a text's first), and where each text's words begin."""
    words, begins = word_hashes(texts, ALNUM)
    before = np.concatenate((words[:1], words[:-1]))
    before[begins[:-1][np.diff(begins) > 0]] = 0
    return words, before, begins


def pair_keys(words: np.ndarray, before: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(BASE) + words)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often every word follows every other in each class."""
    for batch in batches:
        labels = batch["label"].to_numpy()
        for first, group in blocks(batch["text"].to_pylist()):
            words, before, begins = words_and_before(group)
            toxic = np.repeat(labels[first:first + len(group)] > 0, np.diff(begins))
            order = np.lexsort((before, words))
            words, before, toxic = words[order], before[order], toxic[order].astype(np.int64)
            starts = np.flatnonzero(np.concatenate((np.ones(min(1, len(words)), dtype=bool), (words[1:] != words[:-1]) | (before[1:] != before[:-1]))))
            if len(starts):
                yield pa.RecordBatch.from_pydict({
                    "word": words[starts].view(np.int64), "before": before[starts].view(np.int64),
                    "toxic": np.add.reduceat(toxic, starts), "ordinary": np.add.reduceat(1 - toxic, starts)})


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of a few documents each word occurs."""
    for batch in batches:
        for _, group in blocks(batch["text"].to_pylist()):
            words, begins = word_hashes(group, ALNUM)
            owner = np.repeat(np.arange(len(group)), np.diff(begins))
            order = np.lexsort((owner, words))
            words, owner = words[order], owner[order]
            once = np.concatenate((np.ones(min(1, len(words)), dtype=bool), (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])))
            found, shown = np.unique(words[once], return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": found.view(np.int64), "shown": shown})


def corpus_words(documents: DataFrame) -> DataFrame:
    """``word, shown``: in how many documents each word of the corpus occurs, by the word's hash."""
    texts = documents.select(F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(_count_documents, "word long, shown long").groupBy("word").agg(F.sum("shown").alias("shown"))


def _find(known: np.ndarray, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in a sorted array, and whether the values are there."""
    if not len(known):
        return np.zeros(len(sought), dtype=np.int64), np.zeros(len(sought), dtype=bool)
    place = np.minimum(np.searchsorted(known, sought), len(known) - 1)
    return place, known[place] == sought


@dataclass
class Model:
    """Both classes' models; arrays have a row for each class.

    ``chances`` holds the probability of each of ``words``; any other word is as likely in one class as in the other.
    After one of ``contexts``, ``shares`` of known ``pairs`` come on top of ``weights`` times a word's own probability.
    """

    words: np.ndarray
    chances: np.ndarray
    contexts: np.ndarray
    weights: np.ndarray
    pairs: np.ndarray
    shares: np.ndarray

    def evidence(self, words: np.ndarray, before: np.ndarray) -> np.ndarray:
        """For each word, the logarithm of how much likelier it is in toxic text: on its own, and after the word before it."""
        place, known = _find(self.words, words)
        single = np.where(known, self.chances[:, place], 1) if len(self.words) else np.ones((2, len(words)))
        place, known = _find(self.contexts, before)
        double = single * np.where(known, self.weights[:, place], 1) if len(self.contexts) else single
        place, known = _find(self.pairs, pair_keys(words, before))
        if len(self.pairs):
            double = double + np.where(known, self.shares[:, place], 0)
        return np.log(np.stack((single[0] / single[1], double[0] / double[1])))

    def measures(self, texts: list[bytes | None]) -> np.ndarray:
        """Each text's evidence per word, by words and by pairs: over all of it, and over its worst stretch."""
        out = []
        for _, group in blocks(texts):
            words, before, begins = words_and_before(group)
            steps = np.rint(self.evidence(words, before) / STEP).astype(np.int64)
            sums = np.concatenate((np.zeros((2, 1), dtype=np.int64), np.cumsum(steps, axis=1)), axis=1)
            for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
                found = [] if a < b else [0] * MEASURES
                for size in (b - a, *(min(n, b - a) for n in STRETCHES)) if a < b else ():
                    found += ((sums[:, a + size:b + 1] - sums[:, a:b + 1 - size]).max(axis=1) * STEP / size).tolist()
                out.append(found)
        return np.array(out, dtype=float).reshape(-1, MEASURES)


@dataclass
class Scorer:
    """The models, sent to the cluster once, and the curve that makes a probability of a text's measures."""

    models: Broadcast
    curve: np.ndarray

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        measures = self.models.value.measures(texts)
        total = self.curve[0] + sum(weight * column for weight, column in zip(self.curve[1:], measures.T))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_curve(measures: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method: the constant, then a weight for each measure."""
    rows = np.column_stack((np.ones(len(measures)), measures))
    weights = np.zeros(rows.shape[1])
    keep = penalty * np.diag([1e-6, *[1e-2] * (rows.shape[1] - 1)])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (labels - chance) - keep @ weights
        weights = weights + np.linalg.solve((rows * (chance * (1 - chance))[:, None]).T @ rows + keep, slope)
    return weights


def _columns(table: pa.Table, ending: str = "") -> np.ndarray:
    return np.stack([table[c + ending].to_numpy().astype(float) for c in CLASSES])


def _hashes(table: pa.Table, column: str) -> np.ndarray:
    return table[column].to_numpy().view(np.uint64)


def count_model(counts: DataFrame, corpus: DataFrame) -> Model:
    """The models of ``counts (word, before, toxic, ordinary)``, backed by ``corpus (word, shown)``."""
    kinds = [F.count_if(F.col(c) > 0).alias(c) for c in CLASSES]
    words = counts.groupBy("word").agg(*kinds).join(corpus, "word", "left").na.fill(0).orderBy("word").toArrow()
    after = counts.groupBy("before").agg(*[F.sum(c).alias(f"{c}_rows") for c in CLASSES], *kinds).orderBy("before").toArrow()
    pairs = counts.select("word", "before", *[F.col(c).cast("int") for c in CLASSES]).toArrow()
    shown, distinct = corpus.agg(F.sum("shown"), F.count(F.lit(1))).first()

    key = _hashes(words, "word")
    order, preceded = np.argsort(key), _columns(words)
    shared = (words["shown"].to_numpy() + 1) / ((shown or 0) + distinct + 1)
    rest = DISCOUNT * (preceded > 0).sum() / max(1, preceded.sum())  # what discounting leaves to the shared counts
    lowered = np.maximum(preceded - DISCOUNT, 0)
    chances = (1 - rest) * lowered / np.maximum(lowered.sum(axis=1), 1e-9)[:, None] + rest * shared

    context = _hashes(after, "before")
    by_context, rows = np.argsort(context), _columns(after, "_rows")
    weights = np.where(rows > 0, DISCOUNT * _columns(after) / np.maximum(rows, 1), 1)[:, by_context]
    place, _ = _find(context[by_context], _hashes(pairs, "before"))
    shares = np.maximum(_columns(pairs) - DISCOUNT, 0) / np.maximum(rows[:, by_context][:, place], 1)
    pair = pair_keys(_hashes(pairs, "word"), _hashes(pairs, "before"))
    by_pair = np.argsort(pair)
    return Model(key[order], chances[:, order], context[by_context], weights, pair[by_pair],
                 shares[:, by_pair].astype(np.float32))


def fit(documents: DataFrame, labels: DataFrame, rows: int = LEARNING_ROWS) -> Scorer:
    """The scorer learnt from ``labels (doc_id, toxic)``; its size is bounded by ``rows``.

    Without labelled rows every text scores 0.5.  Repeated documents count each time.
    """
    learning = save(learning_rows(documents, labels, "toxic", rows).select(
        "doc_id", F.col("text").cast("binary").alias("text"), "label", (F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(4)) == 0).alias("curve")))
    counts = save(
        learning.where("not curve").select("text", "label").mapInArrow(_count_pairs, "word long, before long, toxic long, ordinary long")
        .groupBy("word", "before").agg(*[F.sum(c).alias(c) for c in CLASSES]))
    models = documents.sparkSession.sparkContext.broadcast(count_model(counts, save(corpus_words(documents))))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = models.value.measures(batch["text"].to_pylist())
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "label": batch["label"], "measures": pa.array(found.tolist(), pa.list_(pa.float64()))})
    seen = learning.where("curve").select("doc_id", "text", "label").mapInArrow(measure, "doc_id long, label double, measures array<double>")
    seen = seen.orderBy("doc_id").toArrow()
    curve = fit_curve(np.array(seen["measures"].to_pylist()), seen["label"].to_numpy()) if len(seen) else np.zeros(1 + MEASURES)
    return Scorer(models, curve)


def score_toxicity(documents: DataFrame, scorer: Scorer) -> DataFrame:
    """``doc_id, score`` of every text, higher for toxic ones.

    A text's score depends on the text alone.  Null and empty texts hold no evidence; repeated rows score alike.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "score": scorer.scores(batch["text"].to_pylist())})
    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(score, "doc_id long, score double")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of all documents, learnt from three quarters of the labels."""
    documents = read_table(spark, folder, "documents")
    scored = score_toxicity(documents, fit(documents, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

"""Exact top-k search by BM25, for many queries over all documents.

Each partition of the documents is a shard with an inverted index of its own (several where it is large), and scores use the
counts of the whole corpus, so the shards' best results merge into the exact ones.  Within a shard,
block-max WAND skips documents: a word's postings are cut into blocks that know their highest score,
and documents are only scored if those highest scores add up to enough for the best results.  All words
share the blocks' borders, so one sum bounds a whole block and NumPy handles many blocks at once.

A query may be a whole text, whose frequent words occur in most blocks and would blur their bounds.  The
scores of these words form a matrix, whose product with many queries at once gives what they add to each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.rolling import ALNUM, blocks, word_hashes
from courtline.llm.tables import read_table, save

RESULTS = 10
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
DOCUMENTS_IN_BLOCK = 32
#: Share of the documents above which a word's scores go to the matrix.
FREQUENT = 0.05
#: Single precision sums are right up to this share; documents so close to the last result are scored again.
SLACK = 1e-4
#: Words of queries that each task holds at a time; more take more passes.
WORDS_AT_ONCE = 4_000_000
#: Numbers in the product of the matrix with some queries.
PRODUCT_SIZE = 4_000_000
#: Numbers that an index holds at a time: the matrix, and some for each posting.  Larger partitions take several indexes.
INDEX_SIZE, NUMBERS_OF_POSTING = 24_000_000, 6
#: Stands for all words together in the corpus counts.
ANY_WORD = 0


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each word, and under ``ANY_WORD`` all documents; ``times`` counts words."""
    for batch in batches:
        found, total = [], 0
        for _, group in blocks(batch["text"].to_pylist()):
            words, begins = word_hashes(group, ALNUM)
            total += len(words)
            found += [np.unique(words[a:b]) for a, b in zip(begins[:-1], begins[1:])]
        words, shown = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        yield pa.RecordBatch.from_pydict({
            "word": np.concatenate(([ANY_WORD], words.view(np.int64))), "documents": np.concatenate(([batch.num_rows], shown)),
            "times": np.concatenate(([total], np.zeros(len(words), dtype=np.int64)))})


def _query_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each query."""
    for batch in batches:
        for first, group in blocks(batch["text"].to_pylist()):
            words, begins = word_hashes(group, ALNUM)
            own = [np.unique(words[a:b]).view(np.int64) for a, b in zip(begins[:-1], begins[1:])]
            yield pa.RecordBatch.from_pydict({
                "query_id": batch["query_id"].slice(first, len(group)), "words": pa.array(own, pa.list_(pa.int64()))})


def _spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end, one span after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Postings:
    """A shard's inverted index: each word's documents with their scores, in blocks that know their highest score.

    Takes one row per word and document, ordered by both; words and documents are numbered from 0.
    ``frequent`` holds the scores of further words: a row for each document, up to a whole number of blocks.
    """

    def __init__(self, words: np.ndarray, documents: np.ndarray, scores: np.ndarray, word_count: int, frequent: np.ndarray | None = None):
        self.documents, self.scores = documents, scores
        if frequent is None:
            frequent = np.zeros(((documents.max(initial=-1) // DOCUMENTS_IN_BLOCK + 1) * DOCUMENTS_IN_BLOCK, 0))
        self.frequent, self.single = frequent, frequent.astype(np.float32)
        block = documents // DOCUMENTS_IN_BLOCK
        starts = np.flatnonzero(np.diff(words, prepend=-1) | np.diff(block, prepend=-1))
        self.starts, self.blocks = np.append(starts, len(words)), block[starts]
        self.highest = np.maximum.reduceat(scores, starts) if len(starts) else scores
        self.first = np.searchsorted(words[starts], np.arange(word_count + 1))

    def _sums(self, words: np.ndarray, held: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """Each document's sum of scores, right in the chosen blocks; ``held`` are the sought words' parts of blocks."""
        if 2 * np.count_nonzero(chosen) > len(chosen):  # whole lists take less time than most of their blocks
            rows = _spans(self.starts[self.first[words]], self.starts[self.first[words + 1]])
        else:
            held = held[chosen[self.blocks[held]]]
            rows = _spans(self.starts[held], self.starts[held + 1])
        return np.bincount(self.documents[rows], weights=self.scores[rows], minlength=len(self.frequent)).reshape(-1, DOCUMENTS_IN_BLOCK)

    def best(self, words: np.ndarray, results: int, frequent: np.ndarray | None = None, added: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The documents with the highest sums of (positive) scores, from the highest; the first document of equals.

        ``frequent`` are the sought words among the frequent ones, and ``added`` is what they add to each document.
        The most promising blocks come first, as many as results are wanted, so that they hold enough
        documents for a threshold.  Other blocks are scored only if their bounds reach it.
        """
        added = (np.zeros(len(self.frequent)) if added is None else added).reshape(-1, DOCUMENTS_IN_BLOCK)
        held = _spans(self.first[words], self.first[words + 1])
        bounds = np.bincount(self.blocks[held], weights=self.highest[held], minlength=len(added)) + added.max(axis=1)
        chosen = bounds > 0
        if chosen.sum() > results:
            first = np.zeros(len(bounds), dtype=bool)
            first[np.argpartition(bounds, -results)[-results:]] = True
            least = np.partition((self._sums(words, held, first)[first] + added[first]).ravel(), -results)[-results]
            chosen &= bounds >= least * (1 - SLACK)
        sums = self._sums(words, held, chosen)
        every = np.where(chosen[:, None], sums + added, 0).ravel()
        documents = np.flatnonzero(every)
        if len(documents) > results:
            documents = np.flatnonzero(every >= np.partition(every, -results)[-results] * (1 - SLACK))
        scores = sums.ravel()[documents]
        if frequent is not None:
            scores = scores + self.frequent[np.ix_(documents, frequent)].sum(axis=1)
        order = np.lexsort((documents, -scores))[:results]
        return documents[order], scores[order]

    def best_of_each(self, queries: list[np.ndarray], results: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """:meth:`best` for many queries; numbers from that of the last other word on stand for the frequent words."""
        others, size = len(self.first) - 1, max(1, PRODUCT_SIZE // max(1, len(self.frequent)))
        for start in range(0, len(queries), size):
            part = [np.split(q, [np.searchsorted(q, others)]) for q in queries[start:start + size]]
            asked = np.zeros((len(part), self.single.shape[1]), dtype=np.float32)
            for row, (_, frequent) in zip(asked, part):
                row[frequent - others] = 1
            for (words, frequent), added in zip(part, asked @ self.single.T):
                yield self.best(words, results, frequent - others, added)


def _search_shard(ids: np.ndarray, asked: list[np.ndarray], known: np.ndarray, rarity: np.ndarray, others: int, average: float, results: int):
    """Indexes the queries' words in one partition, as many documents at a time as fit, and runs all queries over each index.

    ``asked`` has each query's words as places in ``known``, in order; those from ``others`` on are frequent.
    """
    def best_of(names: list[np.ndarray], lengths: list[np.ndarray], found: list[np.ndarray]) -> pa.RecordBatch:
        names, lengths = np.concatenate(names), np.concatenate(lengths)
        pairs, times = np.concatenate(found, axis=1)
        count, word, owner = len(names), pairs >> 32, pairs & 0xFFFFFFFF
        order = np.argsort(names, kind="stable")
        number = np.empty(count, dtype=np.int64)
        number[order] = np.arange(count)
        scores = rarity[word] * times * (SATURATION + 1) / (times + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * lengths[owner] / average))
        owner, often = number[owner], word >= others
        frequent = np.zeros((-(-count // DOCUMENTS_IN_BLOCK) * DOCUMENTS_IN_BLOCK, len(known) - others))
        frequent[owner[often], word[often] - others] = scores[often]
        word, owner, scores = word[~often], owner[~often], scores[~often]
        by_word = np.argsort(word << 32 | owner)
        index = Postings(word[by_word], owner[by_word], scores[by_word], others, frequent)
        names = names[order]
        best = list(index.best_of_each(asked, results))
        return pa.RecordBatch.from_pydict({
            "query_id": np.repeat(ids, [len(d) for d, _ in best]),
            "doc_id": names[np.concatenate([d for d, _ in best])], "score": np.concatenate([s for _, s in best])})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not len(known):
            return
        by_hash = np.argsort(known)
        hashes = known[by_hash]
        names, lengths, found, count, size = [], [], [], 0, 0
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for first, group in blocks(batch["text"].to_pylist()):
                words, begins = word_hashes(group, ALNUM)
                owner = np.repeat(np.arange(count, count + len(group)), np.diff(begins))
                place = np.minimum(np.searchsorted(hashes, words), len(known) - 1)
                hit = hashes[place] == words
                pairs, times = np.unique(by_hash[place[hit]] << 32 | owner[hit], return_counts=True)
                names.append(doc_ids[first:first + len(group)])
                lengths.append(np.diff(begins))
                found.append(np.stack((pairs, times)))
                count += len(group)
                size += len(group) * (len(known) - others) + len(pairs) * NUMBERS_OF_POSTING
                if size >= INDEX_SIZE:
                    yield best_of(names, lengths, found)
                    names, lengths, found, count, size = [], [], [], 0, 0
        if count:
            yield best_of(names, lengths, found)
    return search


def search(documents: DataFrame, queries: DataFrame, results: int = RESULTS) -> DataFrame:
    """The documents most like each query: ``query_id, rank, doc_id, score``.

    Takes ``doc_id`` and ``text`` of the documents, ``query_id`` (unique) and ``text`` of the queries;
    other columns and rows without an id are ignored.  Words are runs of letters and digits, A-Z as a-z.
    Every distinct word of a query counts once.  Texts without words that documents hold, null and empty
    ones included, find nothing.  Equal scores rank by ``doc_id``.
    """
    texts = documents.where("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
    counts = save(texts.mapInArrow(_count_words, "word long, documents long, times long").groupBy("word").agg(
        F.sum("documents").alias("documents"), F.sum("times").alias("total")))
    every = counts.where(F.col("word") == ANY_WORD).first()
    size, average = (every.documents, max(1.0, every.total / max(1, every.documents))) if every else (0, 1.0)
    asked = save(
        queries.where("query_id is not null").select("query_id", F.col("text").cast("binary").alias("text"))
        .mapInArrow(_query_words, "query_id long, words array<long>").where(F.size("words") > 0))
    passes = max(1, -(-(asked.agg(F.sum(F.size("words"))).first()[0] or 0) // WORDS_AT_ONCE))
    found = None
    for number in range(passes):
        part = asked.where(F.pmod(F.xxhash64("query_id"), F.lit(passes)) == number)
        shown = (
            part.select(F.explode("words").alias("word")).distinct()
            .join(counts.where(F.col("word") != ANY_WORD), "word").select("word", "documents").toArrow())
        known, holders = shown["word"].to_numpy().view(np.uint64), shown["documents"].to_numpy()
        order = np.lexsort((known, holders > FREQUENT * size))
        known, holders = known[order], holders[order]
        rows, by_hash = part.toArrow(), np.argsort(known)
        plan = []
        for words in rows["words"]:
            words = words.values.to_numpy().view(np.uint64)
            place = np.minimum(np.searchsorted(known, words, sorter=by_hash), max(0, len(known) - 1))
            place = by_hash[place] if len(known) else place[:0]
            plan.append(np.sort(place[known[place] == words[:len(place)]]).astype(np.int32))
        if plan or found is None:
            best = texts.mapInArrow(_search_shard(
                rows["query_id"].to_numpy(), plan, known, np.log(1 + (size - holders + 0.5) / (holders + 0.5)),
                int((holders <= FREQUENT * size).sum()), average, results), "query_id long, doc_id long, score double")
            found = best if found is None else found.unionByName(best)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= results).select("query_id", "rank", "doc_id", "score")


def similar_by_words(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth document id, the ten documents most like its text."""
    documents = read_table(spark, folder, "documents")
    return search(documents, documents.where("doc_id % 100 = 0").select(F.col("doc_id").alias("query_id"), "text"))

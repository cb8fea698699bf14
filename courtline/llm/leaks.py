"""Benchmark items that documents contain, whole and with small changes.

Windows as long as an item are compared with it by SimHash fingerprints of their words.  Those within
``RADIUS`` bits are verified by the exact similarity of weighted word runs.

A window can only be similar if it shares most of its word runs with items, so other text gets no
fingerprints.  The few that remain are compared with every item of their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.rolling import ALNUM, BASE, blocks, mix, word_hashes
from courtline.llm.tables import read_table

RUN = 5
SIMILARITY = 0.8
#: Items that lost their first or last words differ most for their similarity, as each lost word costs one run only.
#: Of 20,000 such windows of similarity 0.8, one in twenty was more than 11 bits away and the farthest 19.
RADIUS = 24
#: Items whose index each task holds at a time; more items take more passes.
ITEMS_AT_ONCE = 5000
LOOKUP_BITS = 20
#: Pairs of fingerprints compared in one step.
PAIRS_AT_ONCE = 1 << 20


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words; none if there are fewer."""
    count = max(0, len(words) - size + 1)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(BASE) + words[k:k + count]
    return mix(out)


def _sums(words: np.ndarray) -> np.ndarray:
    """For each bit, how many of the words so far have it set less those that have not."""
    bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1
    return np.concatenate((np.zeros((1, 64), dtype=np.int32), np.cumsum(bits, axis=0, dtype=np.int32)))


def _fingerprints(sums: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    return np.packbits(sums[starts + size] > sums[starts], axis=1).view(np.uint64).ravel()


class Items:
    """Benchmark items of a few thousand, indexed by word runs and by length."""

    def __init__(self, ids: list[int], texts: list[bytes], run: int):
        self.ids, self.runs, self.sizes, prints = [], [], [], []
        words, begins = word_hashes(texts, ALNUM)
        for item, a, b in zip(ids, begins[:-1], begins[1:]):
            if b - a >= run:
                self.ids.append(item)
                self.sizes.append(int(b - a))
                self.runs.append(np.unique(_runs(words[a:b], run), return_counts=True))
                prints.append(_fingerprints(_sums(words[a:b]), np.zeros(1, dtype=np.int64), int(b - a))[0])
        self.known = np.unique(np.concatenate([r for r, _ in self.runs])) if self.runs else np.zeros(0, dtype=np.uint64)
        self.maybe = np.zeros(1 << LOOKUP_BITS, dtype=bool)
        self.maybe[self.known >> np.uint64(64 - LOOKUP_BITS)] = True
        self.prints = np.array(prints, dtype=np.uint64)
        self.by_size = {size: np.flatnonzero(np.array(self.sizes) == size) for size in set(self.sizes)}

    def near(self, prints: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
        """Pairs of a window and an item of this size within the radius."""
        items = self.by_size[size]
        step = max(1, PAIRS_AT_ONCE // len(items))
        for start in range(0, len(prints), step):
            apart = np.bitwise_count(prints[start:start + step, None] ^ self.prints[items])
            window, item = np.nonzero(apart <= RADIUS)
            yield from zip((window + start).tolist(), items[item].tolist())

    def contains_any(self, runs: np.ndarray) -> np.ndarray:
        hit = self.maybe[runs >> np.uint64(64 - LOOKUP_BITS)]
        hit[hit] = np.isin(runs[hit], self.known)
        return hit

    def similarity(self, item: int, runs: np.ndarray) -> float:
        """Shared weight over joint weight, a run weighing as often as it occurs."""
        own, weights = self.runs[item]
        found, counts = np.unique(runs, return_counts=True)
        _, a, b = np.intersect1d(own, found, assume_unique=True, return_indices=True)
        both = int(np.minimum(weights[a], counts[b]).sum())
        return both / (int(weights.sum()) + len(runs) - both)


@lru_cache(maxsize=1)
def _items(ids: tuple[int, ...], texts: tuple[bytes, ...], run: int) -> Items:
    return Items(list(ids), list(texts), run)


def _leaks_of(items: Items, words: np.ndarray, runs: np.ndarray, hit: np.ndarray, run: int, least: float) -> Iterator[tuple]:
    """For one document: each item found, its best window's first word and their similarity."""
    sums, hits = _sums(words), np.concatenate(([0], np.cumsum(hit)))
    best: dict[int, tuple[float, int]] = {}
    for size in items.by_size:
        if size > len(words):
            continue
        count = size - run + 1  # of runs in a window; similar ones share this many of them at least
        shared = max(1, ceil(2 * count * least / (1 + least) - 1e-9))
        starts = np.flatnonzero(hits[count:] - hits[:-count] >= shared)
        if len(starts):
            for window, item in items.near(_fingerprints(sums, starts, size), size):
                start = int(starts[window])
                found = items.similarity(item, runs[start:start + count])
                if found >= least and found > best.get(item, (0.0, 0))[0]:
                    best[item] = found, start
    for item, (found, start) in sorted(best.items()):
        yield items.ids[item], start, items.sizes[item], found


def find_leaks(documents: DataFrame, benchmark: DataFrame, run: int = RUN, similarity: float = SIMILARITY) -> DataFrame:
    """Documents with a passage like a benchmark item: ``doc_id, item_id, first_word, n_words, similarity``.

    Takes ``doc_id`` and ``text`` of the documents, ``item_id`` and ``text`` of the benchmark; other
    columns are ignored.  Words are runs of letters and digits, A-Z as a-z.  One row for each item in a
    document, with its most similar window, the first of equals.  Items of fewer than ``run`` words are
    too short to tell and never found; null texts hold nothing.  Rows that repeat are reported each.
    """
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    sized = benchmark.where("text is not null").select("item_id", F.col("text").cast("binary").alias("text"))
    passes = -(-sized.count() // ITEMS_AT_ONCE)
    found = None
    for number in range(max(1, passes)):
        rows = sized.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, passes))) == number).collect()
        ids, items = tuple(r.item_id for r in rows), tuple(bytes(r.text) for r in rows)

        def search(batches: Iterator[pa.RecordBatch], ids=ids, items=items) -> Iterator[pa.RecordBatch]:
            index = _items(ids, items, run)
            for batch in batches:
                out = []
                for first, group in blocks(batch["text"].to_pylist()):
                    words, begins = word_hashes(group, ALNUM)
                    runs = _runs(words, run)
                    hit = index.contains_any(runs)
                    for i in np.unique(np.searchsorted(begins, np.flatnonzero(hit), side="right") - 1):
                        a, b = int(begins[i]), int(begins[i + 1])
                        last = b - run + 1
                        if last > a and hit[a:last].any():
                            doc_id = batch["doc_id"][first + int(i)].as_py()
                            out += [(doc_id, *x) for x in _leaks_of(index, words[a:b], runs[a:last], hit[a:last], run, similarity)]
                kinds = [pa.int64()] * 4 + [pa.float64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[k] for x in out], kind) for k, kind in enumerate(kinds)],
                    ["doc_id", "item_id", "first_word", "n_words", "similarity"])

        part = texts.mapInArrow(search, "doc_id long, item_id long, first_word long, n_words long, similarity double")
        found = part if found is None else found.unionByName(part)
    return found


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

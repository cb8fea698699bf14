"""Documents whose sets of word runs overlap enough, found without comparing all pairs.

Two sets of sizes ``a`` and ``b`` with a Jaccard similarity of at least ``p / q`` differ in at most
``(a + b) * (q - p) / (q + p)`` elements.  The universe of hashed elements is cut into more segments
than that, so the sets agree in one segment at least, or, with half as many segments, differ by one
element at most in one of them.  Sizes are handled in bands that fix the number of segments.

For each band the cheaper index is chosen:

* the subsets in all segments and those subsets less any one element: about a row per element;
* the subsets alone, for ``SUBSETS`` segments of as many independent cuts as it takes.  With
  differences spread by the hash, at least a third of the segments agree, so a pair at the very
  threshold is missed with a probability below one in a hundred million, and closer pairs less.

Documents that share an entry form a loose group; within it, blocks of bounded size are compared
exactly.  Equal sets are one document all along.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.groups import connected
from courtline.llm.rolling import SPACED, blocks, mix, shingles, word_hashes
from courtline.llm.tables import read_table, save

BAND = 1.25
SUBSETS = 48
#: Documents in a block; at most two blocks are compared in one task.
BLOCK = 512
#: Elements of the comparison's matrix at a time.
CELLS = 1 << 22


def element_sets(texts: list[bytes | None], size: int) -> Iterator[np.ndarray]:
    """The distinct hashes of each text's runs of ``size`` words, sorted."""
    for _, group in blocks(texts):
        words, begins = word_hashes(group, SPACED)
        for a, b in zip(begins[:-1], begins[1:]):
            yield np.unique(shingles(words[a:b], size))


class Index:
    """The entries under which a set is filed, for a similarity of at least ``p / q``."""

    def __init__(self, p: int, q: int):
        self.p, self.q = p, q
        low = -(-(q + p) // (q - p)) // 2  # smaller sets are similar only when equal
        self.lows = [max(1, low)]

    def band(self, n: int) -> int:
        """The band of size ``n``, or -1 if sets of this size must be equal to be similar."""
        while self.lows[-1] <= n:
            self.lows.append(max(self.lows[-1] + 1, int(self.lows[-1] * max(BAND, self.q / self.p))))
        return int(np.searchsorted(self.lows, n, side="right")) - 1

    @lru_cache(maxsize=None)
    def layout(self, band: int) -> tuple[int, int]:
        """Segments of a cut, and the number of cuts; 0 cuts: one, with every subset less one element."""
        low, high = self.lows[band], self.lows[band + 1] - 1
        differ = 2 * high * (self.q - self.p) // (self.q + self.p)
        if high + differ // 2 + 1 <= 1.25 * SUBSETS:
            return differ // 2 + 1, 0
        return differ + 1, -(-SUBSETS // (differ + 1))

    @lru_cache(maxsize=None)
    def cuts(self, segments: int) -> np.ndarray:
        return np.array([(i << 64) // segments for i in range(1, segments)], dtype=np.uint64)

    def entries(self, elements: np.ndarray) -> np.ndarray:
        band = self.band(len(elements))
        if band < 0:
            return np.zeros(0, dtype=np.int64)
        bands = [band]
        self.band(self.lows[band + 1])
        if len(elements) * self.q >= self.lows[band + 1] * self.p:
            bands.append(band + 1)
        out = []
        for scheme in bands:
            segments, rounds = self.layout(scheme)
            for cut in range(max(1, rounds)):
                placed = np.sort(mix(elements + np.uint64(cut + 1)))
                values = mix(placed ^ np.uint64(0x5851F42D4C957F2D))
                sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(values)))
                edges = np.concatenate(([0], np.searchsorted(placed, self.cuts(segments)), [len(placed)]))
                subsets = sums[edges[1:]] - sums[edges[:-1]]
                names = mix(np.arange(segments, dtype=np.uint64) + np.uint64((scheme << 40) + (cut << 32)))
                if rounds:
                    out.append(mix(subsets + names)[np.diff(edges) > 1])
                else:
                    owner = np.repeat(np.arange(segments), np.diff(edges))
                    out += [mix(subsets + names), mix(subsets[owner] - values + names[owner])]
            if rounds:
                total = sum(map(len, out[-rounds:]))
                if total > SUBSETS:
                    out[-1] = out[-1][:len(out[-1]) - (total - SUBSETS)]
        return np.unique(np.concatenate(out)).view(np.int64)


def _describe(size: int, p: int, q: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(p, q)
        for batch in batches:
            counts, ones, twos, entries = [], [], [], []
            for elements in element_sets(batch["text"].to_pylist(), size):
                counts.append(len(elements))
                ones.append(int(mix(elements).sum(dtype=np.uint64).view(np.int64)))
                twos.append(int(mix(elements ^ np.uint64(0xD1342543DE82EF95)).sum(dtype=np.uint64).view(np.int64)))
                entries.append(index.entries(elements))
            offsets = np.concatenate(([0], np.cumsum([len(e) for e in entries]))).astype(np.int32)
            values = np.concatenate(entries) if entries else np.zeros(0, dtype=np.int64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_shingles": pa.array(counts, pa.int64()),
                "one": pa.array(ones, pa.int64()), "two": pa.array(twos, pa.int64()),
                "entries": pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)),
            })
    return describe


def _attach_sets(size: int):
    def attach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [e.tobytes() for e in element_sets(batch["text"].to_pylist(), size)]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("doc_id", "copies", "loose", "block", "blocks")), pa.array(sets, pa.binary())],
                ["doc_id", "copies", "loose", "block", "blocks", "elements"])
    return attach


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, from products of slices of the membership matrix."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    place = (np.cumsum(shared) - 1)[column]
    keep = shared[column]
    row, place = row[keep], place[keep]
    order = np.argsort(place, kind="stable")
    row, place = row[order], place[order]
    width = max(1, CELLS // len(sets))
    out = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for left in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(place, (left, left + width))
        part = np.zeros((len(sets), min(width, int(place[b - 1]) - left + 1)), dtype=np.float32)
        part[row[a:b], place[a:b] - left] = 1
        out += part @ part.T
    return out


def _compare(rows: list[tuple], p: int, q: int) -> Iterator[tuple[int, int, int]]:
    """For one pair of blocks: each document with links, one that it is connected with, and its number of links."""
    ids = np.array([r[0] for r in rows])
    sets = [np.frombuffer(r[3], dtype=np.uint64) for r in rows]
    common = _overlaps(sets).astype(np.int64)
    sizes = np.array([len(s) for s in sets])
    linked = q * common >= p * (sizes[:, None] + sizes[None, :] - common)
    side = np.array([r[2] for r in rows])
    if side.min() != side.max():
        linked &= side[:, None] != side[None, :]
    np.fill_diagonal(linked, False)
    copies = np.array([r[1] for r in rows])
    links = linked @ copies
    label = np.arange(len(rows))
    while True:
        least = np.minimum(label, np.where(linked, label[None, :], len(rows)).min(axis=1))
        least = least[least]
        if (least == label).all():
            break
        label = least
    for i in np.flatnonzero(linked.any(axis=1)):
        yield int(ids[i]), int(ids[label[i]]), int(links[i])


def _link(p: int, q: int):
    """Rows come by pair of blocks; each pair is compared as soon as its last row is there."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(rows):
            found = list(_compare(rows, p, q)) if len(rows) > 1 else []
            return pa.RecordBatch.from_arrays(
                [pa.array([f[k] for f in found], pa.int64()) for k in range(3)], ["a", "b", "n_links"])
        key, rows = None, []
        for batch in batches:
            columns = [batch[c].to_pylist() for c in ("loose", "left", "right", "doc_id", "copies", "block", "elements")]
            for loose, left, right, *row in zip(*columns):
                if key != (loose, left, right):
                    if len(rows) > 1:
                        yield result(rows)
                    key, rows = (loose, left, right), []
                if not rows or rows[-1][0] != row[0]:
                    rows.append(tuple(row))
        yield result(rows)
    return link


def similar_groups(documents: DataFrame, size: int = 5, p: int = 4, q: int = 5, block: int = BLOCK) -> DataFrame:
    """Groups of documents connected by similarities of at least ``p / q`` between their sets of word runs.

    Takes ``doc_id`` (unique, not null) and ``text``; other columns are ignored.  Words are split at
    white space, A-Z as a-z; a text with fewer than ``size`` words is one run, and one without words
    (null included) is linked with nothing.  Returns ``doc_id, n_shingles, component_id, n_links``:
    the smallest id reachable by links, and the number of documents linked directly, copies included.
    """
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    described = save(texts.mapInArrow(
        _describe(size, p, q), "doc_id long, n_shingles long, one long, two long, entries array<long>"))
    filled = described.where("n_shingles > 0")
    distinct = save(filled.groupBy("one", "two", "n_shingles").agg(
        F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"), F.min_by("entries", "doc_id").alias("entries")))
    filed = distinct.select("first", F.explode("entries").alias("entry"))
    shared = filed.groupBy("entry").agg(F.min("first").alias("b"), F.max("first").alias("top")).where("b < top")
    loose = save(connected(
        filed.join(shared, "entry").where("first != b").select(F.col("first").alias("a"), "b").distinct()))

    sized = loose.groupBy("group_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    members = (
        loose.join(sized, "group_id")
        .join(distinct.select(F.col("first").alias("node"), "copies"), "node")
        .select(F.col("node").alias("doc_id"), "copies", F.col("group_id").alias("loose"), "blocks",
                F.expr("cast(pmod(xxhash64(node), blocks) as int)").alias("block")))
    other = F.col("other")
    links = (
        members.join(texts, "doc_id")
        .mapInArrow(_attach_sets(size), "doc_id long, copies long, loose long, block int, blocks int, elements binary")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("loose", F.least("block", other).alias("left"), F.greatest("block", other).alias("right"),
                "doc_id", "copies", "block", "elements")
        .repartition("loose", "left", "right")
        .sortWithinPartitions("loose", "left", "right", "doc_id")
        .mapInArrow(_link(p, q), "a long, b long, n_links long"))
    links = save(links)
    groups = connected(links.select("a", "b")).withColumnRenamed("node", "first")
    counts = links.groupBy(F.col("a").alias("first")).agg(F.sum("n_links").alias("n_links"))
    classes = (
        distinct.select("one", "two", "n_shingles", "first", "copies")
        .join(groups, "first", "left").join(counts, "first", "left")
        .select("one", "two", "n_shingles", F.coalesce("group_id", "first").alias("component_id"),
                (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return described.drop("entries").join(classes, ["one", "two", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 90% of their three-word runs."""
    return similar_groups(read_table(spark, folder, "documents"), size=3, p=9, q=10)

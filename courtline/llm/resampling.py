"""Draws the documents that look most like a target collection, by importance weights.

Texts are bags of words and word pairs, hashed into a fixed number of buckets.  A bucket's gain is the
logarithm of how much commoner it is in the target than in the documents; a document's weight is the mean
gain of its features.  Weights with Gumbel noise, drawn from the top, sample without replacement in
proportion to the exponent of the weight.

The ranks come from a sort by regular sampling: each partition sorts its own rows and gives every so many-th
of them, which together split the order into segments of nearly equal size.  Each segment is sorted on its
own, and the sizes of those before it complete the rank.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.llm.tables import read_table, save

BUCKETS = 10_000
SHARE = 25
LEAST_WORDS = 20
SEED = "7"
#: Rows that all partitions together give to find the segments, and rows in a segment, about.
SAMPLES = 1 << 16
SEGMENT_ROWS = 1 << 18

_OTHER_BYTES = bytes(b for b in range(128) if not chr(b).isalnum())
_TO_WORDS = bytes.maketrans(_OTHER_BYTES, b" " * len(_OTHER_BYTES))


def feature_buckets(text: bytes | None, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every word and of every two words in a row."""
    words = (text or b"").lower().translate(_TO_WORDS).split()
    single = list(map(crc32, words))
    # A checksum goes on from that of the word before and the space between them.
    double = map(crc32, words[1:], map(crc32, repeat(b" "), single))
    features = np.fromiter((*single, *double), dtype=np.int64, count=max(0, 2 * len(words) - 1))
    return len(words), features % buckets


def _count(buckets: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(feature_buckets(text.as_py(), buckets)[1], minlength=buckets)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(buckets), "count": total})
    return count


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    counted = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(_count(buckets), "bucket long, count long")
    rows = counted.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    out = np.zeros(buckets, dtype=np.int64)
    out[rows["bucket"].to_numpy()] = rows["count"].to_numpy()
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over that in the documents, rounded down."""
    s, t, buckets = documents.astype(float), target.astype(float), len(target)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def _weigh(gains: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words, features = feature_buckets(text.as_py(), len(gains))
                rows.append((words, len(features), int(gains[features].sum()) // max(1, len(features))))
            words, features, weights = np.array(rows, dtype=np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, (words, features, weights))], ["doc_id", "n_words", "n_features", "weight"])
    return weigh


def weigh(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of each document: its features' mean gain, rounded down; 0 without words."""
    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        _weigh(gains), "doc_id long, n_words long, n_features long, weight long")


def gumbel(doc_id="doc_id", seed: str = SEED):
    """Thousandths of Gumbel noise that follows from the id and the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(doc_id).cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def _order_key(score: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """Keys that sort as bytes: highest score first, then smallest id."""
    flipped = np.stack([~score, doc_id], axis=1).astype(np.int64).view(np.uint64) ^ np.uint64(1 << 63)
    return flipped.astype(">u8").view("S16").ravel()


def _every(step: int):
    """Every ``step``-th row of a partition, from the middle of the first step on."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            first = (step // 2 - seen) % step
            seen += batch.num_rows
            yield batch.take(pa.array(np.arange(first, batch.num_rows, step)))
    return sample


def _segment(borders: np.ndarray):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _order_key(batch["score"].to_numpy(), batch["doc_id"].to_numpy())
            yield batch.append_column("segment", pa.array(np.searchsorted(borders, keys, side="right").astype(np.int64)))
    return deal


def draw(scored: DataFrame, count: int, samples: int = SAMPLES, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """All rows of ``scored (doc_id long, score long, ...)`` with the ``rank`` of the ``count`` highest scores; others have none.

    Ties go to the smaller id.  Rows of one id and score rank in any order.  ``scored`` should be a stored table.
    """
    total = scored.count()
    order = [F.desc("score"), F.asc("doc_id")]
    runs = scored.select("score", "doc_id").sortWithinPartitions(*order)
    picked = runs.mapInArrow(_every(max(1, -(-total // samples))), "score long, doc_id long").toArrow()
    keys = np.sort(_order_key(picked["score"].to_numpy(), picked["doc_id"].to_numpy()))
    segments = max(1, min(len(keys), -(-total // segment_rows)))
    borders = keys[np.arange(1, segments) * len(keys) // segments]
    dealt = scored.mapInArrow(_segment(borders), T.StructType([*scored.schema.fields, T.StructField("segment", T.LongType())]))
    sizes = np.zeros(segments, dtype=np.int64)
    for segment, rows in dealt.groupBy("segment").count().collect():
        sizes[segment] = rows
    before = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    used = int(np.searchsorted(before, count))  # segments that hold drawn rows; the others need no order
    offsets = scored.sparkSession.createDataFrame(list(enumerate(before[:used].tolist())), "segment long, before long")
    place = F.row_number().over(Window.partitionBy("segment").orderBy(*order)) + F.col("before")
    ranked = dealt.join(F.broadcast(offsets), "segment").withColumn("place", place)
    return ranked.select(*scored.columns, F.when(F.col("place") <= count, F.col("place")).cast("long").alias("rank")).unionByName(
        dealt.where(F.col("segment") >= used).select(*scored.columns, F.lit(None).cast("long").alias("rank")))


def resample(
    documents: DataFrame, target: DataFrame, share: int = SHARE, least_words: int = LEAST_WORDS, seed: str = SEED
) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` of every document.

    Draws ``share`` percent of the documents with at least ``least_words`` words, towards the texts of ``target``;
    those not drawn have no rank.  Null and empty texts have no features and weigh 0.  Rows without an id have no
    score and are never drawn; repeated rows count each time.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    scored = save(weigh(documents, gains).withColumn("score", F.col("weight") + gumbel(seed=seed)))
    able = F.coalesce((F.col("n_words") >= least_words) & F.col("score").isNotNull(), F.lit(False))
    candidates = save(scored.where(able))
    drawn = draw(candidates, candidates.count() * share // 100)
    return drawn.unionByName(scored.where(~able).withColumn("rank", F.lit(None).cast("long")))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their weight towards the benchmark's texts and, for a quarter of the longer ones, their rank."""
    found = resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")

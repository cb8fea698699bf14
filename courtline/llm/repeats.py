"""Removing text that repeats earlier text, from any byte to any byte.

Every string of ``threshold`` bytes that also starts earlier in the corpus is a repeat, and
all bytes that repeats cover are removed.  The suffixes are sorted only as deep as the
threshold, most significant digit first, and a group that has one member is dropped as soon
as a pass shows it:

1. The first digit is ``GRAM`` bytes.  Only suffixes at chosen places are dealt out: for every
   string of ``threshold`` bytes, the place inside it whose gram has the smallest hash.  Equal
   strings choose the same place, so no repeat is missed, and about one suffix in 40 is moved.
2. The second digit is all the text of the neighbouring strings that chose the same place.
   Equal text repeats as a whole.
3. Where texts of one gram differ, at the edges of a repeated passage, the strings are ordered
   one by one through all ``threshold`` bytes.

Digits are compared by 64-bit hashes, always two of them together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.rolling import Substrings, mix
from courtline.llm.tables import read_table, save

THRESHOLD = 100
GRAM = 24
BLOCK = 1 << 18
#: The strings of a gram with more runs than this are spread over tasks by where the gram lies in them.
CROWDED = 100_000
PLACES = 8


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` values."""
    out, size = values, 1
    while size * 2 <= width:
        out = np.minimum(out[:-size], out[size:])
        size *= 2
    return np.minimum(out[:len(out) - (width - size)], out[width - size:]) if size < width else out


def _runs(texts: list[bytes], threshold: int, gram: int) -> dict[str, np.ndarray]:
    """For the texts laid end to end: runs of strings that chose the same place."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    sizes = np.array([len(t) for t in texts])
    none = np.zeros(0, dtype=np.int64)
    if len(data) < threshold:
        return {"text": none, "start": none, "span": none, "offset": none, "gram": none, "body": none}
    parts = Substrings(data)
    hashes = mix(parts.all_of(gram))
    low = np.uint64((1 << 32) - 1)
    ranked = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    chosen = (_smallest(ranked, threshold - gram + 1) & low).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)[:len(chosen)]
    first_byte = np.cumsum(sizes) - sizes
    whole = np.arange(len(chosen)) + threshold <= (first_byte + sizes)[owner]
    begins = np.flatnonzero(whole & np.concatenate(([True], (chosen[1:] != chosen[:-1]) | ~whole[:-1])))
    ends = np.flatnonzero(whole & np.concatenate(((chosen[1:] != chosen[:-1]) | ~whole[1:], [True])))
    place = chosen[begins]
    offset = place - begins
    return {
        "text": owner[begins],
        "start": begins - first_byte[owner[begins]],
        "span": ends - begins + 1,
        "offset": offset,
        "gram": hashes[place].view(np.int64),
        "body": mix(parts(begins, ends + threshold) + offset.astype(np.uint64)).view(np.int64),
    }


def _pieces(texts: list[bytes], threshold: int) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """The texts in groups of about ``BLOCK`` bytes; long ones in pieces that share no string's start."""
    which, at, group, size = [], [], [], 0
    for i, text in enumerate(texts):
        for start in range(0, max(1, len(text) - threshold + 1), BLOCK):
            which.append(i)
            at.append(start)
            group.append(text[start:start + BLOCK + threshold - 1])
            size += len(group[-1])
            if size >= BLOCK:
                yield which, at, group
                which, at, group, size = [], [], [], 0
    if group:
        yield which, at, group


def _find_runs(threshold: int, gram: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("doc_id")
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            found = []
            for which, at, group in _pieces([t or b"" for t in batch["text"].to_pylist()], threshold):
                runs = _runs(group, threshold, gram)
                piece = runs.pop("text")
                runs["doc_id"] = ids[np.array(which)[piece]]
                runs["start"] = runs["start"] + np.array(at)[piece]
                found.append(runs)
            if not found:
                continue
            runs = {k: np.concatenate([f[k] for f in found]) for k in found[0]}
            # Rows are in order of doc_id and start, so later copies inside this batch need no comparing elsewhere:
            # a key of their own spreads them over all tasks.
            _, first = np.unique(mix(runs["gram"].view(np.uint64)) ^ runs["body"].view(np.uint64), return_index=True)
            runs["copy"] = np.ones(len(runs["start"]), dtype=bool)
            runs["copy"][first] = False
            own = mix(mix(runs["doc_id"].astype(np.uint64)) + runs["start"].astype(np.uint64)).view(np.int64)
            runs["gram"] = np.where(runs["copy"], own, runs["gram"])
            yield pa.RecordBatch.from_pydict({
                "gram": runs["gram"], "body": runs["body"], "doc_id": runs["doc_id"].astype(np.int64),
                "start": runs["start"].astype(np.int64), "span": runs["span"].astype(np.int32),
                "shift": runs["offset"].astype(np.int32), "copy": runs["copy"],
            })
    return find


def _cut_out(threshold: int):
    """The text of each listed run of a document."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, runs in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "runs"))):
                yield pa.RecordBatch.from_pydict({
                    "gram": pa.array([r["gram"] for r in runs], pa.int64()),
                    "doc_id": pa.array([doc_id] * len(runs), pa.int64()),
                    "start": pa.array([r["start"] for r in runs], pa.int64()),
                    "part": pa.array([r["part"] for r in runs], pa.int32()),
                    "body": pa.array([text[r["start"]:r["start"] + r["span"] - 1 + threshold] for r in runs], pa.binary()),
                })
    return cut


def _order_strings(threshold: int):
    """Rows come by gram, then in corpus order; strings seen before in their gram are repeats."""
    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = None, np.zeros(0, dtype=np.uint64)
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = batch["body"].to_pylist()
            sizes = np.array([len(t) for t in texts])
            spans = sizes - threshold + 1
            row = np.repeat(np.arange(len(texts)), spans)
            within = np.arange(len(row)) - np.repeat(np.cumsum(spans) - spans, spans)
            at = (np.cumsum(sizes) - sizes)[row] + within
            grams = batch["gram"].to_numpy()
            strings = Substrings(np.frombuffer(b"".join(texts), dtype=np.uint8)).all_of(threshold)
            keys = mix(strings[at] + mix(grams.view(np.uint64))[row])
            _, first = np.unique(keys, return_index=True)
            repeat = np.ones(len(keys), dtype=bool)
            repeat[first] = False
            if last == grams[0]:
                same = (grams == last)[row]
                repeat[same] |= np.isin(keys[same], seen)
            else:
                seen = seen[:0]
            tail = np.unique(keys[(grams == grams[-1])[row]])
            seen = np.union1d(seen, tail) if last == grams[-1] else tail
            last = grams[-1]
            joined = np.concatenate(([False], repeat[1:] & repeat[:-1] & (row[1:] == row[:-1])))
            begins = np.flatnonzero(repeat & ~joined)
            ends = np.flatnonzero(repeat & ~np.concatenate((joined[1:], [False])))
            starts = batch["start"].to_numpy()[row]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].to_numpy()[row[begins]],
                "start": starts[begins] + within[begins],
                "end": starts[ends] + within[ends] + threshold,
            })
    return order


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins overlapping spans of each document and leaves their bytes out."""
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        all_spans, all_kept = [], []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            merged = []
            for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                if merged and start <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], end)
                else:
                    merged.append({"start": start, "end": end})
            text = text or b""
            edges = [0, *(e for s in merged for e in (s["start"], s["end"])), len(text)]
            all_spans.append(merged)
            all_kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])) if merged else text)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"],
            "n_bytes": pa.array([len(t or b"") for t in batch["text"].to_pylist()], pa.int64()),
            "spans": pa.array(all_spans, spans_type),
            "kept": pa.array(all_kept, pa.binary()),
        })


def _spread(runs: DataFrame, crowded: int) -> DataFrame:
    """Splits the runs of crowded grams so that each part holds strings with the gram in ``PLACES`` places."""
    low = F.col("shift") - F.col("span") + 1
    split = F.col("part") >= 0
    high = F.when(split, F.least("shift", F.col("part") * PLACES + PLACES - 1)).otherwise(F.col("shift"))
    least = F.when(split, F.greatest(low, F.col("part") * PLACES)).otherwise(low)
    parts = F.sequence(F.floor(low / PLACES).cast("int"), F.floor(F.col("shift") / PLACES).cast("int"))
    return runs.withColumn(
        "part", F.explode(F.when(F.col("members") > crowded, parts).otherwise(F.array(F.lit(-1))))
    ).select("doc_id", "gram", "part", (F.col("start") + F.col("shift") - high).alias("start"), (high - least + 1).alias("span"))


def remove_repeats(
    documents: DataFrame, threshold: int = THRESHOLD, gram: int = GRAM, crowded: int = CROWDED
) -> DataFrame:
    """Each document's removed byte spans and the bytes that remain.

    Takes ``doc_id`` (unique, not null) and ``text``; other columns are ignored.  Earlier means a
    smaller ``doc_id``, or an earlier start in the same document.  Null text counts as empty;
    texts shorter than the threshold stay whole.  Returns ``doc_id, n_bytes, spans, kept``, where
    ``kept`` is binary since a cut can fall inside a character.
    """
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    runs = texts.mapInArrow(
        _find_runs(threshold, gram),
        "gram long, body long, doc_id long, start long, span int, shift int, copy boolean")
    order = Window.partitionBy("gram").orderBy("body", "doc_id", "start")
    group = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = save(
        runs.withColumns({
            "repeat": F.col("copy") | F.coalesce(F.lag("body").over(order) == F.col("body"), F.lit(False)),
            "differ": F.first("body").over(group) != F.last("body").over(group),
            "members": F.count(F.lit(1)).over(group),
        })
        .where(F.col("repeat") | F.col("differ"))
        .select("gram", "doc_id", "start", "span", "shift", "repeat", "members"))

    edges = (
        _spread(found.where(~F.col("repeat")), crowded)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("gram", "part", "start", "span")).alias("runs")))
    whole = found.where("repeat").select("doc_id", "start", (F.col("start") + F.col("span") - 1 + threshold).alias("end"))
    strings = (
        texts.join(edges, "doc_id")
        .mapInArrow(_cut_out(threshold), "gram long, doc_id long, start long, part int, body binary")
        .repartition("gram", "part")
        .sortWithinPartitions("gram", "part", "doc_id", "start")
        .mapInArrow(_order_strings(threshold), "doc_id long, start long, end long"))
    spans = whole.unionByName(strings).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return texts.join(spans, "doc_id", "left").mapInArrow(
        _remove, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats 100 bytes or more of earlier text, and a digest of the rest."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))

"""Word groups that stand together more often than their words would by chance (collocations).

Phrases are counted by their length, from single words up.  A longer one is a pair: a phrase that is
frequent already and the word after it.  Frequent phrases and words have ranks, the commonest
first, so a pair is a cell of a table whose busy corner is counted in dense tiles and the rest as sorted
lists.  Frequent pairs get ranks of their own and begin the pairs of the next length.

What a task keeps in memory has a fixed bound: ranks for the ``HEADS`` commonest phrases of a length, and
one bit or more for each frequent one.  A bit may be shared, so rare phrases may pass as parts; the counts themselves are kept
by a 64-bit hash of language and words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.rolling import BASE, BYTE_VALUES, blocks, mix, powers
from courtline.llm.tables import read_table, save

LONGEST = 5
LEAST_COUNT = 100
BEST = 2000
UNKNOWN_LANGUAGE = "und"
PIECE_ENDS = b".,;:!?\n\v\f\r"
SPACES = b" \t"

#: Languages whose word totals are sent to every task; more are joined.
MOST_LANGUAGES = 10_000
#: Phrases of one length that have a rank, and the side of a tile of the table of pairs.
HEADS = 1 << 14
TILE = 1 << 9
SLOT_BITS = 17
#: Bits of the filter of frequent phrases: sixteen for each, within these bounds.
FILTER_BITS = 16, 28
#: Pairs that a task gathers before it counts them, and phrases that it remembers to have spelt.
PAIRS_AT_ONCE, SPELT_AT_ONCE = 1 << 20, 1 << 20

_WORD_BYTES = BYTE_VALUES.copy()
_WORD_BYTES[np.frombuffer(PIECE_ENDS + SPACES, dtype=np.uint8)] = 0
_ENDS = np.zeros(256, dtype=bool)
_ENDS[np.frombuffer(PIECE_ENDS, dtype=np.uint8)] = True


@dataclass
class Words:
    """All words of some texts: where they lie, which piece they belong to, and a hash with their language."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray
    owners: np.ndarray
    hashes: np.ndarray

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the ``size`` words from each word on, and whether they lie in one piece."""
        count = max(0, len(self.hashes) - size + 1)
        keys = self.hashes[:count]
        for k in range(1, size):
            keys = mix(keys * np.uint64(BASE) + self.hashes[k:k + count])
        return keys, self.pieces[:count] == self.pieces[size - 1:size - 1 + count]

    def text(self, word: int, size: int) -> bytes:
        return b" ".join(self.data[a:b] for a, b in zip(
            self.starts[word:word + size].tolist(), self.ends[word:word + size].tolist()))


def words_of(texts: list[bytes], seeds: np.ndarray) -> Words:
    """The words of the texts in small letters; ``seeds`` holds a number for each text's language."""
    data = b"\n".join(texts).lower() + b"\n"
    raw = np.frombuffer(data, dtype=np.uint8)
    values = _WORD_BYTES[raw]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], values != 0)).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    owners = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    if not len(starts):
        return Words(data, starts, ends, starts, owners, np.zeros(0, dtype=np.uint64))
    gaps = np.diff(np.concatenate((starts, [len(raw)])))
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, gaps)
    sums = np.add.reduceat(values[starts[0]:] * powers(BASE, int(gaps.max()))[place], starts - starts[0])
    return Words(data, starts, ends, np.cumsum(_ENDS[raw])[starts], owners, mix(sums ^ seeds[owners]))


@dataclass
class Frequent:
    """The frequent phrases of one length: a bit for each, and ranks for the commonest."""

    bits: np.ndarray
    slots: np.ndarray
    ranks: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        place = keys & np.uint64(len(self.bits) * 8 - 1)
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & np.uint8(1) > 0

    def rank(self, keys: np.ndarray) -> np.ndarray:
        """The phrases' ranks; -1 for those without one."""
        slot = keys >> np.uint64(64 - SLOT_BITS)
        return np.where(self.slots[slot] == keys, self.ranks[slot], -1)


def frequent_phrases(counts: DataFrame, heads: int = HEADS) -> Frequent:
    """What tasks need to know of ``counts (key, count)``; its size does not depend on the number of rows."""
    rows = counts.count()
    bits = min(max(FILTER_BITS[0], (16 * rows).bit_length()), FILTER_BITS[1])
    filled = (
        counts.selectExpr(f"key & {(1 << bits) - 1} as place").groupBy(F.expr("cast(place >> 3 as int)").alias("byte"))
        .agg(F.expr("cast(bit_or(1 << cast(place & 7 as int)) as short)").alias("bits")).toArrow())
    found = Frequent(np.zeros(1 << (bits - 3), dtype=np.uint8), np.zeros(1 << SLOT_BITS, dtype=np.uint64),
                     np.full(1 << SLOT_BITS, -1, dtype=np.int32))
    found.bits[filled["byte"].to_numpy()] = filled["bits"].to_numpy().astype(np.uint8)
    top = counts.orderBy(F.desc("count"), "key").limit(heads).toArrow()["key"].to_numpy().view(np.uint64)
    # Of two phrases that share a slot the commoner one keeps it; the other is counted as if it had no rank.
    slots, first = np.unique(top >> np.uint64(64 - SLOT_BITS), return_index=True)
    found.slots[slots], found.ranks[slots] = top[first], first
    return found


def count_keys(keys: np.ndarray, left: np.ndarray, right: np.ndarray, tile: int = TILE) -> tuple[np.ndarray, np.ndarray]:
    """The different keys and how often each occurs.

    ``left`` and ``right`` are the ranks of the parts of each pair, or -1.  Pairs of ranked parts are dealt to
    square tiles; tiles with enough pairs are counted in a dense table, all other pairs are sorted.
    """
    out, times = [], []
    ranked = np.flatnonzero((left >= 0) & (right >= 0))
    across = int(right[ranked].max(initial=0)) // tile + 1
    tiles = left[ranked] // tile * across + right[ranked] // tile
    busy = np.flatnonzero(np.bincount(tiles) * 8 >= tile * tile) if len(ranked) else ()
    rest = np.ones(len(keys), dtype=bool)
    for number in busy:
        inside = ranked[tiles == number]
        cells = left[inside] % tile * tile + right[inside] % tile
        dense = np.bincount(cells, minlength=tile * tile)
        names = np.zeros(tile * tile, dtype=np.uint64)
        names[cells] = keys[inside]
        used = np.flatnonzero(dense)
        out.append(names[used])
        times.append(dense[used])
        rest[inside] = False
    listed, counts = np.unique(keys[rest], return_counts=True)
    return np.concatenate([*out, listed]), np.concatenate([*times, counts])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, list[str]]]:
    """The words of a few texts at a time, with the texts' languages."""
    for batch in batches:
        langs = batch["lang"].to_pylist()
        seeds = batch["seed"].to_numpy().view(np.uint64)
        for first, group in blocks(batch["text"].to_pylist()):
            yield words_of(group, seeds[first:first + len(group)]), langs[first:first + len(group)]


def _candidates(words: Words, size: int, shorter: Frequent | None) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the runs of ``size`` words that may be frequent, and their first words' places."""
    keys, whole = words.runs(size)
    if shorter is not None:
        parts = shorter.may_hold(words.runs(size - 1)[0])
        whole = whole & parts[:len(keys)] & parts[1:len(keys) + 1]
    places = np.flatnonzero(whole)
    return keys[places], places


def _count(size: int, single: Frequent | None, shorter: Frequent | None):
    """Counts the runs of ``size`` words whose parts are frequent."""
    def counted(found: list[tuple]) -> pa.RecordBatch:
        keys, times = count_keys(*map(np.concatenate, zip(*found)))
        return pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "count": times})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, pairs = [], 0
        for words, _ in _read(batches):
            keys, places = _candidates(words, size, shorter)
            if single is None:
                left = right = np.full(len(keys), -1, dtype=np.int32)
            else:
                left = shorter.rank(words.runs(size - 1)[0][places])
                right = single.rank(words.hashes[places + size - 1])
            found.append((keys, left, right))
            pairs += len(keys)
            if pairs >= PAIRS_AT_ONCE:
                yield counted(found)
                found, pairs = [], 0
        if found:
            yield counted(found)
    return count


def _spell(levels: list[Frequent]):
    """The words of every phrase that passes the filters, once or a few times, and how many words each language has."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelt: set[int] = set()
        totals: Counter = Counter()
        for words, langs in _read(batches):
            for lang, count in zip(langs, np.bincount(words.owners, minlength=len(langs)).tolist()):
                totals[lang] += count
            rows = []
            for size, level in enumerate(levels, 1):
                keys, whole = words.runs(size)
                places = np.flatnonzero(whole & level.may_hold(keys))
                keys, first = np.unique(keys[places], return_index=True)
                for key, place in zip(keys.tolist(), places[first].tolist()):
                    if key not in spelt:
                        spelt.add(key)
                        rows.append((key, langs[words.owners[place]], words.text(place, size), 0))
            if rows:
                yield _spelt(rows)
            if len(spelt) > SPELT_AT_ONCE:
                spelt.clear()
        if totals:
            yield _spelt([(0, lang, None, count) for lang, count in totals.items()])
    return spell


def _spelt(rows: list[tuple]) -> pa.RecordBatch:
    keys, langs, phrases, words = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.array(keys, dtype=np.uint64).view(np.int64)), pa.array(langs, pa.string()), pa.array(phrases, pa.binary()), pa.array(words, pa.int64())],
        ["key", "lang", "phrase", "words"])


def phrase_counts(documents: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """``lang, phrase, size, count`` of all phrases of 1 to ``longest`` words that occur ``least`` times in a language.

    Takes ``text`` and ``lang``; null texts are empty and null languages are ``und``.  The phrase '' of size 0 counts all
    words of a language.  Repeated rows count each time; without rows or words there are no phrases.
    """
    lang = F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE))
    texts = documents.select(lang.alias("lang"), F.xxhash64(lang).alias("seed"), F.col("text").cast("binary").alias("text"))
    levels: list[Frequent] = []
    tables: list[DataFrame] = []
    for size in range(1, longest + 1):
        counts = texts.mapInArrow(_count(size, levels[0] if levels else None, levels[-1] if levels else None), "key long, count long")
        tables.append(save(counts.groupBy("key").agg(F.sum("count").alias("count")).where(F.col("count") >= least)))
        levels.append(frequent_phrases(tables[-1]))
        if not levels[-1].bits.any():
            break
    filters = [replace(level, slots=level.slots[:0], ranks=level.ranks[:0]) for level in levels]
    spelt = save(texts.mapInArrow(_spell(filters), "key long, lang string, phrase binary, words long"))
    names = spelt.where("phrase is not null").groupBy("key").agg(F.min(F.struct("lang", F.col("phrase").cast("string").alias("phrase"))).alias("name"))
    counted = reduce(DataFrame.unionByName, [t.withColumn("size", F.lit(size)) for size, t in enumerate(tables, 1)])
    words = spelt.where("phrase is null").groupBy("lang").agg(F.sum("words").alias("count")).where("count > 0")
    return save(counted.join(names, "key").select("name.lang", "name.phrase", "size", "count").unionByName(
        words.select("lang", F.lit("").alias("phrase"), F.lit(0).alias("size"), "count")))


def score_phrases(counts: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of all phrases of two words or more.

    A phrase (``a`` times) is cut where its parts (``l`` and ``r`` times) explain it best: the score is the lowest
    ``floor(1000 * a * n / (l * r))`` of all cuts, the first one of equals.  Phrases that occur only inside one longer phrase are left out.
    """
    totals = counts.where("size = 0").select("lang", F.col("count").alias("n"))
    if totals.count() <= MOST_LANGUAGES:  # joined without dealing out the phrases by language
        totals = F.broadcast(totals)
    known = counts.where("size > 0").select("lang", F.col("phrase").alias("part"), F.col("count").alias("times"))
    long = counts.where("size > 1")
    cuts = (
        long.select("lang", "phrase", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
        .selectExpr("*", "substring_index(phrase, ' ', cut) as first")
        .selectExpr("*", "substring(phrase, length(first) + 2) as rest")
        .join(known.withColumnsRenamed({"part": "first", "times": "l"}), ["lang", "first"])
        .join(known.withColumnsRenamed({"part": "rest", "times": "r"}), ["lang", "rest"])
        .join(totals, "lang"))
    score = F.expr("1000 * cast(a as decimal(38,0)) * cast(n as decimal(38,0)) div (cast(l as decimal(38,0)) * cast(r as decimal(38,0)))")
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    # A longer phrase as frequent as this one implies that one with a single word more is as frequent too.
    inner = F.array(F.expr("substring(phrase, length(substring_index(phrase, ' ', 1)) + 2)"), F.expr("substring_index(phrase, ' ', size - 1)"))
    covered = long.where("size > 2").select("lang", F.explode(inner).alias("phrase"), F.col("count").alias("a")).distinct()
    return best.join(covered, ["lang", "phrase", "a"], "left_anti").select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")


def best_phrases(scored: DataFrame, best: int = BEST) -> DataFrame:
    """The first ``best`` phrases of each language with their rank: by score, then frequency, then spelling."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's strongest collocations in all documents."""
    return best_phrases(score_phrases(phrase_counts(read_table(spark, folder, "documents")))).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")

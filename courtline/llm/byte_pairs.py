"""Byte-level BPE: texts to token ids and back, equal to the tokenizer file's own rules.

A text is cut at the tokenizer's special tokens, then into pieces by the byte-level split
pattern.  In each piece the adjacent pair of lowest merge rank is joined, the leftmost one
first.  A segment tree over the pairs' ranks has that pair at its root, and a merge changes
three ranks below it, so a piece of n bytes takes n log n steps even if it has no white space.
"""

from __future__ import annotations

import json
import os
import re
import struct
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Pieces whose ids each worker keeps, and the longest piece kept.
KEPT_PIECES = 500_000
KEPT_LENGTH = 40
#: Pairs under one leaf of the segment tree.
LEAF = 32
NO_PAIR = 1 << 62
#: The characters that count as white space, for a regular expression's character class.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def _ranges(category: str, codes: int) -> str:
    """A regular expression's character class for a general category, such as L, among the first codes."""
    inside = [unicodedata.category(chr(c))[0] == category for c in range(codes)] + [False]
    edges = [c for c in range(codes + 1) if inside[c] != (c > 0 and inside[c - 1])]
    return "".join(f"\\U{a:08x}-\\U{b - 1:08x}" for a, b in zip(edges[::2], edges[1::2]))


@lru_cache(maxsize=2)
def split_pattern(codes: int = sys.maxunicode + 1) -> re.Pattern:
    """Contractions; letters, digits or other signs, each with a space before them; white space."""
    letters, digits, space = _ranges("L", codes), _ranges("N", codes), WHITE_SPACE
    return re.compile(
        f" ?[{letters}]+|'(?:[stmd]|re|ve|ll)| ?[{digits}]+| ?[^{space}{letters}{digits}]+|[{space}]+(?![^{space}])|[{space}]+")


def split(text: str) -> list[str]:
    """The pieces of a text; the pattern for the first 256 characters alone is faster."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return split_pattern().findall(text)
    return split_pattern(256).findall(text)


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in the tokenizer's file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def little_endian(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Pieces(dict):
    """Ids of pieces as little-endian 32-bit numbers, found when first asked for."""

    def __init__(self, symbols: list[int], pairs: dict[int, tuple[int, int]]):
        super().__init__()
        self.symbols, self.pairs = symbols, pairs

    def __missing__(self, piece: str) -> bytes:
        ids = little_endian(self.merge(piece.encode("utf-8", "surrogatepass")))
        if len(piece) <= KEPT_LENGTH:
            if len(self) >= KEPT_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def merge(self, piece: bytes) -> list[int]:
        ids = [self.symbols[b] for b in piece]
        count, find = len(ids), self.pairs.get
        ranks = [pair[0] << 32 | i if (pair := find(ids[i] << 32 | ids[i + 1])) else NO_PAIR for i in range(count - 1)]
        width = 1 << max(0, (count - 2) // LEAF).bit_length()
        tree = [NO_PAIR] * width + [min(ranks[i:i + LEAF], default=NO_PAIR) for i in range(0, width * LEAF, LEAF)]
        for i in range(width - 1, 0, -1):
            tree[i] = min(tree[2 * i], tree[2 * i + 1])
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        while (least := tree[1]) != NO_PAIR:
            i = least & 0xFFFFFFFF
            gone = after[i]
            ids[i] = joined = find(ids[i] << 32 | ids[gone])[1]
            ids[gone] = -1
            after[i] = following = after[gone]
            ranks[i] = NO_PAIR
            if following < count:
                ranks[gone] = NO_PAIR
                before[following] = i
                if pair := find(joined << 32 | ids[following]):
                    ranks[i] = pair[0] << 32 | i
            previous = before[i]
            if previous >= 0:
                pair = find(ids[previous] << 32 | joined)
                ranks[previous] = pair[0] << 32 | previous if pair else NO_PAIR
            if width == 1:
                tree[1] = min(ranks)
                continue
            for leaf in {max(previous, 0) // LEAF, i // LEAF, gone // LEAF}:
                node = width + leaf
                tree[node] = min(ranks[leaf * LEAF:leaf * LEAF + LEAF], default=NO_PAIR)
                while node > 1:
                    node >>= 1
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return [x for x in ids if x >= 0]


class Tokenizer:
    """A byte-level BPE tokenizer read from the text of its JSON file."""

    def __init__(self, text: str):
        file = json.loads(text)
        vocabulary = file["model"]["vocab"]
        letters = byte_letters()
        bytes_of = {c: b for b, c in letters.items()}
        self.texts = {i: bytes(bytes_of[c] for c in token) for token, i in vocabulary.items() if all(c in bytes_of for c in token)}
        pairs = {}
        for rank, merge in enumerate(file["model"]["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            pairs[vocabulary[a] << 32 | vocabulary[b]] = (rank, vocabulary[a + b])
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.texts |= {i: token.encode() for token, i in self.special.items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.pieces = Pieces([vocabulary[letters[b]] for b in range(256)], pairs)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        pieces = self.pieces
        if self.cut and any(token in text for token in self.special):
            return b"".join(
                self.special[part].to_bytes(4, "little") if part in self.special else b"".join([pieces[p] for p in split(part)])
                for part in self.cut.split(text))
        return b"".join([pieces[p] for p in split(text)])

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.texts.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def tokenizer(text: str) -> Tokenizer:
    """One tokenizer for all tasks of a worker."""
    return Tokenizer(text)


def tokenizer_text(path: str | None = None) -> str:
    """The tokenizer file's text; by default the byte-level one in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def encode(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Token ids of every text: ``doc_id, n_tokens, ids``, the ids as little-endian unsigned 32-bit numbers.

    Takes ``doc_id`` and ``text``; other columns are ignored and repeated rows are encoded each.
    Null text counts as empty and has no tokens.  Special tokens written out in a text become
    their ids; none are added.
    """
    file = tokenizer_text(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizer(file)
        for batch in batches:
            ids = [own.encode(t or "") for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()), "ids": pa.array(ids, pa.binary())})
    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """The frame of :func:`encode` with the ``text`` that its ids stand for."""
    file = tokenizer_text(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizer(file)
        for batch in batches:
            texts = pa.array([own.decode(x or b"") for x in batch["ids"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n_tokens": batch["n_tokens"], "ids": batch["ids"], "text": texts})
    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(run, "doc_id long, n_tokens long, ids binary, text string")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    return decode(encode(read_table(spark, folder, "documents"))).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))

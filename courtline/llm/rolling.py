"""Hashes of words and of byte strings, computed for whole blocks of texts with NumPy.

A string's hash is the polynomial sum of a random number per byte times a power of an odd
base, modulo 2**64, so any substring's hash follows from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BLOCK_BYTES = 1 << 20

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        out = np.ones(max(n, 64), dtype=np.uint64)
        filled = 1
        while filled < len(out):
            step = min(filled, len(out) - filled)
            out[filled:filled + step] = out[:step] * np.uint64(pow(base, filled, 1 << 64))
            filled += step
        have = _powers[base] = out
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over the whole word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def separators(pattern_bytes: bytes) -> np.ndarray:
    """Values per byte for word hashing: 0 for separators, ASCII capitals as small letters."""
    table = BYTE_VALUES.copy()
    table[65:91] = table[97:123]
    table[np.frombuffer(pattern_bytes, dtype=np.uint8)] = 0
    return table


#: Words end at white space only.
SPACED = separators(b" \t\n\v\f\r")
#: Words are runs of ASCII letters, digits and any other non-ASCII characters.
ALNUM = separators(bytes(b for b in range(128) if not chr(b).isalnum()))


def blocks(texts: Sequence[bytes | None], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts in groups of about ``limit`` bytes, each with its first index."""
    first, group, size = 0, [], 0
    for i, text in enumerate(texts):
        group.append(text or b"")
        size += len(group[-1])
        if size >= limit:
            yield first, group
            first, group, size = i + 1, [], 0
    if group:
        yield first, group


def word_hashes(group: list[bytes], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and where each text's words begin (and the last end)."""
    hashes, begins = word_beginnings(group, table, [])
    return hashes[0], begins


def word_beginnings(group: list[bytes], table: np.ndarray, lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`word_hashes`, with a further row of hashes for the words' first bytes, for each length."""
    data = np.frombuffer(b"\n".join(group) + b"\n", dtype=np.uint8)
    ends = np.cumsum([len(t) + 1 for t in group])
    values = table[data]
    inside = values != 0
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not len(starts):
        return np.zeros((len(lengths) + 1, 0), dtype=np.uint64), np.zeros(len(group) + 1, dtype=np.int64)
    gaps = np.diff(np.concatenate((starts, [len(data)])))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, gaps)
    terms = values[starts[0]:] * powers(BASE, int(gaps.max()))[place]
    hashes = [np.add.reduceat(terms, starts - starts[0])]
    hashes += [np.add.reduceat(terms * (place < n), starts - starts[0]) + np.uint64(n) for n in lengths]
    return mix(np.stack(hashes)), np.concatenate(([0], np.searchsorted(starts, ends)))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words; fewer words make one run; no word makes none."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = words[:len(words) - size + 1].copy()
    for k in range(1, size):
        out = out * np.uint64(BASE) + words[k:len(words) - size + 1 + k]
    return mix(out + np.uint64(size))


class Substrings:
    """Hashes of any substrings of one byte array."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=self.sums[1:])
        self.inverse = powers(BASE_INVERSE, len(data) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverse[start]

    def all_of(self, size: int) -> np.ndarray:
        """The hash of every substring of ``size`` bytes, by start."""
        return (self.sums[size:] - self.sums[:-size]) * self.inverse[:len(self.sums) - size]

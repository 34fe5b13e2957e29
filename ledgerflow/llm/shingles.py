"""Word shingles of texts as 64-bit hashes, computed over whole batches with numpy."""

from __future__ import annotations

import numpy as np

WORDS_PER_SHINGLE = 5
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: list[str]) -> np.ndarray:
    """One hash per word, from the sum of its mixed (byte, place) pairs."""
    if not words:
        return np.zeros(0, np.uint64)
    data = np.frombuffer((" ".join(words) + " ").encode(), np.uint8)
    stops = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], stops[:-1] + 1])
    place = np.arange(len(data)) - np.repeat(starts, stops - starts + 1)
    codes = mix(place.astype(np.uint64) * np.uint64(256) + data + np.uint64(1))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(codes, dtype=np.uint64)])
    return mix(sums[stops] - sums[starts] + _ODD)


def shingles(texts: list[str | None], size: int = WORDS_PER_SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` lower-cased words, text after text, and how many each text has.

    A text with fewer words is one shingle; a text without words has none.
    """
    split = [(text or "").lower().split() for text in texts]
    words = word_hashes([word for own in split for word in own])
    length = np.array([len(own) for own in split], int)
    width = np.minimum(length, size)
    number = np.where(length > 0, length - width + 1, 0)
    at = np.arange(number.sum()) + np.repeat((np.cumsum(length) - length) - (np.cumsum(number) - number), number)
    width = np.repeat(width, number)
    rows = words[at]
    for k in range(1, size):
        longer = rows * _ODD + words[np.minimum(at + k, len(words) - 1)]
        rows = np.where(width > k, longer, rows)
    return mix(rows), number


class MinHasher:
    """Signatures of ``count`` 32-bit minima, each under its own multiplication."""

    def __init__(self, count: int, seed: int = 7):
        random = np.random.default_rng(seed)
        self.factors = random.integers(1, 1 << 32, count, np.uint32) | np.uint32(1)
        self.terms = random.integers(0, 1 << 32, count, np.uint32)

    def __call__(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Signatures, one row each, of the non-empty sets of hashes that begin at ``starts``."""
        folded = (hashes ^ (hashes >> np.uint64(32))).astype(np.uint32)
        return np.stack([np.minimum.reduceat(folded * a + b, starts) for a, b in zip(self.factors, self.terms)], axis=1)

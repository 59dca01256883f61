"""Vectorised views of a batch of texts: code points, words and their hashes.

Operators that must look at every character run inside Arrow batches.  They
lay the texts of a slice end to end as code points, so that words, n-grams
and hashes are array operations instead of loops over strings.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

SLICE_CHARS = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


def slices(texts: Sequence[str], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of about ``limit`` characters in all; a
    longer text forms a range of its own."""
    start, chars = 0, 0
    for at, text in enumerate(texts):
        if chars and chars + len(text) > limit:
            yield start, at
            start, chars = at, 0
        chars += len(text)
    if start < len(texts):
        yield start, len(texts)


@cache
def word_codes() -> np.ndarray:
    """For every code point, whether it belongs to words (letters, digits)."""
    return np.fromiter((chr(c).isalnum() for c in range(0x110000)), bool, 0x110000)


_powers = np.ones((2, 1), np.uint64)


def base_powers(count: int) -> np.ndarray:
    """Powers of the hash base and of its inverse modulo 2**64."""
    global _powers
    if _powers.shape[1] < count:
        steps = np.ones((2, max(count, SLICE_CHARS * 5 // 4)), np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, pow(_BASE, -1, 2**64)
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them may be used."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def spread(counts: np.ndarray) -> np.ndarray:
    """0..n-1 within each run, for runs of the given lengths."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


class TextCodes:
    """Code points of several texts, each between two line feeds.

    ``codes[fence[i]]`` and ``codes[fence[i + 1]]`` are the line feeds around
    text ``i``.
    """

    def __init__(self, texts: Sequence[str]):
        joined = "\n" + "".join(f"{text}\n" for text in texts)
        self.codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.fence = np.concatenate([[0], np.cumsum(lengths + 1)])

    def __len__(self) -> int:
        return len(self.fence) - 1

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The text that each position (not a last line feed) belongs to."""
        return np.searchsorted(self.fence, positions, "right") - 1

    def ngrams(self, size: int, words_only: bool = False) -> np.ndarray:
        """32-bit hash of the ``size`` code points from each position on.

        With ``words_only``, all other characters count as one blank.
        """
        codes = self.codes
        if words_only:
            codes = np.where(word_codes()[codes], codes, np.uint32(32))
        count = max(0, len(codes) - size + 1)
        hashed = codes[:count].copy()
        for step in range(1, size):
            hashed *= np.uint32(0x01000193)
            hashed += codes[step : step + count]
        hashed ^= hashed >> np.uint32(15)
        hashed *= np.uint32(0x85EBCA6B)
        return hashed ^ (hashed >> np.uint32(13))

    def within(self, positions: np.ndarray, size: int) -> np.ndarray:
        """Whether the n-gram at each position stays inside one text and the
        line feeds around it."""
        text = np.minimum(self.text_of(positions), len(self) - 1)
        return positions + size - 1 <= self.fence[text + 1]

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and 64-bit hashes of all runs of letters and digits."""
        inside = word_codes()[self.codes]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        power, inverse = base_powers(len(self.codes) + 1)
        sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum((self.codes + np.uint32(1)) * power[: len(self.codes)], out=sums[1:])
        return starts, ends, mix((sums[ends] - sums[starts]) * inverse[starts])


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` neighbouring words, and how many each text has.

    ``bounds`` holds the first word of each text and the number of all words.
    A text of fewer words has one shingle of all its words, an empty one none.
    """
    counts = np.diff(bounds)
    some = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.repeat(bounds[:-1], some) + spread(some)
    end = np.repeat(bounds[1:], some)
    hashed = np.zeros(len(first), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for step in range(size):
        word = np.where(first + step < end, padded[first + step], np.uint64(step + 1))
        hashed = mix(hashed + word)
    return hashed, some

"""Suffix arrays by two-stage sorting, for blocks of text in one task."""

from __future__ import annotations

import numpy as np

from sensorflow.llm.textcodes import base_powers

GAP = 0xFF
"""Stands between texts; no UTF-8 text contains it."""


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """For every position, the eight bytes from there on as one number that
    orders like them.  ``text`` ends in at least eight gaps, which get none."""
    words = np.zeros(len(text) - 8, np.uint64)
    for step in range(8):
        words <<= np.uint64(8)
        words |= text[step : step + len(words)]
    return words


def suffix_array(text: np.ndarray, words: np.ndarray, depth: int, wanted: np.ndarray) -> np.ndarray:
    """The ``wanted`` positions of ``words`` in order of the text from there on,
    compared over ``depth`` bytes at least.

    Only suffixes that are smaller than their successors are sorted directly.
    Any other suffix is one byte in front of a smaller one, so a scan over the
    buckets of first bytes, in order, meets its successor first and puts it in
    its place.  Buckets are scanned as arrays: a bucket passes more than once
    only for bytes that repeat.
    """
    count = len(words)
    first = text[:count]
    smaller = _smaller_than_successor(first)
    direct = np.flatnonzero(smaller)
    # a wanted suffix depends on the next directly sorted one, and on none after it
    after = np.searchsorted(direct, np.flatnonzero(wanted & ~np.append(wanted[1:], False)) + 1)
    needed = wanted[direct]
    needed[after[after < len(direct)]] = True
    direct = _sorted_directly(direct[needed], words, _hashes(text, count, depth), depth)
    limits = np.searchsorted(first[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[first[-1]].append(np.array([count - 1]))
    result = []
    for byte in range(256):
        found = np.concatenate(induced[byte]) if induced[byte] else np.zeros(0, np.int64)
        before = []
        while len(found):
            result.append(found)
            ahead = found[found > 0] - 1
            ahead = ahead[~smaller[ahead]]
            same = first[ahead] == byte
            before.append(ahead[~same])
            found = ahead[same]
        found = direct[limits[byte] : limits[byte + 1]]
        result.append(found)
        ahead = found[found > 0] - 1
        before.append(ahead[~smaller[ahead]])
        ahead = np.concatenate(before)
        ahead = ahead[np.argsort(first[ahead], kind="stable")]
        ends = np.searchsorted(first[ahead], np.arange(257))
        for other in np.flatnonzero(np.diff(ends)):
            induced[other].append(ahead[ends[other] : ends[other + 1]])
    order = np.concatenate(result)
    return order[wanted[order]]


def _smaller_than_successor(first: np.ndarray) -> np.ndarray:
    """Decided by the next byte that differs; the last suffix is larger."""
    change = np.flatnonzero(first[1:] != first[:-1])
    rising = np.append(first[change] < first[change + 1], False)
    return np.repeat(rising, np.diff(np.concatenate([[-1], change, [len(first) - 1]])))


def _hashes(text: np.ndarray, count: int, depth: int) -> np.ndarray:
    """Hash of ``depth`` bytes from each of the first ``count`` positions on."""
    power, inverse = base_powers(count + depth)
    padded = np.zeros(count + depth, np.uint64)
    padded[:count] = text[:count]
    padded[:count] += np.uint64(1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(padded * power[: count + depth])])
    return (sums[depth : depth + count] - sums[:count]) * inverse[:count]


def _sorted_directly(positions: np.ndarray, words: np.ndarray, hashes: np.ndarray, depth: int) -> np.ndarray:
    """Sort by eight bytes, then by five at a time within ties, which leaves
    room for a tie's number in the same 64 bits.  Ties look further only where
    the hashes of all that would be compared differ."""
    positions = positions[np.argsort(words[positions])]
    places, key = np.arange(len(positions)), words[positions]
    starts = np.append(True, key[1:] != key[:-1])[: len(positions)]
    for offset in range(8, depth, 5):
        heads = np.flatnonzero(starts)
        if not len(heads):
            break
        found = hashes[positions[places]]
        differ = np.minimum.reduceat(found, heads) != np.maximum.reduceat(found, heads)
        group = np.cumsum(starts) - 1
        open_ = differ[group]
        places = places[open_]
        key = words[np.minimum(positions[places] + offset, len(words) - 1)] >> np.uint64(24)
        key |= group[open_].astype(np.uint64) << np.uint64(40)
        order = np.argsort(key)
        positions[places], key = positions[places][order], key[order]
        starts = np.append(True, key[1:] != key[:-1])[: len(places)]
    return positions


def same_prefix(order: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix in ``order`` and the one before it have their first
    ``length`` (at least 8) bytes in common."""
    left = np.arange(1, len(order))
    for offset in [*range(0, length - 8, 8), length - 8]:
        left = left[words[order[left] + offset] == words[order[left - 1] + offset]]
    common = np.zeros(len(order), bool)
    common[left] = True
    return common

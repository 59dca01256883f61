"""Find benchmark items in documents, also where some words differ.

An item that may have ``k`` edits is cut into ``k + 1`` pieces.  Each edit
changes one piece at most, so a text that holds the item holds one of its
pieces unchanged.  Where it does, and where enough short runs of words occur in
items at all, the text around is compared with the item by edit distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.textcodes import TextCodes, mix, slices, spread

SHORTEST_ITEM = 5
RUN_BITS = 22
ITEMS_TEXT = 20_000_000
"""Characters of items that one pass over the documents looks for."""
CELLS = 1_000_000
"""Words of text that are compared with items at a time."""


def least_edits(items: list[np.ndarray], texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each pair, the least edits from the item to any part of the text, and
    the first word at which such a part begins.

    Both are read backwards, so that the last row of costs has one entry for
    each beginning.
    """
    sizes, widths = (np.array([len(words) for words in side]) for side in (items, texts))
    text = np.zeros((len(texts), widths.max()), np.uint64)
    item = np.zeros((len(items), sizes.max()), np.uint64)
    for row, (a, b) in enumerate(zip(items, texts)):
        item[row, : len(a)], text[row, : len(b)] = a[::-1], b[::-1]
    along = np.arange(text.shape[1] + 1, dtype=np.int32)
    costs = np.zeros((len(items), len(along)), np.int32)
    least, begin = np.zeros(len(items), np.int64), np.zeros(len(items), np.int64)
    for step in range(item.shape[1]):
        change = costs[:, :-1] + (text != item[:, step : step + 1])
        fresh = costs + 1
        fresh[:, 1:] = np.minimum(fresh[:, 1:], change)
        costs = np.minimum.accumulate(fresh - along, axis=1) + along
        done = np.flatnonzero(sizes == step + 1)
        if len(done):
            last = np.where(along <= widths[done, None], costs[done], np.iinfo(np.int32).max)
            least[done] = last.min(1)
            begin[done] = widths[done] - (len(along) - 1 - last[:, ::-1].argmin(1))
    return least, begin


@dataclass(frozen=True)
class ItemIndex:
    """Items by their pieces, and what a window must hold to match any.

    ``pieces`` has, for each length of pieces, their sorted hashes, items and
    places in the items.
    """

    ids: np.ndarray
    words: list[np.ndarray]
    edits: np.ndarray
    sizes: np.ndarray
    pieces: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    runs: dict[int, np.ndarray]

    @classmethod
    def of(cls, ids: list[int], texts: list[str], similarity: float) -> ItemIndex | None:
        codes = TextCodes([text.lower() for text in texts])
        starts, _, words = codes.words()
        bounds = np.searchsorted(starts, codes.fence)
        usable = np.flatnonzero(np.diff(bounds) >= SHORTEST_ITEM)
        if not len(usable):
            return None
        lengths = np.diff(bounds)[usable]
        edits = np.floor((1 - similarity) * lengths + 1e-9).astype(np.int64)
        pieces = {}
        for size in np.unique(lengths // (edits + 1)).tolist():
            own = np.flatnonzero(lengths // (edits + 1) == size)
            owners = np.repeat(own, edits[own] + 1)
            places = spread(edits[own] + 1) * size
            keys = _hashed(words, size)[bounds[usable][owners] + places]
            order = np.argsort(keys)
            pieces[size] = keys[order], owners[order], places[order]
        runs = {size: np.zeros(2**RUN_BITS, bool) for size in (2, 3)}
        for size, known in runs.items():
            known[_runs(words, size)] = True
        return cls(np.array(ids)[usable], [words[bounds[i] : bounds[i + 1]] for i in usable],
                   edits, lengths, pieces, runs)

    def find(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Matches: text, item, first word and edits, the best for each pair."""
        codes = TextCodes(texts)
        begin, _, words = codes.words()
        bounds = np.searchsorted(begin, codes.fence)
        starts, lengths = self._windows(words, bounds)
        nothing = (np.zeros(0, np.int64),) * 4
        if not len(starts):
            return nothing
        text, item, begin, end = self._regions(words, bounds, starts, lengths)
        edits, first = np.zeros(len(text), np.int64), np.zeros(len(text), np.int64)
        at = 0
        while at < len(text):
            # items come in order of size, so the last one is the longest
            some = slice(at, at + max(1, CELLS // int((end - begin)[at : at + 5000].max())))
            edits[some], first[some] = least_edits(
                [self.words[i] for i in item[some]], [words[a:b] for a, b in zip(begin[some], end[some])])
            at = some.stop
        first += begin
        good = np.flatnonzero(edits <= self.edits[item])
        good = good[np.lexsort((first[good], edits[good], item[good], text[good]))]
        same = (text[good][1:] == text[good][:-1]) & (item[good][1:] == item[good][:-1])
        good = good[np.append(True, ~same)[: len(good)]]
        return text[good], item[good], first[good] - bounds[text[good]], edits[good]

    def _regions(self, words: np.ndarray, bounds: np.ndarray, starts: np.ndarray,
                 lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, item, first word and end of the places to compare: those that
        hold a piece of the item where one of the given windows allows it."""
        count = len(words)
        windows = np.sort(lengths * count + starts)
        covered = np.bincount(starts, minlength=count + 1) - np.bincount(
            np.minimum(starts + 2 * lengths, count), minlength=count + 1)
        near = np.flatnonzero(np.cumsum(covered)[:count])
        found = []
        for size, (keys, owners, places) in self.pieces.items():
            hashed = _hashed(words, size)
            at = near[near < len(hashed)]
            low, high = np.searchsorted(keys, hashed[at]), np.searchsorted(keys, hashed[at], "right")
            piece = np.repeat(low, high - low) + spread(high - low)
            at, item = np.repeat(at, high - low), owners[piece]
            first, edits = at - places[piece], self.edits[item]
            base = self.sizes[item] * count
            window = np.searchsorted(windows, base + np.maximum(first - edits, 0))
            fits = windows[np.minimum(window, len(windows) - 1)] <= base + np.minimum(first + edits, count - 1)
            fits &= window < len(windows)
            text = np.searchsorted(bounds, at[fits], "right") - 1
            # neighbouring places of an item are compared together
            tile = first[fits] // (self.sizes[item[fits]] // 2 + 1)
            found.append(np.stack([self.sizes[item[fits]], item[fits], text, tile]))
        size, item, text, tile = np.unique(np.concatenate(found, axis=1), axis=1)
        step, edits = size // 2 + 1, self.edits[item]
        begin = np.maximum(tile * step - edits, bounds[text])
        return text, item, begin, np.minimum(tile * step + step + size + 2 * edits, bounds[text + 1])

    def _windows(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Item-sized windows that can match at all: an edit breaks two word
        pairs and three triples at most, so the others must occur in items."""
        known = {run: np.concatenate([[0], np.cumsum(found[_runs(words, run)], dtype=np.int32)])
                 for run, found in self.runs.items()}
        room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(words))

        def holds(first: np.ndarray, run: int, size: int, least: int) -> np.ndarray:
            before = known[run]
            end = np.minimum(first + (size - run + 1), len(before) - 1)
            return before[end] - before[np.minimum(first, len(before) - 1)] >= least

        sizes, which = np.unique([len(item) for item in self.words], return_index=True)
        starts, lengths = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        # what the longest window must hold for any item to match
        least = int((sizes - 2 - 3 * self.edits[which]).min())
        near = np.arange(len(words))
        near = near[holds(near, 3, sizes[-1], least)]
        for size, edits in zip(sizes, self.edits[which]):
            fits = near[room[near] >= size - edits]
            for run in known:
                fits = fits[holds(fits, run, size, size - run + 1 - run * edits)]
            starts.append(fits)
            lengths.append(np.full(len(starts[-1]), size))
        return np.concatenate(starts), np.concatenate(lengths)


def _hashed(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each ``size`` neighbouring words."""
    count = max(0, len(words) - size + 1)
    hashed = np.zeros(count, np.uint64)
    for step in range(size):
        hashed = mix(hashed + words[step : step + count])
    return hashed


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """Shorter hash of each ``size`` neighbouring words."""
    return (_hashed(words, size) >> np.uint64(64 - RUN_BITS)).astype(np.int64)


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id``, ``first_word`` and ``edits`` for every benchmark
    item that a document holds with at most ``1 - similarity`` of its words
    changed, dropped or added.

    Words are runs of letters and digits in any case.  Items of fewer than
    five words are too common to tell a leak and take no part; nor do null
    texts.  Repeated rows are reported once each.  The items are looked for in
    passes of a bounded size.
    """
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / ITEMS_TEXT))
    found = [_one_pass(docs, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part), similarity)
             for part in range(passes)]
    result = found[0]
    for more in found[1:]:
        result = result.unionAll(more)
    return result


def _one_pass(docs: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    rows = items.collect()
    index = ItemIndex.of([row["item_id"] for row in rows], [row["text"] for row in rows], similarity)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if index else ():
            texts = batch.column("text").to_pylist()
            for start, stop in slices(texts):
                text, item, first, edits = index.find(texts[start:stop])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(text + start)), pa.array(index.ids[item]),
                     pa.array(first), pa.array(edits)], ["doc_id", "item_id", "first_word", "edits"])

    return (docs.where(F.col("text").isNotNull()).select("doc_id", F.lower("text").alias("text"))
            .mapInArrow(find, "doc_id long, item_id long, first_word long, edits long"))

"""Remove passages that an earlier document, or the same one, already holds.

A byte goes if a string of ``length`` bytes around it also starts earlier.
Comparing all strings would sort every suffix of the corpus.  Instead:

1. Each string is assigned to its anchor: the short gram inside it whose hash
   is least (the last one on ties).  Neighbouring strings mostly share one.
   Equal strings have equal anchors, so strings whose anchor gram occurs once
   in the corpus cannot repeat.
2. The strings of one anchor form a stretch of text.  Of equal stretches all
   but the first go.
3. Different stretches around equal anchors can still share strings, at the
   edges of copies.  They meet in one task, where a suffix array finds the
   strings that repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.suffixes import GAP, eight_bytes, same_prefix, suffix_array
from sensorflow.llm.textcodes import base_powers, mix, slices, spread
from sensorflow.llm.totals import brief_shuffles, settled

GRAM = 24
BLOCK_BYTES = 1_500_000
CROWD = 8_000
"""Stretches around one anchor that a single task compares."""


def _sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """Least or greatest of each ``width`` neighbours."""
    reach = 1
    while reach * 2 <= width:
        values = choose(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return choose(values[: len(values) - rest], values[rest:]) if rest else values


def _stretches(texts: list[str], length: int) -> tuple[np.ndarray, ...]:
    """For each anchor: its text, hash, the hash of its stretch, the first
    string that it stands for and how many there are."""
    raw = [text.encode("utf-8", "surrogatepass") for text in texts]
    sizes = np.fromiter(map(len, raw), np.int64, len(raw))
    data = np.frombuffer(b"".join(raw), np.uint8)
    width = length - GRAM + 1
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    power, inverse = base_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * power[: len(data)], out=sums[1:])
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * inverse[: len(data) - GRAM + 1])
    least = _sliding(grams, width, np.minimum)
    # grams that are the least of some string around them
    greatest = _sliding(np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)]),
                        width, np.maximum)
    anchors = np.flatnonzero(grams == greatest)
    # runs of strings with the same least hash, and the anchors with that hash in them
    begin = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    last = np.append(begin[1:], len(least)) - 1
    low, high = np.searchsorted(anchors, begin), np.searchsorted(anchors, last + width)
    run = np.repeat(np.arange(len(begin)), high - low)
    anchor = anchors[np.repeat(low, high - low) + spread(high - low)]
    fits = grams[anchor] == least[begin[run]]
    run, anchor = run[fits], anchor[fits]
    following = np.append(anchor[1:], 0)
    following[np.append(run[1:] != run[:-1], True)] = len(data) + width
    first = np.maximum(begin[run], anchor - width + 1)
    end = np.minimum(last[run] + 1, following - width + 1)
    # strings stay inside one text
    fence = np.concatenate([[0], np.cumsum(sizes)])
    text = np.searchsorted(fence, first, "right") - 1
    pieces = [(text, first, np.minimum(end, fence[text + 1] - length + 1), anchor)]
    over = np.flatnonzero(end > fence[text + 1])
    while len(over):
        text_, anchor_, end_ = text[over] + 1, anchor[over], end[over]
        pieces.append((text_, fence[text_], np.minimum(end_, fence[text_ + 1] - length + 1), anchor_))
        text = text.copy()
        text[over] += 1
        over = over[end_ > fence[text_ + 1]]
    text, first, end, anchor = (np.concatenate(parts) for parts in zip(*pieces))
    real = end > first
    text, first, end, anchor = text[real], first[real], end[real], anchor[real]
    stretch = mix((sums[end + length - 1] - sums[first]) * inverse[first] + (end - first).astype(np.uint64))
    return text, grams[anchor].view(np.int64), stretch.view(np.int64), first - fence[text], end - first


def _find_stretches(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text").to_pylist()
            for start, stop in slices(texts):
                text, *found = _stretches(texts[start:stop], length)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(text + start)), *map(pa.array, found)],
                    ["doc_id", "anchor", "stretch", "first", "strings"])

    return docs.mapInArrow(find, "doc_id long, anchor long, stretch long, first long, strings long")


def _repeats_in_block(doc: np.ndarray, first: np.ndarray, pieces: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Strings of the stretches that also start earlier, as runs: stretch,
    first string and number of strings."""
    gap = bytes([GAP])
    text = np.frombuffer(gap.join(pieces) + gap * 9, np.uint8)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    begin = np.cumsum(sizes + 1) - sizes - 1
    words = eight_bytes(text)
    piece = np.repeat(np.arange(len(pieces)), sizes + 1)
    offset = spread(sizes + 1)
    whole = offset + length <= sizes[piece]
    order = suffix_array(text, words, length, whole)
    same = same_prefix(order, words, length)
    # (document, position) as one number
    _, rank = np.unique(doc, return_inverse=True)
    place = (rank[piece] << 40) + first[piece] + offset
    heads = np.flatnonzero(~same)
    earliest = np.minimum.reduceat(place[order], heads) if len(heads) else place[:0]
    later = order[place[order] > earliest[np.cumsum(~same) - 1]]
    later.sort()
    starts = np.append(True, later[1:] != later[:-1] + 1)[: len(later)]
    runs = np.flatnonzero(starts)
    return piece[later[runs]], first[piece[later[runs]]] + offset[later[runs]], np.diff(np.append(runs, len(later)))


def _compare_stretches(stretches: DataFrame, length: int) -> DataFrame:
    """Repeated strings among stretches (``anchor``, ``doc_id``, ``first``,
    ``bytes``) that have an anchor in common."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finish(rows: pa.Table) -> pa.RecordBatch:
            ids = rows.column("doc_id").to_numpy()
            piece, first, strings = _repeats_in_block(
                ids, rows.column("first").to_numpy(), rows.column("bytes").to_pylist(), length)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids[piece]), pa.array(first), pa.array(strings)], ["doc_id", "first", "strings"])

        block = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            block = pa.concat_tables([block, rows]) if block else rows
            if block.nbytes >= BLOCK_BYTES:
                # an anchor's stretches stay together: those of the last one wait for the next batch
                anchors = block.column("anchor").to_numpy()
                cut = int(np.searchsorted(anchors, anchors[-1]))
                if cut:
                    yield finish(block.slice(0, cut))
                    block = block.slice(cut)
        if block:
            yield finish(block)

    return (stretches.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(compare, "doc_id long, first long, strings long"))


def _compare_strings(stretches: DataFrame, length: int) -> DataFrame:
    """The same for anchors with too many stretches for one task, such as a
    line that very many documents hold: every string is a row of its own."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = batch.column("bytes").to_pylist()
            data = np.frombuffer(b"".join(pieces), np.uint8)
            sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
            strings = sizes - length + 1
            piece, offset = np.repeat(np.arange(len(pieces)), strings), spread(strings)
            begin = (np.cumsum(sizes) - sizes)[piece] + offset
            power, inverse = base_powers(len(data) + 1)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * power[: len(data)])])
            hashed = mix((sums[begin + length] - sums[begin]) * inverse[begin])
            yield pa.RecordBatch.from_arrays(
                [batch.column("anchor").take(pa.array(piece)), pa.array(hashed.view(np.int64)),
                 batch.column("doc_id").take(pa.array(piece)),
                 pa.array(batch.column("first").to_numpy()[piece] + offset)], ["anchor", "string", "doc_id", "first"])

    rows = stretches.mapInArrow(split, "anchor long, string long, doc_id long, first long")
    earliest = (rows.groupBy("anchor", "string").agg(F.min(F.struct("doc_id", "first")).alias("earliest"),
                                                     F.count("*").alias("times"))
                .where("times > 1"))
    return (rows.join(earliest, ["anchor", "string"]).where(F.struct("doc_id", "first") > F.col("earliest"))
            .select("doc_id", "first", F.lit(1).cast("long").alias("strings")))


def repeated_strings(docs: DataFrame, length: int, crowd: int = CROWD) -> DataFrame:
    """``doc_id``, ``first`` and ``strings`` for runs of neighbouring strings of
    ``length`` bytes that all start earlier as well.  Runs may overlap.

    ``docs`` has a ``doc_id`` and a ``text`` that are never null.
    """
    found = _find_stretches(docs, length)
    often = found.groupBy("anchor").count().where("count > 1").select("anchor")
    with brief_shuffles(docs.sparkSession):
        found = settled(found.join(often, "anchor"))
    kinds = found.groupBy("anchor", "stretch").agg(F.min(F.struct("doc_id", "first", "strings")).alias("earliest"))
    copies = (found.join(kinds, ["anchor", "stretch"])
              .where(F.struct("doc_id", "first") > F.struct("earliest.doc_id", "earliest.first"))
              .select("doc_id", "first", "strings"))
    several = kinds.groupBy("anchor").count().where("count > 1")
    wanted = (kinds.join(several, "anchor")
              .select("earliest.doc_id", F.struct("anchor", "earliest.first", "earliest.strings",
                                                  (F.col("count") > crowd).alias("crowded")).alias("part"))
              .groupBy("doc_id").agg(F.collect_list("part").alias("parts")))
    with brief_shuffles(docs.sparkSession):
        stretches = settled(
            docs.join(wanted, "doc_id")
            .select("doc_id", F.col("text").cast("binary").alias("whole"), F.explode("parts").alias("part"))
            .select("doc_id", "part.anchor", "part.first", "part.crowded",
                    F.substring("whole", F.col("part.first").cast("int") + 1,
                                (F.col("part.strings") + length - 1).cast("int")).alias("bytes")))
    return (copies.unionAll(_compare_stretches(stretches.where("not crowded").drop("crowded"), length))
            .unionAll(_compare_strings(stretches.where("crowded"), length)))


def remove_repeats(docs: DataFrame, length: int = 100, crowd: int = CROWD) -> DataFrame:
    """Documents without the passages that are repeated from earlier ones.

    For each row: ``doc_id``, ``n_bytes`` of its text in UTF-8, ``n_removed``,
    ``n_spans`` (unbroken removed runs), ``kept_sha256`` and ``kept``, the bytes
    that stay.  Documents are ordered by id.  Null texts count as empty.
    Repeated rows count as one document; rows without an id take no part and
    stay whole.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    runs = (repeated_strings(docs.where(F.col("doc_id").isNotNull()), length, crowd)
            .groupBy("doc_id").agg(F.collect_list("first").alias("first"), F.collect_list("strings").alias("strings")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, first, strings in zip(*(batch.column(name) for name in ("text", "first", "strings"))):
                data = text.as_py().encode("utf-8", "surrogatepass")
                removed, spans, kept = 0, 0, data
                if first.is_valid:
                    begin = np.minimum(first.values.to_numpy(), len(data))
                    end = np.minimum(begin + strings.values.to_numpy() + length - 1, len(data))
                    cover = np.bincount(begin, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1)
                    gone = np.cumsum(cover[:-1]) > 0
                    removed = int(gone.sum())
                    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                rows.append((len(data), removed, spans, hashlib.sha256(kept).hexdigest(), kept))
            columns = [pa.array(values, kind) for values, kind in zip(
                zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *columns],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return docs.join(runs, "doc_id", "left").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")

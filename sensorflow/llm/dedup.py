"""Groups of near-duplicate documents by order MinHash.

Documents are compared as sequences of five-word shingles, each labelled with
its occurrence.  A sketch is the three least labelled shingles under a random
order, kept in the order of the text, so it is sensitive to rearrangement as
well as to edits.  Documents with a sketch in common are aligned; those that
agree well enough are linked, and linked documents form groups.

Aligning every pair of a large family of copies would cost the square of its
size.  So likely originals are aligned with their buckets first, and afterwards
only documents that are still in different groups.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.textcodes import TextCodes, mix, shingles, slices, spread
from sensorflow.llm.totals import settled, without_bloom_filters

WORDS = 5
SKETCHES = 16
LEAST = 3
BLOCK = 1_000_000
"""Shingles that one task compares with each other."""
LIGHTEST = 250
"""Shingles that a shorter document counts for in a block."""


def labelled_shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts, different for each occurrence of a shingle
    in its text, and the bounds of each text among them."""
    codes = TextCodes(texts)
    starts, _, words = codes.words()
    hashed, counts = shingles(words, np.searchsorted(starts, codes.fence), WORDS)
    keyed = mix(hashed + np.repeat(np.arange(len(texts), dtype=np.uint64), counts))
    order = np.argsort(keyed, kind="stable")
    same = keyed[order][1:] == keyed[order][:-1]
    if same.any():
        heads = np.flatnonzero(np.append(True, ~same))
        occurrence = np.zeros(len(hashed), np.uint64)
        occurrence[order] = spread(np.diff(np.append(heads, len(hashed)))).astype(np.uint64)
        hashed = np.where(occurrence > 0, mix(hashed + occurrence), hashed)
    return hashed, np.concatenate([[0], np.cumsum(counts)])


def sketches(hashed: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``SKETCHES`` hashes for each text that has shingles."""
    heads, counts = bounds[:-1], np.diff(bounds)
    owner = np.repeat(np.arange(len(heads)), counts)
    result = np.zeros((len(heads), SKETCHES), np.uint64)
    for sketch in range(SKETCHES):
        ranked = mix(hashed + np.uint64(sketch + 1))
        places = np.full((len(heads), LEAST), -1)
        for least in range(LEAST):
            lowest = np.minimum.reduceat(ranked, heads)
            at = np.flatnonzero(ranked == lowest[owner])
            at = at[ranked[at] != np.iinfo(np.uint64).max]
            places[owner[at], least] = at
            ranked[at] = np.iinfo(np.uint64).max
        places.sort(axis=1)
        key = np.full(len(heads), sketch, np.uint64)
        for column in places.T:
            key = mix(key + np.where(column >= 0, hashed[column], np.uint64(0)))
        result[:, sketch] = key
    return result


def _longest_rising(values: np.ndarray) -> int:
    if (values[1:] > values[:-1]).all():
        return len(values)
    tails: list[int] = []
    for value in values.tolist():
        at = bisect_left(tails, value)
        tails[at : at + 1] = [value]
    return len(tails)


def aligned_similarity(left: np.ndarray, right: np.ndarray, similarity: float) -> float:
    """Shingles that both sequences hold in the same order, as a share of all.

    The alignment stays in a band around the diagonal: at the wanted
    similarity, no shared shingle is shifted by more shingles than may differ.
    """
    shortest, longest = sorted((len(left), len(right)))
    if shortest < similarity * longest:
        return 0.0
    _, at_left, at_right = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    near = np.abs(at_left - at_right) <= (1 - similarity) * (len(left) + len(right))
    at_left, at_right = at_left[near], at_right[near]
    if len(at_left) < similarity * longest:
        return 0.0
    shared = _longest_rising(at_right[np.argsort(at_left)])
    return shared / (len(left) + len(right) - shared)


def _sketched(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``content`` (equal for equal sequences of words), ``weight``
    in a block and ``sketches`` of documents that have words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, stop in slices(texts):
                hashed, bounds = labelled_shingles(texts[start:stop])
                some = np.flatnonzero(np.diff(bounds))
                if not len(some):
                    continue
                heads = bounds[some]
                found = sketches(hashed, np.append(heads, len(hashed)))
                place = spread(np.diff(bounds)).astype(np.uint64)
                content = np.add.reduceat(mix(hashed ^ mix(place + np.uint64(1))), heads)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(some + start)), pa.array(content.view(np.int64)),
                     pa.array(np.maximum(np.diff(bounds)[some], LIGHTEST)),
                     pa.ListArray.from_arrays(np.arange(len(some) + 1, dtype=np.int32) * SKETCHES,
                                              found.ravel().view(np.int64))], ["doc_id", "content", "weight", "sketches"])

    return docs.mapInArrow(sketch, "doc_id long, content long, weight long, sketches array<long>")


def _buckets(sketched: DataFrame) -> DataFrame:
    """``sketch``, ``doc_id`` and ``weight`` of documents that share a sketch,
    with two centres of the bucket: ``least``, the least id, and ``most``, the
    document that shares most sketches with the corpus, which is the likely
    original of many copies."""
    rows = sketched.select("doc_id", "weight", F.explode("sketches").alias("sketch"))
    sizes = rows.groupBy("sketch").agg(F.count("*").alias("size")).where("size > 1")
    rows = settled(rows.join(sizes, "sketch"))
    shared = rows.groupBy("doc_id").agg(F.sum("size").alias("shared"))
    centres = (rows.join(shared, "doc_id").groupBy("sketch")
               .agg(F.min("doc_id").alias("least"), F.max_by("doc_id", F.struct("shared", -F.col("doc_id"))).alias("most")))
    return settled(rows.drop("size").join(centres, "sketch"))


def _centre_pairs(buckets: DataFrame) -> DataFrame:
    """Pairs ``left``, ``right`` of every document and the centres of its
    buckets, each once."""
    return (buckets.select("doc_id", F.explode(F.array_distinct(F.array("least", "most"))).alias("other"))
            .where(F.col("doc_id") != F.col("other"))
            .select(F.least("doc_id", "other").alias("left"), F.greatest("doc_id", "other").alias("right")).distinct())


def _open_blocks(buckets: DataFrame, groups: DataFrame, block: int, crossed: bool) -> DataFrame:
    """``sketch``, ``task``, ``doc_id`` and ``group`` of documents that may still
    have links between groups.

    Centres are left out, as they were compared with their whole bucket.
    Buckets heavier than ``block`` are dealt over several tasks at random, so
    that most links are found while each document goes to one task.  With
    ``crossed``, every two documents of such a bucket that are in different
    groups meet in some task.
    """
    members = (buckets.where("doc_id != least and doc_id != most").join(groups, "doc_id", "left")
               .select("sketch", "doc_id", "weight", F.coalesce("group", "doc_id").alias("group")))
    mixed = (members.groupBy("sketch")
             .agg(F.ceil(F.sum("weight") / block).alias("parts"), F.min("group").alias("low"), F.max("group").alias("high"))
             .where("low < high").select("sketch", "parts"))
    members = members.join(mixed, "sketch")
    if not crossed:
        task = F.pmod(F.xxhash64("sketch", "doc_id"), "parts")
        return settled(members.select("sketch", task.alias("task"), "doc_id", "group"))
    members = members.where("parts > 1")
    # large groups have parts of their own, which need not meet each other
    own = members.groupBy("sketch", "group").agg(F.ceil(F.sum("weight") / block).alias("own"))
    large = F.col("own") > 1
    members = settled(members.join(own, ["sketch", "group"]).select(
        "sketch", "doc_id", "group", F.when(large, F.col("group")).alias("only"),
        F.when(large, F.xxhash64("group", F.pmod(F.xxhash64("doc_id"), "own")))
        .otherwise(F.pmod(F.xxhash64("group"), "parts")).alias("part")))
    parts = members.select("sketch", "part", "only").distinct()
    tasks = (parts.join(parts.toDF("sketch", "other", "other_only"), "sketch")
             .where((F.col("part") <= F.col("other")) & ~F.coalesce(F.col("only") == F.col("other_only"), F.lit(False)))
             .select("sketch", F.xxhash64("part", "other").alias("task"),
                     F.explode(F.array_distinct(F.array("part", "other"))).alias("part")))
    return members.join(tasks, ["sketch", "part"]).select("sketch", "task", "doc_id", "group")


def joining_pairs(hashed: np.ndarray, bounds: np.ndarray, groups: np.ndarray, bucket: np.uint64,
                  similarity: float) -> list[tuple[int, int]]:
    """Links that join the groups of texts which share the sketch ``bucket``.

    Every two texts are compared unless links join their groups already.
    Pairs with an earlier sketch in common are left to that bucket.
    """
    marks = sketches(hashed, bounds)
    inside = marks == bucket
    earlier = marks[:, : int(inside.any(0).argmax())]
    inside = inside.any(1)
    sizes = np.diff(bounds)
    codes = np.unique(hashed, return_inverse=True)[1]
    marked = np.zeros(len(hashed), bool)
    group = np.unique(groups, return_inverse=True)[1]
    largest = np.bincount(group).argmax()
    links = []
    for left in np.flatnonzero(inside):
        # what the largest group lacks is found from the other side
        if group[left] == largest:
            continue
        own = slice(bounds[left], bounds[left + 1])
        marked[codes[own]] = True
        shared = np.add.reduceat(marked[codes], bounds[:-1], dtype=np.int64)
        marked[codes[own]] = False
        near = shared * (1 + similarity) >= similarity * (sizes + sizes[left]) - 1e-6
        near &= inside & (group != group[left]) & ~(earlier == earlier[left]).any(1)
        for right in np.flatnonzero(near):
            if group[left] == largest:
                break
            if group[right] != group[left] and aligned_similarity(
                    hashed[own], hashed[bounds[right] : bounds[right + 1]], similarity) >= similarity:
                links.append((left, right))
                if group[right] == largest:
                    group[group == group[left]] = largest
                else:
                    group[group == group[right]] = group[left]
    return links


def _joining_links(blocks: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """``left``, ``right`` of links between groups, found task by task."""

    def compare(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        texts = rows.column("text").to_pylist()
        parts = [labelled_shingles(texts[start:stop]) for start, stop in slices(texts)]
        hashed = np.concatenate([part for part, _ in parts])
        counts = np.concatenate([np.diff(bounds) for _, bounds in parts])
        some = np.flatnonzero(counts)
        ids, groups = (rows.column(name).to_numpy()[some] for name in ("doc_id", "group"))
        bucket = np.int64(key[0].as_py()).view(np.uint64)
        links = joining_pairs(hashed, np.append(0, np.cumsum(counts[some])), groups, bucket, similarity)
        pairs = np.sort(ids[np.array(links, np.int64).reshape(-1, 2)], axis=1)
        return pa.table({"left": pairs[:, 0], "right": pairs[:, 1]})

    return (blocks.join(docs.select("doc_id", "text"), "doc_id").groupBy("sketch", "task")
            .applyInArrow(compare, "left long, right long"))


def _verified(pairs: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose texts align well enough."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text for pair in zip(batch.column("left_text").to_pylist(), batch.column("right_text").to_pylist())
                     for text in pair]
            good = []
            for start, stop in slices([a + b for a, b in zip(texts[::2], texts[1::2])]):
                hashed, bounds = labelled_shingles(texts[2 * start : 2 * stop])
                parts = np.split(hashed, bounds[1:-1])
                good += [start + at for at in range(stop - start)
                         if aligned_similarity(parts[2 * at], parts[2 * at + 1], similarity) >= similarity]
            yield batch.select(["left", "right"]).take(pa.array(good, pa.int64()))

    texts = docs.select("doc_id", "text")
    return (pairs.join(texts.select(F.col("doc_id").alias("left"), F.col("text").alias("left_text")), "left")
            .join(texts.select(F.col("doc_id").alias("right"), F.col("text").alias("right_text")), "right")
            .select("left", "right", "left_text", "right_text").mapInArrow(align, "left long, right long"))


def connected(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``group``, the least id that it is connected with, for all
    documents in ``links`` (``left`` < ``right``) but the least ones.

    Each round hangs every document's neighbours on the least of them, larger
    ones first and then smaller ones, until only stars remain.  Sizes of
    groups do not matter: least ids are found before rows meet.
    """
    links = settled(links)
    state = None
    while True:
        both = links.unionAll(links.select("right", "left")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        larger = (both.join(least, "node").where(F.col("other") > F.col("node"))
                  .select(F.col("least").alias("left"), F.col("other").alias("right")).distinct())
        down = larger.groupBy("right").agg(F.min("left").alias("least"))
        smaller = larger.join(down, "right")
        links = settled(smaller.select(F.col("least").alias("left"), "right")
                        .unionAll(smaller.where(F.col("left") != F.col("least")).select("least", "left")).distinct())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("left", "right"))).first()
        if now == state:
            return links.select(F.col("right").alias("doc_id"), F.col("left").alias("group"))
        state = now


def _grouped(texts: DataFrame, similarity: float, block: int) -> DataFrame:
    """``doc_id`` and ``group`` of all texts but those with the least id of
    their group."""
    sketched = settled(_sketched(texts).dropDuplicates(["doc_id", "content"]))
    equal = sketched.groupBy("content").agg(F.min("doc_id").alias("first"), F.first("weight").alias("weight"),
                                             F.first("sketches").alias("sketches"))
    copies = (sketched.join(equal.select("content", "first"), "content").where("first < doc_id")
              .select(F.col("first").alias("left"), F.col("doc_id").alias("right")))
    buckets = _buckets(equal.select(F.col("first").alias("doc_id"), "weight", "sketches"))
    groups = connected(copies.unionAll(_verified(_centre_pairs(buckets), texts, similarity)).distinct())
    for crossed in (False, True):
        blocks = _open_blocks(buckets, groups, block, crossed)
        if blocks.isEmpty():
            break
        links = _joining_links(blocks, texts, similarity)
        groups = connected(groups.select(F.col("group").alias("left"), F.col("doc_id").alias("right")).unionAll(links).distinct())
    return groups


def near_duplicates(docs: DataFrame, similarity: float = 0.8, block: int = BLOCK) -> DataFrame:
    """``doc_id`` and ``group`` of every document, the least id of its group.

    Words are runs of letters and digits in any case.  Two documents are
    linked if the five-word shingles that they hold in the same order are at
    least ``similarity`` of all; equal sequences of words always are.  Texts of
    fewer than five words have one shingle.  Documents without words are
    groups of their own.  Repeated rows keep their number; a null id has a
    null group.  ``block`` bounds the shingles that a task compares; it does not
    change the groups.
    """
    texts = (docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
             .select("doc_id", F.lower("text").alias("text")))
    with without_bloom_filters(docs.sparkSession):
        groups = _grouped(texts, similarity, block)
    return (docs.select("doc_id").join(groups, "doc_id", "left")
            .select("doc_id", F.coalesce("group", "doc_id").alias("group")))

"""Encode documents with a public tokenizer, count and store their token ids."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.totals import settled, with_total_before

REMEMBERED_WORDS = 400_000
SLICE_CHARS = 6_000_000
STORED = "doc_id long, part int, place long, ids array<int>"
PUNCTUATION = ".,;:!?*#$%&|-+=()<>/"


class WordEncoder:
    """Token ids of texts, for tokenizers that encode words one by one and
    letters apart from punctuation.

    Arrow splits texts at blanks and finds the distinct parts.  Each distinct
    part is encoded once and remembered, and the ids of a text are gathered
    from those of its parts.  Ids are unsigned 32-bit integers.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import CharDelimiterSplit

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True
        # plain letters in lower case need no normalizing and no search for words
        self.plain = Tokenizer.from_file(path)
        self.plain.normalizer, self.plain.pre_tokenizer = None, CharDelimiterSplit(" ")
        probe = "Some Words of PLAIN letters"
        if self._ids(self.plain, [probe.lower()]) != self._ids(self.tokenizer, [probe]):
            self.plain = None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; there are no null texts."""
        parts = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        found = parts.flatten().dictionary_encode()
        words = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._remember(words)
        ids = list(map(self.known.__getitem__, words))
        bounds = np.cumsum([0, *map(len, ids)]) // 4
        ids = pa.ListArray.from_arrays(bounds.astype(np.int32), np.frombuffer(b"".join(ids), "<u4")).take(found.indices)
        first = parts.offsets.to_numpy() - parts.offsets[0].as_py()
        return pa.ListArray.from_arrays(ids.offsets.take(pa.array(first)), ids.values)

    def _remember(self, words: list[str]) -> None:
        new = [word for word in words if word not in self.known]
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            # words still in use outlive those met once
            self.known, self.older = {}, self.known
            new = words
        self.known.update((word, self.older[word]) for word in new if word in self.older)
        self._learn([word for word in new if word not in self.known])

    def _learn(self, parts: list[str]) -> None:
        """Encode new parts.  Words of letters only go through the tokenizer in
        one text, whose word ends tell them apart; punctuation after such a
        word is encoded on its own."""
        words, marked, single, lower = set(), [], set(), {}
        for part in parts:
            word = part.rstrip(PUNCTUATION)
            # a letter may turn into a letter and a mark in lower case, and the
            # newest letters of rare scripts count as punctuation
            if not word.isalpha() or not word.isascii() and (word[-1] > "\u07ff" or not word.lower().isalpha()):
                single.add(part)
                continue
            if word != part:
                end = part[len(word):]
                marked.append((part, word, end))
                single.add(end)
            if word in self.known:
                continue
            if self.plain and word.isascii():
                lower[word] = word.lower()
            else:
                words.add(word)
        single.update(self._learn_together(self.plain, list(set(lower.values()))))
        single.update(self._learn_together(self.tokenizer, list(words)))
        single = list(single.difference(self.known))
        self.known.update(zip(single, self._ids(self.tokenizer, single)))
        self.known.update((word, self.known[same]) for word, same in lower.items())
        self.known.update((part, self.known[word] + self.known[end]) for part, word, end in marked)

    def _learn_together(self, tokenizer, words: list[str]) -> list[str]:
        """Encode words of letters, many in one text; returns those of texts in
        which word ends cannot be told."""
        left = []
        groups = [words[at : at + 500] for at in range(0, len(words), 500)]
        for group, data in zip(groups, self._ids(tokenizer, list(map(" ".join, groups)))):
            ends = 4 * (np.flatnonzero(self.closes[np.frombuffer(data, "<u4")]) + 1)
            if len(ends) != len(group):
                left += group
                continue
            bounds = [0, *ends.tolist()]
            self.known.update((word, data[a:b]) for word, a, b in zip(group, bounds, bounds[1:]))
        return left

    @staticmethod
    def _ids(tokenizer, texts: list[str]) -> list[bytes]:
        return [np.array(found.ids, "<u4").tobytes() for found in
                tokenizer.encode_batch_fast(texts, add_special_tokens=False)] if texts else []


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each worker process."""
    return WordEncoder(path)


def encoded_slices(texts: pa.Array, tokenizer: str) -> Iterator[tuple[int, pa.ListArray]]:
    """Ids of all texts, in slices of bounded size, each after its first text."""
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    number = np.cumsum(lengths) // SLICE_CHARS
    starts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(texts)]
    for start, stop in zip(starts, starts[1:]):
        if stop > start:
            yield start, word_encoder(tokenizer).encode(texts.slice(start, stop - start))


def token_count(text: Column, tokenizer: str) -> Column:
    """Tokens of a text without special ones; 0 for null."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        lengths = [ids.value_lengths().to_numpy() for _, ids in encoded_slices(texts, tokenizer)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *lengths]).astype(np.int64))

    return count(F.coalesce(text, F.lit("")))


def length_histogram(docs: DataFrame, tokenizer: str, block: int = 1024) -> DataFrame:
    """Exact answers for every context limit, from one row per encoded length.

    For each ``length`` that occurs: the ``documents`` of that length, those
    ``at_least`` as long, the tokens they hold (``tokens_at_least``), the
    tokens left if every document is cut to ``length`` (``tokens_if_cut``),
    and the ``quantile``: the share of documents that are no longer.  Null
    and empty texts have length 0; an empty table gives no rows.
    """
    lengths = settled(docs.select(token_count(F.col("text"), tokenizer).alias("length")).groupBy("length").agg(
        F.count("*").alias("documents")))
    # totals of all shorter documents; subtracted from the whole they are the sums from here on
    rows = lengths.select("length", "documents", (F.col("length") * F.col("documents")).alias("tokens"),
                          F.floor(F.col("length") / block).alias("block"))
    total = rows.agg(F.sum("documents").alias("all_documents"), F.sum("tokens").alias("all_tokens"))
    rows = with_total_before(rows, "documents", [], "block", ["length"], "shorter")
    rows = with_total_before(rows, "tokens", [], "block", ["length"], "shorter_tokens")
    at_least = F.col("all_documents") - F.col("shorter")
    return rows.join(F.broadcast(total)).select(
        "length", "documents", at_least.alias("at_least"),
        (F.col("all_tokens") - F.col("shorter_tokens")).alias("tokens_at_least"),
        (F.col("shorter_tokens") + at_least * F.col("length")).alias("tokens_if_cut"),
        ((F.col("shorter") + F.col("documents")) / F.col("all_documents")).alias("quantile"))


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int) -> None:
    """Write each document's ids, and ``end`` after them, to ORC files.

    Files and their rows are in ascending ``doc_id`` order.  Integer columns
    are run-length encoded; row indexes and a Bloom filter on ``doc_id`` let a
    reader skip stripes and row groups, and each stripe can be read on its
    own.  ``part`` numbers the files and ``place`` their rows.  Null texts hold
    the end id only, null ids come first.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = 0
        for batch in batches:
            for start, ids in encoded_slices(batch.column("text"), tokenizer):
                stops = ids.offsets.to_numpy()[1:]
                bounds = np.concatenate([[0], stops + np.arange(1, len(ids) + 1)]).astype(np.int32)
                values = np.insert(ids.values.to_numpy()[: stops[-1]], stops, end).view(np.int32)
                rest = [batch.column(name).slice(start, len(ids)) for name in ("doc_id", "part")]
                places = pa.array(np.arange(place, place + len(ids)))
                place += len(ids)
                yield pa.RecordBatch.from_arrays([*rest, places, pa.ListArray.from_arrays(bounds, values)],
                                                 ["doc_id", "part", "place", "ids"])

    text = F.coalesce("text", F.lit(""))
    (docs.select("doc_id", text.alias("text"))
     # the hash splits ids that repeat very often
     .repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
     .withColumn("part", F.spark_partition_id())
     .mapInArrow(encode, STORED)
     .write.format("orc").option("compression", "zstd").option("orc.create.index", "true")
     .option("orc.row.index.stride", "1000").option("orc.bloom.filter.columns", "doc_id").save(path))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids lie in the files that ``write_tokens`` wrote.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own,
    and ``ids_crc32`` is the checksum of its ids as little-endian unsigned
    32-bit integers.
    """

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            bounds, data = lists.offsets.to_numpy(), memoryview(lists.values.to_numpy().astype("<i4")).cast("B")
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("doc_id", "part", "place")), pa.array(np.diff(bounds).astype(np.int64)),
                 pa.array(sums, pa.int64())], ["doc_id", "part", "place", "n_tokens", "ids_crc32"])

    rows = settled(spark.read.schema(STORED).orc(path)
                   .mapInArrow(checksums, "doc_id long, part int, place long, n_tokens long, ids_crc32 long"))
    return with_total_before(rows, "n_tokens", [], "part", ["place"], "start").select(
        "doc_id", "start", "n_tokens", "ids_crc32")

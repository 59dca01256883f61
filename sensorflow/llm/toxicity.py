"""Toxicity by a factorization machine over hashed terms.

Terms are character n-grams of lower-cased text with word limits, so that one
stem counts whatever its ending.  Besides a weight for each term, the machine
learns a short vector for each, whose inner products weigh pairs of terms: an
insult next to a mention of a group can count for more than their sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.textcodes import TextCodes, slices

BITS = 20
GRAM = 5


@dataclass(frozen=True)
class FactorizationMachine:
    """``slot[b]`` is the place of bucket ``b`` among the chosen terms, or -1."""

    slot: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def log_odds(self, owner: np.ndarray, terms: np.ndarray, texts: int) -> np.ndarray:
        """For each text, from its distinct terms."""
        pairs = np.zeros(texts)
        for factor in self.factors.T:
            pairs += np.bincount(owner, factor[terms], texts) ** 2
        pairs -= np.bincount(owner, (self.factors**2).sum(1)[terms], texts)
        return self.bias + np.bincount(owner, self.weights[terms], texts) + pairs / 2


def _terms(texts: list[str], slot: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Texts and their distinct buckets, or their distinct chosen terms."""
    codes = TextCodes(texts)
    found = (codes.ngrams(GRAM, words_only=True) >> np.uint32(32 - BITS)).astype(np.int64)
    if slot is None:
        at = np.arange(len(found))
    else:
        at = np.flatnonzero(slot[found] >= 0)
        found = slot[found[at]].astype(np.int64)
    inside = codes.within(at, GRAM)
    keys = np.unique(codes.text_of(at[inside]) << BITS | found[inside])
    return keys >> BITS, keys & (2**BITS - 1)


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each label that have a bucket, summed over the task."""
    counts = np.zeros((2, 2**BITS), np.int64)
    for batch in batches:
        texts, labels = batch.column("text").to_pylist(), batch.column("label").to_numpy()
        for start, stop in slices(texts):
            owner, buckets = _terms(texts[start:stop])
            for label in (0, 1):
                counts[label] += np.bincount(buckets[labels[start + owner] == label], minlength=2**BITS)
    seen = np.flatnonzero(counts.sum(0))
    yield pa.RecordBatch.from_arrays(
        [pa.array(seen), pa.array(counts[0, seen]), pa.array(counts[1, seen])], ["bucket", "clean", "toxic"])


def _choose(labelled: DataFrame, terms: int) -> np.ndarray:
    """The buckets whose presence tells most about the label (chi-square)."""
    totals = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    if not clean or not toxic:
        return np.zeros(0, np.int64)
    share = toxic / (clean + toxic)
    seen = F.col("clean") + F.col("toxic")
    surprise = F.pow(F.col("toxic") - seen * share, 2) / (seen * share * (1 - share))
    best = (labelled.mapInArrow(_term_counts, "bucket long, clean long, toxic long")
            .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .where(seen >= 3).orderBy(surprise.desc(), "bucket").limit(terms).select("bucket"))
    return np.array([row[0] for row in best.collect()], np.int64)


def fit(labelled: DataFrame, terms: int = 2048, width: int = 4, epochs: int = 40,
        rate: float = 0.05, seed: int = 7) -> FactorizationMachine:
    """Train on the columns ``text`` and ``label`` of a bounded sample.

    If either label is absent, every text scores the share of label 1 in the
    sample (0 for an empty sample).
    """
    labelled = labelled.select(F.lower("text").alias("text"), "label")
    chosen = _choose(labelled, terms)
    slot = np.full(2**BITS, -1, np.int16)
    slot[chosen] = np.arange(len(chosen))

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, stop in slices(texts):
                owner, found = _terms(texts[start:stop], slot)
                bounds = np.searchsorted(owner, np.arange(stop - start + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("label").slice(start, stop - start),
                    pa.ListArray.from_arrays(bounds, found.astype(np.int32))], ["label", "terms"])

    rows = labelled.mapInArrow(present, "label int, terms array<int>").toArrow()
    labels = rows.column("label").to_numpy().astype(np.float32)
    seen = np.zeros((len(labels), max(1, len(chosen))), np.uint8)
    for row, found in enumerate(rows.column("terms").to_pylist()):
        seen[row, found] = 1
    share = float(labels.mean()) if len(labels) else 0.0
    order = np.random.default_rng(seed)
    weights = np.zeros(seen.shape[1], np.float32)
    factors = order.normal(0, 0.01, (seen.shape[1], width)).astype(np.float32)
    bias = float(np.log(max(share, 1e-9) / max(1 - share, 1e-9)))
    if len(chosen):
        bias = _descend(seen, labels, weights, factors, bias, epochs, rate, order)
    return FactorizationMachine(slot, bias, weights, factors)


def _descend(seen: np.ndarray, labels: np.ndarray, weights: np.ndarray, factors: np.ndarray, bias: float,
             epochs: int, rate: float, order: np.random.Generator, batch: int = 128) -> float:
    """Stochastic gradient descent with a step for each parameter, in place."""
    sums = [np.full_like(weights, 1e-6), np.full_like(factors, 1e-6)]
    for _ in range(epochs):
        shuffled = order.permutation(len(labels))
        for start in range(0, len(shuffled), batch):
            rows = shuffled[start : start + batch]
            x = seen[rows].astype(np.float32)
            mixed = x @ factors
            odds = bias + x @ weights + ((mixed**2).sum(1) - x @ (factors**2).sum(1)) / 2
            error = (1 / (1 + np.exp(-np.clip(odds, -60, 60))) - labels[rows]) / len(rows)
            pulls = (x.T @ error + 1e-5 * weights,
                     x.T @ (error[:, None] * mixed) - factors * (x.T @ error)[:, None] + 1e-4 * factors)
            for values, pull, total in zip((weights, factors), pulls, sums):
                total += pull**2
                values -= rate * pull / np.sqrt(total)
            bias -= rate * float(error.sum())
    return bias


def toxicity_score(text: Column, model: FactorizationMachine) -> Column:
    """Probability that a text is toxic.  Null texts score as empty ones."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        texts, odds = texts.tolist(), np.empty(len(texts))
        for start, stop in slices(texts):
            owner, found = _terms(texts[start:stop], model.slot)
            odds[start:stop] = model.log_odds(owner, found, stop - start)
        return pd.Series(1 / (1 + np.exp(-np.clip(odds, -500, 500))))

    return score(F.lower(F.coalesce(text, F.lit(""))))

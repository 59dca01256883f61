"""Quality classifier on supervised subword embeddings.

A document is the average of learned vectors of its words, pairs of
neighbouring words and character n-grams, found by hash.  A linear layer on that average gives the odds of
each class.  Vectors and layer are trained together by stochastic gradient
descent on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.textcodes import TextCodes, mix, slices

BITS = 16
GRAM = 3


@dataclass(frozen=True)
class SubwordModel:
    """``odds[b]``: what one occurrence of bucket ``b`` adds to the log odds of
    label 1, before division by the number of all that was counted.

    With two classes the softmax of a linear layer on an average of vectors
    equals the logistic function of an average of these numbers, so scoring
    looks up one number instead of a vector.
    """

    odds: np.ndarray
    bias: float


def _features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word, word pair and n-gram, and the text it belongs to.

    A pair is hashed by the difference of its words, so a word that follows
    itself falls into the same bucket whichever word it is.
    """
    codes = TextCodes(texts)
    grams = (codes.ngrams(GRAM) >> np.uint32(32 - BITS)).astype(np.int64)
    at = np.arange(len(grams))
    inside = codes.within(at, GRAM)
    starts, _, words = codes.words()
    of_word = codes.text_of(starts)
    paired = np.flatnonzero(of_word[1:] == of_word[:-1])
    pairs = mix(words[paired + 1] - words[paired])
    buckets = np.concatenate([
        grams[inside], *((found >> np.uint64(64 - BITS)).astype(np.int64) + region * 2**BITS
                         for region, found in ((1, words), (2, pairs)))])
    return buckets, np.concatenate([codes.text_of(at[inside]), of_word, of_word[paired]])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, labels = batch.column("text").to_pylist(), batch.column("label")
        for start, stop in slices(texts):
            buckets, owner = _features(texts[start:stop])
            keys, counts = np.unique(owner << (BITS + 2) | buckets, return_counts=True)
            bounds = np.searchsorted(keys, np.arange(stop - start + 1) << (BITS + 2)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                labels.slice(start, stop - start),
                pa.ListArray.from_arrays(bounds, (keys & (2 ** (BITS + 2) - 1)).astype(np.int32)),
                pa.ListArray.from_arrays(bounds, counts.astype(np.int32))], ["label", "buckets", "counts"])


def fit(labelled: DataFrame, width: int = 8, epochs: int = 12, rate: float = 0.5,
        seed: int = 7) -> SubwordModel:
    """Train on the columns ``text`` and ``label`` of a bounded sample.

    Without any labelled text, every score is 0.5.
    """
    rows = labelled.mapInArrow(_counted, "label int, buckets array<int>, counts array<int>").toArrow()
    order = np.random.default_rng(seed)
    vectors = order.normal(0, 0.1, (2 ** (BITS + 2), width)).astype(np.float32)
    layer, bias = np.zeros((width, 2), np.float32), np.zeros(2, np.float32)
    labels = rows.column("label").to_numpy()
    buckets = [b for chunk in rows.column("buckets").chunks for b in _pieces(chunk)]
    counts = [c for chunk in rows.column("counts").chunks for c in _pieces(chunk)]
    layer[:] = order.normal(0, 0.1, layer.shape)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for row in order.permutation(len(labels)):
            found = buckets[row]
            if not len(found):
                continue
            share = (counts[row] / counts[row].sum()).astype(np.float32)
            mean = share @ vectors[found]
            logits = mean @ layer + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[row]] -= 1
            pull = layer @ error
            layer -= step * np.outer(mean, error)
            bias -= step * 0.1 * error
            # the average dilutes a bucket's gradient by the length of the
            # text; scaling by the root of its share keeps long texts useful
            vectors[found] -= (step * np.sqrt(share))[:, None] * pull
    return SubwordModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def _pieces(lists: pa.ListArray) -> list[np.ndarray]:
    bounds, values = lists.offsets.to_numpy(), lists.values.to_numpy()
    return [values[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


def quality_score(text: Column, model: SubwordModel) -> Column:
    """Probability that a text has label 1.  Null texts score as empty ones,
    which have no evidence but the model's bias."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        texts, scores = texts.tolist(), np.empty(len(texts))
        for start, stop in slices(texts):
            buckets, owner = _features(texts[start:stop])
            total = np.bincount(owner, model.odds[buckets], stop - start)
            count = np.bincount(owner, minlength=stop - start)
            scores[start:stop] = total / np.maximum(count, 1) + model.bias
        return pd.Series(1 / (1 + np.exp(-np.clip(scores, -500, 500))))

    return score(F.coalesce(text, F.lit("")))

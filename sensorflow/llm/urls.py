"""Judge URLs by rules first and by a learned classifier otherwise.

The classifier is a logistic regression on hashed character n-grams of host
and path, trained on a small table of labelled URLs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.textcodes import TextCodes, slices

BITS = 16
GRAMS = (3, 4, 5)


@dataclass(frozen=True)
class Rule:
    """``where`` is a host and the beginning of a path, such as ``org/`` or
    ``example.org/es/``; ``verdict`` is ``allow`` or ``block``."""

    where: str
    verdict: str


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``,
    with A-Z in lower case; empty for null or without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``where`` and ``verdict``;
    null if none does.  A rule fits its host and all subdomains."""
    found = F.lit(None).cast("struct<where: string, verdict: string>")
    for rule in sorted(rules, key=lambda rule: len(rule.where)):
        name, slash, rest = rule.where.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule.where).alias("where"), F.lit(rule.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    codes = TextCodes(texts)
    owner, buckets = [], []
    for size in GRAMS:
        hashed = codes.ngrams(size)
        at = np.arange(len(hashed))
        at = at[codes.within(at, size)]
        owner.append(codes.text_of(at))
        buckets.append((hashed[at] >> np.uint32(32 - BITS)).astype(np.int64))
    return np.concatenate(owner), np.concatenate(buckets)


def fit(labelled: DataFrame, rows: int = 20_000, epochs: int = 300, rate: float = 2.0) -> tuple[np.ndarray, float]:
    """Weights and bias from the columns ``url`` and ``label`` (1: block).

    At most ``rows`` rows are used, first by hash.  Each class has the same
    weight in all.  Without labelled URLs every score is 0.5.
    """
    parts = labelled.where(F.col("label").isin(0, 1)).select(
        F.concat(host(F.col("url")), path(F.col("url"))).alias("text"), F.col("label").cast("int"))
    table = parts.orderBy(F.xxhash64("text"), "text", "label").limit(rows).toPandas()
    labels, weights, bias = table["label"].to_numpy(), np.zeros(2**BITS), 0.0
    if not len(labels):
        return weights, bias
    owner, buckets = _grams(table["text"].tolist())
    count = np.maximum(np.bincount(owner, minlength=len(labels)), 1)
    value = 1 / np.sqrt(count[owner])
    balance = 0.5 / np.maximum(np.bincount(labels, minlength=2), 1)[labels]
    for _ in range(epochs):
        odds = np.bincount(owner, weights[buckets] * value, len(labels)) + bias
        error = (1 / (1 + np.exp(-odds)) - labels) * balance
        weights -= rate * 20 * (np.bincount(buckets, error[owner] * value, 2**BITS) + 1e-5 * weights)
        bias -= rate * error.sum()
    return weights, float(bias)


def block_score(text: Column, model: tuple[np.ndarray, float]) -> Column:
    """Probability that a URL, given as host and path, is to be blocked."""
    weights, bias = model

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        texts, odds = texts.tolist(), np.empty(len(texts))
        for start, stop in slices(texts):
            owner, buckets = _grams(texts[start:stop])
            count = np.maximum(np.bincount(owner, minlength=stop - start), 1)
            odds[start:stop] = np.bincount(owner, weights[buckets], stop - start) / np.sqrt(count) + bias
        return pd.Series(1 / (1 + np.exp(-odds)))

    return score(text)


def judge(pages: DataFrame, labelled: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of
    every page's ``url``.

    The longest fitting rule decides; without one, the classifier blocks from
    a score of 0.5.  URLs without a host are allowed unless a rule or their
    score says otherwise.
    """
    rows = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    score = block_score(F.concat("host", "path"), fit(labelled))
    return (rows.withColumns({"found": rule_for(F.col("host"), F.col("path"), rules), "score": score})
            .select("page_id", "host", "path", F.col("found.where").alias("rule"),
                    F.coalesce("found.verdict", F.when(F.col("score") >= 0.5, "block").otherwise("allow"))
                    .alias("verdict"), "score"))

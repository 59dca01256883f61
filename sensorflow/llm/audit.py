"""How document filters interact: what each removes in every order.

Filters that are applied one after another pass through a lattice whose
states are the sets of filters applied so far.  An edge adds one filter to a
set; what the filter removes there depends on the set, not on the order
within it.  Counting the orders that lead to an edge from the start and on
from it to the end gives each edge its weight among all orders, so every
order's steps and every filter's share of the removals come from the same
few edges.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.totals import settled

SYMBOLS = b"#$%&*|"
CAPITALS = bytes(range(65, 91))
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")

STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long, filter string")


def failures_of(data: bytes) -> int:
    """Filters A to D that a UTF-8 text fails, one bit each.

    A: fewer than 200 words.  B: less than half of the words are distinct.
    C: more than 2 % of the characters are capitals from A to Z.  D: holds a
    symbol of ``#$%&*|``.
    """
    words, size = data.split(), len(data)
    capitals = size - len(data.translate(None, CAPITALS))
    failed = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 2 * len(data.decode()),
              len(data.translate(None, SYMBOLS)) < size)
    return sum(fails << bit for bit, fails in enumerate(failed))


def failed_filters(text: Column) -> Column:
    """``failures_of`` a text column; null counts as empty."""

    @F.pandas_udf("int")
    def judge(texts: pd.Series) -> pd.Series:
        return pd.Series([failures_of(data) for data in texts], dtype="int32")

    return judge(F.coalesce(text, F.lit("")).cast("binary"))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents``, ``good`` and ``toxic`` ones by ``part`` (the source, empty
    for null) and by the set of filters that they fail (``failed``).

    Filter E fails documents whose text an earlier document has, by id.  All
    documents are first counted as copies; then the first of each text is
    moved to those that are none.  That takes one aggregation by text, which
    combines large groups of copies before the shuffle, and no join of them.
    Rows that repeat an id and its text count as copies; null ids come last.
    """
    marks = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    judged = (docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"),
                          failed_filters(F.col("text")).alias("failed"),
                          F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("content"))
              .join(marks, "doc_id", "left")
              .select("content", F.col("doc_id").isNull().alias("last"), "doc_id", "part", "failed",
                      *[F.coalesce(mark, F.lit(False)).cast("long").alias(mark) for mark in ("good", "toxic")]))
    judged = settled(judged)
    marks = ("documents", "good", "toxic")
    first = (judged.groupBy("content").agg(F.min(F.struct("last", "doc_id", "part", "failed", "good", "toxic"))
                                           .alias("first")).select("first.*"))
    copies = judged.select("part", (F.col("failed") + COPY).alias("failed"), F.lit(1).alias("documents"), "good", "toxic")
    moves = first.withColumn("documents", F.lit(1)).select(
        "part", "failed", *marks, F.explode(F.array(F.lit(1), F.lit(-1))).alias("sign")).select(
            "part", F.when(F.col("sign") > 0, F.col("failed")).otherwise(F.col("failed") + COPY).alias("failed"),
            *[(F.col(mark) * F.col("sign")).alias(mark) for mark in marks])
    return copies.unionByName(moves).groupBy("part", "failed").agg(*[F.sum(mark).alias(mark) for mark in marks])


def lattice_orders(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """For each set of filters, the number of orders that lead to it from the
    empty set (forward) and on from it to the full one (backward)."""
    states = 1 << filters
    forward, backward = np.zeros(states, np.int64), np.zeros(states, np.int64)
    forward[0] = backward[-1] = 1
    for state in range(states):
        for bit in range(filters):
            if state >> bit & 1:
                forward[state] += forward[state ^ 1 << bit]
    for state in reversed(range(states)):
        for bit in range(filters):
            if not state >> bit & 1:
                backward[state] += backward[state | 1 << bit]
    return forward, backward


def order_steps(filters: str, failed: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    """One row for each order of the filters and each of its steps.

    ``counts`` holds the documents, good and toxic ones that fail exactly the
    set ``failed`` of filters.
    """
    size = len(filters)
    states = np.arange(1 << size)
    exactly = np.zeros((len(states), 3), np.int64)
    np.add.at(exactly, failed, counts)
    # what is left in each state: documents that fail none of its filters
    left = ((states[:, None] & states) == 0) @ exactly
    forward, backward = lattice_orders(size)
    total = left[0, 0]
    edges, shares = {}, [0] * size
    for state in range(len(states)):
        for bit in range(size):
            after = state | 1 << bit
            if after != state:
                removed = left[state] - left[after]
                edges[state, bit] = removed, left[after, 0]
                shares[bit] += int(forward[state] * backward[after] * removed[0])
    rows = []
    for order in permutations(range(size)):
        name, state = "".join(filters[bit] for bit in order), 0
        for step, bit in enumerate(order, 1):
            removed, kept = edges[state, bit]
            failing = total - left[1 << bit, 0]
            rows.append((name, step, kept, removed[0], failing - removed[0], exactly[1 << bit, 0], removed[1],
                         removed[2], shares[bit], filters[bit]))
            state |= 1 << bit
    return pd.DataFrame(rows, columns=[field.split()[0] for field in STEPS.split(", ")[1:]])


def audit(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Every step of every order of the filters, for each part.

    ``counts`` has a row for each ``part`` and set of ``failed`` filters (bit
    0 is the first filter), as ``failure_counts`` gives them.  Per step:
    documents ``kept`` after it and ``removed`` by it, those that fail its
    filter but were ``redundant`` (removed earlier), those that fail no other
    filter (``unique_fails``), good and toxic ones removed, and ``shapley``:
    what the filter removes, summed over all orders.  An empty table gives
    no rows.
    """
    def steps(part: pd.DataFrame) -> pd.DataFrame:
        rows = order_steps(filters, part["failed"].to_numpy(), part[["documents", "good", "toxic"]].to_numpy())
        rows.insert(0, "part", part["part"].iloc[0])
        return rows

    # a group holds one row for each set of filters at most
    return counts.groupBy("part").applyInPandas(steps, STEPS)

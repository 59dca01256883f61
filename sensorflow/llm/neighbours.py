"""Nearest neighbours by largest inner product, with collision counting.

Rows and queries meet in blocks.  A block projects its rows on random lines
and keeps each projection as one sorted array.  A query opens a window around
its own projection in every array and counts how many windows hold a row.
Rows that collide often enough are compared exactly; the windows widen until
enough neighbours lie within the radius that they stand for.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINES = 60
WIDENING = 1.12
PROBES = 32
#: A row at the radius falls into a window with probability 0.683.  The
#: threshold lies one standard deviation below the expected collisions.
THRESHOLD = math.floor(LINES * 0.683 - math.sqrt(LINES * 0.683 * 0.317))

RESULT = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """Neither null nor zero, without null or non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


class SortedProjections:
    """A block of vectors, found through windows on random lines.

    Vectors are scaled to length one at most and get one more component that
    makes it exactly one, so the nearest are those of largest inner product.
    """

    def __init__(self, vectors: np.ndarray, count: int, seed: int = 5):
        self.vectors = vectors
        scaled = vectors / np.linalg.norm(vectors, axis=1).max()
        rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(1)))
        self.lines = np.random.default_rng(seed).normal(size=(vectors.shape[1] + 1, LINES))
        projected = np.column_stack([scaled, rest]) @ self.lines
        self.order = np.argsort(projected, axis=0).T.copy()
        self.sorted = np.take_along_axis(projected.T, self.order, axis=1)
        self.scale = np.linalg.norm(vectors, axis=1).max()
        self.count = min(count, len(vectors))
        # windows open at the radius that holds enough neighbours for most rows
        probes = scaled[:: max(1, len(scaled) // PROBES)]
        probes = probes / np.linalg.norm(probes, axis=1)[:, None]
        best = -np.partition(-(probes @ scaled.T), self.count - 1, axis=1)[:, self.count - 1]
        self.first_radius = float(np.sqrt(np.maximum(1e-3, 2 - 2 * np.median(best))))

    def nearest(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows compared with the query, among them the nearest, and their inner
        products."""
        length = np.linalg.norm(query)
        centre = query / length @ self.lines[:-1]
        hits = np.zeros(len(self.vectors), np.int64)
        score = np.full(len(self.vectors), -np.inf)
        low = high = np.array([np.searchsorted(line, at) for line, at in zip(self.sorted, centre)])
        radius = self.first_radius
        while True:
            wider = [np.searchsorted(line, (at - radius, at + radius)) for line, at in zip(self.sorted, centre)]
            left, right = np.array(wider).T
            left, right = np.minimum(left, low), np.maximum(right, high)
            fresh = [part for line, a, b, c, d in zip(self.order, left, low, high, right)
                     for part in (line[a:b], line[c:d])]
            hits += np.bincount(np.concatenate(fresh), minlength=len(hits))
            low, high = left, right
            # no two vectors of length one are further apart than 2
            found = np.flatnonzero((hits >= (THRESHOLD if radius < 2 else 0)) & (score == -np.inf))
            score[found] = self.vectors[found] @ query
            within = 2 - 2 * score / (self.scale * length) <= radius**2
            if within.sum() >= self.count or radius >= 2:
                rows = np.flatnonzero(score > -np.inf)
                return rows, score[rows]
            radius *= WIDENING


def _matrix(table: pa.Table) -> np.ndarray:
    lists = table.column("vector").combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 20, block_rows: int = 20_000,
            block_queries: int = 4_000) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``count``
    nearest rows, or of all if there are fewer.

    Both tables have ``vec_id`` and ``embedding``.  A row never finds its own
    id.  The score is the inner product in double precision; ties go to the
    smaller id.  Rows that are not ``usable`` or have no id take no part, nor
    do vectors of another length than the query's.
    """
    def prepared(table: DataFrame) -> DataFrame:
        return (table.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
                .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"),
                        F.size("embedding").alias("width")))

    def blocks(table: DataFrame, rows: int) -> int:
        return max(1, math.ceil(table.count() / rows))

    row_blocks, query_blocks = blocks(vectors, block_rows), blocks(queries, block_queries)

    def everywhere(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    rows = (prepared(vectors).withColumn("row_block", F.pmod(F.xxhash64("vec_id"), F.lit(row_blocks)).cast("int"))
            .withColumn("query_block", everywhere(query_blocks)))
    asked = (prepared(queries).withColumn("query_block", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int"))
             .withColumn("row_block", everywhere(row_blocks)))

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        result = []
        if len(rows) and len(asked):
            ids, block = rows.column("vec_id").to_numpy(), SortedProjections(_matrix(rows), count + 1)
            for own, query in zip(asked.column("vec_id").to_numpy(), _matrix(asked)):
                found, score = block.nearest(query)
                other = ids[found] != own
                found, score = ids[found[other]], score[other]
                best = np.lexsort((found, -score))[:count]
                result.append((np.full(len(best), own), found[best], score[best]))
        columns = [np.concatenate(parts) for parts in zip(*result)] or [np.zeros(0)] * 3
        return pa.table([pa.array(values, kind) for values, kind in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        names=["query_id", "vec_id", "score"])

    keys = ("width", "row_block", "query_block")
    found = rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, RESULT)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", place).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))

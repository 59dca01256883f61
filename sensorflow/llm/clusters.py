"""Cluster vectors around centroids, with a pivot table that saves distances.

The distances of every vector to a few fixed pivots are stored once.  In each
round, the difference between a vector's and a centroid's distance to a pivot
bounds the distance between the two from below (triangle inequality).  Only
centroids whose bound allows them to be the nearest are compared with the
vector, exactly and in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.totals import settled
from sensorflow.session import scratch_path

PIVOTS = 12
#: Components up to this size leave room for squared distances in 64 bits.
LARGEST = 2**27


def whole_numbers(vector: Column, scale: int) -> Column:
    """Components as ``floor(scale * x)``, with ``x`` in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def _matrix(lists: pa.ListArray, width: int, kind: type) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(-1, width)


def _squared(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer rows to a point."""
    apart = rows - point
    return np.einsum("ij,ij->i", apart, apart)


def _to_pivots(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.column_stack([_squared(rows, pivot) for pivot in pivots]).astype(np.float64))


def nearest_centroid(rows: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
                     pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each row's nearest centroid (ties: the
    smaller number)."""
    far = _to_pivots(centroids, pivots)
    bound = np.zeros((len(rows), len(centroids)))
    for mine, theirs in zip(to_pivots.T, far.T):
        # the slack exceeds what rounding two square roots can add
        slack = 1e-12 * (mine[:, None] + theirs)
        np.maximum(bound, np.abs(mine[:, None] - theirs) - slack, out=bound)
    first = bound.argmin(1)
    apart = rows - centroids[first]
    limit = np.einsum("ij,ij->i", apart, apart)
    possible = bound <= np.sqrt(limit.astype(np.float64))[:, None] * (1 + 1e-12)
    best, cluster = np.full(len(rows), np.iinfo(np.int64).max), np.zeros(len(rows), np.int32)
    for number, centroid in enumerate(centroids):
        near = np.flatnonzero(possible[:, number])
        distance = _squared(rows[near], centroid)
        closer = distance < best[near]
        best[near[closer]], cluster[near[closer]] = distance[closer], number
    return cluster, best


def pivot_table(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add ``to_pivots``, each vector's distances to the pivots."""
    width = pivots.shape[1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = _to_pivots(_matrix(batch.column("numbers"), width, np.int64), pivots)
            bounds = np.arange(len(far) + 1, dtype=np.int32) * len(pivots)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(bounds, far.ravel())], ["vec_id", "numbers", "to_pivots"])

    return vectors.mapInArrow(measure, "vec_id long, numbers array<long>, to_pivots array<double>")


def _assigned(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest_centroid(
                _matrix(batch.column("numbers"), centroids.shape[1], np.int64),
                _matrix(batch.column("to_pivots"), len(pivots), np.float64), centroids, pivots)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    return table.mapInArrow(assign, "vec_id long, cluster int, distance long")


def _moved(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each centroid's next place: the exact mean of its vectors, rounded down."""
    width = centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # one row for each cluster and batch, not for each vector
        for batch in batches:
            rows = _matrix(batch.column("numbers"), width, np.int64)
            cluster, _ = nearest_centroid(
                rows, _matrix(batch.column("to_pivots"), len(pivots), np.float64), centroids, pivots)
            order = np.argsort(cluster, kind="stable")
            found, start, count = np.unique(cluster[order], return_index=True, return_counts=True)
            sums = np.add.reduceat(rows[order], start, axis=0)
            bounds = np.arange(len(found) + 1, dtype=np.int32) * width
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), pa.array(count), pa.ListArray.from_arrays(bounds, sums.ravel())],
                ["cluster", "vectors", "sums"])

    # at most one row for each cluster and component reaches the driver
    total = F.sum(F.col("part").cast("decimal(38,0)"))
    sums = (table.mapInArrow(add_up, "cluster int, vectors long, sums array<long>")
            .select("cluster", "vectors", F.posexplode("sums").alias("at", "part"))
            .groupBy("cluster", "at").agg(total.alias("total"), F.sum("vectors").alias("vectors")))
    moved = centroids.copy()
    for row in sums.collect():
        moved[row.cluster, row.at] = int(row.total) // row.vectors
    return moved


def cluster(vectors: DataFrame, clusters: int = 40, rounds: int = 5, width: int = 64, scale: int = 256,
            seed: int = 2) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia``
    and ``centroid_sha256`` of every usable vector.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    A vector is usable if it has ``width`` components, all finite, that stay
    below 2**27 when scaled.  Everything is computed in whole numbers, so
    reruns agree on any cluster.  The centroids start as the vectors whose
    hashed ids come first; those without vectors stay where they are.  With
    fewer vectors than ``clusters``, each is a centroid.  Repeated ids are
    vectors of their own, null ids start no centroid unless ids run out, and
    an empty table gives no rows.
    """
    spark, numbers = vectors.sparkSession, F.col("embedding")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    usable = (vectors.where((F.size(numbers) == width) & finite)
              .select(F.col("vec_id").cast("long"), whole_numbers(numbers, scale).alias("numbers")))
    first = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    start = usable.orderBy(first.asc_nulls_last(), "numbers").limit(clusters).collect()
    if not start:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid_sha256 string")
    centroids = np.array([row.numbers for row in start], np.int64)
    pivots, path = centroids[:PIVOTS], scratch_path(spark, "pivots")
    pivot_table(usable, pivots).write.parquet(path)
    table = spark.read.parquet(path)
    for _ in range(rounds):
        centroids = _moved(table, centroids, pivots)
    assigned = settled(_assigned(table, centroids, pivots))
    digests = [(number, hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
               for number, centroid in enumerate(centroids.tolist())]
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # one row for each cluster
    found = (inertia.join(inertia.agg(F.sum("cluster_inertia").alias("inertia")))
             .join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster"))
    return assigned.join(F.broadcast(found), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

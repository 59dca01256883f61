"""Clusters against plain rounds over all centroids in Python integers."""

import hashlib
import math
import random

import pytest

from sensorflow.llm import clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def expected(vectors, count, rounds, scale):
    rows = {n: [math.floor(scale * x) for x in vector] for n, vector in vectors}
    order = sorted(rows, key=lambda n: hashlib.sha256(f"2:{n}".encode()).hexdigest())
    centroids = [rows[n] for n in order[:count]]

    def nearest(row):
        return min((sum((a - b) ** 2 for a, b in zip(row, centroid)), at) for at, centroid in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for row in rows.values():
            members[nearest(row)[1]].append(row)
        centroids = [[sum(column) // len(mine) for column in zip(*mine)] if mine else old
                     for mine, old in zip(members, centroids)]
    placed = {n: nearest(row) for n, row in rows.items()}
    inertia = [sum(distance for distance, at in placed.values() if at == mine) for mine in range(len(centroids))]
    return sorted((n, at, distance, inertia[at], sum(inertia), hashlib.sha256(
        ",".join(map(str, centroids[at])).encode()).hexdigest()) for n, (distance, at) in placed.items())


@pytest.mark.parametrize("spread", [0.01, 1.0, 3000.0])
def test_equals_plain_rounds(spark, spread):
    pick = random.Random(7)
    centres = [[pick.gauss(0, spread) for _ in range(6)] for _ in range(9)]
    # multiples of 1/64 are exact in single precision; some vectors are equal
    vectors = [(n, [round(64 * (x + pick.gauss(0, spread / 3))) / 64 for x in pick.choice(centres)]) for n in range(400)]
    vectors += [(n + 1000, vectors[0][1]) for n in range(40)]
    table = spark.createDataFrame([(*row, "clash") for row in vectors], SCHEMA).repartition(5)
    found = clusters.cluster(table, clusters=12, rounds=4, width=6)
    assert sorted(map(tuple, found.collect())) == expected(vectors, 12, 4, 256)


def test_odd_vectors(spark):
    odd = [(1, None), (2, []), (3, [1.0]), (4, [1.0, None]), (5, [1.0, math.nan]), (6, [math.inf, 1.0]), (7, [1e30, 1.0])]
    good = [(8, [0.5, -0.5]), (8, [0.5, -0.5]), (None, [9.0, 9.0]), (10, [-0.001, 0.0])]
    table = spark.createDataFrame([(*row, "clash") for row in odd + good], SCHEMA)
    found = clusters.cluster(table, clusters=3, width=2).collect()
    assert sorted(str(row.vec_id) for row in found) == ["10", "8", "8", "None"]
    assert clusters.cluster(spark.createDataFrame(odd, "vec_id long, embedding array<float>"), width=2).count() == 0

"""Clusters against an exact computation with Python's own numbers."""

import hashlib
import math
import random

import numpy as np

from lakeforge.llm.bisectors import Bisectors, cluster_vectors

SCHEMA = "vec_id LONG, embedding ARRAY<FLOAT>, cluster STRING, x STRING"


def expected(rows, k, rounds, size):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, vs in groups.items():
            centroids[n] = [sum(column) // len(vs) for column in zip(*vs)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    total = sum(d for _, _, d in found)
    return sorted((i, n, d, sum(x for _, m, x in found if m == n), total, hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest())
                  for i, n, d in found)


def test_clusters_equal_exact_computation(spark):
    rng = random.Random(3)
    # Eighths make many ties; some rows are equal, empty, null or not finite.
    rows = [(i, [float(rng.randrange(-3, 4)) / 8 for _ in range(4)]) for i in range(400)]
    rows += [(400 + i, rows[7][1]) for i in range(150)]
    rows += [(900, None), (901, [0.5] * 3), (902, []), (903, [float("nan")] * 4), (904, [float("inf"), 0.0, 0.0, 0.0]), (905, [None, 0.0, 0.0, 0.0])]
    table = spark.createDataFrame([(i, v, "c", "y") for i, v in rows], SCHEMA).repartition(5)
    for k, rounds in ((12, 5), (1, 2)):
        found = sorted(tuple(r) for r in cluster_vectors(table, k, rounds, 4).collect())
        assert found == expected(rows, k, rounds, 4)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 4, "c", "y"), (1, [0.5] * 4, "c", "y"), (2, [-0.5] * 4, "c", "y")], SCHEMA)
    assert sorted((r.vec_id, r.distance) for r in cluster_vectors(table, 40, 5, 4).collect()) == [(1, 0), (1, 0), (2, 0)]
    assert cluster_vectors(table.limit(0), 40, 5, 4).count() == cluster_vectors(table, 40, 5, 64).count() == 0


def test_large_components_stay_exact():
    centroids = np.array([[1 << 27, 0], [(1 << 27) - 1, 0], [-(1 << 27), 1]])
    x = np.array([[1 << 27, 5], [(1 << 27) - 1, 5], [-(1 << 27), -5]])
    assert Bisectors(centroids).nearest(x).tolist() == [0, 1, 2]

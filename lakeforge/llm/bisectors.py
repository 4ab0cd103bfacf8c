"""Centroid clustering in whole numbers, with a tournament of bisecting planes for each vector."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.storage import written

#: Scaled components beyond this can't be squared and added up in 64 bits.
LARGEST = 1 << 27


class Bisectors:
    """The planes halfway between each two of the centroids.

    A vector x is nearer to centroid b than to a if ``x . 2 (b - a) > |b|^2 - |a|^2``. Normals and
    thresholds are computed once, so that each of the k - 1 matches which leave one centroid is one
    product and one comparison.
    """

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids.astype(np.int64)
        squares = (self.centroids**2).sum(axis=1)
        self.normals = 2 * (self.centroids[None, :] - self.centroids[:, None])
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, x: np.ndarray) -> np.ndarray:
        """The number of the nearest centroid for each row of ``x``; of equally near ones the smallest."""
        # Doubles hold these sums exactly, and multiply faster, as long as they stay below 2 ** 53.
        exact = x.shape[1] * float(np.abs(x).max(initial=0)) * float(np.abs(self.normals).max(initial=0)) < 2**53
        kind = np.float64 if exact else np.int64
        rows, normals = x.astype(kind), self.normals.astype(kind)
        best = np.zeros(len(x), np.int64)
        for other in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", rows, normals[best, other]) - self.thresholds[best, other]
            best[side > 0] = other
        return best

    def distances(self, x: np.ndarray, cluster: np.ndarray) -> np.ndarray:
        return ((x - self.centroids[cluster]) ** 2).sum(axis=1)


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _sums(vectors: DataFrame, size: int, bisectors: Bisectors) -> list:
    """Number of vectors and sum of each component by cluster: one row per cluster and task before the shuffle."""
    names = [f"s{i}" for i in range(size)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(bisectors.centroids), np.int64), np.zeros(bisectors.centroids.shape, np.int64)
        for batch in batches:
            x = _matrix(batch, size)
            cluster = bisectors.nearest(x)
            counts += np.bincount(cluster, minlength=len(counts))
            np.add.at(sums, cluster, x)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts), *map(pa.array, sums.T)], names=["cluster", "n", *names])

    found = vectors.select("x").mapInArrow(add_up, ", ".join(f"{name} long" for name in ["cluster", "n", *names]))
    # Decimals, since sums over all vectors may pass 64 bits.
    return found.groupBy("cluster").agg(F.sum("n").alias("n"), *[F.sum(F.col(x).cast("decimal(20,0)")).alias(x) for x in names]).collect()


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` for each clustered vector.

    Clustered are the rows whose ``embedding`` has ``size`` components, none null or non-finite; each component counts as
    ``floor(scale * component)``. Left out, too, are vectors with a component beyond 2**27 after scaling, whose
    distances 64 bits can't hold. The first centroids are the ``k`` vectors with the smallest hashes of seed and id
    (all, if there are fewer; rows with equal ids in the order of their components). In each round every vector goes to its
    nearest centroid, the smaller number winning ties, and every centroid that has vectors moves to the
    floor of their mean. All arithmetic is exact, so neither partitions nor repeated tasks change a result.
    Repeated rows count each time, a null id is kept, other columns are left out, and an empty table gives no rows.

    Only ``k`` rows of sums reach Spark's driver in a round.
    """
    number = F.col("embedding").cast("array<double>")
    whole = F.transform(number, lambda v: F.floor(v * F.lit(float(scale))))
    usable = (F.size("embedding") == size) & F.forall(number, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) <= LARGEST / scale))
    kept = written(vectors.filter(usable).select("vec_id", whole.alias("x")), "vectors")
    first = kept.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256), "x").limit(k).collect()
    centroids = np.array([row["x"] for row in first], np.int64).reshape(-1, size)
    for _ in range(rounds if len(first) else 0):
        for row in _sums(kept, size, Bisectors(centroids)):
            if row["n"]:
                centroids[row["cluster"]] = [int(total) // row["n"] for total in row[2:]]
    bisectors = Bisectors(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, size)
            cluster = bisectors.nearest(x)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(bisectors.distances(x, cluster))],
                                             names=["vec_id", "cluster", "distance"])

    assigned = written(kept.mapInArrow(assign, f"vec_id {kept.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"), "clusters")
    inertia = {row["cluster"]: int(row["inertia"]) for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = [(i, inertia[i], sum(inertia.values()), hashlib.sha256(",".join(map(str, row.tolist())).encode()).hexdigest())
             for i, row in enumerate(centroids) if i in inertia]
    about = vectors.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

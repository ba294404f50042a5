"""Clustering of embeddings around moving centroids, in exact integer arithmetic.

Every vector keeps its distances to a few fixed pivots. Ptolemy's inequality on two pivots p and s,
``d(x, c) >= |d(x, p) d(c, s) - d(x, s) d(c, p)| / d(p, s)``, then gives a lower bound of its distance to
any centroid c, in every round, without touching its components. Only centroids whose bound does not
exceed the best distance found so far are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versionwatch.session import checkpointed

LARGEST = 1 << 27  # components are held within this, so that squared distances fit in 64 bits
PIVOTS = 6
SLACK = 1e-12  # relative; far above the rounding of a bound, which is made of about ten operations


def finite(vector: str, dimensions: int | None = None) -> Column:
    """Whether a vector has only finite components, and ``dimensions`` of them if given; never NULL."""
    plain = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(plain & (F.size(vector) == dimensions if dimensions is not None else F.lit(True)), F.lit(False))


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of ``a`` and ``b`` (or one row)."""
    return ((a - b) ** 2).sum(axis=-1)


@dataclass(frozen=True)
class Pivots:
    """Fixed points of reference, as rows, and the pairs of them that give bounds."""

    points: np.ndarray

    @classmethod
    def spread(cls, points: np.ndarray, number: int = PIVOTS) -> Pivots:
        """Up to ``number`` different rows of ``points``, each as far as possible from those before it."""
        chosen = points[:1]
        while len(chosen) < min(number, len(points)):
            gaps = np.min([squared(points, row) for row in chosen], axis=0)
            if gaps.max() == 0:
                break
            chosen = np.vstack([chosen, points[gaps.argmax()]])
        return cls(chosen)

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """The distance of every row of ``vectors`` to every pivot."""
        return np.sqrt(np.stack([squared(vectors, row) for row in self.points], axis=1).astype(float))

    def lower_bounds(self, to_pivots: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """For every vector and centroid a distance that the true one is never below.

        ``to_pivots`` are the vectors' distances to the pivots. Rounding can only lower a bound.
        """
        of_centroids = self.distances(centroids)
        bounds = np.zeros((len(to_pivots), len(centroids)))
        for p, s in combinations(range(len(self.points)), 2):
            one = to_pivots[:, p, None] * of_centroids[None, :, s]
            other = to_pivots[:, s, None] * of_centroids[None, :, p]
            gap = np.abs(one - other) - SLACK * (one + other)
            np.maximum(bounds, gap / np.sqrt(float(squared(self.points[p], self.points[s]))), out=bounds)
        return bounds * (1 - SLACK)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: Pivots) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each vector (the first of equals), its squared distance, and how many were compared."""
    bounds = pivots.lower_bounds(to_pivots, centroids)
    guess = bounds.argmin(axis=1)
    best = squared(vectors, centroids[guess])
    cluster, compared = guess.copy(), len(vectors)
    for number, centroid in enumerate(centroids):
        near = np.flatnonzero((bounds[:, number] ** 2 <= best) & (guess != number))
        found = squared(vectors[near], centroid)
        better = (found < best[near]) | ((found == best[near]) & (number < cluster[near]))
        best[near[better]], cluster[near[better]] = found[better], number
        compared += len(near)
    return cluster, best, compared


def _matrix(column: pa.ListArray, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _with_pivots(vectors: DataFrame, pivots: Pivots) -> DataFrame:
    """``vectors`` with their distances to the pivots, stored in the shared folder for all rounds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gaps = pivots.distances(_matrix(batch.column(1), np.int64)) if len(batch) else np.zeros((0, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(gaps), pa.list_(pa.float64()))], ["vec_id", "x", "to_pivots"])

    return checkpointed(vectors.mapInArrow(run, vectors.withColumn("to_pivots", F.array().cast("array<double>")).schema))


def _moved(stored: DataFrame, centroids: np.ndarray, pivots: Pivots) -> np.ndarray:
    """The centroids after one round: the floor of each cluster's mean, or unmoved without any vector.

    A task sends one sum per cluster and component; Spark adds them up.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), dtype=np.int64)
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column(0), np.int64)
                cluster, _, _ = nearest(x, _matrix(batch.column(1), float), centroids, pivots)
                np.add.at(sums, cluster, np.column_stack([x, np.ones(len(x), dtype=np.int64)]))
        cluster, place = np.nonzero(sums)
        columns = [pa.array(cluster), pa.array(place), pa.array(sums[cluster, place])]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "place", "part"])

    parts = stored.select("x", "to_pivots").mapInArrow(run, "cluster long, place long, part long")
    sums = np.zeros((len(centroids), centroids.shape[1] + 1), dtype=object)
    for row in parts.groupBy("cluster", "place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect():
        sums[row.cluster, row.place] = int(row.total)
    moved = [[total // row[-1] for total in row[:-1]] if row[-1] else old for row, old in zip(sums, centroids, strict=True)]
    return np.array(moved, dtype=np.int64)


def cluster_vectors(
    vectors: DataFrame, dimensions: int = 64, clusters: int = 16, rounds: int = 3, scale: int = 64, seed: str = "1"
) -> DataFrame:
    """The cluster of every vector of ``vectors`` (``vec_id, embedding``, others ignored).

    Returns ``vec_id, cluster, distance`` (squared), ``cluster_inertia, inertia`` (distances summed over
    the cluster and over all; NULL beyond 64 bits) and ``centroid`` (its final components). Components
    count as ``floor(scale * c)``, held within ``LARGEST``. Vectors that are NULL, of other length or hold a
    component that is NULL or not finite are left out; repeated rows count each. The centroids start as the
    vectors with the smallest SHA-256 of seed and id (a missing id last; equal ids by their components),
    so fewer vectors than ``clusters`` make fewer clusters, and an empty table gives an empty one.
    """
    whole = F.transform("embedding", lambda c: F.floor(F.greatest(F.least(c.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    rows = vectors.filter(finite("embedding", dimensions)).select("vec_id", whole.alias("x"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "x").limit(clusters).collect()
    centroids = np.array([row.x for row in first], dtype=np.int64).reshape(len(first), dimensions)
    result = "vec_id {}, cluster int, distance long".format(rows.schema["vec_id"].dataType.simpleString())
    if not first:
        empty = rows.sparkSession.createDataFrame([], result)
        return empty.selectExpr("*", "0L cluster_inertia", "0L inertia", "array(0L) centroid")
    pivots = Pivots.spread(centroids)
    stored = _with_pivots(rows, pivots)
    for _ in range(rounds):
        centroids = _moved(stored, centroids, pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cluster, distance, _ = nearest(_matrix(batch.column(1), np.int64), _matrix(batch.column(2), float), centroids, pivots)
                columns = [batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    assigned = checkpointed(stored.mapInArrow(run, result))
    sums = {row.cluster: int(row.total) for row in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    fitting = lambda total: F.lit(total if total < 1 << 63 else None).cast("long")
    of_cluster = F.array(*[F.struct(fitting(sums.get(i, 0)).alias("cluster_inertia"), F.lit(row).alias("centroid")) for i, row in enumerate(centroids.tolist())])
    own = F.get(of_cluster, F.col("cluster"))
    return assigned.select("*", own["cluster_inertia"].alias("cluster_inertia"), fitting(sum(sums.values())).alias("inertia"), own["centroid"].alias("centroid"))


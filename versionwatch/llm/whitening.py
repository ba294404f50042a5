"""Whitening of embeddings: the leading components of their covariance, each scaled to variance one.

Components of the vectors count as integers. Spark adds up the products of the centred vectors exactly,
whatever the order, so the covariance has no rounding and reruns agree. Its largest eigenvalues come from
contour integration (``feast``) on the driver, which holds one square matrix of the vectors' dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versionwatch.llm.centroids import finite
from versionwatch.llm.feast import largest_eigenpairs
from versionwatch.session import checkpointed

LARGEST = 1 << 40  # scaled components are held within this


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _exact(values: np.ndarray, terms: int) -> np.ndarray:
    """``values`` in a form in which sums of ``terms`` products of two of them can't overflow."""
    largest = int(np.abs(values).max(initial=0))
    return values if largest**2 * terms < 1 << 62 else values.astype(object)


def _added(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], cells: int) -> list[int]:
    """The exact sum of ``measure`` (an array of ``cells`` integers for a block of vectors) over all of ``vectors``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, dtype=object)
        for batch in batches:
            if len(batch):
                total = total + measure(_matrix(batch.column(0))).ravel()
        part = pa.array([int(value) for value in total], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(cells)), part], ["cell", "part"])

    parts = vectors.select("x").mapInArrow(run, "cell long, part decimal(38,0)")
    found = {row.cell: int(row.total) for row in parts.groupBy("cell").agg(F.sum("part").alias("total")).collect()}
    return [found.get(cell, 0) for cell in range(cells)]


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with the per-dimension sums ``sums``; ``weights`` has a column per component."""

    n: int
    sums: list[int]
    weights: np.ndarray
    explained: list[float]  # share of the whole variance, per component
    identity_error: float  # largest entry by which the covariance of the whitened vectors misses the identity

    def centre(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The mean as whole numbers, and what is left of it: as a fraction, and times ``n``."""
        whole = [round(Fraction(total, self.n)) for total in self.sums]
        left = [total - self.n * part for total, part in zip(self.sums, whole, strict=True)]
        return np.array(whole), np.array([value / self.n for value in left]), np.array(left)


def fit(vectors: DataFrame, dimensions: int, components: int) -> Whitening | None:
    """The whitening of the distinct rows of ``vectors`` (``x``, an array of longs); ``None`` without any."""
    distinct = checkpointed(vectors.select("x").distinct())
    n = distinct.count()
    if not n:
        return None
    sums = _added(distinct, lambda x: _exact(x, len(x)).sum(axis=0), dimensions)
    centre, _, left = Whitening(n, sums, np.zeros((0, 0)), [], 0.0).centre()

    def products(x: np.ndarray) -> np.ndarray:
        y = _exact(x - centre, len(x))
        return y.T @ y

    cells = _added(distinct, products, dimensions * dimensions)
    # The centre is less than one away from the mean; the rest of the mean is taken out here, exactly.
    pairs = ((int(a), int(b)) for a in left for b in left)
    covariance = np.array([float(Fraction(n * cell - a * b, n * n)) for cell, (a, b) in zip(cells, pairs, strict=True)])
    covariance = covariance.reshape(dimensions, dimensions)
    values, directions = largest_eigenpairs(covariance, components)
    weights = directions / np.sqrt(values)
    error = np.abs(weights.T @ covariance @ weights - np.eye(len(values))).max(initial=0.0)
    return Whitening(n, sums, weights, [float(v / np.trace(covariance)) for v in values], float(error))


def scaled(vector: str, scale: int, offset: int) -> Column:
    """``floor(scale * c) + offset`` of every component, held within ``LARGEST``."""
    limit = F.lit(float(LARGEST))
    return F.transform(vector, lambda c: F.floor(F.greatest(F.least(c.cast("double") * scale, limit), -limit)) + F.lit(offset).cast("long"))


def whiten(vectors: DataFrame, components: int = 16, scale: int = 64, offset: int = 0) -> DataFrame:
    """The leading components of every vector of ``vectors`` (``vec_id, embedding``, others ignored).

    One row per vector and component: ``vec_id, component`` (from 1), ``n`` (distinct vectors), ``deviation``
    (squared distance from the mean times ``n`` squared; NULL beyond 64 bits), ``whitened``, ``explained`` and
    ``identity_error``. Vectors that are NULL or hold a component that is NULL or not finite are left
    out, and so are those of another length than most have (the longer of equals). The covariance counts
    repeated vectors once, but each row gets its result. Directions without variance have no component, so
    equal vectors, a single one or none give no rows.
    """
    rows = vectors.filter(finite("embedding") & (F.size("embedding") > 0)).select("vec_id", scaled("embedding", scale, offset).alias("x"))
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).limit(1).collect()
    dimensions = lengths[0].length if lengths else 0
    rows = rows.filter(F.size("x") == dimensions)
    model = fit(rows, dimensions, components) if lengths else None
    found = model.explained if model else []
    schema = "vec_id {}, deviation long, whitened array<double>".format(rows.schema["vec_id"].dataType.simpleString())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, fraction, left = model.centre()
        for batch in batches:
            if not len(batch):
                continue
            y = _matrix(batch.column(1)) - centre
            gaps = _exact(y.astype(object) * model.n - left if np.abs(y).max() * float(model.n) > 1 << 60 else y * model.n - left, dimensions)
            deviation = [value if value < 1 << 63 else None for value in (gaps**2).sum(axis=1).tolist()]
            whitened = pa.array(list((y - fraction) @ model.weights), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(deviation, pa.int64()), whitened], ["vec_id", "deviation", "whitened"])

    if found:
        results = rows.mapInArrow(run, schema)
    else:
        results = rows.sparkSession.createDataFrame([], schema)
    spread = results.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return spread.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*map(F.lit, found)).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )

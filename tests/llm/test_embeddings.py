"""Whitening and clustering of embeddings against dense linear algebra and brute force."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from versionwatch.llm import centroids, feast, queries, whitening

SCHEMA = "vec_id long, embedding array<float>, x string, cluster int, n int"


def _rows(dimensions: int, number: int = 300) -> list[tuple]:
    """Made-up vectors in a few heaps, with repeated rows, a huge component and unusable vectors."""
    rng = np.random.default_rng(4)
    heaps = rng.normal(size=(5, dimensions))
    vectors = [(heaps[i % 5] + rng.normal(scale=0.2, size=dimensions)).astype("float32").tolist() for i in range(number)]
    rows = list(enumerate(vectors)) + [(i, vectors[7]) for i in range(1000, 1100)] + [(3, vectors[3])] * 2 + [(None, vectors[9])]
    for bad in (None, [], [1.0] * (dimensions - 1), [None] * dimensions, [math.nan] * dimensions, [math.inf, *vectors[0][1:]]):
        rows.append((len(rows) + 5000, bad))
    return [(i, v, "a", 1, 2) for i, v in rows]


def _usable(rows: list[tuple], dimensions: int) -> list[tuple]:
    plain = lambda v: v is not None and len(v) == dimensions and all(c is not None and math.isfinite(c) for c in v)
    return [(r[0], [math.floor(64 * float(c)) for c in r[1]]) for r in rows if plain(r[1])]


def _brute_clusters(rows: list[tuple[int, list[int]]], clusters: int, rounds: int) -> Counter:
    order = lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1])
    middle = [x for _, x in sorted(rows, key=order)[:clusters]]
    gap = lambda a, b: sum((p - q) ** 2 for p, q in zip(a, b, strict=True))
    assign = lambda: [min((gap(x, c), number) for number, c in enumerate(middle)) for _, x in rows]
    for _ in range(rounds):
        own = assign()
        for number in range(len(middle)):
            members = [x for (_, x), (_, k) in zip(rows, own, strict=True) if k == number]
            if members:
                middle[number] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    own = assign()
    inertia = Counter()
    for d, k in own:
        inertia[k] += d
    return Counter((i, k, d, inertia[k], inertia.total(), tuple(middle[k])) for (i, _), (d, k) in zip(rows, own, strict=True))


@pytest.mark.parametrize("clusters", [16, 3, 1000])
def test_clusters_match_brute_force(spark, clusters):
    rows = _rows(8, 60)
    found = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4), 8, clusters, 3).collect()
    assert Counter((*r[:5], tuple(r.centroid)) for r in found) == _brute_clusters(_usable(rows, 8), clusters, 3)


def test_equal_vectors_and_huge_components(spark):
    rows = [(i, [1e30 if i == 5 else 0.5] * 4) for i in range(9)]
    found = centroids.cluster_vectors(spark.createDataFrame(rows, "vec_id int, embedding array<double>"), 4, 2, 2).collect()
    assert len(found) == 9 and all(r.distance >= 0 for r in found)


def test_bounds_never_exceed_the_distance_and_spare_comparisons():
    rng = np.random.default_rng(1)
    heaps = rng.integers(-4000, 4000, (16, 32))
    vectors = heaps[rng.integers(0, 16, 5000)] + rng.integers(-30, 30, (5000, 32))
    pivots = centroids.Pivots.spread(heaps)
    moved = heaps + rng.integers(-3, 3, heaps.shape)
    true = np.stack([centroids.squared(vectors, c) for c in moved], axis=1)
    assert (pivots.lower_bounds(pivots.distances(vectors), moved) ** 2 <= true).all()
    cluster, distance, compared = centroids.nearest(vectors, pivots.distances(vectors), moved, pivots)
    assert (cluster == true.argmin(axis=1)).all() and (distance == true.min(axis=1)).all()
    assert compared < 0.2 * true.size


@pytest.mark.parametrize("values", [[3.0] * 40, np.arange(40.0), 0.5 ** np.arange(40), [9] * 7 + [8] * 12 + [1] * 21, [5, 4, 1e-6] + [0] * 37, [0] * 40, [2]])
def test_largest_eigenpairs(values):
    values = np.array(values, dtype=float)
    basis, _ = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values), len(values))))
    matrix = basis * values @ basis.T
    found, vectors = feast.largest_eigenpairs(matrix, 16)
    expected = np.sort(values)[::-1][:16]
    np.testing.assert_allclose(found, expected[expected > 0], rtol=1e-9)
    np.testing.assert_allclose(matrix @ vectors, vectors * found, atol=1e-13 * max(1, values.max()))
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-9)


def _check_whitened(found: list, rows: list[tuple[int, list[int]]], offset: int, components: int) -> None:
    fit = np.unique([x for _, x in rows], axis=0)
    n, sums = len(fit), [sum(column) + len(fit) * offset for column in fit.T.tolist()]
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    results: dict = {}
    for row in found:
        assert row.n == n and abs(row.identity_error) < 1e-9
        assert row.explained == pytest.approx(values[row.component - 1] / np.trace(np.cov(fit.T, bias=True)))
        results.setdefault(row.vec_id, {}).setdefault(row.component, []).append((row.deviation, row.whitened))
    ids = Counter(i for i, _ in rows)
    assert {i: [len(v) for _, v in sorted(r.items())] for i, r in results.items()} == {i: [k] * components for i, k in ids.items()}
    for i, x in rows:
        deviation = sum((n * (c + offset) - s) ** 2 for c, s in zip(x, sums, strict=True))
        expected = (np.array(x) - fit.mean(axis=0)) @ directions / np.sqrt(values)
        assert {d for r in results[i].values() for d, _ in r} == {deviation}
        np.testing.assert_allclose([abs(results[i][k + 1][0][1]) for k in range(components)], abs(expected), atol=1e-8)


def test_whitening_matches_dense_algebra(spark):
    rows = _rows(12)
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(4), 5, 64, 1_000_000).collect()
    _check_whitened(found, _usable(rows, 12), 1_000_000, 5)


def test_whitening_without_variance(spark):
    frame = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert whitening.whiten(frame([])).collect() == []
    assert whitening.whiten(frame([(1, None), (2, [])])).collect() == []
    assert whitening.whiten(frame([(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect() == []
    line = whitening.whiten(frame([(i, [float(i), 2.0 * i, 1e30]) for i in range(4)])).collect()
    assert [r.component for r in line] == [1] * 4 and line[0].explained == pytest.approx(1)


def test_stored_embeddings(spark, data_dir):
    rows = [tuple(r)[:2] for r in queries.read(spark, data_dir, "embeddings").select("vec_id", "embedding").collect()]
    usable = _usable(rows, 64)
    _check_whitened(queries.whitened_embeddings(spark, data_dir).collect(), usable, 1_000_000, 16)
    sha = lambda centroid: hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
    expected = {row[0]: (*row[1:5], sha(row[5])) for row in _brute_clusters(usable, 16, 3)}
    assert {r.vec_id: tuple(r)[1:] for r in queries.embedding_clusters(spark, data_dir).collect()} == expected


def test_clusters_of_nothing(spark):
    assert centroids.cluster_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")).collect() == []

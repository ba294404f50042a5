"""The largest eigenvalues of a symmetric matrix by contour integration (the FEAST method).

A contour around an interval of the real line, with the shifted systems ``(z I - V) X = Y`` solved at a few
points of it, projects any vectors onto the eigenvectors whose values lie inside. Rayleigh-Ritz extracts
these from the projected vectors, and the inertia of ``V - a I`` tells how many there must be.
"""

from __future__ import annotations

import numpy as np

POINTS = 8  # of the quadrature on the upper half of the contour
PASSES = 20
NOTHING = 1e-10
SPAN = 100


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix similar to ``matrix`` (Householder)."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size:
            v /= size
            rest = a[k + 1 :, k:]
            rest -= 2 * np.outer(v, v @ rest)
            rest = a[k:, k + 1 :]
            rest -= 2 * np.outer(rest @ v, v)
    return a.diagonal().copy(), a.diagonal(1) ** 2


def number_above(form: tuple[np.ndarray, np.ndarray], bound: float) -> int:
    """How many eigenvalues exceed ``bound``: the positive pivots of the shifted matrix (its inertia)."""
    count, pivot = 0, 1.0
    tiny = np.finfo(float).tiny ** 0.5
    for value, coupling in zip(form[0], np.append(0, form[1]), strict=True):
        pivot = value - bound - coupling / pivot
        pivot = pivot if abs(pivot) > tiny else -tiny
        count += pivot > 0
    return count


def _eigenvalue(form: tuple[np.ndarray, np.ndarray], place: int, low: float, high: float) -> float:
    """The eigenvalue number ``place`` from above (1 is the largest), to a thousandth of it, by bisection."""
    while high - low > 1e-3 * high:
        middle = (low + high) / 2
        low, high = (middle, high) if number_above(form, middle) >= place else (low, middle)
    return (low + high) / 2


def in_interval(matrix: np.ndarray, low: float, high: float, expected: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``expected`` eigenvalues between ``low`` and ``high``, falling, and their unit eigenvectors as columns."""
    n = len(matrix)
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(0.5j * np.pi * (1 - nodes))
    middle, radius = (low + high) / 2, (high - low) / 2
    y = np.random.default_rng(0).standard_normal((n, min(n, expected + expected // 2 + 4)))
    best, idle = (np.inf, None, None), 0
    for _ in range(PASSES):
        projected = np.zeros_like(y)
        for turn, weight in zip(turns, weights, strict=True):
            solved = np.linalg.solve((middle + radius * turn) * np.eye(n) - matrix, y)
            projected += 0.5 * weight * (radius * turn * solved).real
        basis, _ = np.linalg.qr(projected)
        values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
        y = basis @ mixed
        inside = np.flatnonzero((values > low) & (values < high))[::-1]
        if len(inside) != expected:
            continue
        error = np.abs(matrix @ y[:, inside] - y[:, inside] * values[inside]).max()
        if error < best[0]:
            best, idle = (error, values[inside], y[:, inside]), 0 if error < best[0] / 2 else idle + 1
        else:
            idle += 1
        if idle == 2:  # no longer gaining: rounding is all that is left
            break
    if best[1] is None:
        raise ArithmeticError(f"found other than {expected} eigenvalues between {low} and {high}")
    return best[1], best[2]


def largest_eigenpairs(matrix: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``number`` of the largest eigenvalues, falling, and their unit eigenvectors as columns.

    Eigenvalues below ``NOTHING`` of the largest row sum are taken for zero and left out. The largest entry
    of a vector is positive.
    """
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0))  # no eigenvalue is larger
    if not scale:
        return np.zeros(0), np.zeros((len(matrix), 0))
    scaled = matrix / scale
    form = tridiagonal(scaled)
    positive = number_above(form, NOTHING)
    rough = np.array([_eigenvalue(form, place, NOTHING, 1.01) for place in range(1, positive + 1)])
    steps = rough / np.append(rough[1:], NOTHING / 10)  # how far each value is above the next
    # Behind the wanted values the last contour ends at the widest step, so that it parts no close values.
    # Small values are lost within a wide contour, so each spans a factor of ``SPAN`` at most.
    wanted = min(number, positive)
    last = wanted - 1 + int(np.argmax(steps[wanted - 1 : 2 * wanted]))
    last = last if steps[last] > 1.01 else positive - 1
    parts, first, low = [], 0, np.inf
    while first <= last:
        near = first + np.flatnonzero(rough[first : last + 1] * SPAN > rough[first])
        end = last if near[-1] == last else near[np.argmax(steps[near])]
        low, high = rough[end] * (1 + 1 / steps[end]) / 2, min(low, 1.5 * rough[first])
        parts.append(in_interval(scaled, low, high, number_above(form, low) - number_above(form, high)))
        first = end + 1
    values = np.concatenate([part[0] for part in parts])[:number]
    vectors = np.hstack([part[1] for part in parts])[:, :number]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))])
    return values * scale, vectors * signs

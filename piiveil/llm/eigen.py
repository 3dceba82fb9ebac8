"""Leading eigenvectors of a symmetric matrix.

Householder reflections turn the matrix into a tridiagonal one. Bisection finds its
largest eigenvalues, guided by Sturm counts (how many eigenvalues lie above a value),
and inverse iteration finds a vector for each. Vectors of eigenvalues that lie close
together are made orthogonal to each other in every iteration.
"""

from __future__ import annotations

import numpy as np

CLUSTER = 1e-3
ITERATIONS = 6
EPS = np.finfo(np.float64).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and the orthogonal Q with ``matrix = Q T Q'``."""
    a, size = matrix.astype(np.float64, copy=True), len(matrix)
    turn = np.eye(size)
    for k in range(size - 2):
        below = a[k + 1:, k].copy()
        length = np.linalg.norm(below)
        if length == 0:
            continue
        below[0] += length if below[0] >= 0 else -length
        below /= np.linalg.norm(below)
        # (I - 2vv') A (I - 2vv') as one symmetric update of the rest of the matrix.
        rest = a[k + 1:, k + 1:]
        image = rest @ below
        image -= (below @ image) * below
        rest -= 2 * (np.outer(below, image) + np.outer(image, below))
        column = a[k + 1:, k] - 2 * below * (below @ a[k + 1:, k])
        a[k + 1:, k] = a[k, k + 1:] = column
        turn[:, k + 1:] -= 2 * np.outer(turn[:, k + 1:] @ below, below)
    return np.diag(a).copy(), np.diag(a, 1).copy(), turn


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling."""
    around = np.append(np.abs(off), 0) + np.append(0, np.abs(off))
    scale = max(np.max(np.abs(diagonal) + around), np.finfo(np.float64).tiny)
    low = np.full(count, np.min(diagonal - around) - EPS * scale)
    high = np.full(count, np.max(diagonal + around) + EPS * scale)
    tiny = EPS * EPS * scale
    squares = np.append(0, off * off)
    while np.any(high - low > 2 * EPS * np.maximum(np.abs(low), np.abs(high)) + tiny):
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            break
        above, pivot = np.zeros(count, np.int64), np.ones(count)
        for d, s in zip(diagonal, squares):
            pivot = d - middle - s / pivot
            pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
            above += pivot > 0
        more = above > np.arange(count)
        low, high = np.where(more, middle, low), np.where(more, high, middle)
    return (low + high) / 2


def _solve(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solve ``(T - shift) x = right`` by elimination with row exchanges."""
    size = len(diagonal)
    main, upper, second, x = diagonal - shift, np.append(off, 0.0), np.zeros(size), right.copy()
    for k in range(size - 1):
        lower = off[k]
        if abs(lower) > abs(main[k]):
            factor = main[k] / lower
            main[k], upper[k], main[k + 1], second[k], upper[k + 1] = (
                lower, main[k + 1], upper[k] - factor * main[k + 1], upper[k + 1], -factor * upper[k + 1])
            x[k], x[k + 1] = x[k + 1], x[k] - factor * x[k + 1]
        else:
            factor = lower / main[k] if main[k] else 0.0
            main[k + 1] -= factor * upper[k]
            x[k + 1] -= factor * x[k]
    main = np.where(np.abs(main) < tiny, tiny, main)
    for k in range(size - 1, -1, -1):
        x[k] -= (upper[k] * x[k + 1] if k + 1 < size else 0.0) + (second[k] * x[k + 2] if k + 2 < size else 0.0)
        x[k] /= main[k]
    return x


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as rows.

    At most ``count`` of them, and only those above the rounding error of the matrix.
    The largest entry of every vector is positive.
    """
    size = len(matrix)
    count = min(count, size)
    scale = np.max(np.abs(matrix)) if size else 0.0
    if not count or scale == 0:
        return np.zeros(0), np.zeros((0, size))
    diagonal, off, turn = tridiagonal(matrix / scale)
    values = largest_eigenvalues(diagonal, off, count)
    norm = max(np.max(np.abs(diagonal)), np.max(np.abs(off), initial=0.0))
    values = values[values > 4 * size * EPS * norm]
    found = np.zeros((len(values), size))
    start = np.random.default_rng(size)
    group = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER * norm:
            group = k
        x = start.standard_normal(size)
        for _ in range(ITERATIONS):
            x = _solve(diagonal, off, value, x / np.linalg.norm(x), EPS * norm)
            for _ in range(2):
                x -= found[group:k].T @ (found[group:k] @ x)
        found[k] = x / np.linalg.norm(x)
    vectors = found @ turn.T
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors *= np.sign(vectors[np.arange(len(vectors)), np.abs(vectors).argmax(axis=1)])[:, None]
    exact = np.einsum("ki,ij,kj->k", vectors, matrix / scale, vectors)
    order = np.argsort(-exact, kind="stable")
    return exact[order] * scale, vectors[order]

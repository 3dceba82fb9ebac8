"""Whitening against numpy's own decomposition and exact whole-number sums."""

import math

import numpy as np
import pytest

from piiveil.llm.eigen import leading_eigenvectors
from piiveil.llm.whitening import whiten_vectors

SCHEMA = "vec_id long, embedding array<float>, size string, white int"


def _table(spark, vectors):
    return spark.createDataFrame([(i, v, "clash", 1) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def test_whitening_matches_brute_force(spark):
    dice = np.random.default_rng(3)
    mixed = (dice.standard_normal((300, 12)) @ dice.standard_normal((12, 12))).astype(np.float32)
    vectors = [row.tolist() for row in mixed]
    odd = [None, [], [None] * 12, [float("nan")] + [0.5] * 11, [float("inf")] + [0.5] * 11, [3e38] + [0.5] * 11]
    rows = whiten_vectors(_table(spark, vectors + odd)).collect()

    grid = [[math.floor(1024 * float(c)) + 100_000 for c in v] for v in vectors]
    sums, n = [sum(column) for column in zip(*grid)], len(grid)
    centred = np.array(grid, float) - np.array(sums) / n
    covariance = centred.T @ centred / n
    values, components = np.linalg.eigh(covariance)
    expected = centred @ components[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])

    assert {(r.vec_id, r.component) for r in rows} == {(i, k) for i in range(n) for k in range(1, 9)}
    found = np.zeros((n, 8))
    for r in rows:
        found[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n
        assert r.deviation == sum((n * x - s) ** 2 for x, s in zip(grid[r.vec_id], sums))
        assert r.explained == pytest.approx(values[::-1][r.component - 1] / np.trace(covariance), rel=1e-9)
        assert 0 <= r.identity_error < 1e-9
    signs = np.sign((found * expected).sum(axis=0))
    assert np.allclose(found * signs, expected, atol=1e-8)


def test_equal_and_single_vectors_have_no_components(spark):
    assert whiten_vectors(_table(spark, [[0.5, 0.25]] * 5)).count() == 0
    assert whiten_vectors(_table(spark, [[0.5, 0.25]])).count() == 0
    assert whiten_vectors(_table(spark, [])).count() == 0


def test_lengths_are_fitted_apart_and_flat_directions_left_out(spark):
    vectors = [[float(i), 2.0 * i, 1.0] for i in range(20)] + [[float(i % 3), float(i)] for i in range(9)]
    rows = whiten_vectors(_table(spark, vectors)).collect()
    assert {(r.n, r.component) for r in rows} == {(20, 1), (9, 1), (9, 2)}


def test_very_long_vectors(spark):
    vectors = np.random.default_rng(1).standard_normal((40, 700)).tolist()
    rows = whiten_vectors(_table(spark, vectors)).collect()
    assert len(rows) == 40 * 8 and max(r.identity_error for r in rows) < 1e-9


@pytest.mark.parametrize("values", [[5, 5, 5, 4, 4, 1, 1, 1, 1, 0], [1] * 10, [1, 1e-3, 1e-6, 1e-9] + [0] * 6])
def test_eigenvectors_of_repeated_and_tiny_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(5).standard_normal((10, 10)))[0]
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_eigenvectors(matrix, 8)
    assert np.allclose(found, sorted(values, reverse=True)[:len(found)], atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    assert np.allclose(vectors @ matrix, found[:, None] * vectors, atol=1e-12)

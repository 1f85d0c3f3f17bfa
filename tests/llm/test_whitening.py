"""Whitening against a dense eigen-decomposition of the same rows."""

from collections import Counter

import numpy as np
import pytest

from climgrid.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, n string"


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [3, 3, 3, 1, 1], [1, 1 - 1e-9, 0.5, 0, 0], [2, 1e-3, 1e-3, 0, 0], [0] * 5])
def test_eigenpairs_and_their_numbers(values):
    rotation, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((5, 5)))
    matrix = rotation * values @ rotation.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading_eigenpairs(matrix, 4)
    expected = [v for v in values[:4] if v]
    assert np.allclose(found, expected, rtol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)


def test_counts_of_matrices_without_usable_diagonals():
    assert whitening.eigenvalues_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1
    matrix = np.random.default_rng(3).standard_normal((40, 40))
    matrix += matrix.T
    np.fill_diagonal(matrix, 0)
    values = np.linalg.eigvalsh(matrix)
    for shift in (-5.0, 0.0, 0.1, 7.0):
        assert whitening.eigenvalues_above(matrix, shift) == (values > shift).sum()


def test_whitened_rows_match_a_dense_computation(spark):
    rng = np.random.default_rng(5)
    points = rng.standard_normal((300, 8)) * [4, 3, 2, 1.5, 1, 1, 0.5, 0.1] + 2
    points[50:90] = points[50]
    odd = [(900, None, ""), (901, [float("nan")] * 8, ""), (902, [None] + [1.0] * 7, ""), (903, [], ""), (904, [1.0, -0.0], "")]
    table = spark.createDataFrame([(i, p.tolist(), "own") for i, p in enumerate(points)] + odd, SCHEMA).repartition(4)
    rows = [r for r in whitening.whiten(table).collect()]
    x = np.floor(256 * points).astype(np.int64)
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert Counter(r.vec_id for r in rows) == {i: 4 for i in range(300)}
    white = np.zeros((300, 4))
    for r in rows:
        white[r.vec_id, r.component - 1] = r.whitened
        assert r.n == len(fit) == 261
        assert r.deviation == sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], fit.sum(axis=0)))
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-12)
        assert r.identity_error < 1e-10
    expected = (x - fit.mean(axis=0)) @ vectors[:, :4] / np.sqrt(values[:4])
    assert np.allclose(white * np.sign((white * expected).sum(axis=0)), expected, atol=1e-9)


def test_tables_without_variance_give_no_rows(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(i, [1.0, 2.0], "") for i in range(5)], SCHEMA)).count() == 0


def test_a_deviation_beyond_a_long_is_null(spark):
    far = [(1, [2.0**40, 0.0], ""), (2, [-(2.0**40), 1.0], ""), (3, [0.0, 1.0], "")]
    assert {r.deviation for r in whitening.whiten(spark.createDataFrame(far, SCHEMA)).collect() if r.vec_id < 3} == {None}

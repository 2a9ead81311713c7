"""Whitening against exact small cases and numpy's eigenvectors. All vectors are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphsync.llm import whitening


def _frame(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id int, vector array<double>")


def test_polynomial_and_roots_of_known_matrices(spark):
    assert whitening.characteristic_polynomial(spark, np.array([[2, 1], [1, 2]], object)) == [1, -4, 3]
    basis = np.array([[3, 1, 0, 2], [1, -2, 5, 0], [0, 4, 1, 1], [2, 0, 0, -3]], object)
    matrix = (basis.T @ basis) * 10**12
    got = whitening.characteristic_polynomial(spark, matrix)
    assert np.allclose([float(c) for c in got], np.poly(matrix.astype(float)), rtol=1e-9)
    # (x - 1)(x - 4)^2(x - 9), with a double root, and one at the border of a step
    polynomial = [int(c) for c in np.poly([1, 4, 4, 9]).round()]
    assert [whitening.roots_above(polynomial, t) for t in (0, 1, 3, 4, 8, 9)] == [4, 3, 3, 1, 1, 0]
    assert [whitening.isolated_root(polynomial, k, 5) for k in (1, 2, 3, 4)] == [(9, 0, 1), (4, 1, 2), (4, 1, 2), (1, 3, 1)]


@pytest.mark.parametrize("width", [8, 45])
def test_products_are_exact(width):
    rows = np.random.default_rng(1).integers(-(2**width), 2**width, (5000, 3))
    assert (whitening.products(rows) == rows.astype(object).T @ rows.astype(object)).all()


def test_components_match_numpy(spark):
    rng = np.random.default_rng(12)
    vectors = rng.normal(size=(500, 6)) @ rng.normal(size=(6, 6)) + 1000  # far from zero on purpose
    frame = _frame(spark, vectors).repartition(5)
    model = whitening.learn(frame, 4)
    x = np.floor(vectors * 64)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    out = frame.select("vec_id", model.apply(F.col("vector")).alias("w")).select("vec_id", "w.*")
    rows = out.orderBy("vec_id").collect()
    got = np.array([r["whitened"] for r in rows])
    assert np.allclose(got * np.sign(got[0]), expected * np.sign(expected[0]), atol=1e-8)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-10)
    whole = [[int(v) for v in row] for row in x]
    sums = [sum(c) for c in zip(*whole)]
    assert [int(r["deviation"]) for r in rows] == [sum((500 * v - s) ** 2 for v, s in zip(row, sums)) for row in whole]
    assert whitening.identity_error(out) < 1e-9


def test_equal_eigenvalues_give_orthogonal_components(spark):
    frame = _frame(spark, [s * np.eye(3)[i] for i in range(3) for s in (1, -1)])
    model = whitening.learn(frame)
    assert np.allclose(model.weights.T @ model.weights, np.eye(3) * (model.weights**2).sum() / 3)
    assert whitening.identity_error(frame.select(model.apply(F.col("vector")).alias("w")).select("w.*")) < 1e-12


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [1, None], [nan, 1], [inf, 1], [1, 2, 3], [1, 2], [1, 2], [3, 2], [1e300, 2]]
    model = whitening.learn(_frame(spark, odd))
    assert model.n == 4 and model.weights.shape == (2, 1)  # the second entry never varies
    out = _frame(spark, odd).select("vec_id", model.apply(F.col("vector")).alias("w")).orderBy("vec_id").collect()
    assert [r["w"]["whitened"] is not None for r in out] == [False] * 6 + [True] * 4
    assert whitening.learn(_frame(spark, odd[:5])) is None and whitening.learn(_frame(spark, odd).limit(0)) is None
    assert whitening.learn(_frame(spark, odd[6:8])).weights.shape == (2, 0)

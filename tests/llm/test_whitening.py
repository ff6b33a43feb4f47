"""Whitening against numpy's own decomposition. All vectors are made up for the tests."""

import numpy as np
import pytest

from tidewater.llm.singular_vectors import right_singular_vectors
from tidewater.llm.whitening import whiten_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, n long, component string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 0, i, "x") for i, v in enumerate(vectors)], SCHEMA)


def orthogonal(rng, size):
    return np.linalg.qr(rng.normal(size=(size, size)))[0]


@pytest.mark.parametrize("case", ["random", "falling", "equal", "blocks", "rank", "zero", "identity"])
def test_singular_vectors_match_eigenvectors(case):
    rng = np.random.default_rng(3)
    basis = orthogonal(rng, 32)
    matrix = {
        "random": rng.normal(size=(32, 32)),
        "falling": basis * np.geomspace(1, 1e-12, 32) @ orthogonal(rng, 32),
        "equal": basis * np.repeat([3.0, 3.0, 2.0, 1.0], 8) @ basis.T,
        "blocks": np.kron(np.eye(4), rng.normal(size=(8, 8))),
        "rank": np.outer(rng.normal(size=32), rng.normal(size=32)),
        "zero": np.zeros((32, 32)),
        "identity": np.eye(32),
    }[case]
    factor = np.linalg.qr(matrix, mode="r")
    squares, vectors = right_singular_vectors(factor, 12)
    square = factor.T @ factor
    largest = max(squares[0], 1e-300)
    assert np.allclose(squares, np.linalg.eigvalsh(square)[::-1][:12], rtol=0, atol=1e-13 * largest)
    assert np.allclose(vectors.T @ vectors, np.eye(12), atol=1e-13)
    assert np.abs(square @ vectors - vectors * squares).max() <= 1e-13 * largest


def test_whitening_matches_covariance(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(700, 12)) * np.linspace(2, 0.1, 12) @ orthogonal(rng, 12)).astype(np.float32)
    vectors[5:9] = vectors[4]
    odd = [None, [], [1.0, None] * 6, [float("nan")] * 12, [float("inf")] * 12, [1.0, 2.0]]
    got = whiten_embeddings(table(spark, vectors.tolist() + odd).repartition(40)).toPandas()
    x = np.floor(1024 * vectors.astype(float)).astype(np.int64) + 100_000
    rows = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(rows.T @ rows / len(x))
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    expected = rows @ axes / np.sqrt(values)
    white = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert white.shape == expected.shape
    assert np.allclose(white * np.sign((white * expected).sum(axis=0)), expected, atol=1e-9)
    assert (got.n == 700).all() and got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-10
    deviation = got[got.component == 1].set_index("vec_id").deviation.sort_index()
    assert deviation.tolist() == ((700 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    explained = got[got.vec_id == 0].sort_values("component").explained
    assert np.allclose(explained, values / (rows**2).sum() * len(x), rtol=1e-10)


def test_tables_without_variance(spark):
    assert whiten_embeddings(table(spark, [])).count() == 0
    assert whiten_embeddings(table(spark, [None, []])).count() == 0
    alike = whiten_embeddings(table(spark, [[1.0, 2.0]] * 3)).collect()
    assert len(alike) == 6 and all(r.whitened is None and r.deviation == 0 and r.explained == 0 for r in alike)
    line = whiten_embeddings(table(spark, [[1.0, 2.0], [3.0, 4.0]])).orderBy("component", "vec_id").collect()
    assert [r.whitened is None for r in line] == [False, False, True, True]
    assert abs(line[0].whitened) == pytest.approx(1) and line[0].explained == pytest.approx(1)

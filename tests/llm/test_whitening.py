"""Whitening of embeddings against NumPy's own solver. All vectors are made up for the tests."""

import numpy as np
import pytest

from fxstar.llm import eigen, whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


@pytest.mark.parametrize("matrix", [np.zeros((3, 3)), np.eye(5), np.diag([3., 3, 3, 1]), np.array([[2.]]), np.ones((6, 6)),
                                    *(np.cov(np.random.default_rng(d).standard_normal((d, 2 * d))) for d in (2, 3, 20, 80))])
def test_components_of_a_matrix(matrix):
    values, vectors = eigen.leading_components(matrix, 4)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:4], atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(4)
    vectors = [list(map(float, rng.standard_normal(6) * [4, 3, 2, 1, .5, .2])) for _ in range(80)]
    vectors += [vectors[0]] * 40 + [[1e3] + [0.0] * 5, [-0.0], []]
    bad = [None, [None] + [0.0] * 5, [float("nan")] * 6, [float("inf")] * 6]
    rows = [(i, v, "x") for i, v in enumerate(vectors + bad)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), ["vec_id"]).collect()
    x = np.array([np.floor(256 * np.float32(v + [0.0] * (6 - len(v))).astype(float)) for v in vectors]).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    cov = np.cov(fit.T.astype(float), bias=True)
    values, directions = np.linalg.eigh(cov)
    assert len(found) == 4 * len(vectors)
    signs = {}
    for r in found:
        k = -r.component
        place = (x[r.vec_id] - sums / n) @ directions[:, k] / values[k] ** .5
        if abs(place) > 1e-6:
            assert signs.setdefault(k, np.sign(place * r.whitened)) == np.sign(place * r.whitened)
        assert abs(abs(r.whitened) - abs(place)) < 1e-6
        assert r.n == n and int(r.deviation) == sum(int(n * a - s) ** 2 for a, s in zip(x[r.vec_id].tolist(), sums.tolist()))
        assert abs(r.explained - values[k] / np.trace(cov)) < 1e-9 and r.identity_error < 1e-4


def test_nothing_to_whiten(spark):
    for rows in ([], [(1, [1.0, 2.0], "x")] * 3, [(1, None, "x")], [(1, [], "x")]):
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA), ["vec_id"]).collect() == []


def test_components_without_variance_are_left_out(spark):
    rows = [(i, [float(i), 2.0 * i, 5.0], "x") for i in range(9)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA), ["vec_id"]).collect()
    assert {r.component for r in found} == {1} and len(found) == 9

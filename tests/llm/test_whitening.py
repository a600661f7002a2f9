"""Whitening against a direct decomposition of small invented matrices."""

import numpy as np
import pytest

from occurisk.llm import whitening


def matrices():
    rng = np.random.default_rng(3)
    full = rng.normal(size=(30, 12))
    yield "random", full
    yield "graded", full * 10.0 ** -np.arange(12)
    yield "rank three", full[:, :3] @ rng.normal(size=(3, 12))
    yield "constant columns", full * (np.arange(12) % 3 > 0)
    yield "equal values", np.vstack((np.eye(12), -np.eye(12)))
    yield "nearly equal values", np.eye(12) * (1 + 1e-13 * np.arange(12))
    yield "one column", full[:, :1]
    yield "zero", np.zeros((4, 3))


@pytest.mark.parametrize("name, matrix", list(matrices()))
def test_singular_values_and_directions(name, matrix):
    diagonal, above, right = whitening.bidiagonal(np.linalg.qr(matrix, mode="r"))
    values = whitening.dqds(diagonal, above)
    expected = np.linalg.svd(matrix, compute_uv=False)
    assert np.allclose(np.sqrt(values), expected, rtol=1e-12, atol=1e-14 * (1 + expected[0]))
    some = values[values > 1e-20 * values[0]]
    vectors = right @ whitening.twisted_vectors(diagonal, above, some)
    assert np.allclose(vectors.T @ vectors, np.eye(len(some)), atol=1e-13)
    assert np.allclose(np.linalg.norm(matrix @ vectors, axis=0), np.sqrt(some), rtol=1e-9, atol=1e-13 * (1 + expected[0]))


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(5)
    rows = np.floor(rng.normal(size=(700, 6)) @ rng.normal(size=(6, 6)) * 100 + 1e6).astype(int)
    table = [(i, r.tolist()) for i, r in enumerate([*rows, *rows[:300]])] + [(-1, [1, 2]), (-2, []), (-3, None)]
    vectors = whitening.usual_length(spark.createDataFrame(table, "vec_id long, vector array<long>")).repartition(40)
    fitted, distinct = whitening.fit(vectors, 3)
    unique = np.unique(rows, axis=0)
    values, directions = np.linalg.eigh(np.cov(unique.T, bias=True))
    assert fitted.count == len(unique) and (fitted.sums == unique.sum(axis=0)).all()
    assert np.allclose(fitted.variances, values[::-1][:3], rtol=1e-10)
    assert np.allclose(fitted.explained, values[::-1][:3] / values.sum(), rtol=1e-10)
    assert np.allclose(np.abs((fitted.directions * directions[:, ::-1][:, :3]).sum(axis=0)), 1, atol=1e-12)
    assert whitening.identity_error(whitening.whiten(distinct, fitted), 3) < 1e-9
    found = whitening.whiten(vectors, fitted).collect()
    assert sorted(r["vec_id"] for r in found) == list(range(1000))
    for row in found[:50]:
        expected = (np.array(row["vector"]) - unique.mean(axis=0)) @ fitted.directions / np.sqrt(fitted.variances)
        assert np.allclose(row["whitened"], expected, atol=1e-9)


@pytest.mark.parametrize("rows", [[], [(1, [3, 4]), (2, [3, 4])]])
def test_vectors_without_variance_have_no_components(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    fitted, distinct = whitening.fit(whitening.usual_length(vectors), 4)
    assert len(fitted.variances) == 0 and whitening.identity_error(whitening.whiten(distinct, fitted), 0) == 0
    assert [r["whitened"] for r in whitening.whiten(vectors, fitted).collect()] == [[] for _ in rows]

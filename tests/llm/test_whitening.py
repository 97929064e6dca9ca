"""Whitening on small made-up vectors, against a dense eigenvalue solver."""

from __future__ import annotations

import math

import numpy as np
import pytest

from docsync.llm import jobs, whitening


@pytest.mark.parametrize("size", [1, 2, 3, 12, 40])
def test_components_equal_those_of_a_dense_solver(size):
    rng = np.random.default_rng(size)
    base = rng.standard_normal((size, 3 * size)) * rng.uniform(0.1, 30, size)[:, None]
    matrix = base @ base.T
    values, vectors = whitening.leading_components(matrix, 8)
    want = np.linalg.eigvalsh(matrix)[::-1][:8]
    assert np.allclose(values, want, rtol=1e-11)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-9 * want[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-11)


@pytest.mark.parametrize("matrix", [
    np.eye(6), np.diag([3.0, 3, 3, 1, 1, 0.5]), np.ones((5, 5)) + 4 * np.eye(5), np.zeros((4, 4)),
    np.diag([2.0, 2 - 1e-13, 1, 1]), np.outer([1.0, 2, 3], [1.0, 2, 3])])
def test_equal_and_missing_eigenvalues(matrix):
    values, vectors = whitening.leading_components(matrix, 6)
    real = [v for v in np.linalg.eigvalsh(matrix)[::-1] if v > 1e-9]
    assert np.allclose(values, real)
    assert np.allclose(vectors.T @ vectors, np.eye(len(real)), atol=1e-10)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-10)


def embeddings(spark, root, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, vector string").write.parquet(
        f"{root}/embeddings.parquet")


def test_job_on_odd_rows(spark, tmp_path):
    rng = np.random.default_rng(5)
    plain = (rng.standard_normal((200, 20)) * np.linspace(0.2, 2, 20)).astype("float32")
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(plain)]
    # Copies do not count twice; unusable vectors take no part.
    odd = [(300 + i, rows[7][1], None) for i in range(90)] + [(None, rows[3][1], "x"), (5, rows[5][1], "x")]
    bad = [(400, None, "x"), (401, [None] + rows[0][1][1:], "x"), (402, [math.nan] * 20, "x"),
           (403, [math.inf] * 20, "x"), (404, [1e30] * 20, "x")]
    embeddings(spark, tmp_path, rows + odd + bad)
    found = jobs.whiten_vectors(spark, str(tmp_path)).collect()

    whole = np.floor(64 * plain.astype(float)).astype(int) + 1_000_000
    fit = np.unique(whole, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - fit.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:16], vectors[:, ::-1][:, :16]
    assert len(found) == 16 * (len(rows) + len(odd))
    assert {r["vec_id"] for r in found} == {*range(200), *range(300, 390), None}
    signs = {}
    for r in sorted(found, key=lambda r: (r["vec_id"] is None, r["vec_id"])):
        i, k = r["vec_id"], r["component"] - 1
        row = whole[3 if i is None else 7 if i >= 300 else i]
        want = (row - sums / n) @ vectors[:, k] / math.sqrt(values[k])
        sign = signs.setdefault(k, math.copysign(1, want * r["whitened"]))
        assert r["whitened"] == pytest.approx(sign * want, abs=1e-7)
        assert r["deviation"] == sum((n * int(x) - int(s)) ** 2 for x, s in zip(row, sums)) and r["n"] == n
        assert r["explained"] == pytest.approx(values[k] / np.trace(centred.T @ centred / n))
        assert r["identity_error"] < 1e-8


def test_nothing_to_whiten(spark, tmp_path):
    embeddings(spark, tmp_path / "none", [])
    assert jobs.whiten_vectors(spark, str(tmp_path / "none")).count() == 0
    embeddings(spark, tmp_path / "equal", [(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x"), (3, [], "x")][:2])
    assert jobs.whiten_vectors(spark, str(tmp_path / "equal")).count() == 0


def test_vectors_of_different_length(spark):
    rows = spark.createDataFrame([(1, [1, 2]), (2, [5]), (3, []), (4, None), (5, [0, 7, 1])], "id long, vector array<long>")
    model = whitening.fit(rows, 2)
    assert model.n == 4 and model.sums.tolist() == [6, 9, 1]
    assert sorted({r["id"] for r in whitening.whiten(rows, model).collect()}) == [1, 2, 3, 5]


def test_deviations_too_large_for_a_long_are_null(spark):
    rows = spark.createDataFrame([(1, [0]), (2, [2 ** 40])], "id long, vector array<long>")
    found = whitening.whiten(rows, whitening.fit(rows, 1)).collect()
    assert [r["deviation"] for r in found] == [None, None] and abs(found[0]["whitened"]) == pytest.approx(1)

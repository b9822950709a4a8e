"""Whitened vectors against numpy's eigenvectors, and eigenvalue counts in hard cases."""

import math

import numpy as np
import pytest

from relaykit.llm.whitening import leading_eigenpairs, positive_eigenvalues, whitened_vectors


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(400, 24)) @ rng.normal(size=(24, 24)) * 0.1).astype(np.float32)
    rows = [v.tolist() for v in np.concatenate((vectors, vectors[:50], vectors[:1].repeat(200, 0)))]
    odd = [None, [], [math.nan] * 24, [math.inf] + [0.0] * 23, [None] * 24, [1e30] * 24, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(rows + odd)], "vec_id long, embedding array<float>, whitened int").repartition(4)
    got = {r["vec_id"]: r for r in whitened_vectors(table, 10).collect()}
    assert set(got) == set(range(len(rows)))

    x = np.floor(np.array(rows) * 64).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - 1_000_000 - (sums / n - 1_000_000)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:10], vectors[:, ::-1][:, :10]
    own = np.array([got[i]["whitened"] for i in range(len(rows))])
    wanted = (x - 1_000_000 - (sums / n - 1_000_000)) @ vectors / np.sqrt(values)
    assert np.abs(own - wanted * np.sign((own * wanted).sum(axis=0))).max() < 1e-8
    assert np.allclose(got[0]["explained"], values / (centred**2).sum() * n, rtol=1e-10)
    assert all(r["n"] == n and r["identity_error"] < 1e-9 for r in got.values())
    assert all(int(got[i]["deviation"]) == sum((n * int(c) - int(s)) ** 2 for c, s in zip(x[i], sums)) for i in range(len(rows)))


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitened_vectors(spark.createDataFrame([], schema)).count() == 0
    assert whitened_vectors(spark.createDataFrame([(1, None)], schema)).count() == 0
    same = whitened_vectors(spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], schema)).collect()
    assert [(r["n"], int(r["deviation"]), r["whitened"]) for r in same] == [(1, 0, [])] * 2
    line = whitened_vectors(spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 1.0])], schema)).collect()
    assert sorted(abs(x) for r in line for x in r["whitened"]) == pytest.approx([1.0, 1.0])


def symmetric(values, seed=0):
    q, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))
    m = (q * np.array(values)) @ q.T
    return (m + m.T) / 2


@pytest.mark.parametrize("values", [
    [5.0, 5.0, 5.0, 2.0, 1.0, 0.0], [1.0] * 8, [3.0, 3.0 - 1e-9, 1e-3, 0.0, 0.0], [1e6, 1.0, 1e-3], list(np.geomspace(1, 1e-9, 30)), [2.0], [0.0, 0.0]])
def test_leading_eigenpairs(values):
    matrix = symmetric(values)
    found, vectors = leading_eigenpairs(matrix, 6)
    wanted = [v for v in sorted(values, reverse=True) if v > max(values) * 1e-12][:6]
    assert found == pytest.approx(wanted, rel=1e-9, abs=max(values) * 1e-13)
    assert np.abs(vectors @ vectors.T - np.eye(len(found))).max(initial=0) < 1e-9
    assert np.abs(matrix @ vectors.T - vectors.T * found).max(initial=0) <= 1e-12 * max(1.0, max(values))


def test_counts_need_no_diagonal():
    assert positive_eigenvalues(np.array([[0.0, 1.0], [1.0, 0.0]])) == 1
    assert positive_eigenvalues(np.zeros((3, 3))) == 0
    rng = np.random.default_rng(1)
    for _ in range(50):
        m = rng.integers(-2, 3, (9, 9)).astype(float)
        m = m + m.T
        np.fill_diagonal(m, 0)
        assert positive_eigenvalues(m) == (np.linalg.eigvalsh(m) > 1e-9).sum()

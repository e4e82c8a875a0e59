"""Whitening against plain NumPy, with repeated, constant and unusable vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from gridcarbon.llm import spectrum, whitening


def scatter_of(x):
    x = x.astype(object)
    return len(x) * (x.T @ x) - np.outer(x.sum(axis=0), x.sum(axis=0))


def all_components(matrix):
    polynomial = spectrum.combine({p: spectrum.polynomial_modulo(matrix, p) for p in spectrum.primes_for(matrix)})
    rank = len(matrix) - next(i for i, c in enumerate(polynomial) if c)
    found = []
    for number in range(1, rank + 1):
        low, first, last = spectrum.root(polynomial, number, int(np.trace(matrix)))
        found.append((low / 2**spectrum.EXTRA_BITS, spectrum.eigenvector(matrix, low, first, last, number)))
    return found


@pytest.mark.parametrize("case", ["plain", "few rows", "repeated roots", "one dimension", "far apart"])
def test_components_are_eigenvectors(case):
    rng = np.random.default_rng(3)
    x = {"plain": rng.integers(-30, 30, (500, 12)), "few rows": rng.integers(-30, 30, (4, 12)),
         "repeated roots": np.concatenate([np.eye(5), -np.eye(5)]).astype(int), "one dimension": np.array([[3], [5], [9]]),
         "far apart": np.column_stack([rng.integers(-3, 4, (300, 4)), rng.integers(-10**6, 10**6, (300, 2))])}[case]
    matrix = scatter_of(x)
    found = all_components(matrix)
    values, vectors = np.array([v for v, _ in found]), np.array([v for _, v in found]).T
    assert len(found) == np.linalg.matrix_rank(matrix.astype(float))
    np.testing.assert_allclose(values, np.linalg.eigvalsh(matrix.astype(float))[::-1][:len(values)], rtol=1e-9, atol=values[0] * 1e-12)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-14)
    np.testing.assert_allclose(matrix.astype(float) @ vectors, vectors * values, atol=values[0] * 1e-14)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(4)
    good = [[float(v) for v in row] for row in rng.normal(size=(80, 6)).astype(np.float32)]
    rows = good + good[:1] * 20  # one vector is repeated
    bad = [None, [], [1.0] * 5 + [None], [math.nan] * 6, [math.inf] + [0.0] * 5, [0.5, 0.5], [1e30] * 6]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows + bad)], "vec_id long, embedding array<float>, steps string")
    got = {r["vec_id"]: r for r in whitening.whiten(table, components=4).collect()}
    x = np.floor(64 * np.array(good)).astype(int) + 1_000_000
    x = np.unique(x, axis=0)
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert set(got) == set(range(len(rows)))
    for i, row in enumerate(rows):
        own = np.floor(64 * np.array(row)).astype(int) + 1_000_000
        expected = (own - sums / n) @ vectors[:, :4] / np.sqrt(values[:4])
        np.testing.assert_allclose(np.abs(got[i]["whitened"]), np.abs(expected), atol=1e-8)
        assert got[i]["deviation"] == sum(int(v) ** 2 for v in n * own - sums)
        assert (got[i]["fitted"], got[i]["steps"]) == (n, "x") and got[i]["identity_error"] < 1e-9
    np.testing.assert_allclose(got[0]["explained"], values[:4] / values.sum(), rtol=1e-12)


def test_nothing_varies(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0


def test_sums_beyond_doubles_are_exact():
    z = np.array([[2**40 + 1, 3], [2**40 - 1, 5]])
    assert whitening.exact_products(z)[0, 0] == (2**40 + 1) ** 2 + (2**40 - 1) ** 2

"""Whitening against a plain eigendecomposition, on vectors made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest

from tradewind.llm.whitening import OFFSET, SCALE, eigenvalues_below, leading_eigenpairs, whitened_vectors

VECTORS = "vec_id long, embedding array<float>, component string"


def symmetric(values: list[float], seed: int = 1) -> np.ndarray:
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize(
    "values",
    [
        [5.0, 4.0, 3.0, 2.0, 1.0],
        [5.0, 5.0 - 1e-9, 5.0 - 2e-9, 1.0, 0.5],
        [7.0, 7.0, 7.0, 7.0],
        [1e6, 1.0, 1e-3, 0.0, 0.0],
        [3.0],
    ],
)
def test_eigenpairs(values):
    matrix = symmetric(values)
    found, vectors = leading_eigenpairs(matrix, 4)
    want = [v for v in sorted(values, reverse=True) if v > 0][:4]
    assert np.allclose(found, want, rtol=1e-9, atol=1e-8)
    assert np.allclose(vectors @ vectors.T, np.eye(len(want)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-8 * max(values))


def test_counts_match_eigenvalues():
    draw = np.random.default_rng(3)
    for size in (1, 2, 7, 30):
        half = draw.normal(size=(size, size))
        matrix = half + half.T
        if size == 7:
            np.fill_diagonal(matrix, 0)
        known = np.linalg.eigvalsh(matrix)
        for shift in (*draw.normal(size=10) * size, 0.0):
            assert eigenvalues_below(matrix, shift) == (known < shift).sum()
    assert eigenvalues_below(np.zeros((3, 3)), 0.0) == 0


def expected(rows: list[tuple[int, list[float]]], count: int) -> dict[int, tuple]:
    x = np.array([[int(np.floor(float(np.float32(c)) * SCALE)) + OFFSET for c in v] for _, v in rows])
    n = len(x)
    apart = x - x.mean(axis=0)
    value, vector = np.linalg.eigh(apart.T @ apart / n)
    order = np.argsort(-value)[:count]
    white = apart @ vector[:, order] / np.sqrt(value[order])
    exact = [sum((n * int(c) - int(s)) ** 2 for c, s in zip(r, x.sum(axis=0), strict=True)) for r in x]
    return {i: (exact[k], white[k], value[order] / value.sum()) for k, (i, _) in enumerate(rows)}


def test_whitening_equals_a_plain_eigendecomposition(spark):
    draw = np.random.default_rng(7)
    values = draw.normal(size=(300, 12)) * np.linspace(1, 0.1, 12) + 0.3
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(900, None), (901, [float("nan")] * 12), (902, [None] * 12), (903, [float("inf")] * 12), (904, [1.0] * 5), (905, [])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], VECTORS).repartition(5)
    got = whitened_vectors(table).collect()
    assert len(got) == 300 * 8
    want = expected(rows, 8)
    white = np.zeros((300, 8))
    for r in got:
        deviation, _, share = want[r.vec_id]
        assert (r.n, r.deviation) == (300, deviation)
        assert r.explained == pytest.approx(share[r.component - 1], rel=1e-9)
        assert r.identity_error < 1e-9
        white[r.vec_id, r.component - 1] = r.whitened
    plain = np.array([want[i][1] for i in range(300)])
    signs = np.sign((white * plain).sum(axis=0))
    assert np.allclose(white * signs, plain, atol=1e-9)


def test_few_equal_and_no_vectors(spark):
    one = spark.createDataFrame([(1, [0.5, 0.25], "x")] * 3, VECTORS)
    assert whitened_vectors(one).collect() == []
    assert whitened_vectors(one.limit(0)).collect() == []
    line = spark.createDataFrame([(1, [0.0, 0.0], "x"), (2, [1.0, 1.0], "x"), (2, [1.0, 1.0], "x")], VECTORS)
    got = whitened_vectors(line).collect()
    assert sorted((r.vec_id, r.component) for r in got) == [(1, 1), (2, 1), (2, 1)]
    assert got[0].explained == pytest.approx(1)

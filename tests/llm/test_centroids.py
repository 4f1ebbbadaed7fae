"""Centroid clusters against plain integer arithmetic, on vectors made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from tradewind.llm.centroids import bit_planes, centroid_clusters, inner_products

VECTORS = "vec_id long, embedding array<float>, cluster string"


def test_bit_products_are_exact():
    draw = np.random.default_rng(2)
    for most in (1, 255, 256, 2**27 - 1):
        a, b = (draw.integers(-most, most + 1, size=(n, 64)) for n in (9, 5))
        a[0], b[0] = -most, most
        assert np.array_equal(inner_products(bit_planes(a), bit_planes(b)), a @ b.T)


def plain_clusters(rows: list[tuple[int, list[float]]], count: int, rounds: int):
    points = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in rows]
    order = sorted(points, key=lambda p: (hashlib.sha256(f"2:{p[0]}".encode()).hexdigest(), p[1]))
    centroids = [list(v) for _, v in order[:count]]

    def place(v):
        return min((sum((x - c) ** 2 for x, c in zip(v, centre, strict=True)), k) for k, centre in enumerate(centroids))

    for _ in range(rounds):
        at = [place(v)[1] for _, v in points]
        for k in range(len(centroids)):
            own = [v for (_, v), c in zip(points, at, strict=True) if c == k]
            if own:
                centroids[k] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    placed = [(i, *place(v)) for i, v in points]
    inertia = {k: sum(d for _, d, c in placed if c == k) for k in range(len(centroids))}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, inertia[c], sum(inertia.values()), names[c]) for i, d, c in placed)


@pytest.mark.parametrize("size,count", [(200, 7), (5, 40)])
def test_clusters_equal_plain_rounds(spark, size, count):
    draw = random.Random(size)
    rows = [(i, [draw.gauss(i % 3 - 1, 0.2) for _ in range(64)]) for i in range(size)]
    rows += [rows[1], rows[1], (1000, rows[2][1])]
    odd = [(2000, None), (2001, [0.5] * 63), (2002, [0.5] * 63 + [None]), (2003, [float("nan")] * 64), (2004, [-float("inf")] * 64)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], VECTORS).repartition(4)
    got = sorted(tuple(r) for r in centroid_clusters(table, count=count).collect())
    assert got == plain_clusters(rows, count, 5)


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None, "x")], VECTORS)
    assert centroid_clusters(table).collect() == []

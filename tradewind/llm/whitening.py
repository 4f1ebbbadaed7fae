"""Whitening of embeddings along their leading principal components.

The covariance is summed up exactly in integers over all vectors. Its leading eigenvalues
are found by slicing the spectrum: the factorization A - s I = L D L' has as many negative
entries in D as A has eigenvalues below s, so counts at trial shifts close in on the kth
largest eigenvalue until it is alone in its interval. Rayleigh quotient iteration then
converges to it cubically, and counts on both sides certify its number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.text import saved

SCALE = 1024
OFFSET = 100_000
COMPONENTS = 8
# Larger components would leave the range in which sums of products are exact.
LARGEST = 2**15
ROWS_AT_ONCE = 4_096

RESULT = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


# ---------------------------------------------------------------- eigenvalues


def eigenvalues_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix lie below ``shift``.

    By Sylvester's law of inertia these are the negative pivots of the shifted matrix. The
    largest remaining entry decides between a pivot of one row and one of two, which
    has one positive and one negative eigenvalue.
    """
    a = matrix - shift * np.eye(len(matrix))
    below = 0
    while len(a):
        diagonal = np.abs(np.diagonal(a))
        i = int(diagonal.argmax())
        off = np.abs(a - np.diag(np.diagonal(a)))
        p, q = np.unravel_index(off.argmax(), off.shape)
        if diagonal[i] >= 0.64 * off[p, q]:
            if a[i, i] == 0:  # nothing but zeros is left
                break
            below += a[i, i] < 0
            pivots = [i]
        else:
            below += 1
            pivots = [p, q]
        rest = np.setdiff1d(np.arange(len(a)), pivots)
        beside = a[np.ix_(rest, pivots)]
        a = a[np.ix_(rest, rest)] - beside @ np.linalg.solve(a[np.ix_(pivots, pivots)], beside.T)
        a = (a + a.T) / 2
    return int(below)


def _rayleigh(matrix: np.ndarray, shift: float, earlier: np.ndarray) -> tuple[float, np.ndarray]:
    """Eigenvalue and unit eigenvector that the iteration reaches from a shift, orthogonal to earlier ones."""
    size = len(matrix)
    tiny = np.finfo(float).eps * np.abs(matrix).max() * size
    vector = np.cos(np.arange(1.0, size + 1) ** 2)
    for turn in range(50):
        vector -= earlier.T @ (earlier @ vector)
        vector /= np.linalg.norm(vector)
        # Two steps of plain inverse iteration turn the start towards the wanted vector.
        value = shift if turn < 2 else float(vector @ matrix @ vector)
        if turn >= 2 and np.linalg.norm(matrix @ vector - value * vector) <= tiny:
            break
        try:
            vector = np.linalg.solve(matrix - value * np.eye(size), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (value + tiny) * np.eye(size), vector)
        vector /= np.linalg.norm(vector)
    return float(vector @ matrix @ vector), vector


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest positive eigenvalues, falling, and their unit eigenvectors as rows.

    Eigenvalues that equal zero within rounding are left out. Equal eigenvalues get any
    orthogonal vectors of their common space.
    """
    size = len(matrix)
    reach = float(np.abs(matrix).sum(axis=1).max(initial=0))  # no eigenvalue is larger
    tiny = np.finfo(float).eps * max(size, 8) * reach
    values, vectors = [], np.empty((0, size))
    counts: dict[float, int] = {}

    def above(shift: float) -> int:
        if shift not in counts:
            counts[shift] = size - eigenvalues_below(matrix, shift)
        return counts[shift]

    for number in range(1, (min(count, size) if reach > 0 else 0) + 1):
        low, high = tiny, reach + 2 * tiny
        if above(low) < number:
            break
        value = np.nan
        while not low - 4 * tiny <= value <= high + 4 * tiny:
            middle = (low + high) / 2
            # The wanted eigenvalue lies in [low, high); alone, once both counts say so.
            alone = above(low) == number and above(high) == number - 1
            if alone or high - low <= 4 * tiny:
                value, vector = _rayleigh(matrix, middle, vectors)
            if middle in (low, high):
                break
            low, high = (middle, high) if above(middle) >= number else (low, middle)
        if not above(value - 8 * tiny) >= number > above(value + 8 * tiny):
            raise ArithmeticError(f"eigenvalue {number} is not where it was found")
        values.append(value)
        vectors = np.vstack((vectors, vector))
    return np.array(values), vectors


# ---------------------------------------------------------------- sums over all vectors


def quantized(vector: Column) -> Column:
    """floor(SCALE x) + OFFSET of every component; null for a vector that holds other than finite numbers."""
    # NaN compares as larger than every number.
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LARGEST))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE) + OFFSET))


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    for batch in batches:
        for i in range(0, len(batch), ROWS_AT_ONCE):
            rows = batch.iloc[i : i + ROWS_AT_ONCE]
            yield rows, np.array(rows["vector"].tolist(), dtype=np.int64)


def _products(centre: np.ndarray):
    """Adds up the products of centred components, exactly, within each task."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(centre), len(centre)), dtype=np.int64)
        for _, values in _blocks(batches):
            apart = values - centre
            total += apart.T @ apart
        i, j = np.triu_indices(len(centre))
        yield pd.DataFrame({"i": i, "j": j, "total": total[i, j]})

    return products


def _covariance(kept: DataFrame, n: int, sums: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Covariance with divisor n, the whole numbers next to the means, and what these leave of the sums.

    Products are taken after subtracting the whole numbers; the small rest of the mean is
    corrected in whole numbers too, so only the last division rounds.
    """
    centre = [s // n for s in sums]
    left = [s - n * c for s, c in zip(sums, centre, strict=True)]
    rows = (
        kept.select("vector")
        .mapInPandas(_products(np.array(centre)), "i int, j int, total long")
        .groupBy("i", "j")
        .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
        .collect()
    )
    matrix = np.empty((len(sums), len(sums)))
    for r in rows:
        i, j = r["i"], r["j"]
        matrix[i, j] = matrix[j, i] = (n * int(r["total"]) - left[i] * left[j]) / n**2
    return matrix, np.array(centre), np.array(left)


def _projected(n: int, centre: np.ndarray, left: np.ndarray, directions: np.ndarray):
    """Whitened coordinates and exact deviation (in steps of 1/n) of each vector."""
    squares = sum(int(r) ** 2 for r in left)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, values in _blocks(batches):
            apart = values - centre
            square, beside = (apart**2).sum(axis=1).tolist(), (apart @ left).tolist()
            exact = [n * n * s - 2 * n * b + squares for s, b in zip(square, beside, strict=True)]
            yield pd.DataFrame(
                {
                    "vec_id": rows["vec_id"],
                    "deviation": pd.Series([d if d < 2**63 else None for d in exact], dtype="Int64", index=rows.index),
                    "whitened": list((apart - left / n) @ directions.T),
                }
            )

    return project


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Vectors projected on their leading principal components, each scaled to variance 1.

    ``vectors`` has vec_id and embedding. Components are quantized first. Returns a row for
    each vector and component, numbered from 1 by falling variance: n vectors were fitted, ``deviation``
    is the squared distance from the mean times n squared (null beyond 64 bits), ``explained`` the component's share of all
    variance, and ``identity_error`` the largest difference between the covariance of the
    whitened vectors and the identity.

    Vectors that are null, empty or hold other than finite numbers below 32,768 take no
    part; if lengths differ, neither do those that are not of the most frequent length (ties:
    the longest). Components without variance are left out. Repeated rows count as often as they
    occur. Without vectors, or if all are equal, the result is empty.
    """
    spark = vectors.sparkSession
    valid = vectors.select("vec_id", quantized(F.col("embedding")).alias("vector")).where("size(vector) > 0")
    lengths = valid.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    usual = lengths.first()
    if usual is None:
        return spark.createDataFrame([], RESULT)
    n = usual["count"]
    kept = saved(valid.where(F.size("vector") == usual["length"]))
    sums = (
        kept.select(F.posexplode("vector").alias("i", "x"))
        .groupBy("i")
        .agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("total"))
        .orderBy("i")
        .collect()
    )
    covariance, centre, left = _covariance(kept, n, [int(r["total"]) for r in sums])
    values, directions = leading_eigenpairs(covariance, components)
    if not len(values):
        return spark.createDataFrame([], RESULT)

    project = _projected(n, centre, left, directions / np.sqrt(values)[:, None])
    wide = saved(kept.mapInPandas(project, "vec_id long, deviation long, whitened array<double>"))
    pairs = [(i, j) for i in range(len(values)) for j in range(i, len(values))]
    errors = [
        F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - float(i == j)).alias(f"_{i}_{j}") for i, j in pairs
    ]
    error = max(wide.agg(*errors).first())
    shares = F.array(*[F.lit(float(v / np.trace(covariance))) for v in values])
    return wide.select("vec_id", "deviation", F.posexplode("whitened").alias("_i", "whitened")).select(
        "vec_id",
        (F.col("_i") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("_i")).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings table whitened along its eight leading components."""
    return whitened_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))

"""Centroid clustering of quantized vectors, with products counted bit by bit.

Components are integers. Bit i of all 64 components of a vector is packed into one 64-bit
word, its plane i. An inner product is then a weighted sum of the numbers of bits that a
plane of the vector and one of the centroid have in common, and so is a squared length.
All distances are exact, so rounding never moves a vector between centroids and results
don't depend on how rows are dealt to tasks.

Centroids are few and travel with each task. A round adds up the members of each centroid
within the tasks; only these sums are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.text import saved

DIMENSIONS = 64
SCALE = 256
CENTROIDS = 40
ROUNDS = 5
# Sums of squares of so large components still fit into 64 bits.
LARGEST = 2**27
ROWS_AT_ONCE = 4_096

RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def quantized(vector: Column) -> Column:
    """floor(SCALE x) of 64 finite components; null for any other vector."""
    parts = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    # NaN compares as larger than every number.
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LARGEST / SCALE))
    return F.when((F.size(vector) == DIMENSIONS) & usable, parts)


def bit_planes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Planes of integer vectors (one row each), and the weight of each plane.

    As many planes as the values need; the last one holds the signs, so its weight is negative.
    """
    bits = int(np.abs(values).max(initial=0)).bit_length() + 1
    planes = np.stack(
        [np.packbits((values >> i & 1).astype(np.uint8), axis=1, bitorder="little").view("<u8")[:, 0] for i in range(bits)],
        axis=1,
    )
    weights = np.array([1 << i for i in range(bits)], dtype=np.int64)
    weights[-1] *= -1
    return planes, weights


def inner_products(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Exact inner products of every vector on the left with every one on the right."""
    (a, a_weights), (b, b_weights) = left, right
    total = np.zeros((len(a), len(b)), dtype=np.int64)
    for i, weight in enumerate(a_weights):
        for j, other in enumerate(b_weights):
            total += weight * other * np.bitwise_count(a[:, i, None] & b[None, :, j]).astype(np.int64)
    return total


def nearest(values: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (ties: the smaller number) and its squared distance."""
    products = inner_products(bit_planes(values), bit_planes(centroids))
    distances = (values**2).sum(axis=1)[:, None] - 2 * products + (centroids**2).sum(axis=1)
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(cluster)), cluster]


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    for batch in batches:
        for i in range(0, len(batch), ROWS_AT_ONCE):
            rows = batch.iloc[i : i + ROWS_AT_ONCE]
            yield rows, np.array(rows["vector"].tolist(), dtype=np.int64).reshape(-1, DIMENSIONS)


def _member_sums(centroids: np.ndarray):
    """Adds up the members of each centroid that a task holds."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(centroids.shape, dtype=np.int64)
        members = np.zeros(len(centroids), dtype=np.int64)
        for _, values in _blocks(batches):
            cluster, _ = nearest(values, centroids)
            np.add.at(total, cluster, values)
            members += np.bincount(cluster, minlength=len(centroids))
        cluster, part = np.divmod(np.arange(total.size), DIMENSIONS)
        rows = pd.DataFrame({"cluster": cluster, "part": part, "total": total.ravel(), "members": members[cluster]})
        yield rows[rows["members"] > 0]

    return sums


def _assigned(centroids: np.ndarray):
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, values in _blocks(batches):
            cluster, distance = nearest(values, centroids)
            yield pd.DataFrame({"vec_id": rows["vec_id"], "cluster": cluster, "distance": distance})

    return assign


def centroid_clusters(
    vectors: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS, seed: int = 2
) -> DataFrame:
    """Clusters of the vectors with 64 finite components.

    ``vectors`` has vec_id and embedding. The first centroids are the ``count`` vectors with
    the smallest SHA-256 of "seed:vec_id" (fewer vectors: all of them). Each round moves every centroid
    to the floor of its members' mean; one without members stays. Returns vec_id, cluster,
    the squared distance to its centroid, the sum of distances over the cluster and over
    all vectors, and a hash of the centroid.

    Other vectors, and those with components of 524,288 or more, whose squares exceed 64
    bits, take no part. Repeated rows count as often as they occur. Without vectors the result is empty.
    """
    spark = vectors.sparkSession
    kept = saved(vectors.select("vec_id", quantized(F.col("embedding")).alias("vector")).where("vector IS NOT NULL"))
    draw = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    starts = kept.orderBy(draw, "vector").limit(count).collect()
    if not starts:
        return spark.createDataFrame([], RESULT)
    centroids = np.array([r["vector"] for r in starts], dtype=np.int64)
    for _ in range(rounds):
        sums = (
            kept.select("vector")
            .mapInPandas(_member_sums(centroids), "cluster int, part int, total long, members long")
            .groupBy("cluster", "part")
            .agg(F.sum("total").alias("total"), F.sum("members").alias("members"))
        )
        for r in sums.collect():  # one row per centroid and component
            centroids[r["cluster"], r["part"]] = r["total"] // r["members"]

    placed = saved(kept.mapInPandas(_assigned(centroids), "vec_id long, cluster int, distance long"))
    hashes = [(i, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centroids)]
    inertia = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    clusters = inertia.join(
        F.broadcast(spark.createDataFrame(hashes, "cluster int, centroid_sha256 string")), "cluster"
    ).withColumn("inertia", placed.agg(F.sum("distance")).scalar())
    return placed.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of the embeddings table."""
    return centroid_clusters(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))

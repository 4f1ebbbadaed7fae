"""Keep one row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the first row in ``order``; all columns kept.

    Written as ``row_number() == 1`` so Spark plans a window group limit: each
    task keeps only its first row per key before the shuffle, and the shuffle
    is hash-partitioned on the full key, so a station or file that holds many
    keys is spread over many tasks. ``order`` must break every tie (end it
    with a unique id) so the result does not depend on partitioning.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_first", F.row_number().over(w))
        .where(F.col("_first") == 1)
        .drop("_first")
    )

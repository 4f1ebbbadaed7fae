"""Top-n per group and most frequent value per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame, group: list[str], order: list[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (ties must be broken).

    Meant for aggregated input (one row per group member), where each group
    is bounded by its number of members, not by the raw row count. Spark adds
    a partial window group limit before the shuffle, so each task forwards at
    most ``n`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(
        F.col(rank_col) <= n
    )


def most_frequent(
    df: DataFrame, keys: list[str], value: str, out: str, tie: Column | None = None
) -> DataFrame:
    """Per ``keys``, the ``value`` held by most rows; ties to the smallest value.

    Counts (keys, value) pairs first, with partial aggregation before the
    shuffle, so a hot key costs one row per distinct value, then ranks the
    distinct values of each key.
    """
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_rows"))
    order = [F.col("_rows").desc(), tie if tie is not None else F.col(value).asc()]
    return (
        top_n(counted, keys, order, 1, "_rank")
        .select(*keys, F.col(value).alias(out))
    )

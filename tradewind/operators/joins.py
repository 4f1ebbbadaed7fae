"""Joins of many rows with a table of one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks that the rows of one key are dealt to.
SHARES = 32


def join_spread(
    rows: DataFrame, per_key: DataFrame, keys: list[str], spread_by: str, how: str = "inner", shares: int = SHARES
) -> DataFrame:
    """``rows`` joined with ``per_key``, where one key may hold a large part of ``rows``.

    The rows of each key are dealt to ``shares`` tasks by a hash of ``spread_by`` (a
    column that differs between them), and ``per_key``, at most one row per key, is
    repeated for each share. ``how`` is inner or left. Spark still broadcasts
    ``per_key`` instead when the size it measures allows that.
    """
    dealt = rows.withColumn("_share", F.pmod(F.xxhash64(spread_by), F.lit(shares)).cast("int"))
    every = F.sequence(F.lit(0), F.lit(shares - 1))
    return dealt.join(per_key.withColumn("_share", F.explode(every)), [*keys, "_share"], how).drop("_share")

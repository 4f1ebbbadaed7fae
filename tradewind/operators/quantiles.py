"""Exact values at given ranks within groups, without sorting whole groups.

A per-group window over all rows puts a whole group in one task, and Spark's
``percentile`` aggregate keeps every distinct value of a group in one buffer.
Either breaks when one group holds a large share of the data. Instead, rows
are counted per group, bucket and value. Buckets keep the order of the values:
they are equally wide in the signed logarithm. A window over one group's bucket
totals finds the bucket that holds a wanted rank, and a window over that
bucket's counted values finds the value.

The counts are joined with the wanted buckets on group and bucket, so a large
group is spread over as many tasks as it has buckets, and the plan is the same
for few and many groups. Values must be longs or doubles without NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per unit of the natural logarithm: each is about 0.4% wide.
BUCKETS_PER_UNIT = 256


def value_bucket(value: Column, per_unit: int = BUCKETS_PER_UNIT) -> Column:
    """A number that never falls as the value rises."""
    v = value.cast("double")
    scaled = F.signum(v) * F.log1p(F.abs(v)) * per_unit
    most = F.lit(710.0 * per_unit)  # log1p of the largest double is below 710
    return F.floor(F.greatest(F.least(scaled, most), -most)).cast("long")


def _pick(counted: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Rows of ``counted`` whose cumulative count range covers the rank ``_r``."""
    up_to_here = (
        Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    )
    before = F.sum("_cnt").over(up_to_here) - F.col("_cnt")
    return (
        counted.withColumn("_before", before)
        .where((F.col("_before") < F.col("_r")) & (F.col("_r") <= F.col("_before") + F.col("_cnt")))
        .withColumn("_r", F.col("_r") - F.col("_before"))
    )


def select_ranks(
    values: DataFrame,
    keys: list[str],
    value: str,
    ranks: dict[str, Column],
    per_unit: int = BUCKETS_PER_UNIT,
) -> DataFrame:
    """Exact value at each wanted rank of ``value`` within each group.

    ``ranks`` maps a target name to an expression of ``n`` (the group's row
    count) giving a 1-based rank between 1 and ``n``. Returns ``keys``, ``n``,
    ``target`` and ``value`` (the value at that rank, ties counted as separate
    rows). Null values are skipped; groups with a null key are left out.
    """
    counted = (
        values.select(*keys, F.col(value).alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy(*keys, value_bucket(F.col("_v"), per_unit).alias("_b"), "_v")
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )
    totals = (
        counted.groupBy(*keys, "_b")
        .agg(F.sum("_cnt").alias("_cnt"))
        .withColumn("n", F.sum("_cnt").over(Window.partitionBy(*keys)))
    )
    targets = F.array(
        *[F.struct(F.lit(t).alias("target"), r.cast("long").alias("_r")) for t, r in ranks.items()]
    )
    wanted = _pick(
        totals.select("*", F.inline(targets)), [*keys, "target"], "_b"
    ).select(*keys, "_b", "n", "target", "_r")
    return _pick(counted.join(wanted, [*keys, "_b"]), [*keys, "target"], "_v").select(
        *keys, "n", "target", F.col("_v").alias("value")
    )


def exact_medians(values: DataFrame, keys: list[str], value: str, **options) -> DataFrame:
    """Exact median of ``value`` per group: the middle value, or the mean of
    the two middle values for an even count, as a double.

    Returns ``keys``, ``rows`` (non-null values in the group) and ``median``.
    """
    picked = select_ranks(
        values,
        keys,
        value,
        {
            "lower": F.floor((F.col("n") + 1) / 2),
            "upper": F.floor(F.col("n") / 2) + 1,
        },
        **options,
    )
    return picked.groupBy(*keys).agg(
        F.max("n").alias("rows"),
        (
            (
                F.max(F.when(F.col("target") == "lower", F.col("value").cast("double")))
                + F.max(F.when(F.col("target") == "upper", F.col("value").cast("double")))
            )
            / 2
        ).alias("median"),
    )

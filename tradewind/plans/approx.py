"""Approximate aggregates with stated error bounds.

Sketches keep a bounded state per group whatever the group's size, and merge
across partitions, so a group holding a large share of the lines costs no
more memory than a small one:

- distinct codes per country: HyperLogLog++ (``approx_count_distinct``) with
  a 1% relative standard deviation, so 5% is five standard deviations;
- price quantiles per flow: Greenwald-Khanna summaries
  (``percentile_approx``) with accuracy 10,000, a rank error of at most
  0.0001 times the row count, well inside the 1% allowed;
- heavy-hitter countries: the number of distinct countries does not grow
  with the history, so exact counts with partial aggregation are cheaper
  than a sketch and trivially within the allowed count error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators.quantiles import select_ranks
from tradewind.plans.views import load, trade_lines

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_commodities_by_country(records: DataFrame) -> DataFrame:
    """Estimated distinct trimmed commodity codes per trimmed country."""
    return (
        trade_lines(records)
        .where((F.col("country") != "") & (F.col("commodity_code") != ""))
        .groupBy("country")
        .agg(F.approx_count_distinct("commodity_code", DISTINCT_RSD).alias("estimated_codes"))
    )


def approx_price_quantiles_by_flow(records: DataFrame) -> DataFrame:
    """Line count and 50th, 90th and 99th percentile price per flow, each a price of the flow."""
    lines = trade_lines(records).where(
        F.col("canonical_flow").isNotNull() & F.col("price_value").isNotNull()
    )
    shares = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    ranks = {name: F.greatest(F.ceil(F.col("n") * q), F.lit(1)) for name, q in shares.items()}
    picked = select_ranks(lines.withColumnRenamed("canonical_flow", "_f"), ["_f"], "price_value", ranks)
    return picked.groupBy(F.col("_f").alias("flow")).agg(
        F.max("n").alias("rows"),
        *[F.max(F.when(F.col("target") == name, F.col("value"))).alias(name) for name in shares],
    )


def heavy_hitter_countries(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Countries holding at least ``share`` of all non-header lines with a country."""
    counts = (
        trade_lines(records)
        .where(F.col("country") != "")
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("estimated_rows"))
    )
    total = counts.agg(F.sum("estimated_rows")).scalar()
    return counts.where(F.col("estimated_rows") >= total * share)


# ---------------------------------------------------------------- table jobs


def approx_distinct_commodities_by_country_job(spark: SparkSession, tables_dir: str):
    return approx_distinct_commodities_by_country(load(spark, tables_dir, "trade_records"))


def approx_price_quantiles_by_flow_job(spark: SparkSession, tables_dir: str):
    return approx_price_quantiles_by_flow(load(spark, tables_dir, "trade_records"))


def heavy_hitter_countries_job(spark: SparkSession, tables_dir: str):
    return heavy_hitter_countries(load(spark, tables_dir, "trade_records"))

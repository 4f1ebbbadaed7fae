"""What has been loaded so far, month by month, from small stored summaries.

Each source file and month of load has one summary: a line count and two sketches, one of
distinct commodity codes (HyperLogLog) and one of prices (KLL). Sketches can be merged, so the profile of any
span of months comes from the summaries alone, and a new load only adds its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.numbers import long_value
from tradewind.functions.text import blank_to_empty, is_header
from tradewind.plans.views import load
from tradewind.session import new_work_dir
from tradewind.sources.sinks import path_exists

# 2 ** 14 registers: a standard error of 0.8%.
CODE_SKETCH = 14
# A rank error of about 0.1%.
PRICE_SKETCH = 4_000


def load_summaries(records: DataFrame) -> DataFrame:
    """One summary per source file and month of load: lines, codes and prices (sketches)."""
    code, price = blank_to_empty("commodity_code"), long_value("price")
    return (
        records.where(~is_header("country_or_area"))
        .select("source_file", F.trunc("loaded_at", "month").alias("load_month"), code.alias("code"), price.alias("price"))
        .where("code != '' AND price IS NOT NULL")
        .groupBy("source_file", "load_month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.hll_sketch_agg("code", CODE_SKETCH).alias("codes"),
            F.kll_sketch_agg_bigint("price", PRICE_SKETCH).alias("prices"),
        )
    )


def add_summaries(spark: SparkSession, records: DataFrame, table: str) -> None:
    """Store summaries of the files and months in ``records`` that ``table`` has none of yet.

    Pass newly loaded lines, whole months of each file. Passing them again adds nothing.
    """
    new = load_summaries(records)
    if path_exists(spark, table):
        new = new.join(spark.read.parquet(table).select("source_file", "load_month"), ["source_file", "load_month"], "left_anti")
        # Fixed before the write adds files to the table that is read here.
        new = new.checkpoint()
    new.write.mode("append").parquet(table)


def trade_profile_to_date(summaries: DataFrame) -> DataFrame:
    """Lines, distinct codes and median price of everything loaded up to the end of each month."""
    monthly = (
        summaries.groupBy("load_month")
        .agg(
            F.sum("lines").alias("lines"),
            F.hll_union_agg("codes").alias("codes"),
            F.kll_merge_agg_bigint("prices", PRICE_SKETCH).alias("prices"),
        )
        .checkpoint()
    )
    # From here on there is one row per month; each counts in its own month and all later ones.
    later = monthly.select(F.col("load_month").alias("month"))
    return (
        monthly.join(later, F.col("load_month") <= F.col("month"))
        .groupBy(F.col("month").alias("load_month"))
        .agg(
            F.sum("lines").alias("lines"),
            F.hll_sketch_estimate(F.hll_union_agg("codes")).alias("estimated_codes"),
            F.kll_sketch_get_quantile_bigint(F.kll_merge_agg_bigint("prices", PRICE_SKETCH), F.lit(0.5)).alias("median_price"),
        )
    )


def trade_profile_to_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = f"{new_work_dir(spark, 'load-summaries')}/summaries"
    add_summaries(spark, load(spark, tables_dir, "trade_records"), table)
    return trade_profile_to_date(spark.read.parquet(table))

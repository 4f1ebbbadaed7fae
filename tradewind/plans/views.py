"""Cleaned views of the landed tables that the jobs share.

The row rules (what counts as blank, as a valid price or year) are written
once here. A view defines every derived column; Catalyst drops the ones a
job does not use, so a job still reads only the columns it needs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.numbers import (
    four_digit_year,
    int_value,
    long_value,
    positive_digits_long,
)
from tradewind.functions.text import blank_to_empty, is_header

# The four trade flows, canonical spelling.
FLOWS = ("Import", "Export", "Re-Export", "Re-Import")


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def canonical_flow(c) -> F.Column:
    """The canonical flow name when the trimmed text matches one ignoring case."""
    lowered = F.lower(blank_to_empty(c))
    expr = None
    for name in FLOWS:
        cond = lowered == F.lit(name.lower())
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def trade_lines(records: DataFrame) -> DataFrame:
    """Non-header trade lines with trimmed keys and parsed numbers.

    Text keys are trimmed with null read as empty; ``price_value`` is the
    64-bit price when the trimmed text is an optional sign and digits,
    ``year_value`` the 32-bit year under the same rule, ``year4`` the year
    when it is exactly four digits, ``weight_value`` a positive digits-only
    weight. Invalid values are null.
    """
    return records.where(~is_header("country_or_area")).select(
        "record_id",
        "source_file",
        "line_no",
        "loaded_at",
        blank_to_empty("country_or_area").alias("country"),
        blank_to_empty("year").alias("year"),
        blank_to_empty("commodity_code").alias("commodity_code"),
        blank_to_empty("flow").alias("flow"),
        blank_to_empty("category").alias("category"),
        blank_to_empty("unit").alias("unit"),
        long_value("price").alias("price_value"),
        int_value("year").alias("year_value"),
        four_digit_year("year").alias("year4"),
        positive_digits_long("weight").alias("weight_value"),
        canonical_flow("flow").alias("canonical_flow"),
    )


# ---------------------------------------------------------------- SQL fragments
#
# DuckDB expressions with the same row rules, used to write the SQL
# statements that the tests check each job against.


def trim_sql(col: str) -> str:
    """Trimmed text of ``col`` with null read as empty."""
    return f"regexp_replace(coalesce({col}, ''), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def raw_trim_sql(col: str) -> str:
    """Trimmed text of ``col``; null stays null."""
    return f"regexp_replace({col}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def long_sql(text: str) -> str:
    """64-bit integer of an optional sign and ASCII digits, else null."""
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"


def int_sql(text: str) -> str:
    """32-bit integer of an optional sign and ASCII digits, else null."""
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS INTEGER) END"


def decimal_sql(text: str, to: str = "DOUBLE") -> str:
    """Decimal number (sign, digits, fraction, exponent) cast to ``to``, else null."""
    return (
        f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({text} AS {to}) END"
    )


def canonical_flow_sql(col: str) -> str:
    lowered = f"lower({trim_sql(col)})"
    cases = " ".join(f"WHEN {lowered} = '{f.lower()}' THEN '{f}'" for f in FLOWS)
    return f"CASE {cases} END"


# Non-header trade lines with trimmed keys and parsed numbers, as a CTE.
TRADE_LINES_SQL = f"""
trade AS (
  SELECT *,
    {trim_sql('country_or_area')} AS t_country,
    {trim_sql('year')} AS t_year,
    {trim_sql('flow')} AS t_flow,
    {trim_sql('category')} AS t_category,
    {trim_sql('commodity_code')} AS t_code,
    {trim_sql('unit')} AS t_unit,
    {long_sql(trim_sql('price'))} AS v_price,
    {int_sql(raw_trim_sql('year'))} AS v_year,
    CASE WHEN regexp_full_match({trim_sql('year')}, '[0-9]{{4}}') THEN CAST({trim_sql('year')} AS INTEGER) END AS v_year4,
    CASE WHEN regexp_full_match({trim_sql('weight')}, '[0-9]+') AND TRY_CAST({trim_sql('weight')} AS BIGINT) > 0
         THEN TRY_CAST({trim_sql('weight')} AS BIGINT) END AS v_weight,
    {canonical_flow_sql('flow')} AS c_flow
  FROM trade_records
  WHERE NOT starts_with(country_or_area, 'country_or_area')
)"""

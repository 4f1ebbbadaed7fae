"""Table-level steps the reports are composed of.

Each step is a DataFrame-to-DataFrame function built from the column
expressions in ``tradewind.functions``, so a report reads as a short chain of
named steps while Catalyst still fuses the chain into one scan, one filter
and one two-phase aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.functions.numbers import DECIMAL_PATTERN, int_value, long_value
from tradewind.functions.text import (
    HEADER_PREFIX,
    blank_to_empty,
    equals_ignore_case,
    not_blank,
    trimmed,
)

# Special values a strict float field may hold besides decimal numbers.
FLOAT_SPECIALS_PATTERN = r"\A(NaN|[+-]?Infinity)\z"


def _all(conditions: Iterable[Column]) -> Column:
    result = F.lit(True)
    for c in conditions:
        result = result & c
    return result


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- filters


def drop_header_rows(df: DataFrame, col: str = "country_or_area", prefix: str = HEADER_PREFIX) -> DataFrame:
    """Rows whose raw ``col`` does not start with ``prefix`` (null is kept)."""
    return df.where(~F.coalesce(F.col(col).startswith(prefix), F.lit(False)))


def require_fields(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Rows whose trimmed fields are all non-blank; a short row has null there."""
    return df.where(_all(not_blank(c) for c in cols))


def filter_ignore_case(df: DataFrame, **equals: str) -> DataFrame:
    """Rows whose trimmed fields equal the given texts, ignoring letter case."""
    return df.where(_all(equals_ignore_case(c, v) for c, v in equals.items()))


def filter_exact(df: DataFrame, **equals: str) -> DataFrame:
    """Rows whose trimmed fields equal the given texts exactly ('02016' is not '2016')."""
    return df.where(_all(blank_to_empty(c) == F.lit(str(v)) for c, v in equals.items()))


# ---------------------------------------------------------------- cleaning and conversion


def trim_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """The columns trimmed of U+0000 to U+0020 at both ends; case kept."""
    return df.withColumns({c: trimmed(c) for c in cols})


def keep_valid_long(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Rows whose trimmed ``col`` is a 64-bit integer, converted into ``out``."""
    target = out or col
    return df.withColumn(target, long_value(col)).where(F.col(target).isNotNull())


def keep_valid_int(df: DataFrame, cols: Iterable[str], trim: bool = False) -> DataFrame:
    """Rows whose ``cols`` are all 32-bit integers (untrimmed by default), converted."""
    cols = list(cols)
    converted = df.withColumns({c: int_value(c, trim=trim) for c in cols})
    return converted.where(_all(F.col(c).isNotNull() for c in cols))


def require_float(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """``col`` as a 32-bit float; a value that is not a number fails the job."""
    text = trimmed(col)
    readable = F.coalesce(
        text.rlike(DECIMAL_PATTERN) | text.rlike(FLOAT_SPECIALS_PATTERN), F.lit(False)
    )
    failure = F.raise_error(
        F.concat(F.lit(f"not a number in {col}: "), F.coalesce(F.col(col), F.lit("null")))
    )
    value = F.when(readable, text.try_cast("float")).otherwise(failure.cast("float"))
    return df.withColumn(out or col, value)


def project_key_measure(df: DataFrame, keys: dict[str, Column | str], measure: str) -> DataFrame:
    """Only the keys (columns or constant labels) and the measure."""
    return df.select(*[_as_col(v).alias(k) for k, v in keys.items()], measure)


# ---------------------------------------------------------------- aggregations


def labelled_count(df: DataFrame, label: str, label_col: str, name: str = "transactions") -> DataFrame:
    """One row (label, count) for the whole table, or no row when it is empty."""
    return df.groupBy(F.lit(label).alias(label_col)).agg(F.count(F.lit(1)).alias(name))


def count_by(df: DataFrame, keys: dict[str, Column | str], name: str = "transactions") -> DataFrame:
    """Rows per case-sensitive key."""
    return df.groupBy(*[_as_col(v).alias(k) for k, v in keys.items()]).agg(
        F.count(F.lit(1)).alias(name)
    )


def sum_count_by(df: DataFrame, keys: dict[str, Column | str], measure: str) -> DataFrame:
    """Exact ``(sum, count)`` of ``measure`` per key: a state that merges by addition."""
    return df.groupBy(*[_as_col(v).alias(k) for k, v in keys.items()]).agg(
        F.sum(measure).alias("sum"), F.count(measure).alias("count")
    )


def merge_sum_counts(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Add two ``sum_count_by`` states key by key."""
    return (
        a.unionByName(b)
        .groupBy(*keys)
        .agg(F.sum("sum").alias("sum"), F.sum("count").alias("count"))
    )


def mean_by(df: DataFrame, keys: dict[str, Column | str], measure: str, name: str) -> DataFrame:
    """The exact sum of ``measure`` divided once by the count, per key, as a double."""
    state = sum_count_by(df, keys, measure)
    return state.select(
        *keys, (F.col("sum").cast("double") / F.col("count")).alias(name)
    )


def labelled_min_max(
    df: DataFrame, measure: str, label: str, label_col: str = "label", low: str = "min", high: str = "max"
) -> DataFrame:
    """One row (label, min, max) for the whole table, or no row when it is empty."""
    return df.groupBy(F.lit(label).alias(label_col)).agg(
        F.min(measure).alias(low), F.max(measure).alias(high)
    )


def min_max_by(
    df: DataFrame, keys: dict[str, Column | str], measure: str, low: str = "min_value", high: str = "max_value"
) -> DataFrame:
    """Lowest and highest ``measure`` per key."""
    return df.groupBy(*[_as_col(v).alias(k) for k, v in keys.items()]).agg(
        F.min(measure).alias(low), F.max(measure).alias(high)
    )


# ---------------------------------------------------------------- order and shape


def order_by_key(df: DataFrame, key: str) -> DataFrame:
    """Ascending byte order of a text key (years sort as text)."""
    return df.orderBy(F.col(key).asc())


def order_by_country_year(df: DataFrame) -> DataFrame:
    """Country first (byte order), then numeric year."""
    return df.orderBy(F.col("country").asc(), F.col("year").asc())


def metrics_to_rows(df: DataFrame, labels: dict[str, str], label_col: str = "label", value_col: str = "value") -> DataFrame:
    """Aggregate columns turned into (label, value) rows, in the order given."""
    renamed = df.select(*[F.col(c).alias(lbl) for c, lbl in labels.items()])
    return renamed.unpivot([], list(labels.values()), label_col, value_col)

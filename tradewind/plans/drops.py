"""Newly delivered raw trade lines: parse, validate, quarantine.

Each delivered line is prepared (one trailing carriage return and one
leading byte-order mark removed), header lines are dropped by content, and
the rest is split on every ``;`` without quoting into the ten positional
text fields the history stores. Validation gives each failing line the first
reason it fails; failing lines go to a quarantine table and never reach the
history. All steps are per-line expressions, so they run unchanged on a
stream of deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.numbers import four_digit_year, long_value
from tradewind.functions.text import blank_to_empty
from tradewind.plans.views import canonical_flow, load, trim_sql
from tradewind.sources.delimited import (
    TRADE_FIELDS,
    is_header_line,
    prepare_line,
    split_trade_lines,
)
from tradewind.sources.sinks import path_exists

DROP_KEYS = ("drop_id", "file_name", "line_no", "arrived_at")


def parse_trade_drops(drops: DataFrame) -> DataFrame:
    """Delivered lines split into the ten text fields; header lines dropped."""
    return split_trade_lines(drops, "line", keep=DROP_KEYS)


def classify_drop_lines(drops: DataFrame) -> DataFrame:
    """Every delivered line with its prepared text, header flag and first failing reason.

    ``reason`` is null for a line that passes every check and for headers.
    """
    prepared = drops.select(*DROP_KEYS, prepare_line("line").alias("line"))
    # A generator's result is computed once; a plain column would be split again at each use.
    split_once = prepared.select("*", F.explode(F.array(F.split("line", ";", -1))).alias("_pieces"))
    pieces = F.col("_pieces")
    header = is_header_line(F.col("line"))
    reason = (
        F.when(header, F.lit(None).cast("string"))
        .when(F.size(pieces) < 10, "short")
        .when(F.size(pieces) > 10, "extra_fields")
        .when(blank_to_empty(F.get(pieces, 0)) == "", "blank_country")
        .when(four_digit_year(F.get(pieces, 1)).isNull(), "bad_year")
        .when(canonical_flow(F.get(pieces, 4)).isNull(), "bad_flow")
        .when(long_value(F.get(pieces, 5)).isNull(), "bad_price")
    )
    return split_once.select(*DROP_KEYS, "line", header.alias("is_header"), reason.alias("reason"))


def trade_drop_rejects(drops: DataFrame) -> DataFrame:
    """Failing delivered lines with the first reason each fails."""
    return (
        classify_drop_lines(drops)
        .where(F.col("reason").isNotNull())
        .select("drop_id", "file_name", "line_no", "reason", "line")
    )


def accepted_drop_rows(drops: DataFrame) -> DataFrame:
    """Parsed rows of the delivered lines that pass every check."""
    ok = classify_drop_lines(drops).where(~F.col("is_header") & F.col("reason").isNull())
    return split_trade_lines(ok, "line", keep=DROP_KEYS)


def _append_new(rows: DataFrame, path: str, ids: tuple[int, int]) -> None:
    """Append the rows whose drop_id the table at ``path`` does not hold yet; ``ids`` are their bounds."""
    spark = rows.sparkSession
    if path_exists(spark, path):
        held = spark.read.parquet(path).where(F.col("drop_id").between(*ids)).select("drop_id")
        rows = rows.join(held, "drop_id", "left_anti").select(*rows.columns)
    rows.write.mode("append").parquet(path)


def route_drops(drops: DataFrame, history_path: str, quarantine_path: str) -> None:
    """Append passing lines to the history and failing lines to the quarantine.

    A run that stopped between or within the two writes can be run again: lines that are
    there already are not written twice.
    """
    ids = tuple(drops.agg(F.min("drop_id"), F.max("drop_id")).first())
    if ids[0] is not None:
        _append_new(trade_drop_rejects(drops), quarantine_path, ids)
        _append_new(accepted_drop_rows(drops), history_path, ids)


def append_parsed_drops(drops: DataFrame, path: str) -> None:
    """Append the parsed delivered lines to a Parquet table."""
    parse_trade_drops(drops).write.mode("append").parquet(path)


def drop_file_quality(drops: DataFrame) -> DataFrame:
    """Per delivered file: lines, deliveries, header, rejected and accepted lines."""
    per_file = classify_drop_lines(drops).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("line_no") == 1, 1)).alias("deliveries"),
        F.count(F.when(F.col("is_header"), 1)).alias("header_lines"),
        F.count(F.col("reason")).alias("rejected_lines"),
    )
    return per_file.withColumn(
        "accepted_lines", F.col("lines") - F.col("header_lines") - F.col("rejected_lines")
    )


# ---------------------------------------------------------------- table jobs


def parse_trade_drops_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_trade_drops(load(spark, tables_dir, "trade_drops"))


def trade_drop_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trade_drop_rejects(load(spark, tables_dir, "trade_drops"))


def drop_file_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_file_quality(load(spark, tables_dir, "trade_drops"))


# ---------------------------------------------------------------- SQL statements

PREPARED_DROPS_SQL = """
prepared AS (
  SELECT drop_id, file_name, line_no, arrived_at,
         regexp_replace(regexp_replace(line, '\\r$', ''), '^' || chr(65279), '') AS line
  FROM trade_drops)"""

PARSED_DROPS_SQL = (
    PREPARED_DROPS_SQL
    + """,
parsed AS (
  SELECT drop_id, file_name, line_no, arrived_at, """
    + ", ".join(f"string_split(line, ';')[{i + 1}] AS {f}" for i, f in enumerate(TRADE_FIELDS))
    + """
  FROM prepared WHERE NOT starts_with(line, 'country_or_area'))"""
)

PARSE_TRADE_DROPS_SQL = f"WITH {PARSED_DROPS_SQL}\nSELECT * FROM parsed"

CLASSIFIED_DROPS_SQL = (
    PREPARED_DROPS_SQL
    + f""",
classified AS (
  SELECT *, starts_with(line, 'country_or_area') AS is_header,
    CASE
      WHEN starts_with(line, 'country_or_area') THEN NULL
      WHEN len(string_split(line, ';')) < 10 THEN 'short'
      WHEN len(string_split(line, ';')) > 10 THEN 'extra_fields'
      WHEN {trim_sql("string_split(line, ';')[1]")} = '' THEN 'blank_country'
      WHEN NOT regexp_full_match({trim_sql("string_split(line, ';')[2]")}, '[0-9]{{4}}') THEN 'bad_year'
      WHEN lower({trim_sql("string_split(line, ';')[5]")}) NOT IN ('import', 'export', 're-export', 're-import') THEN 'bad_flow'
      WHEN NOT regexp_full_match({trim_sql("string_split(line, ';')[6]")}, '[+-]?[0-9]+')
        OR TRY_CAST({trim_sql("string_split(line, ';')[6]")} AS BIGINT) IS NULL THEN 'bad_price'
    END AS reason
  FROM prepared)"""
)

TRADE_DROP_REJECTS_SQL = f"""
WITH {CLASSIFIED_DROPS_SQL}
SELECT drop_id, file_name, line_no, reason, line FROM classified WHERE reason IS NOT NULL"""

DROP_FILE_QUALITY_SQL = f"""
WITH {CLASSIFIED_DROPS_SQL},
q AS (
  SELECT file_name, count(*) AS lines, count(CASE WHEN line_no = 1 THEN 1 END) AS deliveries,
         count(CASE WHEN is_header THEN 1 END) AS header_lines, count(reason) AS rejected_lines
  FROM classified GROUP BY 1)
SELECT *, lines - header_lines - rejected_lines AS accepted_lines FROM q"""

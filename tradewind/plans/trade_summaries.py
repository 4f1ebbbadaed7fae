"""Aggregate views of the trade history beyond the eight reports.

All jobs start from ``trade_lines``: non-header lines with trimmed keys and
parsed numbers. Keys are trimmed, case-sensitive text unless a job says
otherwise. Sums of prices are exact 64-bit sums; under ANSI mode an overflow
fails the job.

Scale notes. Every aggregation is partial before its shuffle, so a country
holding a tenth of the lines (or imports holding half) adds one partial row
per task and key, not a hot task. Rankings and shares run windows over the
aggregated table, one row per (group, member), never over raw lines. Exact
medians use ``exact_medians``, which narrows value ranges with bucket counts
instead of sorting a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.functions.numbers import four_digit_year, long_value
from tradewind.functions.text import blank_to_empty, equals_ignore_case, is_header
from tradewind.operators.joins import join_spread
from tradewind.operators.quantiles import exact_medians
from tradewind.operators.ranking import most_frequent, top_n
from tradewind.operators.steps import metrics_to_rows
from tradewind.plans.trade_reports import REPORT_COUNTRY, REPORT_YEAR
from tradewind.plans.views import (
    TRADE_LINES_SQL,
    canonical_flow,
    load,
    long_sql,
    trade_lines,
    trim_sql,
)


def _rows() -> Column:
    return F.count(F.lit(1))


def _priced(records: DataFrame) -> DataFrame:
    return trade_lines(records).where(F.col("price_value").isNotNull())


def transactions_by_country(records: DataFrame) -> DataFrame:
    """Lines per trimmed, case-sensitive country text."""
    return (
        trade_lines(records)
        .where(F.col("country") != "")
        .groupBy("country")
        .agg(_rows().alias("transactions"))
    )


def distinct_countries_by_year(records: DataFrame) -> DataFrame:
    """Distinct trimmed country texts per trimmed year text.

    Written as two aggregations (year and country, then year) so each
    shuffle carries partially aggregated rows.
    """
    pairs = (
        trade_lines(records)
        .where((F.col("year") != "") & (F.col("country") != ""))
        .select("year", "country")
        .distinct()
    )
    return pairs.groupBy("year").agg(_rows().alias("countries"))


def transactions_rollup_year_flow(records: DataFrame) -> DataFrame:
    """Lines per (year, flow), with per-year subtotals and a grand total.

    ``level`` is 0 for (year, flow), 1 for a year subtotal (flow null) and 2
    for the grand total. The rollup runs over the (year, flow) counts, so
    the raw lines are aggregated once and never expanded.
    """
    pairs = (
        trade_lines(records)
        .where((F.col("year") != "") & (F.col("flow") != ""))
        .groupBy("year", "flow")
        .agg(_rows().alias("n"))
    )
    gid = F.grouping_id()
    return pairs.rollup("year", "flow").agg(
        F.when(gid == 0, 0).when(gid == 1, 1).otherwise(2).cast("int").alias("level"),
        F.sum("n").alias("transactions"),
    ).select("year", "flow", "level", "transactions")


def trade_record_quality(records: DataFrame) -> DataFrame:
    """Lines per first defect: header, short, blank or bad fields, or ok.

    Every line gets exactly one reason, so the counts sum to the table size.
    """
    reason = (
        F.when(is_header("country_or_area"), "header")
        .when(F.col("category").isNull(), "short")
        .when(blank_to_empty("country_or_area") == "", "blank_country")
        .when(blank_to_empty("year") == "", "blank_year")
        .when(four_digit_year("year").isNull(), "bad_year")
        .when(blank_to_empty("flow") == "", "blank_flow")
        .when(canonical_flow("flow").isNull(), "bad_flow")
        .when(blank_to_empty("price") == "", "blank_price")
        .when(long_value("price").isNull(), "bad_price")
        .otherwise("ok")
    )
    return records.groupBy(reason.alias("reason")).agg(_rows().alias("rows"))


def price_sum_count_by_country_year(records: DataFrame) -> DataFrame:
    """Exact price sum and line count per (country, year) text: a mergeable state."""
    return (
        _priced(records)
        .where((F.col("country") != "") & (F.col("year") != ""))
        .groupBy("country", "year")
        .agg(F.sum("price_value").alias("price_sum"), _rows().alias("price_count"))
    )


def average_price_by_country_year_flow(records: DataFrame) -> DataFrame:
    """Lines, exact total and mean price per (country, year, flow) text."""
    return (
        _priced(records)
        .where((F.col("country") != "") & (F.col("year") != "") & (F.col("flow") != ""))
        .groupBy("country", "year", "flow")
        .agg(_rows().alias("transactions"), F.sum("price_value").alias("total_price"))
        .withColumn("avg_price", F.col("total_price").cast("double") / F.col("transactions"))
    )


def trade_value_by_category_year(records: DataFrame) -> DataFrame:
    """Lines and exact total price per (category, year) text."""
    return (
        _priced(records)
        .where((F.col("category") != "") & (F.col("year") != ""))
        .groupBy("category", "year")
        .agg(_rows().alias("transactions"), F.sum("price_value").alias("total_price"))
    )


def commodity_price_range_by_year(records: DataFrame) -> DataFrame:
    """Lines and price range per (commodity code, year) text; 'TOTAL' is a code."""
    return (
        _priced(records)
        .where((F.col("commodity_code") != "") & (F.col("year") != ""))
        .groupBy("commodity_code", "year")
        .agg(
            _rows().alias("transactions"),
            F.min("price_value").alias("min_price"),
            F.max("price_value").alias("max_price"),
        )
    )


def _exports(records: DataFrame) -> DataFrame:
    return _priced(records).where(F.col("canonical_flow") == "Export")


def country_export_rank_by_year(records: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` countries with the largest export total per year, ranked."""
    totals = (
        _exports(records)
        .where((F.col("country") != "") & (F.col("year") != ""))
        .groupBy("year", "country")
        .agg(F.sum("price_value").alias("export_total"))
    )
    ranked = top_n(totals, ["year"], [F.col("export_total").desc(), F.col("country").asc()], n)
    return ranked.select("year", "rank", "country", "export_total")


def top_commodities_by_country_year(records: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` commodity codes of largest total price per (country, year)."""
    totals = (
        _priced(records)
        .where(
            (F.col("country") != "")
            & (F.col("year") != "")
            & (F.col("commodity_code") != "")
            & (F.col("commodity_code") != "TOTAL")
        )
        .groupBy("country", "year", "commodity_code")
        .agg(F.sum("price_value").alias("total_price"))
    )
    ranked = top_n(
        totals,
        ["country", "year"],
        [F.col("total_price").desc(), F.col("commodity_code").asc()],
        n,
    )
    return ranked.select("country", "year", "rank", "commodity_code", "total_price")


def trade_balance_by_country_year(records: DataFrame) -> DataFrame:
    """Exports (incl. re-exports), imports (incl. re-imports) and their balance."""
    lines = _priced(records).where(
        (F.col("country") != "") & (F.col("year") != "") & F.col("canonical_flow").isNotNull()
    )
    outward = F.col("canonical_flow").isin("Export", "Re-Export")
    totals = lines.groupBy("country", "year").agg(
        F.coalesce(F.sum(F.when(outward, F.col("price_value"))), F.lit(0)).alias("exports"),
        F.coalesce(F.sum(F.when(~outward, F.col("price_value"))), F.lit(0)).alias("imports"),
    )
    return totals.withColumn("balance", F.col("exports") - F.col("imports"))


def year_over_year_export_change(records: DataFrame) -> DataFrame:
    """Export total per (country, year) next to the previous calendar year's."""
    totals = (
        _exports(records)
        .where((F.col("country") != "") & F.col("year4").isNotNull())
        .groupBy("country", F.col("year4").alias("year"))
        .agg(F.sum("price_value").alias("export_total"))
    )
    w = Window.partitionBy("country").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_total = F.when(prev_year == F.col("year") - 1, F.lag("export_total").over(w))
    return (
        totals.withColumn("prev_export_total", prev_total)
        .withColumn("change", F.col("export_total") - F.col("prev_export_total"))
        .select("country", "year", "export_total", "prev_export_total", "change")
    )


def category_share_of_exports(records: DataFrame) -> DataFrame:
    """Each category's share of a country's export total, all years together."""
    totals = (
        _exports(records)
        .where(
            (F.col("country") != "")
            & (F.col("category") != "")
            & (F.col("category") != "all_commodities")
        )
        .groupBy("country", "category")
        .agg(F.sum("price_value").alias("export_total"))
    )
    country_total = F.sum("export_total").over(Window.partitionBy("country"))
    return totals.withColumn(
        "share",
        F.when(country_total != 0, F.col("export_total").cast("double") / country_total),
    )


def total_vs_detail_reconciliation(records: DataFrame) -> DataFrame:
    """TOTAL lines against the sum of detail lines per (country, year, flow)."""
    is_total = F.col("commodity_code") == "TOTAL"
    groups = (
        _priced(records)
        .where((F.col("country") != "") & (F.col("year") != "") & (F.col("flow") != ""))
        .groupBy("country", "year", "flow")
        .agg(
            F.count(F.when(is_total, 1)).alias("total_lines"),
            F.sum(F.when(is_total, F.col("price_value"))).alias("total_price"),
            F.coalesce(F.sum(F.when(~is_total, F.col("price_value"))), F.lit(0)).alias(
                "detail_price"
            ),
        )
        .where(F.col("total_lines") > 0)
    )
    return groups.withColumn("difference", F.col("total_price") - F.col("detail_price"))


def _unit_value_lines(records: DataFrame) -> DataFrame:
    return (
        _priced(records)
        .where(
            (F.col("commodity_code") != "")
            & (F.col("year") != "")
            & F.col("weight_value").isNotNull()
        )
        .withColumn("unit_value", F.col("price_value") / F.col("weight_value"))
    )


def unit_value_by_commodity_year(records: DataFrame) -> DataFrame:
    """Total price over total weight per (commodity code, year)."""
    return (
        _unit_value_lines(records)
        .groupBy("commodity_code", "year")
        .agg(
            _rows().alias("rows"),
            F.sum("price_value").alias("total_price"),
            F.sum("weight_value").alias("total_weight"),
        )
        .withColumn("unit_value", F.col("total_price") / F.col("total_weight"))
    )


def unit_value_outliers(records: DataFrame, factor: float = 10.0, min_rows: int = 5) -> DataFrame:
    """Lines whose value per kilogram is over ``factor`` times (or under
    1/``factor`` of) the exact median of their (commodity code, year) group,
    for groups of at least ``min_rows`` lines."""
    lines = _unit_value_lines(records)
    medians = (
        exact_medians(lines, ["commodity_code", "year"], "unit_value")
        .where(F.col("rows") >= min_rows)
        .select("commodity_code", "year", F.col("median").alias("group_median"))
    )
    joined = join_spread(lines, medians, ["commodity_code", "year"], spread_by="record_id")
    far = (F.col("unit_value") > F.col("group_median") * factor) | (
        F.col("unit_value") < F.col("group_median") / factor
    )
    return joined.where(far).select(
        "record_id", "commodity_code", "year", "unit_value", "group_median"
    )


def median_price_by_country_year(records: DataFrame) -> DataFrame:
    """Exact median price per (country, year) text."""
    lines = _priced(records).where((F.col("country") != "") & (F.col("year") != ""))
    return exact_medians(lines, ["country", "year"], "price_value").select(
        "country", "year", "rows", F.col("median").alias("median_price")
    )


def country_year_coverage(records: DataFrame) -> DataFrame:
    """First and last four-digit year per country and the years missing between."""
    years = (
        trade_lines(records)
        .where((F.col("country") != "") & F.col("year4").isNotNull())
        .select("country", "year4")
        .distinct()
    )
    cov = years.groupBy("country").agg(
        F.min("year4").alias("first_year"),
        F.max("year4").alias("last_year"),
        _rows().cast("int").alias("years"),
    )
    return cov.withColumn(
        "missing_years",
        (F.col("last_year") - F.col("first_year") + 1 - F.col("years")).cast("int"),
    )


def price_magnitude_histogram(records: DataFrame) -> DataFrame:
    """Lines per canonical flow and number of decimal digits of a positive price."""
    lines = _priced(records).where(
        F.col("canonical_flow").isNotNull() & (F.col("price_value") > 0)
    )
    digits = F.length(F.col("price_value").cast("string")).cast("int")
    return lines.groupBy(F.col("canonical_flow").alias("flow"), digits.alias("digits")).agg(
        _rows().alias("rows")
    )


def country_year_extreme_transactions(
    records: DataFrame, country: str, year: str = "2016"
) -> DataFrame:
    """The lines holding the lowest and the highest price of one country and year.

    The two prices are broadcast and joined back to the kept lines, so every
    tied line appears.
    """
    kept = _priced(records.where(equals_ignore_case("country_or_area", country))).where(
        F.col("year") == F.lit(year)
    )
    extremes = kept.agg(F.min("price_value").alias("min"), F.max("price_value").alias("max"))
    wanted = metrics_to_rows(extremes, {"min": "min", "max": "max"}, "extreme", "price_value")
    return kept.join(F.broadcast(wanted), "price_value").select(
        "extreme", "record_id", "source_file", "line_no", F.col("price_value").alias("price")
    )


def unit_mismatch_lines(records: DataFrame) -> DataFrame:
    """Lines whose unit differs from the unit most used for their commodity code."""
    lines = trade_lines(records).where(
        (F.col("commodity_code") != "") & (F.col("unit") != "")
    )
    usual = most_frequent(lines, ["commodity_code"], "unit", "usual_unit")
    return (
        join_spread(lines, usual, ["commodity_code"], spread_by="record_id")
        .where(F.col("unit") != F.col("usual_unit"))
        .select("record_id", "commodity_code", "unit", "usual_unit")
    )


# ---------------------------------------------------------------- table jobs


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "trade_records")


def transactions_by_country_job(spark, tables_dir):
    return transactions_by_country(_records(spark, tables_dir))


def distinct_countries_by_year_job(spark, tables_dir):
    return distinct_countries_by_year(_records(spark, tables_dir))


def transactions_rollup_year_flow_job(spark, tables_dir):
    return transactions_rollup_year_flow(_records(spark, tables_dir))


def trade_record_quality_job(spark, tables_dir):
    return trade_record_quality(_records(spark, tables_dir))


def price_sum_count_by_country_year_job(spark, tables_dir):
    return price_sum_count_by_country_year(_records(spark, tables_dir))


def average_price_by_country_year_flow_job(spark, tables_dir):
    return average_price_by_country_year_flow(_records(spark, tables_dir))


def trade_value_by_category_year_job(spark, tables_dir):
    return trade_value_by_category_year(_records(spark, tables_dir))


def commodity_price_range_by_year_job(spark, tables_dir):
    return commodity_price_range_by_year(_records(spark, tables_dir))


def country_export_rank_by_year_job(spark, tables_dir):
    return country_export_rank_by_year(_records(spark, tables_dir))


def top_commodities_by_country_year_job(spark, tables_dir):
    return top_commodities_by_country_year(_records(spark, tables_dir))


def trade_balance_by_country_year_job(spark, tables_dir):
    return trade_balance_by_country_year(_records(spark, tables_dir))


def year_over_year_export_change_job(spark, tables_dir):
    return year_over_year_export_change(_records(spark, tables_dir))


def category_share_of_exports_job(spark, tables_dir):
    return category_share_of_exports(_records(spark, tables_dir))


def total_vs_detail_reconciliation_job(spark, tables_dir):
    return total_vs_detail_reconciliation(_records(spark, tables_dir))


def unit_value_by_commodity_year_job(spark, tables_dir):
    return unit_value_by_commodity_year(_records(spark, tables_dir))


def unit_value_outliers_job(spark, tables_dir):
    return unit_value_outliers(_records(spark, tables_dir))


def median_price_by_country_year_job(spark, tables_dir):
    return median_price_by_country_year(_records(spark, tables_dir))


def country_year_coverage_job(spark, tables_dir):
    return country_year_coverage(_records(spark, tables_dir))


def price_magnitude_histogram_job(spark, tables_dir):
    return price_magnitude_histogram(_records(spark, tables_dir))


def country_year_extreme_transactions_job(spark, tables_dir):
    return country_year_extreme_transactions(
        _records(spark, tables_dir), REPORT_COUNTRY, REPORT_YEAR
    )


def unit_mismatch_lines_job(spark, tables_dir):
    return unit_mismatch_lines(_records(spark, tables_dir))


# ---------------------------------------------------------------- SQL statements

TRANSACTIONS_BY_COUNTRY_SQL = f"""
WITH {TRADE_LINES_SQL}
SELECT t_country AS country, count(*) AS transactions FROM trade WHERE t_country <> '' GROUP BY 1"""

DISTINCT_COUNTRIES_BY_YEAR_SQL = f"""
WITH {TRADE_LINES_SQL}
SELECT t_year AS year, count(DISTINCT t_country) AS countries
FROM trade WHERE t_year <> '' AND t_country <> '' GROUP BY 1"""

TRANSACTIONS_ROLLUP_YEAR_FLOW_SQL = f"""
WITH {TRADE_LINES_SQL},
kept AS (SELECT t_year, t_flow FROM trade WHERE t_year <> '' AND t_flow <> '')
SELECT t_year AS year, t_flow AS flow, 0 AS level, count(*) AS transactions FROM kept GROUP BY 1, 2
UNION ALL
SELECT t_year, NULL, 1, count(*) FROM kept GROUP BY 1
UNION ALL
SELECT NULL, NULL, 2, count(*) FROM kept"""

TRADE_RECORD_QUALITY_SQL = """
WITH r AS (
  SELECT
    CASE
      WHEN starts_with(country_or_area, 'country_or_area') THEN 'header'
      WHEN category IS NULL THEN 'short'
      WHEN {c} = '' THEN 'blank_country'
      WHEN {y} = '' THEN 'blank_year'
      WHEN NOT regexp_full_match({y}, '[0-9]{{4}}') THEN 'bad_year'
      WHEN {f} = '' THEN 'blank_flow'
      WHEN lower({f}) NOT IN ('import', 'export', 're-export', 're-import') THEN 'bad_flow'
      WHEN {p} = '' THEN 'blank_price'
      WHEN {pv} IS NULL THEN 'bad_price'
      ELSE 'ok'
    END AS reason
  FROM trade_records)
SELECT reason, count(*) AS rows FROM r GROUP BY 1""".format(
    c=trim_sql("country_or_area"),
    y=trim_sql("year"),
    f=trim_sql("flow"),
    p=trim_sql("price"),
    pv=long_sql(trim_sql("price")),
)

PRICE_SUM_COUNT_BY_COUNTRY_YEAR_SQL = f"""
WITH {TRADE_LINES_SQL}
SELECT t_country AS country, t_year AS year, CAST(sum(v_price) AS BIGINT) AS price_sum,
       count(*) AS price_count
FROM trade WHERE t_country <> '' AND t_year <> '' AND v_price IS NOT NULL GROUP BY 1, 2"""

AVERAGE_PRICE_BY_COUNTRY_YEAR_FLOW_SQL = f"""
WITH {TRADE_LINES_SQL}
SELECT t_country AS country, t_year AS year, t_flow AS flow, count(*) AS transactions,
       CAST(sum(v_price) AS BIGINT) AS total_price, CAST(sum(v_price) AS DOUBLE) / count(*) AS avg_price
FROM trade WHERE t_country <> '' AND t_year <> '' AND t_flow <> '' AND v_price IS NOT NULL
GROUP BY 1, 2, 3"""

TRADE_VALUE_BY_CATEGORY_YEAR_SQL = f"""
WITH {TRADE_LINES_SQL}
SELECT t_category AS category, t_year AS year, count(*) AS transactions,
       CAST(sum(v_price) AS BIGINT) AS total_price
FROM trade WHERE t_category <> '' AND t_year <> '' AND v_price IS NOT NULL GROUP BY 1, 2"""

COMMODITY_PRICE_RANGE_BY_YEAR_SQL = f"""
WITH {TRADE_LINES_SQL}
SELECT t_code AS commodity_code, t_year AS year, count(*) AS transactions,
       min(v_price) AS min_price, max(v_price) AS max_price
FROM trade WHERE t_code <> '' AND t_year <> '' AND v_price IS NOT NULL GROUP BY 1, 2"""

COUNTRY_EXPORT_RANK_BY_YEAR_SQL = f"""
WITH {TRADE_LINES_SQL},
totals AS (
  SELECT t_year AS year, t_country AS country, CAST(sum(v_price) AS BIGINT) AS export_total
  FROM trade WHERE t_country <> '' AND t_year <> '' AND c_flow = 'Export' AND v_price IS NOT NULL
  GROUP BY 1, 2),
ranked AS (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY export_total DESC, encode(country)) AS INTEGER) AS rank,
         country, export_total FROM totals)
SELECT * FROM ranked WHERE rank <= 10"""

TOP_COMMODITIES_BY_COUNTRY_YEAR_SQL = f"""
WITH {TRADE_LINES_SQL},
totals AS (
  SELECT t_country AS country, t_year AS year, t_code AS commodity_code,
         CAST(sum(v_price) AS BIGINT) AS total_price
  FROM trade WHERE t_country <> '' AND t_year <> '' AND t_code <> '' AND t_code <> 'TOTAL'
    AND v_price IS NOT NULL
  GROUP BY 1, 2, 3),
ranked AS (
  SELECT country, year,
         CAST(row_number() OVER (PARTITION BY country, year ORDER BY total_price DESC, encode(commodity_code)) AS INTEGER) AS rank,
         commodity_code, total_price FROM totals)
SELECT * FROM ranked WHERE rank <= 5"""

TRADE_BALANCE_BY_COUNTRY_YEAR_SQL = f"""
WITH {TRADE_LINES_SQL},
t AS (
  SELECT t_country AS country, t_year AS year,
    CAST(coalesce(sum(CASE WHEN c_flow IN ('Export', 'Re-Export') THEN v_price END), 0) AS BIGINT) AS exports,
    CAST(coalesce(sum(CASE WHEN c_flow IN ('Import', 'Re-Import') THEN v_price END), 0) AS BIGINT) AS imports
  FROM trade WHERE t_country <> '' AND t_year <> '' AND c_flow IS NOT NULL AND v_price IS NOT NULL
  GROUP BY 1, 2)
SELECT country, year, exports, imports, exports - imports AS balance FROM t"""

YEAR_OVER_YEAR_EXPORT_CHANGE_SQL = f"""
WITH {TRADE_LINES_SQL},
t AS (
  SELECT t_country AS country, v_year4 AS year, CAST(sum(v_price) AS BIGINT) AS export_total
  FROM trade WHERE t_country <> '' AND v_year4 IS NOT NULL AND c_flow = 'Export' AND v_price IS NOT NULL
  GROUP BY 1, 2)
SELECT a.country, a.year, a.export_total, b.export_total AS prev_export_total,
       a.export_total - b.export_total AS change
FROM t a LEFT JOIN t b ON a.country = b.country AND b.year = a.year - 1"""

CATEGORY_SHARE_OF_EXPORTS_SQL = f"""
WITH {TRADE_LINES_SQL},
t AS (
  SELECT t_country AS country, t_category AS category, CAST(sum(v_price) AS BIGINT) AS export_total
  FROM trade WHERE t_country <> '' AND t_category <> '' AND t_category <> 'all_commodities'
    AND c_flow = 'Export' AND v_price IS NOT NULL
  GROUP BY 1, 2)
SELECT country, category, export_total,
  CASE WHEN sum(export_total) OVER (PARTITION BY country) <> 0
       THEN export_total / CAST(sum(export_total) OVER (PARTITION BY country) AS DOUBLE) END AS share
FROM t"""

TOTAL_VS_DETAIL_RECONCILIATION_SQL = f"""
WITH {TRADE_LINES_SQL},
g AS (
  SELECT t_country AS country, t_year AS year, t_flow AS flow,
    count(CASE WHEN t_code = 'TOTAL' THEN 1 END) AS total_lines,
    CAST(sum(CASE WHEN t_code = 'TOTAL' THEN v_price END) AS BIGINT) AS total_price,
    CAST(coalesce(sum(CASE WHEN t_code <> 'TOTAL' THEN v_price END), 0) AS BIGINT) AS detail_price
  FROM trade WHERE t_country <> '' AND t_year <> '' AND t_flow <> '' AND v_price IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT country, year, flow, total_lines, total_price, detail_price,
       total_price - detail_price AS difference
FROM g WHERE total_lines > 0"""

UNIT_VALUE_BY_COMMODITY_YEAR_SQL = f"""
WITH {TRADE_LINES_SQL}
SELECT t_code AS commodity_code, t_year AS year, count(*) AS rows,
       CAST(sum(v_price) AS BIGINT) AS total_price, CAST(sum(v_weight) AS BIGINT) AS total_weight,
       CAST(sum(v_price) AS DOUBLE) / CAST(sum(v_weight) AS DOUBLE) AS unit_value
FROM trade WHERE t_code <> '' AND t_year <> '' AND v_price IS NOT NULL AND v_weight IS NOT NULL
GROUP BY 1, 2"""

UNIT_VALUE_OUTLIERS_SQL = f"""
WITH {TRADE_LINES_SQL},
u AS (
  SELECT record_id, t_code AS commodity_code, t_year AS year,
         CAST(v_price AS DOUBLE) / CAST(v_weight AS DOUBLE) AS unit_value
  FROM trade WHERE t_code <> '' AND t_year <> '' AND v_price IS NOT NULL AND v_weight IS NOT NULL),
m AS (
  SELECT commodity_code, year, median(unit_value) AS group_median
  FROM u GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT u.record_id, u.commodity_code, u.year, u.unit_value, m.group_median
FROM u JOIN m USING (commodity_code, year)
WHERE u.unit_value > m.group_median * 10 OR u.unit_value < m.group_median / 10"""

MEDIAN_PRICE_BY_COUNTRY_YEAR_SQL = f"""
WITH {TRADE_LINES_SQL}
SELECT t_country AS country, t_year AS year, count(*) AS rows,
       CAST(median(v_price) AS DOUBLE) AS median_price
FROM trade WHERE t_country <> '' AND t_year <> '' AND v_price IS NOT NULL GROUP BY 1, 2"""

COUNTRY_YEAR_COVERAGE_SQL = f"""
WITH {TRADE_LINES_SQL},
c AS (
  SELECT t_country AS country, min(v_year4) AS first_year, max(v_year4) AS last_year,
         CAST(count(DISTINCT v_year4) AS INTEGER) AS years
  FROM trade WHERE t_country <> '' AND v_year4 IS NOT NULL GROUP BY 1)
SELECT country, first_year, last_year, years,
       CAST(last_year - first_year + 1 - years AS INTEGER) AS missing_years
FROM c"""

PRICE_MAGNITUDE_HISTOGRAM_SQL = f"""
WITH {TRADE_LINES_SQL}
SELECT c_flow AS flow, CAST(length(CAST(v_price AS VARCHAR)) AS INTEGER) AS digits, count(*) AS rows
FROM trade WHERE c_flow IS NOT NULL AND v_price > 0 GROUP BY 1, 2"""

COUNTRY_YEAR_EXTREME_TRANSACTIONS_SQL = f"""
WITH {TRADE_LINES_SQL},
k AS (SELECT * FROM trade WHERE lower(t_country) = lower('Valmoria') AND t_year = '2016'
      AND v_price IS NOT NULL),
e AS (SELECT min(v_price) AS lo, max(v_price) AS hi FROM k)
SELECT 'min' AS extreme, record_id, source_file, line_no, v_price AS price FROM k, e WHERE v_price = lo
UNION ALL
SELECT 'max', record_id, source_file, line_no, v_price FROM k, e WHERE v_price = hi"""

UNIT_MISMATCH_LINES_SQL = f"""
WITH {TRADE_LINES_SQL},
l AS (SELECT record_id, t_code, t_unit FROM trade WHERE t_code <> '' AND t_unit <> ''),
c AS (SELECT t_code, t_unit, count(*) AS n FROM l GROUP BY 1, 2),
u AS (SELECT t_code, t_unit AS usual_unit FROM (
        SELECT *, row_number() OVER (PARTITION BY t_code ORDER BY n DESC, encode(t_unit)) AS rn FROM c)
      WHERE rn = 1)
SELECT l.record_id, l.t_code AS commodity_code, l.t_unit AS unit, u.usual_unit
FROM l JOIN u USING (t_code) WHERE l.t_unit <> u.usual_unit"""

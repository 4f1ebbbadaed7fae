"""The eight trade reports and their text files.

Each report is one pass: scan, keep the rows its rules accept, group,
aggregate. Aggregation is partial before the shuffle, so a country or flow
holding a large share of the lines costs one partial row per task. Rows are
accepted per report, on the fields that report uses only: a line with a bad
price still counts in the count reports.

Header lines are recognised by their first field (``country_or_area...``) in
every partition, so results never depend on how files were split. Means are
the exact 64-bit integer sum divided once by the count; under ANSI mode a sum
that overflows 64 bits fails the job instead of wrapping.

Area totals such as group areas and ``all_commodities`` lines are counted like
any other line; callers that want them out filter first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tradewind.functions.numbers import decimal_double, int_value, long_value
from tradewind.functions.text import blank_to_empty, equals_ignore_case
from tradewind.operators.steps import (
    count_by,
    drop_header_rows,
    filter_exact,
    filter_ignore_case,
    keep_valid_int,
    keep_valid_long,
    labelled_count,
    labelled_min_max,
    mean_by,
    min_max_by,
    order_by_country_year,
    project_key_measure,
    require_fields,
)
from tradewind.plans.views import TRADE_LINES_SQL, decimal_sql, int_sql, load, raw_trim_sql
from tradewind.sources.delimited import as_text_fields, read_trade_text
from tradewind.sources.sinks import (
    composite_key_text,
    key_value_text,
    numbered_lines,
    path_exists,
    write_lines,
    write_numbered_lines,
)

# Country the standard report set runs for over the landed history.
REPORT_COUNTRY = "Valmoria"
REPORT_YEAR = "2016"
REPORT_FLOW = "Export"


def _lines(records: DataFrame) -> DataFrame:
    return drop_header_rows(as_text_fields(records), "country_or_area")


# ---------------------------------------------------------------- counts


def country_transaction_count(records: DataFrame, country: str) -> DataFrame:
    """Lines of one country, matched on trimmed text ignoring letter case.

    One row (country as given, transactions), or no row when nothing matches.
    """
    rows = filter_ignore_case(_lines(records), country_or_area=country)
    return labelled_count(rows, country, "country")


def count_by_trimmed(records: DataFrame, field: str, name: str) -> DataFrame:
    """Lines per trimmed, case-sensitive value of ``field``; blanks dropped."""
    rows = require_fields(_lines(records), [field])
    return count_by(rows, {name: blank_to_empty(field)})


def transactions_by_year(records: DataFrame) -> DataFrame:
    """Lines per trimmed year text ('02009' and '2009' are different years)."""
    return count_by_trimmed(records, "year", "year")


def transactions_by_category(records: DataFrame) -> DataFrame:
    """Lines per trimmed, case-sensitive category text."""
    return count_by_trimmed(records, "category", "category")


def transactions_by_flow(records: DataFrame) -> DataFrame:
    """Lines per trimmed, case-sensitive flow ('export' is not 'Export')."""
    return count_by_trimmed(records, "flow", "flow")


# ---------------------------------------------------------------- means and ranges


def _priced_country_lines(records: DataFrame, country: str, extra: tuple[str, ...] = ()) -> DataFrame:
    rows = require_fields(_lines(records), ["country_or_area", "year", "price", *extra])
    rows = filter_ignore_case(rows, country_or_area=country)
    return keep_valid_long(rows, "price", "_price")


def _mean_by_year(rows: DataFrame) -> DataFrame:
    return mean_by(rows, {"year": blank_to_empty("year")}, "_price", "avg_price")


def country_average_price_by_year(records: DataFrame, country: str) -> DataFrame:
    """Mean price per trimmed year for one country, all flows."""
    return _mean_by_year(_priced_country_lines(records, country))


def country_flow_average_price_by_year(
    records: DataFrame, country: str, flow: str = "Export"
) -> DataFrame:
    """Mean price per trimmed year for one country and flow ('Re-Export' is not 'Export')."""
    rows = filter_ignore_case(_priced_country_lines(records, country, ("flow",)), flow=flow)
    return _mean_by_year(rows)


def country_year_price_range(records: DataFrame, country: str, year: str = "2016") -> DataFrame:
    """Lowest and highest price of one country in one year (exact year text)."""
    rows = filter_exact(_priced_country_lines(records, country), year=year)
    return labelled_min_max(rows, "_price", f"{country}_{year}", "label", "min_price", "max_price")


def price_range_by_country_year(records: DataFrame) -> DataFrame:
    """Lowest and highest 64-bit price per trimmed country and integer year."""
    keys = {"country": blank_to_empty("country_or_area"), "year": int_value("year")}
    rows = project_key_measure(keep_valid_long(_lines(records), "price"), keys, "price")
    kept = rows.where((F.col("country") != "") & F.col("year").isNotNull())
    return min_max_by(kept, {"country": "country", "year": "year"}, "price")


def price_range_by_country_year_compat(records: DataFrame) -> DataFrame:
    """The eighth report with its original rules: untrimmed fields, 32-bit prices.

    A price above 2,147,483,647 does not parse as a 32-bit integer and its
    line vanishes, as does any padded year or price. The country is taken as
    stored, blank or padded. Rows come by country, then year.
    """
    rows = _lines(records).select(F.col("country_or_area").alias("country"), "year", "price")
    kept = keep_valid_int(rows, ["year", "price"], trim=False)
    return order_by_country_year(min_max_by(kept, {"country": "country", "year": "year"}, "price"))


def amount_range_by_country_year(records: DataFrame) -> DataFrame:
    """Lowest and highest quantity (``amount`` as a double) per country and year."""
    rows = _lines(records).select(
        blank_to_empty("country_or_area").alias("country"),
        int_value("year").alias("year"),
        decimal_double("amount").alias("amount"),
    )
    kept = rows.where((F.col("country") != "") & F.col("year").isNotNull() & F.col("amount").isNotNull())
    return min_max_by(kept, {"country": "country", "year": "year"}, "amount")


def range_by_country_year(records: DataFrame, measure: str = "price", compat: bool = False) -> DataFrame:
    """The per-country, per-year range report in one of its three forms.

    ``measure="price"`` gives 64-bit prices with trimmed fields, or with
    ``compat=True`` the original rules (untrimmed, 32-bit). ``measure="amount"``
    gives the traded quantity as a double; it has no compatible form.
    """
    if measure == "price":
        return price_range_by_country_year_compat(records) if compat else price_range_by_country_year(records)
    if measure == "amount":
        if compat:
            raise ValueError("the amount range has no compatible form")
        return amount_range_by_country_year(records)
    raise ValueError(f"unknown measure {measure!r}; use 'price' or 'amount'")


# ---------------------------------------------------------------- text renderings


def key_value_line(key: str, value: str) -> Column:
    """``key<TAB>value`` with the value printed as Spark prints it as text."""
    return key_value_text(key, [value])


def range_line(label: str, low: str, high: str) -> Column:
    """``label<TAB>min,max``."""
    return key_value_text(label, [low, high])


def country_year_range_line(low: str = "min_value", high: str = "max_value") -> Column:
    """``country,year,<TAB>min,max``; commas inside country names are not escaped."""
    return composite_key_text(["country", "year"], [low, high])


def count_report_lines(records: DataFrame) -> DataFrame:
    """Numbered text lines of the per-category report, sorted by category bytes."""
    report = transactions_by_category(records)
    return numbered_lines(
        report, key_value_line("category", "transactions"), [F.col("category")]
    )


def range_report_lines(records: DataFrame) -> DataFrame:
    """Numbered text lines of the per-country, per-year price range report."""
    report = price_range_by_country_year(records)
    return numbered_lines(report, country_year_range_line(), [F.col("country"), F.col("year")])


# ---------------------------------------------------------------- the report set


def line_groups(records: DataFrame, country: str = REPORT_COUNTRY) -> DataFrame:
    """Trade lines with the same country, year, category and flow text, as one row each.

    A group keeps these texts as delivered, so each report can still apply its
    own rules to them, and holds the measures that the reports add up: lines,
    the range of prices by both price rules and of amounts, and for the
    reported ``country`` the price sum and count. One scan thus serves the
    whole report set, and what is kept grows with the distinct texts, not with
    the lines.
    """
    lines = _lines(records).select(
        "country_or_area",
        "year",
        "category",
        "flow",
        long_value("price").alias("price"),
        int_value("price", trim=False).alias("compat_price"),
        decimal_double("amount").alias("amount"),
    )
    country_price = F.when(equals_ignore_case("country_or_area", country), F.col("price"))
    ranges = [
        f(m).alias(f"{name}_{m}")
        for m in ("price", "compat_price", "amount")
        for name, f in (("min", F.min), ("max", F.max))
    ]
    return lines.groupBy("country_or_area", "year", "category", "flow").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(country_price).alias("price_sum"),
        F.count(country_price).alias("price_count"),
        *ranges,
    )


def _group_counts(groups: DataFrame, key: Column, name: str) -> DataFrame:
    return groups.groupBy(key.alias(name)).agg(F.sum("transactions").alias("transactions"))


def _group_means(groups: DataFrame) -> DataFrame:
    mean = F.sum("price_sum").cast("double") / F.sum("price_count")
    priced = groups.where(F.col("price_count") > 0)
    return priced.groupBy(blank_to_empty("year").alias("year")).agg(mean.alias("avg_price"))


def _group_ranges(groups: DataFrame, measure: str, trim: bool = True) -> DataFrame:
    country = blank_to_empty("country_or_area") if trim else F.col("country_or_area")
    ranges = groups.select(
        country.alias("country"),
        int_value("year", trim=trim).alias("year"),
        F.col(f"min_{measure}").alias("low"),
        F.col(f"max_{measure}").alias("high"),
    ).where(F.col("year").isNotNull() & F.col("low").isNotNull())
    if trim:
        ranges = ranges.where(F.col("country") != "")
    return ranges.groupBy("country", "year").agg(
        F.min("low").alias("min_value"), F.max("high").alias("max_value")
    )


def reports_of_groups(
    groups: DataFrame,
    country: str = REPORT_COUNTRY,
    year: str = REPORT_YEAR,
    flow: str = REPORT_FLOW,
    all_range_forms: bool = False,
) -> dict[str, tuple[DataFrame, Column, list[Column]]]:
    """The eight reports as (result, text line, sort order), by report name.

    ``groups`` are the ``line_groups`` of the same ``country``. Each result
    equals that of the report's own function over the lines.
    ``all_range_forms`` adds the range report by its original rules and for amounts.
    """
    of_country = filter_ignore_case(groups, country_or_area=country)
    with_year = require_fields(of_country, ["country_or_area", "year"])
    in_year = filter_exact(with_year, year=year).where(F.col("min_price").isNotNull())
    counts = {
        f"transactions_by_{c}": (
            _group_counts(require_fields(groups, [c]), blank_to_empty(c), c),
            key_value_line(c, "transactions"),
            [F.col(c)],
        )
        for c in ("year", "category", "flow")
    }
    means = {
        "country_average_price_by_year": with_year,
        "country_flow_average_price_by_year": filter_ignore_case(require_fields(with_year, ["flow"]), flow=flow),
    }
    ranges = {"price_range_by_country_year": _group_ranges(groups, "price")}
    if all_range_forms:
        ranges["price_range_by_country_year_compat"] = _group_ranges(groups, "compat_price", trim=False)
        ranges["amount_range_by_country_year"] = _group_ranges(groups, "amount")
    return {
        "country_transaction_count": (
            _group_counts(of_country, F.lit(country), "country"),
            key_value_line("country", "transactions"),
            [F.col("country")],
        ),
        **counts,
        **{
            name: (_group_means(rows), key_value_line("year", "avg_price"), [F.col("year")])
            for name, rows in means.items()
        },
        "country_year_price_range": (
            in_year.groupBy(F.lit(f"{country}_{year}").alias("label")).agg(
                F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price")
            ),
            range_line("label", "min_price", "max_price"),
            [F.col("label")],
        ),
        **{
            name: (result, country_year_range_line(), [F.col("country"), F.col("year")])
            for name, result in ranges.items()
        },
    }


def report_set(
    records: DataFrame, country: str = REPORT_COUNTRY, **params
) -> dict[str, tuple[DataFrame, Column, list[Column]]]:
    """The eight reports over trade lines; see ``reports_of_groups`` for the parameters."""
    return reports_of_groups(line_groups(records, country), country, **params)


def write_all_reports(
    spark: SparkSession, records: DataFrame, out_dir: str, country: str = REPORT_COUNTRY, **params
) -> DataFrame:
    """Write the eight reports, each to ``out_dir/<report>``, as sorted text.

    The lines are scanned once; the reports are made from their groups.
    Fails before writing anything if any report folder already exists.
    Returns one row per report with the number of lines written, read back
    from the written folders.
    """
    groups = line_groups(records, country).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        reports = reports_of_groups(groups, country, **params)
        targets = {name: f"{out_dir.rstrip('/')}/{name}" for name in reports}
        existing = [p for p in targets.values() if path_exists(spark, p)]
        if existing:
            raise FileExistsError(f"report folders already exist: {existing}")
        for name, (df, line, order) in reports.items():
            write_lines(df, line, order, targets[name])
    finally:
        groups.unpersist()
    counts = [
        spark.read.option("lineSep", "\n").text(path).agg(F.count(F.lit(1)).alias("lines")).select(
            F.lit(name).alias("report"), "lines"
        )
        for name, path in targets.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def written_report_lines(spark: SparkSession, out_dir: str, reports: list[str]) -> DataFrame:
    """The lines of written reports as report, key, first and second number (null if one)."""
    parts = F.split(F.regexp_extract("value", r"\t([^\t]*)\z", 1), ",")
    lines = [
        spark.read.option("lineSep", "\n").text(f"{out_dir.rstrip('/')}/{name}").select(
            F.lit(name).alias("report"),
            F.regexp_extract("value", r"(?s)\A(.*)\t", 1).alias("key"),
            F.get(parts, 0).cast("double").alias("first"),
            F.get(parts, 1).cast("double").alias("second"),
        )
        for name in reports
    ]
    return reduce(DataFrame.unionByName, lines)


def trade_reports_from_text(spark: SparkSession, text_dir: str, out_dir: str) -> DataFrame:
    """Run every report on a folder of ``;``-separated files and return the written lines."""
    records = read_trade_text(spark, text_dir)
    written = write_all_reports(spark, records, out_dir, all_range_forms=True)
    return written_report_lines(spark, out_dir, [r["report"] for r in written.select("report").collect()])


def write_report(df: DataFrame, line: Column, order: list[Column], path: str) -> None:
    """Write one report as a single sorted text file in a new folder."""
    write_lines(df, line, order, path)


def write_line_report(lines: DataFrame, path: str) -> None:
    """Write numbered lines (``line_no``, ``line``) as one text file in order."""
    write_numbered_lines(lines, path)


# ---------------------------------------------------------------- table jobs


def country_transaction_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_transaction_count(load(spark, tables_dir, "trade_records"), REPORT_COUNTRY)


def transactions_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transactions_by_year(load(spark, tables_dir, "trade_records"))


def transactions_by_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transactions_by_category(load(spark, tables_dir, "trade_records"))


def transactions_by_flow_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transactions_by_flow(load(spark, tables_dir, "trade_records"))


def country_average_price_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_average_price_by_year(load(spark, tables_dir, "trade_records"), REPORT_COUNTRY)


def country_flow_average_price_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_flow_average_price_by_year(
        load(spark, tables_dir, "trade_records"), REPORT_COUNTRY, REPORT_FLOW
    )


def country_year_price_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_year_price_range(
        load(spark, tables_dir, "trade_records"), REPORT_COUNTRY, REPORT_YEAR
    )


def price_range_by_country_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_range_by_country_year(load(spark, tables_dir, "trade_records"))


def price_range_by_country_year_compat_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_range_by_country_year_compat(load(spark, tables_dir, "trade_records"))


def amount_range_by_country_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return amount_range_by_country_year(load(spark, tables_dir, "trade_records"))


def count_report_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_report_lines(load(spark, tables_dir, "trade_records"))


def range_report_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return range_report_lines(load(spark, tables_dir, "trade_records"))


def all_trade_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the eight reports to a new folder under the checkpoint folder."""
    from tradewind.session import new_work_dir

    return write_all_reports(
        spark, load(spark, tables_dir, "trade_records"), new_work_dir(spark, "reports")
    )


# ---------------------------------------------------------------- SQL statements of the reports
#
# DuckDB statements over the same tables, used by the tests to check the
# reports. ``TRIM_*`` expressions remove U+0000 to U+0020 at both ends.


COUNTRY_TRANSACTION_COUNT_SQL = f"""
WITH {TRADE_LINES_SQL}
SELECT 'Valmoria' AS country, count(*) AS transactions
FROM trade WHERE lower(t_country) = lower('Valmoria')
HAVING count(*) > 0"""

TRANSACTIONS_BY_YEAR_SQL = f"""
WITH {TRADE_LINES_SQL}
SELECT t_year AS year, count(*) AS transactions FROM trade WHERE t_year <> '' GROUP BY 1"""

TRANSACTIONS_BY_CATEGORY_SQL = f"""
WITH {TRADE_LINES_SQL}
SELECT t_category AS category, count(*) AS transactions FROM trade WHERE t_category <> '' GROUP BY 1"""

TRANSACTIONS_BY_FLOW_SQL = f"""
WITH {TRADE_LINES_SQL}
SELECT t_flow AS flow, count(*) AS transactions FROM trade WHERE t_flow <> '' GROUP BY 1"""

COUNTRY_AVERAGE_PRICE_BY_YEAR_SQL = f"""
WITH {TRADE_LINES_SQL}
SELECT t_year AS year, CAST(sum(v_price) AS DOUBLE) / count(*) AS avg_price
FROM trade
WHERE t_country <> '' AND t_year <> '' AND lower(t_country) = lower('Valmoria')
  AND v_price IS NOT NULL
GROUP BY 1"""

COUNTRY_FLOW_AVERAGE_PRICE_BY_YEAR_SQL = f"""
WITH {TRADE_LINES_SQL}
SELECT t_year AS year, CAST(sum(v_price) AS DOUBLE) / count(*) AS avg_price
FROM trade
WHERE t_country <> '' AND t_year <> '' AND lower(t_country) = lower('Valmoria')
  AND lower(t_flow) = lower('Export') AND v_price IS NOT NULL
GROUP BY 1"""

COUNTRY_YEAR_PRICE_RANGE_SQL = f"""
WITH {TRADE_LINES_SQL}
SELECT 'Valmoria_2016' AS label, min(v_price) AS min_price, max(v_price) AS max_price
FROM trade
WHERE lower(t_country) = lower('Valmoria') AND t_year = '2016' AND v_price IS NOT NULL
HAVING count(*) > 0"""

PRICE_RANGE_BY_COUNTRY_YEAR_SQL = f"""
WITH {TRADE_LINES_SQL}
SELECT t_country AS country, v_year AS year, min(v_price) AS min_value, max(v_price) AS max_value
FROM trade
WHERE t_country <> '' AND v_year IS NOT NULL AND v_price IS NOT NULL
GROUP BY 1, 2"""

PRICE_RANGE_BY_COUNTRY_YEAR_COMPAT_SQL = f"""
SELECT country_or_area AS country, {int_sql('year')} AS year,
       min({int_sql('price')}) AS min_value, max({int_sql('price')}) AS max_value
FROM trade_records
WHERE NOT starts_with(country_or_area, 'country_or_area')
  AND {int_sql('year')} IS NOT NULL AND {int_sql('price')} IS NOT NULL
GROUP BY 1, 2"""

AMOUNT_RANGE_BY_COUNTRY_YEAR_SQL = f"""
WITH {TRADE_LINES_SQL},
amounts AS (
  SELECT t_country, v_year, {decimal_sql(raw_trim_sql('amount'))} AS v_amount
  FROM trade)
SELECT t_country AS country, v_year AS year, min(v_amount) AS min_value, max(v_amount) AS max_value
FROM amounts
WHERE t_country <> '' AND v_year IS NOT NULL AND v_amount IS NOT NULL
GROUP BY 1, 2"""

COUNT_REPORT_LINES_SQL = f"""
WITH {TRADE_LINES_SQL},
report AS (
  SELECT t_category AS category, count(*) AS transactions FROM trade WHERE t_category <> '' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY encode(category)) AS INTEGER) AS line_no,
       category || chr(9) || CAST(transactions AS VARCHAR) AS line
FROM report"""

RANGE_REPORT_LINES_SQL = f"""
WITH {TRADE_LINES_SQL},
report AS (
  SELECT t_country AS country, v_year AS year, min(v_price) AS lo, max(v_price) AS hi
  FROM trade WHERE t_country <> '' AND v_year IS NOT NULL AND v_price IS NOT NULL GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY encode(country), year) AS INTEGER) AS line_no,
       country || ',' || CAST(year AS VARCHAR) || ',' || chr(9) || CAST(lo AS VARCHAR) || ','
         || CAST(hi AS VARCHAR) AS line
FROM report"""

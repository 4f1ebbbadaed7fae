"""One typed trade table from landed history and new deliveries, and what analysts ask of it.

``classify_lines`` gives every line of the merged history its area, typed values and, when
it cannot be used, the reason. Kept lines feed the analyses in this module: export
competitiveness, price indices and export forecasts. Analyses sum the lines per area,
code or year first, so what they then join and iterate over does not hold trade lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tradewind.functions.names import normalized_name
from tradewind.functions.numbers import decimal_double, four_digit_year, long_value
from tradewind.functions.text import blank_to_empty
from tradewind.plans.areas import normalized_areas
from tradewind.plans.history import MERGE_DROPS_INTO_HISTORY_SQL, merge_drops_into_history
from tradewind.plans.views import canonical_flow, canonical_flow_sql, decimal_sql, load, long_sql, trim_sql
from tradewind.session import new_work_dir

TOTAL_CODE = "TOTAL"
ALL_CATEGORIES = "all_commodities"

CONFORMED_COLUMNS = (
    "source_file",
    "line_no",
    "area_id",
    "year",
    "commodity_code",
    "category",
    "flow",
    "price",
    "weight",
    "unit",
    "amount",
)


# ---------------------------------------------------------------- the typed table


def _filled(field: str) -> Column:
    text = blank_to_empty(field)
    return F.when(text != "", text)


def classify_lines(lines: DataFrame, areas: DataFrame) -> DataFrame:
    """Every merged line with its typed values and the first reason it cannot be used.

    ``reason`` is null for usable lines, otherwise unknown_area, bad_year, blank_code,
    bad_flow or bad_price. The other columns are kept as stored in ``raw``.

    Lines stay where they are and the short area list goes to them, as a few countries hold
    many of the lines.
    """
    known = F.broadcast(normalized_areas(areas).select("normalized", "area_id"))
    named = lines.withColumn("_name", normalized_name("country_or_area"))
    typed = named.join(known, F.col("_name") == F.col("normalized"), "left").select(
        "source_file",
        "line_no",
        "area_id",
        four_digit_year("year").alias("year"),
        _filled("commodity_code").alias("commodity_code"),
        _filled("category").alias("category"),
        canonical_flow("flow").alias("flow"),
        long_value("price").alias("price"),
        decimal_double("weight").alias("weight"),
        _filled("unit").alias("unit"),
        decimal_double("amount").alias("amount"),
        F.struct(*[c for c in lines.columns if c not in ("source_file", "line_no")]).alias("raw"),
    )
    reason = (
        F.when(F.col("area_id").isNull(), "unknown_area")
        .when(F.col("year").isNull(), "bad_year")
        .when(F.col("commodity_code").isNull(), "blank_code")
        .when(F.col("flow").isNull(), "bad_flow")
        .when(F.col("price").isNull(), "bad_price")
    )
    return typed.withColumn("reason", reason)


def _usable(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(*CONFORMED_COLUMNS)


def conformed_trade_lines(lines: DataFrame, areas: DataFrame) -> DataFrame:
    """The usable lines of the merged history, typed. Repeated lines stay."""
    return _usable(classify_lines(lines, areas))


def write_conformed_trade(lines: DataFrame, areas: DataFrame, table: str, quarantine: str) -> None:
    """Write usable lines to the new folder ``table`` and all others to ``quarantine``.

    The quarantine holds source_file, line_no, the reason and the fields as stored.
    """
    classified = classify_lines(lines, areas).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        unusable = classified.where(F.col("reason").isNotNull())
        unusable.select("source_file", "line_no", "reason", "raw.*").write.mode("errorifexists").parquet(quarantine)
        _usable(classified).write.mode("errorifexists").parquet(table)
    finally:
        classified.unpersist()


def single_areas(conformed: DataFrame, areas: DataFrame) -> DataFrame:
    """Lines of areas that are not groups of countries."""
    return conformed.join(areas.where(~F.col("is_group")).select("area_id"), "area_id", "left_semi")


def exact_sum(c: str) -> Column:
    return F.sum(F.col(c).cast("decimal(19,0)")).cast("decimal(19,0)")


# ---------------------------------------------------------------- export competitiveness


def competitive_exports(conformed: DataFrame, areas: DataFrame) -> DataFrame:
    """Every (area_id, category) exported, and whether the area is competitive in it.

    An area is competitive when the category's share of its exports is at least the
    category's share of all exports. Both sides are compared as whole numbers.
    """
    exports = single_areas(conformed, areas).where(
        (F.col("flow") == "Export") & (F.col("price") > 0) & (F.col("category") != ALL_CATEGORIES)
    )
    by_pair = exports.groupBy("area_id", "category").agg(exact_sum("price").alias("x")).checkpoint()
    of_area = by_pair.groupBy("area_id").agg(exact_sum("x").alias("x_area"))
    of_category = by_pair.groupBy("category").agg(exact_sum("x").alias("x_category"))
    x_all = by_pair.agg(exact_sum("x").alias("x_all")).scalar()
    competitive = F.col("x") * x_all >= F.col("x_area") * F.col("x_category")
    return (
        by_pair.join(of_area, "area_id")
        .join(of_category, "category")
        .select("area_id", "category", competitive.alias("competitive"))
    )


def fitness_and_complexity(exports: DataFrame, rounds: int = 20) -> tuple[DataFrame, DataFrame]:
    """Fitness of areas and complexity of categories after so many rounds.

    An area is fit when it is competitive in many complex categories; a category is complex
    when only fit areas are competitive in it. Both are divided by their mean each round.
    Returns (area_id, categories, fitness) and (category, complexity).

    ``exports`` comes from ``competitive_exports``. Areas and categories are the two kinds of
    node of one graph, so a round is one join and one aggregation over its links, cut off
    from the rounds before by a checkpoint.
    """
    area = F.struct(F.col("area_id").alias("area_id"), F.lit(None).cast("string").alias("category"))
    category = F.struct(F.lit(None).cast("long").alias("area_id"), F.col("category").alias("category"))
    links = exports.where("competitive").select(area.alias("a"), category.alias("c"))
    links = links.select("a", "c").union(links.select("c", "a")).toDF("node", "other").checkpoint()
    values = links.select("node").distinct().withColumn("value", F.lit(1.0))
    is_area = F.col("node.area_id").isNotNull()
    of_kind = Window.partitionBy(is_area)
    for _ in range(rounds):
        known = values.select(F.col("node").alias("other"), "value")
        total = F.sum(F.when(is_area, F.col("value")).otherwise(1 / F.col("value")))
        sums = links.join(known, "other").groupBy("node").agg(total.alias("total"))
        new = sums.select("node", F.when(is_area, F.col("total")).otherwise(1 / F.col("total")).alias("value"))
        values = new.select("node", (F.col("value") / F.avg("value").over(of_kind)).alias("value")).checkpoint()
    held = links.where(is_area).groupBy("node").agg(F.count(F.lit(1)).alias("categories"))
    fitness = values.join(held, "node").select("node.area_id", "categories", F.col("value").alias("fitness"))
    complexity = values.where(~is_area).select("node.category", F.col("value").alias("complexity"))
    return fitness, complexity


def country_economic_complexity(
    conformed: DataFrame, areas: DataFrame, complexity_path: str, rounds: int = 20
) -> DataFrame:
    """Fitness of every exporting area; category complexities go to a new table."""
    fitness, complexity = fitness_and_complexity(competitive_exports(conformed, areas), rounds)
    complexity.write.mode("errorifexists").parquet(complexity_path)
    return fitness


# ---------------------------------------------------------------- price index


def trade_price_index(conformed: DataFrame, areas: DataFrame) -> DataFrame:
    """Chained Fisher index of unit values per flow and year.

    Prices and weights are summed per flow, code and year; a year is compared with the one
    before over the codes traded in both. The index restarts at 100 where no code matches.
    """
    traded = single_areas(conformed, areas).where(
        (F.col("price") > 0) & (F.col("weight") > 0) & (F.col("commodity_code") != TOTAL_CODE)
    )
    per_year = (
        traded.groupBy("flow", "commodity_code", "year")
        .agg(F.sum("weight").alias("q"), exact_sum("price").cast("double").alias("value"))
        .withColumn("u", F.col("value") / F.col("q"))
    )
    by_code = Window.partitionBy("flow", "commodity_code").orderBy("year")
    follows = F.lag("year").over(by_code) == F.col("year") - 1
    pairs = per_year.select(
        "flow",
        "year",
        "u",
        "q",
        F.when(follows, F.lag("u").over(by_code)).alias("u0"),
        F.when(follows, F.lag("q").over(by_code)).alias("q0"),
    )
    at_old_quantities = F.sum(F.col("u") * F.col("q0")) / F.sum(F.col("u0") * F.col("q0"))
    matched_value = F.sum(F.when(F.col("u0").isNotNull(), F.col("u") * F.col("q")))
    at_new_quantities = matched_value / F.sum(F.col("u0") * F.col("q"))
    changes = pairs.groupBy("flow", "year").agg(
        F.count("u0").alias("matched_codes"), F.sqrt(at_old_quantities * at_new_quantities).alias("change")
    )
    # From here on there is one row per flow and year.
    by_year = Window.partitionBy("flow").orderBy("year")
    linked = changes.withColumn("_chain", F.count(F.when(F.col("change").isNull(), 1)).over(by_year))
    so_far = Window.partitionBy("flow", "_chain").orderBy("year")
    growth = F.sum(F.coalesce(F.log("change"), F.lit(0.0))).over(so_far)
    return linked.select("flow", "year", "matched_codes", "change", (100 * F.exp(growth)).alias("price_index"))


# ---------------------------------------------------------------- export forecast


def yearly_exports(conformed: DataFrame, areas: DataFrame) -> DataFrame:
    """Export total of each area and year with exports, summary lines left out: area_id, year, total."""
    return (
        single_areas(conformed, areas)
        .where((F.col("flow") == "Export") & (F.col("price") > 0) & (F.col("commodity_code") != TOTAL_CODE))
        .groupBy("area_id", "year")
        .agg(exact_sum("price").cast("double").alias("total"))
    )


def export_forecast_by_country(conformed: DataFrame, areas: DataFrame, years: int = 5) -> DataFrame:
    """Export totals forecast for the latest known year and the one after it.

    The forecast is the geometric mean of an area's last known totals, up to ``years`` of
    them, which evens out single large transactions. The latest year is forecast from
    earlier years only. Areas known in the latest year alone get no forecast.
    """
    totals = yearly_exports(conformed, areas).checkpoint()
    latest = totals.agg(F.max("year").alias("latest")).scalar()
    per_target = totals.withColumn("latest", latest).withColumn(
        "target", F.explode(F.array(F.col("latest"), F.col("latest") + 1))
    )
    past = Window.partitionBy("area_id", "target")
    return (
        per_target.where(F.col("year") < F.col("target"))
        .withColumn("_first", F.min("year").over(past))
        .withColumn("_age", F.row_number().over(past.orderBy(F.col("year").desc())))
        .where((F.col("_first") < F.col("latest")) & (F.col("_age") <= years))
        .groupBy("area_id", F.col("target").alias("year"))
        .agg(F.exp(F.avg(F.log("total"))).alias("predicted_total"))
    )


# ---------------------------------------------------------------- table jobs


def _merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_drops_into_history(
        load(spark, tables_dir, "trade_records"), load(spark, tables_dir, "trade_drops")
    )


def read_conformed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    areas = load(spark, tables_dir, "trade_areas")
    return conformed_trade_lines(_merged(spark, tables_dir), areas), areas


def conformed_trade_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the typed table and the quarantine to a new work folder; returns the former."""
    root = new_work_dir(spark, "conformed-trade")
    areas = load(spark, tables_dir, "trade_areas")
    write_conformed_trade(_merged(spark, tables_dir), areas, f"{root}/lines", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/lines")


def country_economic_complexity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "economic-complexity")
    return country_economic_complexity(*read_conformed(spark, tables_dir), f"{root}/categories")


def trade_price_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trade_price_index(*read_conformed(spark, tables_dir))


def export_forecast_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_forecast_by_country(*read_conformed(spark, tables_dir))


# ---------------------------------------------------------------- SQL statements


def _name_sql(col: str) -> str:
    return f"lower(nfc_normalize({trim_sql(col)}))"


CONFORMED_SQL = f"""
merged AS ({MERGE_DROPS_INTO_HISTORY_SQL}),
named AS (SELECT {_name_sql('area_name')} AS name, min(area_id) AS area_id FROM trade_areas GROUP BY 1),
conformed AS (
  SELECT source_file, line_no, area_id, CAST({trim_sql('year')} AS INTEGER) AS year,
         {trim_sql('commodity_code')} AS commodity_code, nullif({trim_sql('category')}, '') AS category,
         {canonical_flow_sql('flow')} AS flow, {long_sql(trim_sql('price'))} AS price,
         {decimal_sql(trim_sql('weight'))} AS weight, nullif({trim_sql('unit')}, '') AS unit,
         {decimal_sql(trim_sql('amount'))} AS amount
  FROM merged JOIN named ON name = {_name_sql('country_or_area')}
  WHERE regexp_full_match({trim_sql('year')}, '[0-9]{{4}}') AND {trim_sql('commodity_code')} <> ''
    AND {canonical_flow_sql('flow')} IS NOT NULL AND {long_sql(trim_sql('price'))} IS NOT NULL)"""

CONFORMED_TRADE_LINES_SQL = f"WITH {CONFORMED_SQL}\nSELECT * FROM conformed"

TRADE_PRICE_INDEX_SQL = f"""
WITH RECURSIVE {CONFORMED_SQL},
s AS (
  SELECT flow, commodity_code, year, sum(weight) AS q, sum(price) / sum(weight) AS u
  FROM conformed JOIN trade_areas USING (area_id)
  WHERE price > 0 AND weight > 0 AND commodity_code <> 'TOTAL' AND NOT is_group GROUP BY 1, 2, 3),
c AS (
  SELECT t.flow, t.year, count(p.q) AS matched_codes,
         sqrt(sum(t.u * p.q) / sum(p.u * p.q) * (sum(CASE WHEN p.q IS NOT NULL THEN t.u * t.q END) / sum(p.u * t.q))) AS change
  FROM s t LEFT JOIN s p ON p.flow = t.flow AND p.commodity_code = t.commodity_code AND p.year = t.year - 1
  GROUP BY 1, 2),
i AS (
  SELECT *, CAST(100 AS DOUBLE) AS price_index FROM c WHERE change IS NULL
  UNION ALL
  SELECT c.*, i.price_index * c.change FROM c JOIN i ON c.flow = i.flow AND c.year = i.year + 1
  WHERE c.change IS NOT NULL)
SELECT * FROM i"""

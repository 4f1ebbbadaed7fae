"""What countries could export next, why their exports grow, and when they changed level.

All three analyses start from the typed trade table and sum its lines per area, category or
year first. What they join and iterate over afterwards grows with the lists of areas, categories and years, not with the trade lines.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.plans.conformed import (
    ALL_CATEGORIES,
    CONFORMED_SQL,
    competitive_exports,
    exact_sum,
    read_conformed,
    single_areas,
    yearly_exports,
)
from tradewind.session import new_work_dir

# ---------------------------------------------------------------- diversification


def category_proximity(exports: DataFrame) -> DataFrame:
    """How often areas are competitive in both of two categories: category, other, proximity.

    The number of such areas is divided by the larger of the two categories' own numbers.
    ``exports`` comes from ``competitive_exports``. Pairs without a common area are left out.
    """
    held = exports.where("competitive").select("area_id", "category")
    areas = held.groupBy("category").agg(F.count(F.lit(1)).alias("areas"))
    sized = held.join(areas, "category")
    other = sized.select("area_id", F.col("category").alias("other"), F.col("areas").alias("other_areas"))
    return (
        sized.join(other, "area_id")
        .where("category != other")
        .groupBy("category", "other")
        .agg((F.count(F.lit(1)) / F.max(F.greatest("areas", "other_areas"))).alias("proximity"))
    )


def export_diversification_options(conformed: DataFrame, areas: DataFrame, proximity_path: str) -> DataFrame:
    """How close each category an area is not competitive in lies to those it is competitive in.

    The proximity of every pair of categories goes to a new table.
    """
    spark = conformed.sparkSession
    exports = competitive_exports(conformed, areas).checkpoint()
    category_proximity(exports).write.mode("errorifexists").parquet(proximity_path)
    proximity = spark.read.parquet(proximity_path)
    held = exports.where("competitive").select("area_id", "category")
    near = (
        held.select("area_id", F.col("category").alias("other"))
        .join(proximity, "other")
        .groupBy("area_id", "category")
        .agg(F.sum("proximity").alias("near"))
    )
    every = proximity.groupBy("category").agg(F.sum("proximity").alias("every"))
    categories = exports.agg(F.collect_set("category")).scalar()
    return (
        exports.select("area_id")
        .distinct()
        .select("area_id", F.explode(categories).alias("category"))
        .join(held, ["area_id", "category"], "left_anti")
        .join(every, "category", "left")
        .join(near, ["area_id", "category"], "left")
        .select("area_id", "category", F.coalesce(F.col("near") / F.col("every"), F.lit(0.0)).alias("density"))
    )


# ---------------------------------------------------------------- growth


def export_growth_sources(conformed: DataFrame, areas: DataFrame) -> DataFrame:
    """Each area's yearly exports next to what they were had they grown as the world's did.

    ``at_world_growth`` lets the total of the year before grow like all exports,
    ``at_category_growth`` each category like all exports of that category.
    """
    exports = single_areas(conformed, areas).where(
        (F.col("flow") == "Export") & (F.col("price") > 0) & (F.col("category") != ALL_CATEGORIES)
    )
    sums = exports.groupBy("area_id", "category", "year").agg(exact_sum("price").alias("value")).checkpoint()

    def growth(*keys: str) -> DataFrame:
        """The world's sum divided by that of the year before; 0 for a year without rows."""
        world = sums.groupBy(*keys, "year").agg(exact_sum("value").cast("double").alias("value"))
        before = world.select(*keys, (F.col("year") + 1).alias("year"), F.col("value").alias("before"))
        rate = F.coalesce(F.col("value"), F.lit(0.0)) / F.col("before")
        return before.join(world, [*keys, "year"], "left").select(*keys, "year", rate.alias("rate"))

    totals = sums.groupBy("area_id", "year").agg(exact_sum("value").cast("double").alias("total"))
    by_category = (
        sums.select("area_id", "category", (F.col("year") + 1).alias("year"), F.col("value").cast("double").alias("value"))
        .join(growth("category"), ["category", "year"])
        .groupBy("area_id", "year")
        .agg(F.sum(F.col("value") * F.col("rate")).alias("at_category_growth"))
    )
    previous = totals.select("area_id", (F.col("year") + 1).alias("year"), F.col("total").alias("previous_total"))
    return (
        totals.join(previous, ["area_id", "year"])
        .join(growth(), "year")
        .join(by_category, ["area_id", "year"])
        .select(
            "area_id",
            "year",
            "previous_total",
            (F.col("previous_total") * F.col("rate")).alias("at_world_growth"),
            "at_category_growth",
            "total",
        )
    )


# ---------------------------------------------------------------- levels


def cheapest_runs(values: list[float]) -> list[int]:
    """Lengths of the runs that a series is best divided into.

    A run costs its squared differences from its mean, plus ln(n) times the mean squared
    difference of successive values. On a tie fewer runs win, then longer first ones.
    """
    n = len(values)
    steps = [(b - a) ** 2 for a, b in zip(values, values[1:], strict=False)]
    per_run = math.log(n) * sum(steps) / len(steps) if steps else 0.0
    best: list[tuple[float, list[int]]] = [(0.0, [])]  # of what is left from each place on, last place first
    for begin in range(n - 1, -1, -1):
        chosen = None
        for end in range(n, begin, -1):
            run = values[begin:end]
            mean = math.fsum(run) / len(run)
            rest, lengths = best[n - end]
            cost = math.fsum((v - mean) ** 2 for v in run) + per_run + rest
            option = (cost, [end - begin, *lengths])
            tied = chosen is not None and abs(cost - chosen[0]) <= 1e-12 * (1 + abs(cost))
            fewer = chosen is not None and len(option[1]) < len(chosen[1])
            if chosen is None or (fewer if tied else cost < chosen[0]):
                chosen = option
        best.append(chosen)
    return best[n][1]


def export_level_shifts(conformed: DataFrame, areas: DataFrame) -> DataFrame:
    """Periods in which an area's yearly exports stayed at one level, and that level."""

    def levels(totals: pd.DataFrame) -> pd.DataFrame:
        totals = totals.sort_values("year")
        logs = [math.log(v) for v in totals["total"]]
        rows, begin = [], 0
        for length in cheapest_runs(logs):
            years, run = totals["year"].iloc[begin : begin + length], logs[begin : begin + length]
            level = math.exp(math.fsum(run) / length)
            rows.append((totals["area_id"].iloc[0], years.iloc[0], years.iloc[-1], length, level))
            begin += length
        return pd.DataFrame(rows, columns=["area_id", "from_year", "to_year", "years", "level"])

    # A group holds one row per year.
    return (
        yearly_exports(conformed, areas)
        .groupBy("area_id")
        .applyInPandas(levels, "area_id long, from_year int, to_year int, years long, level double")
    )


# ---------------------------------------------------------------- table jobs


def export_diversification_options_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "diversification")
    return export_diversification_options(*read_conformed(spark, tables_dir), f"{root}/proximity")


def export_growth_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_growth_sources(*read_conformed(spark, tables_dir))


def export_level_shifts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_level_shifts(*read_conformed(spark, tables_dir))


# ---------------------------------------------------------------- SQL statements

EXPORT_GROWTH_SOURCES_SQL = f"""
WITH {CONFORMED_SQL},
s AS (
  SELECT area_id, category, year, CAST(sum(price) AS DOUBLE) AS v FROM conformed JOIN trade_areas USING (area_id)
  WHERE flow = 'Export' AND price > 0 AND NOT is_group AND category <> 'all_commodities' GROUP BY 1, 2, 3),
a AS (SELECT area_id, year, sum(v) AS v FROM s GROUP BY 1, 2),
w AS (SELECT year, sum(v) AS v FROM s GROUP BY 1),
c AS (SELECT category, year, sum(v) AS v FROM s GROUP BY 1, 2),
k AS (
  SELECT s.area_id, s.year + 1 AS year, sum(s.v * coalesce(c1.v, 0) / c0.v) AS v
  FROM s JOIN c c0 ON c0.category = s.category AND c0.year = s.year
  LEFT JOIN c c1 ON c1.category = s.category AND c1.year = s.year + 1 GROUP BY 1, 2)
SELECT a.area_id, a.year, p.v AS previous_total, p.v * w1.v / w0.v AS at_world_growth, k.v AS at_category_growth, a.v AS total
FROM a JOIN a p ON p.area_id = a.area_id AND p.year = a.year - 1
JOIN w w1 ON w1.year = a.year JOIN w w0 ON w0.year = a.year - 1
JOIN k ON k.area_id = a.area_id AND k.year = a.year"""

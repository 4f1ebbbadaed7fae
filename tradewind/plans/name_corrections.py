"""Listed areas that misspelled country names most likely mean.

Names are compared by edit distance, but not each with each. An area name is cut into
MOST_EDITS + 1 segments; MOST_EDITS edits leave one of them whole, moved by at most as many
characters. Names are joined with the segments they hold near the right place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.functions.names import normalized_name
from tradewind.plans.areas import unmatched_country_names
from tradewind.plans.views import load

MOST_EDITS = 2


def _segments(name: Column, length: Column, moved: Column) -> Column:
    """The segments that a name of ``length`` characters is cut into, read ``moved`` characters later."""

    def segment(i: int) -> Column:
        begin = F.floor(length * i / (MOST_EDITS + 1)).cast("int")
        end = F.floor(length * (i + 1) / (MOST_EDITS + 1)).cast("int")
        text = F.substring(name, F.greatest(begin + moved, F.lit(0)) + 1, end - begin)
        return F.struct(length.alias("length"), F.lit(i).alias("part"), text.alias("text"))

    return F.array(*[segment(i) for i in range(MOST_EDITS + 1)])


def country_name_corrections(records: DataFrame, areas: DataFrame) -> DataFrame:
    """Areas at the smallest distance, at most MOST_EDITS, from each unlisted country name.

    A name equally near to several areas has a row for each.
    """
    names = unmatched_country_names(records, areas).withColumn("name", normalized_name("country")).checkpoint()
    listed = areas.select("area_id", "area_name", normalized_name("area_name").alias("listed")).checkpoint()
    cut = listed.select("area_id", "area_name", "listed", F.inline(_segments(F.col("listed"), F.length("listed"), F.lit(0))))

    edits = F.sequence(F.lit(-MOST_EDITS), F.lit(MOST_EDITS))
    lengths = F.transform(edits, lambda e: F.length("name") + e)
    held = F.flatten(
        F.flatten(
            F.transform(
                F.filter(lengths, lambda n: n >= 0),
                lambda n: F.transform(edits, lambda moved: _segments(F.col("name"), n, moved)),
            )
        )
    )
    near = (
        names.select("country", "rows", "name", F.inline(F.array_distinct(held)))
        .join(cut, ["length", "part", "text"])
        .select("country", "rows", "area_id", "area_name", "name", "listed")
        .distinct()
        .withColumn("distance", F.levenshtein("name", "listed", MOST_EDITS))
        .where("distance >= 0")
    )
    smallest = F.min("distance").over(Window.partitionBy("country"))
    return (
        near.withColumn("_smallest", smallest)
        .where("distance = _smallest")
        .select("country", "rows", "area_id", "area_name", "distance")
    )


def country_name_corrections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_name_corrections(load(spark, tables_dir, "trade_records"), load(spark, tables_dir, "trade_areas"))

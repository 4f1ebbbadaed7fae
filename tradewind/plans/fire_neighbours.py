"""Weather around a reading: the nearest other station's, and wind over the park grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.functions.numbers import usable_wind
from tradewind.plans.fire import dedupe_fire_readings
from tradewind.plans.views import load

WEATHER = ("temp", "rh", "wind", "rain")
# The park grid: first and last cell in each direction.
GRID_X = (1, 9)
GRID_Y = (2, 9)


def station_neighbours(stations: DataFrame) -> DataFrame:
    """The nearest other station of each: station_id, neighbour_station_id (ties: the smallest id).

    The list of stations is a reference table, short enough to be held in one value.
    """
    every = stations.agg(F.collect_list(F.struct("station_id", "x", "y"))).scalar()
    away = F.transform(
        F.filter("_every", lambda s: s["station_id"] != F.col("station_id")),
        lambda s: F.struct(
            ((s["x"] - F.col("x")) ** 2 + (s["y"] - F.col("y")) ** 2).alias("away"), s["station_id"].alias("station_id")
        ),
    )
    return stations.withColumn("_every", every).select(
        "station_id", F.array_min(away)["station_id"].alias("neighbour_station_id")
    )


def readings_with_neighbour_weather(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Each reading with the latest earlier weather of the nearest other station.

    Readings and the neighbour's weather are put in one order of time per station and
    day, where each reading looks back to the last weather before it. If the day has none,
    it comes from the last day that has, found in a table of one row per station and day.
    So no task sorts all readings of a station.
    """
    unique = dedupe_fire_readings(readings)
    asked = unique.select("reading_id", "station_id", "read_at").join(station_neighbours(stations), "station_id", "left")
    weather = F.struct("reading_id", "read_at", *WEATHER)
    known = unique.select(
        F.col("station_id").alias("at"),
        "read_at",
        F.lit(None).cast("struct<reading_id:bigint,station_id:bigint>").alias("asked"),
        weather.alias("weather"),
    )
    questions = asked.where("neighbour_station_id IS NOT NULL").select(
        F.col("neighbour_station_id").alias("at"),
        "read_at",
        F.struct("reading_id", "station_id").alias("asked"),
        F.lit(None).cast(known.schema["weather"].dataType).alias("weather"),
    )
    timeline = known.union(questions).withColumn("day", F.to_date("read_at"))
    # At equal times the questions come first: only earlier weather counts.
    so_far = Window.partitionBy("at", "day").orderBy("read_at", F.col("asked").isNull())
    within_day = timeline.withColumn("_today", F.last("weather", ignorenulls=True).over(so_far)).where("asked IS NOT NULL")

    days = timeline.groupBy("at", "day").agg(F.max_by("weather", F.when(F.col("weather").isNotNull(), F.col("read_at"))).alias("_last"))
    before = Window.partitionBy("at").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("at", "day", F.last("_last", ignorenulls=True).over(before).alias("_earlier"))

    found = F.coalesce("_today", "_earlier")
    answered = within_day.join(carried, ["at", "day"]).select(
        "asked.reading_id",
        "asked.station_id",
        "read_at",
        F.col("at").alias("neighbour_station_id"),
        found["reading_id"].alias("neighbour_reading_id"),
        found["read_at"].alias("neighbour_read_at"),
        *[found[c].alias(f"neighbour_{c}") for c in WEATHER],
    )
    alone = asked.where("neighbour_station_id IS NULL")
    return answered.unionByName(alone, allowMissingColumns=True)


def daily_wind_map(readings: DataFrame) -> DataFrame:
    """Wind per day and grid cell, from readings in the cell and those around it.

    Readings are added up per day and cell first; only these sums are spread to the cells around.
    """
    own = (
        dedupe_fire_readings(readings)
        .select(F.to_date("read_at").alias("day"), "x", "y", usable_wind("wind").alias("wind_value"))
        .where(F.col("wind_value").isNotNull())
        .groupBy("day", "x", "y")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("wind_value").alias("min_wind"),
            F.max("wind_value").alias("max_wind"),
            F.sum(F.col("wind_value").cast("double")).alias("_sum"),
        )
    )

    def around(cell: str) -> F.Column:
        return F.explode(F.sequence(F.col(cell) - 1, F.col(cell) + 1)).alias(cell)

    sums = ["readings", "min_wind", "max_wind", "_sum"]
    return (
        own.select("day", around("x"), "y", *sums)
        .select("day", "x", around("y"), *sums)
        .where(F.col("x").between(*GRID_X) & F.col("y").between(*GRID_Y))
        .groupBy("day", "x", "y")
        .agg(
            F.sum("readings").alias("readings"),
            F.min("min_wind").alias("min_wind"),
            F.max("max_wind").alias("max_wind"),
            (F.sum("_sum") / F.sum("readings")).alias("mean_wind"),
        )
    )


def readings_with_neighbour_weather_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings_with_neighbour_weather(load(spark, tables_dir, "fire_readings"), load(spark, tables_dir, "fire_stations"))


def daily_wind_map_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_wind_map(load(spark, tables_dir, "fire_readings"))


# ---------------------------------------------------------------- SQL statements

_UNIQUE_SQL = """
u AS (SELECT * FROM fire_readings
      QUALIFY row_number() OVER (PARTITION BY station_id, read_at ORDER BY received_at, reading_id) = 1)"""

READINGS_WITH_NEIGHBOUR_WEATHER_SQL = f"""
WITH {_UNIQUE_SQL},
n AS (
  SELECT a.station_id, b.station_id AS neighbour FROM fire_stations a JOIN fire_stations b ON a.station_id <> b.station_id
  QUALIFY row_number() OVER (PARTITION BY a.station_id ORDER BY (a.x - b.x) ** 2 + (a.y - b.y) ** 2, b.station_id) = 1)
SELECT u.reading_id, u.station_id, u.read_at, n.neighbour AS neighbour_station_id,
       w.reading_id AS neighbour_reading_id, w.read_at AS neighbour_read_at, w.temp AS neighbour_temp,
       w.rh AS neighbour_rh, w.wind AS neighbour_wind, w.rain AS neighbour_rain
FROM u LEFT JOIN n USING (station_id)
ASOF LEFT JOIN u w ON n.neighbour = w.station_id AND u.read_at > w.read_at"""

DAILY_WIND_MAP_SQL = f"""
WITH {_UNIQUE_SQL},
w AS (
  SELECT CAST(read_at AS DATE) AS day, x, y, TRY_CAST(t AS FLOAT) AS wind
  FROM (SELECT *, regexp_replace(coalesce(wind, ''), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS t FROM u)
  WHERE regexp_full_match(t, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')),
g AS (SELECT CAST(gx AS INTEGER) AS x, CAST(gy AS INTEGER) AS y FROM range(1, 10) a(gx), range(2, 10) b(gy))
SELECT w.day, g.x, g.y, count(*) AS readings, min(wind) AS min_wind, max(wind) AS max_wind,
       avg(CAST(wind AS DOUBLE)) AS mean_wind
FROM w JOIN g ON abs(w.x - g.x) <= 1 AND abs(w.y - g.y) <= 1 GROUP BY 1, 2, 3"""

"""Daily fire danger per park, by the Canadian Fire Weather Index.

The index combines how fast a fire would spread (``isi``) with the fuel that is dry enough
to burn, which follows from the duff moisture and drought codes (``dmc``, ``dc``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.plans.fire import DEDUPE_FIRE_READINGS_SQL, dedupe_fire_readings
from tradewind.plans.views import load

COMPONENTS = ("isi", "dmc", "dc")


def buildup_index(dmc: Column, dc: Column) -> Column:
    """Dry fuel available to a spreading fire."""
    s = dmc + 0.4 * dc
    drought_share = F.try_divide(0.8 * dc, s)
    wet = dmc - (1 - drought_share) * (0.92 + F.pow(0.0114 * dmc, F.lit(1.7)))
    return (
        F.when(s == 0, F.lit(0.0))
        .when(dmc <= 0.4 * dc, dmc * drought_share)
        .otherwise(F.greatest(wet, F.lit(0.0)))
    )


def fire_weather_index(isi: Column, buildup: Column) -> Column:
    """Fire intensity from spread rate and buildup, on the index's own scale."""
    duff = F.when(buildup <= 80, 0.626 * F.pow(buildup, F.lit(0.809)) + 2).otherwise(
        1000 / (25 + 108.64 * F.exp(-0.023 * buildup))
    )
    b = 0.1 * isi * duff
    return F.when(b <= 1, b).otherwise(F.exp(2.72 * F.pow(0.434 * F.log(b), F.lit(0.647))))


def fire_danger_by_park_day(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean and highest index per park and day, and the station where it peaks.

    Each reading counts once. Readings without all three components, or with a negative one,
    and those of unknown stations are left out. Ties go to the smallest station_id.
    """
    once = dedupe_fire_readings(readings)
    for name in COMPONENTS:
        once = once.where((F.col(name) >= 0) & ~F.isnan(name))
    indexed = (
        once.withColumn("_buildup", buildup_index(F.col("dmc"), F.col("dc")))
        .withColumn("_index", fire_weather_index(F.col("isi"), F.col("_buildup")))
        .join(stations.select("station_id", "park"), "station_id")
    )
    return (
        indexed.groupBy("park", F.to_date("read_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("_index").alias("mean_index"),
            F.max(F.struct("_index", (-F.col("station_id")).alias("_id"))).alias("_peak"),
        )
        .select(
            "park",
            "day",
            "readings",
            "mean_index",
            F.col("_peak._index").alias("max_index"),
            (-F.col("_peak._id")).alias("peak_station_id"),
        )
    )


def fire_danger_by_park_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fire_danger_by_park_day(
        load(spark, tables_dir, "fire_readings"), load(spark, tables_dir, "fire_stations")
    )


FIRE_DANGER_BY_PARK_DAY_SQL = f"""
WITH r AS (
  SELECT station_id, park, CAST(read_at AS DATE) AS day, isi, dmc, dc, dmc + 0.4 * dc AS s
  FROM ({DEDUPE_FIRE_READINGS_SQL}) JOIN (SELECT station_id, park FROM fire_stations) USING (station_id)
  WHERE isi >= 0 AND dmc >= 0 AND dc >= 0 AND NOT isnan(isi) AND NOT isnan(dmc) AND NOT isnan(dc)),
u AS (
  SELECT *, CASE WHEN s = 0 THEN 0 WHEN dmc <= 0.4 * dc THEN 0.8 * dmc * dc / s
    ELSE greatest(0, dmc - (1 - 0.8 * dc / s) * (0.92 + pow(0.0114 * dmc, 1.7))) END AS u FROM r),
b AS (
  SELECT *, 0.1 * isi * CASE WHEN u <= 80 THEN 0.626 * pow(u, 0.809) + 2
    ELSE 1000 / (25 + 108.64 * exp(-0.023 * u)) END AS b FROM u),
i AS (SELECT *, CASE WHEN b <= 1 THEN b ELSE exp(2.72 * pow(0.434 * ln(b), 0.647)) END AS x FROM b)
SELECT park, day, count(*) AS readings, avg(x) AS mean_index, max(x) AS max_index,
       first(station_id ORDER BY x DESC, station_id) AS peak_station_id
FROM i GROUP BY 1, 2"""

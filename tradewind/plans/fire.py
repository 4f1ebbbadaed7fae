"""Fire-weather readings: wind extremes, validation, deduplication and summaries.

Wind arrives as raw text. A usable wind is the trimmed text of a decimal
number (optional sign, digits, optional fraction and exponent), taken as a
32-bit float; null, blank, ``NaN``, ``calm``, ``n/a`` or ``4,5`` are not
usable. The strict extremes job instead fails on any unreadable wind.

A reading sent twice has the same (station_id, read_at) and a later
``received_at``. Jobs that count each reading once keep the earliest copy
(ties to the smallest reading_id) with a ``row_number() == 1`` window keyed
on (station_id, read_at); the key is fine-grained, so a station with a large
share of the readings is still spread over many tasks.

Per-station sequences (gaps, rolling maxima) are computed over day buckets
or daily aggregates, never over all readings of a station in one window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.functions.numbers import DECIMAL_PATTERN, decimal_double, usable_wind
from tradewind.functions.text import blank_to_empty, trimmed
from tradewind.operators.dedupe import keep_first
from tradewind.operators.joins import join_spread
from tradewind.operators.steps import metrics_to_rows, order_by_key
from tradewind.plans.views import load, raw_trim_sql, trim_sql
from tradewind.sources.delimited import read_fire_text

# Special values a strict wind reading may hold besides decimal numbers.
INFINITY_PATTERN = r"\A[+-]?Infinity\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

WIND_LABELS = {"max_wind": "Max Wind", "min_wind": "Min Wind"}

INDEX_COLUMNS = ("ffmc", "dmc", "dc", "isi", "temp", "rh", "rain", "wind")


def _delay_micros(start: str, end: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})")


def _extremes_rows(values: DataFrame, value: str) -> DataFrame:
    """Two rows, 'Max Wind' then 'Min Wind', or none when ``values`` is empty."""
    agg = values.groupBy(F.lit(1).alias("_all")).agg(
        F.max(value).cast("float").alias("max_wind"), F.min(value).cast("float").alias("min_wind")
    )
    return order_by_key(metrics_to_rows(agg, WIND_LABELS), "label")


def strict_wind(c: Column | str = "wind", reading_id: Column | str = "reading_id") -> Column:
    """The wind as a float; evaluating it fails the job on an unreadable wind.

    Readable means a trimmed decimal number, ``NaN`` or ``Infinity`` with an
    optional sign.
    """
    text = trimmed(c)
    readable = (
        text.rlike(DECIMAL_PATTERN) | (text == "NaN") | text.rlike(INFINITY_PATTERN)
    )
    rid = F.col(reading_id) if isinstance(reading_id, str) else reading_id
    failure = F.raise_error(
        F.concat(
            F.lit("unreadable wind in reading "),
            F.coalesce(rid.cast("string"), F.lit("?")),
            F.lit(": "),
            F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("null")),
        )
    )
    return F.when(F.coalesce(readable, F.lit(False)), text.try_cast("float")).otherwise(
        failure.cast("float")
    )


def wind_extremes(readings: DataFrame) -> DataFrame:
    """Highest and lowest wind over all readings; fails on any unreadable wind.

    NaN values are skipped, negative values count, and no rows (or only NaN)
    give no output. The maximum starts from the data, not from the smallest
    positive float.
    """
    reading_id = "reading_id" if "reading_id" in readings.columns else F.lit(None)
    values = readings.select(strict_wind("wind", reading_id).alias("wind_value")).where(
        ~F.isnan("wind_value")
    )
    return _extremes_rows(values, "wind_value")


def write_wind_extremes(readings: DataFrame, path: str) -> None:
    """Write ``label<TAB>value`` lines to a new text folder, or fail and write nothing.

    The result (at most two rows) is computed before anything is written, so
    an unreadable wind fails the job without leaving a folder behind.
    """
    rendered = wind_extremes(readings).select(
        F.concat("label", F.lit("\t"), F.col("value").cast("string")).alias("line")
    )
    lines = [(r["line"],) for r in rendered.collect()]
    spark = readings.sparkSession
    spark.createDataFrame(lines, "line string").coalesce(1).write.mode("errorifexists").text(path)


def wind_report_from_extract(spark: SparkSession, text_path: str, out_path: str) -> DataFrame:
    """Write the wind extremes of a ``,``-separated extract and return the written rows."""
    write_wind_extremes(read_fire_text(spark, text_path), out_path)
    parts = F.split("value", "\t")
    return spark.read.text(out_path).select(parts[0].alias("label"), parts[1].cast("float").alias("value")).orderBy("label")


def wind_reason(c: Column | str = "wind") -> Column:
    """Why a wind is not usable ('missing', 'nan', 'not_a_number'), or null."""
    text = blank_to_empty(c)
    return (
        F.when(text == "", "missing")
        .when(F.lower(text) == "nan", "nan")
        .when(~text.rlike(DECIMAL_PATTERN), "not_a_number")
    )


def fire_wind_validation(readings: DataFrame) -> DataFrame:
    """Readings whose wind is not usable, with the reason."""
    return (
        readings.select("reading_id", "station_id", "wind", wind_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def usable_readings(readings: DataFrame) -> DataFrame:
    """Readings whose wind is usable, unchanged."""
    return readings.where(wind_reason().isNull())


def quarantine_winds(readings: DataFrame, quarantine_path: str, clean_path: str) -> None:
    """Write unusable readings with reasons, and usable ones unchanged, as Parquet."""
    fire_wind_validation(readings).write.mode("errorifexists").parquet(quarantine_path)
    usable_readings(readings).write.mode("errorifexists").parquet(clean_path)


def _usable(readings: DataFrame) -> DataFrame:
    return readings.withColumn("wind_value", usable_wind("wind")).where(
        F.col("wind_value").isNotNull()
    )


def wind_extremes_valid(readings: DataFrame) -> DataFrame:
    """Highest and lowest usable wind; unusable winds are skipped."""
    return _extremes_rows(_usable(readings), "wind_value")


def _wind_stats(df: DataFrame, key: Column) -> DataFrame:
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("readings"),
        F.max("wind_value").alias("max_wind"),
        F.min("wind_value").alias("min_wind"),
    )


def wind_extremes_by_station(readings: DataFrame) -> DataFrame:
    """Readings with a usable wind, and its extremes, per station."""
    return _wind_stats(_usable(readings), F.col("station_id"))


def wind_extremes_by_month(readings: DataFrame) -> DataFrame:
    """Readings with a usable wind, and its extremes, per lower-cased month name."""
    return _wind_stats(_usable(readings), F.lower(blank_to_empty("month")).alias("month"))


def dedupe_fire_readings(readings: DataFrame) -> DataFrame:
    """One row per (station_id, read_at): earliest receipt, ties to the smallest id."""
    return keep_first(
        readings,
        ["station_id", "read_at"],
        [F.col("received_at").asc(), F.col("reading_id").asc()],
    ).select(*readings.columns)


def write_deduplicated_readings(readings: DataFrame, path: str) -> None:
    """Write the deduplicated readings as a Parquet table in a new folder."""
    dedupe_fire_readings(readings).write.mode("errorifexists").parquet(path)


def _fire_counts(df: DataFrame, *keys: Column) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("area") > 0, 1)).alias("fires"),
        F.sum("area").alias("burned_area"),
    )


def _with_park(readings: DataFrame, stations: DataFrame) -> DataFrame:
    parks = stations.select("station_id", "park")
    return join_spread(readings, parks, ["station_id"], spread_by="reading_id")


def burned_area_by_park_month(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings, fires and burned area per (park, calendar year, month)."""
    once = _with_park(dedupe_fire_readings(readings), stations)
    return _fire_counts(
        once,
        F.col("park"),
        F.year("read_at").alias("year"),
        F.month("read_at").alias("month"),
    )


def burned_area_by_grid_cell(readings: DataFrame) -> DataFrame:
    """Readings, fires, burned area and mean area per grid cell (x, y)."""
    return _fire_counts(dedupe_fire_readings(readings), F.col("x"), F.col("y")).withColumn(
        "mean_area", F.col("burned_area") / F.col("readings")
    )


def fires_by_weekday(readings: DataFrame) -> DataFrame:
    """Readings, fires, burned area and fire share per lower-cased weekday."""
    day = F.lower(blank_to_empty("day")).alias("day")
    return _fire_counts(dedupe_fire_readings(readings), day).withColumn(
        "fire_share", F.col("fires") / F.col("readings")
    )


def fire_weather_daily_summary(readings: DataFrame) -> DataFrame:
    """Per station and calendar day: readings, mean temperature, highest usable
    wind, total rain and highest fine-fuel index."""
    once = dedupe_fire_readings(readings).withColumn("wind_value", usable_wind("wind"))
    return once.groupBy("station_id", F.to_date("read_at").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temp").alias("avg_temp"),
        F.max("wind_value").alias("max_wind"),
        F.sum("rain").alias("total_rain"),
        F.max("ffmc").alias("max_ffmc"),
    )


def park_fire_risk_by_week(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Weekly fire share per park with mean fine-fuel and drought indices.

    Each reading counts once (earliest receipt); weeks start on Monday.
    ``fire_share`` is the share of readings with burned area above 0;
    ``avg_ffmc`` and ``avg_dc`` average the non-null index values.
    """
    once = _with_park(dedupe_fire_readings(readings), stations)
    week = F.to_date(F.date_trunc("week", "read_at")).alias("week")
    return (
        once.groupBy("park", week)
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count(F.when(F.col("area") > 0, 1)).alias("fires"),
            F.avg("ffmc").alias("avg_ffmc"),
            F.avg("dc").alias("avg_dc"),
        )
        .withColumn("fire_share", F.col("fires") / F.col("readings"))
    )


def late_fire_readings(readings: DataFrame) -> DataFrame:
    """Per station: readings, readings received over an hour late, worst delay in seconds."""
    delay = _delay_micros("read_at", "received_at")
    return readings.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(delay > MICROS_PER_HOUR, 1)).alias("late_readings"),
        F.max(F.floor(delay / F.lit(MICROS_PER_SECOND))).cast("long").alias("max_delay_seconds"),
    )


def station_reading_gaps(readings: DataFrame, hours: int = 6) -> DataFrame:
    """Periods of more than ``hours`` between consecutive distinct readings of a station.

    Consecutive pairs inside a calendar day come from a window over that
    station-day; pairs across days link each day's last reading to the first
    reading of the station's next day with readings, from a window over the
    per-day table. A station's readings are thus never sorted in one task.
    """
    points = readings.select("station_id", "read_at").distinct().withColumn(
        "_day", F.to_date("read_at")
    )
    in_day = Window.partitionBy("station_id", "_day").orderBy("read_at")
    inner = points.select(
        "station_id",
        F.col("read_at").alias("gap_start"),
        F.lead("read_at").over(in_day).alias("gap_end"),
    ).where(F.col("gap_end").isNotNull())
    days = points.groupBy("station_id", "_day").agg(
        F.min("read_at").alias("_first"), F.max("read_at").alias("_last")
    )
    next_day = Window.partitionBy("station_id").orderBy("_day")
    across = days.select(
        "station_id",
        F.col("_last").alias("gap_start"),
        F.lead("_first").over(next_day).alias("gap_end"),
    ).where(F.col("gap_end").isNotNull())
    pairs = inner.unionByName(across)
    span = _delay_micros("gap_start", "gap_end")
    return pairs.where(span > hours * MICROS_PER_HOUR).select(
        "station_id",
        "gap_start",
        "gap_end",
        F.floor(span / F.lit(MICROS_PER_MINUTE)).cast("long").alias("gap_minutes"),
    )


def rolling_wind_max_7d(readings: DataFrame, days: int = 7) -> DataFrame:
    """Highest usable wind per station over each day and the ``days - 1`` before.

    Runs a range window over the per-(station, day) maxima, so each window
    partition holds one row per day of a station.
    """
    daily = _usable(readings).groupBy("station_id", F.to_date("read_at").alias("day")).agg(
        F.max("wind_value").alias("_day_max")
    )
    w = (
        Window.partitionBy("station_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-(days - 1), Window.currentRow)
    )
    return daily.select("station_id", "day", F.max("_day_max").over(w).alias("max_wind_7d"))


def wind_approx_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact usable-wind count and approximate median and 95th percentile per station.

    Greenwald-Khanna summaries with ``accuracy`` 10,000 have a rank error of
    at most 0.0001 times the count, inside the 1% allowed, and hold a bounded
    state per station however many readings it has.
    """
    q = F.percentile_approx("wind_value", [0.5, 0.95], accuracy)
    agg = _usable(readings).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("readings"), q.alias("_q")
    )
    return agg.select(
        "station_id",
        "readings",
        F.col("_q")[0].cast("float").alias("median_wind"),
        F.col("_q")[1].cast("float").alias("p95_wind"),
    )


def fire_index_correlation(readings: DataFrame) -> DataFrame:
    """Pearson correlation of each weather and fire index with burned area.

    One aggregation computes, per index, the count of rows where the index is
    present and the population covariance and standard deviations over those
    rows; the coefficient is null for fewer than two rows or zero variance.
    """
    aggs = []
    for name in INDEX_COLUMNS:
        x = decimal_double("wind") if name == "wind" else F.col(name).cast("double")
        area = F.when(x.isNotNull(), F.col("area"))
        aggs += [
            F.count(x).alias(f"{name}_n"),
            F.covar_pop(x, area).alias(f"{name}_cov"),
            (F.stddev_pop(x) * F.stddev_pop(area)).alias(f"{name}_sd"),
        ]
    wide = readings.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("index_name"),
                F.col(f"{name}_n").alias("rows"),
                F.when(
                    F.col(f"{name}_n") >= 2,
                    F.try_divide(F.col(f"{name}_cov"), F.col(f"{name}_sd")),
                ).alias("correlation"),
            )
            for name in INDEX_COLUMNS
        ]
    )
    return wide.select(F.inline(rows))


# ---------------------------------------------------------------- table jobs


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "fire_readings")


def wind_extremes_job(spark, tables_dir):
    return wind_extremes(_readings(spark, tables_dir))


def fire_wind_validation_job(spark, tables_dir):
    return fire_wind_validation(_readings(spark, tables_dir))


def wind_extremes_valid_job(spark, tables_dir):
    return wind_extremes_valid(_readings(spark, tables_dir))


def wind_extremes_by_station_job(spark, tables_dir):
    return wind_extremes_by_station(_readings(spark, tables_dir))


def wind_extremes_by_month_job(spark, tables_dir):
    return wind_extremes_by_month(_readings(spark, tables_dir))


def dedupe_fire_readings_job(spark, tables_dir):
    return dedupe_fire_readings(_readings(spark, tables_dir))


def burned_area_by_park_month_job(spark, tables_dir):
    return burned_area_by_park_month(
        _readings(spark, tables_dir), load(spark, tables_dir, "fire_stations")
    )


def burned_area_by_grid_cell_job(spark, tables_dir):
    return burned_area_by_grid_cell(_readings(spark, tables_dir))


def fires_by_weekday_job(spark, tables_dir):
    return fires_by_weekday(_readings(spark, tables_dir))


def fire_weather_daily_summary_job(spark, tables_dir):
    return fire_weather_daily_summary(_readings(spark, tables_dir))


def park_fire_risk_by_week_job(spark, tables_dir):
    return park_fire_risk_by_week(
        _readings(spark, tables_dir), load(spark, tables_dir, "fire_stations")
    )


def late_fire_readings_job(spark, tables_dir):
    return late_fire_readings(_readings(spark, tables_dir))


def station_reading_gaps_job(spark, tables_dir):
    return station_reading_gaps(_readings(spark, tables_dir))


def rolling_wind_max_7d_job(spark, tables_dir):
    return rolling_wind_max_7d(_readings(spark, tables_dir))


def wind_approx_quantiles_job(spark, tables_dir):
    return wind_approx_quantiles(_readings(spark, tables_dir))


def fire_index_correlation_job(spark, tables_dir):
    return fire_index_correlation(_readings(spark, tables_dir))


# ---------------------------------------------------------------- SQL statements

_WIND_FLOAT_SQL = (
    f"CASE WHEN regexp_full_match({raw_trim_sql('wind')}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
    f"THEN TRY_CAST({raw_trim_sql('wind')} AS FLOAT) END"
)

_ONCE_SQL = """
once AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, read_at
                                 ORDER BY received_at, reading_id) AS rn
    FROM fire_readings)
  WHERE rn = 1)"""

FIRE_WIND_VALIDATION_SQL = f"""
SELECT reading_id, station_id, wind,
  CASE WHEN {trim_sql('wind')} = '' THEN 'missing'
       WHEN lower({trim_sql('wind')}) = 'nan' THEN 'nan'
       ELSE 'not_a_number' END AS reason
FROM fire_readings
WHERE NOT coalesce(regexp_full_match({raw_trim_sql('wind')}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?'), false)"""

WIND_EXTREMES_VALID_SQL = f"""
WITH w AS (SELECT {_WIND_FLOAT_SQL} AS v FROM fire_readings),
e AS (SELECT max(v) AS hi, min(v) AS lo, count(v) AS n FROM w)
SELECT 'Max Wind' AS label, hi AS value FROM e WHERE n > 0
UNION ALL
SELECT 'Min Wind', lo FROM e WHERE n > 0"""

WIND_EXTREMES_BY_STATION_SQL = f"""
WITH w AS (SELECT station_id, {_WIND_FLOAT_SQL} AS v FROM fire_readings)
SELECT station_id, count(*) AS readings, max(v) AS max_wind, min(v) AS min_wind
FROM w WHERE v IS NOT NULL GROUP BY 1"""

WIND_EXTREMES_BY_MONTH_SQL = f"""
WITH w AS (SELECT lower({trim_sql('month')}) AS month, {_WIND_FLOAT_SQL} AS v FROM fire_readings)
SELECT month, count(*) AS readings, max(v) AS max_wind, min(v) AS min_wind
FROM w WHERE v IS NOT NULL GROUP BY 1"""

DEDUPE_FIRE_READINGS_SQL = f"WITH {_ONCE_SQL}\nSELECT * FROM once"

BURNED_AREA_BY_PARK_MONTH_SQL = f"""
WITH {_ONCE_SQL}
SELECT s.park, CAST(year(o.read_at) AS INTEGER) AS year, CAST(month(o.read_at) AS INTEGER) AS month,
       count(*) AS readings, count(CASE WHEN o.area > 0 THEN 1 END) AS fires, sum(o.area) AS burned_area
FROM once o JOIN fire_stations s USING (station_id)
GROUP BY 1, 2, 3"""

BURNED_AREA_BY_GRID_CELL_SQL = f"""
WITH {_ONCE_SQL}
SELECT x, y, count(*) AS readings, count(CASE WHEN area > 0 THEN 1 END) AS fires,
       sum(area) AS burned_area, sum(area) / count(*) AS mean_area
FROM once GROUP BY 1, 2"""

FIRES_BY_WEEKDAY_SQL = f"""
WITH {_ONCE_SQL}
SELECT lower({trim_sql('day')}) AS day, count(*) AS readings,
       count(CASE WHEN area > 0 THEN 1 END) AS fires, sum(area) AS burned_area,
       count(CASE WHEN area > 0 THEN 1 END) / count(*) AS fire_share
FROM once GROUP BY 1"""

FIRE_WEATHER_DAILY_SUMMARY_SQL = f"""
WITH {_ONCE_SQL}
SELECT station_id, CAST(read_at AS DATE) AS day, count(*) AS readings, avg(temp) AS avg_temp,
       max({_WIND_FLOAT_SQL}) AS max_wind, sum(rain) AS total_rain, max(ffmc) AS max_ffmc
FROM once GROUP BY 1, 2"""

PARK_FIRE_RISK_BY_WEEK_SQL = f"""
WITH {_ONCE_SQL}
SELECT s.park, CAST(date_trunc('week', o.read_at) AS DATE) AS week, count(*) AS readings,
       count(CASE WHEN o.area > 0 THEN 1 END) AS fires, avg(o.ffmc) AS avg_ffmc, avg(o.dc) AS avg_dc,
       count(CASE WHEN o.area > 0 THEN 1 END) / count(*) AS fire_share
FROM once o JOIN fire_stations s USING (station_id)
GROUP BY 1, 2"""

LATE_FIRE_READINGS_SQL = """
SELECT station_id, count(*) AS readings,
       count(CASE WHEN epoch_us(received_at) - epoch_us(read_at) > 3600000000 THEN 1 END) AS late_readings,
       CAST(max(floor((epoch_us(received_at) - epoch_us(read_at)) / 1000000)) AS BIGINT) AS max_delay_seconds
FROM fire_readings GROUP BY 1"""

STATION_READING_GAPS_SQL = """
WITH p AS (SELECT DISTINCT station_id, read_at FROM fire_readings),
n AS (SELECT station_id, read_at AS gap_start,
             lead(read_at) OVER (PARTITION BY station_id ORDER BY read_at) AS gap_end FROM p)
SELECT station_id, gap_start, gap_end,
       CAST(floor((epoch_us(gap_end) - epoch_us(gap_start)) / 60000000) AS BIGINT) AS gap_minutes
FROM n WHERE gap_end IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 6 * 3600000000"""

ROLLING_WIND_MAX_7D_SQL = f"""
WITH d AS (
  SELECT station_id, CAST(read_at AS DATE) AS day, max({_WIND_FLOAT_SQL}) AS m
  FROM fire_readings WHERE {_WIND_FLOAT_SQL} IS NOT NULL GROUP BY 1, 2)
SELECT a.station_id, a.day, max(b.m) AS max_wind_7d
FROM d a JOIN d b ON a.station_id = b.station_id AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY 1, 2"""

FIRE_INDEX_CORRELATION_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS index_name, count(x) AS rows,
  CASE WHEN count(x) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(CASE WHEN x IS NOT NULL THEN area END) > 0
       THEN covar_pop(x, area) / (stddev_pop(x) * stddev_pop(CASE WHEN x IS NOT NULL THEN area END)) END
    AS correlation
FROM (SELECT {expr} AS x, area FROM fire_readings)"""
    for name, expr in [
        (n, f"CAST({n} AS DOUBLE)") for n in INDEX_COLUMNS if n != "wind"
    ]
    + [
        (
            "wind",
            f"CASE WHEN regexp_full_match({raw_trim_sql('wind')}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({raw_trim_sql('wind')} AS DOUBLE) END",
        )
    ]
)

"""Alarms for fire stations that fall silent, kept current while readings stream in.

The published state holds each station's periods of life: stretches of received readings
with no more than SILENCE between them. New readings extend, join or add periods, so the state depends
neither on the order nor on the size of micro-batches, and one that runs again after a
failure changes nothing. Silences are what lies between the periods, and after the last one
once the clock, the latest receipt of any station, has moved on far enough.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.session import new_work_dir
from tradewind.sources.versioned import publish, read_current
from tradewind.streaming.fire_streams import _run
from tradewind.streaming.sources import stream_table

SILENCE = timedelta(hours=24)


def signs_of_life(readings: DataFrame) -> DataFrame:
    """First and last receipt of each station and hour: station_id, first, last."""
    return readings.groupBy("station_id", F.date_trunc("hour", "received_at").alias("_hour")).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last")
    ).drop("_hour")


def periods_of_life(parts: DataFrame) -> DataFrame:
    """Periods joined wherever no more than SILENCE lies between them; same columns."""
    earlier = Window.partitionBy("station_id").orderBy("first", "last")
    before = F.max("last").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("first") > before + F.lit(SILENCE), 1).otherwise(0)
    numbered = parts.withColumn("_begins", begins).withColumn("_period", F.sum("_begins").over(earlier))
    return (
        numbered.groupBy("station_id", "_period")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .select("station_id", "first", "last")
    )


def silences(periods: DataFrame) -> DataFrame:
    """station_id, last_received_at, alarm_at and resumed_at (null while the silence lasts)."""
    clock = periods.agg(F.max("last")).scalar()
    resumed = F.lead("first").over(Window.partitionBy("station_id").orderBy("first"))
    alarm = F.col("last") + F.lit(SILENCE)
    return (
        periods.select("station_id", F.col("last").alias("last_received_at"), alarm.alias("alarm_at"), resumed.alias("resumed_at"))
        .withColumn("_clock", clock)
        .where("resumed_at IS NOT NULL OR alarm_at < _clock")
        .drop("_clock")
    )


def run_station_alarms(
    spark: SparkSession,
    source: str,
    out_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Keep the periods of life at ``out_root`` current with the stream of readings."""

    def update(batch: DataFrame, batch_id: int) -> None:
        known, new = read_current(spark, out_root), signs_of_life(batch)
        publish(spark, periods_of_life(new if known is None else known.unionByName(new)), out_root)

    received = stream_table(spark, source, max_files_per_trigger).select("station_id", "received_at")
    return _run(received.writeStream.foreachBatch(update), checkpoint, available_now)


def current_alarms(spark: SparkSession, out_root: str) -> DataFrame:
    """Every silence so far, those that last included."""
    periods = read_current(spark, out_root)
    if periods is None:
        columns = ", ".join(f"{c} timestamp_ntz" for c in ("last_received_at", "alarm_at", "resumed_at"))
        return spark.createDataFrame([], f"station_id long, {columns}")
    return silences(periods)


def silent_station_alarms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "station-alarms")
    run_station_alarms(spark, f"{tables_dir}/fire_readings.parquet", f"{work}/out", f"{work}/checkpoint")
    return current_alarms(spark, f"{work}/out")


SILENT_STATION_ALARMS_SQL = """
WITH s AS (
  SELECT DISTINCT station_id, received_at AS last_received_at,
         lead(received_at) OVER (PARTITION BY station_id ORDER BY received_at) AS resumed_at
  FROM fire_readings)
SELECT station_id, last_received_at, last_received_at + INTERVAL 24 HOUR AS alarm_at, resumed_at FROM s
WHERE coalesce(resumed_at, (SELECT max(received_at) FROM fire_readings)) > last_received_at + INTERVAL 24 HOUR"""

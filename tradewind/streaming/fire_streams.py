"""Streams over fire readings as they are received.

- Running wind extremes: a streaming aggregation whose state (one maximum
  and one minimum) lives in the checkpoint; each micro-batch publishes the
  current extremes atomically.
- Deduplicated readings: each micro-batch keeps the earliest copy of each
  reading in the batch and appends only readings not written by an earlier
  batch; the output table itself is the record of readings already seen,
  partitioned by reading day so each check lists and reads only the batch's
  days. An earlier copy that comes in a later batch replaces the written one,
  and a batch replayed after a failure replaces its own output.
- Hourly wind maxima: event-time windows on ``read_at`` with a watermark;
  an hour is emitted once the watermark passes its end, and readings that
  arrive after that are dropped.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.numbers import usable_wind
from tradewind.operators.dedupe import keep_first
from tradewind.operators.steps import metrics_to_rows, order_by_key
from tradewind.plans.fire import WIND_LABELS
from tradewind.session import new_work_dir
from tradewind.sources.sinks import path_exists
from tradewind.sources.versioned import publish, read_current
from tradewind.streaming.sources import stream_table

READING_KEY = ["station_id", "read_at"]


def _run(writer, checkpoint: str, available_now: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------- running extremes


def running_wind_extremes(readings: DataFrame) -> DataFrame:
    """Streaming aggregation: the highest and lowest usable wind so far."""
    usable = readings.select(usable_wind("wind").alias("wind_value")).where(
        F.col("wind_value").isNotNull()
    )
    return usable.groupBy(F.lit(1).alias("_all")).agg(
        F.max("wind_value").alias("max_wind"), F.min("wind_value").alias("min_wind")
    )


def run_wind_extremes_stream(
    spark: SparkSession,
    source: str,
    out_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Fold newly received readings into the running extremes at ``out_root``."""

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        publish(spark, batch.select("max_wind", "min_wind"), out_root)

    agg = running_wind_extremes(stream_table(spark, source, max_files_per_trigger))
    writer = agg.writeStream.outputMode("complete").foreachBatch(publish_batch)
    return _run(writer, checkpoint, available_now)


def current_wind_extremes(spark: SparkSession, out_root: str) -> DataFrame:
    """The published extremes as two rows: 'Max Wind', then 'Min Wind'."""
    state = read_current(spark, out_root)
    if state is None:
        return spark.createDataFrame([], "label string, value float")
    return order_by_key(metrics_to_rows(state, WIND_LABELS), "label").withColumn(
        "value", F.col("value").cast("float")
    )


def streaming_wind_extremes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the readings table through the running extremes and return the result."""
    work = new_work_dir(spark, "wind-extremes")
    run_wind_extremes_stream(
        spark, f"{tables_dir}/fire_readings.parquet", f"{work}/out", f"{work}/checkpoint"
    )
    return current_wind_extremes(spark, f"{work}/out")


# ---------------------------------------------------------------- deduplicated readings


# The first copy of a reading in this order counts.
COPY_ORDER = ("received_at", "reading_id")
# How Spark names the partition of rows without a day.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def dedupe_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_root: str) -> None:
    """Append the readings of one micro-batch that no earlier batch wrote.

    Output is laid out as ``read_date=<day>/batch=<id>``. Only the folders
    of the days the micro-batch holds are listed and read back to find
    readings already written, so the check costs the batch's own days, not
    the whole history. Where the micro-batch brings an earlier copy of a
    written reading, that copy takes the place of the written one, and the
    partition it lies in is written again. All goes out in one write with
    dynamic partition overwrite, so a replay after a failure gives the same table.
    """
    first_copies = keep_first(
        batch, READING_KEY, [F.col(c).asc() for c in COPY_ORDER]
    ).withColumn("read_date", F.to_date("read_at"))
    root = out_root.rstrip("/")
    days = [r["read_date"] for r in first_copies.select("read_date").distinct().collect()]
    folders = [f"{root}/read_date={d.isoformat() if d else NO_DAY}" for d in days]
    existing = [f for f in folders if path_exists(spark, f)]

    def write(rows: DataFrame) -> None:
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("read_date", "batch").parquet(root)

    if not existing:
        write(first_copies.withColumn("batch", F.lit(batch_id)))
        return
    layout = first_copies.withColumn("batch", F.lit(batch_id)).schema
    stored = spark.read.schema(layout).option("basePath", root).parquet(*existing)
    stored = stored.where(F.col("batch") < batch_id)
    written = stored.select(*[F.col(c).alias(f"_{c}") for c in (*READING_KEY, *COPY_ORDER, "batch")])
    same_reading = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in READING_KEY])
    earlier = F.struct(*COPY_ORDER) < F.struct(*[F.col(f"_{c}").alias(c) for c in COPY_ORDER])
    fresh = (
        first_copies.join(written, same_reading, "left")
        .where(F.col("_batch").isNull() | earlier)
        .withColumn("batch", F.coalesce("_batch", F.lit(batch_id)))
        .select(*layout.names)
        .persist()
    )
    replacing = fresh.where(F.col("batch") < batch_id)
    replaced = replacing.select(*[F.col(c).alias(f"_{c}") for c in READING_KEY])
    partitions = replacing.select(F.col("read_date").alias("_day"), F.col("batch").alias("_place")).distinct()
    there = F.col("read_date").eqNullSafe(F.col("_day")) & (F.col("batch") == F.col("_place"))
    beside = stored.join(partitions, there, "left_semi").join(replaced, same_reading, "left_anti")
    write(fresh.unionByName(beside))
    fresh.unpersist()


def run_dedupe_stream(
    spark: SparkSession,
    source: str,
    out_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Pass each reading downstream once as readings stream in."""
    stream = stream_table(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: dedupe_batch(spark, batch, batch_id, out_root)
    )
    return _run(writer, checkpoint, available_now)


def deduplicated_output(spark: SparkSession, out_root: str, columns: list[str]) -> DataFrame:
    """The readings written so far, without the columns that lay out the table."""
    return spark.read.parquet(out_root).select(*columns)


def streaming_dedupe_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = f"{tables_dir}/fire_readings.parquet"
    work = new_work_dir(spark, "dedupe-readings")
    run_dedupe_stream(spark, source, f"{work}/out", f"{work}/checkpoint")
    columns = spark.read.parquet(source).columns
    return deduplicated_output(spark, f"{work}/out", columns)


# ---------------------------------------------------------------- hourly maxima


_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _wall_clock_instant(c: str) -> F.Column:
    """A wall-clock ``timestamp_ntz`` as the instant it names in UTC.

    Watermarks need a zone-aware timestamp; reading the wall clock as UTC
    keeps hour windows on wall-clock hours whatever the session time zone.
    """
    return F.timestamp_micros(F.expr(f"timestampdiff(MICROSECOND, {_EPOCH_NTZ}, {c})"))


def _back_to_wall_clock(c: F.Column) -> F.Column:
    return F.expr(f"timestampadd(MICROSECOND, unix_micros({c}), {_EPOCH_NTZ})")


def hourly_wind_max(readings: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Hourly highest usable wind per station, closed after ``lateness``."""
    usable = readings.select(
        "station_id",
        _wall_clock_instant("read_at").alias("_event"),
        usable_wind("wind").alias("wind_value"),
    ).where(F.col("wind_value").isNotNull())
    return (
        usable.withWatermark("_event", lateness)
        .groupBy("station_id", F.window("_event", "1 hour").alias("hour"))
        .agg(F.max("wind_value").alias("max_wind"), F.count(F.lit(1)).alias("readings"))
        .select(
            "station_id",
            _back_to_wall_clock("hour.start").alias("hour_start"),
            _back_to_wall_clock("hour.end").alias("hour_end"),
            "max_wind",
            "readings",
        )
    )


def run_hourly_wind_max_stream(
    spark: SparkSession,
    source: str,
    out_path: str,
    checkpoint: str,
    lateness: str = "2 hours",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Append each closed hour to a Parquet table (exactly once via the file sink log)."""
    agg = hourly_wind_max(stream_table(spark, source, max_files_per_trigger), lateness)
    writer = agg.writeStream.outputMode("append").format("parquet").option("path", out_path)
    return _run(writer, checkpoint, available_now)


def windowed_wind_max_with_watermark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "hourly-wind")
    run_hourly_wind_max_stream(
        spark, f"{tables_dir}/fire_readings.parquet", f"{work}/out", f"{work}/checkpoint"
    )
    return spark.read.parquet(f"{work}/out")

"""Streams over delivered trade lines.

- Ingest: parse each delivered line and append it to a Parquet history
  table through the file sink, whose commit log makes every micro-batch
  visible exactly once, across stops and restarts.
- Year counts: a streaming count per trimmed year whose state lives in the
  checkpoint; each micro-batch publishes the full, small table of counts.
- Incremental price ranges: a state table of per-(country, year) price
  minimum and maximum, seeded once from the history and then folded with
  each micro-batch of delivered lines; minimum and maximum are idempotent,
  so a micro-batch replayed after a failure cannot change the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.text import blank_to_empty
from tradewind.plans.drops import parse_trade_drops
from tradewind.plans.trade_reports import price_range_by_country_year
from tradewind.session import new_work_dir
from tradewind.sources.versioned import publish, read_current
from tradewind.streaming.fire_streams import _run
from tradewind.streaming.sources import stream_table

# ---------------------------------------------------------------- ingest


def run_drop_ingest(
    spark: SparkSession,
    source: str,
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Append parsed delivered lines to the Parquet table at ``out_path``."""
    parsed = parse_trade_drops(stream_table(spark, source, max_files_per_trigger))
    writer = parsed.writeStream.outputMode("append").format("parquet").option("path", out_path)
    return _run(writer, checkpoint, available_now)


def streaming_drop_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "drop-ingest")
    run_drop_ingest(spark, f"{tables_dir}/trade_drops.parquet", f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


# ---------------------------------------------------------------- year counts


def year_counts(parsed: DataFrame) -> DataFrame:
    """Lines per trimmed year text, skipping blank years (streaming or batch)."""
    year = blank_to_empty("year")
    return parsed.where(year != "").groupBy(year.alias("year")).agg(
        F.count(F.lit(1)).alias("transactions")
    )


def run_year_counts_stream(
    spark: SparkSession,
    source: str,
    out_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Keep per-year counts of delivered lines current at ``out_root``."""
    counts = year_counts(parse_trade_drops(stream_table(spark, source, max_files_per_trigger)))

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        publish(spark, batch, out_root)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish_batch)
    return _run(writer, checkpoint, available_now)


def streaming_year_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "year-counts")
    run_year_counts_stream(
        spark, f"{tables_dir}/trade_drops.parquet", f"{work}/out", f"{work}/checkpoint"
    )
    current = read_current(spark, f"{work}/out")
    return current if current is not None else spark.createDataFrame(
        [], "year string, transactions bigint"
    )


# ---------------------------------------------------------------- incremental price ranges


def fold_price_ranges(state: DataFrame, rows: DataFrame) -> DataFrame:
    """Merge the ranges of new trade rows into a (country, year, min, max) state."""
    new = price_range_by_country_year(rows)
    return (
        state.unionByName(new)
        .groupBy("country", "year")
        .agg(F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"))
    )


def seed_price_ranges(spark: SparkSession, records: DataFrame, state_root: str) -> str:
    """Publish the ranges of the whole history as the first state."""
    return publish(spark, price_range_by_country_year(records), state_root)


def run_price_range_stream(
    spark: SparkSession,
    source: str,
    state_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Fold each micro-batch of delivered lines into the state at ``state_root``.

    The state must have been seeded; the history is never read again.
    """

    def fold_batch(batch: DataFrame, batch_id: int) -> None:
        state = read_current(spark, state_root)
        publish(spark, fold_price_ranges(state, batch), state_root)

    parsed = parse_trade_drops(stream_table(spark, source, max_files_per_trigger))
    writer = parsed.writeStream.foreachBatch(fold_batch)
    return _run(writer, checkpoint, available_now)


def incremental_price_ranges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "price-ranges")
    records = spark.read.parquet(f"{tables_dir}/trade_records.parquet")
    seed_price_ranges(spark, records, f"{work}/state")
    run_price_range_stream(
        spark, f"{tables_dir}/trade_drops.parquet", f"{work}/state", f"{work}/checkpoint"
    )
    return read_current(spark, f"{work}/state")

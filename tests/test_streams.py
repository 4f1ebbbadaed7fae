"""Streams give the batch answer whatever the batch sizes, stops and restarts.

Each test copies a table into arrival-ordered chunks, streams the first
chunks with one file per micro-batch, stops, lands the remaining chunks and
restarts from the same checkpoint.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.oracle import sorted_rows
from tradewind.plans import drops, fire, trade_reports
from tradewind.streaming import drop_streams as ds
from tradewind.streaming import fire_streams as fs

CHUNKS = 4


def _land(df, order, folder, first, last):
    """Write chunks [first, last) of ``df`` by arrival order into ``folder``."""
    ranked = df.withColumn("_chunk", F.ntile(CHUNKS).over(Window.orderBy(order)))
    for i in range(first, last):
        (
            ranked.where(F.col("_chunk") == i + 1)
            .drop("_chunk")
            .coalesce(1)
            .write.parquet(os.path.join(folder, f"chunk={i:03d}"))
        )


def _same(a, b):
    assert a.columns == b.columns
    assert sorted_rows(tuple(r) for r in a.collect()) == sorted_rows(tuple(r) for r in b.collect())


@pytest.fixture()
def readings(spark, sf_mid):
    return spark.read.parquet(os.path.join(sf_mid, "fire_readings.parquet"))


@pytest.fixture()
def delivered(spark, sf_mid):
    return spark.read.parquet(os.path.join(sf_mid, "trade_drops.parquet"))


def _two_runs(run, df, order, tmp_path):
    """Land half the chunks, run, land the rest, run again from the same checkpoint."""
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    _land(df, order, landing, 0, CHUNKS // 2)
    run(landing, str(tmp_path / "checkpoint"))
    _land(df, order, landing, CHUNKS // 2, CHUNKS)
    run(landing, str(tmp_path / "checkpoint"))


def test_running_extremes(spark, readings, tmp_path):
    out = str(tmp_path / "out")

    def run(landing, checkpoint):
        fs.run_wind_extremes_stream(spark, landing, out, checkpoint, max_files_per_trigger=1)

    _two_runs(run, readings, "received_at", tmp_path)
    _same(fs.current_wind_extremes(spark, out), fire.wind_extremes_valid(readings))


def test_dedupe_stream(spark, readings, tmp_path):
    out = str(tmp_path / "out")

    def run(landing, checkpoint):
        fs.run_dedupe_stream(spark, landing, out, checkpoint, max_files_per_trigger=1)

    _two_runs(run, readings, "received_at", tmp_path)
    _same(fs.deduplicated_output(spark, out, readings.columns), fire.dedupe_fire_readings(readings))


def test_drop_ingest(spark, delivered, tmp_path):
    out = str(tmp_path / "out")

    def run(landing, checkpoint):
        ds.run_drop_ingest(spark, landing, out, checkpoint, max_files_per_trigger=1)

    _two_runs(run, delivered, "arrived_at", tmp_path)
    got = spark.read.parquet(out)
    assert got.count() == got.select("drop_id").distinct().count()
    _same(got, drops.parse_trade_drops(delivered))


def test_year_counts(spark, delivered, tmp_path):
    out = str(tmp_path / "out")

    def run(landing, checkpoint):
        ds.run_year_counts_stream(spark, landing, out, checkpoint, max_files_per_trigger=1)

    _two_runs(run, delivered, "arrived_at", tmp_path)
    from tradewind.sources.versioned import read_current

    _same(read_current(spark, out), ds.year_counts(drops.parse_trade_drops(delivered)))


def test_incremental_price_ranges(spark, sf_mid, delivered, tmp_path):
    records = spark.read.parquet(os.path.join(sf_mid, "trade_records.parquet"))
    state = str(tmp_path / "state")
    ds.seed_price_ranges(spark, records, state)

    def run(landing, checkpoint):
        ds.run_price_range_stream(spark, landing, state, checkpoint, max_files_per_trigger=1)

    _two_runs(run, delivered, "arrived_at", tmp_path)
    parsed = drops.parse_trade_drops(delivered)
    fields = parsed.columns[4:]
    both = records.select(*fields).unionByName(parsed.select(*fields))
    from tradewind.sources.versioned import read_current

    _same(read_current(spark, state), trade_reports.price_range_by_country_year(both))


def test_hourly_max_drops_late_readings(spark, tmp_path):
    # Made-up readings: two on-time hours, then one reading for the first
    # hour that arrives after the watermark has passed it.
    rows = [
        (1, 1, "2016-01-01 00:10:00", "2016-01-01 00:11:00", "3.0"),
        (2, 1, "2016-01-01 05:10:00", "2016-01-01 05:11:00", "4.0"),
        (3, 1, "2016-01-01 00:20:00", "2016-01-02 00:00:00", "9.0"),
    ]
    schema = "reading_id long, station_id long, read_at string, received_at string, wind string"
    df = spark.createDataFrame(rows, schema).select(
        "reading_id",
        "station_id",
        F.to_timestamp_ntz("read_at").alias("read_at"),
        F.to_timestamp_ntz("received_at").alias("received_at"),
        "wind",
    )
    landing = str(tmp_path / "landing")
    out = str(tmp_path / "out")
    checkpoint = str(tmp_path / "checkpoint")
    for i, rid in enumerate((1, 2, 3)):
        df.where(F.col("reading_id") == rid).coalesce(1).write.parquet(f"{landing}/part={i}")
        fs.run_hourly_wind_max_stream(spark, landing, out, checkpoint, lateness="1 hour")
    got = sorted_rows(
        (r["hour_start"].hour, r["max_wind"]) for r in spark.read.parquet(out).collect()
    )
    assert got == [(0, 3.0)]


def _made_up_readings(spark, rows):
    """Readings for the deduplication tests: reading_id, station_id, read_at, received_at, wind."""
    schema = "reading_id long, station_id long, read_at string, received_at string, wind string"
    return spark.createDataFrame(rows, schema).select(
        "reading_id",
        "station_id",
        F.to_timestamp_ntz("read_at").alias("read_at"),
        F.to_timestamp_ntz("received_at").alias("received_at"),
        "wind",
    )


def test_dedupe_batch_replay_is_idempotent(spark, tmp_path):
    # Made-up readings: two copies of one reading, and one reading per day.
    rows = [
        (1, 7, "2016-03-01 10:00:00", "2016-03-01 10:05:00", "3.0"),
        (2, 7, "2016-03-01 10:00:00", "2016-03-01 12:00:00", "3.0"),
        (3, 7, "2016-03-02 11:00:00", "2016-03-02 11:01:00", "4.0"),
    ]
    df = _made_up_readings(spark, rows)
    out = str(tmp_path / "out")
    first = df.where("reading_id <= 2")
    fs.dedupe_batch(spark, first, 0, out)
    fs.dedupe_batch(spark, first, 0, out)
    fs.dedupe_batch(spark, df, 1, out)
    got = sorted(r["reading_id"] for r in fs.deduplicated_output(spark, out, df.columns).collect())
    assert got == [1, 3]


def test_earlier_copy_in_a_later_batch_replaces_the_written_one(spark, tmp_path):
    # Made-up readings: copies received at the same time, dealt to two batches.
    morning, noon = "2016-03-01 10:00:00", "2016-03-01 12:00:00"
    first = _made_up_readings(
        spark,
        [(5, 7, morning, noon, "3.0"), (6, 8, morning, noon, "1.0"), (7, 9, None, noon, None), (8, 7, noon, noon, "2.0")],
    )
    second = _made_up_readings(
        spark,
        [(4, 7, morning, noon, "3.0"), (9, 8, morning, noon, "1.0"), (3, 9, None, noon, None), (2, 9, noon, noon, "4.0")],
    )
    out = str(tmp_path / "out")
    fs.dedupe_batch(spark, first, 0, out)
    for _ in range(2):
        fs.dedupe_batch(spark, second, 1, out)
        table = spark.read.parquet(out)
        assert sorted(r["reading_id"] for r in table.collect()) == [2, 3, 4, 6, 8]

"""Writers: single sorted files, quarantine tables, atomic tables, appends."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tradewind.plans import drops, fire, history, trade_reports
from tradewind.sources.versioned import read_current


def _text(folder):
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    return parts, "".join(open(os.path.join(folder, p), encoding="utf-8").read() for p in parts)


def test_numbered_lines_file(spark, sf_mid, tmp_path):
    lines = trade_reports.range_report_lines_job(spark, sf_mid)
    out = str(tmp_path / "range")
    trade_reports.write_line_report(lines, out)
    parts, text = _text(out)
    assert len(parts) == 1
    want = [r["line"] for r in lines.orderBy("line_no").collect()]
    assert text == "".join(f"{line}\n" for line in want)
    with pytest.raises(Exception):
        trade_reports.write_line_report(lines, out)


def test_wind_quarantine(spark, sf_mid, tmp_path):
    readings = spark.read.parquet(os.path.join(sf_mid, "fire_readings.parquet"))
    q, ok = str(tmp_path / "q"), str(tmp_path / "ok")
    fire.quarantine_winds(readings, q, ok)
    bad = spark.read.parquet(q)
    good = spark.read.parquet(ok)
    assert bad.count() + good.count() == readings.count()
    assert good.columns == readings.columns
    assert good.join(bad, "reading_id").count() == 0


def test_current_lines_and_trimmed_tables(spark, sf_mid, tmp_path):
    records = spark.read.parquet(os.path.join(sf_mid, "trade_records.parquet"))
    root = str(tmp_path / "current")
    history.write_current_lines(spark, records, root)
    current = read_current(spark, root)
    assert current.count() == records.select("source_file", "line_no").distinct().count()
    out = str(tmp_path / "trimmed")
    history.write_trimmed_trade_fields(records, out)
    trimmed = spark.read.parquet(out)
    assert trimmed.count() == records.count()
    again = history.trimmed_trade_fields(trimmed)
    key = ["record_id", "country_or_area", "flow", "price"]
    assert sorted(map(tuple, again.select(*key).collect())) == sorted(map(tuple, trimmed.select(*key).collect()))


def test_parsed_drops_append(spark, sf_mid, tmp_path):
    delivered = spark.read.parquet(os.path.join(sf_mid, "trade_drops.parquet"))
    out = str(tmp_path / "parsed")
    half = delivered.where(F.col("drop_id") % 2 == 0)
    rest = delivered.where(F.col("drop_id") % 2 == 1)
    drops.append_parsed_drops(half, out)
    drops.append_parsed_drops(rest, out)
    assert spark.read.parquet(out).count() == drops.parse_trade_drops(delivered).count()

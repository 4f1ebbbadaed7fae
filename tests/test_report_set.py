"""Writing the eight reports as text folders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tradewind.plans import trade_reports


def test_all_reports_written_once(spark, sf_small, tmp_path):
    records = spark.read.parquet(os.path.join(sf_small, "trade_records.parquet"))
    out = str(tmp_path / "reports")
    summary = {r["report"]: r["lines"] for r in trade_reports.write_all_reports(spark, records, out).collect()}
    assert len(summary) == 8
    for name, (df, _, _) in trade_reports.report_set(records).items():
        assert summary[name] == df.count()
        assert os.path.isdir(os.path.join(out, name))
    first = open(
        next(p for p in sorted((tmp_path / "reports" / "transactions_by_year").glob("part-*"))),
        encoding="utf-8",
    ).read().splitlines()
    assert first == sorted(first, key=lambda s: s.split("\t")[0].encode())
    with pytest.raises(FileExistsError):
        trade_reports.write_all_reports(spark, records, out)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_report_set_equals_the_single_reports(spark, sf_mid):
    stored = spark.read.parquet(os.path.join(sf_mid, "trade_records.parquet"))
    # Made up for the test: padded, blank, short and oversized fields, and a header.
    odd = spark.createDataFrame(
        [
            (" valmoria ", "2016", "5", "1.5", "c", " EXPORT"),
            ("Valmoria", "2016 ", " 7 ", "x", "", "Export"),
            ("Valmoria", "02016", "3000000000", "2", "c", "Re-Export"),
            ("Valmoria", None, "9", None, None, None),
            ("", "2016", "1", "1", "c", "Export"),
            ("Elsewhere", "2016", str(2**63 - 1), "1", "c", "Export"),
            ("Elsewhere", "2016", str(2**63 - 1), "1", "c", "Export"),
            ("country_or_area", "year", "price", "amount", "category", "flow"),
        ],
        "country_or_area string, year string, price string, amount string, category string, flow string",
    )
    for records in (stored, stored.limit(0), stored.select(*odd.columns).unionByName(odd)):
        full = records
        for c in stored.columns:
            if c not in records.columns:
                full = full.withColumn(c, F.lit(None).cast(stored.schema[c].dataType))
        single = {
            "country_transaction_count": trade_reports.country_transaction_count(full, "Valmoria"),
            "transactions_by_year": trade_reports.transactions_by_year(full),
            "transactions_by_category": trade_reports.transactions_by_category(full),
            "transactions_by_flow": trade_reports.transactions_by_flow(full),
            "country_average_price_by_year": trade_reports.country_average_price_by_year(full, "Valmoria"),
            "country_flow_average_price_by_year": trade_reports.country_flow_average_price_by_year(full, "Valmoria"),
            "country_year_price_range": trade_reports.country_year_price_range(full, "Valmoria"),
            "price_range_by_country_year": trade_reports.price_range_by_country_year(full),
            "price_range_by_country_year_compat": trade_reports.price_range_by_country_year_compat(full),
            "amount_range_by_country_year": trade_reports.amount_range_by_country_year(full),
        }
        together = trade_reports.report_set(full, all_range_forms=True)
        assert set(together) == set(single)
        for name, (df, _, _) in together.items():
            assert df.columns == single[name].columns
            assert _rows(df) == _rows(single[name]), name


def test_numbered_lines_are_sorted_by_bytes(spark, sf_mid):
    lines = trade_reports.count_report_lines_job(spark, sf_mid).orderBy("line_no").collect()
    keys = [r["line"].split("\t")[0].encode() for r in lines]
    assert keys == sorted(keys)
    assert [r["line_no"] for r in lines] == list(range(1, len(lines) + 1))


def test_command_line_exit_status(spark, sf_small, tmp_path):
    from tradewind import cli

    records = os.path.join(sf_small, "trade_records.parquet")
    out = str(tmp_path / "cli")
    assert cli.main(["reports", "--records", records, "--out", out]) == 0
    assert cli.main(["reports", "--records", records, "--out", out]) == 1
    readings = os.path.join(sf_small, "fire_readings.parquet")
    assert cli.main(["wind", "--readings", readings, "--out", str(tmp_path / "wind")]) == 1


def test_empty_report_writes_empty_folder(spark, sf_small, tmp_path):
    records = spark.read.parquet(os.path.join(sf_small, "trade_records.parquet"))
    out = str(tmp_path / "none")
    summary = {
        r["report"]: r["lines"]
        for r in trade_reports.write_all_reports(spark, records, out, country="Atlantis").collect()
    }
    assert summary["country_transaction_count"] == 0
    assert summary["country_year_price_range"] == 0
    assert os.path.isdir(os.path.join(out, "country_transaction_count"))
    assert summary["transactions_by_year"] > 0

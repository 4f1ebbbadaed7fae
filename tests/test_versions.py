"""Line versions and figures under corrections, on lines made up for these tests and on the tables."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tradewind.plans import versions
from tradewind.plans.history import line_candidates, merge_drops_into_history
from tradewind.plans.trade_reports import write_all_reports
from tradewind.plans.views import load
from tradewind.sources.delimited import TRADE_FIELDS

LINE = "{};{};940511;Lamps;Export;{};10;items;5;94_lamps"


def landed(spark, rows):
    """rows: (line_no, day, country, year, price)"""
    fields = ", ".join(f"{f} string" for f in TRADE_FIELDS)
    data = [(i, "a.csv", n, datetime(2019, 1, d), *LINE.format(*x).split(";")) for i, (n, d, *x) in enumerate(rows)]
    return spark.createDataFrame(data, f"record_id long, source_file string, line_no long, loaded_at timestamp_ntz, {fields}")


def delivered(spark, rows):
    data = [(100 + i, "a.csv", n, datetime(2019, 1, d), LINE.format(*x)) for i, (n, d, *x) in enumerate(rows)]
    return spark.createDataFrame(data, "drop_id long, file_name string, line_no long, arrived_at timestamp_ntz, line string")


@pytest.fixture(scope="module")
def tables(spark, sf_mid):
    return load(spark, sf_mid, "trade_records"), load(spark, sf_mid, "trade_drops")


def test_versions_open_and_close(spark):
    records = landed(spark, [(2, 1, "Oz", 2000, 5), (2, 2, "Oz", 2000, 5), (3, 1, "Oz", 2000, 7)])
    drops = delivered(spark, [(2, 3, "Oz", 2000, 6), (2, 3, "Oz", 2000, 8), (2, 4, "Oz", 2000, 5)])
    got = versions.line_versions(line_candidates(records, drops)).orderBy("line_no", "valid_from").collect()
    days = [(r.line_no, r.price, r.valid_from.day, r.valid_to and r.valid_to.day) for r in got]
    assert days == [(2, "5", 1, 3), (2, "8", 3, 4), (2, "5", 4, None), (3, "7", 1, None)]


@pytest.mark.parametrize("time", ["2017-06-01", "2018-02-10", "2030-01-01"])
def test_any_past_state_equals_a_merge_up_to_then(tables, time):
    records, drops = tables
    until = F.lit(time).cast("timestamp_ntz")
    every = versions.line_versions(line_candidates(records, drops))
    got = versions.history_at(every, until).select("source_file", "line_no", *TRADE_FIELDS)
    want = merge_drops_into_history(records.where(F.col("loaded_at") <= until), drops.where(F.col("arrived_at") <= until))
    want = want.select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_versions_are_extended_by_later_deliveries(spark, tables, tmp_path):
    records, drops = tables
    root, until = str(tmp_path / "versions"), F.lit("2018-02-10").cast("timestamp_ntz")
    early, late = drops.where(F.col("arrived_at") <= until), drops.where(F.col("arrived_at") > until)
    for a, b in ((records, early), (records.limit(0), late), (records.limit(0), late)):
        got = versions.trade_history_versions(spark, a, b, root)
    want = versions.line_versions(line_candidates(records, drops))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_corrected_values_are_taken_back(spark, tmp_path):
    statistics = versions.PriceStatistics(spark, str(tmp_path / "statistics"))

    def current():
        return sorted(tuple(r)[:5] for r in statistics.current().collect())

    none = delivered(spark, [(1, 1, "", "", "")]).limit(0)
    assert current() == []
    records = landed(spark, [(2, 1, "Oz", 2000, 5), (3, 1, "Oz", 2000, 50), (4, 1, "Oz", 2001, 9)])
    statistics.add("load", line_candidates(records, none))
    assert current() == [("Oz", 2000, 2, 5, 50), ("Oz", 2001, 1, 9, 9)]

    # The minimum rises, and the only line of 2001 becomes unusable.
    correction = line_candidates(records.limit(0), delivered(spark, [(2, 2, "Oz", 2000, 20), (4, 2, "Oz", 2001, "n/a")]))
    # A run that stopped half way: its lines are written, its prices are not.
    correction.limit(1).write.parquet(f"{statistics.root}/lines/run=2/bucket=0")
    assert current() == [("Oz", 2000, 2, 5, 50), ("Oz", 2001, 1, 9, 9)]


def test_statistics_do_not_depend_on_runs(spark, tmp_path):
    records = landed(spark, [(n, 1, "Oz", 2000 + n % 2, n) for n in range(2, 30)])
    parts = [delivered(spark, [(n, d, "Oz", 2000, n * d) for n in range(d, 30, d)]) for d in (2, 3, 5)]
    found = []
    for order in ([0, 1, 2, 1], [2, 0, 1], [0, 0, 2, 2, 1]):
        statistics = versions.PriceStatistics(spark, str(tmp_path / f"s{len(found)}"))
        statistics.add("load", line_candidates(records, parts[0].limit(0)))
        for turn, i in enumerate(order):
            # The same delivery under a new name changes nothing either.
            statistics.add(f"part-{i}-{turn % 2}", line_candidates(records.limit(0), parts[i]))
        found.append(sorted(map(tuple, statistics.current().collect())))
    assert found[0] == found[1] == found[2] and len(found[0]) == 2


def test_republished_figures_of_tables(spark, tmp_path):
    landed(spark, [(2, 1, "Valmoria", 2000, 5), (2, 2, "Valmoria", 2000, 7)]).write.parquet(f"{tmp_path}/trade_records.parquet")
    delivered(spark, [(2, 3, "Valmoria", 2000, 9)]).write.parquet(f"{tmp_path}/trade_drops.parquet")
    got = {r.report: tuple(r)[1:] for r in versions.published_figure_changes_job(spark, str(tmp_path)).collect()}
    assert got == {
        "country_average_price_by_year": ("2000", 7.0, None, 9.0, None),
        "country_flow_average_price_by_year": ("2000", 7.0, None, 9.0, None),
        "price_range_by_country_year": ("Valmoria,2000,", 7.0, 7.0, 9.0, 9.0),
    }


def test_republished_figures(spark, tmp_path):
    records = landed(spark, [(2, 1, "Valmoria", 2000, 5), (3, 1, "Oz", 2000, 50)])
    drops = delivered(spark, [(2, 2, "Valmoria", 2001, 6)])
    merged = merge_drops_into_history(records, drops)
    write_all_reports(spark, records, str(tmp_path / "old"))
    got = versions.published_figure_changes(spark, str(tmp_path / "old"), merged, str(tmp_path / "new")).collect()
    changes = {(r.report, r.key): tuple(r)[2:] for r in got}
    assert changes["transactions_by_year", "2000"] == (2.0, None, 1.0, None)
    assert changes["transactions_by_year", "2001"] == (None, None, 1.0, None)
    assert changes["price_range_by_country_year", "Valmoria,2000,"] == (5.0, 5.0, None, None)
    assert not any("Oz" in key for _, key in changes)
    again = merge_drops_into_history(merged, drops)
    assert versions.published_figure_changes(spark, str(tmp_path / "new"), again, str(tmp_path / "again")).count() == 0
    with pytest.raises(FileExistsError):
        versions.published_figure_changes(spark, str(tmp_path / "old"), merged, str(tmp_path / "new"))

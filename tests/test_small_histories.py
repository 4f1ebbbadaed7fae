"""Trade queries over a few made-up lines, with the rows that must come out written by hand."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from tradewind.plans import approx, history, trade_reports, trade_summaries
from tradewind.sources.delimited import TRADE_FIELDS

LINE = dict.fromkeys(TRADE_FIELDS, "") | {"country_or_area": "Nord", "year": "2010", "commodity_code": "100110", "flow": "Export"}
HEADER = {f: f for f in TRADE_FIELDS}


def day(n: int, month: int = 1) -> datetime:
    return datetime(2020, month, n)


def records(spark, lines):
    """Trade records from (file, line number, time of load, fields that differ from LINE)."""
    schema = "record_id long, source_file string, line_no long, loaded_at timestamp_ntz, "
    schema += ", ".join(f"{f} string" for f in TRADE_FIELDS)
    rows = [
        (i, file, number, loaded, *[(LINE | fields)[f] for f in TRADE_FIELDS])
        for i, (file, number, loaded, fields) in enumerate(lines, start=1)
    ]
    return spark.createDataFrame(rows, schema)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_late_files(spark):
    lines = [
        ("late", 1, day(4), HEADER),
        ("late", 2, day(5), {"year": "2010"}),
        ("late", 3, day(5), {"year": " 2010"}),
        ("late", 4, day(5), {"year": "2013"}),
        ("first", 2, day(2), {"year": "2012"}),
        ("same time", 2, day(2), {"year": "2014"}),
        ("same time", 3, day(2), {"year": "2009"}),
        ("no year", 2, day(1), {"year": "02015"}),
        ("newest", 2, day(9), {"year": "2012"}),
    ]
    assert rows(history.late_loaded_files(records(spark, lines))) == [("late", 2010, day(4), day(2))]


def test_unit_value_outliers_lie_beyond_ten_times_the_median(spark):
    def priced(price, weight="10", code="1"):
        return ("f", 2, day(1), {"price": price, "weight": weight, "commodity_code": code})

    # Unit values 0.1, 0.2, 1, 2, 3, 20 and 30.1; then a group that is too small, and unusable lines.
    lines = [priced(p) for p in ("1", "2", "10", " 20", "30", "200", "+301")]
    lines += [priced(p, code="2") for p in ("10", "10", "10", "9999")]
    lines += [priced("9999.5"), priced("9999", weight="0"), priced("9999", weight="")]
    got = rows(trade_summaries.unit_value_outliers(records(spark, lines)))
    assert sorted(got) == [(1, "1", "2010", 0.1, 2.0), (7, "1", "2010", 30.1, 2.0)]


def test_countries_with_a_share_of_all_lines(spark):
    lines = [("f", 2, day(1), {"country_or_area": c}) for c in ["Nord", " Nord", "Nord", "Ost", "", "", ""]]
    held = records(spark, lines)
    assert rows(approx.heavy_hitter_countries(held, share=0.75)) == [("Nord", 3)]
    assert sorted(rows(approx.heavy_hitter_countries(held, share=0.25))) == [("Nord", 3), ("Ost", 1)]
    assert rows(approx.heavy_hitter_countries(held.where(F.lit(False)))) == []


def test_compatible_ranges_come_by_country_and_year(spark):
    keys = [("Ost", "2011"), ("Nord", "2012"), ("Ost", "2009"), ("Nord", "2010")]
    lines = [("f", 2, day(1), {"country_or_area": c, "year": y, "price": "3"}) for c, y in keys]
    got = rows(trade_reports.price_range_by_country_year_compat(records(spark, lines)))
    assert got == [("Nord", 2010, 3, 3), ("Nord", 2012, 3, 3), ("Ost", 2009, 3, 3), ("Ost", 2011, 3, 3)]

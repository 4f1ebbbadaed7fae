"""Reports over a small hand-made extract with every edge case in it.

The lines are made up for the test: padding and mixed case, prices at and
around the 32-bit limit, a decimal, a padded, a negative and a blank price,
a blank year and country, a quoted ';' that shifts fields, and a short line.
"""

from __future__ import annotations

import pytest

from tradewind.plans import trade_reports as tr
from tradewind.sources.delimited import read_trade_text

EDGE_LINES = [
    "country_or_area;year;commodity_code;commodity;flow;price;weight;unit;amount;category",
    "Brazil;2016;940511;Lamps, brass;Export;100;10;items;5;05_lamps_and_fittings",
    " bRAZIL ;2016;940511;Lamps, brass; export ;301;10;items;7;05_lamps_and_fittings",
    "Brazil;2016;TOTAL;All;Import;3000000000;;none;;all_commodities",
    "Brazil;2016;100110;Wheat;Re-Export;5;1;kg;1;10_cereals",
    "Brazil;2015;100110;Wheat;Export;12.5;1;kg;2.5;10_cereals",
    "Brazil;2015;100110;Wheat;Export; 40 ;1;kg;3;10_cereals",
    "Brazil;2015;100110;Wheat;Import;-7;;;;",
    "Brazil;;100110;Wheat;Import;9;1;kg;1;10_cereals",
    ";2016;100110;Wheat;Import;+8;1;kg;1;10_cereals",
    "China, Hong Kong SAR;2016;100110;Wheat;Re-Import;2147483647;1;kg;4;10_cereals",
    "Côte d'Ivoire;2016;100110;Wheat;Export;2147483648;1;kg;6;10_cereals",
    'Brazil;2016;100110;"Wheat; durum";Export;77;1;kg;9;10_cereals',
    "Brazil;2016;100110;Wheat;Export;;1;kg;8;10_cereals",
    "Brazil;2014",
]


@pytest.fixture(scope="module", params=[1, 5])
def edge(spark, tmp_path_factory, request):
    """The edge extract, split into one file or into five files."""
    folder = tmp_path_factory.mktemp(f"edge{request.param}")
    chunk = -(-len(EDGE_LINES) // request.param)
    for i in range(request.param):
        part = EDGE_LINES[i * chunk : (i + 1) * chunk]
        if i > 0:
            part = [EDGE_LINES[0]] + part
        (folder / f"part{i}.csv").write_text("\n".join(part) + "\n", encoding="utf-8")
    return read_trade_text(spark, str(folder))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_country_count(edge):
    assert rows(tr.country_transaction_count(edge, "Brazil")) == [("Brazil", 11)]
    assert rows(tr.country_transaction_count(edge, "BRAZIL")) == [("BRAZIL", 11)]
    assert rows(tr.country_transaction_count(edge, "Atlantis")) == []


def test_count_reports(edge):
    assert rows(tr.transactions_by_year(edge)) == [("2014", 1), ("2015", 3), ("2016", 9)]
    assert rows(tr.transactions_by_category(edge)) == [
        ("05_lamps_and_fittings", 2),
        ("10_cereals", 8),
        ("9", 1),
        ("all_commodities", 1),
    ]
    assert rows(tr.transactions_by_flow(edge)) == [
        ("Export", 5),
        ("Import", 4),
        ("Re-Export", 1),
        ("Re-Import", 1),
        ('durum"', 1),
        ("export", 1),
    ]


def test_means_and_ranges(edge):
    assert rows(tr.country_average_price_by_year(edge, "Brazil")) == [
        ("2015", 16.5),
        ("2016", 750000101.5),
    ]
    assert rows(tr.country_year_price_range(edge, "Brazil", "2016")) == [
        ("Brazil_2016", 5, 3000000000)
    ]
    assert rows(tr.country_flow_average_price_by_year(edge, "Brazil", "Export")) == [
        ("2015", 40.0),
        ("2016", 200.5),
    ]


def test_range_by_country_year(edge):
    assert rows(tr.price_range_by_country_year(edge)) == [
        ("Brazil", 2015, -7, 40),
        ("Brazil", 2016, 5, 3000000000),
        ("China, Hong Kong SAR", 2016, 2147483647, 2147483647),
        ("Côte d'Ivoire", 2016, 2147483648, 2147483648),
        ("bRAZIL", 2016, 301, 301),
    ]


def test_range_compat_drops_large_and_padded_values(edge):
    assert rows(tr.price_range_by_country_year_compat(edge)) == [
        ("", 2016, 8, 8),
        (" bRAZIL ", 2016, 301, 301),
        ("Brazil", 2015, -7, -7),
        ("Brazil", 2016, 5, 100),
        ("China, Hong Kong SAR", 2016, 2147483647, 2147483647),
    ]


def test_amount_range(edge):
    assert rows(tr.amount_range_by_country_year(edge)) == [
        ("Brazil", 2015, 2.5, 3.0),
        ("Brazil", 2016, 1.0, 8.0),
        ("China, Hong Kong SAR", 2016, 4.0, 4.0),
        ("Côte d'Ivoire", 2016, 6.0, 6.0),
        ("bRAZIL", 2016, 7.0, 7.0),
    ]


def test_report_text(edge, tmp_path):
    out = str(tmp_path / "range")
    df = tr.price_range_by_country_year(edge)
    tr.write_report(df, tr.country_year_range_line(), [tr.F.col("country"), tr.F.col("year")], out)
    lines = "".join(p.read_text(encoding="utf-8") for p in sorted((tmp_path / "range").glob("part-*")))
    assert lines.splitlines()[:2] == ["Brazil,2015,\t-7,40", "Brazil,2016,\t5,3000000000"]
    assert lines.endswith("bRAZIL,2016,\t301,301\n")
    with pytest.raises(Exception):
        tr.write_report(df, tr.country_year_range_line(), [tr.F.col("country")], out)


def test_mean_text_uses_e_notation(edge):
    df = tr.country_average_price_by_year(edge, "Brazil")
    got = rows(df.select(tr.key_value_line("year", "avg_price")))
    assert got == [("2015\t16.5",), ("2016\t7.500001015E8",)]


def test_range_forms_and_typed_input(spark, edge):
    assert rows(tr.range_by_country_year(edge)) == rows(tr.price_range_by_country_year(edge))
    assert rows(tr.range_by_country_year(edge, compat=True)) == rows(
        tr.price_range_by_country_year_compat(edge)
    )
    with pytest.raises(ValueError):
        tr.range_by_country_year(edge, measure="amount", compat=True)
    typed = spark.createDataFrame(
        [("Brazil", 2016, 100), ("Brazil", 2016, 7)], "country_or_area string, year int, price long"
    )
    assert rows(tr.country_year_price_range(typed, "Brazil", "2016")) == [("Brazil_2016", 7, 100)]
    fractional = spark.createDataFrame([("Brazil", "2016", 100.0)], "country_or_area string, year string, price double")
    with pytest.raises(TypeError):
        tr.country_year_price_range(fractional, "Brazil", "2016")

"""Reports on delimited text files: written lines, splits of the input, and failures."""

from __future__ import annotations

import pytest

from tradewind.plans.fire import wind_report_from_extract
from tradewind.plans.trade_reports import trade_reports_from_text

# Lines made up for these tests.
TRADE = [
    "country_or_area;year;commodity_code;commodity;flow;price;weight;unit;amount;category",
    "Valmoria;2016;010001;reed mats;Export;120;4;kg;2.5;01_mats",
    " Valmoria ;2016;010002;reed mats, \rcoarse;Export;3000000000;4;kg;7;01_mats",
    "Ost, Upper;2015;010001;reed mats;Import;8;;kg;;01_mats\r",
]
FIRE = "3,4,aug,fri,90.1,30,100,5,20,40,{},0,0"


def _reports(spark, folder, out):
    return {(r["report"], r["key"]): (r["first"], r["second"]) for r in trade_reports_from_text(spark, folder, out).collect()}


def test_trade_reports_from_text(spark, tmp_path):
    one, many = tmp_path / "one", tmp_path / "many"
    one.mkdir()
    many.mkdir()
    (one / "all.txt").write_bytes("".join(line + "\n" for line in TRADE).encode())
    for i, line in enumerate(TRADE):
        (many / f"{i}.txt").write_bytes(f"{line}\n".encode())
    got = _reports(spark, str(one), str(tmp_path / "a"))
    assert got == _reports(spark, str(many), str(tmp_path / "b"))
    assert got == {
        ("country_transaction_count", "Valmoria"): (2, None),
        ("transactions_by_year", "2015"): (1, None),
        ("transactions_by_year", "2016"): (2, None),
        ("transactions_by_category", "01_mats"): (3, None),
        ("transactions_by_flow", "Export"): (2, None),
        ("transactions_by_flow", "Import"): (1, None),
        ("country_average_price_by_year", "2016"): (1500000060, None),
        ("country_flow_average_price_by_year", "2016"): (1500000060, None),
        ("country_year_price_range", "Valmoria_2016"): (120, 3000000000),
        ("price_range_by_country_year", "Valmoria,2016,"): (120, 3000000000),
        ("price_range_by_country_year", "Ost, Upper,2015,"): (8, 8),
        ("price_range_by_country_year_compat", "Valmoria,2016,"): (120, 120),
        ("price_range_by_country_year_compat", "Ost, Upper,2015,"): (8, 8),
        ("amount_range_by_country_year", "Valmoria,2016,"): (2.5, 7),
    }
    with pytest.raises(FileExistsError):
        trade_reports_from_text(spark, str(one), str(tmp_path / "a"))


def test_wind_report_from_extract(spark, tmp_path):
    extract = tmp_path / "fire.txt"
    extract.write_text("".join(FIRE.format(w) + "\n" for w in ("3.6", " -1.5\t", "1e1")))
    rows = wind_report_from_extract(spark, str(extract), str(tmp_path / "out")).collect()
    assert [tuple(r) for r in rows] == [("Max Wind", 10.0), ("Min Wind", -1.5)]
    with pytest.raises(Exception, match="already exists"):
        wind_report_from_extract(spark, str(extract), str(tmp_path / "out"))


@pytest.mark.parametrize("line", [FIRE.format("calm"), "3,4,aug,fri,90.1", ""])
def test_unreadable_extract_writes_nothing(spark, tmp_path, line):
    extract = tmp_path / "fire.txt"
    extract.write_text(f"{FIRE.format('3.6')}\n{line}\n")
    with pytest.raises(Exception, match="unreadable wind"):
        wind_report_from_extract(spark, str(extract), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_empty_extract_has_no_rows(spark, tmp_path):
    (tmp_path / "fire.txt").write_text("")
    assert wind_report_from_extract(spark, str(tmp_path / "fire.txt"), str(tmp_path / "out")).count() == 0

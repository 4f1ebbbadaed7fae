"""The price index and the fire weather index over made-up rows, with values worked out by hand."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from tradewind.plans import conformed, fire_danger


def test_price_index_chains_and_starts_anew_after_a_gap(spark):
    areas = spark.createDataFrame([(1, False), (2, True)], "area_id long, is_group boolean")
    lines = spark.createDataFrame(
        [
            # Unit values 1 and 1, then 1 and 4: L = 20 / 8, P = 24 / 15, so prices double.
            (1, "Export", "A", 2010, 4, 4),
            (1, "Export", "B", 2010, 4, 4),
            (1, "Export", "A", 2011, 5, 5),
            (1, "Export", "A", 2011, 7, 7),
            (1, "Export", "B", 2011, 12, 3),
            (1, "Export", "new", 2011, 900, 1),
            (1, "Export", "A", 2013, 70, 1),
            # None of these count: a summary, a group of countries, and lines without a price or weight.
            (1, "Export", "TOTAL", 2010, 99, 1),
            (2, "Export", "A", 2010, 99, 1),
            (1, "Export", "A", 2010, 0, 5),
            (1, "Export", "A", 2010, 5, None),
        ],
        "area_id long, flow string, commodity_code string, year int, price long, weight long",
    )
    got = {r["year"]: r for r in conformed.trade_price_index(lines, areas).collect()}
    assert {y: (r["flow"], r["matched_codes"]) for y, r in got.items()} == {
        2010: ("Export", 0),
        2011: ("Export", 2),
        2013: ("Export", 0),
    }
    assert got[2010]["change"] is None and got[2013]["change"] is None
    assert got[2011]["change"] == pytest.approx(2.0)
    assert [got[y]["price_index"] for y in (2010, 2011, 2013)] == pytest.approx([100.0, 200.0, 100.0])


def test_fire_danger_of_a_park(spark):
    stations = spark.createDataFrame([(1, "Elm"), (2, "Elm"), (3, "Elm"), (4, "Oak")], "station_id long, park string")
    morning, sent, later = (datetime(2016, 8, 1, h) for h in (6, 7, 8))
    readings = spark.createDataFrame(
        [
            # Without drought the index is a fifth of isi, up to 1.
            (1, 3, morning, sent, 5.0, 0.0, 0.0),
            (2, 2, morning, sent, 5.0, 0.0, 0.0),
            (3, 1, morning, sent, 2.5, 0.0, 0.0),
            (4, 1, morning, later, 2.5, 0.0, 0.0),
            # dmc 100 and dc 250 give a buildup of 100.
            (5, 4, morning, sent, 10.0, 100.0, 250.0),
            # Missing and negative values, and an unknown station.
            (6, 4, sent, sent, None, 1.0, 1.0),
            (7, 4, later, later, 3.0, -1.0, 1.0),
            (8, 9, morning, sent, 50.0, 1.0, 1.0),
        ],
        "reading_id long, station_id long, read_at timestamp_ntz, received_at timestamp_ntz, isi double, dmc double, dc double",
    )
    got = {r["park"]: tuple(r)[1:] for r in fire_danger.fire_danger_by_park_day(readings, stations).collect()}
    drought = 1000 / (25 + 108.64 * math.exp(-2.3))
    oak = math.exp(2.72 * (0.434 * math.log(drought)) ** 0.647)
    assert got["Elm"] == (date(2016, 8, 1), 3, pytest.approx(2.5 / 3), pytest.approx(1.0), 2)
    assert got["Oak"] == (date(2016, 8, 1), 1, pytest.approx(oak), pytest.approx(oak), 4)
    assert len(got) == 2

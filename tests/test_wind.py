"""Wind rules on readings the tests build (made-up values around the edge cases)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tradewind.plans import fire
from tradewind.sources.delimited import read_fire_text

SCHEMA = "reading_id long, station_id long, wind string"


def _readings(spark, winds):
    return spark.createDataFrame([(i, 1, w) for i, w in enumerate(winds)], SCHEMA)


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize(
    "winds,expected",
    [
        (["2.5", "0.5", "8"], [("Max Wind", 8.0), ("Min Wind", 0.5)]),
        (["0", "-1.5"], [("Max Wind", 0.0), ("Min Wind", -1.5)]),
        (["NaN", "3"], [("Max Wind", 3.0), ("Min Wind", 3.0)]),
        ([" 4.5\t", "+1e1"], [("Max Wind", 10.0), ("Min Wind", 4.5)]),
        (["NaN"], []),
        ([], []),
    ],
)
def test_strict_extremes(spark, winds, expected):
    assert _rows(fire.wind_extremes(_readings(spark, winds))) == expected


@pytest.mark.parametrize("bad", ["calm", "", None, "4,5", "n/a", "3.5f"])
def test_strict_extremes_fail_on_unreadable(spark, bad):
    with pytest.raises(Exception, match="unreadable wind"):
        fire.wind_extremes(_readings(spark, ["2.0", bad])).collect()


def test_strict_extremes_fail_on_the_tables(spark, sf_mid, tmp_path):
    with pytest.raises(Exception, match="unreadable wind"):
        fire.wind_extremes_job(spark, sf_mid).collect()
    readings = spark.read.parquet(f"{sf_mid}/fire_readings.parquet")
    with pytest.raises(Exception, match="unreadable wind"):
        fire.write_wind_extremes(readings, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_extremes_text_folder(spark, tmp_path):
    out = str(tmp_path / "wind")
    fire.write_wind_extremes(_readings(spark, ["9.4", "0.4", "8"]), out)
    text = "".join(p.read_text() for p in sorted((tmp_path / "wind").glob("part-*")))
    assert text == "Max Wind\t9.4\nMin Wind\t0.4\n"
    with pytest.raises(Exception):
        fire.write_wind_extremes(_readings(spark, ["1"]), out)


def test_validation_reasons(spark):
    winds = ["3.6", " 2 ", None, " ", "NaN", "nan", "calm", "4,5", "-3", "1e9"]
    got = _rows(fire.fire_wind_validation(_readings(spark, winds)).select("reading_id", "reason"))
    assert sorted(got) == [
        (2, "missing"),
        (3, "missing"),
        (4, "nan"),
        (5, "nan"),
        (6, "not_a_number"),
        (7, "not_a_number"),
    ]
    usable = fire.usable_readings(_readings(spark, winds)).count()
    assert usable == 4


def test_valid_extremes_skip_unusable(spark):
    df = _readings(spark, ["calm", "7", "-2", None, "NaN", "99.5"])
    assert _rows(fire.wind_extremes_valid(df)) == [("Max Wind", 99.5), ("Min Wind", -2.0)]


def test_fire_text_reader(spark, tmp_path):
    (tmp_path / "fires.csv").write_text(
        # Readings made up for this test.
        "1,2,jan,mon,50.5,10.5,20.5,1.5,3.5,80,6.75,0,0\n2,3,jun,sun,60.5,11.5,21.5,2.5,4.5,70,0.5,0,1.5\n"
    )
    df = read_fire_text(spark, str(tmp_path / "fires.csv"))
    assert df.columns[10] == "wind"
    got = _rows(fire.wind_extremes(df))
    assert [(label, round(v, 3)) for label, v in got] == [("Max Wind", 6.75), ("Min Wind", 0.5)]

"""Delivered raw lines: preparation, splitting and validation on made-up lines."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tradewind.plans import drops, models

HEADER = "country_or_area;year;commodity_code;commodity;flow;price;weight;unit;amount;category"
GOOD = "Atlantis;2016;940511;Lamps;Export;100;10;items;5;05_lamps_and_fittings"

# Made-up delivered lines covering each preparation and validation case.
LINES = [
    (1, "\ufeff" + HEADER),
    (2, GOOD + "\r"),
    (3, ""),
    (4, "#### end of extract ####"),
    (5, GOOD + ";extra"),
    (6, " ;2016;940511;Lamps;Export;100;10;items;5;x"),
    (7, "Atlantis;16;940511;Lamps;Export;100;10;items;5;x"),
    (8, "Atlantis;2016;940511;Lamps;Sideways;100;10;items;5;x"),
    (9, "Atlantis;2016;940511;Lamps; export ;9223372036854775808;10;items;5;x"),
    (10, 'Atlantis;2016;940511;"Lamps; brass";Export;100;10;items;5;x'),
    (11, "Atlantis;2016;940511;Lamps;RE-IMPORT; -5 ;;;;"),
    (12, HEADER + "\r"),
]


def _drops(spark):
    at = dt.datetime(2020, 1, 1)
    return spark.createDataFrame(
        [(100 + n, "f.csv", n, at, line) for n, line in LINES],
        "drop_id long, file_name string, line_no long, arrived_at timestamp_ntz, line string",
    )


def test_parse(spark):
    parsed = {r["line_no"]: r for r in drops.parse_trade_drops(_drops(spark)).collect()}
    assert set(parsed) == {2, 3, 4, 5, 6, 7, 8, 9, 10, 11}
    assert parsed[2]["category"] == "05_lamps_and_fittings"
    assert parsed[3]["country_or_area"] == "" and parsed[3]["year"] is None
    assert parsed[4]["country_or_area"] == "#### end of extract ####" and parsed[4]["category"] is None
    assert parsed[5]["category"] == "05_lamps_and_fittings"
    assert parsed[10]["commodity"] == '"Lamps' and parsed[10]["flow"] == ' brass"'
    assert parsed[11]["price"] == " -5 " and parsed[11]["category"] == ""


def test_reasons(spark):
    got = {r["line_no"]: r["reason"] for r in drops.trade_drop_rejects(_drops(spark)).collect()}
    assert got == {
        3: "short",
        4: "short",
        5: "extra_fields",
        6: "blank_country",
        7: "bad_year",
        8: "bad_flow",
        9: "bad_price",
        10: "extra_fields",
    }
    quality = drops.drop_file_quality(_drops(spark)).first()
    assert (quality["lines"], quality["header_lines"], quality["rejected_lines"]) == (12, 2, 8)
    assert quality["accepted_lines"] == 2 and quality["deliveries"] == 1


def test_export_profiles(spark, sf_mid):
    records = spark.read.parquet(os.path.join(sf_mid, "trade_records.parquet"))
    clusters = models.country_export_profile_clusters(records)
    rows = clusters.collect()
    assert len({r["country"] for r in rows}) == len(rows) > 0
    assert all(0 <= r["cluster"] < 4 for r in rows)
    assert clusters.where(F.col("export_total").isNull()).count() == 0


def test_routing_again_after_a_stop_doubles_nothing(spark, sf_small, tmp_path):
    delivered = spark.read.parquet(f"{sf_small}/trade_drops.parquet")
    history, quarantine = str(tmp_path / "history"), str(tmp_path / "quarantine")
    drops.trade_drop_rejects(delivered).write.parquet(quarantine)  # stopped before the second write
    for _ in range(2):
        drops.route_drops(delivered, history, quarantine)
    for path, want in ((history, drops.accepted_drop_rows(delivered)), (quarantine, drops.trade_drop_rejects(delivered))):
        got = [r.drop_id for r in spark.read.parquet(path).collect()]
        assert sorted(got) == sorted(r.drop_id for r in want.collect()) and got

"""Upserts of delivered lines into the history, on lines made up for these tests."""

from __future__ import annotations

from datetime import datetime

from tradewind.plans.history import upsert_drops
from tradewind.sources.delimited import TRADE_FIELDS
from tradewind.sources.versioned import read_current

LINE = "Atlantis;2016;940511;Lamps;Export;{};10;items;5;94_lamps"


def _drops(spark, day: int, prices: dict[int, int]):
    rows = [(day * 10 + n, "a.csv", n, datetime(2020, 1, day), LINE.format(p)) for n, p in prices.items()]
    return spark.createDataFrame(
        rows, "drop_id long, file_name string, line_no long, arrived_at timestamp_ntz, line string"
    )


def test_upserts_run_on_their_own_output(spark, tmp_path):
    fields = ", ".join(f"{f} string" for f in TRADE_FIELDS)
    landed = spark.createDataFrame(
        [(1, "a.csv", 2, datetime(2019, 1, 1), *LINE.format(1).split(";"))],
        f"record_id long, source_file string, line_no long, loaded_at timestamp_ntz, {fields}",
    )
    root = str(tmp_path / "history")
    first, second = _drops(spark, 2, {2: 20, 3: 30}), _drops(spark, 3, {3: 33, 4: 40})
    seen = []
    for drops in (first, second, second, first):
        upsert_drops(spark, root, landed if not seen else read_current(spark, root), drops)
        seen.append(sorted((r["line_no"], r["price"]) for r in read_current(spark, root).collect()))
    assert seen[0] == [(2, "20"), (3, "30")]
    assert seen[1] == seen[2] == seen[3] == [(2, "20"), (3, "33"), (4, "40")]

"""Table steps, their laws, and the text sinks' exact bytes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tradewind.functions.text import trimmed
from tradewind.operators import steps
from tradewind.plans import drops, history, trade_reports, trade_summaries
from tradewind.sources import sinks
from tradewind.sources.versioned import current_version, publish, read_current


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def records(spark, sf_mid):
    return spark.read.parquet(os.path.join(sf_mid, "trade_records.parquet"))


def test_steps_on_small_rows(spark):
    # Made-up rows: padded, mixed-case, blank and malformed fields.
    df = spark.createDataFrame(
        [
            ("country_or_area", "year", "p"),
            (" Atlantis\t", "2016", " 7 "),
            ("ATLANTIS", "02016", "8"),
            ("Atlantis", "2016", "9.5"),
            ("", "2016", "1"),
            ("Lemuria", None, "2"),
        ],
        "c string, year string, p string",
    )
    body = steps.drop_header_rows(df, "c")
    assert body.count() == 5
    assert steps.require_fields(body, ["c", "year"]).count() == 3
    assert steps.filter_ignore_case(body, c="atlantis").count() == 3
    assert steps.filter_exact(body, year="2016").count() == 3
    assert _rows(steps.trim_columns(body, ["c"]).select("c").limit(1)) == [("Atlantis",)]
    assert _rows(steps.keep_valid_long(body, "p", "v").select("v")) == [(1,), (2,), (7,), (8,)]
    assert steps.keep_valid_int(body, ["p"]).count() == 3
    assert _rows(steps.labelled_count(body.where("c = 'x'"), "x", "label")) == []
    counts = steps.count_by(body, {"country": F.lower(trimmed("c"))})
    assert _rows(counts) == [("", 1), ("atlantis", 3), ("lemuria", 1)]
    mm = steps.labelled_min_max(steps.keep_valid_long(body, "p"), "p", "all")
    assert _rows(mm) == [("all", 1, 8)]
    wide = spark.createDataFrame([(9.0, 1.0)], "hi double, lo double")
    assert [tuple(r) for r in steps.metrics_to_rows(wide, {"hi": "Max", "lo": "Min"}).collect()] == [
        ("Max", 9.0),
        ("Min", 1.0),
    ]


def test_require_float_fails_on_text(spark):
    df = spark.createDataFrame([("1.5",), ("calm",)], "w string")
    with pytest.raises(Exception, match="not a number"):
        steps.require_float(df, "w").collect()
    ok = spark.createDataFrame([("1.5",), (" -2e1 ",)], "w string")
    assert _rows(steps.require_float(ok, "w")) == [(-20.0,), (1.5,)]


def test_sum_count_state_merges(records):
    lines = steps.keep_valid_long(steps.drop_header_rows(records), "price")
    keys = {"country": F.col("country_or_area"), "year": F.col("year")}
    whole = steps.sum_count_by(lines, keys, "price")
    first = steps.sum_count_by(lines.where(F.col("record_id") % 2 == 0), keys, "price")
    second = steps.sum_count_by(lines.where(F.col("record_id") % 2 == 1), keys, "price")
    assert _rows(steps.merge_sum_counts(first, second, ["country", "year"])) == _rows(whole)


def test_count_reports_share_a_total_on_complete_rows(records):
    complete = steps.require_fields(records, ["year", "category", "flow"])
    totals = [
        r.agg(F.sum("transactions")).first()[0]
        for r in (
            trade_reports.transactions_by_year(complete),
            trade_reports.transactions_by_category(complete),
            trade_reports.transactions_by_flow(complete),
        )
    ]
    assert len(set(totals)) == 1


def test_year_range_equals_the_matching_range_row(records):
    one = trade_reports.country_year_price_range(records, "Valmoria", "2016").first()
    rows = trade_reports.price_range_by_country_year(records).where(
        (F.col("country") == "Valmoria") & (F.col("year") == 2016)
    ).first()
    assert (one["min_price"], one["max_price"]) == (rows["min_value"], rows["max_value"])


def test_sinks_bytes_and_order(spark, tmp_path):
    df = spark.createDataFrame(
        [("b", 2015, -7, 40), ("a, x", 2016, 5, 3000000000), ("a, x", 2015, 1, 1)],
        "country string, year int, lo long, hi long",
    )
    sinks.write_composite_key_text(df, str(tmp_path / "c"), ["country", "year"], ["lo", "hi"])
    text = "".join(p.read_text() for p in sorted((tmp_path / "c").glob("part-*")))
    assert text == "a, x,2015,\t1,1\na, x,2016,\t5,3000000000\nb,2015,\t-7,40\n"
    sinks.write_key_value_text(df, str(tmp_path / "k"), "country", ["lo"])
    lines = "".join(p.read_text() for p in sorted((tmp_path / "k").glob("part-*"))).splitlines()
    assert lines[-1] == "b\t-7" and len(lines) == 3
    with pytest.raises(Exception):
        sinks.write_key_value_text(df, str(tmp_path / "k"), "country", ["lo"])


def test_publish_is_atomic_and_versioned(spark, tmp_path):
    root = str(tmp_path / "table")
    assert read_current(spark, root) is None
    first = publish(spark, spark.range(3), root)
    second = publish(spark, spark.range(5), root)
    assert first != second and current_version(spark, root) == second
    assert read_current(spark, root).count() == 5


def test_upsert_is_idempotent(spark, sf_mid, records, tmp_path):
    delivered = spark.read.parquet(os.path.join(sf_mid, "trade_drops.parquet"))
    merged = history.merge_drops_into_history(records, delivered)
    as_history = merged.select(
        F.col("source_id").alias("record_id"),
        "source_file",
        "line_no",
        F.col("version_at").alias("loaded_at"),
        *merged.columns[5:],
    )
    again = history.merge_drops_into_history(as_history, delivered)
    cols = ["source_file", "line_no", "version_at", "source_id", *merged.columns[5:]]
    assert _rows(again.select(*cols)) == _rows(merged.select(*cols))
    assert merged.count() == merged.select("source_file", "line_no").distinct().count()


def test_failing_drops_never_reach_history(spark, sf_mid, tmp_path):
    delivered = spark.read.parquet(os.path.join(sf_mid, "trade_drops.parquet"))
    hist, quarantine = str(tmp_path / "h"), str(tmp_path / "q")
    drops.route_drops(delivered, hist, quarantine)
    written = spark.read.parquet(hist).select("drop_id")
    rejected = spark.read.parquet(quarantine).select("drop_id")
    assert written.join(rejected, "drop_id").count() == 0
    headers = drops.classify_drop_lines(delivered).where("is_header").count()
    assert written.count() + rejected.count() + headers == delivered.count()


def test_quality_reasons_cover_every_line(records):
    total = trade_summaries.trade_record_quality(records).agg(F.sum("rows")).first()[0]
    assert total == records.count()


def test_unfinished_version_is_never_read(spark, tmp_path):
    root = str(tmp_path / "table")
    assert read_current(spark, root) is None
    stopped = publish(spark, spark.range(3), root)
    (tmp_path / "table" / stopped.rsplit("/", 1)[1] / "_SUCCESS").unlink()  # as if stopped before the last step
    assert read_current(spark, root) is None
    publish(spark, spark.range(4), root)
    later = publish(spark, spark.range(5), root)
    assert read_current(spark, root).count() == 5
    (tmp_path / "table" / later.rsplit("/", 1)[1] / "_SUCCESS").unlink()
    assert read_current(spark, root).count() == 4


def test_key_and_measure_only(spark):
    df = spark.createDataFrame([("a", 1, 2.0)], "country string, year int, price double")
    out = steps.project_key_measure(df, {"label": F.lit("all"), "year": "year"}, "price")
    assert out.columns == ["label", "year", "price"]
    assert _rows(out) == [("all", 1, 2.0)]


def test_country_comes_before_numeric_year(spark):
    df = spark.createDataFrame([("b", 9), ("a", 10), ("a", 9), ("B", 1)], "country string, year int")
    assert [tuple(r) for r in steps.order_by_country_year(df).collect()] == [("B", 1), ("a", 9), ("a", 10), ("b", 9)]

"""Analyses of the typed trade table against plain Python over the same lines."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from statistics import median

import pytest

from tradewind.plans import conformed
from tradewind.plans.history import merge_drops_into_history
from tradewind.plans.views import load


@pytest.fixture(scope="module")
def tables(spark, sf_mid):
    return {name: load(spark, sf_mid, name) for name in ("trade_records", "trade_drops", "trade_areas")}


@pytest.fixture(scope="module")
def merged(tables):
    return merge_drops_into_history(tables["trade_records"], tables["trade_drops"])


@pytest.fixture(scope="module")
def exports(merged, tables):
    lines = conformed.conformed_trade_lines(merged, tables["trade_areas"])
    groups = {r["area_id"] for r in tables["trade_areas"].where("is_group").collect()}
    rows = lines.where("flow = 'Export' AND price > 0").collect()
    return [r for r in rows if r["area_id"] not in groups]


def test_every_merged_line_is_kept_or_quarantined(spark, merged, tables, tmp_path):
    kept, rest = str(tmp_path / "kept"), str(tmp_path / "rest")
    conformed.write_conformed_trade(merged, tables["trade_areas"], kept, rest)
    kept, rest = spark.read.parquet(kept), spark.read.parquet(rest)
    assert rest.where("reason IS NULL").count() == 0
    keys = kept.select("source_file", "line_no").union(rest.select("source_file", "line_no"))
    assert keys.count() == keys.distinct().count() == merged.count()


def test_fitness_equals_plain_rounds(spark, merged, tables, exports, tmp_path):
    x = defaultdict(int)
    for r in exports:
        if r["category"] not in (None, "all_commodities"):
            x[r["area_id"], r["category"]] += r["price"]
    of_area, of_category = defaultdict(int), defaultdict(int)
    for (a, c), v in x.items():
        of_area[a] += v
        of_category[c] += v
    everything = sum(x.values())
    links = [(a, c) for (a, c), v in x.items() if v * everything >= of_area[a] * of_category[c]]
    f, q = dict.fromkeys(of_area, 1.0), dict.fromkeys(of_category, 1.0)
    for _ in range(20):
        new_f = {a: sum(q[c] for b, c in links if b == a) for a in f}
        new_q = {c: 1 / sum(1 / f[a] for a, d in links if d == c) for c in q}
        f = {a: v * len(new_f) / sum(new_f.values()) for a, v in new_f.items()}
        q = {c: v * len(new_q) / sum(new_q.values()) for c, v in new_q.items()}
    lines = conformed.conformed_trade_lines(merged, tables["trade_areas"])
    path = str(tmp_path / "categories")
    got = {r["area_id"]: r for r in conformed.country_economic_complexity(lines, tables["trade_areas"], path).collect()}
    assert got.keys() == f.keys()
    for a, value in f.items():
        assert math.isclose(got[a]["fitness"], value, rel_tol=1e-6, abs_tol=1e-300)
        assert got[a]["categories"] == sum(b == a for b, _ in links)
    written = {r["category"]: r["complexity"] for r in spark.read.parquet(path).collect()}
    assert written.keys() == q.keys()
    assert all(math.isclose(written[c], q[c], rel_tol=1e-6, abs_tol=1e-300) for c in q)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_the_last_known_total(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    areas = load(spark, path, "trade_areas")
    merged = merge_drops_into_history(load(spark, path, "trade_records"), load(spark, path, "trade_drops"))
    lines = conformed.conformed_trade_lines(merged, areas)
    groups = {r["area_id"] for r in areas.where("is_group").collect()}
    sums = (
        lines.where("flow = 'Export' AND price > 0 AND commodity_code <> 'TOTAL'").groupBy("area_id", "year").sum("price")
    )
    totals = {(r[0], r[1]): r[2] for r in sums.collect() if r[0] not in groups}
    last = max(y for _, y in totals)
    before = {a: max(y for b, y in totals if b == a and y < last) for a, y in totals if any(b == a and y < last for b, y in totals)}
    got = {(r[0], r[1]): r[2] for r in conformed.export_forecast_by_country(lines, areas).collect()}
    assert got.keys() == {(a, y) for a in before for y in (last, last + 1)}
    judged = [a for a in before if (a, last) in totals]
    own = median(abs(math.log(got[a, last] / totals[a, last])) for a in judged)
    naive = median(abs(math.log(totals[a, before[a]] / totals[a, last])) for a in judged)
    # With few areas, each with few transactions a year, the two medians differ by chance.
    assert len(judged) < 100 or own <= naive

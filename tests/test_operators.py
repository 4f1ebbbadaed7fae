"""Grouped operators against brute-force answers on rows the tests build."""

from __future__ import annotations

import random
import statistics

import numpy as np
from pyspark.sql import functions as F

from tradewind.operators.dedupe import keep_first
from tradewind.operators.quantiles import exact_medians, select_ranks
from tradewind.operators.ranking import most_frequent, top_n


def _skewed_rows(n_hot=20_000, n_cold=300, seed=3):
    rng = random.Random(seed)
    rows = []
    for _ in range(n_hot):
        rows.append(("hot", int(rng.lognormvariate(10, 3))))
    for g in ("a", "b", "c"):
        for _ in range(n_cold):
            rows.append((g, rng.randint(-5, 5)))
    rows.append(("single", -9223372036854775808))
    rows += [("huge", 9223372036854775807), ("huge", -9223372036854775807), ("huge", 0)]
    return rows


def test_select_ranks_with_wide_buckets(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "g string, v long")
    ranks = {"p10": F.ceil(F.col("n") * 0.1), "p50": F.ceil(F.col("n") * 0.5), "top": F.col("n")}
    got = {
        (r["g"], r["target"]): r["value"]
        for r in select_ranks(df, ["g"], "v", ranks, per_unit=1).collect()
    }
    by_group: dict[str, list[int]] = {}
    for g, v in rows:
        by_group.setdefault(g, []).append(v)
    for g, values in by_group.items():
        values.sort()
        n = len(values)
        want = {"p10": values[-(-n // 10) - 1], "p50": values[-(-n // 2) - 1], "top": values[-1]}
        for t, v in want.items():
            assert got[(g, t)] == v, (g, t)


def test_exact_medians_doubles(spark):
    rng = np.random.default_rng(5)
    values = list(rng.standard_cauchy(5001)) + [1.5, 1.5, 1.5]
    rows = [("x", float(v)) for v in values] + [("y", 2.0), ("y", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["rows"], r["median"]) for r in exact_medians(df, ["g"], "v").collect()}
    assert got["y"] == (2, 3.0)
    assert got["x"][0] == len(values)
    assert got["x"][1] == float(np.median(np.array(values)))


def test_keep_first_breaks_ties_by_order(spark):
    rows = [(1, "a", 5, 10), (1, "a", 5, 9), (1, "a", 4, 11), (2, "b", 1, 1), (2, None, 1, 2)]
    df = spark.createDataFrame(rows, "k int, s string, t int, id int")
    kept = keep_first(df, ["k", "s"], [F.col("t"), F.col("id")]).collect()
    got = sorted((tuple(r) for r in kept), key=lambda r: (r[0], r[1] or ""))
    assert got == [(1, "a", 4, 11), (2, None, 1, 2), (2, "b", 1, 1)]


def test_most_frequent_ties_to_smallest(spark):
    rows = [("c1", "kg"), ("c1", "kg"), ("c1", "l"), ("c2", "u"), ("c2", "m"), ("c3", "z")]
    df = spark.createDataFrame(rows, "code string, unit string")
    got = sorted(tuple(r) for r in most_frequent(df, ["code"], "unit", "usual").collect())
    assert got == [("c1", "kg"), ("c2", "m"), ("c3", "z")]


def test_top_n(spark):
    rows = [("y", "a", 3), ("y", "b", 3), ("y", "c", 9), ("z", "a", 1)]
    df = spark.createDataFrame(rows, "g string, k string, v int")
    got = sorted(
        tuple(r)
        for r in top_n(df, ["g"], [F.col("v").desc(), F.col("k")], 2).select("g", "rank", "k").collect()
    )
    assert got == [("y", 1, "c"), ("y", 2, "a"), ("z", 1, "a")]


def test_medians_with_rounds_on_real_prices(spark, sf_mid):
    import os

    from tests.oracle import assert_same_rows
    from tradewind.plans import trade_summaries as ts
    from tradewind.plans.views import TRADE_LINES_SQL

    records = spark.read.parquet(os.path.join(sf_mid, "trade_records.parquet"))
    lines = ts._priced(records).where((F.col("country") != "") & (F.col("year") != ""))
    got = exact_medians(lines, ["country", "year"], "price_value", per_unit=1)
    sql = f"""
WITH {TRADE_LINES_SQL}
SELECT t_country AS country, t_year AS year, count(*) AS rows, CAST(median(v_price) AS DOUBLE) AS median
FROM trade WHERE t_country <> '' AND t_year <> '' AND v_price IS NOT NULL GROUP BY 1, 2"""
    assert_same_rows(got, sf_mid, sql)


def test_medians_of_negative_mixed_and_huge_doubles(spark):
    draw = random.Random(4)
    groups = {
        "negative": [draw.uniform(-2e7, -5e6) for _ in range(501)],
        "mixed": [draw.uniform(-1, 1) * 10 ** draw.randint(-5, 15) for _ in range(400)],
        "huge": [draw.choice((-1, 1)) * 10.0 ** draw.randint(290, 307) for _ in range(301)],
    }
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, v double")
    got = {r["g"]: r["median"] for r in exact_medians(df, ["g"], "v").collect()}
    assert got == {g: statistics.median(vs) for g, vs in groups.items()}

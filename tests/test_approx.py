"""Approximate aggregates stay within their stated bounds of the exact answers."""

from __future__ import annotations

import math
import os

import pytest

from tests.oracle import duckdb_rows
from tradewind.plans import approx
from tradewind.plans.views import TRADE_LINES_SQL


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_codes(spark, tables):
    got = {r[0]: r[1] for r in approx.approx_distinct_commodities_by_country_job(spark, tables).collect()}
    _, rows = duckdb_rows(
        tables,
        f"WITH {TRADE_LINES_SQL} SELECT t_country, count(DISTINCT t_code) FROM trade "
        "WHERE t_country <> '' AND t_code <> '' GROUP BY 1",
    )
    exact = dict(rows)
    assert set(got) == set(exact)
    errors = [abs(got[c] - n) / n for c, n in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_price_quantiles(spark, tables):
    got = {r["flow"]: r for r in approx.approx_price_quantiles_by_flow_job(spark, tables).collect()}
    _, rows = duckdb_rows(
        tables,
        f"WITH {TRADE_LINES_SQL} SELECT c_flow, list(v_price ORDER BY v_price) FROM trade "
        "WHERE c_flow IS NOT NULL AND v_price IS NOT NULL GROUP BY 1",
    )
    assert set(got) == {r[0] for r in rows}
    for flow, values in rows:
        n = len(values)
        assert got[flow]["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = math.ceil(q * n)
            value = got[flow][col]
            lo = values.index(value) + 1
            hi = n - values[::-1].index(value)
            slack = 0.01 * n
            assert lo - slack <= exact_rank <= hi + slack


def test_heavy_hitters(spark, tables):
    got = {r[0]: r[1] for r in approx.heavy_hitter_countries_job(spark, tables).collect()}
    _, rows = duckdb_rows(
        tables,
        f"WITH {TRADE_LINES_SQL} SELECT t_country, count(*) FROM trade WHERE t_country <> '' GROUP BY 1",
    )
    exact = dict(rows)
    total = sum(exact.values())
    for country, n in exact.items():
        if n >= 0.01 * total:
            assert country in got
        if n < 0.009 * total:
            assert country not in got
    for country, estimate in got.items():
        assert abs(estimate - exact[country]) <= 0.001 * total


def test_wind_quantiles(spark, tables):
    from tradewind.plans import fire

    got = {r["station_id"]: r for r in fire.wind_approx_quantiles_job(spark, tables).collect()}
    _, rows = duckdb_rows(
        tables,
        "SELECT station_id, list(w ORDER BY w) FROM (SELECT station_id, CASE WHEN regexp_full_match("
        "regexp_replace(wind, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), "
        "'[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(wind, "
        "'^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS FLOAT) END AS w FROM fire_readings) "
        "WHERE w IS NOT NULL GROUP BY 1",
    )
    assert set(got) == {r[0] for r in rows}
    for station, values in rows:
        n = len(values)
        assert got[station]["readings"] == n
        for q, col in ((0.5, "median_wind"), (0.95, "p95_wind")):
            value = got[station][col]
            exact_rank = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == value]
            slack = max(0.01 * n, 1)
            assert positions and positions[0] - slack <= exact_rank <= positions[-1] + slack

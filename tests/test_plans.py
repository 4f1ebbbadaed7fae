"""Physical plans: pruned scans, partial aggregation, no Python in the hot path."""

from __future__ import annotations

import re

from tradewind.plans import fire, trade_reports, trade_summaries
from tradewind.plans.history import merge_drops_into_history
from tradewind.plans.views import load


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_reads_only_needed_columns(spark, sf_mid):
    plan = _plan(trade_reports.country_flow_average_price_by_year_job(spark, sf_mid))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    for needed in ("country_or_area", "year", "flow", "price"):
        assert needed in schema
    for unused in ("commodity", "weight", "amount", "category", "record_id"):
        assert f"{unused}:" not in schema


def test_counts_aggregate_before_the_shuffle(spark, sf_mid):
    df = trade_reports.transactions_by_flow_job(spark, sf_mid)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_summaries_stay_in_the_jvm(spark, sf_mid):
    for job in (
        trade_summaries.median_price_by_country_year_job,
        trade_summaries.country_export_rank_by_year_job,
        fire.fire_weather_daily_summary_job,
    ):
        plan = _plan(job(spark, sf_mid))
        assert "EvalPython" not in plan


def test_keep_first_limits_before_the_shuffle(spark, sf_mid):
    df = fire.dedupe_fire_readings_job(spark, sf_mid)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def _walk(node):
    yield node
    children = node.children()
    for i in range(children.size()):
        yield from _walk(children.apply(i))

"""Stored load summaries against exact figures."""

from __future__ import annotations

import math
import os
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tradewind.plans import profile_to_date
from tradewind.plans.views import load, trade_lines


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_profile_from_summaries_added_load_by_load(spark, data_root, tmp_path, folder):
    records = load(spark, os.path.join(data_root, folder), "trade_records")
    table = str(tmp_path / "summaries")
    month = F.month("loaded_at")
    for part in (records.where(month < 5), records.where(month >= 5), records.where(month == 2)):
        profile_to_date.add_summaries(spark, part, table)
    got = profile_to_date.trade_profile_to_date(spark.read.parquet(table)).collect()
    rows = (
        trade_lines(records)
        .where("commodity_code != '' AND price_value IS NOT NULL")
        .select(F.trunc("loaded_at", "month").alias("month"), "commodity_code", "price_value")
        .collect()
    )
    assert {r.load_month for r in got} == {r.month for r in rows}
    for r in got:
        upto = [x for x in rows if x.month <= r.load_month]
        prices = sorted(x.price_value for x in upto)
        assert r.lines == len(upto)
        assert abs(r.estimated_codes / len({x.commodity_code for x in upto}) - 1) <= 0.1
        first, last = bisect_left(prices, r.median_price) + 1, bisect_right(prices, r.median_price)
        middle = math.ceil(len(upto) / 2)
        assert first <= last and first - 0.01 * len(upto) <= middle <= last + 0.01 * len(upto)

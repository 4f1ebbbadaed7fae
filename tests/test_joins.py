"""Joins with one row per key, and line numbers over several partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tradewind.operators.joins import join_spread
from tradewind.sources.sinks import numbered_lines


@pytest.mark.parametrize("threshold", ["-1", "10m"])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_spread_join_equals_plain_join(spark, threshold, how):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        # One key holds most rows; one row has no key and one key has no match.
        rows = spark.range(500).select("id", F.when(F.col("id") > 4, "hot").otherwise(F.col("id").cast("string")).alias("k"))
        rows = rows.union(spark.createDataFrame([(900, None)], "id long, k string"))
        per_key = spark.createDataFrame([("hot", 1), ("0", 2), ("unused", 3)], "k string, v int")
        got = join_spread(rows, per_key, ["k"], spread_by="id", how=how)
        want = rows.join(per_key, "k", how)
        assert got.columns == want.columns
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_spread_join_deals_a_hot_key_to_many_tasks(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = spark.range(10_000).withColumn("k", F.lit("hot"))
        per_key = spark.createDataFrame([("hot", 1)], "k string, v int")
        joined = join_spread(rows, per_key, ["k"], spread_by="id")
        assert joined.groupBy(F.spark_partition_id()).count().count() > 4
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_lines_are_numbered_over_many_partitions(spark):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        report = spark.range(5_000).select((F.col("id") * 7919 % 5_000).alias("key"))
        lines = numbered_lines(report, F.concat(F.lit("k"), F.col("key").cast("string")), [F.col("key")])
        assert {(r.line_no, r.line) for r in lines.collect()} == {(i + 1, f"k{i}") for i in range(5_000)}
        assert numbered_lines(report.limit(0), F.lit("x"), [F.col("key")]).count() == 0
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)

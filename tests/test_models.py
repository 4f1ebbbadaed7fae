"""Model quality on held-out rows, and exact k-means against a plain loop."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tradewind.plans import models


@pytest.fixture(scope="module")
def readings_big(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.1", "fire_readings.parquet"))


def test_classifier_auc(readings_big):
    scored = models.fire_occurrence_classifier(readings_big)
    labelled = scored.join(
        readings_big.select("reading_id", (F.col("area") > 0).cast("double").alias("y")),
        "reading_id",
    )
    assert scored.count() == readings_big.where(models.fire_held_out()).count()
    assert labelled.where((F.col("fire_probability") < 0) | (F.col("fire_probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="fire_probability", labelCol="y").evaluate(
        labelled
    )
    assert auc >= 0.57


def test_regression_beats_constant_median(readings_big):
    pred = models.fire_area_regression(readings_big)
    train_labels = [
        math.log1p(r[0]) for r in readings_big.where(~models.fire_held_out()).select("area").collect()
    ]
    base = float(np.median(train_labels))
    rows = pred.join(readings_big.select("reading_id", "area"), "reading_id").collect()
    assert all(r["predicted_area"] >= 0 for r in rows)
    model_err = np.mean([abs(math.log1p(r["predicted_area"]) - math.log1p(r["area"])) for r in rows])
    base_err = np.mean([abs(base - math.log1p(r["area"])) for r in rows])
    assert model_err <= 1.01 * base_err


def test_clusters_match_plain_lloyd(spark, sf_mid):
    readings = spark.read.parquet(os.path.join(sf_mid, "fire_readings.parquet"))
    got = {r["cluster"]: (r["rows"], r["centre"]) for r in models.fire_weather_clusters(readings).collect()}
    feats = list(models.CLUSTER_FEATURES)
    rows = []
    for r in readings.orderBy("reading_id").collect():
        values = [r[c] for c in feats if c != "wind"]
        try:
            wind = float(r["wind"].strip(models_chars())) if r["wind"] is not None else None
        except ValueError:
            wind = None
        text = (r["wind"] or "").strip(models_chars())
        import re

        if wind is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text):
            continue
        if any(v is None for v in values):
            continue
        values = [float(v) for v in values]
        values.insert(feats.index("wind"), wind)
        rows.append(values)
    x = np.array(rows)
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    centres = [list(z[i]) for i in range(4)]
    assign = []
    for _ in range(20):
        assign = []
        for row in z:
            d = [sum((row[j] - c[j]) ** 2 for j in range(len(feats))) for c in centres]
            assign.append(min(range(4), key=lambda i: (d[i], i)))
        for k in range(4):
            members = z[[a == k for a in assign]]
            if len(members):
                centres[k] = list(members.mean(axis=0))
    for k in range(4):
        assert got[k][0] == assign.count(k)
        assert np.allclose(got[k][1], centres[k], atol=1e-9)


def models_chars():
    return "".join(chr(c) for c in range(0x21))


def test_imputation_matches_brute_force(spark, sf_mid):
    import re
    import statistics

    records = spark.read.parquet(os.path.join(sf_mid, "trade_records.parquet"))
    chars = models_chars()
    raw = records.select("record_id", "country_or_area", "commodity_code", "price", "weight").collect()
    lines = []
    for r in raw:
        if r["country_or_area"].startswith("country_or_area"):
            continue
        w = (r["weight"] or "").strip(chars)
        if not re.fullmatch(r"[0-9]+", w) or int(w) <= 0 or int(w) >= 2**63:
            continue
        p = (r["price"] or "").strip(chars)
        price = int(p) if re.fullmatch(r"\+?[0-9]+", p) and 0 < int(p) < 2**63 else None
        lines.append((r["record_id"], (r["commodity_code"] or "").strip(chars), price, int(w)))
    train = [(c, p / w) for rid, c, p, w in lines if p is not None and rid % 10 != 3]
    by_code: dict[str, list[float]] = {}
    for c, u in train:
        by_code.setdefault(c, []).append(u)
    overall = statistics.median(u for _, u in train)
    want = {}
    for rid, c, p, w in lines:
        if p is None or rid % 10 == 3:
            unit = statistics.median(by_code[c]) if c in by_code else overall
            want[rid] = (w * unit, p is not None)
    got = {r["record_id"]: (r["predicted_price"], r["held_out"]) for r in models.trade_value_imputation(records).collect()}
    assert set(got) == set(want)
    for rid, (value, held) in want.items():
        assert got[rid][1] == held
        assert math.isclose(got[rid][0], value, rel_tol=1e-9)

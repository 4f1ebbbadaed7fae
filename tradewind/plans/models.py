"""Models over fire readings and trade lines.

Training and scoring run on Spark: feature preparation is DataFrame
expressions, the learners are Spark ML estimators (distributed tree
boosting), and clustering is Lloyd's algorithm written as DataFrame rounds
whose only driver state is the k centres.

- Fire occurrence: a gradient-boosted tree classifier of ``area > 0``.
- Burned area: the label is ``log(1 + area)``. Most readings have no fire,
  so the median label is 0 and the best constant under absolute error is 0.
  The model predicts the median burned label of training fires for readings
  the classifier rates above a probability threshold, and 0 otherwise; the
  threshold is chosen on a validation part of the training rows and must beat
  the constant median clearly; otherwise the constant median is kept.
- Weather regimes: exact Lloyd's k-means (k = 4) on standardized indices,
  from the four readings with the smallest ids, for a fixed number of rounds.
- Trade value imputation: weight times the exact median price per kilogram
  of the commodity code among training lines (overall median when the code
  has none), using the bucket-narrowing exact median, not a driver sort.
- Export profiles: k-means over each country's category shares of exports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tradewind.functions.numbers import DIGITS_PATTERN, decimal_double
from tradewind.functions.text import blank_to_empty, is_header, trimmed
from tradewind.operators.joins import join_spread
from tradewind.operators.quantiles import exact_medians
from tradewind.plans.trade_summaries import category_share_of_exports
from tradewind.plans.views import load

NUMERIC_FEATURES = ("ffmc", "dmc", "dc", "isi", "temp", "rh", "rain", "wind_value", "x", "y")
CLUSTER_FEATURES = ("ffmc", "dmc", "dc", "isi", "temp", "rh", "wind", "rain")


def fire_held_out(readings_id: str = "reading_id") -> Column:
    """The standard held-out readings: the first five ids of every 25."""
    return F.pmod(F.col(readings_id), F.lit(25)) < 5


def trade_held_out() -> Column:
    """The standard held-out trade lines: record_id ending in 3."""
    return (F.col("record_id") % 10) == 3


# ---------------------------------------------------------------- fire features


def fire_features(readings: DataFrame) -> DataFrame:
    """Readings with numeric model inputs: usable wind as a double, lower-cased month."""
    return readings.select(
        "reading_id",
        "area",
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES if c != "wind_value"],
        decimal_double("wind").alias("wind_value"),
        F.lower(blank_to_empty("month")).alias("month"),
        (F.col("area") > 0).cast("double").alias("fire"),
    )


def _fire_pipeline(label: str) -> Pipeline:
    numeric = list(NUMERIC_FEATURES)
    imputed = [f"{c}_i" for c in numeric]
    return Pipeline(
        stages=[
            Imputer(inputCols=numeric, outputCols=imputed, strategy="median"),
            StringIndexer(inputCol="month", outputCol="month_i", handleInvalid="keep"),
            VectorAssembler(inputCols=imputed + ["month_i"], outputCol="features"),
            GBTClassifier(
                labelCol=label, featuresCol="features", maxIter=40, maxDepth=4, stepSize=0.1, seed=7
            ),
        ]
    )


def _fire_probability(model, df: DataFrame) -> DataFrame:
    return model.transform(df).withColumn(
        "fire_probability", vector_to_array("probability")[1]
    )


def fire_occurrence_classifier(
    readings: DataFrame, held_out: Column | None = None
) -> DataFrame:
    """Probability of a fire for each held-out reading, from a model of the others."""
    held = fire_held_out() if held_out is None else held_out
    data = fire_features(readings).withColumn("_held", held)
    if data.where(F.col("_held")).limit(1).count() == 0:
        return data.sparkSession.createDataFrame([], "reading_id bigint, fire_probability double")
    model = _fire_pipeline("fire").fit(data.where(~F.col("_held")))
    scored = _fire_probability(model, data.where(F.col("_held")))
    return scored.select("reading_id", F.col("fire_probability").cast("double"))


def fire_area_regression(
    readings: DataFrame,
    held_out: Column | None = None,
    thresholds: tuple[float, ...] = (0.5, 0.6, 0.7, 0.8, 0.9),
    min_gain: float = 0.995,
) -> DataFrame:
    """Predicted burned area for each held-out reading (hectares, at least 0).

    A fire threshold replaces the constant median only when it lowers the
    mean absolute error on held-back training rows to ``min_gain`` times the
    constant's error or less.
    """
    held = fire_held_out() if held_out is None else held_out
    data = (
        fire_features(readings)
        .withColumn("_held", held)
        .withColumn("label", F.log1p("area"))
    )
    if data.where(F.col("_held")).limit(1).count() == 0:
        return data.sparkSession.createDataFrame([], "reading_id bigint, predicted_area double")
    train = data.where(~F.col("_held"))
    fit_part = train.where(F.xxhash64("reading_id") % 4 != 0)
    check_part = train.where(F.xxhash64("reading_id") % 4 == 0)

    def fire_label_median(df: DataFrame) -> float:
        row = df.where(F.col("label") > 0).agg(
            F.percentile_approx("label", 0.5, 10_000).alias("m")
        ).first()
        return float(row["m"]) if row and row["m"] is not None else 0.0

    base = train.agg(F.percentile_approx("label", 0.5, 10_000).alias("m")).first()["m"] or 0.0

    # Choose the threshold on held-back training rows, "never" included.
    model = _fire_pipeline("fire").fit(fit_part)
    on_value = fire_label_median(fit_part)
    scored = _fire_probability(model, check_part)
    errors = {None: F.avg(F.abs(F.col("label") - F.lit(base)))}
    for t in thresholds:
        pred = F.when(F.col("fire_probability") > t, F.lit(on_value)).otherwise(F.lit(base))
        errors[t] = F.avg(F.abs(F.col("label") - pred))
    keys = list(errors)
    row = scored.agg(*[e.alias(f"e{i}") for i, e in enumerate(errors.values())]).first()
    err = [row[f"e{i}"] if row[f"e{i}"] is not None else float("inf") for i in range(len(keys))]
    best = min(range(1, len(keys)), key=lambda i: (err[i], i))
    # A threshold must beat the constant median clearly on held-back rows.
    threshold = keys[best] if err[best] <= min_gain * err[0] else None

    scored, pred = data.where(F.col("_held")), F.lit(base)
    if threshold is not None:
        scored = _fire_probability(_fire_pipeline("fire").fit(train), scored)
        fire_value = fire_label_median(train)
        pred = F.when(F.col("fire_probability") > threshold, F.lit(fire_value)).otherwise(pred)
    return scored.select(
        "reading_id", F.greatest(F.expm1(pred), F.lit(0.0)).alias("predicted_area")
    )


# ---------------------------------------------------------------- weather regimes


def fire_weather_clusters(readings: DataFrame, k: int = 4, rounds: int = 20) -> DataFrame:
    """Lloyd's k-means over standardized weather and fire indices.

    Initial centres are the rows with the ``k`` smallest reading ids; each
    round assigns every row to the nearest centre (ties to the lower number)
    and moves each centre to the mean of its rows (an empty centre stays).
    Returns cluster, rows assigned in the last round, and centre.
    """
    feats = list(CLUSTER_FEATURES)
    rows = readings.select(
        "reading_id",
        *[F.col(c).cast("double").alias(c) for c in feats if c != "wind"],
        decimal_double("wind").alias("wind"),
    ).where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in feats]))
    stats = rows.agg(
        *[F.avg(c).alias(f"m_{c}") for c in feats],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in feats],
    ).first()
    z = rows.select(
        "reading_id",
        *[((F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(stats[f"s_{c}"] or 1.0)).alias(c) for c in feats],
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        seeds = z.orderBy("reading_id").limit(k).collect()
        centres = [[float(r[c]) for c in feats] for r in seeds]
        counts: dict[int, int] = {}
        for _ in range(rounds):
            dist = [
                sum(((F.col(c) - F.lit(centre[j])) ** 2 for j, c in enumerate(feats)), F.lit(0.0))
                for centre in centres
            ]
            assign = None
            for i in range(len(centres) - 1):
                nearest = F.lit(True)
                for j in range(i + 1, len(centres)):
                    nearest = nearest & (dist[i] <= dist[j])
                assign = F.when(nearest, i) if assign is None else assign.when(nearest, i)
            last = len(centres) - 1
            assign = F.lit(last) if assign is None else assign.otherwise(last)
            means = (
                z.select(assign.alias("cluster"), *feats)
                .groupBy("cluster")
                .agg(F.count(F.lit(1)).alias("rows"), *[F.avg(c).alias(c) for c in feats])
                .collect()
            )
            counts = {r["cluster"]: r["rows"] for r in means}
            for r in means:
                centres[r["cluster"]] = [float(r[c]) for c in feats]
    finally:
        z.unpersist()
    spark = readings.sparkSession
    return spark.createDataFrame(
        [(i, int(counts.get(i, 0)), centres[i]) for i in range(len(centres))],
        "cluster int, rows bigint, centre array<double>",
    )


# ---------------------------------------------------------------- trade value imputation


def _positive_price(c: str = "price") -> Column:
    text = trimmed(c)
    value = text.try_cast("long")
    return F.when(text.rlike(r"\A\+?[0-9]+\z") & (value > 0), value)


def _positive_weight(c: str = "weight") -> Column:
    text = trimmed(c)
    value = text.try_cast("long")
    return F.when(text.rlike(DIGITS_PATTERN) & (value > 0), value)


def trade_value_imputation(records: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Predicted price for lines with a weight but no valid price, and for held-out lines.

    The prediction is weight times the exact median price per kilogram of
    the line's trimmed commodity code among training lines, or the overall
    median when the code has no training line.
    """
    held = trade_held_out() if held_out is None else held_out
    lines = records.where(~is_header("country_or_area")).select(
        "record_id",
        blank_to_empty("commodity_code").alias("code"),
        _positive_price().alias("price"),
        _positive_weight().alias("weight"),
        held.alias("_held"),
    ).where(F.col("weight").isNotNull())
    priced = F.col("price").isNotNull()
    train = lines.where(priced & ~F.col("_held")).withColumn(
        "unit_price", F.col("price") / F.col("weight")
    )
    per_code = exact_medians(train, ["code"], "unit_price").select(
        "code", F.col("median").alias("code_median")
    )
    overall = exact_medians(train.withColumn("_all", F.lit(1)), ["_all"], "unit_price").select(
        F.col("median").alias("overall_median"), F.lit(1).alias("_all")
    )
    targets = lines.where(~priced | F.col("_held")).withColumn("_all", F.lit(1))
    with_code = join_spread(targets, per_code, ["code"], spread_by="record_id", how="left")
    scored = with_code.join(F.broadcast(overall), "_all", "left")
    nothing = F.raise_error(F.lit("no training line has a price and a weight")).cast("double")
    unit = F.coalesce(F.col("code_median"), F.col("overall_median"), nothing)
    return scored.select(
        "record_id",
        (F.col("weight") * unit).alias("predicted_price"),
        (priced & F.col("_held")).alias("held_out"),
    )


# ---------------------------------------------------------------- export profiles


def country_export_profile_clusters(records: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Countries grouped by the category mix of their exports.

    Each country's export shares per category (all years) form a vector;
    Spark ML k-means groups the vectors. Returns country, cluster, the
    country's export total and its largest category.
    """
    shares = category_share_of_exports(records).where(F.col("share").isNotNull())
    categories = [r["category"] for r in shares.select("category").distinct().orderBy("category").collect()]
    wide = shares.groupBy("country").pivot("category", categories).agg(F.first("share")).na.fill(0.0)
    vectors = VectorAssembler(inputCols=categories, outputCol="features").transform(wide)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    clustered = model.transform(vectors).select("country", F.col("cluster").cast("int"))
    totals = shares.groupBy("country").agg(
        F.sum("export_total").alias("export_total"),
        F.max_by("category", F.struct("export_total", "category")).alias("top_category"),
    )
    return clustered.join(totals, "country").select(
        "country", "cluster", "export_total", "top_category"
    )


# ---------------------------------------------------------------- table jobs


def fire_occurrence_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fire_occurrence_classifier(load(spark, tables_dir, "fire_readings"))


def fire_area_regression_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fire_area_regression(load(spark, tables_dir, "fire_readings"))


def fire_weather_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fire_weather_clusters(load(spark, tables_dir, "fire_readings"))


def trade_value_imputation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trade_value_imputation(load(spark, tables_dir, "trade_records"))


def country_export_profile_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_export_profile_clusters(load(spark, tables_dir, "trade_records"))

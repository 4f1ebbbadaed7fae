"""Mixing sources to target weights.

Each document gets a random key from its id. Within a source, documents are taken in key
order until the source's budget of words is used up; a budget above the source's size
repeats the source in whole epochs first. The running totals are distributed: keys fall
into fixed ranges, the totals of the ranges give each range's starting point, and only
the documents of one range are sorted together. No task holds a source, however large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.llm.text import WORD, beside_own_columns, word_count

KEY_RANGES_LOG2 = 12


def source_budgets(
    totals: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most_epochs: float = 2.0,
) -> DataFrame:
    """Adds ``target``: the words each source should contribute.

    ``totals`` has one row per source: source, source_size. Sources in code-point order
    (null last) take the weights in turn and share ``share`` times all words. No target
    exceeds ``most_epochs`` times its source; what a full source leaves goes to the others
    by weight. With full sources sorted first, the common level of the rest is the highest
    level that any prefix of full sources leaves.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"),
    )
    ranked = totals.withColumn("_weight", weight).withColumn(
        "_cap", F.col("source_size") * F.lit(float(most_epochs))
    )
    fullest_first = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = fullest_first.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(
        F.sum("_cap").over(before), F.lit(0.0)
    )
    open_weight = F.sum("_weight").over(everything) - F.coalesce(
        F.sum("_weight").over(before), F.lit(0.0)
    )
    return (
        ranked.withColumn("_level", left / open_weight)
        .withColumn("_level", F.max("_level").over(everything))
        .withColumn("target", F.least("_cap", F.col("_level") * F.col("_weight")))
        .select("source", "source_size", "target")
    )


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most_epochs: float = 2.0,
    seed: int = 42,
) -> DataFrame:
    """Every document with the number of its words that the mix takes.

    ``documents`` has doc_id, text and source; all its columns stay. Added, replacing
    columns of the same name: size (words), source_size, target, and taken (words the mix
    takes, repeats counted). The document at the cut gives its first words only, so that a
    source's taken words are its target rounded down. Null and empty texts have size 0
    and give nothing; a null source is a source of its own; repeated rows count each.
    """
    own = documents.drop("size", "source_size", "target", "taken")
    return beside_own_columns(own, lambda df: _mixed(df, weights, share, most_epochs, seed))


def _mixed(documents: DataFrame, weights: Sequence[float], share: float, most_epochs: float, seed: int) -> DataFrame:
    key = F.xxhash64(F.col("doc_id"), F.lit(seed))
    sized = (
        documents.withColumn("size", word_count(F.col("text")))
        .withColumn("_key", key)
        .withColumn("_range", F.shiftrightunsigned("_key", 64 - KEY_RANGES_LOG2))
    )
    ranges = sized.groupBy("source", "_range").agg(F.sum("size").alias("_words"))
    budgets = source_budgets(
        ranges.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, share, most_epochs
    )
    earlier = (
        Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    )
    starts = (
        ranges.withColumn("_start", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
        .join(budgets.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")))
        .select(
            F.col("source").alias("_source"),
            F.col("_range").alias("_start_range"),
            "_start",
            "source_size",
            "target",
        )
    )
    in_range = (
        Window.partitionBy("source", "_range")
        .orderBy("_key", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    budget = F.floor("target")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("_start") - F.col("_before")
    return (
        sized.withColumn("_before", F.coalesce(F.sum("size").over(in_range), F.lit(0)))
        .join(
            starts,
            F.col("source").eqNullSafe(F.col("_source"))
            & (F.col("_range") == F.col("_start_range")),
        )
        .withColumn(
            "taken",
            (epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))).cast("long"),
        )
        .drop("_key", "_range", "_before", "_source", "_start_range", "_start")
    )


def mixed_texts(mix: DataFrame) -> DataFrame:
    """The texts of a mix as they are to be read: a row for each epoch of a document.

    ``mix`` is a result of mix_sources. Added, replacing a column of the same name: epoch,
    from 0. The text of a document's last epoch ends after the last word taken; taken stays
    the number of words taken of the document in all its epochs.
    """
    epochs = F.ceil(F.col("taken") / F.col("size")).cast("int")
    words = F.col("taken") - F.col("epoch") * F.col("size")
    pieces = F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    cut = F.array_join(F.slice(pieces, 1, words.cast("int")), "")
    return (
        mix.where("taken > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), epochs - 1)))
        .withColumn("text", F.when(words < F.col("size"), cut).otherwise(F.col("text")))
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of the documents table: words taken from every document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return mix_sources(documents.select("doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )

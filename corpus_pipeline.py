"""Preparing a training corpus: from raw documents to a weighted mix of clean ones.

Run as a Spark job: ``spark-submit corpus_pipeline.py TABLES_DIR OUTPUT_DIR``, where
TABLES_DIR holds documents, labels and benchmark as Parquet.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from tradewind.llm.decontamination import drop_contaminated
from tradewind.llm.mixing import mix_sources, mixed_texts
from tradewind.llm.sanitization import mask_personal_data
from tradewind.llm.simhash import drop_near_duplicates
from tradewind.llm.text import saved
from tradewind.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents whose expected severity reaches the limit."""
    return drop_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark passage."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def with_masked_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Masks personal data, and words that disclose it, in the texts."""
    return mask_personal_data(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The texts of the mix: a row for each epoch of a document, the last one cut to the words taken."""
    return mixed_texts(mix_sources(docs))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", with_masked_personal_data),
    ("source mixing", mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written before the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])

"""Streaming sources over Parquet table folders."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).getFileStatus(p).isDirectory())


def stream_table(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the rows of the Parquet table at ``path``.

    ``path`` is a folder that new files land in, or a single Parquet file
    (streamed from its folder with a file-name filter). The schema is taken
    from the files present at start, so it is fixed for the life of the
    stream. ``max_files_per_trigger`` bounds how much one micro-batch reads.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.load(path)
    folder, name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).load(folder)

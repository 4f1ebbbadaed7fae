"""Tables that are replaced as a whole, published atomically.

Overwriting a Parquet folder in place deletes the old files before the new
ones exist, so a reader (or a job that dies half way) can see a missing or
partial table. A versioned table instead writes every new state to a fresh
``version-<number>-<id>`` sub-folder. Spark marks a folder as complete with a
``_SUCCESS`` file as its last step, and readers take the complete version with
the highest number. A table is therefore published by one step, and a run that
stops before it leaves the last version in place. Old versions stay until the
owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def matching_folders(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Full names of what matches ``pattern`` below ``root``, sorted; empty when there is nothing."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    base = path(root)
    fs = base.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return sorted(f.getPath().toString() for f in fs.globStatus(path(base, pattern)) or [])


def _complete_versions(spark: SparkSession, root: str) -> list[str]:
    """Names of the complete versions of the table at ``root``, oldest first."""
    return [f.split("/")[-2] for f in matching_folders(spark, root, "version-*/_SUCCESS")]


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the published version of the table at ``root``, or None."""
    versions = _complete_versions(spark, root)
    return f"{root.rstrip('/')}/{versions[-1]}" if versions else None


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The published version of the table, or None when nothing is published."""
    folder = current_version(spark, root)
    return spark.read.parquet(folder) if folder else None


def publish(spark: SparkSession, df: DataFrame, root: str) -> str:
    """Write ``df`` as a new version of the table at ``root``, which publishes it."""
    versions = _complete_versions(spark, root)
    number = int(versions[-1].split("-")[1]) + 1 if versions else 1
    folder = f"{root.rstrip('/')}/version-{number:015d}-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(folder)
    return folder

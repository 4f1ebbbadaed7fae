"""Text-report writers.

Reports are written as plain text folders of tab-separated lines, in a fixed
order, and never overwrite: writing to an existing folder fails. Rendering
and sorting happen after aggregation, so the single sorted partition that
produces one file holds one line per group, never the input rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.session import checkpoint_root


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def numbered_lines(report: DataFrame, line: Column, order: list[Column]) -> DataFrame:
    """Render each report row as one line and number the lines in ``order``.

    Returns ``line_no`` (1-based int) and ``line``. The sorted lines are written
    to the session's checkpoint folder, which fixes their partitions. The line
    counts of the partitions before it give each partition its first number, so
    no task holds the whole report.
    """
    checkpoint_root(report.sparkSession)
    in_order = (
        report.orderBy(*order)
        .select(line.alias("line"), F.monotonically_increasing_id().alias("_at"))
        .checkpoint()
    )
    # The id holds the partition's number above its lowest 33 bits and the row's number in them.
    placed = in_order.select(
        "line",
        F.shiftright("_at", 33).alias("_part"),
        F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)).alias("_index"),
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_lines"))
        .select("_part", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_start"))
    )
    return placed.join(starts, "_part").select(
        (F.col("_start") + F.col("_index") + 1).cast("int").alias("line_no"), "line"
    )


def write_numbered_lines(lines: DataFrame, path: str) -> None:
    """Write ``line`` values in ``line_no`` order as one text file in a new folder."""
    (
        lines.repartition(1)
        .sortWithinPartitions("line_no")
        .select("line")
        .write.mode("errorifexists")
        .text(path)
    )


def write_lines(report: DataFrame, line: Column, order: list[Column], path: str) -> None:
    """Render, sort and write a report as one text file in a new folder."""
    (
        report.select(line.alias("line"), *[o.alias(f"_k{i}") for i, o in enumerate(order)])
        .repartition(1)
        .sortWithinPartitions(*[f"_k{i}" for i in range(len(order))])
        .select("line")
        .write.mode("errorifexists")
        .text(path)
    )


def key_value_text(key: str, values: list[str]) -> Column:
    """``key<TAB>v1,v2,...``: values printed as Spark prints them as text."""
    return F.concat(
        F.col(key).cast("string"),
        F.lit("\t"),
        F.concat_ws(",", *[F.col(v).cast("string") for v in values]),
    )


def composite_key_text(keys: list[str], values: list[str]) -> Column:
    """``k1,k2,<TAB>v1,v2``: the composite key ends with a comma before the tab.

    Commas inside key values are not escaped; use Parquet or CSV output for
    text that must be read back.
    """
    return F.concat(
        F.concat_ws(",", *[F.col(k).cast("string") for k in keys]),
        F.lit(",\t"),
        F.concat_ws(",", *[F.col(v).cast("string") for v in values]),
    )


def write_key_value_text(df: DataFrame, path: str, key: str, values: list[str]) -> None:
    """Write key-sorted ``key<TAB>values`` lines as one text file in a new folder."""
    write_lines(df, key_value_text(key, values), [F.col(key)], path)


def write_composite_key_text(df: DataFrame, path: str, keys: list[str], values: list[str]) -> None:
    """Write ``k1,k2,<TAB>values`` lines sorted by the keys in a new folder."""
    write_lines(df, composite_key_text(keys, values), [F.col(k) for k in keys], path)

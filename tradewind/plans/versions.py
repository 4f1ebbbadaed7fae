"""The trade history over time: versions of each line, and figures that follow corrections.

A file line can be loaded again or replaced by a corrected delivery. ``trade_history_versions``
keeps every version with the period it was valid, so a report can be run on the history as
it stood at any time. ``PriceStatistics`` keeps price ranges and means current: a corrected
value is taken back out, so a minimum can rise again. ``published_figure_changes``
republishes the report set after a merge and lists the figures that moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.functions.numbers import int_value, long_value
from tradewind.functions.text import blank_to_empty
from tradewind.operators.dedupe import keep_first
from tradewind.plans.drops import PARSED_DROPS_SQL
from tradewind.plans.history import (
    MERGE_DROPS_INTO_HISTORY_SQL,
    history_current_lines,
    line_candidates,
    merge_drops_into_history,
)
from tradewind.plans.trade_reports import report_set, write_all_reports, written_report_lines
from tradewind.plans.views import int_sql, load, long_sql, trim_sql
from tradewind.session import new_work_dir
from tradewind.sources.delimited import TRADE_FIELDS
from tradewind.sources.versioned import matching_folders, publish, read_current

LINE_KEY = ["source_file", "line_no"]

# ---------------------------------------------------------------- versions of lines


def line_versions(candidates: DataFrame) -> DataFrame:
    """Each version of a line with the period it was valid; ``candidates`` as from ``line_candidates``.

    Of candidates with the same time the delivered one counts, then the larger id. A
    candidate with the fields of the one before it opens no version. ``valid_to`` is null
    for the current version.
    """
    counted = keep_first(
        candidates, [*LINE_KEY, "version_at"], [(F.col("origin") == "drop").desc(), F.col("source_id").desc()]
    )
    in_time = Window.partitionBy(*LINE_KEY).orderBy("version_at")
    fields = F.struct(*TRADE_FIELDS)
    opened = counted.withColumn("_before", F.lag(fields).over(in_time)).where(
        F.col("_before").isNull() | ~F.col("_before").eqNullSafe(fields)
    )
    return opened.select(
        *LINE_KEY,
        F.col("version_at").alias("valid_from"),
        F.lead("version_at").over(in_time).alias("valid_to"),
        "origin",
        "source_id",
        *TRADE_FIELDS,
    )


def extend_versions(versions: DataFrame, candidates: DataFrame) -> DataFrame:
    """``versions`` with later loads and deliveries added, closing the versions they replace.

    Only lines that occur in ``candidates`` are worked out anew. These must not be older
    than what the versions were made from; adding the same ones again changes nothing.
    """
    touched = candidates.select(*LINE_KEY).distinct()
    known = versions.join(touched, LINE_KEY, "left_semi").withColumnRenamed("valid_from", "version_at").drop("valid_to")
    return versions.join(touched, LINE_KEY, "left_anti").unionByName(line_versions(known.unionByName(candidates)))


def history_at(versions: DataFrame, time: Column) -> DataFrame:
    """The lines as they stood at a time: one row per (source_file, line_no)."""
    return versions.where((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))


def trade_history_versions(spark: SparkSession, records: DataFrame, drops: DataFrame, table_root: str) -> DataFrame:
    """Write every version of each line to the versioned table at ``table_root``, and return them.

    A table that exists is extended.
    """
    candidates = line_candidates(records, drops)
    known = read_current(spark, table_root)
    publish(spark, line_versions(candidates) if known is None else extend_versions(known, candidates), table_root)
    return read_current(spark, table_root)


# ---------------------------------------------------------------- statistics under corrections


class PriceStatistics:
    """Stored price statistics per country and year that follow corrections of single lines.

    Each run adds the lines of one delivery (or of the first load) and writes two tables
    below ``root``:

    - ``lines/run=<n>/bucket=<b>``: the lines it changed, with version, new and old value. A
      later run looks up old values there, in the buckets of its own files only.
    - ``prices/run=<n>/delivery=<name>``: how many lines hold each price of a country and year.
      Ranges and means follow from this table, which is much smaller than the lines.

    A run counts once its second table is complete. One that stopped is left behind unread,
    and is simply run again. A delivery that has been added is not added again.
    """

    BUCKETS = 64

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _runs(self) -> dict[int, str]:
        """Number and delivery of each complete run."""
        found = matching_folders(self.spark, self.root, "prices/run=*/delivery=*/_SUCCESS")
        parts = [f.split("/") for f in found]
        return {int(p[-3].split("=")[1]): p[-2].split("=", 1)[1] for p in parts}

    def _prices(self, runs: dict[int, str]) -> DataFrame:
        schema = "country string, year int, price long, lines long"
        if not runs:
            return self.spark.createDataFrame([], schema)
        last = max(runs)
        return self.spark.read.schema(schema).parquet(f"{self.root}/prices/run={last}/delivery={runs[last]}")

    def add(self, delivery: str, candidates: DataFrame) -> None:
        """Add the lines of a delivery; its name may hold letters, digits, dashes and underscores."""
        runs = self._runs()
        if delivery in runs.values():
            return
        started = matching_folders(self.spark, self.root, "lines/run=*")
        number = 1 + max((int(f.rsplit("=", 1)[1]) for f in started), default=0)

        price = F.struct(
            blank_to_empty("country_or_area").alias("country"),
            int_value("year").alias("year"),
            long_value("price").alias("price"),
        )
        usable = (price["country"] != "") & price["year"].isNotNull() & price["price"].isNotNull()
        version = F.struct("version_at", (F.col("origin") == "drop").alias("delivered"), "source_id")
        new = candidates.groupBy(*LINE_KEY).agg(
            F.max(version).alias("version"), F.max_by(F.when(usable, price), version).alias("value")
        )
        bucket = F.pmod(F.xxhash64("source_file"), F.lit(self.BUCKETS)).cast("int")
        if runs:
            buckets = [r[0] for r in candidates.select(bucket).distinct().collect()]
            known = (
                self.spark.read.parquet(f"{self.root}/lines")
                .where(F.col("run").isin(*runs) & F.col("bucket").isin(*buckets))
                .groupBy(*LINE_KEY)
                .agg(F.max("version").alias("_version"), F.max_by("value", "version").alias("old_value"))
            )
            changed = new.join(known, LINE_KEY, "left").where("_version IS NULL OR version > _version").drop("_version")
        else:
            changed = new.withColumn("old_value", F.lit(None).cast(new.schema["value"].dataType))
        folder = f"{self.root}/lines/run={number}"
        changed.withColumn("bucket", bucket).write.partitionBy("bucket").parquet(folder)

        both = F.array(
            F.struct(F.col("value").alias("value"), F.lit(1).alias("lines")),
            F.struct(F.col("old_value").alias("value"), F.lit(-1).alias("lines")),
        )
        # The schema is given, as a delivery without lines leaves no file to read it from.
        changes = self.spark.read.schema(changed.schema).parquet(folder).select(F.inline(both)).where("value IS NOT NULL")
        (
            self._prices(runs)
            .unionByName(changes.select("value.*", F.col("lines").cast("long").alias("lines")))
            .groupBy("country", "year", "price")
            .agg(F.sum("lines").alias("lines"))
            .where("lines > 0")
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(f"{self.root}/prices/run={number}/delivery={delivery}")
        )

    def current(self) -> DataFrame:
        """country, year, lines, min_price, max_price and mean_price."""
        total = F.sum(F.col("price").cast("decimal(19,0)") * F.col("lines"))
        return (
            self._prices(self._runs())
            .groupBy("country", "year")
            .agg(
                F.sum("lines").alias("lines"),
                F.min("price").alias("min_price"),
                F.max("price").alias("max_price"),
                (total.cast("double") / F.sum("lines")).alias("mean_price"),
            )
        )


# ---------------------------------------------------------------- changed figures


def published_figure_changes(spark: SparkSession, published_dir: str, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the report set for ``lines`` to ``out_dir`` and compare it with a published one.

    Returns each report line that exists on one side only or whose numbers differ. Fails
    before writing anything if a report folder exists.
    """
    write_all_reports(spark, lines, out_dir)
    names = list(report_set(lines))
    old, new = (
        written_report_lines(spark, folder, names).select(
            "report", "key", F.col("first").alias(f"{side}_first"), F.col("second").alias(f"{side}_second")
        )
        for side, folder in (("old", published_dir), ("new", out_dir))
    )
    same = F.col("old_first").eqNullSafe(F.col("new_first")) & F.col("old_second").eqNullSafe(F.col("new_second"))
    return old.join(new, ["report", "key"], "full").where(~same)


# ---------------------------------------------------------------- table jobs


def trade_history_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "line-versions")
    return trade_history_versions(
        spark, load(spark, tables_dir, "trade_records"), load(spark, tables_dir, "trade_drops"), root
    )


def corrected_price_statistics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first load, then the deliveries, added to new statistics."""
    records, drops = load(spark, tables_dir, "trade_records"), load(spark, tables_dir, "trade_drops")
    statistics = PriceStatistics(spark, new_work_dir(spark, "price-statistics"))
    statistics.add("history", line_candidates(records, drops.limit(0)))
    statistics.add("deliveries", line_candidates(records.limit(0), drops))
    return statistics.current()


def published_figure_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the reports of the landed history first, then those of the merged one."""
    records, drops = load(spark, tables_dir, "trade_records"), load(spark, tables_dir, "trade_drops")
    root = new_work_dir(spark, "republished-reports")
    write_all_reports(spark, history_current_lines(records), f"{root}/before")
    merged = merge_drops_into_history(records, drops)
    return published_figure_changes(spark, f"{root}/before", merged, f"{root}/after")


# ---------------------------------------------------------------- SQL statements

_FIELDS = ", ".join(TRADE_FIELDS)

TRADE_HISTORY_VERSIONS_SQL = f"""
WITH {PARSED_DROPS_SQL},
cand AS (
  SELECT source_file, line_no, loaded_at AS version_at, 'history' AS origin, record_id AS source_id, {_FIELDS}
  FROM trade_records WHERE NOT starts_with(country_or_area, 'country_or_area')
  UNION ALL SELECT file_name, line_no, arrived_at, 'drop', drop_id, {_FIELDS} FROM parsed),
one AS (
  SELECT *, row({_FIELDS}) AS fields FROM cand
  QUALIFY row_number() OVER (PARTITION BY source_file, line_no, version_at ORDER BY origin, source_id DESC) = 1),
opened AS (
  SELECT * FROM one
  WINDOW w AS (PARTITION BY source_file, line_no ORDER BY version_at)
  QUALIFY row_number() OVER w = 1 OR fields IS DISTINCT FROM lag(fields) OVER w)
SELECT source_file, line_no, version_at AS valid_from,
       lead(version_at) OVER (PARTITION BY source_file, line_no ORDER BY version_at) AS valid_to, origin, source_id, {_FIELDS}
FROM opened"""

CORRECTED_PRICE_STATISTICS_SQL = f"""
WITH m AS ({MERGE_DROPS_INTO_HISTORY_SQL}),
t AS (
  SELECT {trim_sql('country_or_area')} AS country, {int_sql(trim_sql('year'))} AS year, {long_sql(trim_sql('price'))} AS price
  FROM m)
SELECT country, year, count(*) AS lines, min(price) AS min_price, max(price) AS max_price,
       CAST(sum(price) AS DOUBLE) / count(*) AS mean_price
FROM t WHERE country <> '' AND year IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2"""

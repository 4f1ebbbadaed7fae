"""Jobs over the landed trade history as a set of loaded files.

The history holds every line of every load of every extract, headers
included. A file loaded twice holds two copies of each line (new ids, later
``loaded_at``), and a corrected delivery replaces lines of an older file of
the same name. These jobs find the current version of each file line, the
repeated lines, and the order in which files were loaded.

Keep-latest steps are ``row_number() == 1`` windows keyed by
(source_file, line_no): the shuffle is hash-partitioned on the full key, so
one large file is spread over many tasks, and Spark keeps only the first row
per key in each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.functions.text import is_header, trimmed
from tradewind.operators.dedupe import keep_first
from tradewind.operators.ranking import most_frequent
from tradewind.plans.drops import PARSED_DROPS_SQL, parse_trade_drops
from tradewind.plans.views import TRADE_LINES_SQL, load, trade_lines
from tradewind.sources.delimited import TRADE_FIELDS
from tradewind.sources.versioned import publish

HISTORY_COLUMNS = ("record_id", "source_file", "line_no", "loaded_at", *TRADE_FIELDS)


def history_current_lines(records: DataFrame) -> DataFrame:
    """One row per (source_file, line_no): the latest load, ties to the larger id."""
    return keep_first(
        records,
        ["source_file", "line_no"],
        [F.col("loaded_at").desc(), F.col("record_id").desc()],
    ).select(*HISTORY_COLUMNS)


def write_current_lines(spark: SparkSession, records: DataFrame, table_root: str) -> str:
    """Replace the current-lines table at ``table_root`` atomically."""
    return publish(spark, history_current_lines(records), table_root)


def exact_duplicate_lines(records: DataFrame) -> DataFrame:
    """Groups of non-header lines whose ten fields are equal as stored.

    Nulls compare equal. ``copies`` counts rows and ``files`` distinct source
    files. Counting per (fields, file) first lets a line repeated many times
    collapse in each task before the shuffle.
    """
    fields = list(TRADE_FIELDS)
    per_file = (
        records.where(~is_header("country_or_area"))
        .groupBy(*fields, "source_file")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_file.groupBy(*fields)
        .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("files"))
        .where(F.col("copies") >= 2)
    )


def file_load_summary(records: DataFrame) -> DataFrame:
    """Per source file: loads (line 1 rows), rows, distinct lines, first and last load."""
    return records.groupBy("source_file").agg(
        F.count(F.when(F.col("line_no") == 1, 1)).alias("loads"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("line_no").alias("distinct_lines"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def late_loaded_files(records: DataFrame) -> DataFrame:
    """Files whose main year was loaded after a file with a later main year.

    A file's main year is the four-digit year most of its lines hold (ties to
    the smaller year). The earliest first load among files of each later
    year comes from a suffix minimum over the per-year table, one row per
    year, so no pair of files is ever compared directly.
    """
    lines = trade_lines(records).where(F.col("year4").isNotNull())
    main_year = most_frequent(lines, ["source_file"], "year4", "main_year")
    first_load = records.groupBy("source_file").agg(F.min("loaded_at").alias("first_loaded_at"))
    files = main_year.join(first_load, "source_file")
    by_year = files.groupBy("main_year").agg(F.min("first_loaded_at").alias("_year_first"))
    later = Window.orderBy(F.col("main_year").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    newer = by_year.select(
        "main_year", F.min("_year_first").over(later).alias("newer_loaded_at")
    )
    return (
        files.join(newer, "main_year")
        .where(F.col("newer_loaded_at") < F.col("first_loaded_at"))
        .select("source_file", "main_year", "first_loaded_at", "newer_loaded_at")
    )


def trimmed_trade_fields(records: DataFrame) -> DataFrame:
    """Every row with each of the ten text fields trimmed of U+0000 to U+0020."""
    return records.select(
        "record_id",
        "source_file",
        "line_no",
        "loaded_at",
        *[trimmed(f).alias(f) for f in TRADE_FIELDS],
    )


def write_trimmed_trade_fields(records: DataFrame, path: str) -> None:
    """Write the trimmed history as Parquet files in a new folder."""
    trimmed_trade_fields(records).write.mode("errorifexists").parquet(path)


def line_candidates(records: DataFrame, drops: DataFrame) -> DataFrame:
    """Every landed and delivered version of each file line, headers left out.

    ``version_at`` is when it was loaded or arrived, ``origin`` history or drop, and
    ``source_id`` its record_id or drop_id. ``records`` may also be the result of an earlier merge.
    """
    merged_before = "version_at" in records.columns
    history = records.where(~is_header("country_or_area")).select(
        "source_file",
        "line_no",
        F.col("version_at" if merged_before else "loaded_at").alias("version_at"),
        (F.col("origin") if merged_before else F.lit("history")).alias("origin"),
        F.col("source_id" if merged_before else "record_id").alias("source_id"),
        *TRADE_FIELDS,
    )
    delivered = parse_trade_drops(drops).select(
        F.col("file_name").alias("source_file"),
        "line_no",
        F.col("arrived_at").alias("version_at"),
        F.lit("drop").alias("origin"),
        F.col("drop_id").alias("source_id"),
        *TRADE_FIELDS,
    )
    return history.unionByName(delivered)


def merge_drops_into_history(records: DataFrame, drops: DataFrame) -> DataFrame:
    """Upsert delivered lines into the history, one row per (source_file, line_no).

    The latest version wins; on a tie a delivered line beats a history row, then the
    larger id. ``records`` is the landed history or the result of an earlier
    merge; applying the same drops to the result again changes nothing.
    """
    return keep_first(
        line_candidates(records, drops),
        ["source_file", "line_no"],
        [
            F.col("version_at").desc(),
            (F.col("origin") == "drop").desc(),
            F.col("source_id").desc(),
        ],
    )


def upsert_drops(spark: SparkSession, history_root: str, records: DataFrame, drops: DataFrame) -> str:
    """Merge ``drops`` into ``records`` and publish the result as the new history.

    Publishing is atomic, so a stopped run leaves the previous version
    current and can simply be run again; the merge is idempotent.
    """
    return publish(spark, merge_drops_into_history(records, drops), history_root)


# ---------------------------------------------------------------- table jobs


def history_current_lines_job(spark, tables_dir):
    return history_current_lines(load(spark, tables_dir, "trade_records"))


def exact_duplicate_lines_job(spark, tables_dir):
    return exact_duplicate_lines(load(spark, tables_dir, "trade_records"))


def file_load_summary_job(spark, tables_dir):
    return file_load_summary(load(spark, tables_dir, "trade_records"))


def late_loaded_files_job(spark, tables_dir):
    return late_loaded_files(load(spark, tables_dir, "trade_records"))


def trimmed_trade_fields_job(spark, tables_dir):
    return trimmed_trade_fields(load(spark, tables_dir, "trade_records"))


def merge_drops_into_history_job(spark, tables_dir):
    return merge_drops_into_history(
        load(spark, tables_dir, "trade_records"), load(spark, tables_dir, "trade_drops")
    )


# ---------------------------------------------------------------- SQL statements

_FIELDS_SQL = ", ".join(TRADE_FIELDS)

HISTORY_CURRENT_LINES_SQL = f"""
SELECT {', '.join(HISTORY_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file, line_no
                               ORDER BY loaded_at DESC, record_id DESC) AS rn
  FROM trade_records)
WHERE rn = 1"""

EXACT_DUPLICATE_LINES_SQL = f"""
SELECT {_FIELDS_SQL}, count(*) AS copies, count(DISTINCT source_file) AS files
FROM trade_records
WHERE NOT starts_with(country_or_area, 'country_or_area')
GROUP BY {_FIELDS_SQL}
HAVING count(*) >= 2"""

FILE_LOAD_SUMMARY_SQL = """
SELECT source_file, count(CASE WHEN line_no = 1 THEN 1 END) AS loads, count(*) AS rows,
       count(DISTINCT line_no) AS distinct_lines, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM trade_records GROUP BY 1"""

LATE_LOADED_FILES_SQL = f"""
WITH {TRADE_LINES_SQL},
c AS (SELECT source_file, v_year4 AS y, count(*) AS n FROM trade WHERE v_year4 IS NOT NULL GROUP BY 1, 2),
m AS (SELECT source_file, y AS main_year FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY n DESC, y) AS rn FROM c) WHERE rn = 1),
f AS (SELECT m.source_file, m.main_year, min(r.loaded_at) AS first_loaded_at
      FROM m JOIN trade_records r USING (source_file) GROUP BY 1, 2),
x AS (SELECT a.source_file, a.main_year, a.first_loaded_at, min(b.first_loaded_at) AS newer_loaded_at
      FROM f a JOIN f b ON b.main_year > a.main_year GROUP BY 1, 2, 3)
SELECT * FROM x WHERE newer_loaded_at < first_loaded_at"""

TRIMMED_TRADE_FIELDS_SQL = "SELECT record_id, source_file, line_no, loaded_at, " + ", ".join(
    f"regexp_replace({f}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS {f}" for f in TRADE_FIELDS
) + " FROM trade_records"


MERGE_DROPS_INTO_HISTORY_SQL = (
    "WITH "
    + PARSED_DROPS_SQL
    + f""",
cand AS (
  SELECT source_file, line_no, loaded_at AS version_at, 'history' AS origin, record_id AS source_id,
         {_FIELDS_SQL}
  FROM trade_records WHERE NOT starts_with(country_or_area, 'country_or_area')
  UNION ALL
  SELECT file_name, line_no, arrived_at, 'drop', drop_id, {_FIELDS_SQL} FROM parsed)
SELECT source_file, line_no, version_at, origin, source_id, {_FIELDS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file, line_no
      ORDER BY version_at DESC, (origin = 'drop') DESC, source_id DESC) AS rn FROM cand)
WHERE rn = 1"""
)

"""What the text operators agree on: words, and written intermediate tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.session import checkpoint_root, new_work_dir

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_count(text: Column) -> Column:
    """Number of words; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; an empty array for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL)
    return F.filter(F.split(lowered, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def saved(df: DataFrame) -> DataFrame:
    """The rows written to the session's shared checkpoint folder and read back."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """The rows written as a Parquet table below the checkpoint folder and read back.

    Spark knows the size of such a table in bytes, so it broadcasts one that is joined
    with if that is below its limit, and shuffles both sides otherwise.
    """
    folder = new_work_dir(df.sparkSession, "table")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def beside_own_columns(df: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work(df)``, where ``work`` may add and drop columns that begin with an underscore.

    Such columns that ``df`` has itself are renamed meanwhile, and keep their names in the result.
    """
    own = {c: f"own {c}" for c in df.columns if c.startswith("_")}
    return work(df.withColumnsRenamed(own)).withColumnsRenamed({new: c for c, new in own.items()})

"""Raw delimited text.

A trade extract is ``;``-separated text with no quoting: a quoted ``;`` inside
a commodity name still splits the line and shifts the later fields. A fire
extract is headerless ``,``-separated text with 13 fields.

Lines are split with ``split`` and positional ``get``, which yields null for a
field past the end of a short line and ignores pieces after the last field.
The same expressions serve batch files, the delivered-lines table and the
streaming ingest, so every path splits a line the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.text import HEADER_PREFIX

# The ten positional fields of a trade line, in file order.
TRADE_FIELDS = (
    "country_or_area",
    "year",
    "commodity_code",
    "commodity",
    "flow",
    "price",
    "weight",
    "unit",
    "amount",
    "category",
)

# The thirteen positional fields of a fire-observation line, in file order.
FIRE_FIELDS = (
    "x",
    "y",
    "month",
    "day",
    "ffmc",
    "dmc",
    "dc",
    "isi",
    "temp",
    "rh",
    "wind",
    "rain",
    "area",
)


def prepare_line(line: Column | str) -> Column:
    """Remove one trailing carriage return and one leading byte-order mark."""
    c = F.col(line) if isinstance(line, str) else line
    c = F.regexp_replace(c, "\r\\z", "")
    return F.regexp_replace(c, "\\A\uFEFF", "")


def is_header_line(prepared: Column) -> Column:
    """A prepared line that starts with the header's first field name."""
    return prepared.startswith(HEADER_PREFIX)


def _split_fields(prepared: Column, sep: str, names: tuple[str, ...]) -> list[Column]:
    pieces = F.split(prepared, sep, -1)
    return [F.get(pieces, i).alias(name) for i, name in enumerate(names)]


def split_trade_lines(
    lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Split raw trade lines into the ten text fields, dropping header lines.

    ``keep`` names columns copied ahead of the fields (for example the
    delivery id and file name). An empty line gives an empty first field and
    nine nulls; blank and junk lines are kept, since validating them is a
    separate step.
    """
    prepared = prepare_line(line_col)
    staged = lines.select(*keep, prepared.alias("_line")).where(
        ~is_header_line(F.col("_line"))
    )
    return staged.select(*keep, *_split_fields(F.col("_line"), ";", TRADE_FIELDS))


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines ended by a line feed; a carriage return alone ends none."""
    return spark.read.option("lineSep", "\n").text(path)


def read_trade_text(spark: SparkSession, path: str) -> DataFrame:
    """Read ``;``-separated trade extracts into the ten text fields.

    Header lines are dropped by content in every split, so the result does not
    depend on how many partitions the files are read in.
    """
    return split_trade_lines(_read_lines(spark, path), line_col="value")


def split_fire_lines(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Split headerless ``,``-separated fire lines into 13 text fields."""
    prepared = prepare_line(line_col)
    return lines.select(*_split_fields(prepared, ",", FIRE_FIELDS))


def read_fire_text(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless fire-observation text into 13 text fields."""
    return split_fire_lines(_read_lines(spark, path))


def as_text_fields(df: DataFrame, fields: tuple[str, ...] = TRADE_FIELDS) -> DataFrame:
    """The trade fields as text, so tables with typed columns feed the same rules.

    Integer columns are cast to their decimal text. A fractional column (float,
    double or decimal) is rejected: its text (``100.0``) would not pass the
    integer rules and every row would be dropped without a word.
    """
    from pyspark.sql import types as T

    casts = {}
    for field in df.schema.fields:
        if field.name not in fields or isinstance(field.dataType, T.StringType):
            continue
        if isinstance(field.dataType, T.IntegralType):
            casts[field.name] = F.col(field.name).cast("string")
        elif isinstance(field.dataType, T.FractionalType):
            raise TypeError(
                f"column {field.name} is {field.dataType.simpleString()}; trade fields must "
                "be text or integers"
            )
    return df.withColumns(casts) if casts else df

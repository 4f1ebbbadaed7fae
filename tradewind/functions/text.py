"""Text cleaning expressions.

Trade files are read as raw text. Fields keep their padding, so every job trims
what it reads. "Trim" here means removing every character from U+0000 to U+0020
at both ends: spaces, tabs, carriage returns and other control characters.
Spark's ``trim`` removes only spaces, so the jobs use ``btrim`` with that
explicit character set. Letter case, inner characters and other Unicode spaces
such as U+00A0 are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 33 characters U+0000 to U+0020, removed at both ends of a field.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# First field of the header line of every trade extract.
HEADER_PREFIX = "country_or_area"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """The field with U+0000 to U+0020 removed at both ends; null stays null."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def blank_to_empty(c: Column | str) -> Column:
    """The trimmed field, with null read as the empty string."""
    return trimmed(F.coalesce(_col(c), F.lit("")))


def not_blank(c: Column | str) -> Column:
    """True when the trimmed field has at least one character (null is blank)."""
    return blank_to_empty(c) != F.lit("")


def is_header(c: Column | str = "country_or_area") -> Column:
    """True for a header line: its raw first field starts with the header name.

    Headers are recognised by content, never by position, so the result does
    not depend on how a file was split into partitions.
    """
    return F.coalesce(_col(c).startswith(HEADER_PREFIX), F.lit(False))


def equals_ignore_case(c: Column | str, value: str) -> Column:
    """Trimmed field equals ``value`` ignoring letter case (no Unicode folding)."""
    return F.lower(blank_to_empty(c)) == F.lower(F.lit(value))

"""Number validation and conversion expressions.

Spark's casts are lenient in ways the jobs must not be: a cast to a long trims
spaces, and a cast to float accepts suffixes such as ``3.5f``. Each conversion
here therefore checks the exact text shape with an anchored regular
expression first and only then casts; ``try_cast`` turns out-of-range values
into null, which drops them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradewind.functions.text import _col, trimmed

# Optional sign followed by ASCII digits.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# Optional sign, digits with an optional fractional part, optional exponent.
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Exactly four ASCII digits.
YEAR_PATTERN = r"\A[0-9]{4}\z"
# ASCII digits only, no sign.
DIGITS_PATTERN = r"\A[0-9]+\z"


def long_value(c: Column | str, trim: bool = True) -> Column:
    """64-bit integer of an optional sign and ASCII digits, else null."""
    text = trimmed(c) if trim else _col(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def int_value(c: Column | str, trim: bool = True) -> Column:
    """32-bit integer of an optional sign and ASCII digits, else null."""
    text = trimmed(c) if trim else _col(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def positive_digits_long(c: Column | str) -> Column:
    """Trimmed ASCII digits (no sign) with a value above zero, as a long."""
    text = trimmed(c)
    value = text.try_cast("long")
    return F.when(text.rlike(DIGITS_PATTERN) & (value > 0), value)


def four_digit_year(c: Column | str) -> Column:
    """Trimmed year of exactly four ASCII digits, as an int, else null."""
    text = trimmed(c)
    return F.when(text.rlike(YEAR_PATTERN), text.cast("int"))


def decimal_float(c: Column | str) -> Column:
    """Trimmed decimal number as a 32-bit float, else null (NaN is not usable)."""
    text = trimmed(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("float"))


def decimal_double(c: Column | str) -> Column:
    """Trimmed decimal number as a double, else null."""
    text = trimmed(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def usable_wind(c: Column | str = "wind") -> Column:
    """Wind speed of a reading as a 32-bit float, or null when not usable."""
    return decimal_float(c)

"""Column expressions shared by all jobs."""

from tradewind.functions.text import (
    CONTROL_AND_SPACE,
    blank_to_empty,
    equals_ignore_case,
    is_header,
    not_blank,
    trimmed,
)
from tradewind.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    decimal_double,
    decimal_float,
    four_digit_year,
    int_value,
    long_value,
    positive_digits_long,
    usable_wind,
)

__all__ = [
    "CONTROL_AND_SPACE",
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "blank_to_empty",
    "decimal_double",
    "decimal_float",
    "equals_ignore_case",
    "four_digit_year",
    "int_value",
    "is_header",
    "long_value",
    "not_blank",
    "positive_digits_long",
    "trimmed",
    "usable_wind",
]

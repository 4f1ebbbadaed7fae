"""Readers for the stored tables and raw delimited text, and report writers."""

from tradewind.sources.delimited import (
    FIRE_FIELDS,
    TRADE_FIELDS,
    prepare_line,
    read_fire_text,
    read_trade_text,
    split_fire_lines,
    split_trade_lines,
)
from tradewind.sources.sinks import (
    path_exists,
    write_lines,
    write_numbered_lines,
)

__all__ = [
    "FIRE_FIELDS",
    "TRADE_FIELDS",
    "path_exists",
    "prepare_line",
    "read_fire_text",
    "read_trade_text",
    "split_fire_lines",
    "split_trade_lines",
    "write_lines",
    "write_numbered_lines",
]

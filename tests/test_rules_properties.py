"""The row rules agree with plain-Python versions on generated text."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tradewind.functions.numbers import decimal_double, int_value, long_value
from tradewind.functions.text import blank_to_empty, equals_ignore_case, is_header, trimmed

CONTROL = "".join(chr(c) for c in range(0x21))
PIECES = st.sampled_from(
    ["", " ", "\t", "\x00", "\x1f", " ", "+", "-", "0", "7", "12", "9223372036854775807",
     "9223372036854775808", "2147483648", ".", "5", "e", "E3", "x", "country_or_area", "NaN", ","]
)
TEXT = st.one_of(st.none(), st.lists(PIECES, max_size=6).map("".join))


def py_trim(s):
    return None if s is None else s.strip(CONTROL)


def py_long(s, bits=64, trim=True):
    t = py_trim(s) if trim else s
    if t is None or not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def py_decimal(s):
    t = py_trim(s)
    if t is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", t):
        return None
    return float(t)


@settings(max_examples=40, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_rules_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select(
        trimmed("s"),
        blank_to_empty("s"),
        long_value("s"),
        int_value("s"),
        int_value("s", trim=False),
        decimal_double("s"),
        is_header("s"),
        equals_ignore_case("s", "NaN"),
    ).collect()
    for t, row in zip(texts, got):
        assert row[0] == py_trim(t)
        assert row[1] == (py_trim(t) or "")
        assert row[2] == py_long(t)
        assert row[3] == py_long(t, 32)
        assert row[4] == py_long(t, 32, trim=False)
        want = py_decimal(t)
        assert (row[5] is None and want is None) or row[5] == want
        assert row[6] == (t is not None and t.startswith("country_or_area"))
        assert row[7] == ((py_trim(t) or "").lower() == "nan")


LINE_PIECES = st.sampled_from(
    [";", ";;", "\r", "\ufeff", '"', "a", "Brazil", " 12 ", "country_or_area", "x;y", "", "\t"]
)


def py_split(line):
    if line.endswith("\r"):
        line = line[:-1]
    if line.startswith("\ufeff"):
        line = line[1:]
    if line.startswith("country_or_area"):
        return None
    pieces = line.split(";")
    return tuple((pieces + [None] * 10)[:10])


@settings(max_examples=30, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(LINE_PIECES, max_size=14).map("".join), min_size=1, max_size=25))
def test_line_splitting_matches_python(spark, lines):
    from tradewind.sources.delimited import TRADE_FIELDS, split_trade_lines

    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "id int, line string")
    got = {r["id"]: tuple(r[f] for f in TRADE_FIELDS) for r in split_trade_lines(df, "line", keep=("id",)).collect()}
    want = {i: py_split(s) for i, s in enumerate(lines) if py_split(s) is not None}
    assert got == want

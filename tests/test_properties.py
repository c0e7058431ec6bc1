"""Property tests: conversion rules against a Python statement of them, cleaning laws."""

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from conform.operators.clean import drop_blank_rows
from conform.operators.mapping import apply_mapping

# Characters the generated texts draw from: digits, signs, points, exponents,
# edge white space, letters and a few look-alikes.
ALPHABET = "0123456789+-.eE \t\nx_,１ "
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=8)), min_size=40, max_size=120)

WS = "[\x00-\x20]*"


def integer_reference(text, bits=32):
    m = re.fullmatch(WS + r"([+-]?)(\d*)(?:\.(\d*))?" + WS, text or "", re.ASCII)
    if text is None or not m or not (m.group(2) or m.group(3)):
        return None
    value = int(m.group(1) + (m.group(2) or "0"))
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def decimal_reference(text, precision=4, scale=3):
    m = re.fullmatch(WS + r"([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)" + WS, text or "", re.ASCII)
    if text is None or not m:
        return None
    try:
        value = Decimal(m.group(1)).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** (precision - scale) else None


def convert(spark, values, **rule):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    return [r.v for r in apply_mapping(df, [{"existing_col_name": "c", "new_col_name": "v", **rule}]).collect()]


@settings(max_examples=6, deadline=None)
@given(texts)
def test_integer_rule_matches_statement(spark, values):
    assert convert(spark, values, new_data_type="integer") == [integer_reference(v) for v in values]


@settings(max_examples=6, deadline=None)
@given(texts)
def test_decimal_rule_matches_statement(spark, values):
    got = convert(spark, values, new_data_type="decimal", size="4", precision="3")
    assert got == [decimal_reference(v) for v in values]


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(alphabet=" \t\x01ab ", max_size=3)),
                          st.one_of(st.none(), st.text(alphabet=" x\n", max_size=2))), min_size=1, max_size=60))
def test_cleaning_laws(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string")
    once = drop_blank_rows(df)
    kept = sorted((tuple(r) for r in once.collect()), key=repr)
    assert kept == sorted((tuple(r) for r in drop_blank_rows(once).collect()), key=repr)
    def blank(v):
        return v is not None and all(ord(ch) <= 0x20 for ch in v)

    assert kept == sorted((r for r in rows if not any(blank(v) for v in r)), key=repr)

"""Conversion and blank rules on small rows built here, odd ones included."""

from decimal import Decimal

import pytest

from conform.operators.clean import drop_blank_rows
from conform.operators.mapping import apply_mapping


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "c string")


def convert(spark, values, **rule):
    df = one_column(spark, values)
    out = apply_mapping(df, [{"existing_col_name": "c", "new_col_name": "v", **rule}])
    return [r.v for r in out.collect()]


def test_blank_rule(spark):
    dropped = ["", " ", "\t", "\n", "\x01"]
    kept = [None, " a ", "\u00a0", "\u2003", " \u0085", " \u2028"]
    df = one_column(spark, dropped + kept)
    assert [r.c for r in drop_blank_rows(df).collect()] == kept


def test_blank_rule_checks_unmapped_columns_and_is_idempotent(spark):
    df = spark.createDataFrame([("a", " "), ("b", None), ("c", "x"), ("c", "x")], "k string, note string")
    once = drop_blank_rows(df)
    assert sorted(tuple(r) for r in once.collect()) == [("b", None), ("c", "x"), ("c", "x")]
    assert sorted(tuple(r) for r in drop_blank_rows(once).collect()) == sorted(tuple(r) for r in once.collect())


def test_integer_rule(spark):
    good = ["26.7", "-26.7", ".5", "26.", "+5", " 26 ", "\t12\n", "0007"]
    bad = ["xyz", "1e2", "2147483648", "1.2.3", "1_000", "0x10", ".", "１２", "", None]
    assert convert(spark, good + bad, new_data_type="integer") == [26, -26, 0, 26, 5, 26, 12, 7] + [None] * len(bad)


def test_integer_types_respect_range(spark):
    assert convert(spark, ["127", "128", "-128"], new_data_type="tinyint") == [127, None, -128]
    assert convert(spark, ["2147483648"], new_data_type="bigint") == [2147483648]


def test_decimal_rule(spark):
    values = [".5", "0.50", "1.2345", "-1.2345", "9.9994", "1e0", "1.0e0", "9.9995", "12", "x", "$1.00", "19,99", None]
    expected = ["0.500", "0.500", "1.235", "-1.235", "9.999", "1.000", "1.000", None, None, None, None, None, None]
    got = convert(spark, values, new_data_type="decimal", size="4", precision="3")
    assert [None if g is None else str(g) for g in got] == expected


def test_decimal_without_scale_rounds_half_away(spark):
    assert convert(spark, ["2.5", "-2.5", "12345"], new_data_type="decimal", size=4) == [Decimal(3), Decimal(-3), None]
    assert convert(spark, ["2.5"], new_data_type="decimal") == [Decimal(3)]


def test_sized_text_keeps_text_whole(spark):
    assert convert(spark, ["abcdefg"], new_data_type="varchar", size="4") == ["abcdefg"]
    assert convert(spark, ["ab"], new_data_type="char", size="4") == ["ab"]


def test_boolean_rule(spark):
    values = ["t", "Y", "yes", "1", " TRUE ", "no", "0", "F", "2", "on", None]
    assert convert(spark, values, new_data_type="boolean") == [True] * 5 + [False] * 3 + [None] * 3


def test_double_rule(spark):
    values = ["1.5", "-2e3", " .5 ", "1,5", "0.4 lbs", "Infinity", "NaN", "1d"]
    assert convert(spark, values, new_data_type="double") == [1.5, -2000.0, 0.5, None, None, None, None, None]


def test_iso_date_rule(spark):
    import datetime as dt

    got = convert(spark, ["1995-01-26", "1995", "26-01-1995", "1995-02-31"], new_data_type="date")
    assert got == [dt.date(1995, 1, 26), dt.date(1995, 1, 1), None, None]


@pytest.mark.parametrize("fmt, values, expected", [
    ("dd-MM-yyyy",
     ["26-01-1995", "31-02-1995", "1-1-1995", "26-01-95", "26-01-1995 x", "1995-01-26", "26/01/1995", None],
     ["26-01-1995"] + [None] * 7),
    ("MMM d, yyyy", ["Jan 26, 1995"], ["Jan 26, 1995"]),
    ("dd-MM-yyyy HH:mm", ["26-01-1995 13:45"], ["26-01-1995 00:00"]),
])
def test_pattern_dates(spark, fmt, values, expected):
    assert convert(spark, values, new_data_type="date", fmt=fmt) == expected


def test_pattern_timestamp_keeps_time(spark):
    assert convert(spark, ["26-01-1995 13:45"], new_data_type="timestamp", fmt="dd-MM-yyyy HH:mm") == ["26-01-1995 13:45"]


def test_normalize_date_is_idempotent(spark):
    values = ["26-01-1995", "31-02-1995", "1-1-1995"]
    once = convert(spark, values, new_data_type="date", fmt="dd-MM-yyyy")
    assert convert(spark, once, new_data_type="date", fmt="dd-MM-yyyy") == once

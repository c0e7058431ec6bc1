"""Mapping: select, rename and convert columns as a spec directs.

Each rule becomes one ``Column`` expression; the whole spec becomes one
``select``. Rules read source columns only, never each other's output, and
a source may feed several rules. Unlisted columns are dropped and the row
count never changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    StringType,
    TimestampType,
)

from conform.functions.convert import (
    INTEGER_TYPES,
    boolean_rule,
    decimal_rule,
    floating_rule,
    integer_rule,
    iso_date_rule,
    iso_timestamp_rule,
    pattern_date_rule,
    pattern_timestamp_rule,
)
from conform.operators.clean import col
from conform.plans.spec import Rule, parse_spec


def output_type(rule: Rule) -> DataType:
    """Spark type of a rule's output column."""
    t = rule.data_type
    if t is None or t in ("string", "varchar", "char"):
        return StringType()
    if t in INTEGER_TYPES:
        return INTEGER_TYPES[t]
    if t == "float":
        return FloatType()
    if t == "double":
        return DoubleType()
    if t == "boolean":
        return BooleanType()
    if t == "decimal":
        return DecimalType(*rule.decimal_digits)
    if t in ("date", "timestamp"):
        if rule.fmt is not None:
            return StringType()
        return DateType() if t == "date" else TimestampType()
    raise ValueError(f"unsupported type {t!r}")


def convert(c: Column, rule: Rule) -> Column:
    """The converted value of source column ``c`` under ``rule`` (unnamed)."""
    t = rule.data_type
    if t is None or t in ("string", "varchar", "char"):
        # Sized text types keep the text whole: no truncation, no padding.
        return c
    if t in INTEGER_TYPES:
        return integer_rule(c, INTEGER_TYPES[t])
    if t == "float":
        return floating_rule(c, FloatType())
    if t == "double":
        return floating_rule(c, DoubleType())
    if t == "boolean":
        return boolean_rule(c)
    if t == "decimal":
        return decimal_rule(c, *rule.decimal_digits)
    if t == "date":
        return iso_date_rule(c) if rule.fmt is None else pattern_date_rule(c, rule.fmt)
    if t == "timestamp":
        return iso_timestamp_rule(c) if rule.fmt is None else pattern_timestamp_rule(c, rule.fmt)
    raise ValueError(f"unsupported type {t!r}")


def rule_column(rule: Rule) -> Column:
    """The output column of one rule, under its output name."""
    return convert(col(rule.source), rule).alias(rule.name)


def select_column(df: DataFrame, source: str) -> DataFrame:
    """Pass one column through unchanged, by its exact header name."""
    return df.select(rule_column(Rule(source=source, name=source)))


def rename_column(df: DataFrame, source: str, new_name: str) -> DataFrame:
    """Pass one column through unchanged under a new name."""
    return df.select(rule_column(Rule(source=source, name=new_name)))


def cast_column(df: DataFrame, source: str, data_type: str, new_name: str | None = None,
                size: int | None = None, precision: int | None = None,
                fmt: str | None = None) -> DataFrame:
    """Convert one column by the rule for ``data_type`` (see the spec grammar)."""
    rule = {"existing_col_name": source, "new_col_name": new_name or source,
            "new_data_type": data_type}
    if size is not None:
        rule["size"] = size
    if precision is not None:
        rule["precision"] = precision
    if fmt is not None:
        rule["fmt"] = fmt
    return df.select(rule_column(parse_spec([rule], df.columns)[0]))


def apply_mapping(df: DataFrame, spec: str | list | list[Rule], keep: list[str] | None = None) -> DataFrame:
    """Reshape ``df`` to a spec: one output column per rule, in spec order.

    ``spec`` may be JSON text, a decoded list, or already validated rules;
    text and lists are validated against ``df``'s columns first, so a bad
    spec fails before any job runs. ``keep`` names extra columns (such as
    provenance) to carry after the mapped ones.
    """
    rules = spec if spec and all(isinstance(r, Rule) for r in spec) else parse_spec(spec, df.columns)
    return df.select(*[rule_column(r) for r in rules], *[col(k) for k in (keep or [])])


def mapped_types(rules: list[Rule]) -> list[tuple[str, DataType]]:
    """(output name, Spark type) per rule, in spec order."""
    return [(r.name, output_type(r)) for r in rules]

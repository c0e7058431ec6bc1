"""Column-level building blocks: blank test, conversions and text helpers."""

from conform.functions.blank import balanced_and, balanced_or, is_blank, not_blank, trim_blank
from conform.functions.convert import (
    as_text,
    boolean_rule,
    decimal_rule,
    floating_rule,
    integer_rule,
    iso_date_rule,
    pattern_date_rule,
    pattern_timestamp_rule,
)

__all__ = [
    "as_text",
    "balanced_and",
    "balanced_or",
    "boolean_rule",
    "decimal_rule",
    "floating_rule",
    "integer_rule",
    "is_blank",
    "iso_date_rule",
    "not_blank",
    "pattern_date_rule",
    "pattern_timestamp_rule",
    "trim_blank",
]

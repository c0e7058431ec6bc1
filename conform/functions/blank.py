"""The blank-cell rule.

A cell is *blank* when it is non-NULL and every character in it lies in
U+0000..U+0020 (empty, space, tab, newline, U+0001, ...). NULL is never
blank, and characters such as U+00A0, U+2003, U+0085 or U+2028 make a cell
non-blank even next to spaces.

The test is phrased as "contains one character outside U+0000..U+0020", a
single ``rlike`` search that stays inside whole-stage codegen. An anchored
``^\\s*$`` pattern would be wrong: Java's ``$`` matches before a trailing
U+0085 or U+2028.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex character class of the characters the rule treats as blank.
BLANK_CLASS = r"[\x00-\x20]"
VISIBLE_CHAR = r"[^\x00-\x20]"


def is_blank(c: Column) -> Column:
    """True for a non-NULL cell made only of U+0000..U+0020, else False."""
    return c.isNotNull() & ~c.rlike(VISIBLE_CHAR)


def not_blank(c: Column) -> Column:
    """True for NULL cells and for cells holding a visible character."""
    return c.isNull() | c.rlike(VISIBLE_CHAR)


def balanced_and(predicates: list[Column]) -> Column:
    """AND a list of predicates as a balanced tree, keeping plans shallow."""
    if not predicates:
        return F.lit(True)
    while len(predicates) > 1:
        pairs = [predicates[i:i + 2] for i in range(0, len(predicates), 2)]
        predicates = [reduce(lambda a, b: a & b, p) for p in pairs]
    return predicates[0]


def balanced_or(predicates: list[Column]) -> Column:
    """OR a list of predicates as a balanced tree."""
    if not predicates:
        return F.lit(False)
    while len(predicates) > 1:
        pairs = [predicates[i:i + 2] for i in range(0, len(predicates), 2)]
        predicates = [reduce(lambda a, b: a | b, p) for p in pairs]
    return predicates[0]


def trim_blank(c: Column) -> Column:
    """Strip characters U+0000..U+0020 from both ends of a string."""
    return F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+\z", "")

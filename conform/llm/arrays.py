"""Small building blocks for expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


# Characters in a piece of a long text.
PIECE = 4096


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it.

    Inside a lambda, an outer expression would be computed anew for each element.
    """
    return F.transform(F.array(value), body)[0]


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda a, b: a + b)


def running_totals(numbers: Column) -> Column:
    """For each element of an ``array<bigint>``, the sum of those before it.

    Sums of blocks of about the square root of the length keep the work for n
    elements well below n * n.
    """

    def sums(values: Column) -> Column:
        width = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(values))).cast("int"))
        return bind(F.struct(width.alias("width"), values.alias("values")), lambda v: bind(
            F.transform(F.sequence(F.lit(0), v["width"]),
                        lambda b: total(F.slice(v["values"], b * v["width"] + 1, v["width"]))),
            lambda block: F.transform(v["values"], lambda _, i: total(F.slice(block, F.lit(1), F.floor(i / v["width"]).cast("int")))
                                      + total(F.slice(v["values"], i - i % v["width"] + 1, i % v["width"])))))

    return bind(numbers, sums)


def pieces(text: Column) -> Column:
    """``text`` in pieces for ``cut``. Finding a place in a whole text means counting its characters from the start each time."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))


def cut(text_pieces: Column, start: Column, end: Column) -> Column:
    """Characters ``start`` to ``end`` (from 0, exclusive) of a text given by its ``pieces``."""
    first, last = (F.floor(place / PIECE).cast("int") for place in (start, end))
    near = F.array_join(F.slice(text_pieces, first + 1, last - first + 1), "")
    return F.substring(near, (start - first * PIECE + 1).cast("int"), (end - start).cast("int"))

"""Text-to-type conversion rules.

Every rule maps a string ``Column`` to a typed ``Column`` and never raises:
text that does not convert becomes NULL and its row is kept. All rules are
built from built-in expressions (regular expressions, ``try_cast``,
``try_to_timestamp``), so they run inside whole-stage codegen with ANSI mode
left on.

Spark's own string casts accept more than the rules allow (full-width digits,
``1d``, ``Infinity``, ``0x``-free hex floats), so each numeric rule first
checks the text against an ASCII grammar and only then casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampType,
)

# Optional surrounding white space: the characters U+0000..U+0020.
_WS = r"[\x00-\x20]*"

# Integer rule: sign, digits, optional fraction; at least one digit overall.
INTEGER_TEXT = rf"^{_WS}([+-]?)(?=\.?\d)(\d*)(?:\.\d*)?{_WS}\z"

# Plain or exponent notation, captured without the surrounding white space.
NUMBER_TEXT = rf"^{_WS}([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?){_WS}\z"

# Words accepted as booleans, compared after trimming and lower-casing.
TRUE_WORDS = ["t", "true", "y", "yes", "1"]
FALSE_WORDS = ["f", "false", "n", "no", "0"]

INTEGER_TYPES: dict[str, DataType] = {
    "tinyint": ByteType(),
    "smallint": ShortType(),
    "int": IntegerType(),
    "integer": IntegerType(),
    "bigint": LongType(),
}


def integer_rule(c: Column, data_type: DataType = IntegerType()) -> Column:
    """Whole part of a plain decimal number, truncated toward zero.

    Accepts optional white space, an optional sign and digits with an
    optional fraction (``26.``, ``.5``, ``-26.7`` -> 26, 0, -26). Exponents,
    underscores, hex and a lone ``.`` give NULL, as does a value outside
    the target type's range.
    """
    sign = F.regexp_extract(c, INTEGER_TEXT, 1)
    digits = F.regexp_extract(c, INTEGER_TEXT, 2)
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(c.rlike(INTEGER_TEXT), whole.try_cast(data_type)).otherwise(
        F.lit(None).cast(data_type)
    )


def decimal_rule(c: Column, precision: int, scale: int) -> Column:
    """Fixed-point value of plain or exponent notation.

    Rounds half away from zero to ``scale`` places and gives NULL when the
    result needs more than ``precision - scale`` integer digits.
    """
    core = F.regexp_extract(c, NUMBER_TEXT, 1)
    return core.try_cast(DecimalType(precision, scale))


def floating_rule(c: Column, data_type: DataType = DoubleType()) -> Column:
    """Binary floating point of plain or exponent notation (no words)."""
    core = F.regexp_extract(c, NUMBER_TEXT, 1)
    return core.try_cast(data_type)


def boolean_rule(c: Column) -> Column:
    """t/true/y/yes/1 and f/false/n/no/0, any case, white space ignored."""
    word = F.lower(F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+\z", ""))
    return (
        F.when(word.isin(TRUE_WORDS), F.lit(True))
        .when(word.isin(FALSE_WORDS), F.lit(False))
        .otherwise(F.lit(None).cast(BooleanType()))
    )


def iso_date_rule(c: Column) -> Column:
    """``yyyy-MM-dd`` naming a real date, or a bare year meaning 1 January."""
    return (
        F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(c, "yyyy-MM-dd"))
        .when(c.rlike(r"^\d{4}\z"), F.try_to_date(c, "yyyy"))
        .otherwise(F.lit(None).cast(DateType()))
    )


def iso_timestamp_rule(c: Column) -> Column:
    """Spark's ISO-8601 timestamp text; anything else is NULL."""
    return c.try_cast(TimestampType())


def _canonical(c: Column, fmt: str) -> Column:
    """True when the text is exactly how ``fmt`` prints the instant it names."""
    parsed = F.try_to_timestamp(c, F.lit(fmt))
    return F.date_format(parsed, fmt) == c


def pattern_date_rule(c: Column, fmt: str) -> Column:
    """Validate text against a date pattern and print the date back in it.

    The result is a string. Text that is not exactly the pattern's rendering
    of a real date is NULL. Time-of-day fields in the pattern print as zero,
    since the value is a date.
    """
    printed = F.date_format(F.try_to_date(c, fmt), fmt)
    return F.when(_canonical(c, fmt), printed).otherwise(F.lit(None).cast(StringType()))


def pattern_timestamp_rule(c: Column, fmt: str) -> Column:
    """Like :func:`pattern_date_rule`, keeping the time of day."""
    printed = F.date_format(F.try_to_timestamp(c, F.lit(fmt)), fmt)
    return F.when(_canonical(c, fmt), printed).otherwise(F.lit(None).cast(StringType()))


def as_text(c: Column, data_type: DataType) -> Column:
    """Render a typed value as the text a profile counts.

    Floating values get ``+ 0.0`` first so ``-0.0`` and ``0.0`` print alike,
    matching how typed grouping treats them. Binary prints as hex.
    """
    if isinstance(data_type, StringType):
        return c
    if isinstance(data_type, (FloatType, DoubleType)):
        return (c + F.lit(0.0).cast(data_type)).cast(StringType())
    if data_type.typeName() == "binary":
        return F.hex(c)
    return c.cast(StringType())

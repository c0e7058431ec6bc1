"""Row cleaning: the blank-row filter, its quarantine and exact de-duplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from conform.functions.blank import balanced_and, balanced_or, is_blank, not_blank


def quote(name: str) -> str:
    """Backtick-quote a column name so dots, spaces and backticks are literal."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Column by its exact name."""
    return F.col(quote(name))


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


# Above this many columns the blank test runs as one array predicate: a
# conjunction of that many regex tests compiles into a generated method too
# large for the JIT, which then runs interpreted (measured 40 % slower on
# the 51-column catalogue export).
WIDE_TABLE = 16


def keep_predicate(df: DataFrame, columns: list[str] | None = None) -> Column:
    """True when none of ``columns`` (default: every string column) is blank."""
    names = string_columns(df) if columns is None else columns
    if len(names) > WIDE_TABLE:
        return ~F.exists(F.array(*[col(n) for n in names]), is_blank)
    return balanced_and([not_blank(col(n)) for n in names])


def drop_blank_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop every row with a blank cell in a string column.

    All string columns are checked unless ``columns`` narrows the check (for
    example to a layout's export columns when provenance columns ride along).
    NULLs never drop a row; surviving values are not trimmed. The filter is
    a plain conjunction of column predicates, so it fuses with the scan in
    one generated-code stage.
    """
    return df.where(keep_predicate(df, columns))


def blank_columns(columns: list[str]) -> Column:
    """Array of the names of the blank cells, in header order."""
    flagged = [F.when(is_blank(col(n)), F.lit(n)) for n in columns]
    return F.filter(F.array(*flagged), lambda x: x.isNotNull())


def blank_row_quarantine(df: DataFrame, columns: list[str], table_name: str,
                         carry: list[str] | None = None) -> DataFrame:
    """The rows :func:`drop_blank_rows` drops, with where each blank sat.

    Output: ``table_name``, the ``carry`` columns (provenance), the names of
    the blank cells in header order, and the export columns as a JSON object
    (header order, NULLs written as ``null``).
    """
    carry = carry or []
    dropped = df.where(balanced_or([is_blank(col(n)) for n in columns]))
    row_json = F.to_json(F.struct(*[col(n).alias(n) for n in columns]), {"ignoreNullFields": "false"})
    return dropped.select(
        F.lit(table_name).alias("table_name"),
        *[col(c) for c in carry],
        blank_columns(columns).alias("blank_columns"),
        row_json.alias("row_json"),
    )


def dedupe_exact_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; NULLs equal NULLs, text compared as stored.

    ``distinct`` is a hash aggregate with a map-side partial step, so a row
    repeated millions of times collapses before the shuffle.
    """
    return df.distinct()

"""Column-quality measures that run in one pass over a table.

Per-column measures unpivot the table and aggregate by column name: one
scan, one ``Expand``, a map-side partial aggregate and a shuffle of one row
per column per task. (A single-row aggregate with one function per column
was measured 3x slower on 51 columns: its generated code grows too large
for the JIT.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conform.functions.blank import is_blank
from conform.operators.clean import col


def _long_from_wide(agg_row: DataFrame, columns: list[str], fields: dict[str, str],
                    extra: dict[str, Column] | None = None) -> DataFrame:
    """Turn ``<field>_<i>`` aggregates of one row into one row per column."""
    items = []
    for i, name in enumerate(columns):
        parts = [F.lit(name).alias("column_name")]
        parts += [F.col(f"{f}_{i}").alias(f) for f in fields]
        items.append(F.struct(*parts))
    exploded = agg_row.select(*(extra or {}).values(), F.inline(F.array(*items)))
    return exploded


def per_column(df: DataFrame, columns: list[str], aggs: list[Column]) -> DataFrame:
    """``aggs`` over each column's cells (``value`` as text), one row per column.

    The table is unpivoted (one ``Expand``) and aggregated by column name, so
    the generated code stays small whatever the width and each task sends
    one partial row per column to the shuffle. Columns of an empty table
    still appear, from the column list.
    """
    from conform.operators.profile import column_list, long_values

    measured = long_values(df, columns).groupBy("column_name").agg(*aggs)
    names = F.broadcast(column_list(df.sparkSession, columns))
    return names.join(measured, "column_name", "left")


def null_blank_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, rows, nulls, blanks, filled, null_share)`` per column."""
    v = F.col("value")
    counted = per_column(df, columns, [
        F.count(F.lit(1)).alias("rows"), F.count_if(v.isNull()).alias("nulls"),
        F.count_if(is_blank(v)).alias("blanks")])
    zero = F.lit(0).cast("bigint")
    rows, nulls, blanks = (F.coalesce(F.col(c), zero) for c in ("rows", "nulls", "blanks"))
    return counted.select(
        "column_name", rows.alias("rows"), nulls.alias("nulls"), blanks.alias("blanks"),
        (rows - nulls - blanks).alias("filled"),
        F.when(rows > 0, nulls / rows).cast("double").alias("null_share"),
    )


def length_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, non_null, min_len, max_len, mean_len, over_255)`` per column.

    Lengths count Unicode code points, so a decomposed accent adds one.
    """
    n = F.length("value")
    counted = per_column(df, columns, [
        F.count(n).alias("non_null"), F.min(n).alias("min_len"), F.max(n).alias("max_len"),
        F.avg(n).alias("mean_len"), F.count_if(n > 255).alias("over_255")])
    zero = F.lit(0).cast("bigint")
    return counted.select(
        "column_name",
        F.coalesce("non_null", zero).alias("non_null"),
        F.col("min_len").cast("int").alias("min_len"),
        F.col("max_len").cast("int").alias("max_len"),
        F.col("mean_len").cast("double").alias("mean_len"),
        F.coalesce("over_255", zero).alias("over_255"),
    )


def numeric_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, n, min_value, max_value, mean_value, stddev_value)`` as doubles.

    ``stddev_value`` is the sample standard deviation, NULL when n < 2.
    """
    aggs = []
    for i, name in enumerate(columns):
        x = col(name).cast("double")
        aggs += [
            F.count(x).alias(f"n_{i}"),
            F.min(x).alias(f"min_value_{i}"),
            F.max(x).alias(f"max_value_{i}"),
            F.avg(x).alias(f"mean_value_{i}"),
            F.stddev_samp(x).alias(f"stddev_value_{i}"),
        ]
    wide = df.agg(*aggs)
    long = _long_from_wide(wide, columns, {"n": "", "min_value": "", "max_value": "",
                                           "mean_value": "", "stddev_value": ""})
    return long.select(
        "column_name", "n",
        *[F.col(c).cast("double").alias(c) for c in ("min_value", "max_value", "mean_value")],
        F.when(F.col("n") >= 2, F.col("stddev_value")).cast("double").alias("stddev_value"),
    )

"""Profiling: exact value frequencies and distinct counts of every column.

The central plan is one scan, one ``Expand`` (``unpivot``) and one hash
aggregate over ``(column_name, value)``: every column is counted in the same
pass and the same shuffle, whatever the width of the table. The aggregate's
map-side partial step absorbs hot values (a value held by a third of all
rows becomes one partial row per task before the exchange), and NULLs are
dropped before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from conform.functions.convert import as_text
from conform.operators.clean import col


def column_list(spark: SparkSession, columns: list[str]) -> DataFrame:
    """``(position, column_name)`` for a list of column names (1-based)."""
    return spark.createDataFrame(
        [(i + 1, name) for i, name in enumerate(columns)], "position int, column_name string"
    )


def long_values(df: DataFrame, columns: list[str] | None = None,
                keep: list[str] | None = None) -> DataFrame:
    """Unpivot ``columns`` to ``(*keep, column_name, value)``, values as text.

    NULL values are kept; callers filter them where the semantics need it.
    """
    names = columns if columns is not None else [c for c in df.columns if c not in (keep or [])]
    types = {f.name: f.dataType for f in df.schema.fields}
    keep = keep or []
    texts = df.select(*[col(k) for k in keep],
                      *[as_text(col(n), types[n]).alias(n) for n in names])
    return texts.unpivot([col(k) for k in keep], [col(n) for n in names], "column_name", "value")


def profile_columns(df: DataFrame, columns: list[str] | None = None,
                    by: list[str] | None = None, keep_nulls: bool = False) -> DataFrame:
    """``(*by, column_name, value, value_count)`` for every non-NULL value.

    ``by`` adds grouping columns (for example a source file or a day) that
    are carried through the unpivot and counted alongside. ``keep_nulls``
    also counts NULLs, as rows whose ``value`` is NULL.
    """
    by = by or []
    long = long_values(df, columns, keep=by)
    if not keep_nulls:
        long = long.where(F.col("value").isNotNull())
    return long.groupBy(*by, "column_name", "value").agg(F.count(F.lit(1)).alias("value_count"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """``(value, value_count)``: exact frequency of each non-NULL value of one column."""
    dtype = df.schema[column].dataType
    c = col(column)
    return (
        df.where(c.isNotNull())
        .groupBy(as_text(c, dtype).alias("value"))
        .agg(F.count(F.lit(1)).alias("value_count"))
    )


def distinct_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``(column_name, unique_values)``: distinct non-NULL values per column.

    Counts the rows of the frequency table, so one shuffle serves all
    columns; columns with only NULLs get 0 from the column list.
    """
    names = columns if columns is not None else df.columns
    spark = df.sparkSession
    # Instants are told apart by their number: their local texts repeat when clocks are set back.
    instants = {n: F.unix_micros(F.col(f"`{n}`")) for n in names if isinstance(df.schema[n].dataType, TimestampType)}
    per_column = (
        long_values(df.withColumns(instants) if instants else df, names).where(F.col("value").isNotNull())
        .select("column_name", "value").distinct()
        .groupBy("column_name").agg(F.count(F.lit(1)).alias("unique_values"))
    )
    return (
        column_list(spark, names)
        .join(per_column, "column_name", "left")
        .select("column_name", F.coalesce("unique_values", F.lit(0).cast("bigint")).alias("unique_values"))
    )


def top_values(freq: DataFrame, k: int, by: list[str] | None = None) -> DataFrame:
    """Keep the ``k`` most frequent values of each column.

    Ranks by count descending, then value ascending by code point, so ranks
    are unique. ``row_number() <= k`` lets Spark insert a partial per-group
    limit before the shuffle, so a column with millions of distinct values
    sends at most ``k`` rows per task to its ranking task.
    """
    by = by or []
    w = Window.partitionBy(*by, "column_name").orderBy(F.col("value_count").desc(), F.col("value").asc())
    return (
        freq.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(*by, "column_name", F.col("rank").cast("int").alias("rank"), "value", "value_count")
    )

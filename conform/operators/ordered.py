"""Ordered per-key operations that stay balanced when one key is huge.

A window ``PARTITION BY key ORDER BY ...`` sends every row of a key to one
task; when one product holds a third of all rows that task holds a third of
the data. These helpers split each key's sequence into buckets (for example
days of the ordering timestamp), run the window inside ``(key, bucket)``,
and stitch bucket boundaries through a small table with one row per
``(key, bucket)``. The largest task then holds one key's rows of one
bucket, and the stitching works on per-bucket summaries.

The latest-row reduction uses ``max(struct(order..., payload...))``, a hash
aggregate with a map-side partial step, so a hot key collapses to one row
per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """One row per key: the payload of the row greatest in ``order``.

    ``order`` columns compare left to right; NULLs lose. Rows equal in
    ``order`` are interchangeable and any one is kept.
    """
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("_best")
    reduced = df.groupBy(*key).agg(best)
    return reduced.select(*key, *[F.col("_best")[c].alias(c) for c in order + payload
                                  if c not in key])


def lag_in_order(df: DataFrame, key: list[str], order: list[str], values: list[str],
                 bucket: Column) -> DataFrame:
    """Add ``prev_<v>`` per value column and ``has_prev``: the previous row of its key.

    ``bucket`` must be non-decreasing along ``order`` within a key (for
    example the day of the first order column).
    """
    ordered = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*key, "_bucket").orderBy(*order)
    ordered = ordered.withColumn("_rn", F.row_number().over(inner))
    for v in values:
        ordered = ordered.withColumn(f"_lag_{v}", F.lag(v).over(inner))
    last = (
        ordered.groupBy(*key, "_bucket")
        .agg(F.max(F.struct(*order, *values)).alias("_last"))
    )
    buckets = Window.partitionBy(*key).orderBy("_bucket")
    boundary = last.select(*key, "_bucket", F.lag("_last").over(buckets).alias("_prev_last"))
    joined = ordered.join(boundary, [*key, "_bucket"], "left")
    first = F.col("_rn") == 1
    out = joined
    for v in values:
        out = out.withColumn(f"prev_{v}", F.when(first, F.col("_prev_last")[v]).otherwise(F.col(f"_lag_{v}")))
    out = out.withColumn("has_prev", ~first | F.col("_prev_last").isNotNull())
    return out.drop("_rn", "_prev_last", *[f"_lag_{v}" for v in values])


def running_count_in_order(df: DataFrame, key: list[str], order: list[str], flag: str,
                           out: str, bucket_col: str = "_bucket") -> DataFrame:
    """Add ``out``: how many rows up to and including this one have ``flag`` true.

    ``bucket_col`` must already exist and be non-decreasing along ``order``.
    """
    inner = Window.partitionBy(*key, bucket_col).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = df.withColumn("_local", F.sum(F.col(flag).cast("long")).over(inner))
    totals = df.groupBy(*key, bucket_col).agg(F.sum(F.col(flag).cast("long")).alias("_total"))
    before = Window.partitionBy(*key).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*key, bucket_col, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    return (local.join(offsets, [*key, bucket_col], "left")
            .withColumn(out, F.col("_local") + F.col("_offset"))
            .drop("_local", "_offset"))

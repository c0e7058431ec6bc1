"""Approximate profiles with bounded error and bounded memory."""

from __future__ import annotations

from typing import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conform.operators.clean import col


SUMMARY_SCHEMA = pa.schema([("column_name", pa.string()), ("h", pa.int64()),
                            ("counter", pa.int64()), ("cells", pa.int64())])


def approx_distinct(df: DataFrame, columns: list[str], rsd: float = 0.01) -> DataFrame:
    """``(column_name, approx_unique)``: HyperLogLog++ distinct counts in one pass.

    ``rsd`` is the relative standard deviation of the estimate; 0.01 keeps
    the error well inside 5 % for every column.
    """
    from conform.operators.quality import per_column

    counted = per_column(df, columns, [F.approx_count_distinct("value", rsd).alias("approx_unique")])
    return counted.select("column_name", F.coalesce("approx_unique", F.lit(0)).cast("double").alias("approx_unique"))


def _misra_gries(counts: pd.Series, k: int) -> pd.Series:
    """Keep the ``k`` largest counters, lowering all by the (k+1)-th largest."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts[counts > cut] - cut
    return kept[kept > 0]


def heavy_hitters(df: DataFrame, columns: list[str], support: float = 0.01, error: float = 0.001) -> DataFrame:
    """``(column_name, value, approx_count)`` of values holding at least ``support`` of a column.

    Each task keeps a Misra-Gries summary of ``1/error`` counters per column,
    folded batch by batch, so memory per task is bounded whatever the data.
    The summaries count 64-bit hashes of the values (computed in the JVM), so
    only 8 bytes per cell cross into Python however long the texts are.
    Summaries from all tasks are added by one aggregate. A summed counter
    ``c`` underestimates the true count by at most ``error * N`` (``N`` the
    column's non-NULL cells), so ``c + error * N / 2`` is within
    ``error * N / 2`` of the truth. Reporting estimates of at least
    ``0.75 * support * N`` keeps every value of at least ``support`` and no
    value under half of it (for ``error`` up to a fifth of ``support``).
    The reported hashes, at most about ``1 / (0.75 * support)`` per column,
    are turned back into texts by one more scan joined against them.
    """
    from conform.operators.profile import long_values

    k = int(round(1 / error))
    names = list(columns)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries: dict[str, pd.Series] = {n: pd.Series(dtype="int64") for n in names}
        seen = {n: 0 for n in names}
        for batch in batches:
            for i, n in enumerate(names):
                hashes = batch.column(i).drop_null()
                seen[n] += len(hashes)
                counted = pc.value_counts(hashes)
                batch_counts = pd.Series(counted.field("counts").to_numpy(zero_copy_only=False),
                                         index=counted.field("values").to_numpy(zero_copy_only=False))
                merged = summaries[n].add(batch_counts, fill_value=0).astype("int64")
                summaries[n] = _misra_gries(merged, k)
        out = [pd.DataFrame({"column_name": n, "h": s.index.to_numpy(dtype="int64"),
                             "counter": s.to_numpy(dtype="int64"), "cells": 0}) for n, s in summaries.items()]
        out.append(pd.DataFrame({"column_name": names, "h": pd.array([None] * len(names), dtype="Int64"),
                                 "counter": [0] * len(names), "cells": [seen[n] for n in names]}))
        frame = pd.concat(out, ignore_index=True)
        yield pa.RecordBatch.from_pandas(frame, schema=SUMMARY_SCHEMA, preserve_index=False)

    hashed = df.select(*[F.when(col(c).isNotNull(), F.xxhash64(col(c).cast("string"))).alias(f"h{i}")
                         for i, c in enumerate(names)])
    # Kept, since totals and counters both read the summaries.
    parts = hashed.mapInArrow(summarise, "column_name string, h long, counter long, cells long").checkpoint()
    totals = parts.groupBy("column_name").agg(F.sum("cells").alias("n"))
    counters = (parts.where(F.col("h").isNotNull())
                .groupBy("column_name", "h").agg(F.sum("counter").alias("counter")))
    estimate = F.col("counter") + F.lit(error / 2) * F.col("n")
    threshold = F.lit((support + support / 2) / 2) * F.col("n")
    found = (counters.join(totals, "column_name").where(estimate >= threshold)
             .select("column_name", "h", estimate.cast("double").alias("approx_count")))
    # Bounded by the threshold: no column can have more than 1 / (0.75 * support) such values.
    texts = (long_values(df, names).where(F.col("value").isNotNull())
             .withColumn("h", F.xxhash64("value"))
             .join(F.broadcast(found.select("column_name", "h")), ["column_name", "h"], "left_semi")
             .select("column_name", "h", "value").distinct())
    return texts.join(found, ["column_name", "h"]).select("column_name", "value", "approx_count")


def approx_quantiles(df: DataFrame, columns: list[str], probabilities: list[float],
                     accuracy: int = 10_000) -> DataFrame:
    """``(column_name, p, approx_value)`` with rank error at most ``1/accuracy``."""
    wide = df.agg(*[F.percentile_approx(col(c).cast("double"), probabilities, accuracy).alias(f"q_{i}")
                    for i, c in enumerate(columns)])
    items = []
    for i, c in enumerate(columns):
        for j, p in enumerate(probabilities):
            items.append(F.struct(F.lit(c).alias("column_name"), F.lit(p).cast("double").alias("p"),
                                  F.col(f"q_{i}").getItem(j).cast("double").alias("approx_value")))
    return wide.select(F.inline(F.array(*items)))

"""Wide rows: drop them by what a narrow table says of them, and hand few of them to Python at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conform.plans.output import materialize, output_dir

# Keys are broadcast up to so many, with at most three more numbers each.
BROADCAST_KEYS = 2_000_000

# Rows with a whole text or a set of its shingles that Python gets at once. Spark's own default, for
# narrow rows, would take some 40 MB of such rows, which both sides of every task hold more than once.
WIDE_ROWS = 500


def few(keys: DataFrame) -> DataFrame:
    """Keys to broadcast if they are within the bound, else to shuffle."""
    return F.broadcast(keys) if keys.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS else keys


def without(docs: DataFrame, key: Column, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``key`` isn't in the one column of ``dropped``.

    The key is an expression over the rows, such as a hash of the text, so a wide
    row needn't pass through Python only to be kept.
    """
    return docs.join(few(dropped), key == dropped[dropped.columns[0]], "left_anti")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a folder of this run and read back; its wide rows go through Python in small batches."""
    spark, setting = df.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, min(WIDE_ROWS, int(before)) if int(before) > 0 else WIDE_ROWS)
    try:
        return materialize(df, output_dir(spark, name))
    finally:
        spark.conf.set(setting, before)

"""Where jobs write: a caller-given folder, else the session's checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names shared storage every executor
can reach, so job outputs and lineage cuts go there rather than to any
machine-local folder; without it, the SQL warehouse folder is used.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared folder for job outputs and lineage cuts.

    ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context) when configured; otherwise a ``_conform`` folder under the SQL
    warehouse, which a cluster also keeps on shared storage. The context's
    checkpoint folder is pointed there when it has none, so
    ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_conform"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def output_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """``out_dir`` if given, else a fresh folder for this run under the checkpoint root."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{checkpoint_root(spark)}/conform/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet and read it back, cutting the lineage."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def attempt_name() -> str:
    """A folder name unique to this write attempt that sorts by time."""
    return f"attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def newest_attempts(spark: SparkSession, path: str, key: str) -> DataFrame | None:
    """Rows of ``path/<key>=<k>/attempt=<a>`` keeping, per ``k``, the newest attempt.

    Writers never replace a folder: a repeated batch writes a new attempt,
    and readers take the latest one, so a replay is idempotent without
    deleting anything.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    table = read_parquet_or_none(spark, path)
    if table is None:
        return None
    newest = F.max("attempt").over(Window.partitionBy(key))
    return table.withColumn("_newest", newest).where(F.col("attempt") == F.col("_newest")).drop("_newest", "attempt")

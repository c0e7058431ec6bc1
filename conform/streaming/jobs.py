"""Structured Streaming versions of the conform jobs.

Sources are landing tables read as file streams; every query keeps a
checkpoint, so a stopped query restarted on the same checkpoint continues
where it stopped. Sinks are Parquet: the file sink commits each batch
through its metadata log (exactly once); ``foreachBatch`` sinks write one
folder per batch id and attempt, and readers take each batch's newest
attempt, so a replayed batch is idempotent and nothing is deleted.
Each job runs until all available input is processed (``availableNow``)
and returns the sink read back as a batch ``DataFrame``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conform.operators.clean import keep_predicate
from conform.operators.ordered import latest_per_key
from conform.operators.profile import long_values
from conform.plans.batches import conform_files
from conform.plans.output import attempt_name, newest_attempts, output_dir, read_parquet_or_none
from conform.plans.pipeline import conform_rows
from conform.plans.products import ORDER
from conform.sources.tables import CATALOGUE_COLUMNS, PEOPLE_COLUMNS, load_spec, read_table


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A landing table as a file stream with the table's declared schema.

    The stream reads ``<name>.parquet``, be it a file or a folder of part files,
    and what is later landed in that folder or beside it as ``<name>*.parquet``
    (for example ``catalogue-2026-07-01.parquet``).
    """
    schema = read_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}*.parquet")


def run_to_end(query_builder, checkpoint: str):
    """Start a query on ``checkpoint``, process all available input, wait for it to stop."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def stream_conform_append(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean and map catalogue rows by spec 2 as they stream in; append to a Parquet sink."""
    base = output_dir(spark, "stream_conform_append", out_dir)
    _, rules = load_spec(spark, tables_dir, 2)
    rows = stream_table(spark, tables_dir, "catalogue")
    mapped = conform_rows(rows, rules, CATALOGUE_COLUMNS, keep=["source_file", "modified_at"])
    run_to_end(mapped.writeStream.format("parquet").option("path", f"{base}/sink").outputMode("append"),
               f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/sink")


def _latest_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest version ``path/v=<n>/attempt=<a>`` written by a batch (newest attempt)."""
    table = read_parquet_or_none(spark, path)
    if table is None:
        return None
    newest = table.agg(F.max(F.struct("v", "attempt"))).first()[0]
    return table.where((F.col("v") == newest.v) & (F.col("attempt") == newest.attempt)).drop("v", "attempt")


def stream_running_profile(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running value counts of the spec-2 catalogue columns, published after every batch.

    The counts live in the query's state store (checkpointed); each batch
    emits the keys it changed, which are merged into the published table.
    """
    base = output_dir(spark, "stream_running_profile", out_dir)
    _, rules = load_spec(spark, tables_dir, 2)
    names = [r.name for r in rules]
    mapped = conform_rows(stream_table(spark, tables_dir, "catalogue"), rules, CATALOGUE_COLUMNS)
    counts = (long_values(mapped, names).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("value_count")))
    published = f"{base}/published"

    def publish(batch: DataFrame, batch_id: int) -> None:
        current = _latest_version(spark, published)
        merged = batch if current is None else current.join(
            batch.select("column_name", "value"), ["column_name", "value"], "left_anti").unionByName(batch)
        merged.write.parquet(f"{published}/v={batch_id:09d}/{attempt_name()}")

    run_to_end(counts.writeStream.outputMode("update").foreachBatch(publish), f"{base}/checkpoint")
    return _latest_version(spark, published)


def stream_dedupe_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deliver each distinct people row once; seen rows are kept in checkpointed state."""
    base = output_dir(spark, "stream_dedupe_rows", out_dir)
    rows = stream_table(spark, tables_dir, "people").dropDuplicates([*PEOPLE_COLUMNS, "source_file"])
    run_to_end(rows.writeStream.format("parquet").option("path", f"{base}/sink").outputMode("append"),
               f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/sink")


LATEST_COLUMNS = ["product_id", "regular_price", "stock", "in_stock", "modified_at"]


def stream_latest_per_product(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep a product table current from streamed exports; the newer change wins.

    Each batch is reduced to its latest row per product and merged with the
    stored table by ``(modified_at, arrived_at, source_file)``, so rows that
    arrive late never replace newer state.
    """
    base = output_dir(spark, "stream_latest_per_product", out_dir)
    _, rules = load_spec(spark, tables_dir, 4)
    arrivals = read_table(spark, tables_dir, "file_manifest").select(
        F.col("file_name").alias("source_file"), "arrived_at")
    mapped = (conform_rows(stream_table(spark, tables_dir, "catalogue"), rules, CATALOGUE_COLUMNS,
                           keep=["source_file", "modified_at"])
              .where(F.col("product_id").isNotNull())
              .join(arrivals, "source_file", "left"))
    payload = ["regular_price", "stock", "in_stock"]
    table = f"{base}/products"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        incoming = batch.select("product_id", *ORDER, *payload)
        current = _latest_version(spark, table)
        both = incoming if current is None else current.select("product_id", *ORDER, *payload).unionByName(incoming)
        latest_per_key(both, ["product_id"], ORDER, payload).write.parquet(
            f"{table}/v={batch_id:09d}/{attempt_name()}")

    run_to_end(mapped.writeStream.foreachBatch(upsert), f"{base}/checkpoint")
    return _latest_version(spark, table).select(*LATEST_COLUMNS)


def stream_hourly_counts_watermark(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                   lateness: str = "1 day") -> DataFrame:
    """Cleaned catalogue rows per hour of ``modified_at``, each hour closed after the watermark.

    Rows older than the watermark (latest ``modified_at`` seen minus
    ``lateness``) when they arrive are dropped; an hour is emitted once the
    watermark passes its end, so hours within ``lateness`` of the newest
    row stay open.
    """
    base = output_dir(spark, "stream_hourly_counts_watermark", out_dir)
    rows = stream_table(spark, tables_dir, "catalogue")
    cleaned = rows.where(keep_predicate(rows, CATALOGUE_COLUMNS))
    hourly = (cleaned.withWatermark("modified_at", lateness)
              .groupBy(F.window("modified_at", "1 hour").alias("hour"))
              .agg(F.count(F.lit(1)).alias("rows"))
              .select(F.col("hour.start").alias("hour_start"), F.col("hour.end").alias("hour_end"), "rows"))
    run_to_end(hourly.writeStream.format("parquet").option("path", f"{base}/sink").outputMode("append"),
               f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/sink")


def stream_file_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Conform each rows-file as its manifest row streams in; outcomes per file.

    The stream's checkpoint records which manifest rows were processed;
    each batch writes its mapped rows and outcomes into its own folder.
    """
    base = output_dir(spark, "stream_file_ingest", out_dir)
    manifest = stream_table(spark, tables_dir, "file_manifest").where(F.col("stored_as") == "rows")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        files = batch.select("file_name", "layout", "spec_id", "arrived_at")
        if files.isEmpty():
            return
        attempt = attempt_name()
        result = conform_files(spark, tables_dir, files, f"{base}/batches/batch={batch_id:09d}/{attempt}")
        result.write.parquet(f"{base}/outcomes/batch={batch_id:09d}/{attempt}")

    run_to_end(manifest.writeStream.foreachBatch(ingest), f"{base}/checkpoint")
    outcomes = newest_attempts(spark, f"{base}/outcomes", "batch")
    return outcomes.select("file_name", "spec_id", "status", "rows_in", "rows_kept")


__all__ = [
    "stream_conform_append",
    "stream_dedupe_rows",
    "stream_file_ingest",
    "stream_hourly_counts_watermark",
    "stream_latest_per_product",
    "stream_running_profile",
]

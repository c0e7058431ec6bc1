"""Landing jobs over raw CSV files stored line by line in ``csv_lines``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conform.plans.output import output_dir
from conform.plans.spec import check_spec
from conform.sources.csv_lines import csv_records, records_by_header, split_records
from conform.sources.tables import CATALOGUE_COLUMNS, LAYOUT_COLUMNS, PEOPLE_COLUMNS, read_table, spec_texts


def landed_records(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(headers, data records) of every file in ``csv_lines``."""
    return split_records(read_table(spark, tables_dir, "csv_lines"))


def read_landed_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed CSV file as ``(file_name, record_no, column_pos, column_name, value)``."""
    headers, data = landed_records(spark, tables_dir)
    return records_by_header(headers, data)


def csv_row_shape_check(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records whose field count differs from their header's.

    The parsed records (record 0 is the header) are written to ``parsed``
    and the bad ones to ``quarantine`` beside them.
    """
    path = output_dir(spark, "csv_row_shape_check", out_dir)
    records = csv_records(read_table(spark, tables_dir, "csv_lines"))
    records.write.parquet(f"{path}/parsed")
    parsed = spark.read.parquet(f"{path}/parsed")
    headers = parsed.where(F.col("record_no") == 0).select("file_name", F.size("fields").cast("int").alias("width"))
    shaped = parsed.where(F.col("record_no") > 0).join(headers, "file_name").select(
        "file_name", "record_no", "first_line", F.size("fields").cast("int").alias("fields"), "width")
    bad = shaped.where(F.col("fields") != F.col("width")).withColumn(
        "problem", F.when(F.col("fields") < F.col("width"), "short").otherwise("long"))
    bad.write.parquet(f"{path}/quarantine")
    return spark.read.parquet(f"{path}/quarantine")


def layout_names(layout: Column) -> Column:
    """The export header of a layout as an array literal (NULL for unknown layouts)."""
    return (F.when(layout == "people", F.array(*[F.lit(c) for c in PEOPLE_COLUMNS]))
            .when(layout == "catalogue", F.array(*[F.lit(c) for c in CATALOGUE_COLUMNS])))


def spec_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(spec_id, spec_valid, spec_sources)``: validity and source columns of every spec."""
    rows = []
    for spec_id, layout, text in spec_texts(spark, tables_dir):
        rules, _ = check_spec(text, LAYOUT_COLUMNS.get(layout, []))
        rows.append((spec_id, rules is not None, sorted({r.source for r in rules}) if rules else []))
    return spark.createDataFrame(rows, "spec_id bigint, spec_valid boolean, spec_sources array<string>")


def csv_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed CSV header against its layout and spec: missing, extra, case clashes."""
    headers, _ = landed_records(spark, tables_dir)
    manifest = read_table(spark, tables_dir, "file_manifest").select("file_name", "layout", "spec_id")
    specs = F.broadcast(spec_summary(spark, tables_dir))
    rows = headers.join(manifest, "file_name", "left").join(specs, "spec_id", "left")
    expected = layout_names(F.col("layout"))
    names = F.col("names")
    missing = F.filter(expected, lambda x: ~F.array_contains(names, x))
    extra = F.filter(names, lambda x: ~F.coalesce(F.array_contains(expected, x), F.lit(False)))
    clash = F.size(F.array_distinct(F.transform(names, F.lower))) < F.size(names)
    spec_fits = F.coalesce(F.col("spec_valid"), F.lit(False)) & (F.size(F.array_except("spec_sources", names)) == 0)
    loadable = (F.coalesce(F.size(missing), F.lit(1)) == 0) & ~clash & spec_fits
    return rows.select("file_name", "layout", missing.alias("missing"), extra.alias("extra"),
                       clash.alias("case_clash"), F.coalesce(loadable, F.lit(False)).alias("loadable"))


def landing_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> dict[str, DataFrame]:
    """Write accepted landed files as layout tables of text with ``source_file``.

    A file is accepted when its header starts with its layout's columns in
    order and has no case clash; its records keep the layout's columns and
    drop further ones. Rejected files are recorded with the reason.
    """
    headers, data = landed_records(spark, tables_dir)
    manifest = read_table(spark, tables_dir, "file_manifest").select("file_name", "layout")
    files = headers.join(manifest, "file_name", "left")
    expected = layout_names(F.col("layout"))
    prefix_ok = F.slice(F.col("names"), 1, F.size(expected)) == expected
    clash = F.size(F.array_distinct(F.transform("names", F.lower))) < F.size("names")
    reason = (F.when(expected.isNull(), "unknown layout")
              .when(~prefix_ok, "header does not start with the layout's columns")
              .when(clash, "header repeats a name ignoring case"))
    files = files.withColumn("reason", reason)
    base = output_dir(spark, "landing_csv_to_table", out_dir)
    files.where(F.col("reason").isNotNull()).select("file_name", "layout", "reason").write.parquet(f"{base}/rejected")
    accepted = files.where(F.col("reason").isNull()).select("file_name", "layout")
    out = {}
    for layout, columns in (("people", PEOPLE_COLUMNS), ("catalogue", CATALOGUE_COLUMNS)):
        records = data.join(accepted.where(F.col("layout") == layout), "file_name")
        table = records.select(*[F.get(F.col("fields"), i).alias(c) for i, c in enumerate(columns)],
                               F.col("file_name").alias("source_file"))
        table.write.parquet(f"{base}/{layout}")
        out[layout] = spark.read.parquet(f"{base}/{layout}")
    out["rejected"] = spark.read.parquet(f"{base}/rejected")
    return out


def landing_csv_to_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The people-layout rows landed from raw CSV uploads."""
    return landing_tables(spark, tables_dir, out_dir)["people"]


def record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file_name, layout, actual_rows)`` of export rows and of CSV records per file."""
    parts = []
    for layout in ("people", "catalogue"):
        parts.append(read_table(spark, tables_dir, layout).groupBy(F.col("source_file").alias("file_name"))
                     .agg(F.count(F.lit(1)).alias("actual_rows")).withColumn("layout", F.lit(layout))
                     .withColumn("stored_as", F.lit("rows")))
    _, data = landed_records(spark, tables_dir)
    lines = data.groupBy("file_name").agg(F.count(F.lit(1)).alias("actual_rows")) \
        .withColumn("layout", F.lit(None).cast("string")).withColumn("stored_as", F.lit("lines"))
    return parts[0].unionByName(parts[1]).unionByName(lines)


def manifest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared against actual record counts per landed file, plus unlisted files."""
    manifest = read_table(spark, tables_dir, "file_manifest").select("file_name", "layout", "stored_as", "declared_rows")
    counts = record_counts(spark, tables_dir)
    rows_counts = counts.where(F.col("stored_as") == "rows")
    line_counts = counts.where(F.col("stored_as") == "lines").select("file_name", F.col("actual_rows").alias("line_rows"))
    listed = (manifest
              .join(rows_counts.select("file_name", "layout", "actual_rows"), ["file_name", "layout"], "left")
              .join(line_counts, "file_name", "left"))
    actual = F.coalesce(F.when(F.col("stored_as") == "lines", F.col("line_rows")).otherwise(F.col("actual_rows")),
                        F.lit(0)).cast("bigint")
    listed = listed.select("file_name", "declared_rows", actual.alias("actual_rows"))
    verdict = (F.when(F.col("declared_rows").isNull(), "unknown")
               .when(F.col("declared_rows") == F.col("actual_rows"), "match")
               .when(F.col("actual_rows") < F.col("declared_rows"), "short")
               .otherwise("surplus"))
    unlisted = (rows_counts.groupBy("file_name").agg(F.sum("actual_rows").alias("actual_rows"))
                .join(manifest.select("file_name"), "file_name", "left_anti")
                .select("file_name", F.lit(None).cast("bigint").alias("declared_rows"),
                        F.col("actual_rows").cast("bigint").alias("actual_rows"), F.lit("unlisted").alias("verdict")))
    return listed.withColumn("verdict", verdict).unionByName(unlisted)

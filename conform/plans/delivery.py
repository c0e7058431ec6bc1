"""Cleaned and mapped exports as CSV files, one for each source file, that any CSV reader loads without loss."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conform.functions.convert import as_text
from conform.operators.clean import col
from conform.plans.output import materialize, output_dir
from conform.plans.pipeline import conform_rows
from conform.sources.tables import LAYOUT_COLUMNS, load_spec, read_table


def csv_field(text: Column) -> Column:
    """``text`` as a CSV field: NULL is empty, and only what needs quotes gets them."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text), F.lit(""))


def file_records(mapped: DataFrame, files: DataFrame, names: list[str], file: str = "source_file") -> DataFrame:
    """(file, is_header, record): a header for each different file of ``files``, and every row of ``mapped`` under its own.

    ``names`` are the columns to write. With a single column, a row that holds NULL becomes an empty line, which CSV readers skip.
    """
    types = {f.name: f.dataType for f in mapped.schema.fields}
    header = F.concat_ws(",", *[csv_field(F.lit(name)) for name in names])
    record = F.concat_ws(",", *[csv_field(as_text(col(name), types[name])) for name in names])
    headers = files.select(file).distinct().select(file, F.lit(True).alias("is_header"), header.alias("record"))
    return headers.unionByName(mapped.select(file, F.lit(False).alias("is_header"), record.alias("record")))


def write_files(records: DataFrame, path: str, keys: list[str]) -> None:
    """Write ``record`` of each group of ``keys`` as one text file in a folder of its own, headers first.

    One task writes a file, as a stream: the rows are sorted on disk where they don't fit in memory.
    """
    # Columns that may be NULL would be sorted again by the writer, which could move the headers.
    named = records.select(*[F.coalesce(key, F.lit("")).alias(key) for key in keys], "is_header", "record")
    in_order = named.repartition(*keys).sortWithinPartitions(*keys, F.desc("is_header"))
    in_order.drop("is_header").write.partitionBy(*keys).text(path)


def cleaned_csv_delivery(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the people rows by spec 1 and the catalogue rows by spec 2, one CSV file for each table and source file.

    Returns the records written, headers included. A file whose rows were all dropped holds its header alone.
    """
    base = output_dir(spark, "csv-delivery", out_dir)
    parts = []
    for table, spec_id in (("people", 1), ("catalogue", 2)):
        _, rules = load_spec(spark, tables_dir, spec_id)
        raw = read_table(spark, tables_dir, table)
        mapped = conform_rows(raw, rules, LAYOUT_COLUMNS[table], keep=["source_file"])
        records = file_records(mapped, raw, [rule.name for rule in rules])
        parts.append(records.select(F.lit(table).alias("table_name"), "source_file", "is_header", "record"))
    records = materialize(reduce(DataFrame.unionByName, parts), f"{base}/records")
    write_files(records, f"{base}/files", ["table_name", "source_file"])
    return records.select("table_name", "source_file", "record")

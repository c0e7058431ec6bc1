"""Jobs that must agree with each other on the same tables."""

from pyspark.sql import functions as F

from conform.plans import landing


def rows_of(df, drop=()):
    return sorted((tuple(r) for r in df.drop(*drop).collect()), key=repr)


def test_landed_uploads_equal_parsed_records(spark, medium, scratch):
    tables = landing.landing_tables(spark, medium, f"{scratch}/land")
    cells = landing.read_landed_csv(spark, medium)
    header = {r.file_name: r.loadable for r in landing.csv_header_check(spark, medium).collect()}
    for layout, columns in (("people", ["name", "age", "birthday", "gender"]),):
        manifest = spark.read.parquet(f"{medium}/file_manifest.parquet").where(
            (F.col("layout") == layout) & (F.col("stored_as") == "lines")).collect()
        accepted = [m.file_name for m in manifest if header.get(m.file_name)]
        wide = (cells.where(F.col("file_name").isin(accepted) & F.col("column_name").isin(columns))
                .groupBy("file_name", "record_no").pivot("column_name", columns).agg(F.first("value"))
                .select(*columns, F.col("file_name").alias("source_file")))
        assert rows_of(tables[layout]) == rows_of(wide)

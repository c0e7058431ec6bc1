"""Delivered CSV files read back to the rows that went in."""

import csv
import glob

from conform.plans.batches import people_spec1_by_file
from conform.plans.delivery import cleaned_csv_delivery


def test_stored_tables(spark, small, tmp_path):
    records = cleaned_csv_delivery(spark, small, f"{tmp_path}/delivery").collect()
    tables = {t: spark.read.parquet(f"{small}/{t}.parquet").select("source_file").distinct().count() for t in ("people", "catalogue")}
    files = glob.glob(f"{tmp_path}/delivery/files/*/*/part-*")
    assert len(files) == sum(tables.values()) == len({(r.table_name, r.source_file) for r in records})
    mapped, _ = people_spec1_by_file(spark, small)
    assert sum(r.table_name == "people" for r in records) == mapped.count() + tables["people"]

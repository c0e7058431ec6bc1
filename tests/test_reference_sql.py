"""Jobs against their reference SQL, run by DuckDB over the same tables."""

from decimal import Decimal

import duckdb
import pytest

from conform.plans import audits, batches, products

TABLES = ["people", "catalogue", "file_manifest", "mapping_specs", "csv_lines"]


def normal(value):
    import datetime as dt

    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(normal(v) for v in value)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, Decimal):
        return str(value)
    return value


def duck(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def test_change_history_matches_reference_sql(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.01"
    got = products.catalogue_change_history(spark, tables_dir, f"{scratch}/h")
    rows = sorted((tuple(normal(v) for v in r) for r in got.collect()), key=repr)
    expected = sorted((tuple(normal(v) for v in r) for r in
                       duck(tables_dir).execute(products.CATALOGUE_CHANGE_HISTORY_SQL).fetchall()), key=repr)
    assert len(rows) == len(expected)
    assert rows == expected


@pytest.mark.parametrize("job, sql", [
    (products.price_change_events, products.PRICE_CHANGE_EVENTS_SQL),
    (products.catalogue_as_of_snapshot, products.CATALOGUE_AS_OF_SNAPSHOT_SQL),
    (products.product_first_last_seen, products.PRODUCT_FIRST_LAST_SEEN_SQL),
    (audits.late_arrival_report, audits.LATE_ARRIVAL_REPORT_SQL),
    (audits.duplicate_row_report, audits.DUPLICATE_ROW_REPORT_SQL),
    (audits.numeric_column_summary, audits.NUMERIC_COLUMN_SUMMARY_SQL),
    (batches.profile_drift_between_days, audits.PROFILE_DRIFT_BETWEEN_DAYS_SQL),
], ids=["price_change_events", "catalogue_as_of_snapshot", "product_first_last_seen", "late_arrival_report",
        "duplicate_row_report", "numeric_column_summary", "profile_drift_between_days"])
def test_ordered_jobs_match_reference_sql(spark, data_root, job, sql):
    tables_dir = f"{data_root}/sf0.01"
    got = sorted((tuple(normal(v) for v in r) for r in job(spark, tables_dir).collect()), key=repr)
    expected = sorted((tuple(normal(v) for v in r) for r in duck(tables_dir).execute(sql).fetchall()), key=repr)
    assert got == expected

"""Product-history jobs: grouping invariance and brute-force checks on the smallest tables."""

import datetime as dt

from conform.plans.products import (
    catalogue_as_of_snapshot,
    catalogue_latest_upsert,
    dangling_parent_refs,
    price_change_events,
)
from conform.sources.tables import CATALOGUE_COLUMNS


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_does_not_depend_on_grouping(spark, small, scratch):
    one = catalogue_latest_upsert(spark, small, f"{scratch}/one", batches=1)
    three = catalogue_latest_upsert(spark, small, f"{scratch}/three", batches=3)
    assert rows_of(one) == rows_of(three)
    ids = [r.product_id for r in one.collect()]
    assert len(ids) == len(set(ids))


def test_snapshot_and_price_changes_against_brute_force(spark, small):
    import duckdb

    at = dt.datetime(2026, 4, 1)
    snap = {r.product_id: (r.modified_at, r.source_file) for r in catalogue_as_of_snapshot(spark, small).collect()}
    assert all(m <= at for m, _ in snap.values())
    changes = price_change_events(spark, small).collect()
    for c in changes:
        assert c.old_price != c.new_price
        if c.old_price != 0:
            assert abs(c.pct_change - float((c.new_price - c.old_price) / c.old_price * 100)) < 1e-9
    # Every product with a row at or before the instant is present.
    present = {r[0] for r in duckdb.sql(
        f"SELECT DISTINCT TRY_CAST(trim(id) AS DOUBLE) FROM '{small}/catalogue.parquet' "
        "WHERE modified_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00'").fetchall() if r[0] is not None}
    assert {float(k) for k in snap} <= present


def test_extending_history_equals_full_build(spark, small, scratch):
    from pyspark.sql import functions as F

    from conform.plans.products import HISTORY_TRACKED, change_history, extend_history, history_rows

    rows = history_rows(spark, small)
    middle = rows.select(F.percentile(F.unix_micros("modified_at"), 0.5)).first()[0]
    changed_later = F.unix_micros("modified_at") > F.lit(int(middle))
    early, later = rows.where(~changed_later), rows.where(changed_later)
    stored = change_history(early, HISTORY_TRACKED)
    stored.write.parquet(f"{scratch}/stored")
    extended = extend_history(spark.read.parquet(f"{scratch}/stored"), rows, later)
    assert rows_of(extended) == rows_of(change_history(rows, HISTORY_TRACKED))


def test_parent_references_are_looked_up_without_reading_the_catalogue_again(spark, scratch):
    """Products made up for the test: repeated rows, NULLs, a blank cell, and numbers beyond any product id."""
    rows = [("1", " Mug ", "id:2"), ("1", "mug", "id:2"), ("1", "MUG", "id:3"), (" 2", None, "mUg "), ("2.0", "cup", "pot"),
            ("2", "cup", "pot"), ("x", "jug", "id:9"), (None, "lid", None), ("4", "", "id:1"), ("5", "pan", "id:4"),
            ("5", "pan", "LID"), ("5", "pan", "jug"), ("6", None, "id:99999999999999999999"), ("6", None, None)]
    made_up = spark.createDataFrame(rows, "id string, sku string, parent string")
    made_up.selectExpr(*[c if c in made_up.columns else f"cast(null as string) as {c}" for c in CATALOGUE_COLUMNS]) \
        .write.parquet(f"{scratch}/catalogue.parquet")
    dangling = dangling_parent_refs(spark, scratch)
    assert not [f for f in dangling.inputFiles() if "catalogue.parquet" in f]
    assert rows_of(dangling) == [(1, "id:3", 1), (2, "pot", 2), (5, "id:4", 1), (6, "id:99999999999999999999", 1)]

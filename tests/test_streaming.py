"""Streaming jobs equal their batch counterparts, also across restarts with new files."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq

from conform.operators.profile import profile_columns
from conform.plans.audits import dedupe_people
from conform.plans.batches import landed_batch_conform
from conform.plans.pipeline import conform_rows
from conform.plans.products import catalogue_latest_upsert
from conform.sources.tables import CATALOGUE_COLUMNS, load_spec
from conform.streaming import jobs


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def landing_copy(small, scratch, tables):
    for t in tables:
        shutil.copy(f"{small}/{t}.parquet", f"{scratch}/{t}.parquet")
    return scratch


def test_stream_conform_and_profile_equal_batch(spark, small, scratch):
    _, rules = load_spec(spark, small, 2)
    catalogue = spark.read.parquet(f"{small}/catalogue.parquet")
    batch = conform_rows(catalogue, rules, CATALOGUE_COLUMNS, keep=["source_file", "modified_at"])
    assert rows_of(jobs.stream_conform_append(spark, small, f"{scratch}/a")) == rows_of(batch)
    expected = profile_columns(batch, [r.name for r in rules])
    assert rows_of(jobs.stream_running_profile(spark, small, f"{scratch}/p")) == rows_of(expected)


def test_stream_latest_and_ingest_equal_batch(spark, small, scratch):
    latest = jobs.stream_latest_per_product(spark, small, f"{scratch}/l")
    upsert = catalogue_latest_upsert(spark, small, f"{scratch}/u").select(*jobs.LATEST_COLUMNS)
    assert rows_of(latest) == rows_of(upsert)
    ingest = jobs.stream_file_ingest(spark, small, f"{scratch}/i")
    assert rows_of(ingest) == rows_of(landed_batch_conform(spark, small, f"{scratch}/b"))


def test_stream_dedupe_survives_restart_with_new_files(spark, small, scratch):
    tables = landing_copy(small, f"{scratch}", ["people"])
    out = f"{scratch}/out"
    jobs.stream_dedupe_rows(spark, tables, out)
    # A later file lands beside the table: repeats of earlier rows and new rows.
    people = pq.read_table(f"{small}/people.parquet")
    later = people.slice(0, 50)
    renamed = pa.array([None if n is None else f"{n} (later)" for n in later.column("name").to_pylist()])
    changed = later.set_column(0, "name", renamed)
    pq.write_table(pa.concat_tables([later, changed]), f"{tables}/people-later.parquet")
    restarted = jobs.stream_dedupe_rows(spark, tables, out)
    everything = spark.read.parquet(f"{tables}/people.parquet", f"{tables}/people-later.parquet")
    assert rows_of(restarted) == rows_of(everything.distinct())
    assert restarted.count() == restarted.distinct().count()


def test_stream_append_restart_neither_loses_nor_repeats(spark, small, scratch):
    tables = landing_copy(small, f"{scratch}", ["catalogue", "mapping_specs"])
    out = f"{scratch}/out"
    jobs.stream_conform_append(spark, tables, out)
    catalogue = pq.read_table(f"{small}/catalogue.parquet")
    pq.write_table(catalogue.slice(0, 40), f"{tables}/catalogue-later.parquet")
    again = jobs.stream_conform_append(spark, tables, out)
    _, rules = load_spec(spark, tables, 2)
    both = spark.read.parquet(f"{tables}/catalogue.parquet", f"{tables}/catalogue-later.parquet")
    expected = conform_rows(both, rules, CATALOGUE_COLUMNS, keep=["source_file", "modified_at"])
    assert rows_of(again) == rows_of(expected)


def test_dedupe_matches_batch(spark, small, scratch):
    assert rows_of(jobs.stream_dedupe_rows(spark, small, f"{scratch}/d")) == rows_of(dedupe_people(spark, small))

"""Per-file conforming, restarts and incremental profiles on the smallest tables."""

import pytest
from pyspark.sql import functions as F

from conform.plans import batches
from conform.plans.batches import (
    add_files_to_profile,
    committed_files,
    committed_mapped,
    conform_incrementally,
    file_plan,
    landed_batch_conform,
    people_spec1_by_file,
)
from conform.operators.profile import profile_columns
from conform.sources.tables import read_table


def mapped(spark, df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_restarts_equal_one_run(spark, small, scratch):
    one = landed_batch_conform(spark, small, f"{scratch}/one")
    expected = {r.file_name: (r.status, r.rows_kept) for r in one.collect()}
    base = f"{scratch}/inc"
    conform_incrementally(spark, small, base, batch_files=2, max_batches=1)
    conform_incrementally(spark, small, base, batch_files=2, max_batches=1)
    record = conform_incrementally(spark, small, base, batch_files=2)
    got = {r.file_name: (r.status, r.rows_kept) for r in record.collect()}
    assert got == expected
    assert record.count() == len(expected)
    import os

    for spec_id in (1, 2, 3, 4):
        if not os.path.exists(f"{scratch}/one/spec_{spec_id}"):
            continue
        whole = spark.read.parquet(f"{scratch}/one/spec_{spec_id}")
        assert mapped(spark, committed_mapped(spark, base, spec_id)) == mapped(spark, whole)


def test_half_written_batch_is_invisible(spark, small, scratch):
    base = f"{scratch}/inc"
    conform_incrementally(spark, small, base, batch_files=3, max_batches=1)
    # A stopped attempt: data written for batch 2 but no commit record.
    junk = spark.read.parquet(f"{small}/people.parquet").limit(5).select(
        F.col("name").alias("given_name"), F.lit(None).cast("int").alias("years"),
        F.lit(None).cast("string").alias("dob"), F.col("source_file").alias("file_name"))
    junk.write.parquet(f"{base}/batches/batch=000002/attempt=stopped/spec_1/layout=people")
    conform_incrementally(spark, small, base, batch_files=3)
    one = landed_batch_conform(spark, small, f"{scratch}/one")
    whole = spark.read.parquet(f"{scratch}/one/spec_1")
    assert mapped(spark, committed_mapped(spark, base, 1)) == mapped(spark, whole)
    assert one.count() == committed_files(spark, base).count()


def test_incremental_profile_equals_full_profile(spark, small, scratch):
    mapped, rules = people_spec1_by_file(spark, small)
    files = sorted(r.source_file for r in mapped.select("source_file").distinct().collect())
    base = f"{scratch}/profile"
    add_files_to_profile(spark, small, base, files[:1])
    merged = add_files_to_profile(spark, small, base, files[1:])
    full = profile_columns(mapped, [r.name for r in rules])
    got = sorted((r.column_name, r.value, r.value_count) for r in merged.collect())
    assert got == sorted(tuple(r) for r in full.collect())
    with pytest.raises(ValueError):
        add_files_to_profile(spark, small, base, files[:1])


def test_scorecard_against_per_file_brute_force(spark, small, scratch):
    from conform.operators.clean import drop_blank_rows
    from conform.plans.batches import file_quality_scorecard
    from conform.plans.spec import check_spec
    from conform.sources.tables import LAYOUT_COLUMNS

    card = {r.file_name: r for r in file_quality_scorecard(spark, small).collect()}
    outcomes = {r.file_name: r for r in landed_batch_conform(spark, small, f"{scratch}/one").collect()}
    specs = {r.spec_id: (r.layout, r.spec_json) for r in spark.read.parquet(f"{small}/mapping_specs.parquet").collect()}
    manifest = {r.file_name: r for r in spark.read.parquet(f"{small}/file_manifest.parquet").collect()}
    assert set(card) == {f for f, o in outcomes.items() if o.status == "ok"}
    for name, row in card.items():
        m = manifest[name]
        columns = LAYOUT_COLUMNS[m.layout]
        rules, _ = check_spec(specs[m.spec_id][1], columns)
        table = spark.read.parquet(f"{small}/{m.layout}.parquet").where(F.col("source_file") == name)
        rows = table.collect()
        kept = drop_blank_rows(table, columns)
        mapped = [tuple(r) for r in conform_rows_for(kept, rules).collect()]
        sources = [tuple(r[x.source] for x in rules) for r in kept.collect()]
        failures = sum(1 for s, o in zip(sources, mapped) for a, b in zip(s, o) if a is not None and b is None)
        nulls = sum(1 for o in mapped for b in o if b is None)
        assert row.rows_in == len(rows) == outcomes[name].rows_in
        assert row.rows_in - row.blank_dropped == outcomes[name].rows_kept == len(sources)
        assert row.repeat_rows == len(rows) - len({tuple(r) for r in rows})
        assert (row.cast_failures, row.null_cells) == (failures, nulls)


def conform_rows_for(kept, rules):
    from conform.operators.mapping import apply_mapping

    return apply_mapping(kept, rules)


def test_quarantine_and_cleaned_rows_give_the_input(spark, small, scratch):
    from conform.plans.audits import blank_rows_quarantined

    quarantined = blank_rows_quarantined(spark, small, f"{scratch}/q")
    for table in ("people", "catalogue"):
        cleaned = spark.read.parquet(f"{scratch}/q/cleaned/{table}").count()
        dropped = quarantined.where(F.col("table_name") == table).count()
        assert cleaned + dropped == spark.read.parquet(f"{small}/{table}.parquet").count()
    assert quarantined.where(F.size("blank_columns") == 0).count() == 0


def test_files_without_a_usable_spec_are_rejected(spark, small):
    """Made-up manifest rows: no spec, a spec that isn't stored, an unknown and a missing layout."""
    rows = [("a", "people", 1), ("b", "people", None), ("c", "people", 999), ("d", "stock", 1), ("e", None, 1)]
    planned, _ = file_plan(spark, small, spark.createDataFrame(rows, "file_name string, layout string, spec_id bigint"))
    got = {r.file_name: (r.status, r.reason is None) for r in planned.collect()}
    assert got == {"a": ("ok", True), **dict.fromkeys("bcde", ("rejected", False))}


def test_batches_grow_with_the_number_of_files(spark, small, scratch):
    """A made-up manifest of 400 files, none of which has rows: the first of at most eight batches takes 50."""
    for name in ("people", "catalogue", "mapping_specs"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    one = spark.read.parquet(f"{small}/file_manifest.parquet").where("stored_as = 'rows'").limit(1)
    files = one.drop("file_name").crossJoin(spark.range(400).select(F.format_string("made-up-%03d", "id").alias("file_name")))
    files.write.parquet(f"{scratch}/file_manifest.parquet")
    record = conform_incrementally(spark, scratch, f"{scratch}/inc", max_batches=1)
    assert sorted(r.file_name for r in record.collect()) == [f"made-up-{i:03d}" for i in range(50)]


def test_a_run_of_many_batches_scans_each_layout_once(spark, small, scratch, monkeypatch):
    read = []
    monkeypatch.setattr(batches, "read_table", lambda *args: read.append(args[2]) or read_table(*args))
    record = conform_incrementally(spark, small, scratch, batch_files=1)
    assert record.select("batch_id").distinct().count() == record.count() > 1
    assert (read.count("people"), read.count("catalogue")) == (1, 1)


def test_names_listed_twice(spark, small, scratch):
    """Made-up manifest rows: copies in one batch are all recorded, one that a later batch would get isn't."""
    for name in ("people", "catalogue", "mapping_specs"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    one = spark.read.parquet(f"{small}/file_manifest.parquet").where("stored_as = 'rows'").limit(1).drop("file_name", "arrived_at")
    names = spark.createDataFrame(list(enumerate("aabbcdc")), "day int, file_name string")
    arrived = F.timestamp_seconds(F.col("day") * 86400).alias("arrived_at")
    one.crossJoin(names.select("file_name", arrived)).write.parquet(f"{scratch}/file_manifest.parquet")
    record = conform_incrementally(spark, scratch, f"{scratch}/inc", batch_files=3)
    assert sorted((r.batch_id, r.file_name) for r in record.collect()) == [(1, "a"), (1, "a"), (1, "b"), (2, "c"), (2, "c"), (2, "d")]

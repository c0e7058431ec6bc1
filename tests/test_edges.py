"""Edges of conversions, spec checks, counts, restarts and tables of several part files."""

import os

import pytest
from pyspark.sql import functions as F

from conform.operators.mapping import convert
from conform.operators.profile import distinct_counts
from conform.plans.batches import committed_files, conform_incrementally, landed_batch_conform
from conform.plans.spec import SpecError, parse_spec
from conform.streaming.jobs import stream_dedupe_rows, stream_table


@pytest.mark.parametrize("end", ["\x85", "\u2028", "\u2029"])
def test_line_separators_are_not_white_space(spark, end):
    rule = '[{"existing_col_name": "c", "new_data_type": "%s"%s}]'
    rows = spark.createDataFrame([("12" + end,), ("12 ",)], "c string")
    for kind, more in (("integer", ""), ("double", ""), ("decimal", ', "size": "4", "precision": "1"')):
        (made,) = parse_spec(rule % (kind, more), ["c"])
        got = [r[0] for r in rows.select(convert(F.col("c"), made)).collect()]
        assert got[0] is None and got[1] == 12


def test_negative_precision_is_refused():
    with pytest.raises(SpecError):
        parse_spec('[{"existing_col_name": "c", "new_data_type": "decimal", "size": 4, "precision": -1}]', ["c"])


def test_instants_an_hour_apart_in_autumn_are_two(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.range(2).select(F.timestamp_seconds(F.lit(1762061400) + F.col("id") * 3600).alias("t"))
        assert distinct_counts(rows).first().unique_values == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_stop_while_the_record_is_written_leaves_the_run_restartable(spark, small, scratch):
    os.makedirs(f"{scratch}/out/commits/batch=000001/attempt=stopped/_temporary/0")
    conform_incrementally(spark, small, f"{scratch}/out", batch_files=5, max_batches=1)
    os.makedirs(f"{scratch}/out/commits/batch=000002/attempt=stopped/_temporary/0")
    record = conform_incrementally(spark, small, f"{scratch}/out", batch_files=500)
    whole = landed_batch_conform(spark, small, f"{scratch}/whole")
    columns = ["file_name", "status", "rows_in", "rows_kept"]
    assert sorted(record.select(*columns).collect()) == sorted(whole.select(*columns).collect())
    assert committed_files(spark, f"{scratch}/out").count() == whole.count()


def test_streams_read_tables_of_several_part_files(spark, small, scratch):
    people = spark.read.parquet(f"{small}/people.parquet")
    people.repartition(3).write.parquet(f"{scratch}/people.parquet")
    query = stream_table(spark, scratch, "people").writeStream.format("memory").queryName("seen").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("seen").count() == people.count()
    assert stream_dedupe_rows(spark, scratch, f"{scratch}/out").count() == people.distinct().count()

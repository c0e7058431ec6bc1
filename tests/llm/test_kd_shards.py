"""Laws of the shards: nearly equal sizes, every row once, slots without gaps."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from conform.llm.kd_shards import document_shards, shard_rows


@pytest.mark.parametrize("shards", [1, 2, 7, 24])
def test_sizes_and_slots(spark, shards):
    rng = random.Random(shards)
    rows = [(i, rng.choice([1, 5, 9, 40]), rng.choice([None, 1.0, 1.0, 1.0, rng.random() * 1e6]), i % 3, "own") for i in range(3000)]
    rows += [(5, 7, None, 1, "own")] * 3
    frame = spark.createDataFrame(rows, "id int, size int, x double, y int, Shard string")
    got = shard_rows(frame, F.col("size"), "id", {"x": F.col("x"), "y": F.col("y")}, F.crc32(F.col("id").cast("string"))).collect() \
        if shards == 24 else shard_rows(frame, F.col("size"), "id", {"x": F.col("x")}, F.lit(0), shards).collect()
    assert sorted(r.id for r in got) == sorted(r[0] for r in rows)
    sizes = [0] * shards
    slots = [[] for _ in range(shards)]
    for r in got:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    assert max(sizes) - min(sizes) <= 2 * 40 * 6


def test_stored_documents(spark, medium):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{medium}/documents.parquet").collect()}
    got = document_shards(spark, medium).collect()
    assert {r.doc_id for r in got} == set(texts)
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id].encode()) + 8, zlib.crc32(texts[r.doc_id].encode())) for r in got)
    sizes = [sum(r.size for r in got if r.shard == s) for s in range(24)]
    assert max(sizes) - min(sizes) < 2 * max(r.size for r in got)


def test_few_rows_and_none(spark):
    frame = spark.createDataFrame([(1, 5), (None, 5), (2, None)], "id int, size int")
    place = (F.coalesce("size", F.lit(0)), "id", {"size": F.col("size")}, F.lit(0))
    got = shard_rows(frame, *place).collect()
    assert len(got) == 3 and all(0 <= r.shard < 24 for r in got)
    assert shard_rows(frame.where("false"), *place).collect() == []

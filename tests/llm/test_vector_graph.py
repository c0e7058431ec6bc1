"""Recall against brute force, exact scores and order, and vectors that take no part."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from conform.llm.vector_graph import embedding_neighbours, nearest


def brute_force(ids, vectors, queries, k):
    out = {}
    for q in queries:
        scores = vectors.astype(np.float64) @ vectors[ids == q][0].astype(np.float64)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        out[int(q)] = [(int(ids[i]), scores[i]) for i in order]
    return out


def recall(got, expected):
    found = {}
    for r in got:
        found.setdefault(r.query_id, []).append(r)
    assert set(found) == set(expected)
    for q, rows in found.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(expected[q]) + 1))
        assert [(-r.score, r.vec_id) for r in rows] == sorted((-r.score, r.vec_id) for r in rows)
    return np.mean([len({r.vec_id for r in found[q]} & {i for i, _ in expected[q]}) / len(expected[q]) for q in expected])


@pytest.mark.parametrize("shard_vectors", [900, 10_000])
def test_recall_with_lengths_and_copies(spark, shard_vectors):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 24))
    vectors = (centres[rng.integers(0, 12, 2500)] + 0.4 * rng.normal(size=(2500, 24))).astype(np.float32)
    vectors *= rng.uniform(0.5, 2, (2500, 1)).astype(np.float32)
    vectors[100:160] = vectors[7]
    frame = spark.createDataFrame([(i, v.tolist(), "own") for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>, rank string")
    got = nearest(frame, F.col("vec_id") % 20 == 0, shard_vectors=shard_vectors).collect()
    expected = brute_force(np.arange(2500), vectors, range(0, 2500, 20), 20)
    assert recall(got, expected) >= 0.95
    assert {r.vec_id for r in got if r.query_id == 120} == {i for i, _ in expected[120]}


def test_many_copies(spark):
    """Each task sends only the few smallest ids of equal vectors, and the neighbours are still exact."""
    vectors = np.array([[1.0, 2.0] if i % 3 else [i / 900, 1.0] for i in range(900)], np.float32)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>")
    found = nearest(frame, F.col("vec_id") % 20 == 0, k=5)
    assert recall(found.collect(), brute_force(np.arange(900), vectors, range(0, 900, 20), 5)) == 1
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"WindowGroupLimit \[\S*vector#", plan)


def test_unusable_vectors_and_few_rows(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.0, 0.0]), (3, None), (4, [1.0, None]), (20, [float("nan"), 1.0]), (6, [2.0, 0.0]), (7, [1.0]), (8, [])]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in nearest(frame, F.col("vec_id") % 20 == 0).collect())
    assert got == [(0, 1, 6, 2.0), (0, 2, 1, 0.5)]
    assert nearest(frame.where("false"), F.lit(True)).collect() == []


def test_stored_embeddings(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").select("vec_id", "embedding").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], np.float32)
    got = embedding_neighbours(spark, f"{data_root}/sf0.1").collect()
    assert recall(got, brute_force(ids, vectors, ids[ids % 20 == 0], 20)) >= 0.9

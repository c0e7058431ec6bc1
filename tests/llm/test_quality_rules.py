"""Held-out accuracy of the rules, and their expression against the rules themselves."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from conform.llm.quality_rules import STATISTICS, document_quality, fit_rules, keep_good, text_statistics


def test_statistics(spark):
    docs = spark.createDataFrame([(1, "AB ab!! é ab\n"), (2, None), (3, ""), (4, "  ")], "doc_id int, text string")
    got = {r.doc_id: r.stats for r in text_statistics(docs).collect()}
    assert got[1].word_count == 4 and got[1].upper_share == pytest.approx(2 / 14) and got[1].shout_share == pytest.approx(2 / 14)
    assert got[1].marked_share == 0.25 and got[1].distinct_share == 1 and got[1].word_bytes == pytest.approx(10 / 4)
    assert set(got[2]) == set(got[3]) == {0.0} and got[4].space_share == 1


def test_expression_equals_rules(spark):
    rng = np.random.default_rng(1)
    x = rng.random((400, len(STATISTICS)))
    y = ((x[:, 0] > 0.6) & (x[:, 3] <= 0.5)).astype(float)
    model = fit_rules(x, y)
    frame = spark.createDataFrame([tuple(map(float, r)) for r in x], STATISTICS).select(F.struct("*").alias("stats"))
    got = np.array([r[0] for r in frame.select(model.score()).collect()])
    assert ((got > 0.5) == y).mean() > 0.97
    odds = [model.bias + sum(r.weight for r in model.rules if all(
        (row[STATISTICS.index(n)] > t) == above for n, t, above in r.tests)) for row in x]
    assert np.allclose(got, 1 / (1 + np.exp(-np.array(odds))))


def test_held_out_accuracy(spark, data_root):
    sf = f"{data_root}/sf0.1"
    scored = document_quality(spark, sf).join(spark.read.parquet(f"{sf}/labels.parquet"), "doc_id").where("held_out").collect()
    right = [r.predicted == r.quality for r in scored]
    assert len(right) > 300 and np.mean(right) > 0.95


def test_without_labels_all_stay(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, None, "y")], "doc_id int, text string, stats string")
    labels = spark.createDataFrame([], "doc_id int, quality int")
    assert sorted(map(tuple, keep_good(docs, labels).collect())) == [(1, "a b", "x"), (2, None, "y")]
    assert keep_good(docs.where("false"), labels).collect() == []

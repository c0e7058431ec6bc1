"""The whole pipeline on stored documents."""

import os

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from conform.llm.byte_pairs import Vocabulary
from conform.llm.decontaminate import find_passages
from conform.llm.jaccard_join import join_similar


def test_pipeline(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    out = corpus_pipeline.run(spark, medium)
    assert out.columns == [*docs.columns, "token_ids"]
    rows = out.collect()
    vocabulary = Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    assert 0.5 * docs.count() < len(rows) < docs.count()
    for r in rows[:50]:
        assert r.n_chars == len(r.text) and vocabulary.encode(pa.array([r.text]))[0].as_py() == r.token_ids
    assert not any("@" in r.text and ".example.com" in r.text for r in rows)
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{medium}/labels.parquet").collect()}
    known = [labels[r.doc_id] for r in rows if r.doc_id in labels]
    assert sum(known) / len(known) > 0.97
    benchmark = spark.read.parquet(f"{medium}/benchmark.parquet")
    assert find_passages(out, benchmark).where("n_hit > 0").count() == 0


def test_each_class_keeps_one(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, medium)
    classes = join_similar(docs).select("component_id").distinct().count()
    assert kept.count() == classes and kept.columns == docs.columns


def test_short_benchmark_items_cost_nothing(spark, scratch):
    """Made-up items: an answer of one word, and a question long enough to tell a leak."""
    question = "which of these twelve rivers flows north through the old town today"
    spark.createDataFrame([(1, "Yes"), (2, question), (3, None)], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "He said yes, twice.", "a"), (2, f"Quiz: {question}?", "b"), (3, "Nothing.", "c"), (4, None, "d")],
                                 "doc_id int, text string, n_words string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(1, "He said yes, twice.", "a"), (3, "Nothing.", "c"), (4, None, "d")]


def test_columns_with_clashing_names_pass_through(spark, small):
    """Made-up columns, named as those that the stages add."""
    own = {"stats": "s", "spans": "p", "decoded": "d", "items": "i", "row": "r"}
    docs = spark.read.parquet(f"{small}/documents.parquet").limit(20).withColumns({name: F.lit(v) for name, v in own.items()})
    docs = spark.createDataFrame(docs.collect(), docs.schema)
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs.withColumn("token_ids", F.lit("t")) if name == "token_ids" else docs, small)
        assert docs.columns == [*before.columns, *(["token_ids"] if name == "token_ids" else [])]
        rows = docs.collect()
        assert rows and all(r[c] == v for r in rows for c, v in own.items())
        assert stage(spark, before.where("false"), small).collect() == []
    assert all(isinstance(r.token_ids, list) and r.text is not None for r in rows)

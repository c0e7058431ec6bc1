"""From raw documents to clean token ids, in stages that are each written as Parquet.

Each stage is a function of the session, the documents that its predecessor kept and the
folder of tables. All but the last return documents with the columns that came in.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conform.llm.byte_pairs import Vocabulary, decode, encode
from conform.llm.decontaminate import drop_leaks
from conform.llm.jaccard_join import keep_one_of_each
from conform.llm.personal_data import find_personal_data, mask_personal_data
from conform.llm.quality_rules import keep_good
from conform.llm.words import numbered
from conform.plans.output import materialize, output_dir
from conform.sources.tables import read_table


def reject_poor_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text scores well by rules learnt from the labelled ones."""
    return keep_good(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no ten words in a row of any benchmark item."""
    return drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mask_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    rows = numbered(docs, "text", "n_chars")
    masked = mask_personal_data(find_personal_data(rows))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*rows.columns).toDF(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with ``token_ids``, in place of any column of that name; ``text`` is what these decode to."""
    vocabulary = Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = docs.drop(*[c for c in docs.columns if c.lower() == "token_ids"])
    rows = numbered(docs, "text")
    decoded = decode(encode(rows, vocabulary).drop("text"), vocabulary)
    return decoded.withColumn("text", F.decode("decoded", "UTF-8")).select(*rows.columns, "token_ids").toDF(*docs.columns, "token_ids")


STAGES = [
    ("quality", reject_poor_texts),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", mask_private_data),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the stored documents through all stages."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), output_dir(spark, f"corpus-{name}"))
    return docs

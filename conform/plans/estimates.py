"""Estimating and learning jobs: sketches, samples, similarity, classification, anomaly scores."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conform.functions.text import value_shape
from conform.operators.approx import approx_distinct, approx_quantiles, heavy_hitters
from conform.operators.clean import col, drop_blank_rows
from conform.operators.profile import profile_columns
from conform.plans.audits import catalogue_spec4
from conform.plans.output import checkpoint_root, materialize, output_dir
from conform.plans.pipeline import conform_rows
from conform.plans.products import category_label, latest_products
from conform.sources.tables import CATALOGUE_COLUMNS, load_spec, read_table

QUANTILE_PROBABILITIES = [0.01, 0.25, 0.5, 0.75, 0.99]


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct values of every catalogue export column."""
    return approx_distinct(read_table(spark, tables_dir, "catalogue"), CATALOGUE_COLUMNS)


def approx_top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values holding at least 1 % of a catalogue export column, from bounded summaries."""
    checkpoint_root(spark)
    return heavy_hitters(read_table(spark, tables_dir, "catalogue"), CATALOGUE_COLUMNS)


def approx_numeric_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of spec 4's prices, length and stock."""
    mapped = catalogue_spec4(spark, tables_dir)
    return approx_quantiles(mapped, ["regular_price", "sale_price", "length_in", "stock"], QUANTILE_PROBABILITIES)


def sampled_profile(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Spec-2 value frequencies estimated from a Bernoulli row sample."""
    _, rules = load_spec(spark, tables_dir, 2)
    mapped = conform_rows(read_table(spark, tables_dir, "catalogue"), rules, CATALOGUE_COLUMNS)
    sample = mapped.sample(withReplacement=False, fraction=fraction, seed=seed)
    freq = profile_columns(sample, [r.name for r in rules])
    return freq.select("column_name", "value", (F.col("value_count") / F.lit(fraction)).cast("double").alias("est_count"))


def near_duplicate_descriptions(spark: SparkSession, tables_dir: str, min_similarity: float = 0.7) -> DataFrame:
    """Pairs of products whose latest descriptions share most word 3-shingles.

    Candidates come from banded MinHash locality-sensitive hashing; each
    candidate's exact Jaccard index is computed on the shingle sets and
    pairs under ``min_similarity`` are dropped.
    """
    from conform.operators.similarity import near_duplicate_pairs

    checkpoint_root(spark)
    latest = latest_products(spark, tables_dir, ["description"]).where(F.col("description").isNotNull())
    docs = latest.select(F.col("product_id").alias("doc_id"), F.col("description").alias("text"))
    return near_duplicate_pairs(docs, min_similarity)


def category_classifier(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        seed: int = 42) -> DataFrame:
    """Learn the top category from a product's name and description; fill it in where missing.

    A TF-IDF + multinomial naive Bayes pipeline is trained on 80 % of the
    labelled products, scored on the held-out 20 %, refitted on all labelled
    products, stored with its label set, and applied to unlabelled ones.
    Descriptions are long and mostly generic prose, which would swamp the
    names. So a description's weights are scaled to a sum of 1: in all, it counts
    for no more than a word of the name.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import IDF, HashingTF, IndexToString, Normalizer, RegexTokenizer, StringIndexer, VectorAssembler

    base = output_dir(spark, "category_classifier", out_dir)
    latest = latest_products(spark, tables_dir, ["name", "description", "categories"])
    docs = latest.select(
        "product_id",
        category_label(F.col("categories")).alias("label_text"),
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("name", "description")],
    ).checkpoint()
    labelled = docs.where(F.col("label_text").isNotNull())
    unlabelled = docs.where(F.col("label_text").isNull())
    indexer = StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="keep")
    stages = [
        indexer,
        *[stage for c in ("name", "description") for stage in (
            RegexTokenizer(inputCol=c, outputCol=f"{c}_tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
            HashingTF(inputCol=f"{c}_tokens", outputCol=f"{c}_tf", numFeatures=1 << 18),
            IDF(inputCol=f"{c}_tf", outputCol=f"{c}_weights"))],
        Normalizer(inputCol="description_weights", outputCol="description_share", p=1.0),
        VectorAssembler(inputCols=["name_weights", "description_share"], outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0),
    ]
    train, held_out = labelled.randomSplit([0.8, 0.2], seed=seed)
    scored = Pipeline(stages=stages).fit(train).transform(held_out)
    accuracy = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    model = Pipeline(stages=stages).fit(labelled)
    model.write().save(f"{base}/model")
    labels = model.stages[0].labelsArray[0]
    spark.createDataFrame([(json.dumps({"held_out_accuracy": accuracy, "labels": list(labels), "seed": seed}),)],
                          "summary string").coalesce(1).write.text(f"{base}/summary")
    predicted = IndexToString(inputCol="prediction", outputCol="predicted", labels=list(labels)).transform(
        model.transform(unlabelled.withColumn("label_text", F.lit(labels[0]))))
    from pyspark.ml.functions import vector_to_array

    return predicted.select("product_id", "predicted",
                            F.array_max(vector_to_array("probability")).cast("double").alias("confidence"))


# A column's shapes of at least this share of the rows are broadcast: at most 1,000 for each column.
COMMON_SHARE = 0.001


def row_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rarity score of every distinct cleaned catalogue row, from the shapes of all its values."""
    cleaned = drop_blank_rows(read_table(spark, tables_dir, "catalogue"), CATALOGUE_COLUMNS)
    rows = (cleaned.groupBy(*[col(c) for c in cleaned.columns]).agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("row_key", F.xxhash64(*[col(c) for c in cleaned.columns])))
    return shape_surprise(rows, CATALOGUE_COLUMNS, ["source_file", "id", "modified_at"])


def shape_surprise(rows: DataFrame, columns: list[str], carry: list[str]) -> DataFrame:
    """``carry``, ``copies``, ``score`` and ``rarest_column`` of each of ``rows`` (row_key, copies, ...).

    Each value (NULL included) is reduced to its shape; a row's score is the sum over
    ``columns`` of ``-ln(share of rows with that shape in that column)``, so rows
    in rare formats score high. ``rarest_column`` is the column whose shape surprises most
    beyond that column's mean, so free text, where nearly every shape is rare, seldom takes it.
    """
    spark = rows.sparkSession
    shapes = [F.xxhash64(value_shape(col(c))).alias(f"_{i}") for i, c in enumerate(columns)]
    names = F.create_map(*[F.lit(x) for i, c in enumerate(columns) for x in (f"_{i}", c)])
    shaped = materialize(rows.select("row_key", "copies", F.struct(*carry).alias("carried"), *shapes), output_dir(spark, "row-shapes"))
    long = shaped.unpivot(["row_key"], [f"_{i}" for i in range(len(columns))], "column", "shape")
    counted = shaped.unpivot(["copies"], [f"_{i}" for i in range(len(columns))], "column", "shape")
    total = shaped.agg(F.sum("copies")).first()[0] or 1
    shares = counted.groupBy("column", "shape").agg((F.sum("copies") / total).alias("share"))
    shares = materialize(shares.withColumn("surprise", -F.log("share")), output_dir(spark, "shape-shares"))
    means = shares.groupBy("column").agg(F.sum(F.col("share") * F.col("surprise")).alias("mean"))
    shares = shares.join(F.broadcast(means), "column").withColumn("excess", F.col("surprise") - F.col("mean"))

    # Frequent shapes would crowd one task of a shuffle, so only rows with rare ones are shuffled by shape.
    common = F.broadcast(shares.where(F.col("share") >= COMMON_SHARE))
    rare = shares.where(F.col("share") < COMMON_SHARE)
    found = long.join(common, ["column", "shape"]).unionByName(
        long.join(common.select("column", "shape"), ["column", "shape"], "left_anti").join(rare, ["column", "shape"]))
    scores = found.groupBy("row_key").agg(F.sum("surprise").alias("score"), F.max_by("column", "excess").alias("rarest"))
    return shaped.select("row_key", "copies", "carried").join(scores, "row_key").select(
        "carried.*", "copies", "score", names[F.col("rarest")].alias("rarest_column"))

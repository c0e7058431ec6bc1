"""Near-duplicate texts by word shingles and MinHash locality-sensitive hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def word_shingles(words: Column, size: int = 3) -> Column:
    """Distinct runs of ``size`` consecutive ``words``, of which there must be as many.

    ``words`` should be a column, not an expression: it is read several times, and each
    time would split the text again. The runs come from ``size`` shifted slices zipped together.
    """
    count = F.size(words) - (size - 1)
    shifted = [F.slice(words, k + 1, count) for k in range(size)]
    return F.array_distinct(F.transform(F.arrays_zip(*shifted), lambda z: F.concat_ws(" ", *[z[str(k)] for k in range(size)])))


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``(doc_id, shingles)`` of the documents ``(doc_id, text)`` with three words or more."""
    # These are found without splitting texts, so that each is split only once.
    long_enough = F.lower("text").rlike(r"[\p{L}\p{N}][^\p{L}\p{N}]+[\p{L}\p{N}]+[^\p{L}\p{N}]+[\p{L}\p{N}]")
    words = docs.where(long_enough).select("doc_id", _words(F.col("text")).alias("words"))
    return words.select("doc_id", word_shingles(F.col("words")).alias("shingles"))


def near_duplicate_pairs(docs: DataFrame, min_similarity: float = 0.7, bands: int = 8,
                         rows_per_band: int = 4) -> DataFrame:
    """``(id_a, id_b, similarity)`` for documents ``(doc_id, text)`` whose shingle sets are similar.

    Each shingle set gets ``bands * rows_per_band`` MinHash values (Spark
    ML's ``MinHashLSH``). Two documents become candidates when all values of
    at least one band agree, which happens with probability
    ``1 - (1 - J^rows_per_band)^bands`` for Jaccard index ``J``: about 98.5 %
    at J = 0.8 with the defaults, but about 6 % at J = 0.3, so shared
    boilerplate does not flood the join. Candidates meet in a shuffle join on
    ``(band, band key)``; the reported similarity is the exact Jaccard index
    of the two shingle sets, and pairs under ``min_similarity`` are dropped.
    Documents under three words have no shingles and take no part.
    """
    from pyspark.ml.feature import HashingTF, MinHashLSH
    from pyspark.ml.functions import vector_to_array

    sets = shingle_sets(docs)
    featurized = HashingTF(inputCol="shingles", outputCol="features", numFeatures=1 << 22, binary=True).transform(sets)
    model = MinHashLSH(inputCol="features", outputCol="hashes", numHashTables=bands * rows_per_band, seed=7)
    hashed = model.fit(featurized).transform(featurized)
    values = F.transform("hashes", lambda v: vector_to_array(v)[0])
    signed = hashed.select("doc_id", "shingles", values.alias("minhash")).checkpoint()
    keys = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.struct(
        b.alias("band"), F.xxhash64(F.slice("minhash", b * rows_per_band + 1, rows_per_band)).alias("key")))
    banded = signed.select("doc_id", F.inline(keys))
    left = banded.select(F.col("doc_id").alias("id_a"), "band", "key")
    right = banded.select(F.col("doc_id").alias("id_b"), "band", "key")
    candidates = (left.join(right, ["band", "key"]).where(F.col("id_a") < F.col("id_b"))
                  .select("id_a", "id_b").distinct())
    a = signed.select(F.col("doc_id").alias("id_a"), F.col("shingles").alias("sa"))
    b = signed.select(F.col("doc_id").alias("id_b"), F.col("shingles").alias("sb"))
    scored = candidates.join(a, "id_a").join(b, "id_b")
    similarity = F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))
    return (scored.select("id_a", "id_b", similarity.cast("double").alias("similarity"))
            .where(F.col("similarity") >= min_similarity))

"""Suggest a frequent spelling for rare words that are one typing slip away from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def suggest_spellings(words: DataFrame, factor: int = 10) -> DataFrame:
    """(word, rows, suggestion, suggestion_rows) for ``words`` (word, rows), each word in one row.

    A slip adds, removes or replaces one character, or swaps two neighbours. Each kind is an
    equality of keys: two words differ in one character when they are equal without it, and
    a longer word is a slip of what remains of it without one character. Only the most
    frequent word of each key can be suggested, so an aggregate finds it and no pairs
    of words are made. Of several suggestions the one with the most rows wins, then the smallest by code point. A
    word is only corrected to one with at least ``factor`` times its rows. Null and empty words get none.
    """
    words = words.where("word <> ''").select("word", F.col("rows").cast("bigint").alias("rows"))
    cut = words.select("word", "rows", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("at"))
    before, after = F.expr("substring(word, 1, at - 1)"), F.expr("substring(word, at + 1)")
    cut = cut.select("word", "rows", "at", F.concat(before, after).alias("rest"),
                     F.concat(before, F.expr("substring(word, at + 1, 1)"), F.expr("substring(word, at, 1)"),
                              F.expr("substring(word, at + 2)")).alias("swapped"))

    def keyed(df: DataFrame, *keys: tuple[str, str, str]) -> DataFrame:
        found = [F.struct(F.lit(kind).alias("kind"), F.col(text).alias("text"), F.expr(at).alias("at")) for kind, text, at in keys]
        return df.select("word", "rows", F.inline(F.array(*found)))

    offered = keyed(words, ("same", "word", "0")).union(keyed(cut, ("replaced", "rest", "at"), ("longer", "rest", "0")))
    offered = offered.where(F.col("rows") >= factor).groupBy("kind", "text", "at").agg(
        F.min(F.struct((-F.col("rows")).alias("order"), F.col("word").alias("suggestion"))).alias("best"))
    asked = keyed(words, ("longer", "word", "0")).union(
        keyed(cut, ("replaced", "rest", "at"), ("same", "rest", "0"), ("same", "swapped", "0")))
    found = asked.join(offered, ["kind", "text", "at"]).where(-F.col("best.order") >= factor * F.col("rows"))
    return found.groupBy("word", "rows").agg(F.min("best").alias("best")).select(
        "word", "rows", "best.suggestion", (-F.col("best.order")).alias("suggestion_rows"))

"""Corrections that exports could take over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conform.functions.text import normalize_text
from conform.operators.clean import drop_blank_rows
from conform.operators.spelling import suggest_spellings
from conform.plans.output import materialize, output_dir
from conform.sources.tables import PEOPLE_COLUMNS, read_table


def misspelt_name_words(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Words of people's names that look like slips of a word with at least ten times their rows.

    Names count without regard to case, Unicode form and white space; a row counts once for each
    different word of its name. The words and their rows are written to ``out_dir``.
    """
    people = drop_blank_rows(read_table(spark, tables_dir, "people"), PEOPLE_COLUMNS)
    names = people.where("name is not null").groupBy("name").agg(F.count("*").alias("rows"))
    words = names.select(F.explode(F.array_distinct(F.split(normalize_text("name"), "[ ,]+"))).alias("word"), "rows")
    counted = words.where("word <> ''").groupBy("word").agg(F.sum("rows").alias("rows"))
    return suggest_spellings(materialize(counted, output_dir(spark, "name-words", out_dir)))

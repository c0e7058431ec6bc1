"""People rows that can be shared: no names, and nobody alone with their birth date and gender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conform.operators.clean import col, drop_blank_rows
from conform.operators.mapping import rule_column
from conform.plans.output import materialize, output_dir
from conform.sources.tables import PEOPLE_COLUMNS, load_spec, read_table

# A released group covers at least so many different names.
LEAST_NAMES = 5

# How birth dates are told, finest first; the last level tells nothing.
LEVELS = ["yyyy-MM-dd", "yyyy-MM", "yyyy", None]


def release_anonymously(people: DataFrame, least: int = LEAST_NAMES) -> tuple[DataFrame, DataFrame]:
    """(released rows, withheld rows) from (name, gender, born): text, text and a date.

    Rows are grouped by birth and gender, NULLs with NULLs, level by level. A group of at least ``least``
    different names is released whole, as (birth, gender); the other rows go on to the next level, and
    what the last one leaves is withheld, as (name, gender, born). Repeated rows count each in the output, and
    a NULL name as none. Rows that are alike are handled once with their number, so a level costs one
    small aggregate.
    """
    spark = people.sparkSession
    left = people.groupBy("name", "gender", "born").agg(F.count(F.lit(1)).alias("n"))
    left = materialize(left, output_dir(spark, "people-alike"))
    released = None
    for level in LEVELS:
        birth = F.date_format("born", level) if level else F.lit(None).cast("string")
        told = left.withColumn("birth", birth)
        groups = told.select("birth", "gender", "name").distinct().groupBy("birth", "gender").agg((F.count("name") >= least).alias("enough"))
        groups = groups.toDF("group_birth", "group_gender", "enough")
        same = F.col("birth").eqNullSafe(F.col("group_birth")) & F.col("gender").eqNullSafe(F.col("group_gender"))
        judged = materialize(told.join(groups, same).select("name", "gender", "born", "n", "birth", "enough"), output_dir(spark, "people-judged"))
        enough = judged.where("enough").select("birth", "gender", "n")
        released = enough if released is None else released.unionByName(enough)
        left = judged.where("not enough").select("name", "gender", "born", "n")
    return _repeated(released), _repeated(left)


def _repeated(rows: DataFrame) -> DataFrame:
    """Each row ``n`` times, made in steps so that no large array stands in one row."""
    step = 1 << 16
    begun = rows.withColumn("_before", F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(step))))
    return begun.withColumn("_one", F.explode(F.sequence(F.lit(1), F.least(F.lit(step), F.col("n") - F.col("_before"))))).drop("n", "_before", "_one")


def people_anonymous_release(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned people rows that may be shared, and beside them how many were withheld."""
    base = output_dir(spark, "people-release", out_dir)
    _, rules = load_spec(spark, tables_dir, 1)
    by_source = {rule.source: rule for rule in rules}
    trimmed = lambda c: F.lower(F.regexp_replace(c, r"\A[\x00-\x20]+|[\x00-\x20]+\z", ""))
    birthday = by_source["birthday"]
    people = drop_blank_rows(read_table(spark, tables_dir, "people"), PEOPLE_COLUMNS).select(
        rule_column(by_source["name"]), rule_column(birthday), F.col("gender").alias("_gender"))
    people = people.select(trimmed(col(by_source["name"].name)).alias("name"), trimmed(F.col("_gender")).alias("gender"),
                           F.try_to_date(col(birthday.name), birthday.fmt).alias("born"))
    released, withheld = release_anonymously(people)
    released = materialize(released, f"{base}/released")
    withheld.agg(F.count(F.lit(1)).alias("withheld_rows")).write.parquet(f"{base}/withheld")
    return released

"""Physical plans of the central operators: one scan, no needless shuffles, no Python."""

import contextlib
import io

from conform.operators.clean import drop_blank_rows
from conform.operators.profile import profile_columns
from conform.operators.similarity import shingle_sets
from conform.sources.tables import CATALOGUE_COLUMNS


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_profile_is_one_scan_one_exchange(spark, medium):
    catalogue = spark.read.parquet(f"{medium}/catalogue.parquet")
    plan = plan_of(profile_columns(drop_blank_rows(catalogue, CATALOGUE_COLUMNS), CATALOGUE_COLUMNS))
    tree = plan.split("\n\n")[0]
    assert tree.count("Scan parquet") == 1
    assert tree.count("Exchange") == 1
    assert "Expand" in tree
    assert "EvalPython" not in plan


def test_mapping_prunes_columns_and_pushes_filters(spark, medium):
    people = spark.read.parquet(f"{medium}/people.parquet")
    plan = plan_of(people.where(people.source_file.isNotNull()).select("name"))
    assert "ReadSchema: struct<name:string,source_file:string>" in plan
    assert "PushedFilters: [IsNotNull(source_file)]" in plan


def test_texts_are_split_once_for_shingles(spark):
    plan = plan_of(shingle_sets(spark.createDataFrame([(1, "one two three")], "doc_id long, text string")))
    assert plan.count("regexp_extract_all(") == 1

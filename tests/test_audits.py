"""Audits of made-up rows against results written by hand."""

from conform.operators.quality import length_stats
from conform.plans.audits import cast_failures, date_violations, decimal_classes, infer_types, normalized_counts, person_duplicate_groups
from conform.plans.estimates import shape_surprise
from conform.plans.spec import Rule


def rows_of(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_cast_failures_reads_its_input_once(spark, scratch):
    spark.createDataFrame([("1", "x"), ("one", "2.5"), ("one", None), (None, "x")], "a string, b string").write.parquet(f"{scratch}/t")
    rules = [Rule("a", "n", "integer"), Rule("a", "text"), Rule("b", "d", "decimal", 4, 1), Rule("b", "whole", "integer")]
    found = cast_failures(spark.read.parquet(f"{scratch}/t"), rules)
    assert rows_of(found, "column_name", "source_text", "failures") == [("d", "x", 2), ("n", "one", 2), ("whole", "x", 2)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1


def test_infer_types(spark):
    rows = [("1", "7", "1.5", "31-12-2020", "a"), ("0", "3000000000", "2", "01-01-2021", "1"), (None, " ", None, None, None)]
    found = infer_types(spark.createDataFrame(rows, "b string, n string, d string, day string, s string"), ["b", "n", "d", "day", "s"])
    assert rows_of(found, "column_name", "suggested_type", "n_values") == [
        ("b", "boolean", 2), ("d", "decimal", 2), ("day", "date", 2), ("n", "bigint", 2), ("s", "string", 2)]


def test_normalized_counts_merge_spellings(spark):
    found = normalized_counts(spark.createDataFrame([("Ann  Lee",), (" ann lee",), ("ann lee",), ("ann lee",), ("Bo",)], "name string"), ["name"])
    assert rows_of(found, "value", "value_count", "variants") == [("ann lee", 4, 3), ("bo", 1, 1)]


def test_decimal_classes(spark):
    df = spark.createDataFrame([("1.5",), ("-123.4",), ("99999",), ("none",), (None,)], "price string")
    found = decimal_classes(df, [(2, Rule("price", "cost", "decimal", 3, 1))])
    assert rows_of(found, "column_name", "class", "rows", "max_abs") == [
        ("cost", "not_a_number", 1, None), ("cost", "ok", 1, None), ("cost", "overflow", 2, 99999.0)]


def test_date_violations(spark):
    df = spark.createDataFrame([("31-12-2020",), ("2020-12-31",), ("2020-11-30",), ("2020-11-30",), ("soon",), (None,)], "born string")
    found = date_violations(df, 1, Rule("born", "dob", "date", fmt="dd-MM-yyyy"))
    assert rows_of(found, "shape", "violations", "distinct_values", "example") == [
        ("9999-99-99", 3, 2, "2020-11-30"), ("aaaa", 1, 1, "soon")]


def test_person_duplicate_groups(spark, scratch):
    """People made up for the test."""
    people = [("Lee, Ann", "30", "01-02-1990", "f", "a.csv"), ("ann  lee", "30", "1990-02-01", "f", "b.csv"),
              ("ann  lee", "31", "1990-02-01", "f", "b.csv"), ("Ann Lee", "30", "02-02-1990", "f", "a.csv"), ("Bo Ek", "9", "soon", "m", "a.csv")]
    spark.createDataFrame(people, "name string, age string, birthday string, gender string, source_file string").write.parquet(f"{scratch}/people.parquet")
    found = person_duplicate_groups(spark, scratch)
    assert [(r.norm_name, str(r.birth_date), r.rows, r.variants, r.files) for r in found.collect()] == [("ann lee", "1990-02-01", 3, 2, 2)]


def test_a_rare_format_in_any_column_raises_the_score(spark):
    usual = [(i, 1, i, "12", "some text", None) for i in range(40)]
    odd = [(100, 1, 100, "1x", "some text", None), (101, 1, 101, "12", "SOME!", None), (102, 1, 102, "12", "some text", "!")]
    rows = spark.createDataFrame(usual + odd, "row_key long, copies long, id int, a string, b string, c string")
    found = {r.id: r for r in shape_surprise(rows, ["a", "b", "c"], ["id"]).collect()}
    assert len(found) == 43 and [found[i].rarest_column for i in (100, 101, 102)] == ["a", "b", "c"]
    assert min(found[i].score for i in (100, 101, 102)) > max(found[i].score for i in range(40))
    assert shape_surprise(rows.where("false"), ["a"], ["id"]).count() == 0


def test_length_stats_count_code_points(spark):
    found = length_stats(spark.createDataFrame([("ab",), ("häß",), ("",), (None,)], "v string"), ["v"]).first().asDict()
    assert found["min_len"] == 0 and found["max_len"] == 3

"""Spelling suggestions against a comparison of all pairs of made-up words."""

import random

from conform.operators.spelling import suggest_spellings
from conform.plans.repairs import misspelt_name_words


def one_slip(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) == 1:
        return any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    differ = [i for i in range(len(a)) if a[i] != b[i]] if len(a) == len(b) else []
    return len(differ) == 1 or (len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] + a[differ[1]] == b[differ[1]] + b[differ[0]])


def test_equals_all_pairs(spark):
    rng = random.Random(3)
    words = {"".join(rng.choice("abé😀") for _ in range(rng.randint(1, 5))): rng.choice([1, 2, 9, 10, 20, 100, 300]) for _ in range(250)}
    words["b" * 300] = 1
    words["b" * 299] = 10
    frame = spark.createDataFrame([*words.items(), (None, 5), ("", 500)], "word string, rows int")
    expected = set()
    for word, rows in words.items():
        better = [(-n, other) for other, n in words.items() if n >= 10 * rows and one_slip(word, other)]
        if better:
            expected.add((word, rows, min(better)[1], -min(better)[0]))
    assert {tuple(r) for r in suggest_spellings(frame).collect()} == expected
    assert suggest_spellings(frame.where("false")).count() == 0


def test_names(spark, scratch):
    """Made-up people: case, order, white space and repeated words of a name make no difference."""
    rows = [("Smith, Anna",)] * 6 + [(" anna  SMITH Anna",)] * 4 + [("Anna Smiht",), (None,), ("Bo, ",), (" ",)]
    people = spark.createDataFrame(rows, "name string").selectExpr("name", "'30' as age", "'01-01-1990' as birthday", "'f' as gender", "'a.csv' as source_file")
    people.write.parquet(f"{scratch}/people.parquet")
    assert [tuple(r) for r in misspelt_name_words(spark, scratch, f"{scratch}/words").collect()] == [("smiht", 1, "smith", 10)]

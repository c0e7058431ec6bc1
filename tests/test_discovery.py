"""Dependencies and references between columns against brute force, on made-up and stored rows."""

import random
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from conform.operators import dependencies
from conform.operators.dependencies import column_dependencies
from conform.plans.discovery import SHARED_VALUES_SQL, foreign_key_candidates

NARROW = ["file_manifest", "mapping_specs", "people"]


def fewest_violations(rows, i, j):
    """(rows with a determinant, rows that must go) by counting each determinant's dependents."""
    groups = defaultdict(Counter)
    for row in rows:
        if row[i] is not None:
            groups[row[i]][row[j]] += 1
    sizes = [sum(g.values()) for g in groups.values()]
    return sum(sizes), sum(sizes) - sum(max(g.values()) for g in groups.values())


@pytest.mark.parametrize("frequent", [0.001, 0.02, 0.1, 1.0])
@pytest.mark.parametrize("block_rows", [50, 32_768])
def test_dependencies_of_made_up_rows(spark, monkeypatch, block_rows, frequent):
    """Made-up columns: a key, one that repeats, a derived, a nearly derived, a constant, a random and an empty one."""
    monkeypatch.setattr(dependencies, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(dependencies, "FREQUENT", frequent)
    rng, rows = random.Random(6), []
    for n in range(400):
        group = rng.choice([None, *range(30)] + [7] * 15)
        derived = None if group is None else f"g{group % 5}"
        rows.append((n, group, derived, derived if rng.random() < 0.95 else "odd", "same", rng.choice(["a", "A", " a", None]), None))
    rows += rows[:5]
    names = ["key", "a.b", "derived", "nearly", "constant", "random", "empty"]
    types = ["int", "int", "string", "string", "string", "string", "string"]
    df = spark.createDataFrame(rows, ", ".join(f"`{n}` {t}" for n, t in zip(names, types)))
    got = {(r.determinant, r.dependent): (r["rows"], r.violations, r.strength) for r in column_dependencies(df).collect()}
    assert len(got) == 42
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            if i != j:
                n, violations = fewest_violations(rows, i, j)
                assert got[a, b] == (n, violations, 1 - violations / n if n else None), (a, b)


def test_tasks_hand_on_little_more_than_the_rows():
    """Made-up rows of 200 products, each in 50 exports, with 20 columns that follow from the product."""
    product = np.random.default_rng(4).integers(-(2**62), 2**62, (20, 200))
    block = np.repeat(product, 50, axis=1)
    frequent = [np.array([dependencies.NULL])] * 20
    sent = [*dependencies._deal(block, frequent, dict.fromkeys(range(20), 4)),
            *dependencies._frequent_pairs(block, frequent, [(i, j) for i in range(20) for j in range(i)])]
    # One row for each pair of values and of columns would be 20 * 19 * 200 * 28 bytes.
    assert sum(b.nbytes for b in sent) < block.nbytes


def test_dependencies_without_rows(spark):
    got = column_dependencies(spark.createDataFrame([], "a int, b string")).collect()
    assert sorted(tuple(r) for r in got) == [("a", "b", 0, 0, None), ("b", "a", 0, 0, None)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_references_equal_a_join_of_all_columns(spark, data_root, tables):
    db = duckdb.connect()
    for name in NARROW:
        db.sql(f"CREATE VIEW {name} AS SELECT * FROM '{data_root}/{tables}/{name}.parquet'")
    expected = sorted(db.sql(SHARED_VALUES_SQL).fetchall())
    got = sorted(tuple(r) for r in foreign_key_candidates(spark, f"{data_root}/{tables}", NARROW).collect())
    assert got == expected and len(got) > 5


def test_long_texts_refer_to_each_other(spark, scratch):
    """Made-up tables whose columns share one text longer than a digest."""
    long = "x" * 5000
    spark.createDataFrame([(long, 1), (long, 2), ("y", 2), (None, None)], "a string, n int").write.parquet(f"{scratch}/one.parquet")
    spark.createDataFrame([(long,), (long + "x",), ("2",)], "b string").write.parquet(f"{scratch}/two.parquet")
    got = {tuple(r) for r in foreign_key_candidates(spark, scratch, ["one", "two"]).collect()}
    assert got == {("one", "a", "two", "b", 2, 1, 0.5, True), ("two", "b", "one", "a", 3, 1, 1 / 3, False),
                   ("one", "n", "two", "b", 2, 1, 0.5, True), ("two", "b", "one", "n", 3, 1, 1 / 3, False)}

"""Bounded-error estimates against exact counts on made-up rows with a hot value."""

import random

from conform.operators.approx import approx_distinct, approx_quantiles, heavy_hitters


def test_heavy_hitters_bounds(spark):
    rng = random.Random(3)
    values = ["hot"] * 3000 + ["warm"] * 150 + ["rare"] * 30 + [f"v{rng.randint(0, 5000)}" for _ in range(6820)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "c string").repartition(5)
    got = {r.value: r.approx_count for r in heavy_hitters(df, ["c"]).collect()}
    n = len(values)
    exact = {v: values.count(v) for v in set(values)}
    for v, c in exact.items():
        if c >= 0.01 * n:
            assert v in got
        if c < 0.005 * n:
            assert v not in got
    for v, est in got.items():
        assert abs(est - exact[v]) <= 0.001 * n


def test_approx_distinct_and_quantiles(spark):
    df = spark.createDataFrame([(str(i % 700), float(i)) for i in range(5000)], "c string, x double")
    est = approx_distinct(df, ["c"]).first().approx_unique
    assert abs(est - 700) <= 0.05 * 700
    rows = {r.p: r.approx_value for r in approx_quantiles(df, ["x"], [0.25, 0.5]).collect()}
    assert abs(rows[0.5] - 2500) <= 50 and abs(rows[0.25] - 1250) <= 50

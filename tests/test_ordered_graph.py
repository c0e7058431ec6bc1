"""Skew-safe ordered helpers and link walks against brute force on small made-up rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from conform.operators.graph import follow_parents, transitive_members
from conform.operators.ordered import lag_in_order, latest_per_key, running_count_in_order


def history(spark):
    rng = random.Random(5)
    base = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(400):
        key = 1 if i % 3 else rng.randint(2, 6)  # key 1 is hot
        rows.append((key, base + dt.timedelta(hours=rng.randint(0, 24 * 20)), f"f{i:04d}",
                     rng.choice(["a", "b", None])))
    return spark.createDataFrame(rows, "k long, ts timestamp, src string, v string"), rows


def test_lag_and_running_count(spark):
    df, rows = history(spark)
    lagged = lag_in_order(df, ["k"], ["ts", "src"], ["v"], F.to_date("ts"))
    flagged = lagged.withColumn("chg", ~(F.col("has_prev") & F.col("v").eqNullSafe(F.col("prev_v"))))
    numbered = running_count_in_order(flagged, ["k"], ["ts", "src"], "chg", "n")
    got = {r.src: (r.has_prev, r.prev_v, r.n) for r in numbered.collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        count = 0
        for i, r in enumerate(seq):
            prev = seq[i - 1][3] if i else None
            changed = i == 0 or prev != r[3]
            count += changed
            expected[r[2]] = (i > 0, prev, count)
    assert got == expected


def test_latest_per_key(spark):
    df, rows = history(spark)
    got = {r.k: r.src for r in latest_per_key(df, ["k"], ["ts", "src"], ["v"]).collect()}
    expected = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2])):
        expected[r[0]] = r[2]
    assert got == expected


def test_follow_parents(spark):
    # 1 -> 2 -> 3 (root); 4 -> 5 -> 4 (cycle); 6 -> unresolvable; 7 -> 6; 8 -> 8.
    links = spark.createDataFrame([
        (1, True, 2), (2, True, 3), (3, False, None), (4, True, 5), (5, True, 4),
        (6, True, None), (7, True, 6), (8, True, 8), (9, False, None),
    ], "node long, has_parent boolean, target long")
    got = {r.product_id: (r.root_id, r.depth, r.status) for r in follow_parents(links).collect()}
    assert got == {
        1: (3, 2, "root"), 2: (3, 1, "root"), 4: (None, 2, "cycle"), 5: (None, 2, "cycle"),
        6: (None, 0, "dangling"), 7: (None, 1, "dangling"), 8: (None, 1, "cycle"),
    }


def test_transitive_members(spark):
    edges = [(1, 2), (1, 3), (2, 4), (4, 1), (5, 6), (3, 3)]
    got = {(r.group_id, r.member_id): r.min_depth for r in
           transitive_members(spark.createDataFrame(edges, "group_id long, member_id long")).collect()}
    adjacency = {}
    for g, m in edges:
        adjacency.setdefault(g, set()).add(m)
    expected = {}
    for g in adjacency:
        frontier, depth, seen = {g}, 0, {}
        while frontier:
            depth += 1
            nxt = {m for n in frontier for m in adjacency.get(n, ())}
            nxt = {m for m in nxt if (g, m) not in seen}
            for m in nxt:
                seen[(g, m)] = depth
            frontier = nxt
        expected.update(seen)
    assert got == expected

"""Runs of repeated words against a search through all periods."""

import hashlib
import random

import numpy as np

from conform.llm.periodic_runs import find_runs, maximal_runs, run_digests


def all_runs(symbols, least):
    """(start, length, period) of every run, by comparing the symbols at every distance."""
    found, n = {}, len(symbols)
    for period in range(1, n // 2 + 1):
        start = 0
        for end in range(period, n + 1):
            if end == n or symbols[end] != symbols[end - period]:
                if end - start >= max(least, 2 * period):
                    found.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted(((s, length, p) for (s, length), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up(rng):
    """Symbols made up for the test; half of them repeat a few others."""
    if rng.random() < 0.5:
        return rng.choices(range(rng.randint(1, 4)), k=rng.randint(0, 60))
    return rng.choices(range(3), k=rng.randint(0, 9)) + rng.choices(range(3), k=rng.randint(1, 9)) * rng.randint(1, 7) + rng.choices(range(3), k=3)


def test_runs_equal_a_search_through_all_periods():
    rng = random.Random(1)
    for _ in range(1500):
        symbols, least = made_up(rng), rng.choice([2, 5, 12])
        got = [tuple(r) for r in maximal_runs(np.array(symbols, np.int64), least).tolist()]
        assert got == all_runs(symbols, least), symbols


def test_texts(spark):
    rng = random.Random(2)
    texts = [" ".join("w%d" % s for s in made_up(rng)) for _ in range(150)]
    # Made up: nothing to split, odd white space, and a text far longer than a block that is one run.
    texts += [None, "", " \t\n", "Ja ja\tJa ja\n" * 9, "x " * 400_000 + "y", texts[0]]
    docs = spark.createDataFrame([(i % 50, t, "own", 1) for i, t in enumerate(texts)], "doc_id int, text string, Runs string, collapsed int")
    got = find_runs(docs).collect()
    assert len(got) == len(texts)
    for row in got:
        words = (row.text or "").replace(" ", "_").split()
        runs = [(0, 400_000, 1)] if len(words) > 100_000 else all_runs(words, 12)
        assert [tuple(r) for r in row.runs] == runs
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed.replace(" ", "_") == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_digests(spark):
    # Made up: two runs of equal length, of which the first counts, and a text without any.
    rows = [(1, "a b " * 6 + "x y z " + "c " * 12, 0), (2, "a b c", 0), (3, None, 0)]
    one, two, three = run_digests(spark.createDataFrame(rows, "doc_id int, text string, n_runs int")).orderBy("doc_id").collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(one) == (1, 2, 0, 12, 2, 6000, digest("0,12,2\n15,12,1\n"), digest("a b x y z c"))
    assert tuple(two) == (2, 0, None, None, None, None, digest(""), digest("a b c"))
    assert tuple(three) == (3, 0, None, None, None, None, digest(""), digest(""))


def test_no_rows(spark):
    assert run_digests(spark.createDataFrame([], "doc_id int, text string")).collect() == []

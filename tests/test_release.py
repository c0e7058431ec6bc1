"""Anonymous releases: every group covers enough names, and no row is coarser than it must be."""

import random
from collections import Counter, defaultdict
from datetime import date

from conform.operators.clean import drop_blank_rows
from conform.plans.release import people_anonymous_release, release_anonymously
from conform.sources.tables import PEOPLE_COLUMNS


def plain_release(rows, least):
    released = []
    for size in (10, 7, 4, 0):
        groups = defaultdict(list)
        for name, gender, born in rows:
            groups[str(born)[:size] if born and size else None, gender].append((name, gender, born))
        rows = []
        for key, members in groups.items():
            if len({m[0] for m in members} - {None}) >= least:
                released += [key] * len(members)
            else:
                rows += members
    return Counter(released), Counter(rows)


def test_made_up_people(spark):
    """Made-up people, a third of them the same one and some without a name, a gender or a birth date."""
    rng = random.Random(8)
    rows = [(rng.choice(["ann", "bo", "cy", "di", None]), rng.choice(["f", "m", "m", None]),
             rng.choice([None, date(rng.choice([1990, 1990, 2001]), rng.randint(1, 3), rng.randint(1, 3))])) for _ in range(300)]
    rows += [("ann", "x", date(1980, 1, 1))] * 150 + [("eve", "y", None)]
    people = spark.createDataFrame(rows, "name string, gender string, born date")
    released, withheld = release_anonymously(people, least=3)
    expected, left = plain_release(rows, 3)
    assert Counter(tuple(r) for r in released.collect()) == expected
    assert Counter(tuple(r) for r in withheld.collect()) == left and left["ann", "x", date(1980, 1, 1)] == 150
    assert [df.count() for df in release_anonymously(people.where("false"))] == [0, 0]


def test_stored_people(spark, medium, scratch):
    released = people_anonymous_release(spark, medium, scratch)
    kept = drop_blank_rows(spark.read.parquet(f"{medium}/people.parquet"), PEOPLE_COLUMNS).count()
    assert released.count() + spark.read.parquet(f"{scratch}/withheld").first().withheld_rows == kept
    assert released.columns == ["birth", "gender"]
    assert {len(r.birth) if r.birth else 0 for r in released.distinct().collect()} <= {0, 4, 7, 10}

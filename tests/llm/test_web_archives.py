"""Replica audits against a comparison record by record."""

from pyspark.sql import functions as F

from conform.llm.web_archives import archive_records, compare_replicas


def test_records_follow_one_another(spark):
    pages = spark.createDataFrame([(1, "u", "<p>é</p>"), (2, None, None), (2, None, None), (1500, "v", "x"), (3, "w", "")],
                                  "page_id int, url string, html string")
    rows = sorted(archive_records(pages).collect(), key=lambda r: (r.archive, r.offset))
    assert [r.page_id for r in rows] == [1, 2, 2, 3, 1500]
    at = {}
    for r in rows:
        assert r.offset == at.get(r.archive, 0) and bytes(r.record).startswith(b"WARC/1.0\r\n")
        at[r.archive] = r.offset + len(r.record)


def test_damage_is_found_and_nothing_else(spark):
    """The damaged bytes are made up for the test."""
    rows = [(a, o * 700, b"page %d %d" % (a, o)) for a in range(5) for o in range(400)]
    one = spark.createDataFrame(rows, "archive int, offset int, record binary")
    hurt = {(0, 0): "changed", (2, 700): "missing", (4, 399 * 700): "changed"}
    other = [(a, o, b"?" if hurt.get((a, o)) == "changed" else r) for a, o, r in rows if hurt.get((a, o)) != "missing"]
    other.append((9, 5, None))
    got = compare_replicas(one, spark.createDataFrame(other, one.schema)).collect()
    assert {(r.archive, r.offset): r.state for r in got} == hurt | {(9, 5): "extra"}
    assert compare_replicas(one, one.orderBy(F.rand(1))).collect() == []


def test_repeated_and_no_records(spark):
    one = spark.createDataFrame([(0, 0, b"a"), (0, 0, b"a")], "archive int, offset int, record binary")
    assert [tuple(r) for r in compare_replicas(one, one.limit(1)).collect()] == [(0, 0, "changed")]
    assert [tuple(r) for r in compare_replicas(one.limit(1), one.where("false")).collect()] == [(0, 0, "missing")]
    assert compare_replicas(one.where("false"), one.where("false")).collect() == []


def test_any_ids(spark):
    """Made-up pages with null, negative and repeated ids, and two that are changed."""
    ids = [None, None, -1, -1, -2500, 0, 7, 7, 10**10]
    pages = spark.createDataFrame([(i, "u", f"page {n}", 0) for n, i in enumerate(ids)], "page_id long, url string, html string, archive int")
    records = archive_records(pages)
    assert records.count() == len(ids)
    assert compare_replicas(records, records).collect() == []
    hurt = records.withColumn("record", F.when(F.col("page_id").isNull() & (F.col("offset") == 0) | (F.col("page_id") == -2500), F.lit(b"?"))
                              .otherwise(F.col("record")))
    assert {tuple(r) for r in compare_replicas(records, hurt).collect()} == {(None, 0, "changed"), (-3, 0, "changed")}

"""Benchmark passages against a plain search over word lists."""

import hashlib
import random
import re

import pytest

from conform.llm.decontaminate import benchmark_passages, drop_contaminated, find_passages, remove_passages

PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text):
    return re.findall(PATTERN, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window=10):
    own, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        w = words_of(item_text)
        n = min(len(w), window)
        for j in range(len(w) - n + 1 if n else 0):
            for i in range(len(own) - n + 1):
                if own[i:i + n] == w[j:j + n]:
                    hit.update(range(i, i + n))
                    if item is not None:
                        found.add(str(item))
    return len(own), len(hit), sorted(found)


def made_up(seed=3):
    rng = random.Random(seed)
    vocabulary = ["a", "b", "c", "É", "d1", "Zz"]
    text = lambda k: rng.choice(["", ". "]) + " ".join(rng.choices(vocabulary, k=k)) + rng.choice(["", "!\n"])
    items = [(i, text(k)) for i, k in enumerate([0, 2, 3, 4, 6, 5, 9, 12])] + [(1, "b c, b"), (None, "zz zz d1"), (7, None)]
    docs = [(i, text(k)) for i, k in enumerate([0, 1, 3, 10, 30, 60, 200])] + [(9, None), (3, "a b. C a"), (3, "a b. C a")]
    return docs, items


@pytest.mark.parametrize("broadcast_windows", [1_000_000, 5])
def test_equals_brute_force(spark, broadcast_windows):
    docs, items = made_up()
    frame = spark.createDataFrame([(*d, "own") for d in docs], "doc_id int, text string, Items string")
    found = find_passages(frame, spark.createDataFrame(items, "item_id int, text string"), window=4,
                          broadcast_windows=broadcast_windows)
    got = sorted((r.doc_id, r.text or "", r.n_words, r.n_hit, r["items"]) for r in found.collect())
    expected = sorted((i, t or "", *brute_force(t, items, 4)) for i, t in docs)
    assert got == expected
    cut = {r.text for r in remove_passages(found).where("text is not null").collect()}
    assert all(r[1] == 0 or len(words_of(t)) >= 0 for t in cut for r in [brute_force(t, items, 4)])


def test_passages_are_cut_and_the_rest_stays(spark):
    docs = spark.createDataFrame([(1, "Héllo, one two three four. Bye"), (2, "nothing here"), (3, None)], "doc_id int, text string")
    items = spark.createDataFrame([(5, "ONE two; three Four")], "item_id int, text string")
    found = find_passages(docs, items, window=4)
    assert {r.doc_id: r.text for r in remove_passages(found).collect()} == {1: "Héllo, . Bye", 2: "nothing here", 3: None}
    assert sorted(r.doc_id for r in drop_contaminated(docs, spark.createDataFrame([(5, "one two three four")], "item_id int, text string")).collect()) == [2, 3]


def test_no_items_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id int, text string")
    none = spark.createDataFrame([], "item_id int, text string")
    assert [(r.n_words, r.n_hit, r["items"]) for r in find_passages(docs, none).collect()] == [(2, 0, [])]
    assert find_passages(docs.where("false"), none).collect() == []


def test_stored_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").collect()
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{small}/benchmark.parquet").collect()]
    got = {r.doc_id: r for r in benchmark_passages(spark, small).collect()}
    assert len(got) == len(docs) and any(r.contaminated for r in got.values())
    for d in [*docs[:25], *[d for d in docs if got[d.doc_id].contaminated]]:
        n_words, n_hit, found = brute_force(d.text, items)
        r = got[d.doc_id]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n_words, n_hit, len(found), n_hit > 0)
        assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()

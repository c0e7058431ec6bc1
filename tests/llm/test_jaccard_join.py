"""Near-duplicate classes against a comparison of all pairs of small made-up texts."""

import random

import numpy as np
import pytest

from conform.llm.components import smallest_reachable
from conform.llm.jaccard_join import document_classes, join_similar, keep_one_of_each, least_common, rarest_ties, region_keys


def brute_force(docs, length, similarity):
    sets = {}
    for i, text in docs:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[i] = {tuple(words[j:j + length]) for j in range(max(1, len(words) - length + 1))} if words else set()
    above = {i: i for i in sets}

    def root(i):
        while above[i] != i:
            i = above[i]
        return i

    ids = sorted(sets)
    for x in ids:
        for y in ids:
            a, b = sets[x], sets[y]
            if x < y and a and b and 100 * len(a & b) >= round(100 * similarity) * len(a | b):
                above[max(root(x), root(y))] = min(root(x), root(y))
    return {(i, len(sets[i]), root(i)) for i in ids}


def made_up(seed, n=260):
    """Families of copies with more and more changed words, and short texts that are nearly alike."""
    rng = random.Random(seed)
    word = lambda: rng.choice("the of and Alpha beta gamma delta eins zwei drei vier É ñu".split()) + str(rng.randint(0, 9))
    texts = []
    while len(texts) < n:
        own = [word() for _ in range(rng.choice([1, 2, 6, 12, 25, 40, 90, 300]))]
        texts.append(" ".join(own))
        for _ in range(rng.choice([0, 0, 1, 4, 12])):
            own = list(own)
            for _ in range(rng.choice([0, 1, 1, 2])):
                own[rng.randrange(len(own))] = word()
            texts.append(" \n".join(own))
    docs = list(enumerate(texts)) + [(n + 900, None), (n + 901, ""), (n + 902, " \t"), (n + 903, texts[0].upper().replace("É", "É"))]
    rng.shuffle(docs)
    return docs


@pytest.mark.parametrize("length, similarity, task_shingles", [(3, 0.9, 4_000_000), (5, 0.8, 4_000_000), (2, 0.8, 300), (3, 0.5, 800)])
def test_equals_all_pairs(spark, length, similarity, task_shingles):
    docs = made_up(length + task_shingles)
    frame = spark.createDataFrame([(*d, "own") for d in docs], "doc_id int, text string, component_id string")
    got = join_similar(frame, length=length, similarity=similarity, task_shingles=task_shingles).collect()
    assert len(got) == len(docs)
    assert {tuple(r) for r in got} == brute_force(docs, length, similarity)


def test_rows_without_id_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (2, "a b c"), (3, "a b c"), (3, "a b c")], "doc_id int, text string")
    got = [tuple(r) for r in join_similar(docs).collect()]
    assert sorted(got, key=str) == sorted([(2, 1, 2), (3, 1, 2), (3, 1, 2), (None, 1, None)], key=str)
    assert join_similar(docs.where("false")).collect() == []


def test_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (901, 901)], "a bigint, b bigint")
    got = {r.node: r.component for r in smallest_reachable(links).collect()}
    assert got == dict.fromkeys(range(301), 0) | {900: 900, 901: 900}


def test_stored_documents(spark, medium):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{medium}/documents.parquet").collect()]
    assert {tuple(r) for r in document_classes(spark, medium).collect()} == brute_force(docs, 3, 0.9)


def test_one_row_of_each_class_stays(spark):
    """Made-up rows whose ids repeat: on copies, on texts found nowhere else, and on whole rows."""
    long = " ".join(f"w{i}" for i in range(80))
    rows = [(1, long, "a"), (5, long + " more", "b"), (5, "a text found nowhere else at all", "c"), (7, "the same row two times over", "d"),
            (7, "the same row two times over", "d"), (None, "no id but a text of its own", "e"), (8, None, "f"), (8, None, "f"), (9, " ", "g")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, row string")
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    got = [tuple(r) for r in kept.collect()]
    assert len([r for r in got if r[2] in "ab"]) == 1
    assert sorted(r[2] for r in got if r[2] not in "ab") == ["c", "d", "e", "f", "f", "g"]
    assert set(got) <= set(rows)
    assert keep_one_of_each(docs.where("false")).collect() == []


@pytest.mark.parametrize("similarity", [0.8, 0.9])
def test_linked_sets_have_the_promised_number_of_keys_in_common(similarity):
    rng = np.random.default_rng(5)
    for _ in range(400):
        size = int(rng.integers(1, 400))
        shared = rng.integers(0, 2**64, size, np.uint64)
        spare = int(size * (1 - similarity) / similarity + 1e-9)
        left = int(rng.integers(0, spare + 1))
        a, b = (np.unique(np.concatenate([shared, rng.integers(0, 2**64, n, np.uint64)])) for n in (left, spare - left))
        common = np.intersect1d(region_keys(a, similarity), region_keys(b, similarity))
        odd = int((common & np.uint64(1)).sum())
        found = [len(common) - odd, odd]
        assert any(found[bit] >= max(least_common(a, similarity)[bit], least_common(b, similarity)[bit]) for bit in (0, 1))


def test_frequent_keys_do_not_tie_sets_that_share_rarer_ones(spark):
    """Three pairs of sets share two keys each, and all six one more; links need two keys in common."""
    keys = [(i, key) for i in range(6) for key in (1000 + 4 * (i // 2), 1002 + 4 * (i // 2), 2000)]
    keyed = spark.createDataFrame(keys + [(6, 2000), (6, 3000)], "id bigint, key bigint")
    least = spark.createDataFrame([(i, 0, 2) for i in range(7)], "id bigint, bit int, least int")
    ties = {r.id: r.others for r in rarest_ties(keyed, least).collect()}
    assert ties == {i: [i - i % 2] for i in range(6)}

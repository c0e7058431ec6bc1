"""Similarity search and the classifier against brute force and held-out accuracy."""

import itertools
import json
import random
import re

from conform.operators.similarity import near_duplicate_pairs, shingle_sets


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}


def test_shingles_of_short_and_odd_texts(spark):
    texts = ["", None, "one two", "  One, two; THREE ", "a b c d a b c", "x-1 é", "İ a"]
    sets = shingle_sets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: set(r.shingles) for r in sets.collect()} == {
        3: {"one two three"}, 4: {"a b c", "b c d", "c d a", "d a b"}, 5: {"x 1 é"}}


def test_near_duplicates_recall_and_precision(spark):
    rng = random.Random(11)
    vocab = [f"w{i}" for i in range(300)]
    docs = []
    for base in range(12):
        text = " ".join(rng.choice(vocab) for _ in range(60))
        docs.append((base * 10, text))
        docs.append((base * 10 + 1, text + " extra words here"))            # a near copy
        docs.append((base * 10 + 2, " ".join(text.split()[:40]) + " tail"))  # a partial copy
    docs.append((999, "too short"))
    got = {(r.id_a, r.id_b): r.similarity for r in
           near_duplicate_pairs(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    sets = {i: shingles(t) for i, t in docs}
    exact = {}
    for (a, sa), (b, sb) in itertools.combinations(sorted(sets.items()), 2):
        if sa and sb:
            exact[(a, b)] = len(sa & sb) / len(sa | sb)
    high = [p for p, j in exact.items() if j >= 0.8]
    assert high and sum(p in got for p in high) >= 0.9 * len(high)
    assert all(exact[p] >= 0.7 and abs(exact[p] - j) < 1e-9 for p, j in got.items())


def test_classifier_held_out_accuracy(spark, medium, scratch):
    from conform.plans.estimates import category_classifier

    predictions = category_classifier(spark, medium, f"{scratch}/model").collect()
    summary = json.loads(spark.read.text(f"{scratch}/model/summary").first().value)
    assert summary["held_out_accuracy"] >= 0.85
    labels = set(summary["labels"])
    assert all(p.predicted in labels and 0.0 <= p.confidence <= 1.0 for p in predictions)

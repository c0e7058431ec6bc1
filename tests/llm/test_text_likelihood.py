"""Counts and plain scores against a dictionary; the model's laws and its scores of held-out texts."""

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from conform.llm import text_likelihood
from conform.llm.attention import CLASSES, HALF, MEMBERS, WIDTH, AttentionModel
from conform.llm.byte_pairs import Vocabulary
from conform.llm.text_likelihood import document_likelihood, score_texts

VOCABULARY = Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def words_of(text):
    return [w.decode() for w in (text or "").encode().lower().split()] + ["\0end"]


def plain_scores(docs):
    counts = Counter(w for _, text, held_out in docs if not held_out for w in words_of(text))
    total = sum(counts.values())
    unit = total + 0.1 * (len(counts) + 1)
    return {i: (len(words_of(t)), sum(counts[w] > 0 for w in words_of(t)), total,
                sum(math.log10((counts[w] + 0.1) / unit) for w in words_of(t))) for i, t, _ in docs}


@pytest.mark.parametrize("broadcast_words", [1_000_000, 20])
def test_plain_scores_and_better_ones(spark, broadcast_words):
    """Texts made up for the test, in two languages that never mix."""
    rng = random.Random(6)
    kinds = [["the", "and", "House,", "rain", "it's"], ["der", "und", "Häuser,", "regen", "zu viel", " "]]
    docs = [(i, " \n".join(rng.choices(kinds[i % 2], k=rng.randint(1, 60))) + f" n{i % 7}", i % 10 == 0) for i in range(300)]
    docs += [(900, None, False), (901, "", True), (902, "unheard words", True)]
    frame = spark.createDataFrame(docs, "doc_id int, text string, held_out boolean")
    got = {r.doc_id: r for r in score_texts(frame, F.col("held_out"), VOCABULARY, broadcast_words=broadcast_words).collect()}
    expected = plain_scores(docs)
    assert set(got) == set(expected)
    for i, r in got.items():
        assert (r.n_tokens, r.n_known, r.train_tokens) == expected[i][:3]
        assert r.base_score == pytest.approx(expected[i][3]) and -1e9 < r.score <= 0
    held_out = [r for r in got.values() if r.held_out and r.doc_id < 900]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


@pytest.mark.parametrize("slots, ids", [(4, 4_000_000), (1 << 20, 50)])
def test_words_are_encoded_each_alone(monkeypatch, slots, ids):
    """Also when many words share a slot, and when the known ones are forgotten between blocks."""
    monkeypatch.setattr(text_likelihood, "SLOTS", slots)
    monkeypatch.setattr(text_likelihood, "KNOWN_IDS", ids)
    subwords, rng = text_likelihood.Subwords(VOCABULARY), random.Random(4)
    names = ["House,", "ÄRGER", "a\x85b", "it's", "zu\u00a0viel", "1234567", *(f"word{i}" for i in range(40))]
    for _ in range(5):
        texts = [None, "", " \n", *(rng.choice(" \t\n").join(rng.choices(names, k=rng.randint(1, 30))) for _ in range(20))]
        n_words, packed = subwords.encode(pa.array(texts))
        words = [(text or "").encode().lower().split() for text in texts]
        alone = [[i for w in ws for i in VOCABULARY.encode(pa.array([" " + w.decode()]))[0].as_py()] for ws in words]
        assert n_words.tolist() == [len(ws) for ws in words]
        assert [np.frombuffer(x, "<u4").tolist() for x in packed.to_pylist()] == [[*x, len(subwords.opens) - 1] for x in alone]


def test_all_of_a_long_text_is_learnt(spark):
    """Made-up words, each with one of two others after it: what follows which takes many examples to learn."""
    rng = random.Random(8)
    names = ["".join(p) for p in zip("bdfgklmnprst" * 10, "aeiou" * 24, "nrstlmkd" * 15)]
    after = {w: rng.sample(names, 2) for w in names}

    def text(n):
        words = [names[0]]
        while len(words) < n:
            words.append(rng.choice(after[words[-1]]))
        return " ".join(words)

    docs = [(0, text(60_000), False), *[(i, text(500), True) for i in range(1, 9)]]
    frame = spark.createDataFrame(docs, "doc_id int, text string, held_out boolean")
    rows = [r for r in score_texts(frame, F.col("held_out"), VOCABULARY).collect() if r.held_out]
    assert sum(r.score for r in rows) / sum(r.n_tokens for r in rows) > -0.9


def test_model_is_causal_and_sums_to_one():
    rng = np.random.default_rng(0)
    counts = rng.integers(0, 50, 400).astype(float)
    model = AttentionModel(counts, np.arange(400) % 3 == 0)
    assert np.allclose(np.bincount(model.class_of, np.exp(model.share), CLASSES)[np.unique(model.class_of)], 1)
    before = rng.integers(0, 400, 3 * HALF + 5)
    last = np.array([model.score(np.append(before, i), np.array([len(before) + 1]))[0] for i in range(400)])
    assert np.allclose(last[:, :-1], last[0, :-1], atol=1e-4)
    assert np.exp(last[:, -1]).sum() == pytest.approx(1, abs=1e-3)


def test_slopes_match_differences():
    rng = np.random.default_rng(1)
    model = AttentionModel(np.ones(300), np.ones(300, bool))
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    classes = rng.integers(0, CLASSES + 1, (3, 2 * HALF + 1))
    _, slopes = model._slopes(classes)
    for name, weight in model.weights.items():
        at = tuple(rng.integers(0, n) for n in weight.shape) if name != "embed" else (classes[0, 5], 3)
        weight[at] += 1e-5
        up = model._slopes(classes)[0]
        weight[at] -= 2e-5
        down = model._slopes(classes)[0]
        weight[at] += 1e-5
        assert slopes[name][at] == pytest.approx((up - down) / 2e-5, abs=1e-6)


def test_stored_documents(spark, medium):
    got = document_likelihood(spark, medium).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{medium}/documents.parquet").collect()}
    expected = plain_scores([(r.doc_id, texts[r.doc_id], r.held_out) for r in got])
    assert set(texts) == {r.doc_id for r in got}
    assert all(r.base_score == pytest.approx(expected[r.doc_id][3]) for r in got)
    assert document_likelihood(spark, medium).where("false").collect() == []


def test_scores_equal_those_of_one_id_at_a_time():
    rng = np.random.default_rng(2)
    model = AttentionModel(rng.integers(0, 50, 400).astype(float), np.arange(400) % 3 == 0)
    model.weights = {k: rng.normal(size=v.shape) * 0.5 for k, v in model.weights.items()}
    w, share = model.weights, lambda scores: np.exp(scores) / np.exp(scores).sum()

    def plain(ids):
        classes = model.class_of[ids]
        for i, own in enumerate(classes):
            first = i // HALF * HALF
            seen = w["embed"][[classes[p - 1] if p > 0 else CLASSES for p in range(first - HALF, i + 1)]]
            heat = seen @ (seen[-1] @ w["match"]) / WIDTH**0.5 + w["place"][i - first, :len(seen)]
            state = seen[-1] + share(heat) @ seen @ w["value"]
            groups, (group, member) = share(state @ w["group"] + w["group_bias"]), divmod(own, MEMBERS)
            members = share((state * w["gate"][group]) @ w["member"] + w["member_bias"][group])
            yield np.log(groups[group] * members[member]) + model.share[ids[i]], np.log(groups[:model.opening].sum())

    texts = [rng.integers(0, 400, n) for n in (1, 0, HALF, 3 * HALF + 5, 2000)]
    got = np.transpose(model.score(np.concatenate(texts), np.array([len(t) for t in texts])))
    assert np.allclose(got, [pair for text in texts for pair in plain(text)], atol=1e-4)

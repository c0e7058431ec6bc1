"""Phrases and their scores against plain counts of every phrase."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from conform.llm import collocations
from conform.llm.collocations import count_pairs, document_collocations, find_collocations

CAPITALS = {c: c + 32 for c in range(65, 91)}


def plain_collocations(rows, least, absorbed=100):
    counts, totals, out = defaultdict(Counter), Counter(), {}
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(CAPITALS)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, seen in counts.items():
        around = Counter()
        frequent = {p: a for p, a in seen.items() if a >= least and len(p) > 1}
        for phrase, a in frequent.items():
            for inner in {phrase[i:j] for i in range(5) for j in range(i + 2, 6) if phrase[i:j] != phrase}:
                around[inner] = max(around[inner], a)
        for phrase, a in frequent.items():
            if not (around[phrase] and 100 * around[phrase] >= absorbed * a):
                score, k = min((1000 * a * totals[lang] // (seen[phrase[:k]] * seen[phrase[k:]]), k) for k in range(1, len(phrase)))
                out[lang, " ".join(phrase)] = (a, seen[phrase[:k]], seen[phrase[k:]], totals[lang], score)
    return out


def found(docs, **settings):
    rows = find_collocations(docs, **settings).collect()
    assert len({(r.lang, r.phrase) for r in rows}) == len(rows)
    return {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in rows}


@pytest.mark.parametrize("absorbed", [100, 60])
def test_made_up_texts(spark, absorbed):
    """Texts made up for the test: few words, so that phrases recur, in two languages and without one."""
    rng = random.Random(4)
    parts = ["New", "york", "CITY", "the", "Été", "a b", ",", ".\n", "\t", "x!y", "\0"]
    texts = [" ".join(rng.choices(parts, weights=[9, 8, 6, 5, 2, 2, 2, 1, 1, 1, 1], k=rng.randint(0, 60))) for _ in range(120)]
    rows = [(t, rng.choice(["en", "fr", None, "und"]), 1, 2) for t in [*texts, texts[0], None, "", "one two " * 60_000]]
    docs = spark.createDataFrame(rows, "text string, lang string, a int, phrase int")
    assert found(docs, least=5, absorbed=absorbed) == plain_collocations([r[:2] for r in rows], 5, absorbed)


def test_stored_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    expected = plain_collocations([(r.text, r.lang) for r in docs.collect()], 100)
    ranked = []
    for lang in sorted({lang for lang, _ in expected}):
        own = sorted((-v[4], -v[0], p.encode()) for (x, p), v in expected.items() if x == lang)
        ranked += [(lang, i, p.decode()) for i, (_, _, p) in enumerate(own[:5], 1)]
    got = document_collocations(spark, medium, first=5).collect()
    assert sorted((r.lang, r["rank"], r.phrase) for r in got) == ranked
    assert all((r.a, r.l, r.r, r.n, r.score) == expected[r.lang, r.phrase] for r in got)


def test_dense_and_thin_tiles_count_alike(monkeypatch):
    rng = np.random.default_rng(5)
    phrases = rng.integers(1, 2**63, 3000).astype(np.uint64)
    a, b = (phrases[np.minimum(rng.zipf(1.3, 200_000), 3000) - 1] for _ in range(2))
    frequent = collocations.Frequent(np.zeros(1, np.uint64), phrases[:2000])
    expected = Counter(zip(a.tolist(), b.tolist()))
    for dense in (1, 1 << 12, 1 << 60):
        monkeypatch.setattr(collocations, "DENSE", dense)
        left, right, n = count_pairs(a, b, frequent.ranked, frequent.places())
        assert len(left) == len(expected)
        assert dict(zip(zip(left.tolist(), right.tolist()), n.tolist())) == expected


def test_no_rows(spark):
    assert find_collocations(spark.createDataFrame([], "text string, lang string")).collect() == []

"""Word splitting and hashing against Python's own regular expressions."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from conform.llm.words import ALPHANUMERIC, NOT_SPACE, runs, split_words

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="aAbZz09 \t\n-.éÉß中", max_size=30)), max_size=8)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@given(TEXTS, st.sampled_from([(NOT_SPACE, r"[^\x20\x09-\x0D]+"), (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")]))
def test_words_equal_the_pattern(texts, kind):
    word_bytes, pattern = kind
    words = split_words(pa.array(texts, pa.string()), word_bytes)
    expected = [re.findall(pattern, lower(t)) for t in texts]
    got = [[words.data[s:e].tobytes().decode() for s, e in zip(words.starts[a:b], words.ends[a:b])]
           for a, b in zip(words.first, words.first[1:])]
    assert got == expected
    by_hash = dict(zip(words.hashes.tolist(), [w for text in expected for w in text]))
    assert len(by_hash) == len({w for text in expected for w in text})


@given(TEXTS, st.integers(1, 4), st.booleans())
def test_runs_equal_slices(texts, length, short):
    words = split_words(pa.array(texts, pa.string()), NOT_SPACE)
    hashes, at = runs(words, length, short)
    expected = []
    for text in texts:
        own = lower(text).split()
        expected += [tuple(own[i:i + length]) for i in range(len(own) - length + 1)]
        if short and 0 < len(own) < length:
            expected.append(tuple(own))
    assert len(hashes) == len(at) == len(expected)
    assert len(set(zip(hashes.tolist(), expected))) == len(set(expected)) == len(np.unique(hashes))

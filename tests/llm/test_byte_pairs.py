"""Chunked encoding against the tokenizer library on whole texts, and exact round trips."""

import base64
import hashlib
import os
import random

import numpy as np
import tiktoken

from conform.llm.byte_pairs import PATTERN, Vocabulary, decode, encode, encoded_documents

VOCABULARY = Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
WHOLE = tiktoken.Encoding("whole", pat_str=PATTERN, special_tokens={}, mergeable_ranks={
    base64.b64decode(a): int(b) for a, b in map(bytes.split, VOCABULARY.rank_file.splitlines())})


def made_up_texts():
    """Texts made up for the test: words, odd white space, long runs without any boundary."""
    rng = random.Random(5)
    parts = ["the ", "Ünïcode", "  ", "\n\n", " it's", "123456 ", "\t", "...!!", " ", "é", "\r\n", "中文字符", " we'll "]
    texts = ["".join(rng.choices(parts, k=k)) for k in (0, 1, 5, 40, 200, 700, 701, 1500)]
    return [*texts, texts[-1], None, "", "x" * 700, " " * 700, "a" * 150 + " " + "b" * 400 + "  c" * 90, "\x1c\x1f \x85" * 60]


def test_long_texts_encode_as_whole_texts(spark):
    rows = [(i, t, "other") for i, t in enumerate(made_up_texts())] + [(0, made_up_texts()[5], "again")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, Token_IDs string")
    got = decode(encode(docs, VOCABULARY, chunk=100, overlap=20), VOCABULARY).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.token_ids == WHOLE.encode_ordinary(r.text or "")
        assert bytes(r.decoded).decode() == (r.text or "")


def test_stored_documents_round_trip(spark, small):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    got = encoded_documents(spark, small).collect()
    assert {r.doc_id for r in got} == set(texts)
    for r in got:
        ids = np.array(WHOLE.encode_ordinary(texts[r.doc_id]), "<u4")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert decode(encode(docs, VOCABULARY), VOCABULARY).collect() == []

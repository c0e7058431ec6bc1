"""BPE with word ends against the tokenizer library, on stored and made-up texts."""

import hashlib
import os
import random

import numpy as np
from tokenizers import Tokenizer

from conform.llm.word_merges import WordVocabulary, decode, encode, encoded_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
VOCABULARY, LIBRARY = WordVocabulary.load(FILE), Tokenizer.from_file(FILE)


def made_up_texts():
    """Texts made up for the test: special tokens, odd white space, marks to compose, words with and without merges."""
    rng = random.Random(3)
    letters = ["".join(rng.choices("abcdeghinorstu'", k=rng.randint(50, 400))) for _ in range(60)]
    ranges = [(32, 0x250), (0x300, 0x370), (0x1E00, 0x2100), (0x3000, 0x3100)]
    wild = ["".join(chr(rng.randint(*rng.choice(ranges))) for _ in range(60)) for _ in range(150)]
    return [None, "", " \n\t ", "Hello the WORLD's 123 <|startoftext|>foo<|endoftext|>  bar!!", "<|StartOfText|> <|", "a\x1cb\x1fc\x85d\xa0e f\x0bg",
            "ΟΔΥΣΣΕΥΣ İstanbul ẞ", "é ́x", "don't 'S 'RE we'LL x's't", "naïve\0 “so” – 1²", "a" * 1001, "ab" * 40, "é" * 200, "the " * 30_000,
            "<|endoftext|>" * 3 + "́", *letters, *wild]


def test_texts_encode_as_the_library_does(spark):
    texts = made_up_texts()
    rows = [(i % 20, text, "own", "clash") for i, text in enumerate([*texts, texts[3]])]
    docs = spark.createDataFrame(rows, "doc_id int, text string, Token_IDs string, decoded string")
    got = decode(encode(docs, VOCABULARY), VOCABULARY).collect()
    assert len(got) == len(rows)
    for row in got:
        ids = LIBRARY.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == LIBRARY.decode(ids, skip_special_tokens=False)


def test_stored_documents(spark, small):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    got = encoded_documents(spark, small).collect()
    assert {r.doc_id for r in got} == set(texts) and len(got) == len(texts)
    for row in got:
        ids = LIBRARY.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(LIBRARY.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert decode(encode(docs, VOCABULARY), VOCABULARY).collect() == []

"""BPE with word ends, as its own array of ranks for every word.

A text is normalised and cut into words, and a word's bytes are its first parts. Between two parts lies a
boundary with the rank at which they would merge. A word's ranks stand in one short array that is
scanned for its minimum again and again: that boundary goes, and the ranks beside it are
looked up anew. Words of about the same length are the rows of one matrix, so every step
serves all of them. For words of more than ``SHORT`` bytes this would be quadratic; there
all boundaries of the least rank go in one sweep.

Most words occur often, so each different one is merged once in a while only.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from conform.llm.words import add_columns, blocks
from conform.sources.tables import read_table

# Words of up to so many bytes are merged one boundary at a time.
SHORT = 64

# Different words, and stretches between white space, whose ids a worker remembers.
REMEMBERED = 1 << 19

# The rank of parts that never merge.
NEVER = 1 << 30

# Texts of Latin letters and common punctuation are in normal form, and lower-casing keeps them so. They are
# cut by a plain pattern; all others by the rules in the vocabulary's file, with the same result.
LATIN = re.compile("[\0-\x1b -\u012f\u0131-\u017f\u2010-\u2027]*")
LATIN_WORDS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z\xaa\xb5\xba\xdf-\xf6\xf8-\u017f]+|[0-9\xb2\xb3\xb9\xbc-\xbe]|"
                         "[^\t-\r \x85\xa00-9\xb2\xb3\xb9\xbc-\xbea-z\xaa\xb5\xba\xdf-\xf6\xf8-\u017f]+")


class WordVocabulary:
    """A tokenizer file of this kind; travels to tasks as its text."""

    def __init__(self, file: str) -> None:
        self.file = file

    @classmethod
    def load(cls, path: str) -> WordVocabulary:
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The token ids of each text; null has none."""
        packed = _merges(self.file).encode(texts.to_pylist())
        ends = np.cumsum([0, *map(len, packed)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Each row's tokens with a space between them, which is how a vocabulary without a decoder is read back."""
        offsets = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))])
        tokens = _merges(self.file).tokens.take(ids.flatten())
        return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), tokens), pa.scalar(" ", pa.large_string()))


@cache
def _merges(file: str) -> Merges:
    return Merges(file)


class Merges:
    """The tables of one vocabulary, and the ids of the words seen lately."""

    def __init__(self, file: str) -> None:
        described = json.loads(file)
        vocabulary, merges = described["model"]["vocab"], described["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        tokens: list[str | None] = [None] * (max([*vocabulary.values(), *self.special.values()]) + 1)
        for token, i in [*vocabulary.items(), *self.special.items()]:
            tokens[i] = token
        self.tokens = pa.array(tokens, pa.large_string())
        end = described["model"]["end_of_word_suffix"]
        self.inside = np.array([vocabulary[c] for c in _byte_characters()])
        self.last = np.array([vocabulary[c + end] for c in _byte_characters()])
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        self.made = np.array([vocabulary[a + b] for a, b in pairs])
        parts = np.array([[vocabulary[a], vocabulary[b]] for a, b in pairs])
        age = np.full(len(tokens), -1)
        age[self.made] = np.arange(len(pairs))
        if (age[parts].max(axis=1) >= np.arange(len(pairs))).any():
            raise ValueError("a merge comes before the one that makes its parts")
        keys = parts[:, 0] << 32 | parts[:, 1]
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        # The file's last rule spells bytes as characters, which is left out here.
        described["pre_tokenizer"] = described["pre_tokenizer"]["pretokenizers"][0]
        self.rules = Tokenizer.from_str(json.dumps(described))
        self.stretches: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, packed as 32-bit integers."""
        pieces = [piece for text in texts for piece in self._pieces(text or "")]
        for known in (self.stretches, self.words):
            if len(known) > REMEMBERED:
                known.clear()
        stretches = set().union(*[own for known, own in pieces if known is self.stretches]).difference(self.stretches)
        cut = [(stretch, LATIN_WORDS.findall(stretch)) for stretch in stretches]
        words = set().union(*[own for _, own in cut], *[own for known, own in pieces if known is self.words]).difference(self.words)
        self.words.update(zip(words, self._merge([w.encode() for w in words])))
        # No word equals a special token, since words don't mix letters and punctuation.
        self.words.update((token, np.int32(i).tobytes()) for token, i in self.special.items())
        self.stretches.update((stretch, b"".join([self.words[w] for w in own])) for stretch, own in cut)
        found = iter([b"".join(map(known.__getitem__, own)) for known, own in pieces])
        return [b"".join([next(found) for _ in self._cut(text or "")]) for text in texts]

    def _cut(self, text: str) -> list[str]:
        """The text in pieces, of which every second one is a special token."""
        return self.specials.split(text) if "<|" in text else [text]

    def _pieces(self, text: str) -> Iterator[tuple[dict[str, bytes], list[str]]]:
        """For each piece of the text, its stretches or words, and where their ids stand."""
        for i, piece in enumerate(self._cut(text)):
            if i % 2:
                yield self.words, [piece]
            elif LATIN.fullmatch(piece):
                yield self.stretches, piece.lower().split()
            else:
                normal = self.rules.normalizer.normalize_str(piece)
                yield self.words, [word for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(normal)]

    def _merge(self, words: list[bytes]) -> list[bytes]:
        """The packed ids of each word."""
        sizes = np.array([len(w) for w in words], np.int64)
        ids = [b""] * len(words)
        low = 0
        for width in (4, 8, 16, 32, SHORT):
            rows = np.flatnonzero((sizes > low) & (sizes <= width))
            low = width
            if len(rows):
                text = np.frombuffer(b"".join([words[i].ljust(width, b"\0") for i in rows]), np.uint8).reshape(-1, width)
                self._merge_rows(text, sizes[rows], rows, ids)
        for i in np.flatnonzero(sizes > SHORT):
            text = np.frombuffer(words[i], np.uint8)
            ids[i] = self._long_word(np.append(self.inside[text[:-1]], self.last[text[-1]])).astype(np.int32).tobytes()
        return ids

    def _merge_rows(self, text: np.ndarray, sizes: np.ndarray, rows: np.ndarray, ids: list[bytes]) -> None:
        """Put the ids of the words in ``text``, one a row, at their ``rows`` of ``ids``."""
        parts, at = self.inside[text], np.arange(len(text))
        parts[at, sizes - 1] = self.last[text[at, sizes - 1]]
        ranks = np.full(parts.shape, NEVER)
        ranks[:, :-1] = self._ranks(parts[:, :-1], parts[:, 1:])
        ranks[np.arange(ranks.shape[1]) >= sizes[:, None] - 1] = NEVER
        while True:
            place = ranks.argmin(axis=1)
            least = ranks[np.arange(len(ranks)), place]
            done = least >= NEVER
            if done.any():
                packed, width = parts[done].astype(np.int32).tobytes(), 4 * parts.shape[1]
                for i, (row, size) in enumerate(zip(rows[done].tolist(), (4 * sizes[done]).tolist())):
                    ids[row] = packed[i * width:i * width + size]
                parts, ranks, sizes, rows, place, least = (x[~done] for x in (parts, ranks, sizes, rows, place, least))
            if not len(parts):
                return
            at = np.arange(len(parts))
            parts[at, place] = self.made[least]
            # Every open row loses one part and the boundary before it, so both stay matrices.
            parts, ranks = _without(parts, place + 1), _without(ranks, place)
            sizes = sizes - 1
            for beside, there in ((place - 1, place > 0), (place, place < sizes - 1)):
                row, beside = at[there], beside[there]
                ranks[row, beside] = self._ranks(parts[row, beside], parts[row, beside + 1])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which each two parts merge."""
        keys = left << 32 | right
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[found] == keys, self.order[found], NEVER)

    def _long_word(self, parts: np.ndarray) -> np.ndarray:
        """Merge all boundaries of the least rank at once; no merge makes a lower rank beside it."""
        ranks = self._ranks(parts[:-1], parts[1:])
        while len(ranks) and (least := ranks.min()) < NEVER:
            at = np.flatnonzero(ranks == least)
            # Of boundaries in a row, as in "aaaa", every second one goes.
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, place, 0))) % 2 == 0]
            parts[at] = self.made[least]
            parts, ranks = np.delete(parts, at + 1), np.delete(ranks, at)
            merged = at - np.arange(len(at))
            beside = np.concatenate([merged - 1, merged])
            beside = beside[(beside >= 0) & (beside < len(ranks))]
            ranks[beside] = self._ranks(parts[beside], parts[beside + 1])
        return parts


def _without(rows: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The matrix without one value of each row."""
    kept = np.ones(rows.shape, bool)
    kept[np.arange(len(rows)), place] = False
    return rows[kept].reshape(len(rows), -1)


@cache
def _byte_characters() -> str:
    """The character that stands for each byte in token names: printable ones stand for themselves, the rest follow from U+0100."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in plain else next(others)) for b in range(256))


def encode(docs: DataFrame, vocabulary: WordVocabulary, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids array<int>``: each whole text's tokens; a null or blank text has none.

    Repeated rows stay, and a column named ``token_ids`` is replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return add_columns(docs, text, "token_ids array<int>", lambda batch: [known.value.encode(batch[text])])


def decode(docs: DataFrame, vocabulary: WordVocabulary, ids: str = "token_ids") -> DataFrame:
    """``docs`` with ``decoded string``: the tokens of each row's ``ids`` with spaces between them; null gives an empty text.

    A column named ``decoded`` is replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return add_columns(docs, ids, "decoded string", lambda batch: [known.value.decode(batch[ids]).cast(pa.string())])


def encoded_documents(spark: SparkSession, tables_dir: str, file: str | None = None) -> DataFrame:
    """Every document's token count, with digests of its token ids and of what they decode to.

    ``file`` defaults to the vocabulary with word ends in the folder that the environment variable
    TOKENIZER_DIR names. Ids are digested as little-endian unsigned 32-bit integers.
    """
    vocabulary = WordVocabulary.load(file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    known = spark.sparkContext.broadcast(vocabulary)

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "token_ids"):
            ids = batch["token_ids"]
            packed = [np.asarray(x.values, "<u4") for x in ids]
            texts = [x.as_buffer() for x in known.value.decode(ids)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pc.list_value_length(ids).cast(pa.int64()),
                 *[pa.array([hashlib.sha256(x).hexdigest() for x in values]) for values in (packed, texts)]],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encode(docs, vocabulary).select("doc_id", "token_ids").mapInArrow(
        digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")

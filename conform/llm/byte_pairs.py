"""Byte-level BPE of whole texts, with long texts spread over several tasks.

A text is cut into pre-tokens by a pattern, and each pre-token is merged by rank on
its own. A long text is pre-tokenised in overlapping chunks, in parallel. A chunk
that begins in the middle of a pre-token starts out with wrong boundaries, but
soon agrees with the chunk before it; there, in the overlap, the two are stitched,
and the pieces between stitches are encoded independently. Decoding joins the bytes of
the tokens.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from conform.llm.words import add_columns, blocks
from conform.sources.tables import read_table

# The pattern that cuts texts into pre-tokens for the rank files of this kind.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts of more characters are encoded in chunks, each reaching so far into the next.
CHUNK = 32_768
OVERLAP = 1_024


class Vocabulary:
    """Token ranks and pre-token pattern; travels to tasks as the rank file's text."""

    def __init__(self, rank_file: bytes, pattern: str = PATTERN) -> None:
        self.rank_file, self.pattern = rank_file, pattern

    @classmethod
    def load(cls, path: str, pattern: str = PATTERN) -> Vocabulary:
        with open(path, "rb") as file:
            return cls(file.read(), pattern)

    def encode(self, texts: pa.Array) -> pa.Array:
        """The token ids of each text; null has none."""
        encoding, _ = _tables(self.rank_file, self.pattern)
        ids = [encoding.encode_to_numpy(text or "") for text in texts.to_pylist()]
        offsets = np.cumsum([0, *map(len, ids)])
        flat = np.concatenate(ids).astype(np.int32) if ids else np.empty(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))

    def tokens(self) -> pa.Array:
        """The bytes of every token, by its id."""
        return _tables(self.rank_file, self.pattern)[1]

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """The bytes of each row's tokens, one after another; null has none."""
        tokens = self.tokens()
        joined = tokens.take(ids.flatten())
        sizes = np.concatenate([[0], np.cumsum(pc.binary_length(joined))]).astype(np.int64)
        at = sizes[np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0))])]
        data = memoryview(joined.buffers()[2] or b"")
        return [bytes(data[a:b]) for a, b in zip(at, at[1:])]


@cache
def _tables(rank_file: bytes, pattern: str) -> tuple[tiktoken.Encoding, pa.Array]:
    """The encoding, and the bytes of every token by its id."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    return encoding, pa.array(tokens, pa.large_binary())


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", chunk: int = CHUNK,
           overlap: int = OVERLAP) -> DataFrame:
    """``docs`` with ``token_ids array<int>``: each whole text's tokens; a null text has none.

    Texts of up to ``chunk`` characters are encoded where they lie. Longer ones are cut into
    chunks that any task may take; equal long texts are encoded once. Repeated rows stay,
    and a column named ``token_ids`` is replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    docs = docs.drop(*[c for c in docs.columns if c.lower() == "token_ids"])
    long = F.coalesce(F.length(text), F.lit(0)) > chunk
    short = add_columns(docs.where(~long), text, "token_ids array<int>", lambda batch: [known.value.encode(batch[text])])
    texts = docs.where(long).select(F.sha2(text, 256).alias("_digest"), F.col(text).alias("piece")).dropDuplicates(["_digest"])
    pieces = add_columns(_pieces(texts, vocabulary.pattern, chunk, overlap), "piece", "token_ids array<int>",
                         lambda batch: [known.value.encode(batch["piece"])])
    in_order = F.sort_array(F.collect_list(F.struct("start", "token_ids")))
    whole = pieces.groupBy("_digest").agg(F.flatten(in_order["token_ids"]).alias("token_ids"))
    rows = docs.where(long).withColumn("_digest", F.sha2(text, 256))
    return short.unionByName(rows.join(whole, "_digest").select(*short.columns))


def _pieces(texts: DataFrame, pattern: str, chunk: int, overlap: int) -> DataFrame:
    """(_digest, start, piece): long texts cut where no pre-token is split."""

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, text in zip(batch["_digest"].to_pylist(), batch["piece"].to_pylist()):
                starts = range(0, len(text), chunk)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([digest] * len(starts)), pa.array(starts, pa.int64()),
                     pa.array([text[s:s + chunk + overlap] for s in starts])], ["_digest", "start", "piece"])

    def boundaries(batch: pa.RecordBatch) -> list[pa.Array]:
        heads, tails = [], []
        for start, text in zip(batch["start"].to_pylist(), batch["piece"].to_pylist()):
            ends = _ends(regex.compile(pattern), text)
            heads.append(start + ends[ends < overlap])
            tails.append(start + ends[ends >= chunk])
        return [pa.array(x, pa.list_(pa.int64())) for x in (heads, tails)]

    chunks = texts.mapInArrow(spread, "_digest string, start bigint, piece string").repartition("_digest", "start")
    chunks = add_columns(chunks, "piece", "heads array<bigint>, tails array<bigint>", boundaries)
    order = Window.partitionBy("_digest").orderBy("start")
    until = F.array_min(F.array_intersect("tails", F.lead("heads").over(order)))
    chunks = chunks.select("_digest", "start", "piece", until.alias("until"))
    since = F.lag("until").over(order)
    # Without a stitch, a chunk is taken whole and stays one piece with the chunk before it.
    opens = (F.col("start") == 0) | since.isNotNull()
    parts = chunks.select("_digest", "start", "piece", "until", since.alias("since"), opens.alias("opens"))
    parts = parts.select(
        "_digest", "start", F.sum(F.col("opens").cast("int")).over(order).alias("group"),
        F.coalesce("since", "start").alias("since"), F.coalesce("until", F.col("start") + chunk).alias("until"), "piece")
    own = F.substring("piece", (F.col("since") - F.col("start") + 1).cast("int"), (F.col("until") - F.col("since")).cast("int"))
    in_order = F.sort_array(F.collect_list(F.struct("start", own.alias("text"))))
    return parts.groupBy("_digest", "group").agg(
        F.min("start").alias("start"), F.array_join(in_order["text"], "").alias("piece"))


def _ends(pattern: regex.Pattern, text: str) -> np.ndarray:
    """Ends of pre-tokens that are followed by white space and don't hold any at their end.

    What is cut there is pre-tokenised as it would be inside the whole text, since
    the pattern looks ahead only behind white space.
    """
    ends = [m.end() for m in pattern.finditer(text)]
    return np.array([e for e in ends if text[e:e + 1] in (" ", "\n", "\t", "\r") and not text[e - 1].isspace()], np.int64)


def decode(docs: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids") -> DataFrame:
    """``docs`` with ``decoded binary``: the bytes of each row's tokens, one after another; null has none."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, ids):
            yield batch.append_column("decoded", pa.array(known.value.decode(batch[ids]), pa.binary()))

    docs = docs.drop(*[c for c in docs.columns if c.lower() == "decoded"])
    return docs.mapInArrow(join, StructType([*docs.schema.fields, StructField("decoded", BinaryType())]))


def encoded_documents(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Every document's token count, with digests of its token ids and of what they decode to.

    ``rank_file`` defaults to the multilingual ranks in the folder that the environment
    variable TOKENIZER_DIR names. Ids are digested as little-endian unsigned 32-bit
    integers.
    """
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    vocabulary = Vocabulary.load(path)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    known = spark.sparkContext.broadcast(vocabulary)

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "token_ids"):
            ids = batch["token_ids"]
            packed = [np.asarray(x.values, "<u4") for x in ids]
            digests = [[hashlib.sha256(x).hexdigest() for x in values] for values in (packed, known.value.decode(ids))]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pc.list_value_length(ids).cast(pa.int64()), *map(pa.array, digests)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encode(docs, vocabulary).select("doc_id", "token_ids").mapInArrow(
        digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")

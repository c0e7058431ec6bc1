"""Find and remove benchmark passages in training texts.

Every benchmark item gives its windows of consecutive normalised words. Their
hashes form a set that is broadcast, a bounded number of them at a time; each
training text is scanned once, hits are verified on the words themselves, and
the texts, or the passages in them, can then be removed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conform.llm.rows import without, written
from conform.llm.words import ALPHANUMERIC, Words, add_columns, blocks, runs, split_words, text_bytes
from conform.plans.output import materialize, output_dir
from conform.sources.tables import read_table

# Consecutive words that make a window.
WINDOW = 10

# Most windows that one broadcast set holds (about 100 bytes each).
BROADCAST_WINDOWS = 1_000_000

HITS = "n_words bigint, n_hit bigint, hit_words array<struct<start: bigint, end: bigint>>, items array<string>"


def item_windows(items: DataFrame, item: str = "item_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """(length, hash, phrase, item): the windows of each item; an item of fewer words is one window."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            words = split_words(batch["text"], ALPHANUMERIC)
            hashes, at = runs(words, window)
            owner = words.owners()[at]
            lengths = np.minimum(words.counts[owner], window)
            phrases = [_phrase(words, a, n) for a, n in zip(at, lengths)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(lengths, pa.int64()), pa.array(hashes.view(np.int64)),
                 pa.array(phrases, pa.binary()), batch["item"].take(pa.array(owner))],
                ["length", "hash", "phrase", "item"])

    narrow = items.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text"))
    return narrow.mapInArrow(cut, "length bigint, hash bigint, phrase binary, item string").distinct()


def _phrase(words: Words, at: int, length: int) -> bytes:
    return b" ".join(words.data[a:b].tobytes()
                     for a, b in zip(words.starts[at:at + length], words.ends[at:at + length]))


class WindowSet:
    """Windows of benchmark items, to look up by the hash of their words."""

    def __init__(self, rows: list) -> None:
        grouped: dict[tuple[int, bytes], list[str]] = {}
        hashes = {}
        for r in rows:
            key = (r.length, bytes(r.phrase))
            hashes[key] = r.hash
            grouped.setdefault(key, [])
            if r.item is not None:
                grouped[key].append(r.item)
        self.lengths = sorted({length for length, _ in grouped})
        self.items = grouped
        self.hashes = {n: np.unique(np.array([h for (m, _), h in hashes.items() if m == n], np.int64).view(np.uint64))
                       for n in self.lengths}
        self.coarse = {}
        for n, known in self.hashes.items():
            self.coarse[n] = np.zeros(1 << 20, bool)
            self.coarse[n][known >> np.uint64(44)] = True

    def find(self, words: Words) -> Iterator[tuple[int, int, list[str]]]:
        """(first word, number of words, items) of every window that occurs."""
        for n in self.lengths:
            found, at = runs(words, n, short=False)
            near = np.flatnonzero(self.coarse[n][found >> np.uint64(44)])
            near = near[np.isin(found[near], self.hashes[n])]
            for i in at[near]:
                items = self.items.get((n, _phrase(words, i, n)))
                if items is not None:
                    yield i, n, items


def _scan(batch: pa.RecordBatch, text: str, windows: WindowSet) -> list[pa.Array]:
    """Findings of a block of texts, joined with those that its rows already carry."""
    words = split_words(batch[text], ALPHANUMERIC)
    steps = np.zeros(len(words.hashes) + 1, np.int64)
    owner = words.owners()
    items: list[set[str]] = [set() for _ in range(batch.num_rows)]
    for at, n, found in windows.find(words):
        steps[at] += 1
        steps[at + n] -= 1
        items[owner[at]].update(found)
    if "hit_words" in batch.schema.names:
        for i, (spans, known) in enumerate(zip(batch["hit_words"].to_pylist(), batch["items"].to_pylist())):
            items[i].update(known)
            for span in spans:
                steps[words.first[i] + span["start"]] += 1
                steps[words.first[i] + span["end"]] -= 1
    hit = np.cumsum(steps)[:-1] > 0
    totals = np.concatenate([[0], np.cumsum(hit)])
    n_hit = totals[words.first[1:]] - totals[words.first[:-1]]
    spans = [[] for _ in range(batch.num_rows)]
    for i in np.flatnonzero(n_hit):
        inside = hit[words.first[i]:words.first[i + 1]].astype(np.int8)
        edges = np.flatnonzero(np.diff(inside, prepend=0, append=0))
        spans[i] = [{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)]
    return [pa.array(words.counts, pa.int64()), pa.array(n_hit, pa.int64()),
            pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            pa.array([sorted(x) for x in items], pa.list_(pa.string()))]


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", window: int = WINDOW,
                  broadcast_windows: int = BROADCAST_WINDOWS) -> DataFrame:
    """``docs`` with the benchmark passages that each text holds.

    Adds ``n_words``, ``n_hit`` (words inside any occurring window), ``hit_words``
    (their ranges, counted in words, end exclusive) and ``items`` (sorted ids of the
    items with an occurring window; an item without an id marks words but isn't
    listed, repeated items are listed once). Columns of these names are replaced. A
    null or empty text has no words and no hits; repeated rows all stay.

    Item windows are counted before they are broadcast. If there are more than
    ``broadcast_windows``, they are split by hash into sets within that bound; each
    set makes one pass over the texts, which is written before the next begins.
    """
    spark = docs.sparkSession
    windows = materialize(item_windows(benchmark, item, item_text, window), output_dir(spark, "item-windows"))
    sets = max(1, -(-windows.count() // broadcast_windows))
    found = docs.drop(*[c for c in docs.columns if c.lower() in ("n_words", "n_hit", "hit_words", "items")])
    for part in range(sets):
        chosen = windows.where(F.pmod(F.xxhash64("phrase"), F.lit(sets)) == part)
        known = spark.sparkContext.broadcast(WindowSet(chosen.collect()))
        found = add_columns(found, text, HITS, lambda batch, known=known: _scan(batch, text, known.value))
        if part < sets - 1:
            found = materialize(found, output_dir(spark, "passages"))
    return found


def remove_passages(found: DataFrame, text: str = "text") -> DataFrame:
    """Rows of ``find_passages`` with each hit passage cut out of its text, from its first word to its last."""

    def cut(batch: pa.RecordBatch) -> list[pa.Array]:
        words = split_words(batch[text], ALPHANUMERIC)
        data, offsets = text_bytes(batch[text])
        texts = []
        for i, spans in enumerate(batch["hit_words"].to_pylist()):
            at, parts = offsets[i], []
            for span in spans:
                parts.append(data[at:words.starts[words.first[i] + span["start"]]].tobytes())
                at = words.ends[words.first[i] + span["end"] - 1]
            texts.append(b"".join([*parts, data[at:offsets[i + 1]].tobytes()]).decode())
        return [pc.if_else(pc.is_null(batch[text]), None, pa.array(texts, pa.string()))]

    return add_columns(found, text, f"`{text}` string", cut).select(*found.columns)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with how much of it stands in benchmark items, and in which.

    ``items_sha256`` digests the comma-joined item ids, sorted as text.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with the columns they came with."""
    row = F.xxhash64("text")
    found = find_passages(docs.select(row.alias("row"), "text"), benchmark).where("n_hit > 0")
    found = written(found.select("row").distinct(), "contaminated-rows")
    return without(docs, row, found)


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that don't hold ``WINDOW`` consecutive words of any benchmark item, with the columns they came with.

    Items of fewer words also stand in texts that have nothing to do with them, so they cost no text anything.
    """
    items = add_columns(benchmark.select("item_id", "text"), "text", "n_words bigint",
                        lambda batch: [pa.array(split_words(batch["text"], ALPHANUMERIC).counts, pa.int64())])
    return drop_contaminated(docs, items.where(F.col("n_words") >= WINDOW))

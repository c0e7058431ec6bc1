"""Find phrases whose words stand together more often than chance would put them there.

Phrases grow by a word at a time. Two phrases that overlap in all but their outer words, at places next to
each other, make a longer one, and both must be frequent for it to be frequent. So each pass over the texts counts
pairs of the phrases that the last pass found. The most frequent of these are ranked anew every time, and
their pairs fall into square tiles of a table that is addressed by rank. A tile with
many pairs is counted in place by ``bincount``; those of thin tiles, and pairs of unranked phrases, are
sorted and counted as coordinates. Tasks hand on only such sums.

Phrases are told apart by 64-bit hashes of their language and words. Which phrases are frequent reaches the
tasks as a bitmap of fixed size: where it errs, a pair is counted in vain and dropped by its sum.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conform.llm.words import Words, blocks, mix, split_words, text_bytes
from conform.plans.output import materialize, output_dir
from conform.sources.tables import read_table

# Full stop, comma, semicolon, colon, exclamation and question mark, and line ends: no phrase goes past them.
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[*b".,;:!?\n\v\f\r"]] = True
WORD = ~SEPARATOR
WORD[[*b" \t"]] = False

# Ranked phrases of each pass, and the edge of a tile, as powers of two.
RANKED_BITS, TILE_BITS = 13, 10

# A tile is counted in place if a task brings it so many pairs at once.
DENSE = 1 << 14

# Pairs that a task counts at once.
TOGETHER = 1 << 19

# The bitmap of frequent phrases has 2 ** BITMAP_BITS bits.
BITMAP_BITS = 26


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The hash of the phrase that two overlapping ones make."""
    return mix(a * np.uint64(0x9E3779B97F4A7C15) + b)


def _words(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of a block, the hash of each with its language, and how many words its piece has from there on."""
    words = split_words(batch["text"], WORD)
    languages, of = np.unique(np.array(batch["lang"].to_pylist(), object), return_inverse=True)
    data, offsets = text_bytes(pa.array(languages, pa.string()))
    known = np.array([int.from_bytes(data[a:b].tobytes(), "little") % (2**61 - 1) for a, b in zip(offsets, offsets[1:])], np.uint64)
    n = len(words.hashes)
    before = np.cumsum(SEPARATOR[words.data])
    opens = np.ones(n, bool)
    opens[1:] = before[words.starts[1:]] > before[words.ends[:-1] - 1]
    opens[words.first[:-1][words.counts > 0]] = True
    pieces = np.append(np.flatnonzero(opens), n)
    left = np.repeat(pieces[1:], np.diff(pieces)) - np.arange(n)
    return words, mix(words.hashes ^ mix(known + np.uint64(1))[of[words.owners()]]), left


def _count_words(docs: DataFrame) -> DataFrame:
    """(lang, phrase, code, n): how often each word occurs; a row without a phrase has the number of all words."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            words, codes, _ = _words(batch)
            order = np.argsort(codes)
            first = np.flatnonzero(np.concatenate([[True], np.diff(codes[order]) != 0])[:len(order)])
            n, at = np.diff(np.append(first, len(order))), order[first]
            sizes = words.ends[at] - words.starts[at]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            data = words.data[np.arange(ends[-1]) + np.repeat(words.starts[at] - ends[:-1], sizes)]
            texts = pa.StringArray.from_buffers(len(at), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data))
            languages = batch["lang"].take(pa.array(words.owners()[at]))
            yield pa.RecordBatch.from_arrays([languages, texts, pa.array(codes[at].view(np.int64)), pa.array(n)], ["lang", "phrase", "code", "n"])
            nothing = pa.nulls(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["lang"], nothing.cast(pa.string()), nothing.cast(pa.int64()), pa.array(words.counts)],
                                             ["lang", "phrase", "code", "n"])

    return docs.mapInArrow(count, "lang string, phrase string, code bigint, n bigint").groupBy("lang", "phrase", "code").agg(F.sum("n").alias("n"))


@dataclass
class Frequent:
    """The frequent phrases of one length, as tasks know them: a bitmap, and the ranks of the most frequent ones."""

    bitmap: np.ndarray
    ranked: np.ndarray

    @classmethod
    def collect(cls, phrases: DataFrame) -> Frequent:
        """From (code, n); what reaches the driver has a fixed greatest size."""
        slot = F.shiftright(F.col("code").bitwiseAND((1 << BITMAP_BITS) - 1), 6).cast("int").alias("slot")
        bit = F.expr("shiftleft(1L, cast(code & 63 as int))")
        set_bits = phrases.groupBy(slot).agg(F.bit_or(bit).alias("bits")).toArrow()
        bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
        bitmap[set_bits["slot"].to_numpy()] = set_bits["bits"].to_numpy()
        ranked = phrases.orderBy(F.desc("n"), "code").limit(1 << RANKED_BITS).select("code").toArrow()["code"].to_numpy()
        return cls(bitmap.view(np.uint64), ranked.astype(np.int64).view(np.uint64))

    def holds(self, codes: np.ndarray) -> np.ndarray:
        """Whether each phrase may be frequent; never wrong about those that are."""
        low = codes & np.uint64((1 << BITMAP_BITS) - 1)
        return (self.bitmap[low >> np.uint64(6)] >> (low & np.uint64(63)) & np.uint64(1)).astype(bool)

    def places(self) -> np.ndarray:
        """Ranks addressed by the last bits of a hash. Where several phrases meet, the most frequent one stands."""
        places = np.zeros(1 << (RANKED_BITS + 4), np.int32)
        ranks = np.arange(len(self.ranked))[::-1]
        places[(self.ranked & np.uint64(len(places) - 1))[::-1]] = ranks
        return places


def count_pairs(a: np.ndarray, b: np.ndarray, ranked: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each different pair of ``a`` and ``b``, and how often it occurs."""
    left, right = (places[x & np.uint64(len(places) - 1)] for x in (a, b))
    tiles = 1 << (RANKED_BITS - TILE_BITS)
    tile = np.full(len(a), tiles * tiles, np.int32)
    if len(ranked):
        both = (ranked[left] == a) & (ranked[right] == b)
        tile[both] = (left[both] >> TILE_BITS) * tiles + (right[both] >> TILE_BITS)
    sizes = np.bincount(tile, minlength=tiles * tiles + 1)
    dense = sizes >= DENSE
    dense[-1] = False
    found = []
    inside = (1 << TILE_BITS) - 1
    for t in np.flatnonzero(dense):
        own = tile == t
        cells = np.bincount((left[own] & inside) << TILE_BITS | (right[own] & inside))
        seen = np.flatnonzero(cells)
        found.append((ranked[(t // tiles << TILE_BITS) + (seen >> TILE_BITS)], ranked[(t % tiles << TILE_BITS) + (seen & inside)], cells[seen]))
    rest = ~dense[tile]
    a, b = a[rest], b[rest]
    codes = _pair(a, b)
    order = np.argsort(codes)
    first = np.flatnonzero(np.concatenate([[True], np.diff(codes[order]) != 0])[:len(order)])
    found.append((a[order[first]], b[order[first]], np.diff(np.append(first, len(order)))))
    return tuple(np.concatenate([f[i] for f in found]) for i in range(3))


def _count_longer(docs: DataFrame, shorter: DataFrame, length: int, least: int) -> DataFrame:
    """(lang, phrase, code, n): phrases of ``length`` words that occur ``least`` times, made of ``shorter`` ones."""
    known = docs.sparkSession.sparkContext.broadcast(Frequent.collect(shorter))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, waiting, size = known.value, [], 0
        places = frequent.places()

        def sums() -> pa.RecordBatch:
            a, b, n = count_pairs(*(np.concatenate([w[i] for w in waiting]) for i in (0, 1)), frequent.ranked, places)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.array(n)], ["a", "b", "n"])

        for batch in blocks(batches, "text"):
            _, codes, left = _words(batch)
            for _ in range(length - 2):
                codes = _pair(codes[:-1], codes[1:])
            at = np.flatnonzero(left[:max(len(codes) - 1, 0)] >= length)
            at = at[frequent.holds(codes[at])]
            at = at[frequent.holds(codes[at + 1])]
            waiting.append((codes[at], codes[at + 1]))
            size += len(at)
            if size > TOGETHER:
                counted = sums()
                waiting, size = [], 0
                yield counted
        if waiting:
            yield sums()

    def name(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch[c].to_numpy().view(np.uint64) for c in "ab")
            yield batch.append_column("code", pa.array(_pair(a, b).view(np.int64)))

    counted = docs.mapInArrow(count, "a bigint, b bigint, n bigint").groupBy("a", "b").agg(F.sum("n").alias("n"))
    counted = counted.where(F.col("n") >= least).mapInArrow(name, "a bigint, b bigint, n bigint, code bigint")
    last = shorter.select(F.col("code").alias("b"), F.substring_index("phrase", " ", -1).alias("last"))
    joined = counted.join(shorter.select(F.col("code").alias("a"), "lang", "phrase"), "a").join(last, "b")
    return joined.select("lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "code", "n")


def find_collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, longest: int = 5,
                      absorbed: int = 100) -> DataFrame:
    """(lang, phrase, a, l, r, n, score): phrases of 2 to ``longest`` words, counted and scored in each language.

    Texts are split at punctuation marks and line ends, and the pieces at blanks, with A-Z in lower case. A phrase
    occurs ``a`` times, at least ``least``; its language has ``n`` words. Cut in two, its parts
    occur ``l`` and ``r`` times, and ``score`` is a thousand times a * n / (l * r), rounded down, for the cut where this is
    least; of equal ones, the first. A phrase is left out if a longer one holds it in ``absorbed`` per cent
    or more of its occurrences. A null language is ``und``; null texts have no words, and repeated rows count each.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counted = _count_words(docs).where(F.col("phrase").isNull() | (F.col("n") >= least))
    counted = materialize(counted, output_dir(spark, "word-counts"))
    levels = [counted.where("phrase is not null")]
    for length in range(2, longest + 1):
        levels.append(materialize(_count_longer(docs, levels[-1], length, least), output_dir(spark, "phrase-counts")))

    counts = candidates = None
    for length, level in enumerate(levels, 1):
        rows = level.select("lang", "phrase", F.col("n").alias("a"), F.lit(length).alias("length"))
        counts = rows if counts is None else counts.unionByName(rows)
        if length > 1:
            candidates = rows if candidates is None else candidates.unionByName(rows)
    # What a longer phrase absorbs, the next longer one does already.
    inner = F.explode(F.array(F.expr("substring_index(phrase, ' ', length - 1)"), F.expr("substring_index(phrase, ' ', 1 - length)")))
    around = candidates.where("length > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = candidates.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < absorbed * F.col("a"), F.lit(True)))

    cuts = kept.select("lang", "phrase", "a", "length", F.explode(F.expr("sequence(1, length - 1)")).alias("cut"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', cut)")).withColumn("right", F.expr("substring_index(phrase, ' ', cut - length)"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    cuts = cuts.join(counted.where("phrase is null").select("lang", F.col("n").alias("n")), "lang")
    score = F.expr("(cast(1000 as decimal(38, 0)) * a * n) div (cast(l as decimal(38, 0)) * r)")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest")
    return cuts.groupBy("lang", "phrase", "a", "n").agg(lowest).select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")


def document_collocations(spark: SparkSession, tables_dir: str, first: int = 2000) -> DataFrame:
    """The ``first`` phrases of each language by score, then by number, then by spelling."""
    found = find_collocations(read_table(spark, tables_dir, "documents"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= first)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

"""Find stretches of words that repeat themselves, and collapse them.

A run is a stretch in which words a fixed distance apart are equal, as long as it can be. Its last
two periods are a square after which the repetition breaks off. Two suffixes, at the square's start and at
its middle, then share exactly one period: they part at an interval of the suffix array whose
depth is that period. So for every such interval, the suffixes of its smaller side look up whether the
place one depth before or behind them lies on the other side. Each square found is
rotated to the left as far as words repeat, and squares that cover the same stretch are one run.

All texts of a block share one suffix array. Their words count as different from those of other texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conform.llm.words import NOT_SPACE, Words, add_columns, mix, split_words

# Suffixes that look up their neighbours at once.
TOGETHER = 1 << 20


class SuffixArray:
    """The order of all suffixes; ``ranks[i]`` tells which of them are equal in their first ``2 ** i`` symbols."""

    def __init__(self, symbols: np.ndarray) -> None:
        n = len(symbols)
        self.order = np.argsort(symbols)
        sorted_symbols = symbols[self.order]
        # Behind the last symbol stands rank 0. All others are one more than the first place of their group.
        rank = np.zeros(n + 1, np.int32)
        opens = np.concatenate([[True], sorted_symbols[1:] != sorted_symbols[:-1]])
        rank[self.order] = np.maximum.accumulate(np.where(opens, np.arange(n), 0)) + 1
        self.ranks, places = [rank], np.arange(n)
        while True:
            places = places[~(opens & np.append(opens[1:], True))]
            if not len(places):
                return
            width, rank = 1 << (len(self.ranks) - 1), rank.copy()
            suffixes = self.order[places]
            keys = rank[suffixes].astype(np.int64) << 32 | rank[np.minimum(suffixes + width, n)]
            order = np.argsort(keys)
            keys, suffixes = keys[order], suffixes[order]
            opens = np.concatenate([[True], keys[1:] != keys[:-1]])
            self.order[places] = suffixes
            rank[suffixes] = places[np.maximum.accumulate(np.where(opens, np.arange(len(places)), 0))] + 1
            self.ranks.append(rank)

    def common(self) -> np.ndarray:
        """How many symbols each suffix shares with the next one in order."""
        shared = np.zeros(max(len(self.order) - 1, 0), np.int64)
        a, b = self.order[:-1], self.order[1:]
        near = np.flatnonzero(self.ranks[0][a] == self.ranks[0][b])
        a, b, length = a[near], b[near], np.zeros(len(near), np.int64)
        for i in reversed(range(len(self.ranks))):
            length += (self.ranks[i][a + length] == self.ranks[i][b + length]).astype(np.int64) << i
        shared[near] = length
        return shared

    def rotated(self, starts: np.ndarray, periods: np.ndarray) -> np.ndarray:
        """How far left the repetition that holds at ``starts`` reaches."""
        starts = starts.copy()
        for i in reversed(range(len(self.ranks))):
            before = np.maximum(starts - (1 << i), 0)
            equal = (starts >= 1 << i) & (self.ranks[i][before] == self.ranks[i][before + periods])
            starts[equal] -= 1 << i
        return starts


def _sides(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(split, first, last) for each place where suffixes part: its interval's places, the left side up to ``split``."""
    before, after = np.full(len(shared), -1), np.full(len(shared), len(shared))
    # Of places between suffixes that share nothing, only those beside others matter.
    some = np.concatenate([[False], shared > 0, [False]])
    places = np.flatnonzero(some[:-2] | some[1:-1] | some[2:])
    waiting, opened, closed, closers = [(-1, -1)], [], [], []
    for i, depth in zip(places.tolist(), shared[places].tolist()):
        while waiting[-1][0] > depth:
            closed.append(waiting.pop()[1])
            closers.append(i)
        opened.append(waiting[-1][1])
        waiting.append((depth, i))
    before[places] = opened
    after[closed] = closers
    split = np.flatnonzero(shared)
    return split, before[split] + 1, after[split]


def _squares(array: SuffixArray, shared: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(start, period) of all squares after which the repetition breaks off."""
    n, place = len(array.order), array.ranks[-1][:-1] - 1
    split, first, last = _sides(shared)
    left = split - first < last - split
    # The smaller side's places, and the other side's range.
    start, size = np.where(left, first, split + 1), np.where(left, split - first + 1, last - split)
    low, high = np.where(left, split + 1, first), np.where(left, last, split)
    ends = np.cumsum(size)
    for cut in np.split(np.arange(len(split)), np.flatnonzero(np.diff(ends // TOGETHER)) + 1):
        which = np.repeat(cut, size[cut])
        suffixes = array.order[np.arange(len(which)) + np.repeat(start[cut] - np.cumsum(size[cut]) + size[cut], size[cut])]
        depth = shared[split[which]]
        for partner, begins in ((suffixes + depth, suffixes), (suffixes - depth, suffixes - depth)):
            there = place[np.clip(partner, 0, n - 1)]
            found = (partner >= 0) & (partner < n) & (there >= low[which]) & (there <= high[which])
            yield begins[found], depth[found]


def maximal_runs(symbols: np.ndarray, least: int) -> np.ndarray:
    """Rows of (start, length, period), by start and period: all runs of two periods and ``least`` symbols or more."""
    if not len(symbols):
        return np.empty((0, 3), np.int64)
    array = SuffixArray(symbols)
    squares = list(_squares(array, array.common())) or [(np.empty(0, np.int64),) * 2]
    starts, periods = (np.concatenate([s[i] for s in squares]) for i in (0, 1))
    ends = starts + 2 * periods
    starts = array.rotated(starts, periods)
    long = ends - starts >= least
    starts, ends, periods = starts[long], ends[long], periods[long]
    order = np.lexsort([periods, ends, starts])
    starts, ends, periods = starts[order], ends[order], periods[order]
    # A stretch that repeats every three words does so every six, too: the least period counts.
    own = np.concatenate([[True], (starts[1:] != starts[:-1]) | (ends[1:] != ends[:-1])])[:len(starts)]
    runs = np.stack([starts, ends - starts, periods], axis=1)[own]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def _collapsed(words: Words, runs: np.ndarray) -> list[bytes]:
    """The words of each text with one space between them, without those behind the first period of a run."""
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    whole = np.logical_and.reduceat(np.append(kept, True), words.first[:-1])
    data, texts = words.data.tobytes(), []
    for i, (a, b) in enumerate(zip(words.offsets.tolist(), words.offsets[1:].tolist())):
        own = data[a:b].split()
        texts.append(b" ".join(own if whole[i] else compress(own, kept[words.first[i]:words.first[i + 1]].tolist())))
    return texts


def find_runs(docs: DataFrame, text: str = "text", least: int = 12) -> DataFrame:
    """``docs`` with ``runs array<struct<start, length, period>>`` and ``collapsed string``.

    Words are runs of anything but white space, numbered from 0 in each whole text. A run has at least
    two periods and ``least`` words; ``collapsed`` keeps only the first period of each, with one space between
    words. A null or blank text has no runs and an empty ``collapsed``. Repeated rows are
    treated each for itself, and columns named ``runs`` or ``collapsed`` are replaced.
    """
    names = ["start", "length", "period"]

    def find(batch: pa.RecordBatch) -> list[pa.Array]:
        words = split_words(batch[text], NOT_SPACE, lower=False)
        owners = words.owners()
        runs = maximal_runs(words.hashes ^ mix(owners + 1), least)
        collapsed = _collapsed(words, runs)
        offsets = np.searchsorted(runs[:, 0], words.first)
        place = runs[:, 0] - words.first[owners[runs[:, 0]]]
        rows = pa.StructArray.from_arrays([pa.array(place), pa.array(runs[:, 1]), pa.array(runs[:, 2])], names)
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows), pa.array(collapsed, pa.binary()).cast(pa.string())]

    return add_columns(docs, text, f"runs array<struct<{', '.join(f'{n}: bigint' for n in names)}>>, collapsed string", find)


def run_digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text's number of runs, its longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first in the text counts, then that of the least period. Texts without runs have nulls there.
    """
    found = find_runs(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text").drop("text")
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    told = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("longest"),
                         F.sha2(F.array_join(told, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length, period = -F.col("longest.shorter"), F.col("longest.period")
    return found.select(
        F.col("doc_id").alias(doc_id), "n_runs", F.col("longest.start").alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")

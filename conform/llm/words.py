"""Words of many texts at once, as 64-bit hashes computed on their UTF-8 bytes.

A task gets texts as Arrow columns. Splitting and hashing every word of a block
of texts with a handful of NumPy passes over the bytes costs a few nanoseconds
a byte, and never builds a Python string per word. Word characters are given as
a class of bytes, which is exact for any class that treats all non-ASCII
characters alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# A-Z become a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# White space: tab, line feed, vertical tab, form feed, carriage return, space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

# Lower-case letters, digits and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True

# Texts are taken in blocks of about so many bytes, which bounds a task's memory.
BLOCK_BYTES = 256 << 10

_STEP = 0x9E3779B97F4A7C15 | 1
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
_powers = {_STEP: np.ones(1, np.uint64), _STEP_INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** i mod 2**64 for i below n; kept between calls and grown by doubling."""
    table = _powers[base]
    while len(table) < n:
        table = np.concatenate([table, table * np.uint64(pow(base, len(table), 1 << 64))])
    _powers[base] = table
    return table[:n]


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and where each distinct key begins in it."""
    order = np.argsort(keys)
    in_order = keys[order]
    return order, np.flatnonzero(np.append(True, in_order[1:] != in_order[:-1])[:len(keys)])


@dataclass
class Words:
    """Words of a block of texts, in order.

    Text i holds words first[i]:first[i + 1] and bytes offsets[i]:offsets[i + 1] of ``data``; words
    start and end at places in ``data``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after another, and each text's offset; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray, lower: bool = True) -> Words:
    """Words of every text: maximal runs of ``word_bytes`` after lower-casing A-Z."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = word_bytes[data]
    filled = offsets[:-1] < offsets[1:]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    borders = offsets[:-1][filled]
    opens[borders] = inside[borders]
    borders = offsets[1:][filled] - 1
    closes[borders] = inside[borders]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_STEP, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power_table(_STEP_INVERSE, len(data) + 1)[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data, offsets)


def runs(words: Words, length: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``length`` consecutive words of one text, and its first word.

    With ``short``, a text with fewer words, but not none, gives its whole sequence as one run.
    """
    n = len(words.hashes)
    total = np.zeros(n, np.uint64)
    left = np.repeat(words.first[1:], words.counts) - np.arange(n)
    for i in range(length):
        here = n - i
        if here <= 0:
            break
        term = words.hashes[i:] * np.uint64(pow(_STEP, i + 1, 1 << 64))
        total[:here] += np.where(left[:here] > i, term, np.uint64(0))
    full = left >= length
    if short:
        brief = words.first[:-1][(words.counts > 0) & (words.counts < length)]
        full[brief] = True
    at = np.flatnonzero(full)
    return mix(total[at] + np.minimum(left[at], length).astype(np.uint64)), at


def blocks(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose texts or lists hold about ``BLOCK_BYTES``, or one that holds more."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lists = pa.types.is_list(batch.schema.field(column).type)
        sizes = pc.list_value_length(batch[column]) if lists else pc.binary_length(batch[column])
        sizes = pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64) * (4 if lists else 1)
        part = np.cumsum(sizes) // BLOCK_BYTES
        cuts = np.flatnonzero(np.diff(part)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(a, b - a)


def add_columns(df: DataFrame, text: str, columns: str,
                compute: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """``df`` with ``columns`` (a DDL list) that ``compute`` makes from a block of its rows.

    Columns of ``df`` that have one of these names, in any case, are replaced.
    """
    added = StructType.fromDDL(columns)
    names = {name.lower() for name in added.names}
    kept = [f for f in df.schema.fields if f.name.lower() not in names]

    def extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text):
            arrays = [batch[f.name] for f in kept] + compute(batch)
            yield pa.RecordBatch.from_arrays(arrays, [f.name for f in kept] + added.names)

    return df.mapInArrow(extend, StructType([*kept, *added.fields]))


def numbered(docs: DataFrame, *kept: str) -> DataFrame:
    """The same rows with all columns but ``kept`` named by their place, so that none clashes with one that is added."""
    return docs.toDF(*[c if c in kept else f"_{i}" for i, c in enumerate(docs.columns)])

"""Which columns of a table determine which others, exactly or nearly.

For a pair of columns, the rows to remove are those outside each determinant
value's most frequent dependent value. Counting that for every pair of a wide
table would count some pairs in vain: a constant column depends on every other
one, and a column without repeated values determines them all. One pass over
the columns' frequencies settles these, and tells frequent values from rare ones.

Handing on the pairs of values of every two columns would take many times the table's own size. Instead, every row goes
to one task for each rare value that it holds, where all rows with this value meet: what the value determines, and how
often it occurs with each frequent value, is known there for good. Only pairs of two frequent values are counted in
many tasks and summed, and there are few of them. Cells are 64-bit hashes, and rows travel in compressed blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conform.operators.clean import col
from conform.plans.output import materialize, output_dir

# Stands for NULL among the hashes of cells. It is the least of them, so its number is always 1.
NULL = -(2**63)

# Rows that a task counts or sends at once, and about as many with rare values of a column that meet in one group: 8 bytes a cell.
BLOCK_ROWS = 131_072

# A value in more than this share of the rows is frequent: fewer than 1,000 for each column.
FREQUENT = 0.001

FOUND = "determinant int, dependent int, a int, n bigint"


def _hashed(df: DataFrame, columns: list[str]) -> DataFrame:
    """Every cell as a hash, in columns named by their position."""
    return df.select(*[F.when(col(c).isNull(), F.lit(NULL)).otherwise(F.xxhash64(col(c))).alias(f"c{i}") for i, c in enumerate(columns)])


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rows in blocks of about ``BLOCK_ROWS``, one array row for each column."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(np.stack([c.to_numpy() for c in batch.columns]))
        size += batch.num_rows
        if size >= BLOCK_ROWS:
            yield np.concatenate(waiting, axis=1)
            waiting, size = [], 0
    if size:
        yield np.concatenate(waiting, axis=1)


def _numbers(block: np.ndarray, frequent: list[np.ndarray]) -> np.ndarray:
    """The number of each cell's value among the column's ``frequent`` ones, from 1; 0 for a rare value."""
    numbers = np.zeros(block.shape, np.int64)
    for own, column, values in zip(numbers, block, frequent):
        at = np.minimum(np.searchsorted(values, column), len(values) - 1)
        own[:] = np.where(values[at] == column, at + 1, 0)
    return numbers


def _count_both(left: np.ndarray, right: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different pairs of the two columns' numbers, in order, and how often each occurs; ``right`` is below ``width``."""
    both = left * width + right
    if len(both) and (int(left.max()) + 1) * width <= 4 * len(both):
        counts = np.bincount(both)
        seen = np.flatnonzero(counts)
        counts = counts[seen]
    else:
        seen, counts = np.unique(both, return_counts=True)
    return *np.divmod(seen, width), counts


def _frequent_pairs(block: np.ndarray, frequent: list[np.ndarray], pairs: list[tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    """(i, j, a, b, n): how often frequent values of two columns, or NULL, occur together."""
    numbers = _numbers(block, frequent)
    for i, j in pairs:
        a, b, n = _count_both(numbers[i], numbers[j], len(frequent[j]) + 1)
        real = (a > 0) & (b > 0) & (a + b > 2)
        a, b, n = (x[real] for x in (a, b, n))
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(a), i, np.int32)), pa.array(np.full(len(a), j, np.int32)),
                                          pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(n)], ["i", "j", "a", "b", "n"])


def _deal(block: np.ndarray, frequent: list[np.ndarray], groups: dict[int, int]) -> Iterator[pa.RecordBatch]:
    """(place, part, size, packed): for each column in ``groups``, the rows with a rare value of it, dealt by this value.

    Frequent values are replaced by their numbers, which are as unlikely to equal a hash as another hash is.
    """
    numbers = _numbers(block, frequent)
    cells = np.where(numbers > 0, numbers, block)
    for i, parts in groups.items():
        rows = np.flatnonzero(numbers[i] == 0)
        part = block[i][rows] % parts
        rows = rows[np.argsort(part, kind="stable")]
        sizes = np.bincount(part, minlength=parts)
        chosen, ends = np.flatnonzero(sizes), np.cumsum(sizes)
        for p in chosen.tolist():
            packed = pa.compress(cells[:, rows[ends[p] - sizes[p]:ends[p]]].tobytes(), codec="zstd", asbytes=True)
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([p], pa.int32()), pa.array([sizes[p]], pa.int64()),
                                              pa.array([packed], pa.binary())], ["place", "part", "size", "packed"])


def _settle(cells: np.ndarray, i: int, others: list[int], frequent: list[np.ndarray]) -> pa.Table:
    """What all rows with some rare values of column ``i`` say, as ``FOUND``.

    With ``a`` 0, ``n`` rows must go for these values to determine the dependent. Otherwise ``a`` is a frequent value of
    another column, and ``n`` how often it occurs with that one of these values with which it occurs most.
    """
    _, own = np.unique(cells[i], return_inverse=True)
    found = []
    for j in others:
        values, places = np.unique(cells[j], return_inverse=True)
        a, b, n = _count_both(own, places, len(values))
        kept = np.maximum.reduceat(n, np.flatnonzero(np.diff(a, prepend=-1))).sum()
        found.append(([i], [j], [0], [len(own) - kept]))
        other = values[b]
        real = (other > 1) & (other <= len(frequent[j]))
        most = np.zeros(len(frequent[j]) + 1, np.int64)
        np.maximum.at(most, other[real], n[real])
        seen = np.flatnonzero(most)
        found.append((np.full(len(seen), j), np.full(len(seen), i), seen, most[seen]))
    columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0)] * 4
    types = (np.int32, np.int32, np.int32, np.int64)
    return pa.table([pa.array(x.astype(t)) for x, t in zip(columns, types)], names=["determinant", "dependent", "a", "n"])


def column_dependencies(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(determinant, dependent, rows, violations, strength) for every ordered pair of different columns.

    ``rows`` have a non-NULL determinant; ``violations`` is the fewest of them that must go so that
    equal determinants always have equal dependents, a NULL dependent being a value like any other.
    ``strength`` is 1 - violations / rows, NULL without rows. Values are compared as stored; repeated rows count each.
    """
    spark = df.sparkSession
    names = columns if columns is not None else df.columns
    cells = materialize(_hashed(df, names), output_dir(spark, "cell-hashes"))
    counts = materialize(cells.unpivot([], cells.columns, "place", "value").groupBy("place", "value").agg(F.count(F.lit(1)).alias("n")),
                         output_dir(spark, "cell-counts"))
    often, real = F.col("n") > cells.count() * FREQUENT, F.col("value") != NULL
    facts = {r.place: r for r in counts.groupBy("place").agg(
        F.coalesce(F.sum(F.when(real, F.col("n"))), F.lit(0)).alias("rows"), F.count_if(real).alias("values"), F.count(F.lit(1)).alias("kinds"),
        F.coalesce(F.sum(F.when(real & often, F.col("n"))), F.lit(0)).alias("often")).collect()}
    rows = [facts[c].rows if c in facts else 0 for c in cells.columns]
    several = [j for j, c in enumerate(cells.columns) if c in facts and facts[c]["kinds"] > 1]
    repeats = [i for i, c in enumerate(cells.columns) if c in facts and facts[c]["values"] < facts[c].rows]
    known = counts.where(often & real).select("place", "value").toPandas().groupby("place")["value"].agg(list)
    frequent = [np.sort(np.array([NULL, *known.get(c, [])], np.int64)) for c in cells.columns]
    # Rare values that aren't repeated determine everything, and occur once with any other value.
    groups = {i: -(-(rows[i] - facts[f"c{i}"].often) // BLOCK_ROWS) for i in repeats if rows[i] > facts[f"c{i}"].often}
    pairs = [(i, j) for i in several for j in several if i < j]
    pairs += [(i, j) for i in repeats if i not in several for j in several]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            yield from _frequent_pairs(block, frequent, pairs)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            yield from _deal(block, frequent, groups)

    def settle(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        i, parts = key[0].as_py(), zip(table["size"].to_pylist(), table["packed"])
        parts = [np.frombuffer(pa.decompress(packed.as_buffer(), size * len(names) * 8, codec="zstd"), np.int64).reshape(len(names), size)
                 for size, packed in parts]
        return _settle(np.concatenate(parts, axis=1), i, [j for j in {*several, *repeats} if j != i], frequent)

    # For each pair, how many rows have a frequent determinant, and how many such values there are.
    every = spark.createDataFrame(
        [(i, j, a, b, rows[i], *((facts[f"c{i}"].often, len(frequent[i]) - 1) if i in repeats and j in several else (0, 0)))
         for i, a in enumerate(names) for j, b in enumerate(names) if i != j],
        "i int, j int, determinant string, dependent string, rows bigint, often bigint, values bigint")
    together = cells.mapInArrow(count, "i int, j int, a int, b int, n bigint").groupBy("i", "j", "a", "b").agg(F.sum("n").alias("n"))
    sides = F.array(F.struct(F.col("i").alias("determinant"), F.col("j").alias("dependent"), "a", "n"),
                    F.struct(F.col("j").alias("determinant"), F.col("i").alias("dependent"), F.col("b").alias("a"), "n"))
    found = together.select(F.inline(sides)).where("a > 1")
    if groups:
        # Rows with the same key of the table hold much the same values, which compress well side by side.
        key = f"c{max(groups, key=lambda i: facts[f'c{i}']['values'])}"
        sorted_cells = cells.repartitionByRange(key, F.xxhash64(*cells.columns)).sortWithinPartitions(key)
        dealt = sorted_cells.mapInArrow(deal, "place int, part int, size bigint, packed binary")
        found = found.unionByName(dealt.groupBy("place", "part").applyInArrow(settle, FOUND))
    found = found.groupBy("determinant", "dependent", "a").agg(F.max("n").alias("most"), F.sum("n").alias("n"))
    found = found.groupBy(F.col("determinant").alias("i"), F.col("dependent").alias("j")).agg(
        F.sum(F.when(F.col("a") == 0, F.col("n")).otherwise(0)).alias("rare"),
        # Of a frequent value's rows, one can always stay.
        F.sum(F.when(F.col("a") > 0, F.col("most") - 1).otherwise(0)).alias("kept"))
    every = every.join(found, ["i", "j"], "left")
    zero = F.lit(0)
    violations = F.when(F.col("values") + F.coalesce("rare", zero) > 0, F.col("often") - F.col("values") - F.coalesce("kept", zero)
                        + F.coalesce("rare", zero)).otherwise(0).cast("bigint")
    return every.select("determinant", "dependent", "rows", violations.alias("violations"),
                        F.when(F.col("rows") > 0, 1 - violations / F.col("rows")).alias("strength"))


def shared_values(columns: DataFrame) -> DataFrame:
    """From (table_name, column_name, value, value_count): every ordered pair of columns that have values in common.

    Gives (from_table, from_column, to_table, to_column, from_values, matched, coverage, to_unique). Each
    value leads to the set of columns that hold it; pairs are counted from these sets, of which there are far
    fewer than values. So no column is ever joined with another.
    """
    spark = columns.sparkSession
    # Long texts are told apart by a digest, marked so that no short text equals it.
    key = F.when(F.octet_length("value") > 64, F.concat(F.lit("\0"), F.sha2("value", 256))).otherwise(F.col("value"))
    held = materialize(columns.select(F.struct("table_name", "column_name").alias("column"), key.alias("key"), "value_count"),
                       output_dir(spark, "column-values"))
    facts = held.groupBy("column").agg(F.count(F.lit(1)).alias("values"), (F.max("value_count") == 1).alias("alone"))
    sets = held.groupBy("key").agg(F.sort_array(F.collect_set("column")).alias("columns")).groupBy("columns").agg(F.count(F.lit(1)).alias("n"))
    sides = sets.where(F.size("columns") > 1).select("columns", "n", F.explode("columns").alias("one"))
    pairs = sides.select("one", F.explode("columns").alias("other"), "n").where("one <> other")
    matched = pairs.groupBy("one", "other").agg(F.sum("n").alias("matched"))
    matched = matched.join(facts.select(F.col("column").alias("one"), F.col("values").alias("from_values")), "one")
    matched = matched.join(facts.select(F.col("column").alias("other"), F.col("alone").alias("to_unique")), "other")
    return matched.select(
        F.col("one.table_name").alias("from_table"), F.col("one.column_name").alias("from_column"),
        F.col("other.table_name").alias("to_table"), F.col("other.column_name").alias("to_column"),
        "from_values", "matched", (F.col("matched") / F.col("from_values")).alias("coverage"), "to_unique")

"""Score text quality with a sparse ensemble of rules.

Small decision trees are fitted to labelled texts' statistics. Every path from a
root to a node is a rule, a conjunction of thresholds. A logistic model with a lasso penalty gives
most rules no weight; the few that stay become one Spark expression over the
statistics, which scores any number of texts and can be read by people.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conform.llm.rows import without, written
from conform.llm.words import NOT_SPACE, add_columns, split_words
from conform.plans.output import materialize, output_dir
from conform.sources.tables import read_table

# Labelled texts to learn from, at most; a bounded choice by the hash of their ids.
TRAINING_TEXTS = 20_000

# Texts with a lower score are rejected.
LEAST_SCORE = 0.3

# Groups of characters whose share of a text is a statistic.
CHARACTERS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "space": b" \t\v\f\r", "line": b"\n",
    "stop": b".,;:?'\"()-", "shout": b"!", "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
}
STATISTICS = [*[f"{name}_share" for name in CHARACTERS], "word_count", "word_bytes", "distinct_share",
              "top_word_share", "repeat_share", "marked_share"]


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``stats`` of numbers about each whole text; all 0 for a null or empty one."""
    kinds = np.zeros(256, np.uint8)
    for i, group in enumerate(CHARACTERS.values(), 1):
        kinds[list(group)] = i
    ends_word = np.zeros(256, bool)
    ends_word[list(CHARACTERS["symbol"] + CHARACTERS["shout"])] = True

    def measure(batch: pa.RecordBatch) -> list[pa.Array]:
        words = split_words(batch[text], NOT_SPACE, lower=False)
        n, owner = batch.num_rows, words.owners()
        sizes = np.diff(words.offsets)
        per = lambda counts, whole: np.divide(counts, whole, out=np.zeros(n), where=whole > 0)
        at = np.repeat(np.arange(n, dtype=np.int64) * 8, sizes) + kinds[words.data]
        shares = [per(c, sizes) for c in np.bincount(at, minlength=8 * n).reshape(n, 8).T[1:]]
        order = np.lexsort((words.hashes, owner))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(owner[order]) != 0) | (np.diff(words.hashes[order]) != 0)
        firsts = np.flatnonzero(new)
        top = np.zeros(n)
        np.maximum.at(top, owner[order][firsts], np.diff([*firsts, len(order)]))
        again = np.zeros(len(order), bool)
        again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
        count = lambda mask: np.bincount(owner[mask], minlength=n)
        counts = words.counts
        values = [*shares, counts, per(np.bincount(owner, words.ends - words.starts, n), counts),
                  per(count(order[firsts]), counts), per(top, counts), per(count(again), counts),
                  per(count(ends_word[words.data[words.ends - 1]]), counts)]
        return [pa.StructArray.from_arrays([pa.array(v, pa.float64()) for v in values], STATISTICS)]

    return add_columns(docs, text, f"stats struct<{', '.join(f'{name}: double' for name in STATISTICS)}>", measure)


@dataclass(frozen=True)
class Rule:
    """Holds where every (statistic, threshold, above) does; adds ``weight`` to the log-odds."""

    tests: tuple[tuple[str, float, bool], ...]
    weight: float = 0.0


@dataclass(frozen=True)
class QualityModel:
    """The rules that kept a weight, and the log-odds without any."""

    bias: float
    rules: tuple[Rule, ...]

    def score(self, stats: str = "stats") -> Column:
        """The probability of good quality as an expression over the statistics."""
        odds = F.lit(self.bias)
        for rule in self.rules:
            holds = F.lit(True)
            for name, threshold, above in rule.tests:
                value = F.col(stats)[name]
                holds &= (value > threshold) if above else (value <= threshold)
            odds += F.when(holds, rule.weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def _tree_rules(x: np.ndarray, y: np.ndarray, depth: int, path: tuple = ()) -> list[tuple]:
    """Paths of one least-squares tree over all statistics, as tuples of (statistic, threshold, above)."""
    if depth == 0 or len(y) < 20 or np.ptp(y) == 0:
        return []
    best = (1e-9, None, None)
    for j in range(x.shape[1]):
        order = np.argsort(x[:, j], kind="stable")
        values, left = x[order, j], np.cumsum(y[order])[:-1]
        n = np.arange(1, len(y))
        gain = left**2 / n + (left[-1] + y[order[-1]] - left) ** 2 / (len(y) - n) - y.sum() ** 2 / len(y)
        gain[(values[1:] == values[:-1]) | (n < 5) | (n > len(y) - 5)] = 0
        i = int(np.argmax(gain))
        if gain[i] > best[0]:
            best = (gain[i], j, (values[i] + values[i + 1]) / 2)
    _, j, threshold = best
    if j is None:
        return []
    above, rules = x[:, j] > threshold, []
    for side in (False, True):
        here = (*path, (j, float(threshold), side))
        chosen = above == side
        rules += [here, *_tree_rules(x[chosen], y[chosen], depth - 1, here)]
    return rules


def fit_rules(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, penalty: float = 0.002,
              steps: int = 600, seed: int = 7) -> QualityModel:
    """Rules from trees on random halves of the rows and statistics, weighted by a lasso logistic regression.

    With labels of one kind only, the model has no rules and always gives their share.
    """
    share = float(np.clip(y.mean() if len(y) else 1.0, 0.001, 0.999))
    rng, paths = np.random.default_rng(seed), {}
    for _ in range(trees):
        rows = rng.random(len(y)) < 0.5
        columns = np.sort(rng.choice(x.shape[1], size=(x.shape[1] + 1) // 2, replace=False))
        for path in _tree_rules(x[rows][:, columns], y[rows] - share, depth):
            paths[tuple((int(columns[j]), t, side) for j, t, side in path)] = None
    bias = float(np.log(share / (1 - share)))
    if not paths:
        return QualityModel(bias, ())
    holds = np.ones((len(y), len(paths)))
    for i, path in enumerate(paths):
        for j, threshold, side in path:
            holds[:, i] *= (x[:, j] > threshold) == side
    weights, ahead, momentum = np.zeros(len(paths)), np.zeros(len(paths)), 1.0
    rate = 4 * len(y) / max(np.linalg.norm(np.column_stack([holds, np.ones(len(y))]), 2) ** 2, 1e-9)
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(bias + holds @ ahead))) - y
        bias -= rate * error.mean()
        moved = ahead - rate * (holds.T @ error) / len(y)
        moved = np.sign(moved) * np.maximum(np.abs(moved) - rate * penalty, 0)
        faster = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, weights, momentum = moved + (momentum - 1) / faster * (moved - weights), moved, faster
    kept = [Rule(tuple((STATISTICS[j], t, side) for j, t, side in path), float(w)) for path, w in zip(paths, weights) if w]
    return QualityModel(float(bias), tuple(kept))


def learn_quality(measured: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> QualityModel:
    """A model from rows of (doc_id, stats) and labels of (doc_id, quality); unlabelled rows take no part.

    At most ``most`` labelled rows are brought to the driver, those with the smallest hash of their id.
    """
    known = measured.join(labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality"), "doc_id")
    rows = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most).select("stats.*", "quality").collect()
    table = np.array([tuple(r) for r in rows], float).reshape(-1, len(STATISTICS) + 1)
    return fit_rules(table[:, :-1], table[:, -1])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score from its text alone; a fifth of the labels is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    measured = materialize(text_statistics(docs).drop("text"), output_dir(spark, "text-statistics"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_quality(measured.where(~held_out), read_table(spark, tables_dir, "labels"))
    scored = measured.select("doc_id", held_out.alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """The documents that score at least ``least`` by a model learnt from their own labels, with their columns as they came."""
    spark, row = docs.sparkSession, F.xxhash64("text")
    measured = text_statistics(docs.select("doc_id", row.alias("row"), "text")).drop("text")
    measured = written(measured, "text-statistics")
    model = learn_quality(measured, labels)
    return without(docs, row, measured.where(model.score() < least).select("row").distinct())

"""Join documents whose word shingles overlap, exactly, with trees of bitmap signatures.

A document is the set of its distinct shingles. Two sets of Jaccard similarity t
or more, of a and b shingles, differ in at most (a + b)(1 - t) / (1 + t) of them. So if the space of
shingles is cut into more regions than that, both sets are the same in some region. The
join's top level uses this: it leaves out sets that have fewer regions in common with
others than any link needs. The rest are tied where they are equal in a region, the most frequent
regions apart that no link depends on, and sets connected that way form a family.

Below it, each family gets a signature tree. Its nodes hold the combined bitmap of
their sets' shingles and the range of the sets' sizes. The tree is walked against itself: a
pair of nodes is dropped when its sizes or the most shingles that its bitmaps can
share rule out any link, or when all its sets are known to be connected.
Pairs of sets that remain are compared shingle by shingle. No link between components is lost, and
no list of all pairs is ever made.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conform.llm.components import smallest_reachable
from conform.llm.rows import few, without, written
from conform.llm.words import NOT_SPACE, add_columns, mix, runs, split_words
from conform.plans.output import materialize, output_dir
from conform.sources.tables import read_table

# A family's sets are handled by one task up to so many shingles in all (8 bytes each); larger ones are split.
TASK_SHINGLES = 2_000_000

# Marks parts that hold sets of several components.
MIXED = -(2**63)

# Children of a tree node, and bytes of bitmaps that are compared at once.
FAN, PAIR_BYTES = 8, 1 << 22


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = split_words(texts, NOT_SPACE)
    hashes, at = runs(words, length)
    first = np.searchsorted(at, words.first)
    sets = []
    for a, b in zip(first, first[1:]):
        own = np.sort(hashes[a:b])
        sets.append(own[np.concatenate([own[:1] == own[:1], own[1:] != own[:-1]])])
    return sets


def _regions(own: np.ndarray, similarity: float) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """(size class, filled regions, where each starts, least number in common) for the two classes of a set's pairs.

    The number of regions follows from the size class of the larger set of a pair. A set can
    be the larger one, or the smaller one of a pair whose larger set is a class above. Two sets that
    reach ``similarity`` differ in so few shingles that at least as many filled regions as stated are the same.
    """
    ratio = (1 + 1e-9) / similarity
    share = (1 - similarity) / (1 + similarity)
    size_class = int(np.log(len(own)) / np.log(ratio) + 1e-9)
    for larger in (size_class, size_class + 1):
        largest = ratio ** (larger + 1)
        most_different = int(2 * largest * share + 1e-6)
        regions = most_different + 2 + most_different // 16
        region = ((own >> np.uint64(32)) * np.uint64(regions)) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], region[1:] != region[:-1]]))
        differing = int((len(own) + min(len(own) / similarity, largest)) * share + 1e-6)
        yield larger, region[starts], starts, len(starts) - differing


def region_keys(own: np.ndarray, similarity: float) -> np.ndarray:
    """Keys of a set's regions; two different sets that reach ``similarity`` have some in common.

    A key's last bit is that of its size class. Regions without shingles say little, so they give no keys. Should a
    set have so many of them that a partner might be equal in these only, its first shingles are
    keys too: of two linked sets, the first 1 - t of each share a shingle.
    """
    keys = []
    for larger, filled, starts, least in _regions(own, similarity):
        name = mix(filled + np.uint64(larger << 40))
        found = [mix(np.add.reduceat(mix(own), starts) ^ name)]
        if least < 1:
            found.append(own[:len(own) - int(np.ceil(similarity * len(own) - 1e-6)) + 1])
        keys.append(np.concatenate(found) & ~np.uint64(1) | np.uint64(larger & 1))
    return np.unique(np.concatenate(keys))


def least_common(own: np.ndarray, similarity: float) -> list[int]:
    """How many keys with last bit 0, and how many with 1, a set has in common with any set that it is linked to by these."""
    least = {larger & 1: max(1, common) for larger, _, _, common in _regions(own, similarity)}
    return [least[0], least[1]]


class Connected:
    """Which of n things are connected so far."""

    def __init__(self, n: int) -> None:
        self.above = np.arange(n)

    def root(self, i: int) -> int:
        while self.above[i] != i:
            self.above[i] = self.above[self.above[i]]
            i = self.above[i]
        return int(i)

    def join(self, i: int, j: int) -> None:
        i, j = self.root(i), self.root(j)
        self.above[max(i, j)] = min(i, j)

    def roots(self) -> np.ndarray:
        while True:
            higher = self.above[self.above]
            if np.array_equal(higher, self.above):
                return higher
            self.above = higher


class SignatureTree:
    """Sets in leaves of ``FAN``, and nodes above them with combined bitmaps and size ranges."""

    def __init__(self, sets: list[np.ndarray], similarity: float) -> None:
        self.sets, self.similarity = sets, similarity
        sizes = np.array([len(s) for s in sets])
        # Wide enough for most sets; a much larger one only hides more of its shingles.
        width = max(64, 1 << int(np.ceil(np.log2(8 * sizes.mean()))))
        self.together = max(1, PAIR_BYTES // (FAN**2 * width // 8))
        bits, step = np.empty((len(sets), width // 64), np.uint64), max(1, PAIR_BYTES // width)
        for i in range(0, len(sets), step):
            own = sets[i:i + step]
            marks = np.zeros((len(own), width), bool)
            marks[np.repeat(np.arange(len(own)), sizes[i:i + step]), np.concatenate(own) & np.uint64(width - 1)] = True
            bits[i:i + step] = np.packbits(marks, axis=1).view(np.uint64)
        # What a set's bitmap hides: shingles that fell on a bit already taken.
        hidden = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        self.levels = [(bits, sizes, sizes, hidden)]
        while len(self.levels[-1][0]) > 1:
            bits, low, high, hidden = self.levels[-1]
            at = np.arange(0, len(bits), FAN)
            self.levels.append((np.bitwise_or.reduceat(bits, at, axis=0), np.minimum.reduceat(low, at),
                                np.maximum.reduceat(high, at), np.maximum.reduceat(hidden, at)))

    def _possible(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether sets of nodes a and b can share enough shingles to be linked."""
        bits, low, high, hidden = self.levels[level]
        least = self.similarity / (1 + self.similarity) * (low[a] + low[b]) - 1e-6
        fits = (self.similarity * np.maximum(low[a], low[b]) <= np.minimum(high[a], high[b]) + 1e-6)
        shared = np.bitwise_count(bits[a] & bits[b]).sum(axis=1, dtype=np.int64)
        return fits & (shared + np.minimum(hidden[a], hidden[b]) >= least)

    def _children(self, level: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of the children of nodes a and b, each pair once."""
        n, step = len(self.levels[level - 1][0]), np.arange(FAN)
        left = np.repeat(a[:, None] * FAN + step, FAN, axis=1).ravel()
        right = np.tile(b[:, None] * FAN + step, FAN).ravel()
        real = (left < n) & (right < n) & ((left < right) if level == 1 else (left <= right))
        return left[real], right[real]

    def connect(self, connected: Connected) -> None:
        """Join all sets that a chain of links connects."""
        waiting = [(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while waiting:
            level, a, b = waiting.pop()
            if level == 0:
                for i, j in zip(a.tolist(), b.tolist()):
                    if connected.root(i) != connected.root(j) and self._linked(i, j):
                        connected.join(i, j)
                continue
            low = high = connected.roots()
            for _ in range(level):
                at = np.arange(0, len(low), FAN)
                low, high = np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)
            apart = (low[a] != high[b]) | (high[a] != low[b])
            a, b = self._children(level, a[apart], b[apart])
            possible = self._possible(level - 1, a, b)
            a, b = a[possible], b[possible]
            step = self.together
            waiting += [(level - 1, a[i:i + step], b[i:i + step]) for i in range(0, len(a), step)][::-1]

    def _linked(self, i: int, j: int) -> bool:
        a, b = self.sets[i], self.sets[j]
        shared = len(np.intersect1d(a, b, assume_unique=True))
        return shared >= self.similarity * (len(a) + len(b) - shared) - 1e-9


def _groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each run of equal keys, also where a run spans batches."""
    waiting, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch[k].to_numpy(zero_copy_only=False) for k in keys]
        cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            key = tuple(c[a] for c in columns)
            if waiting and key != last:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(a, b - a))
            last = key
    if waiting:
        yield pa.Table.from_batches(waiting)


def _connect(sets: DataFrame, keys: list[str], similarity: float) -> DataFrame:
    """(a, b): for each group of ``sets`` (id, known, shingles), links that connect what its trees find.

    Sets of one ``known`` component count as connected from the start.
    """

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, keys):
            shingles = group["shingles"].combine_chunks()
            offsets, flat = shingles.offsets.to_numpy(), shingles.values.to_numpy().view(np.uint64)
            own = [flat[a:b] for a, b in zip(offsets, offsets[1:])]
            order = sorted(range(len(own)), key=lambda i: (own[i][0], len(own[i])))
            ids, known = group["id"].to_numpy()[order], group["known"].to_numpy()[order]
            connected, first = Connected(len(order)), {}
            for i, component in enumerate(known.tolist()):
                connected.join(first.setdefault(component, i), i)
            SignatureTree([own[i] for i in order], similarity).connect(connected)
            roots = connected.roots()
            linked = roots != np.arange(len(roots))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[roots[linked]])], ["a", "b"])

    together = sets.repartition(*keys).sortWithinPartitions(*keys)
    return together.select(*keys, "id", "known", "shingles").mapInArrow(walk, "a bigint, b bigint")


def rarest_ties(keyed: DataFrame, least: DataFrame) -> DataFrame:
    """(id, others): for sets that share enough keys with others, the smallest id of each key that can tie them.

    ``keyed`` has a row (id, key) for each key of a set, and ``least`` (id, bit, least) how many keys with that last bit it has
    in common with any set that it is linked to. Of the keys that two linked sets share, the one with the
    fewest holders is thus never among the ``least`` - 1 most frequent shared keys of either. These are left out, so
    a passage that many texts hold seldom ties them.
    """
    same = Window.partitionBy("key")
    key = F.struct(F.count("*").over(same).alias("holders"), "key", F.min("id").over(same).alias("smallest"))
    shared = keyed.select("id", F.col("key").bitwiseAND(F.lit(1)).cast("int").alias("bit"), key.alias("key")).where("key.holders > 1")
    keys = shared.groupBy("id", "bit").agg(F.sort_array(F.collect_list("key")).alias("keys")).join(least, ["id", "bit"])
    rarest = F.slice("keys", F.lit(1), F.size("keys") - F.col("least") + 1)
    return keys.where(F.size("keys") >= F.col("least")).select(
        "id", F.array_distinct(F.transform(rarest, lambda k: k["smallest"])).alias("others"))


def join_similar(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 5, similarity: float = 0.8,
                 task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """(doc_id, n_shingles, component_id): each document's class of near duplicates.

    Words are runs of anything but white space, with A-Z in lower case; ``length`` of them in a row
    make a shingle, and a text of fewer words is one shingle. Documents are linked when their sets'
    Jaccard similarity is at least ``similarity``; ``component_id`` is the smallest id that links
    lead to. A null or blank text has no shingles and no links. Rows of equal texts
    form one class, whatever else they hold; a row without an id keeps none and is linked with none.
    """
    spark = docs.sparkSession
    named = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text"))

    def sign(batch: pa.RecordBatch) -> list[pa.Array]:
        sets = shingle_sets(batch["text"], length)
        digests = [[int(f(own).view(np.int64)) for own in sets] for f in (
            lambda own: np.add.reduce(own, dtype=np.uint64), lambda own: np.add.reduce(mix(own ^ np.uint64(1)), dtype=np.uint64))]
        least = [least_common(own, similarity) if len(own) else [1, 1] for own in sets]
        return [pa.array([len(own) for own in sets], pa.int64()), *[pa.array(d, pa.int64()) for d in digests],
                pa.array(least, pa.list_(pa.int32()))]

    def locate(batch: pa.RecordBatch) -> list[pa.Array]:
        keys = [region_keys(own, similarity) if len(own) else own for own in shingle_sets(batch["text"], length)]
        flat = np.concatenate(keys).view(np.int64) if keys else np.empty(0, np.int64)
        return [pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, keys)]), pa.int32()), pa.array(flat))]

    signed = add_columns(named, "text", "n_shingles bigint, one bigint, two bigint, least array<int>", sign).drop("text")
    signed = written(signed, "signatures")
    content = ["n_shingles", "one", "two"]
    equal = signed.where("n_shingles > 0 and id is not null").groupBy(*content).agg(F.min("id").alias("first"))
    equal = materialize(equal, output_dir(spark, "equal-sets"))

    # One set of each content stands for all. Only those that share enough regions with others can have links;
    # they are tied to the smallest id of each region.
    single = named.join(few(equal.select(F.col("first").alias("id"))), "id", "left_semi")
    keyed = add_columns(single, "text", "keys array<bigint>", locate).select("id", F.explode("keys").alias("key"))
    least = signed.select("id", F.posexplode("least").alias("bit", "least")).groupBy("id", "bit").agg(F.min("least").alias("least"))
    ties = written(rarest_ties(keyed, least), "ties")
    # A set's ties all move to the smallest of them: the sets of a large family then share a few ties.
    near = ties.select(F.explode(F.array_append("others", F.col("id"))).alias("a"), F.array_min("others").alias("b")).where("a <> b").distinct()
    families = smallest_reachable(near).select(F.col("node").alias("id"), F.col("component").alias("family"))
    families = families.join(ties.select("id"), "id", "left_semi")

    sized = families.join(signed.select("id", "n_shingles"), "id")
    parts = sized.groupBy("family").agg(F.ceil(F.sum("n_shingles") / task_shingles).cast("int").alias("parts"))
    members = materialize(families.join(parts, "family"), output_dir(spark, "families"))
    sets = add_columns(named.join(few(members.select("id")), "id", "left_semi"), "text", "shingles array<bigint>",
                       lambda batch: [pa.array([own.view(np.int64) for own in shingle_sets(batch["text"], length)],
                                               pa.list_(pa.int64()))]).where("size(shingles) > 0").drop("text")
    sets = sets.join(few(members), "id").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    split = members.where("parts > 1").limit(1).count() > 0
    if split:
        sets = written(sets, "shingle-sets")
    links = written(_connect(sets.withColumn("known", F.col("id")), ["family", "part"], similarity), "set-links")
    if split:
        links = links.union(written(_connect_parts(sets.where("parts > 1"), links, similarity, task_shingles), "part-links"))
    classes = smallest_reachable(links).select(F.col("node").alias("first"), "component")

    equal = equal.join(classes, "first", "left").select(*content, F.coalesce("component", "first").alias("component"))
    out = signed.select("id", *content).join(equal, content, "left")
    return out.select(F.col("id").alias(doc_id), "n_shingles",
                      F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))


def _connect_parts(sets: DataFrame, links: DataFrame, similarity: float, task_shingles: int) -> DataFrame:
    """Links between different parts of the families that one task can't hold.

    By now most sets of such a family are connected. Components too large for a part fill
    parts of their own, the others are mixed. Pairs of parts that hold the same component
    alone are left out; every other pair is walked.
    """
    spark = sets.sparkSession
    found = smallest_reachable(links).select(F.col("node").alias("id"), "component")
    # Only narrow rows are joined here; the sets themselves move once, to the tasks that walk them.
    members = sets.select("family", "id", F.size("shingles").alias("size"))
    known = members.join(found, "id", "left").withColumn("known", F.coalesce("component", "id")).drop("component")
    sizes = known.groupBy("family", "known").agg(F.sum("size").alias("size"))
    mixed = F.lit(MIXED).cast("bigint")
    own = sizes.select("family", "known", F.when(F.col("size") > task_shingles, F.col("known")).otherwise(mixed).alias("alone"), "size")
    slots = own.groupBy("family", "alone").agg(F.ceil(F.sum("size") / task_shingles).alias("slots"))
    placed = own.drop("size").join(slots, ["family", "alone"])
    spread = F.when(F.col("alone") == mixed, F.xxhash64("known")).otherwise(F.xxhash64("id"))
    part = F.struct("alone", F.pmod(spread, F.col("slots")).alias("slot"))
    known = materialize(known.join(placed, ["family", "known"]).select("family", "id", "known", part.alias("part")),
                        output_dir(spark, "known-sets"))
    parts = known.select("family", "part").distinct()
    pairs = parts.select("family", F.col("part").alias("x")).join(parts.select("family", F.col("part").alias("y")), "family").where(
        (F.col("x") <= F.col("y")) & ((F.col("x.alone") != F.col("y.alone")) | (F.col("x.alone") == mixed)))
    pairs = pairs.withColumn("pair", F.xxhash64("x", "y"))
    sides = pairs.select("family", "pair", F.explode(F.array_distinct(F.array("x", "y"))).alias("part"))
    walked = known.join(sides, ["family", "part"]).select("id", "family", "pair", "known")
    return _connect(sets.select("id", "shingles").join(few(walked), "id"), ["family", "pair"], similarity)


def keep_one_of_each(docs: DataFrame, length: int = 5, similarity: float = 0.8) -> DataFrame:
    """The documents without near duplicates: of each class one stays, unchanged.

    Rows are told apart by a 64-bit hash of id and text, so ids may repeat; the row with the least hash stays.
    Null and blank texts have no duplicates and all stay.
    """
    spark = docs.sparkSession
    row = F.xxhash64("doc_id", "text")
    classes = join_similar(docs.select(row.alias("row"), "text"), "row", length=length, similarity=similarity)
    classes = materialize(classes, output_dir(spark, "classes"))
    others = classes.where("component_id < row").select("row").distinct()
    kept = without(docs, row, others)
    repeated = classes.where("component_id = row and n_shingles > 0").groupBy("row").count().where("count > 1").select("row")
    if repeated.isEmpty():
        return kept
    repeated = materialize(repeated, output_dir(spark, "repeated-rows"))
    once = kept.join(repeated, row == repeated["row"], "left_semi").dropDuplicates(["doc_id", "text"])
    return without(kept, row, repeated).unionByName(once)


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of distinct three-word shingles and its class at a similarity of 0.9."""
    return join_similar(read_table(spark, tables_dir, "documents"), length=3, similarity=0.9)

"""Nearest neighbours by inner product, from pruned directed graphs.

Vectors are dealt over shards. Each shard is a graph in which every vector points to
a few diverse others: a greedy search proposes neighbours, and one is left out when a
chosen one lies clearly nearer to it. A beam search then walks from vector to
vector towards a query. Every query searches every shard; its candidates are scored exactly.

Largest inner product becomes smallest distance by one more component, which gives all
vectors the same length and is 0 in queries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conform.plans.output import materialize, output_dir
from conform.sources.tables import read_table

# Vectors in one graph and queries in one block; both are held by one task.
SHARD_VECTORS, QUERY_BLOCK = 16_384, 4_096

# Neighbours of a vector after pruning, and at most; beam width; how much nearer a chosen neighbour must be.
DEGREE, MOST, BEAM, RELAXED = 32, 48, 96, 1.2

# Vectors that are inserted or searched for together; those the search expands in one step.
TOGETHER, EXPANDED = 512, 4


def search(points: np.ndarray, neighbours: np.ndarray, queries: np.ndarray, n: int, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of the first ``n`` points that a beam search finds: (indexes, squared distances), nearest first.

    The beam starts with points spread over the graph, so small graphs are searched whole.
    """
    rows, width = np.arange(len(queries))[:, None], min(beam, n)
    norms = (points[:n] ** 2).sum(1)
    start = np.linspace(0, n - 1, width).astype(np.int64)
    ids = np.broadcast_to(start, (len(queries), width)).copy()
    distances = norms[start] - 2 * queries @ points[start].T
    order = np.argsort(distances, axis=1)
    ids, distances = ids[rows, order], distances[rows, order]
    seen = np.zeros((len(queries), n + 1), np.int32)
    seen[:, start] = -1
    seen[:, n] = -1
    done = np.zeros(ids.shape, bool)
    while not done.all():
        # The nearest points of each beam that weren't expanded yet; a finished beam has none left.
        at = np.argsort(done, axis=1, kind="stable")[:, :EXPANDED]
        fresh = np.where(done[rows, at][:, :, None], n, neighbours[ids[rows, at]]).reshape(len(queries), -1)
        done[rows, at] = True
        place = np.arange(1, fresh.shape[1] + 1, dtype=np.int32)
        known = seen[rows, fresh] != 0
        fresh = np.where(known, n, fresh)
        seen[rows, fresh] = place
        first = (seen[rows, fresh] == place) & (fresh < n)
        fresh = np.where(first, fresh, 0)
        new = norms[fresh] - 2 * np.matmul(points[fresh], queries[:, :, None])[:, :, 0]
        distances = np.concatenate([distances, np.where(first, new, np.inf)], axis=1)
        ids = np.concatenate([ids, fresh], axis=1)
        done = np.concatenate([done, ~first], axis=1)
        order = np.argsort(distances, axis=1, kind="stable")[:, :width]
        ids, distances, done = ids[rows, order], distances[rows, order], done[rows, order]
    return ids, distances + (queries**2).sum(1)[:, None]


def prune(points: np.ndarray, own: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` diverse neighbours for each of ``own`` from its ``candidates``; -1 stands for none."""
    real = (candidates >= 0) & (candidates != own[:, None])
    near = points[candidates]
    distances = np.where(real, ((near - points[own][:, None]) ** 2).sum(2), np.inf)
    order = np.argsort(distances, axis=1)
    rows = np.arange(len(own))[:, None]
    candidates, near, distances = candidates[rows, order], near[rows, order], distances[rows, order]
    norms = (near**2).sum(2)
    between = norms[:, :, None] + norms[:, None] - 2 * near @ near.transpose(0, 2, 1)
    alive, chosen = np.isfinite(distances), np.full((len(own), MOST), -1)
    for i in range(DEGREE):
        pick = np.argmax(alive, axis=1)
        some = alive[rows[:, 0], pick]
        if not some.any():
            break
        chosen[some, i] = candidates[some, pick[some]]
        alive &= RELAXED**2 * np.maximum(between[rows[:, 0], pick], 0) > distances
        alive[rows[:, 0], pick] = False
    return chosen


def build_graph(points: np.ndarray) -> np.ndarray:
    """Neighbours of each point, by inserting the points in batches into the graph of those before."""
    n = len(points)
    neighbours = np.full((n, MOST), -1)
    at = min(n, TOGETHER)
    first = np.arange(at)
    for i in range(0, at, 64):
        own = first[i:i + 64]
        distances = ((points[own][:, None] - points[:at]) ** 2).sum(2)
        neighbours[own] = prune(points, own, np.argsort(distances, axis=1)[:, :BEAM])
    while at < n:
        own = np.arange(at, min(n, 2 * at, at + TOGETHER))
        found, _ = search(points, np.where(neighbours < 0, at, neighbours), points[own], at, BEAM // 2)
        neighbours[own] = prune(points, own, found)
        sources, columns = np.nonzero(neighbours[own] >= 0)
        targets = neighbours[own][sources, columns]
        order = np.argsort(targets, kind="stable")
        targets, sources = targets[order], own[sources[order]]
        unique, starts, counts = np.unique(targets, return_index=True, return_counts=True)
        place = np.arange(len(targets)) - np.repeat(starts, counts)
        degree = (neighbours[unique] >= 0).sum(1)
        fits = degree + counts <= MOST
        slot, room = np.repeat(degree, counts) + place, np.repeat(fits, counts)
        neighbours[targets[room], slot[room]] = sources[room]
        for i in range(0, len(unique), TOGETHER):
            full = np.flatnonzero(~fits[i:i + TOGETHER]) + i
            if len(full):
                more = np.full((len(full), counts[full].max()), -1)
                for row, j in enumerate(full):
                    more[row, :counts[j]] = sources[starts[j]:starts[j] + counts[j]]
                neighbours[unique[full]] = prune(points, unique[full], np.hstack([neighbours[unique[full]], more]))
        at = int(own[-1]) + 1
    return neighbours


def _packed(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).tobytes()


def usable(vectors: DataFrame, vector: str) -> Column:
    """Whether a vector can take part: not null or zero, all components finite, of the most common length."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    sizes = vectors.where(F.size(vector) > 0).groupBy(F.size(vector).alias("size")).count()
    size = sizes.orderBy(F.desc("count"), "size").first()
    common = F.size(vector) == (size["size"] if size else 0)
    return F.coalesce(common & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, vector_id: str = "vec_id", vector: str = "embedding",
            shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors of largest inner product that each query finds.

    Every row but the query's own is a candidate. Null and zero vectors, those with null or
    non-finite components and those of an unusual length take no part. Equal vectors are one
    point of a graph and are all returned; ties go to the smaller id. Ids are expected to be unique.
    """
    spark = vectors.sparkSession
    named = vectors.select(F.col(vector_id).alias("vec_id"), F.col(vector).cast("array<float>").alias("vector"), is_query.alias("asks"))
    rows = materialize(named.where(usable(named, "vector")), output_dir(spark, "vectors"))
    # Copies tie and ties go to smaller ids, so no query needs more than k of them besides itself.
    equal = Window.partitionBy("vector").orderBy("vec_id")
    copies = rows.select("vec_id", F.row_number().over(equal).alias("place"),
                         F.min("vec_id").over(equal.rowsBetween(Window.unboundedPreceding, 0)).alias("first"))
    copies = copies.where(F.col("place") <= k + 1).select("first", "vec_id")
    points = rows.groupBy("vector").agg(F.min("vec_id").alias("first"))
    points = materialize(points, output_dir(spark, "points"))
    shards = max(1, -(-points.count() // shard_vectors))
    longest = points.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))).first()[0] or 0.0

    def build(table: pa.Table) -> pa.Table:
        order = np.argsort(table["first"].to_numpy())
        order = order[np.random.default_rng(0).permutation(len(order))]
        own = np.stack(table["vector"].to_numpy()[order]).astype(np.float32)
        more = np.sqrt(np.maximum(longest - (own.astype(np.float64) ** 2).sum(1), 0)).astype(np.float32)
        graph = build_graph(np.hstack([own, more[:, None]]))
        return pa.Table.from_arrays(
            [table["shard"].slice(0, 1), pa.array([_packed(table["first"].to_numpy()[order])]), pa.array([_packed(own)]),
             pa.array([_packed(more)]), pa.array([_packed(graph.astype(np.int32))])], ["shard", "ids", "vectors", "more", "neighbours"])

    dealt = points.withColumn("shard", F.pmod(F.xxhash64("first"), F.lit(shards)).cast("int"))
    graphs = materialize(dealt.groupBy("shard").applyInArrow(
        build, "shard int, ids binary, vectors binary, more binary, neighbours binary"), output_dir(spark, "vector-graphs"))

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, more = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["more"], np.float32)
                own = np.frombuffer(row["vectors"], np.float32).reshape(len(ids), -1)
                graph = np.frombuffer(row["neighbours"], np.int32).reshape(len(ids), -1)
                graph, full = np.where(graph < 0, len(ids), graph), np.hstack([own, more[:, None]])
                asked = np.array([q["vec_id"] for q in row["queries"]])
                wanted = np.array([q["vector"] for q in row["queries"]], np.float32)
                for i in range(0, len(asked), TOGETHER):
                    some = wanted[i:i + TOGETHER]
                    found, _ = search(full, graph, np.pad(some, ((0, 0), (0, 1))), len(ids))
                    scores = np.matmul(own[found].astype(np.float64), some.astype(np.float64)[:, :, None])[:, :, 0]
                    best = np.lexsort((ids[found], -scores))[:, :k + 1]
                    line = np.arange(len(some))[:, None]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(asked[i:i + TOGETHER], best.shape[1])), pa.array(ids[found[line, best]].ravel()),
                         pa.array(scores[line, best].ravel())], ["query_id", "first", "score"])

    queries = rows.where("asks")
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    asked = queries.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).repartition("shard", "block")
    found = asked.join(graphs, "shard").mapInArrow(ask, "query_id bigint, first bigint, score double")
    named = found.join(copies, "first").where("vec_id <> query_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)

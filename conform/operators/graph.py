"""Link following over product references, as iterated joins.

Both walks advance one link per round with a join against the link table,
then cut the lineage with a reliable checkpoint, so the plan stays flat
however long the chains are. Rounds equal the longest walk; each round only
carries the walks still running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def follow_parents(links: DataFrame) -> DataFrame:
    """Walk each node's parent chain to its end.

    ``links`` has one row per node: ``node``, ``has_parent`` and ``target``
    (the resolved parent node, NULL when the parent cannot be resolved).
    Returns, per node with a parent: ``product_id``, ``root_id`` (the node
    without parent the walk reached, else NULL), ``depth`` (links followed)
    and ``status``: ``root``, ``dangling`` (an unresolvable parent stopped
    the walk) or ``cycle`` (the walk came back to a node it had visited).
    """
    steps = links.select(F.col("node").alias("cur"), "has_parent", "target")
    walks = links.where("has_parent").select(
        F.col("node").alias("start"), F.col("node").alias("cur"),
        F.lit(0).alias("depth"), F.array(F.col("node")).alias("path"))
    done = []
    while True:
        walks = walks.checkpoint()
        if walks.isEmpty():
            break
        step = walks.join(steps, "cur")
        status = (F.when(~F.col("has_parent"), F.lit("root"))
                  .when(F.col("target").isNull(), F.lit("dangling"))
                  .when(F.array_contains("path", F.col("target")), F.lit("cycle")))
        step = step.withColumn("status", status).checkpoint()
        done.append(step.where(F.col("status").isNotNull()).select(
            F.col("start").alias("product_id"),
            F.when(F.col("status") == "root", F.col("cur")).alias("root_id"),
            (F.col("depth") + F.when(F.col("status") == "cycle", 1).otherwise(0)).cast("int").alias("depth"),
            "status"))
        walks = step.where(F.col("status").isNull()).select(
            "start", F.col("target").alias("cur"), (F.col("depth") + 1).alias("depth"),
            F.array_append("path", F.col("target")).alias("path"))
    out = done[0] if done else links.sparkSession.createDataFrame(
        [], "product_id bigint, root_id bigint, depth int, status string")
    for d in done[1:]:
        out = out.unionByName(d)
    return out


def transitive_members(edges: DataFrame) -> DataFrame:
    """All ``(group_id, member_id, min_depth)`` reachable through one or more links.

    ``edges`` holds direct links ``(group_id, member_id)``. Breadth-first:
    each round extends the newest pairs by one link and keeps only pairs not
    reached before, so every pair gets its fewest links and cycles end.
    """
    edges = edges.select("group_id", "member_id").distinct().checkpoint()
    reached = edges.withColumn("min_depth", F.lit(1)).checkpoint()
    frontier = reached
    depth = 1
    while True:
        depth += 1
        nxt = (frontier.select("group_id", F.col("member_id").alias("via"))
               .join(edges.select(F.col("group_id").alias("via"), F.col("member_id")), "via")
               .select("group_id", "member_id").distinct())
        new = nxt.join(reached, ["group_id", "member_id"], "left_anti").withColumn("min_depth", F.lit(depth))
        new = new.checkpoint()
        if new.isEmpty():
            break
        reached = reached.unionByName(new).checkpoint()
        frontier = new
    return reached.select("group_id", "member_id", F.col("min_depth").cast("int").alias("min_depth"))

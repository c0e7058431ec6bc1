"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conform.plans.output import materialize, output_dir


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, component): for each node of ``links`` (a, b), the smallest node that it reaches.

    In each round a node takes the smallest label among itself and its neighbours, and
    then that label's own label, so labels travel about twice as far every
    round. Each round's labels are written, which keeps the plan short and lets lost work be redone.
    """
    spark = links.sparkSession
    links = links.where("a <> b")
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), output_dir(spark, "links"))
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")),
                         output_dir(spark, "labels"))
    while True:
        seen = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(seen, labels["node"] == seen["a"]).select("node", "component", F.least("component", "near").alias("next"))
        further = labels.select(F.col("node").alias("next"), F.col("component").alias("far"))
        moved = lower.join(further, "next").select("node", F.least("next", "far").alias("component"),
                                                   (F.least("next", "far") < F.col("component")).alias("changed"))
        moved = materialize(moved, output_dir(spark, "labels"))
        labels = moved.drop("changed")
        if not moved.where("changed").limit(1).count():
            return labels

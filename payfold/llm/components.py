"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payfold.llm.storage import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``links``; the component is its smallest node.

    Each round gives a node the smallest label among itself, its neighbours and the node its
    label names. Following labels halves long chains, so the number of rounds grows with the
    logarithm of a chain's length. Links with a null end and self-links join nothing. Links
    and labels stay in DataFrames; the driver only learns whether a round changed a label.
    """
    edges = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    both = stored(edges.union(edges.select("b", "a")).distinct())
    labels = stored(both.groupBy("a").agg(F.min("b").alias("_m"))
                    .select(F.col("a").alias("node"), F.least("a", "_m").alias("component")))
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("_near")))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("_jump"))
        moved = stored(labels.join(near, "node").join(jump, "component")
                       .select("node", F.least("component", "_near", "_jump").alias("_new"),
                               F.col("component").alias("_old")))
        labels = moved.select("node", F.col("_new").alias("component"))
        if moved.where("_new <> _old").isEmpty():
            return labels

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinylgraph.llm.stored import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; component is its smallest id.

    In each round a node takes the smallest label among its neighbours, and
    then the label that its own label has reached, so that distances halve
    and a long chain takes few rounds. It ends when no label changes.
    """
    edges = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        offers = edges.join(labels, edges["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("offer"))
        near = labels.join(offers, F.col("node") == F.col("a")).select("node", F.col("component").alias("before"), F.least("component", "offer").alias("near"))
        far = labels.select(F.col("node").alias("via"), F.col("component").alias("far"))
        moved = near.join(far, F.col("near") == F.col("via")).select("node", "before", F.least("near", "far").alias("component"))
        moved = stored(moved, "labels")
        labels = moved.select("node", "component")
        if moved.where("component < before").isEmpty():
            return labels

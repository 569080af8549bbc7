"""Algorithms over the artist co-credit network.

Artists are connected when they are credited at one node (a release or a
track). Components and distances follow the credits themselves, so they never
form the pairs of a node's artists. PageRank needs each distinct pair: its network is a
table of ordered pairs ``source, target``, in both directions. All algorithms are iterative joins and
aggregations: each round joins the current per-vertex values with the
edges and aggregates per vertex, so no vertex neighbourhood is ever
collected into one row. A prolific artist is a hot join key on the edge
side only; the per-vertex side has one row per vertex, and adaptive
execution splits skewed join partitions. Lineage is cut every few rounds
by checkpointing to the shared checkpoint folder, so plans stay small and
a lost executor never recomputes earlier rounds.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinylgraph.runtime import cut_lineage, materialize

CHECKPOINT_EVERY = 4


def shared_nodes(credits: DataFrame) -> DataFrame:
    """``artist_id, node`` once for each credit at a node that has two or more.

    These are the nodes where artists meet; an artist credited twice meets itself.
    """
    met = credits.groupBy("node").agg(F.count("*").alias("n")).where("n > 1").select("node")
    return credits.join(met, "node", "left_semi").select("artist_id", "node").distinct()


def connected_components(credits: DataFrame) -> DataFrame:
    """``artist_id, component, size``: component = smallest id in it.

    ``credits`` has ``artist_id`` and ``node``, with repeats. Artists that share a node are connected; those who share
    none are absent, unless they are credited twice at one. The smallest label travels from artists to their nodes and
    back until no artist's changes, so a round takes one step per credit, however many artists a node has.
    """
    edges = materialize(shared_nodes(credits))
    labels = cut_lineage(edges.select("artist_id").distinct().withColumn("label", F.col("artist_id")))
    checked = labels
    for i in count():
        nodes = edges.join(labels, "artist_id").groupBy("node").agg(F.min("label").alias("label"))
        labels = edges.join(nodes, "node").groupBy("artist_id").agg(F.min("label").alias("label"))
        if (i + 1) % CHECKPOINT_EVERY:
            continue
        labels = cut_lineage(labels)
        if labels.join(checked.withColumnRenamed("label", "before"), "artist_id").where("label <> before").isEmpty():
            break
        checked = labels
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    return labels.join(sizes, "label").select("artist_id", F.col("label").alias("component"), "size")


def pagerank(
    pairs: DataFrame, damping: float = 0.85, tol: float = 2e-5
) -> DataFrame:
    """``artist_id, rank``: PageRank of the directed pair graph.

    Vertices are the ids of pairs with source != target; ranks sum to 1.
    Power iteration; every few rounds the round's largest relative change
    is checked and iteration stops once it is below ``tol``, which bounds
    the remaining error by about ``tol * damping / (1 - damping)``. Edges carry
    their weight 1/outdeg(source).
    """
    directed = pairs.where(F.col("source") != F.col("target")).select(
        F.col("source").alias("u"), F.col("target").alias("v")
    ).distinct()
    outdeg = directed.groupBy("u").agg(F.count(F.lit(1)).alias("deg"))
    edges = materialize(
        directed.join(outdeg, "u").select("u", "v", (F.lit(1.0) / F.col("deg")).alias("w"))
    )
    vertices = materialize(
        directed.select(F.col("u").alias("id")).unionByName(directed.select(F.col("v").alias("id"))).distinct()
    )
    n = vertices.count()
    if n == 0:
        return vertices.select(F.col("id").alias("artist_id"), F.lit(0.0).alias("rank"))
    base = (1.0 - damping) / n
    ranks = cut_lineage(vertices.select("id", F.lit(1.0 / n).alias("rank")))
    for i in count():
        contrib = (
            edges.join(ranks.select(F.col("id").alias("u"), "rank"), "u")
            .groupBy(F.col("v").alias("id"))
            .agg(F.sum(F.col("rank") * F.col("w")).alias("inflow"))
        )
        new = vertices.join(contrib, "id", "left").select(
            "id", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("rank")
        )
        if (i + 1) % CHECKPOINT_EVERY:
            ranks = new
            continue
        delta = cut_lineage(
            new.join(ranks.withColumnRenamed("rank", "old"), "id").select(
                "id", "rank", (F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("rel")
            )
        )
        worst = delta.agg(F.max("rel")).first()[0]
        ranks = delta.select("id", "rank")
        if worst is not None and worst < tol:
            break
    return ranks.select(F.col("id").alias("artist_id"), "rank")


def hops_from_sources(credits: DataFrame, sources: DataFrame, max_hops: int | None = None) -> DataFrame:
    """``artist_id, hops, nearest``: breadth-first distance from a source set over shared nodes.

    ``credits`` is as in ``connected_components``; ``sources`` has artist_id. Sources have 0 hops, also without credits;
    ``nearest`` is the smallest source at that distance. Unreachable artists are absent. In each round the latest
    artists reach their nodes, and these their artists. A node is passed once, so all rounds together take a few steps
    per credit.
    """
    edges = materialize(shared_nodes(credits))
    start = sources.select("artist_id").distinct()
    latest = visited = cut_lineage(start.select("artist_id", F.lit(0).alias("hops"), F.col("artist_id").alias("nearest")))
    passed = edges.select("node").limit(0)
    depth = 0
    while not latest.isEmpty() and (max_hops is None or depth < max_hops):
        depth += 1
        nodes = edges.join(latest, "artist_id").groupBy("node").agg(F.min("nearest").alias("nearest"))
        nodes = cut_lineage(nodes.join(passed, "node", "left_anti"))
        passed = cut_lineage(passed.unionByName(nodes.select("node")))
        reached = edges.join(nodes, "node").groupBy("artist_id").agg(F.min("nearest").alias("nearest"))
        reached = reached.join(visited, "artist_id", "left_anti").select("artist_id", F.lit(depth).alias("hops"), "nearest")
        latest = cut_lineage(reached)
        visited = cut_lineage(visited.unionByName(latest))
    return visited

"""What changed between two editions of the catalogue graph.

Node ids are given anew to every edition, so nodes are told apart by what they
stand for: artists and tracklists by the id of the catalogue, tracks by their
identity (credits and normalized title), which outlives the numbering of tracks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinylgraph.functions.credits import track_identity
from vinylgraph.operators.graph import ARTIST, TRACK, TRACKLIST

ADDED, REMOVED, RENAMED = "added", "removed", "renamed"


def keyed_nodes(artist_nodes: DataFrame, tracklist_nodes: DataFrame, track_nodes: DataFrame) -> DataFrame:
    """``node_id``, ``label``, ``key`` and ``name`` of all nodes; keys are unique across labels and don't depend on node ids."""
    identity = track_identity(F.col("artist_ids"), F.col("remixer_ids"), F.col("name"))
    track = F.concat(F.array_join(identity["credit_ids"].cast("array<string>"), ","), F.lit("|"), identity["title_key"])
    source = F.col("source_id").cast("string")
    parts = [(ARTIST, artist_nodes, source), (TRACKLIST, tracklist_nodes, source), (TRACK, track_nodes, track)]
    tables = [
        nodes.select("node_id", F.lit(label).alias("label"), F.concat(F.lit(f"{label}:"), key).alias("key"), "name") for label, nodes, key in parts
    ]
    return tables[0].unionByName(tables[1]).unionByName(tables[2])


def keyed_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``type`` of each edge with the keys of its ends as ``source`` and ``target``."""
    source = nodes.select(F.col("node_id").alias("src"), F.col("key").alias("source"))
    target = nodes.select(F.col("node_id").alias("dst"), F.col("key").alias("target"))
    return edges.join(source, "src").join(target, "dst").select("type", "source", "target")


def _both(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))


def _came_or_went() -> Column:
    return F.when(F.bool_and("is_new"), ADDED).when(~F.bool_or("is_new"), REMOVED)


def graph_delta(old_nodes: DataFrame, old_edges: DataFrame, new_nodes: DataFrame, new_edges: DataFrame) -> DataFrame:
    """One row per node or edge that only one edition has, and per node with another name.

    Takes keyed nodes and edges. Returns ``kind`` (the node's label or the edge's type), ``source``, ``target`` (NULL for
    nodes) and ``change``: ``added``, ``removed`` or ``renamed``. Parallel edges count as one; where several nodes have one
    key, the sets of their names are compared. Each comparison is one aggregation, combined before it is shuffled.
    """
    names = lambda new: F.array_sort(F.collect_set(F.when(F.col("is_new") == new, F.struct("name"))))  # a NULL name is one, too
    nodes = _both(old_nodes, new_nodes).groupBy(F.col("label").alias("kind"), F.col("key").alias("source")).agg(
        F.coalesce(_came_or_went(), F.when(names(True) != names(False), RENAMED)).alias("change")
    )
    edges = _both(old_edges, new_edges).groupBy(F.col("type").alias("kind"), "source", "target").agg(_came_or_went().alias("change"))
    columns = ["kind", "source", "target", "change"]
    return nodes.withColumn("target", F.lit(None).cast("string")).select(columns).unionByName(edges.select(columns)).where("change IS NOT NULL")

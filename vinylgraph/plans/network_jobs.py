"""Jobs over the whole catalogue's co-credit network, estimates and
near-duplicate search, all from the previous month's files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinylgraph.operators import graph, network, sketches, similarity
from vinylgraph.operators.selection import favorite_artists
from vinylgraph.plans.dumps import ParsedDumps, _tracklist_sizes
from vinylgraph.plans.inputs import CatalogTables
from vinylgraph.plans.previous_files import CatalogGraph
from vinylgraph.runtime import cut_lineage


def _catalog_pairs(spark: SparkSession, root: str) -> DataFrame:
    g = CatalogGraph(spark, root)
    return cut_lineage(graph.co_credits(g.edges.from_artists(), g.artist_nodes))


def _catalog_credits(spark: SparkSession, root: str) -> DataFrame:
    """``artist_id, node`` for every edge from an artist of the whole catalogue."""
    g = CatalogGraph(spark, root)
    ids = g.artist_nodes.select(F.col("node_id").alias("src"), F.col("source_id").alias("artist_id"))
    return g.edges.from_artists().join(ids, "src").select("artist_id", F.col("dst").alias("node"))


def co_credit_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of collaborating artists, labelled by smallest id."""
    return network.connected_components(_catalog_credits(spark, root))


def artist_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of artists in the co-credit network (damping 0.85)."""
    return network.pagerank(_catalog_pairs(spark, root))


def degrees_of_separation(spark: SparkSession, root: str) -> DataFrame:
    """Co-credit hops from each reachable artist to the nearest favourite."""
    t = CatalogTables(spark, root)
    sources = favorite_artists(t.artists(), t.names()).select("artist_id")
    return network.hops_from_sources(_catalog_credits(spark, root), sources)


def favorite_subgraph_k_hops(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """Artists within ``k`` co-credit hops of a favourite, with their names.

    The result can replace the favourite artists as input of the subgraph.
    """
    t = CatalogTables(spark, root)
    sources = favorite_artists(t.artists(), t.names()).select("artist_id")
    hops = network.hops_from_sources(_catalog_credits(spark, root), sources, max_hops=k)
    return hops.where(F.col("hops") <= k).join(t.latest_artists(), "artist_id", "left").select(
        "artist_id", "hops", "name"
    )


def approx_co_credit_pair_count(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of catalogue co-credit pairs, and nodes with 2+ artist edges."""
    return sketches.co_credit_pair_estimate(_catalog_credits(spark, root).withColumnRenamed("node", "dst"))


def approx_distinct_titles_per_artist(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct normalized titles per performing artist."""
    return sketches.distinct_titles_per_artist(CatalogTables(spark, root).raw_tracks())


def approx_top_credited_artists(spark: SparkSession, root: str) -> DataFrame:
    """Estimated 100 most-credited artists, without merging release lists."""
    return sketches.top_credited_estimate(CatalogTables(spark, root).raw_tracks(), 100)


def approx_tracklist_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile and maximum of tracklist length."""
    return sketches.tracklist_length_quantiles(_tracklist_sizes(ParsedDumps(spark, root, persist_releases=False)))


def near_duplicate_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated tracks with equal credits and nearly equal titles."""
    return similarity.near_duplicate_pairs(CatalogTables(spark, root).unique_tracks)

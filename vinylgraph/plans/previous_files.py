"""Jobs over the previous month's tab-separated files.

Each function takes a Spark session and the folder holding the catalogue
tables (see ``vinylgraph.plans.inputs``) and returns a DataFrame. Jobs
that produce files write them under a fresh run folder inside the shared
work folder (``spark.checkpoint.dir``) and return the rows they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vinylgraph.functions.credits import credit_ids, title_key
from vinylgraph.functions.text import display_name as display_name_expr
from vinylgraph.functions.text import normalize_text as normalize_expr
from vinylgraph.operators import dedup, graph, selection, track_matching
from vinylgraph.operators.numbering import assign_node_ids as assign_ids
from vinylgraph.plans.export import (
    DEFAULT_ID_PROPERTY,
    bundle_bodies,
    bundle_lines,
    edge_lines,
    node_lines,
    write_bundle,
    write_graph_folders,
    write_plain_bundle,
)
from vinylgraph.plans.inputs import CatalogTables
from vinylgraph.plans.subgraph import Subgraph, build_subgraph
from vinylgraph.runtime import materialize, new_output_dir
from vinylgraph.sources import tsv
from vinylgraph.sources.sinks import tsv_line, write_lines, write_report_tsv

VARIOUS_ID = 194
VARIOUS_NAME = "Various"


# Readers -------------------------------------------------------------------


def read_artists_tsv(spark: SparkSession, root: str) -> DataFrame:
    """Artist id and display name of each valid artists line."""
    return CatalogTables(spark, root).artists()


def read_releases_tsv(spark: SparkSession, root: str) -> DataFrame:
    """Releases lines of exactly four fields with valid ids."""
    return CatalogTables(spark, root).releases()


def read_tracks_tsv(spark: SparkSession, root: str) -> DataFrame:
    """Numbered tracks with repaired titles."""
    return CatalogTables(spark, root).raw_tracks()


def tsv_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every line the three readers drop, with the reason."""
    t = CatalogTables(spark, root)
    return tsv.tsv_quarantine(t.artist_lines(), t.release_lines(), t.track_lines())


def append_various_artist(spark: SparkSession, root: str) -> DataFrame:
    """Artists plus one final (194, 'Various') row, even if 194 exists."""
    return append_various(CatalogTables(spark, root).artists())


def append_various(artists: DataFrame) -> DataFrame:
    """Add the catch-all Various artist as one more row."""
    various = artists.sparkSession.createDataFrame(
        [(VARIOUS_ID, VARIOUS_NAME)], "artist_id bigint, name string"
    )
    return artists.select("artist_id", "name").unionByName(various)


# Column functions over whole tables ----------------------------------------


def display_name(spark: SparkSession, root: str) -> DataFrame:
    """Display form of every distinct raw name of the artists file."""
    parsed = tsv.parse_artist_lines(CatalogTables(spark, root).artist_lines())
    raw = parsed.where(F.col("raw_name").isNotNull()).select("raw_name").distinct()
    return raw.select("raw_name", display_name_expr(F.col("raw_name")).alias("display"))


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    """Normalized form of every distinct artist display name."""
    names = CatalogTables(spark, root).artists().select("name").distinct()
    return names.select("name", normalize_expr(F.col("name")).alias("normalized"))


def track_identity(spark: SparkSession, root: str) -> DataFrame:
    """Identity key (sorted credits, normalized title) of every track."""
    tracks = CatalogTables(spark, root).raw_tracks()
    return tracks.select(
        "track_id",
        credit_ids(F.col("artist_ids"), F.col("remixer_ids")).alias("credit_ids"),
        title_key(F.col("title")).alias("title_key"),
    )


# Deduplication -------------------------------------------------------------


def dedup_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Tracks merged by identity; lowest track id survives."""
    return dedup.dedup_tracks(CatalogTables(spark, root).raw_tracks())


def dedup_group_report(spark: SparkSession, root: str) -> DataFrame:
    """For each merged group of two or more tracks: survivor, size, releases."""
    return dedup.dedup_groups(CatalogTables(spark, root).raw_tracks())


DEDUP_LINE_COLUMNS = ["track_id", "release_ids", "artist_ids", "title", "remixer_ids"]


def dedup_lines(tracks: DataFrame) -> DataFrame:
    """Deduplicated tracks with their written line.

    A line ends in a tab when the track has no remixer.
    """
    return tracks.withColumn("line", tsv_line(tracks, DEDUP_LINE_COLUMNS))


def run_dedup_job(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Read, number, merge and write tracks; quarantined lines go beside them.

    Writes ``{out_dir}/tracks`` (the deduplicated tracks file) and
    ``{out_dir}/quarantine`` (dropped lines with reasons) and returns the
    written rows read back from storage.
    """
    t = CatalogTables(spark, root)
    parsed = materialize(tsv.parse_track_lines(t.track_lines()))
    quarantined = parsed.where(F.col("reason").isNotNull()).select("line_no", "reason")
    quarantined.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    tracks = parsed.where(F.col("reason").isNull()).select(*tsv.TRACK_COLUMNS)
    result = dedup_lines(dedup.dedup_tracks(tracks))
    result.write.mode("errorifexists").parquet(f"{out_dir}/tracks_table")
    stored = spark.read.parquet(f"{out_dir}/tracks_table")
    write_lines(stored, f"{out_dir}/tracks")
    return stored


def dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """The track deduplication job: previous tracks file to merged file."""
    return run_dedup_job(spark, root, new_output_dir(spark, "dedup_job"))


def read_dedup_tracks_tsv(spark: SparkSession, root: str) -> DataFrame:
    """Run the deduplication job, then read its written file back."""
    out_dir = new_output_dir(spark, "dedup_job")
    run_dedup_job(spark, root, out_dir)
    return tsv.read_dedup_tracks_tsv(spark.read.text(f"{out_dir}/tracks"))


# Selection and the favourite subgraph --------------------------------------


def favorite_subgraph_of_files(spark: SparkSession, root: str) -> Subgraph:
    """The favourite subgraph of the previous extraction."""
    t = CatalogTables(spark, root)
    return build_subgraph(t.artists().distinct(), t.releases().distinct(), t.unique_tracks, t.names())


def favorite_artists(spark: SparkSession, root: str) -> DataFrame:
    t = CatalogTables(spark, root)
    return selection.favorite_artists(t.artists(), t.names())


def tracks_by_artists(spark: SparkSession, root: str) -> DataFrame:
    t = CatalogTables(spark, root)
    favourites = selection.favorite_artists(t.artists(), t.names())
    return selection.tracks_by_artists(t.unique_tracks, favourites)


def releases_by_tracks(spark: SparkSession, root: str) -> DataFrame:
    return _subgraph_selection(spark, root).releases_of_favourites


def canonical_releases(spark: SparkSession, root: str) -> DataFrame:
    return _subgraph_selection(spark, root).kept_releases


def tracks_by_releases(spark: SparkSession, root: str) -> DataFrame:
    return _subgraph_selection(spark, root).graph_tracks


def _subgraph_selection(spark: SparkSession, root: str):
    from vinylgraph.plans.subgraph import select_favorites

    t = CatalogTables(spark, root)
    return select_favorites(t.artists().distinct(), t.releases().distinct(), t.unique_tracks, t.names())


def oldest_release_per_master(spark: SparkSession, root: str) -> DataFrame:
    """Lowest-id release of each master in the releases file."""
    return dedup.oldest_release_per_master(CatalogTables(spark, root).releases().distinct())


def artist_release_edges(spark: SparkSession, root: str) -> DataFrame:
    return favorite_subgraph_of_files(spark, root).edges.artist_release


def release_track_edges(spark: SparkSession, root: str) -> DataFrame:
    return favorite_subgraph_of_files(spark, root).edges.release_track


def artist_track_edges(spark: SparkSession, root: str) -> DataFrame:
    return favorite_subgraph_of_files(spark, root).edges.artist_track


def remixer_track_edges(spark: SparkSession, root: str) -> DataFrame:
    return favorite_subgraph_of_files(spark, root).edges.remixer_track


def all_edges(spark: SparkSession, root: str) -> DataFrame:
    return favorite_subgraph_of_files(spark, root).edges.all()


def artist_co_credits(spark: SparkSession, root: str) -> DataFrame:
    sub = favorite_subgraph_of_files(spark, root)
    return graph.co_credits(sub.edges.from_artists(), sub.artist_nodes)


def collaborator_sets(spark: SparkSession, root: str) -> DataFrame:
    return graph.collaborator_sets(artist_co_credits(spark, root))


def favorite_subgraph(spark: SparkSession, root: str) -> DataFrame:
    """Build the subgraph, write node and edge folders, return the nodes."""
    sub = favorite_subgraph_of_files(spark, root)
    out_dir = new_output_dir(spark, "favorite_subgraph")
    write_graph_folders(sub.artist_nodes, sub.tracklist_nodes, sub.track_nodes, sub.edges, out_dir)
    return sub.nodes()


def export_graph_bundle(
    spark: SparkSession, root: str, id_property: str = DEFAULT_ID_PROPERTY
) -> DataFrame:
    """Write the favourite subgraph as an import bundle; return its lines."""
    sub = favorite_subgraph_of_files(spark, root)
    return _write_subgraph_bundle(spark, sub, "export_graph_bundle", id_property)


def _write_subgraph_bundle(
    spark: SparkSession, sub: Subgraph, job: str, id_property: str
) -> DataFrame:
    bodies = bundle_bodies(sub.artist_nodes, sub.tracklist_nodes, sub.track_nodes, sub.edges.all())
    write_bundle(spark, bodies, new_output_dir(spark, job), id_property)
    return bundle_lines(spark, bodies, id_property)


def co_credit_report(spark: SparkSession, root: str) -> DataFrame:
    """Co-credited artist pairs of the favourite subgraph, written as a report."""
    pairs = materialize(artist_co_credits(spark, root))
    write_report_tsv(pairs.select("source", "target"), new_output_dir(spark, "co_credit_report"), ["Source", "Target"])
    return pairs


def favorite_artist_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per favourite artist: edges of each kind and listed names matched."""
    t = CatalogTables(spark, root)
    sub = build_subgraph(t.artists().distinct(), t.releases().distinct(), t.unique_tracks, t.names())
    counts = graph.artist_edge_counts(sub.artist_nodes, sub.edges)
    fav = sub.selection.favourites
    name_keys = t.names().select("line_no", normalize_expr(F.col("name")).alias("key"))
    matched = (
        fav.select("artist_id", normalize_expr(F.col("name")).alias("key"))
        .distinct()
        .join(name_keys, "key")
        .groupBy("artist_id")
        .agg(F.countDistinct("line_no").alias("names_matched"))
    )
    return (
        fav.select("artist_id")
        .distinct()
        .join(counts, "artist_id", "left")
        .join(matched, "artist_id", "left")
        .select(
            "artist_id",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("tracklists", "tracks", "remixes", "names_matched")],
        )
    )


# Whole-catalogue graph -----------------------------------------------------


class CatalogGraph:
    """Nodes and edges of the whole catalogue from the previous files.

    With ``names``, nodes also have ``name``, ``normalized`` and the other columns that exports write.
    """

    def __init__(self, spark: SparkSession, root: str, names: bool = False):
        t = CatalogTables(spark, root)
        rows = [graph.artist_node_rows(t.latest_artists()), graph.tracklist_node_rows(t.latest_releases()), graph.track_node_rows(t.unique_tracks)]
        if not names:
            rows = [table.drop("name", "normalized") for table in rows]
        labelled = list(zip((graph.ARTIST, graph.TRACKLIST, graph.TRACK), rows, strict=True))
        self.artist_nodes, self.tracklist_nodes, self.track_nodes = (materialize(table) for table in assign_ids(labelled))
        self.edges = graph.build_edges(self.artist_nodes, self.tracklist_nodes, self.track_nodes)

    def nodes(self) -> DataFrame:
        cols = ["node_id", "label", "source_id"]
        return (
            self.artist_nodes.select(*cols)
            .unionByName(self.tracklist_nodes.select(*cols))
            .unionByName(self.track_nodes.select(*cols))
        )


def assign_node_ids(spark: SparkSession, root: str) -> DataFrame:
    """Node ids for every artist, release and deduplicated track."""
    return CatalogGraph(spark, root).nodes()


def catalog_graph_edges(spark: SparkSession, root: str) -> DataFrame:
    """All four edge kinds of the whole catalogue, also written as a bundle file."""
    g = CatalogGraph(spark, root)
    edges = materialize(g.edges.all())
    from vinylgraph.plans.export import bundle_headers
    from vinylgraph.sources.sinks import write_with_header

    write_with_header(spark, edge_lines(edges), bundle_headers()["edges"], new_output_dir(spark, "catalog_graph_edges"))
    return edges


def export_catalog_bundle(
    spark: SparkSession, root: str, out_dir: str | None = None, id_property: str = "external_id"
) -> DataFrame:
    """Write the whole catalogue's graph as four plain import files into ``out_dir``.

    Without a folder of the caller's, they go to a fresh one in the shared work folder. Returns the lines written.
    """
    g = CatalogGraph(spark, root, names=True)
    bodies = bundle_bodies(g.artist_nodes, g.tracklist_nodes, g.track_nodes, g.edges.all())
    return write_plain_bundle(spark, bodies, out_dir or new_output_dir(spark, "catalog_bundle"), id_property)


def catalog_co_credits(spark: SparkSession, root: str) -> DataFrame:
    """Co-credited artist pairs over the whole catalogue graph."""
    g = CatalogGraph(spark, root)
    return graph.co_credits(g.edges.from_artists(), g.artist_nodes)


def artist_credit_degree(spark: SparkSession, root: str) -> DataFrame:
    """Outgoing edges of each kind per Artist node of the catalogue."""
    g = CatalogGraph(spark, root)
    return graph.artist_edge_counts(g.artist_nodes, g.edges)


# Catalogue statistics --------------------------------------------------------


def namesake_groups(spark: SparkSession, root: str) -> DataFrame:
    """Distinct artists that share one normalized name."""
    artists = CatalogTables(spark, root).artists().distinct()
    groups = artists.groupBy(normalize_expr(F.col("name")).alias("normalized")).agg(
        F.array_sort(F.collect_set("artist_id")).alias("artist_ids")
    )
    return groups.select(
        "normalized", "artist_ids", F.size("artist_ids").cast("bigint").alias("artists")
    ).where(F.col("artists") >= 2)


def _credits_per_track(tracks: DataFrame) -> DataFrame:
    """Distinct (artist_id, track_id) over artist and remixer credits."""
    return (
        tracks.select(
            "track_id",
            F.explode(F.array_distinct(F.concat("artist_ids", "remixer_ids"))).alias("artist_id"),
        )
    )


def top_credited_artists(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k artists credited on the most distinct deduplicated tracks."""
    counts = _credits_per_track(CatalogTables(spark, root).unique_tracks).groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("tracks")
    )
    ranked = counts.orderBy(F.desc("tracks"), F.asc("artist_id")).limit(k)
    return ranked.select(
        F.row_number().over(Window.orderBy(F.desc("tracks"), F.asc("artist_id"))).cast("int").alias("rank"),
        "artist_id",
        "tracks",
    )


def remixer_artist_pairs(spark: SparkSession, root: str) -> DataFrame:
    """How many distinct tracks each remixer remixed for each other artist."""
    tracks = CatalogTables(spark, root).unique_tracks.where(F.size("remixer_ids") > 0)
    pairs = tracks.select(
        "track_id",
        F.explode(F.array_distinct("remixer_ids")).alias("remixer_id"),
        F.array_distinct("artist_ids").alias("artists"),
    ).select("track_id", "remixer_id", F.explode("artists").alias("artist_id"))
    return (
        pairs.where(F.col("remixer_id") != F.col("artist_id"))
        .groupBy("remixer_id", "artist_id")
        .agg(F.count(F.lit(1)).alias("tracks"))
    )


def learned_duplicate_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of deduplicated tracks scored as the same recording, learned from reviewed pairs."""
    t = CatalogTables(spark, root)
    return track_matching.match_tracks(t.unique_tracks, t.latest_releases(), t.table("track_pairs"))


def learned_duplicate_tracks_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How often the score agrees with verdicts that were hidden while learning."""
    t = CatalogTables(spark, root)
    return track_matching.held_out_verdicts(t.table("track_pairs"), t.latest_releases())

"""Reports around artists: their works, shared credits by label, and the favourites' surroundings.

Each job takes a Spark session and the catalogue folder; the table functions
below them do the work on plain DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vinylgraph.operators import graph, selection
from vinylgraph.plans.dumps import ParsedDumps
from vinylgraph.plans.export import write_graph_folders
from vinylgraph.plans.inputs import CatalogTables
from vinylgraph.plans.previous_files import VARIOUS_ID, CatalogGraph
from vinylgraph.plans.subgraph import build_subgraph, select_favorites
from vinylgraph.runtime import materialize, new_output_dir


def favorite_tracks_left_out(spark: SparkSession, root: str) -> DataFrame:
    """Favourites' tracks that are only on discarded editions, and the editions kept instead."""
    t = CatalogTables(spark, root)
    sel = select_favorites(t.artists().distinct(), t.releases().distinct(), t.unique_tracks, t.names())
    lost = sel.tracks_of_favourites.join(sel.graph_tracks.select("track_id"), "track_id", "left_anti")
    return with_kept_editions(lost, sel.releases_of_favourites, sel.kept_releases)


def with_kept_editions(tracks: DataFrame, releases: DataFrame, kept: DataFrame) -> DataFrame:
    """For each track, the kept releases of the masters that its own releases belong to.

    ``reason`` is 'edition' when ``releases`` has one of the track's releases,
    else 'no_release'.
    """
    editions = releases.select("release_id", "master_id").distinct()
    instead = kept.where("master_id is not null").select("master_id", F.col("release_id").alias("kept_id"))
    found = (
        tracks.select("track_id", F.explode("release_ids").alias("release_id"))
        .join(editions, "release_id")
        .join(instead, "master_id", "left")
        .groupBy("track_id")
        .agg(F.array_sort(F.collect_set("kept_id")).alias("kept"))
    )
    return tracks.join(found, "track_id", "left").select(
        "track_id", "title", "release_ids",
        F.when(F.col("kept").isNull(), "no_release").otherwise("edition").alias("reason"),
        F.coalesce("kept", F.array().cast("array<bigint>")).alias("kept_release_ids"),
    )


def suggest_artists(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k artists outside the favourites who share credits with the most of them."""
    t = CatalogTables(spark, root)
    g = CatalogGraph(spark, root)
    favourites = selection.favorite_artists(t.artists(), t.names()).select("artist_id").distinct()
    ids = g.artist_nodes.select(F.col("node_id").alias("src"), F.col("source_id").alias("artist_id"))
    credits = g.edges.from_artists().select("src", "dst").distinct().join(ids, "src").select("dst", "artist_id")
    best = most_shared(credits.where(F.col("artist_id") != VARIOUS_ID), favourites, k)
    place = F.row_number().over(Window.orderBy(F.desc("favourites"), F.asc("artist_id"))).cast("int")
    return best.join(t.latest_artists(), "artist_id", "left").select(place.alias("rank"), "artist_id", "name", "favourites")


def most_shared(credits: DataFrame, favourites: DataFrame, k: int) -> DataFrame:
    """The k other artists who meet the most favourites at a node; ties go to the lower id.

    ``credits`` has ``dst`` (a node) and ``artist_id``. Only pairs of a
    favourite and another artist are formed, never all pairs of a node.
    """
    theirs = credits.join(favourites, "artist_id", "left_semi").select("dst", F.col("artist_id").alias("favourite"))
    others = credits.join(favourites, "artist_id", "left_anti")
    counts = others.join(theirs, "dst").select("artist_id", "favourite").distinct().groupBy("artist_id")
    return counts.agg(F.count(F.lit(1)).alias("favourites")).orderBy(F.desc("favourites"), F.asc("artist_id")).limit(k)


def label_co_credits(spark: SparkSession, root: str, label: str | None = None) -> DataFrame:
    """Artists who share credits on the releases of each record label, or of the one named."""
    g = CatalogGraph(spark, root)
    names = CatalogTables(spark, root).table("release_details").select("release_id", F.explode("labels.name").alias("label"))
    names = names.where("label <> ''" if label is None else F.col("label") == label).distinct()
    releases = g.tracklist_nodes.select(F.col("source_id").alias("release_id"), F.col("node_id").alias("dst"))
    return shared_credits_by_label(names.join(releases, "release_id").select("label", "dst"), g.edges, g.artist_nodes)


def shared_credits_by_label(labelled: DataFrame, edges: graph.GraphEdges, artist_nodes: DataFrame) -> DataFrame:
    """Pairs of artists for each label, with the number of nodes where they meet.

    ``labelled`` has ``label`` and ``dst``, the Tracklist nodes of its
    releases; the tracks on these count too.
    """
    tracks = edges.release_track.select(F.col("src").alias("release"), F.col("dst").alias("track"))
    tracks = labelled.join(tracks, F.col("dst") == F.col("release")).select("label", F.col("track").alias("dst"))
    nodes = labelled.unionByName(tracks).distinct()
    pairs = graph.credits_at_nodes(edges.from_artists(), artist_nodes)
    return nodes.join(pairs, "dst").groupBy("label", "source", "target").agg(F.count(F.lit(1)).alias("nodes"))


def genre_graph_slice(spark: SparkSession, root: str, genre: str = "Techno") -> DataFrame:
    """The favourite subgraph's releases of one genre or style, with their tracks and artists.

    Writes the nodes and edges of the slice and returns its nodes.
    """
    t = CatalogTables(spark, root)
    sub = build_subgraph(t.artists().distinct(), t.releases().distinct(), t.unique_tracks, t.names())
    named = F.array_contains("genres", genre), F.array_contains("styles", genre)
    matching = t.table("release_details").where(F.coalesce(named[0], F.lit(False)) | F.coalesce(named[1], F.lit(False)))
    tracklists = sub.tracklist_nodes.join(matching.select(F.col("release_id").alias("source_id")), "source_id", "left_semi")
    tracklists = materialize(tracklists)
    on_them = sub.edges.release_track.join(tracklists.select(F.col("node_id").alias("src")), "src", "left_semi")
    tracks = materialize(sub.track_nodes.join(on_them.select(F.col("dst").alias("node_id")), "node_id", "left_semi"))
    ends = tracklists.select("node_id").unionByName(tracks.select("node_id")).withColumnRenamed("node_id", "dst")
    credited = sub.edges.from_artists().join(ends, "dst", "left_semi").select(F.col("src").alias("node_id"))
    artists = materialize(sub.artist_nodes.join(credited, "node_id", "left_semi"))
    edges = graph.build_edges(artists, tracklists, tracks)
    write_graph_folders(artists, tracklists, tracks, edges, new_output_dir(spark, "genre_graph_slice"))
    nodes = [x.select(*graph.NODE_COLUMNS) for x in (artists, tracklists, tracks)]
    return nodes[0].unionByName(nodes[1]).unionByName(nodes[2])


def artist_works(spark: SparkSession, root: str) -> DataFrame:
    """Every artist's works in the current dump, with the artist's roles on them."""
    dumps = ParsedDumps(spark, root)
    releases = materialize(dumps.latest_releases())
    return works_by_artist(releases, dumps.tracks().join(releases.select("pos"), "pos", "left_semi"))


def works_by_artist(releases: DataFrame, tracks: DataFrame) -> DataFrame:
    """One row per artist and work; a work is a master with all its releases, or a release without one.

    Roles are first combined within each release, so an artist credited on
    every track of many releases adds one row per release to the shuffle.
    """
    kind = F.when(F.col("master_id").isNull(), "release").otherwise("master")
    works = releases.select("release_id", kind.alias("work_kind"), F.coalesce("master_id", "release_id").alias("work_id"), "title")
    titles = works.groupBy("work_kind", "work_id").agg(F.min_by("title", "release_id").alias("title"))
    roles = ["main", "performer", "remixer"]

    def credits(table: DataFrame, ids: str, role: str) -> DataFrame:
        return table.select("release_id", F.explode(ids).alias("artist_id"), *(F.lit(r == role).alias(r) for r in roles))

    each = credits(releases, "artist_ids", "main").unionByName(credits(tracks, "artist_ids", "performer"))
    each = each.unionByName(credits(tracks, "remixer_ids", "remixer"))
    each = each.groupBy("release_id", "artist_id").agg(*(F.bool_or(r).alias(r) for r in roles))
    by_work = each.join(works.drop("title"), "release_id").groupBy("artist_id", "work_kind", "work_id")
    found = by_work.agg(F.count(F.lit(1)).alias("editions"), *(F.bool_or(r).alias(r) for r in roles))
    return found.join(titles, ["work_kind", "work_id"]).select("artist_id", "work_kind", "work_id", "title", "editions", *roles)

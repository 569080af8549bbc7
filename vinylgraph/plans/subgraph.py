"""The favourite-artist subgraph.

From artists, releases, deduplicated tracks and a list of names:

1. favourites F: artists whose display name matches a listed name;
2. T1: tracks on which a favourite performs or remixes;
3. R1: releases named by T1 (never selected through main artists);
4. R2: one edition per work among R1 (the oldest release of each master);
5. T2: every track on a release of R2, whoever performs it;
6. node ids over F (Artist), R2 (Tracklist) and T2 (Track), in that order;
7. the four edge kinds between them.

The order carries meaning: the oldest edition is chosen among the selected
releases only, and a favourite's track found only on a discarded edition
is not in the graph. Tables read by several later steps are materialized
(``runtime.materialize``: checkpointed in the shared folder).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinylgraph.operators import graph
from vinylgraph.operators.dedup import canonical_releases
from vinylgraph.operators.numbering import assign_node_ids
from vinylgraph.operators.selection import (
    favorite_artists,
    releases_by_tracks,
    tracks_by_artists,
    tracks_by_releases,
)
from vinylgraph.runtime import materialize


@dataclass
class FavoriteSelection:
    """The selection steps 1 to 5."""

    favourites: DataFrame
    tracks_of_favourites: DataFrame
    releases_of_favourites: DataFrame
    kept_releases: DataFrame
    graph_tracks: DataFrame


@dataclass
class Subgraph:
    """Selection plus node tables (with ids) and edges."""

    selection: FavoriteSelection
    artist_nodes: DataFrame
    tracklist_nodes: DataFrame
    track_nodes: DataFrame
    edges: graph.GraphEdges

    def nodes(self) -> DataFrame:
        """All nodes: node_id, source_id, name, normalized, label."""
        cols = graph.NODE_COLUMNS
        return (
            self.artist_nodes.select(*cols)
            .unionByName(self.tracklist_nodes.select(*cols))
            .unionByName(self.track_nodes.select(*cols))
        )


def select_favorites(
    artists: DataFrame, releases: DataFrame, tracks: DataFrame, names: DataFrame
) -> FavoriteSelection:
    """Steps 1 to 5. ``tracks`` are deduplicated tracks."""
    favourites = materialize(favorite_artists(artists, names))
    t1 = tracks_by_artists(tracks, favourites)
    r1 = releases_by_tracks(releases, t1)
    r2 = materialize(canonical_releases(r1))
    t2 = materialize(tracks_by_releases(tracks, r2))
    return FavoriteSelection(favourites, t1, r1, r2, t2)


def _one_per_release(releases: DataFrame) -> DataFrame:
    """One row per release id, the smallest where the lines of an id differ."""
    rest = [c for c in releases.columns if c != "release_id"]
    return releases.groupBy("release_id").agg(F.min(F.struct(*rest)).alias("r")).select("release_id", *(f"r.{c}" for c in rest))


def build_subgraph(
    artists: DataFrame, releases: DataFrame, tracks: DataFrame, names: DataFrame
) -> Subgraph:
    """Steps 1 to 7."""
    sel = select_favorites(artists, releases, tracks, names)
    # One Artist node per artist id even if an id were listed under two names.
    artist_rows = graph.artist_node_rows(
        sel.favourites.groupBy("artist_id").agg(F.min("name").alias("name"))
    )
    artist_nodes, tracklist_nodes, track_nodes = (
        materialize(t)
        for t in assign_node_ids(
            [
                (graph.ARTIST, artist_rows),
                (graph.TRACKLIST, graph.tracklist_node_rows(_one_per_release(sel.kept_releases))),
                (graph.TRACK, graph.track_node_rows(sel.graph_tracks)),
            ]
        )
    )
    edges = graph.build_edges(artist_nodes, tracklist_nodes, track_nodes)
    return Subgraph(sel, artist_nodes, tracklist_nodes, track_nodes, edges)

"""Property-graph nodes and edges, and the artist co-credit network.

Nodes are one DataFrame per label with ``node_id, source_id, name,
normalized, label``. Edges are ``src, dst, type`` node ids; the graph is a
directed multigraph, so parallel edges (a repeated credit, a release
listed twice in a merged track) are kept, never deduplicated.

Every edge kind is an explode of a credit or release list followed by an
inner equi-join with the node table of the other end, so a credit whose
id has no node yields no edge.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinylgraph.functions.text import normalize_text

ARTIST = "Artist"
TRACKLIST = "Tracklist"
TRACK = "Track"

HAS_TRACKLIST = "HAS_TRACKLIST"
HAS_TRACK = "HAS_TRACK"
HAS_REMIX = "HAS_REMIX"

NODE_COLUMNS = ["node_id", "source_id", "name", "normalized", "label"]
EDGE_COLUMNS = ["src", "dst", "type"]


def artist_node_rows(artists: DataFrame) -> DataFrame:
    """Artist node rows before ids: source_id, display name, its normal form."""
    return artists.select(
        F.col("artist_id").alias("source_id"),
        "name",
        normalize_text(F.col("name")).alias("normalized"),
    )


def tracklist_node_rows(releases: DataFrame) -> DataFrame:
    """Tracklist (release) node rows before ids; keeps the main artists."""
    return releases.select(
        F.col("release_id").alias("source_id"),
        F.col("title").alias("name"),
        normalize_text(F.col("title")).alias("normalized"),
        "artist_ids",
    )


def track_node_rows(tracks: DataFrame) -> DataFrame:
    """Track node rows before ids; keeps the release, artist and remixer lists."""
    return tracks.select(
        F.col("track_id").alias("source_id"),
        F.col("title").alias("name"),
        normalize_text(F.col("title")).alias("normalized"),
        "release_ids",
        "artist_ids",
        "remixer_ids",
    )


@dataclass
class GraphEdges:
    """The four edge kinds of a catalogue graph."""

    artist_release: DataFrame
    release_track: DataFrame
    artist_track: DataFrame
    remixer_track: DataFrame

    def all(self) -> DataFrame:
        """Bag union in the order artist-release, artist-track,
        release-track, remixer-track; nothing removed."""
        return (
            self.artist_release.unionByName(self.artist_track)
            .unionByName(self.release_track)
            .unionByName(self.remixer_track)
        )

    def from_artists(self) -> DataFrame:
        """The edges that start at an Artist node."""
        return (
            self.artist_release.unionByName(self.artist_track)
            .unionByName(self.remixer_track)
        )

    def kinds(self) -> dict[str, DataFrame]:
        return {
            "artist_release": self.artist_release,
            "release_track": self.release_track,
            "artist_track": self.artist_track,
            "remixer_track": self.remixer_track,
        }


def _list_edges(
    holders: DataFrame, list_col: str, targets: DataFrame, edge_type: str, holder_is_dst: bool
) -> DataFrame:
    """Edges between each holder row and the nodes named in its list."""
    entries = holders.select(
        F.col("node_id").alias("_holder"), F.explode(list_col).alias("_source_id")
    )
    ends = targets.select(F.col("source_id").alias("_source_id"), F.col("node_id").alias("_end"))
    joined = entries.join(ends, "_source_id")
    src, dst = ("_end", "_holder") if holder_is_dst else ("_holder", "_end")
    return joined.select(
        F.col(src).alias("src"), F.col(dst).alias("dst"), F.lit(edge_type).alias("type")
    )


def build_edges(
    artist_nodes: DataFrame, tracklist_nodes: DataFrame, track_nodes: DataFrame
) -> GraphEdges:
    """All edge kinds between node tables that carry their lists.

    ``tracklist_nodes`` needs artist_ids; ``track_nodes`` needs
    release_ids, artist_ids and remixer_ids (see the ``*_node_rows``
    functions). Remixers give HAS_REMIX edges only, never HAS_TRACK.
    """
    return GraphEdges(
        artist_release=_list_edges(tracklist_nodes, "artist_ids", artist_nodes, HAS_TRACKLIST, True),
        release_track=_list_edges(track_nodes, "release_ids", tracklist_nodes, HAS_TRACK, True),
        artist_track=_list_edges(track_nodes, "artist_ids", artist_nodes, HAS_TRACK, True),
        remixer_track=_list_edges(track_nodes, "remixer_ids", artist_nodes, HAS_REMIX, True),
    )


def co_credits(artist_edges: DataFrame, artist_nodes: DataFrame) -> DataFrame:
    """Ordered pairs of artists with two different edges into one node.

    ``artist_edges`` are edges that start at Artist nodes. A pair (a, b) is
    output when an edge from a and a different edge from b end at the same
    node; both directions appear, and an artist with two edges to one node
    (a repeated credit, or performer and remixer) pairs with itself.
    Results are artist ids (source_id), each pair once. The final distinct is
    a partial aggregation, so a prolific artist's repeated pairs are combined
    map-side.
    """
    return credits_at_nodes(artist_edges, artist_nodes).select("source", "target").distinct()


def credits_at_nodes(artist_edges: DataFrame, artist_nodes: DataFrame) -> DataFrame:
    """The pairs of ``co_credits`` with each node (``dst``) where they meet.

    Parallel edges are first collapsed to (src, dst, count), so the
    self-join on the end node sees each artist once per node; the pair
    count per node is then the square of its distinct artists, not of its
    edges.
    """
    ids = artist_nodes.select(F.col("node_id").alias("src"), F.col("source_id").alias("artist_id"))
    collapsed = (
        artist_edges.groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(ids, "src")
        .select("dst", "artist_id", "n")
    )
    a = collapsed.alias("a")
    b = collapsed.select("dst", F.col("artist_id").alias("other"))
    return (
        a.join(b, "dst")
        .where((F.col("artist_id") != F.col("other")) | (F.col("n") > 1))
        .select("dst", F.col("artist_id").alias("source"), F.col("other").alias("target"))
    )


def collaborator_sets(pairs: DataFrame) -> DataFrame:
    """Per co-credited artist, its distinct partners in ascending order."""
    return pairs.groupBy(F.col("source").alias("artist_id")).agg(
        F.array_sort(F.collect_set("target")).alias("collaborator_ids")
    )


def artist_edge_counts(artist_nodes: DataFrame, edges: GraphEdges) -> DataFrame:
    """Outgoing edges of each kind per Artist node; zeros for none.

    Columns: artist_id (source_id), tracklists, tracks, remixes. Parallel
    edges count separately.
    """
    typed = edges.from_artists().groupBy("src").agg(
        F.count(F.when(F.col("type") == HAS_TRACKLIST, 1)).alias("tracklists"),
        F.count(F.when(F.col("type") == HAS_TRACK, 1)).alias("tracks"),
        F.count(F.when(F.col("type") == HAS_REMIX, 1)).alias("remixes"),
    )
    return (
        artist_nodes.select(F.col("node_id").alias("src"), F.col("source_id").alias("artist_id"))
        .join(typed, "src", "left")
        .select(
            "artist_id",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("tracklists", "tracks", "remixes")],
        )
    )

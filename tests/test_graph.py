"""Node ids, edge kinds and co-credit pairs."""

from __future__ import annotations

from sorted_rows import rows
from pyspark.sql import functions as F

from vinylgraph.operators import graph
from vinylgraph.operators.numbering import assign_node_ids


def node_tables(spark):
    """Three artists; artist 999 and release 12345 are credited but are no nodes."""
    artists = spark.createDataFrame([(20, 20), (21, 21), (30, 30)], "source_id bigint, node_id bigint")
    releases = spark.createDataFrame(
        [(400, [20, 21], 430), (401, [30, 999], 431), (402, [], 432)],
        "source_id bigint, artist_ids array<bigint>, node_id bigint",
    )
    tracks = spark.createDataFrame(
        [(7, [400, 402], [20], [21], 440), (8, [401], [999], [30, 20], 441), (9, [12345], [21], [], 442)],
        "source_id bigint, release_ids array<bigint>, artist_ids array<bigint>, remixer_ids array<bigint>, node_id bigint",
    )
    return artists, releases, tracks


def test_edge_kinds(spark):
    e = graph.build_edges(*node_tables(spark))
    assert rows(e.artist_release, "src", "dst") == [(20, 430), (21, 430), (30, 431)]
    assert rows(e.release_track, "src", "dst") == [(430, 440), (431, 441), (432, 440)]
    assert rows(e.artist_track, "src", "dst") == [(20, 440), (21, 442)]
    assert rows(e.remixer_track, "src", "dst") == [(20, 441), (21, 440), (30, 441)]
    assert e.all().count() == 11


def test_co_credits_both_directions(spark):
    artists, releases, tracks = node_tables(spark)
    e = graph.build_edges(artists, releases, tracks)
    assert rows(graph.co_credits(e.from_artists(), artists)) == [(20, 21), (20, 30), (21, 20), (30, 20)]


def test_self_pair_needs_two_edges_to_one_node(spark):
    artists = spark.createDataFrame([(1, 1), (2, 2)], "source_id bigint, node_id bigint")
    edges = spark.createDataFrame(
        [(1, 50, "HAS_TRACK"), (1, 50, "HAS_REMIX"), (2, 60, "HAS_TRACK")], "src bigint, dst bigint, type string"
    )
    assert rows(graph.co_credits(edges, artists)) == [(1, 1)]


def test_node_ids_start_after_the_last_label(spark):
    a, b, c = (spark.createDataFrame([(i,) for i in ids], "source_id bigint") for ids in ([2, 9], [1], [4, 6]))
    out = assign_node_ids([("A", a), ("B", b), ("C", c)])
    assert [rows(o, "node_id") for o in out] == [[(2,), (9,)], [(10,)], [(14,), (16,)]]


def test_node_id_zero_does_not_collide(spark):
    a = spark.createDataFrame([(5,)], "source_id bigint")
    empty = spark.createDataFrame([], "source_id bigint")
    t = spark.createDataFrame([(0,), (1,)], "source_id bigint")
    out = assign_node_ids([("A", a), ("B", empty), ("C", t)])
    ids = [r.node_id for o in out for r in o.collect()]
    assert sorted(ids) == [5, 6, 7]
    assert len(set(ids)) == len(ids)


def test_collaborator_sets(spark):
    pairs = spark.createDataFrame([(1, 2), (2, 1), (1, 1), (1, 3), (3, 1)], "source bigint, target bigint")
    got = rows(graph.collaborator_sets(pairs))
    assert got == [(1, (1, 2, 3)), (2, (1,)), (3, (1,))]


def test_edge_counts_zero_for_artists_without_edges(spark):
    artists, releases, tracks = node_tables(spark)
    extra = artists.unionByName(spark.createDataFrame([(77, 77)], "source_id bigint, node_id bigint"))
    e = graph.build_edges(extra, releases, tracks)
    got = dict((r.artist_id, (r.tracklists, r.tracks, r.remixes)) for r in graph.artist_edge_counts(extra, e).collect())
    assert got[77] == (0, 0, 0)
    assert got[20] == (1, 1, 1)
    assert got[30] == (1, 0, 1)

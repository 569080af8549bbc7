"""Two editions of a small invented graph, and the rows that lead from one to the other."""

from __future__ import annotations

import os

import pytest

from vinylgraph.operators.graph_delta import graph_delta, keyed_edges, keyed_nodes
from vinylgraph.plans import dumps, previous_files
from vinylgraph.plans.subgraph import build_subgraph

ARTISTS = "artist_id long, name string"
RELEASES = "release_id long, master_id long, title string, artist_ids array<long>"
TRACKS = "track_id long, release_ids array<long>, artist_ids array<long>, title string, remixer_ids array<long>"


def _keyed(sub):
    nodes = keyed_nodes(sub.artist_nodes, sub.tracklist_nodes, sub.track_nodes)
    return nodes, keyed_edges(sub.edges.all(), nodes)


def _edition(spark, artists, releases, tracks):
    tables = [spark.createDataFrame(rows, schema) for rows, schema in ((artists, ARTISTS), (releases, RELEASES), (tracks, TRACKS))]
    return build_subgraph(*tables, spark.createDataFrame([("Anna",), ("Duo",)], "name string"))


def test_changes_between_two_editions(spark):
    old = _edition(
        spark, [(1, "Anna"), (2, "Duo")], [(10, None, "First", [1]), (11, None, "Gone", [2])],
        [(0, [10], [1], "Song", []), (1, [11], [2], "Lost", []), (2, [10, 10], [1], "Twice", [2])],
    )
    new = _edition(
        spark, [(1, "ANNA"), (2, "Duo"), (3, "Other")], [(10, None, "First!", [1]), (12, None, "New", [1, 2])],
        [(0, [12], [2], "Fresh", []), (7, [10, 12], [1], "SONG", []), (8, [10], [1], "Twice", [2])],
    )
    got = {(r.kind, r.source, r.target, r.change) for r in graph_delta(*_keyed(old), *_keyed(new)).collect()}
    assert got == {
        ("Artist", "Artist:1", None, "renamed"),
        ("Tracklist", "Tracklist:10", None, "renamed"),
        ("Tracklist", "Tracklist:11", None, "removed"),
        ("Tracklist", "Tracklist:12", None, "added"),
        ("Track", "Track:1|song", None, "renamed"),
        ("Track", "Track:2|lost", None, "removed"),
        ("Track", "Track:2|fresh", None, "added"),
        ("HAS_TRACKLIST", "Artist:2", "Tracklist:11", "removed"),
        ("HAS_TRACKLIST", "Artist:1", "Tracklist:12", "added"),
        ("HAS_TRACKLIST", "Artist:2", "Tracklist:12", "added"),
        ("HAS_TRACK", "Tracklist:11", "Track:2|lost", "removed"),
        ("HAS_TRACK", "Artist:2", "Track:2|lost", "removed"),
        ("HAS_TRACK", "Tracklist:12", "Track:2|fresh", "added"),
        ("HAS_TRACK", "Artist:2", "Track:2|fresh", "added"),
        ("HAS_TRACK", "Tracklist:12", "Track:1|song", "added"),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_applying_the_changes_gives_the_new_graph(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    editions = []
    for sub in (previous_files.favorite_subgraph_of_files(spark, root), dumps.dump_subgraph(spark, root)):
        nodes, edges = _keyed(sub)
        editions.append({(r.label, r.key, None) for r in nodes.collect()} | {tuple(r) for r in edges.collect()})
    rows = dumps.favorite_graph_delta(spark, root).collect()
    changed = lambda change: {(r.kind, r.source, r.target) for r in rows if r.change == change}
    old, new = editions
    assert changed("removed") <= old and not changed("added") & old
    assert (old - changed("removed")) | changed("added") == new
    assert changed("renamed") <= old & new
    assert len(rows) == len({(r.kind, r.source, r.target) for r in rows})

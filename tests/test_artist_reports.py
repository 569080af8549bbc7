"""Works, shared credits by label, suggestions and tracks on discarded editions."""

from __future__ import annotations

from sorted_rows import rows
from test_graph import node_tables

from vinylgraph.operators import graph
from vinylgraph.plans import artist_reports as reports


def test_works_combine_editions_and_roles(spark):
    releases = spark.createDataFrame(
        [(11, 5, "Late", [1]), (10, 5, "Early", []), (12, None, "Alone", [1, 1])],
        "release_id bigint, master_id bigint, title string, artist_ids array<bigint>",
    )
    tracks = spark.createDataFrame(
        [(11, [1, 2], []), (11, [1], [2]), (12, [3], [])], "release_id bigint, artist_ids array<bigint>, remixer_ids array<bigint>"
    )
    assert rows(reports.works_by_artist(releases, tracks)) == [
        (1, "master", 5, "Early", 1, True, True, False),
        (1, "release", 12, "Alone", 1, True, False, False),
        (2, "master", 5, "Early", 1, False, True, True),
        (3, "release", 12, "Alone", 1, False, True, False),
    ]


def test_label_pairs_count_releases_and_their_tracks(spark):
    artists, releases, tracks = node_tables(spark)
    edges = graph.build_edges(artists, releases, tracks)
    labelled = spark.createDataFrame([("North", 430), ("South", 431), ("North", 432)], "label string, dst bigint")
    assert rows(reports.shared_credits_by_label(labelled, edges, artists)) == [
        ("North", 20, 21, 2), ("North", 21, 20, 2), ("South", 20, 30, 1), ("South", 30, 20, 1),
    ]


def test_suggestions_count_favourites_not_meetings(spark):
    credits = spark.createDataFrame(
        [(1, 7), (1, 50), (2, 7), (2, 50), (3, 8), (3, 7), (3, 40), (4, 60), (4, 61)], "dst bigint, artist_id bigint"
    )
    favourites = spark.createDataFrame([(7,), (8,)], "artist_id bigint")
    assert rows(reports.most_shared(credits, favourites, 5)) == [(40, 2), (50, 1)]
    assert rows(reports.most_shared(credits, favourites, 1)) == [(40, 2)]


def test_lost_tracks_name_the_kept_edition(spark):
    tracks = spark.createDataFrame([(1, "a", [22, 99]), (2, "b", [99])], "track_id bigint, title string, release_ids array<bigint>")
    releases = spark.createDataFrame([(21, 5), (22, 5)], "release_id bigint, master_id bigint")
    found = reports.with_kept_editions(tracks, releases, releases.where("release_id = 21"))
    assert rows(found) == [(1, "a", (22, 99), "edition", (21,)), (2, "b", (99,), "no_release", ())]


def test_artist_works_parse_each_release_once(spark, small_root):
    """Performers and remixers come from the stored records, so the final plan has no parser."""
    assert "from_xml" not in reports.artist_works(spark, small_root)._jdf.queryExecution().optimizedPlan().toString()

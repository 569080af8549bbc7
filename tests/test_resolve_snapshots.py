"""Name resolution, latest versions, snapshot merges and release history."""

from __future__ import annotations

import datetime as dt

from sorted_rows import rows

from vinylgraph.operators import resolve, snapshots

UTC = dt.timezone.utc


def test_dictionary_last_in_order_wins_and_lookup(spark):
    artists = spark.createDataFrame(
        [(1, "Rüter", 0), (2, "rüter ", 5), (3, "X, The", 2), (194, "Various", None), (4, "Various", 9)],
        "artist_id bigint, name string, order bigint",
    )
    d = resolve.name_dictionary(artists)
    assert rows(d) == [("rüter", 2), ("various", 194), ("x, the", 3)]
    names = spark.createDataFrame(
        [(0, "  RÜTER "), (1, "The X"), (2, "x, the"), (3, ""), (4, "  RÜTER ")], "line_no bigint, name string"
    )
    assert rows(resolve.resolve_artist_ids(names, d)) == [(0, 2, "RÜTER"), (2, 3, "x, the"), (4, 2, "RÜTER")]
    assert rows(resolve.unresolved_names(names, d)) == [(1, "The X"), (3, "")]
    assert rows(resolve.resolution_stats(names, d)) == [(5, 2, 40.0)]


def test_stats_of_empty_list_is_null(spark):
    d = spark.createDataFrame([("a", 1)], "key string, artist_id bigint")
    names = spark.createDataFrame([], "line_no bigint, name string")
    assert rows(resolve.resolution_stats(names, d)) == [(0, 0, None)]


def versions(spark, data):
    return spark.createDataFrame(
        data,
        "release_id bigint, master_id bigint, title string, artist_ids array<bigint>, fetched_at timestamp, pos bigint",
    )


def test_latest_versions_null_fetch_is_oldest(spark):
    t1 = dt.datetime(2014, 10, 2, tzinfo=UTC)
    t2 = dt.datetime(2014, 10, 5, tzinfo=UTC)
    v = versions(
        spark,
        [
            (1, None, "a", [1], None, 50),
            (1, None, "b", [1], t1, 10),
            (2, 7, "c", [2], t2, 3),
            (2, 7, "d", [2], t2, 4),
            (3, None, "e", [3], None, 1),
        ],
    )
    got = rows(snapshots.latest_release_versions(v), "release_id", "title", "pos")
    assert got == [(1, "b", 10), (2, "d", 4), (3, "e", 1)]


def test_upsert_changes(spark):
    old = spark.createDataFrame(
        [(1, None, "a", [1]), (2, 5, "b", [2]), (3, 5, "c", [3, 4])], "release_id bigint, master_id bigint, title string, artist_ids array<bigint>"
    )
    new = spark.createDataFrame(
        [(1, None, "a", [1]), (3, 5, "c", [4, 3]), (4, None, "d", [])], "release_id bigint, master_id bigint, title string, artist_ids array<bigint>"
    )
    got = rows(snapshots.upsert_release_snapshot(old, new), "release_id", "change")
    assert got == [(1, "unchanged"), (2, "deleted"), (3, "updated"), (4, "inserted")]


def test_artist_merge(spark):
    old = spark.createDataFrame([(1, "A"), (2, "B ")], "artist_id bigint, name string")
    new = spark.createDataFrame([(2, "B"), (3, "C"), (1, "A")], "artist_id bigint, name string")
    got = rows(snapshots.merge_artist_snapshot(old, new))
    assert got == [(1, "A", "unchanged"), (2, "B", "updated"), (3, "C", "inserted")]


def test_release_history_intervals(spark):
    prev = spark.createDataFrame(
        [(1, None, "a", [1]), (2, None, "x", [2])], "release_id bigint, master_id bigint, title string, artist_ids array<bigint>"
    )
    t1 = dt.datetime(2014, 10, 2, tzinfo=UTC)
    t2 = dt.datetime(2014, 10, 3, tzinfo=UTC)
    cur = versions(spark, [(1, None, "a", [1], t1, 5), (1, None, "b", [1], t2, 6), (3, None, "c", [3], None, 7)])
    got = rows(snapshots.release_history(prev, cur), "release_id", "valid_from", "valid_to", "title")
    sep = dt.datetime(2014, 9, 1)
    oct1 = dt.datetime(2014, 10, 1)
    naive = lambda t: t.replace(tzinfo=None)
    assert got == [
        (1, sep, naive(t2), "a"),
        (1, naive(t2), None, "b"),
        (2, sep, oct1, "x"),
        (3, oct1, None, "c"),
    ]

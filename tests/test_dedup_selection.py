"""Deduplication, edition choice and selection around favourite artists."""

from __future__ import annotations

from sorted_rows import rows

from vinylgraph.operators.dedup import canonical_releases, dedup_tracks, oldest_release_per_master
from vinylgraph.operators.selection import (
    favorite_artists,
    releases_by_tracks,
    tracks_by_artists,
    tracks_by_releases,
)

TRACK_SCHEMA = "track_id bigint, release_ids array<bigint>, artist_ids array<bigint>, title string, remixer_ids array<bigint>"
RELEASE_SCHEMA = "release_id bigint, master_id bigint, title string, artist_ids array<bigint>"


def tracks(spark, data):
    return spark.createDataFrame(data, TRACK_SCHEMA)


def test_dedup_keeps_lowest_id_and_concatenates_release_lists(spark):
    t = tracks(
        spark,
        [
            (12, [70], [2], "Night Train", []),
            (15, [71, 72], [2], "night  train", []),
            (18, [70], [2], "Night Train", [6]),
            (21, [73], [4, 2], "Dawn", []),
            (20, [74], [2, 4], "DAWN", []),
        ],
    )
    assert rows(dedup_tracks(t)) == [
        (12, (70, 71, 72), (2,), "Night Train", ()),
        (18, (70,), (2,), "Night Train", (6,)),
        (20, (74, 73), (2, 4), "DAWN", ()),
    ]


def test_dedup_credit_multiplicity_and_roles(spark):
    t = tracks(
        spark,
        [
            (1, [1], [5, 5], "x", []),
            (2, [2], [5], "x", []),
            (3, [3], [5], "x", [6]),
            (4, [4], [6], "x", [5]),
            (5, [5], [], "Война", [7]),
            (6, [6], [], "Песня", [7]),
        ],
    )
    got = rows(dedup_tracks(t), "track_id", "release_ids")
    assert got == [(1, (1,)), (2, (2,)), (3, (3, 4)), (5, (5, 6))]


def test_dedup_properties_on_slices(spark):
    data = [(i, [i % 17, i], [i % 3], f"T{i % 11}", [] if i % 4 else [9]) for i in range(400)]
    t = tracks(spark, data).repartition(7)
    once = dedup_tracks(t, slice_bits=3)
    assert sum(len(r.release_ids) for r in once.collect()) == sum(len(d[1]) for d in data)
    assert rows(dedup_tracks(once, slice_bits=3)) == rows(once)
    assert rows(dedup_tracks(t.repartition(2), slice_bits=20)) == rows(once)
    for r in once.collect():
        firsts = [d for d in data if d[0] == r.track_id]
        assert firsts and firsts[0][2] == list(r.artist_ids)


def test_selection_chain(spark):
    artists = spark.createDataFrame([(10, "Los Pájaros"), (11, "Brass Unit"), (12, "Nils Holm")], "artist_id bigint, name string")
    names = spark.createDataFrame([(0, "los pajaros"), (1, "NILSHOLM"), (2, "Nobody")], "line_no bigint, name string")
    performed, remixed, other, shared = (100, [1], [10], "a", []), (101, [1, 2], [11], "b", [12]), (102, [3], [11], "c", []), (103, [4, 999], [11, 12], "d", [])
    t = tracks(spark, [performed, remixed, other, shared])
    releases = spark.createDataFrame(
        [(1, 50, "r", [10]), (2, 50, "r", [10]), (3, None, "s", [11]), (4, None, "t", [12]), (5, 60, "u", [10])], RELEASE_SCHEMA
    )
    fav = favorite_artists(artists, names)
    assert rows(fav) == [(10, "Los Pájaros"), (12, "Nils Holm")]
    theirs = tracks_by_artists(t, fav)
    assert rows(theirs, "track_id") == [(100,), (101,), (103,)]
    found = releases_by_tracks(releases, theirs)
    assert rows(found, "release_id") == [(1,), (2,), (4,)]
    assert rows(canonical_releases(found), "release_id") == [(1,), (4,)]
    assert rows(tracks_by_releases(t, releases.where("release_id in (2, 3)")), "track_id") == [(101,), (102,)]


def test_oldest_release_ignores_null_masters(spark):
    releases = spark.createDataFrame(
        [(40, 7, "a", [1]), (38, 7, "b", [1]), (41, 8, "c", [1]), (2, None, "d", [1])], RELEASE_SCHEMA
    )
    assert rows(oldest_release_per_master(releases), "master_id", "release_id") == [(7, 38), (8, 41)]
    assert rows(canonical_releases(releases), "release_id") == [(2,), (38,), (41,)]


def test_blank_listed_name_matches_empty_normalized_names(spark):
    artists = spark.createDataFrame([(1, "Война"), (2, "Ruter"), (3, "X")], "artist_id bigint, name string")
    names = spark.createDataFrame([(0, ""), (1, "RÜTER")], "line_no bigint, name string")
    assert rows(favorite_artists(artists, names), "artist_id") == [(1,), (2,)]

"""Learned master assignment: exact candidate pairs and held-out accuracy."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from vinylgraph.operators import master_matching as mm
from vinylgraph.plans import dumps


def test_similar_pairs_equal_brute_force(spark, small_root):
    profiles, pairs = dumps._master_inputs(spark, small_root)
    got = {(r["release_a"], r["release_b"]) for r in pairs.collect()}
    a = profiles.select(*[F.col(c).alias(f"a_{c}") for c in profiles.columns])
    b = profiles.select(*[F.col(c).alias(f"b_{c}") for c in profiles.columns])
    jac = F.size(F.array_intersect("a_tokens", "b_tokens")) / F.size(F.array_union("a_tokens", "b_tokens"))
    brute = a.crossJoin(b).where(
        (F.col("a_release_id") < F.col("b_release_id"))
        & (F.col("a_artists") == F.col("b_artists"))
        & (jac >= mm.DEFAULT_THRESHOLD)
    )
    want = {(r["a_release_id"], r["b_release_id"]) for r in brute.collect()}
    assert got == want


def test_profiles_ignore_case_of_track_titles(spark):
    # Made-up releases for the test: two editions differing in case and a bonus track.
    releases = spark.createDataFrame(
        [(1, 7, "Work", [5]), (2, None, "WORK", [5])],
        "release_id long, master_id long, title string, artist_ids array<long>",
    )
    tracks = spark.createDataFrame(
        [(1, "One"), (1, "Two"), (2, "one"), (2, "TWO"), (2, "Bonus")], "release_id long, title string"
    )
    pairs = mm.similar_pairs(mm.release_profiles(releases, tracks))
    row = pairs.collect()[0]
    assert (row["release_a"], row["release_b"], row["same_title"]) == (1, 2, 1.0)
    assert abs(row["jaccard"] - 3 / 4) < 1e-9


def test_held_out_accuracy(spark, data_dir):
    acc = dumps.learned_master_assignment_accuracy(spark, os.path.join(data_dir, "sf0.01")).first()
    assert acc["proposed"] > 0
    assert acc["learned_hits"] >= 0.9 * acc["proposed"]
    assert acc["learned_hits"] >= acc["same_title_hits"] - 2


def test_titles_in_other_scripts_stay_apart(spark):
    # Made-up releases for the test: one artist, titles and tracks without a Latin letter.
    releases = spark.createDataFrame(
        [(1, None, "Зима", [7]), (2, None, "Лето", [7]), (3, None, "зима", [7])],
        "release_id bigint, master_id bigint, title string, artist_ids array<bigint>",
    )
    tracks = spark.createDataFrame([(1, "Снег"), (2, "Море"), (3, "Снег")], "release_id bigint, title string")
    pairs = mm.similar_pairs(mm.release_profiles(releases, tracks)).collect()
    assert [(p["release_a"], p["release_b"]) for p in pairs] == [(1, 3)]

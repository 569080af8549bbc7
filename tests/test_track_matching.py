"""The matcher of recordings: levels of agreement, learning from counts, candidates, and hidden verdicts."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from vinylgraph.functions.text import normalize_text
from vinylgraph.operators import track_matching as tm
from vinylgraph.plans import previous_files

PAIRS = (
    "pair_id long, release_id_a long, release_id_b long, artist_ids_a array<long>, artist_ids_b array<long>, "
    "title_a string, title_b string, remixer_ids_a array<long>, remixer_ids_b array<long>, same boolean"
)
RELEASES = "release_id long, master_id long"


def test_levels_of_agreement(spark):
    pairs = [
        (0, 1, 2, [1], [1], "Song", "SÓNG!", [], [], None),
        (1, 1, 1, [1], [1, 2], "Part 1", "Part 2", [], [], None),
        (2, 1, 3, [1], [2], "Evening Song", "Evenign Song", [3], [], True),
        (3, 3, 9, [1, 2], [2, 1], "Song (Live)", "Song", [], [], False),
        (4, 3, 9, [], [], "", "Песня", [], [], None),
        (5, 3, 9, [1], [1], "Song - Original Mix", "Song", [], [], None),
    ]
    levels = tm.reviewed_levels(spark.createDataFrame(pairs, PAIRS), spark.createDataFrame([(1, 7), (2, 7), (3, None)], RELEASES))
    assert {r.pair_id: tuple(r.levels) for r in levels.collect()} == {
        0: (3, 1, 1, 2, 1, 2), 1: (0, 0, 1, 1, 1, 0), 2: (2, 1, 1, 0, 0, 1), 3: (1, 1, 0, 2, 1, 1), 4: (0, 1, 1, 2, 1, 1), 5: (3, 1, 1, 2, 1, 1),
    }


def test_two_kinds_are_found_in_counts_alone():
    r = random.Random(1)
    counts = {}
    for k in range(20_000):
        same = k % 4 == 0
        levels = tuple(n - 1 if (r.random() < 0.85) == same else r.randrange(n - 1) for n in tm.FIELDS.values())
        counts.setdefault(levels, [0, 0])[same] += 1
    patterns = [tm.Pattern(dict(zip(tm.FIELDS, levels, strict=True)), sum(n)) for levels, n in counts.items()]
    weights = tm.learn_weights(patterns)
    right = sum(n[weights.single(p.levels) >= 0.5] for p, n in zip(patterns, counts.values(), strict=True))
    assert abs(weights.share - 0.25) < 0.02 and right > 0.96 * 20_000


def test_candidates_stay_in_proportion_to_the_tracks(spark):
    for size in (200, 800):
        rows = [(k, f"song{k % 50}x{k}", [194], []) for k in range(size)]
        found = tm.neighbours(spark.createDataFrame(rows, "track_id long, key string, artist_ids array<long>, remixer_ids array<long>"))
        assert size <= found.count() <= 2 * tm.NEIGHBOURS * size
        assert found.where("track_a >= track_b").isEmpty()


def test_hidden_verdicts_and_equal_titles(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    found = {(r.verdict, r.predicted): r.pairs for r in previous_files.learned_duplicate_tracks_accuracy(spark, root).collect()}
    right, total = found.get((True, True), 0) + found.get((False, False), 0), sum(found.values())
    pairs = spark.read.parquet(f"{root}/track_pairs.parquet").where("same IS NOT NULL")
    equal = pairs.where((normalize_text(F.col("title_a")) == normalize_text(F.col("title_b"))) == F.col("same")).count() / pairs.count()
    assert right / total > 0.9 > equal + 0.2


def test_scored_pairs_of_a_catalogue(spark):
    tracks = spark.createDataFrame(
        [(1, [10], [1], "Evening Song", []), (2, [11], [1], "Evenign Song", []), (3, [12], [1], "Evening Song (Live)", []), (4, [12], [2], "Evening Song", [])],
        "track_id long, release_ids array<long>, artist_ids array<long>, title string, remixer_ids array<long>",
    )
    reviewed = [(k, 1, 2, [1], [1], "A long title", "A long titel" if k % 2 else "A long title (Live)", [], [], bool(k % 2)) for k in range(40)]
    got = tm.match_tracks(tracks, spark.createDataFrame([], RELEASES), spark.createDataFrame(reviewed, PAIRS)).collect()
    assert {(r.track_a, r.track_b): r.same for r in got} == {(1, 2): True, (1, 3): False}

"""Learned name resolution: exact candidates and held-out accuracy."""

from __future__ import annotations

import os
from itertools import product

from pyspark.sql import functions as F

from vinylgraph.operators import name_matching as nm
from vinylgraph.operators.logistic import LogisticModel
from vinylgraph.plans import dumps


def test_deletion_neighbours_find_one_edit_pairs(spark):
    # Made-up names for the test.
    queries = spark.createDataFrame(
        [(1, "Kabona"), (2, "Kbaona"), (3, "Kabon"), (4, "Kabonax"), (5, "Zzz Qqq")], "qid long, name string"
    )
    artists = spark.createDataFrame([(10, "Kabona"), (11, "Other Name")], "artist_id long, name string")
    pairs = nm.candidate_pairs(queries, artists)
    got = sorted((r["qid"], r["artist_id"]) for r in pairs.collect())
    assert got == [(1, 10), (2, 10), (3, 10), (4, 10)]


def test_candidates_equal_brute_force(spark, small_root):
    """Every pair within one edit or with gram Jaccard >= t, and no other."""
    artists = dumps._matcher_artists(spark, small_root)
    shown = artists.select("artist_id", nm.display_name(F.col("raw_name")).alias("name"))
    variants = nm.name_variants(artists).select("qid", "name")
    got = {(r["qid"], r["artist_id"]) for r in nm.candidate_pairs(variants, shown).collect()}

    q = variants.select("qid", nm.match_key(F.col("name")).alias("qk")).where("qk != ''")
    a = shown.select("artist_id", nm.match_key(F.col("name")).alias("ak")).where("ak != ''")
    qg, ag = nm.key_grams(F.col("qk")), nm.key_grams(F.col("ak"))
    jac = F.size(F.array_intersect(qg, ag)) / F.size(F.array_union(qg, ag))
    one_edit = F.arrays_overlap(nm.deletion_neighbours(F.col("qk")), nm.deletion_neighbours(F.col("ak")))
    brute = q.crossJoin(a).where((jac >= nm.DEFAULT_THRESHOLD) | one_edit)
    want = {(r["qid"], r["artist_id"]) for r in brute.collect()}
    assert got == want


def test_similar_keys_do_not_depend_on_blocks(spark, monkeypatch):
    """Typed keys and artists' keys are compared block by block; keys of one and two characters are their own gram."""
    syllables = ["ka", "bo", "na", "vel", "x", " "]  # made-up names for the test
    keys = sorted({"".join(p).strip() for n in (1, 2, 3) for p in product(syllables, repeat=n)} - {""})
    grams = {k: {k[i : i + 3] for i in range(len(k) - 2)} or {k} for k in keys}
    typed, known = keys[::3], keys[::2]
    want = {(q, a) for q in typed for a in known if len(grams[q] & grams[a]) / len(grams[q] | grams[a]) >= 0.3}
    monkeypatch.setattr(nm, "QUERY_BLOCK", 20)
    monkeypatch.setattr(nm, "ARTIST_BLOCK", 30)
    tables = (spark.createDataFrame([(k,) for k in side], "key string") for side in (typed, known))
    got = [(r.query_key, r.artist_key) for r in nm.key_pairs(*tables, 0.3).where("jaccard >= 0.3").collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_held_out_accuracy_beats_exact_lookup(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    acc = {r["kind"]: r for r in dumps.learned_name_resolution_accuracy(spark, root).collect()}
    for kind in ("deleted", "swapped"):
        assert acc[kind]["exact_hits"] == 0
        assert acc[kind]["learned_hits"] >= 0.4 * acc[kind]["names"]
    for kind in ("raw", "no_accents"):
        assert acc[kind]["learned_hits"] >= acc[kind]["exact_hits"]
    assert acc["display"]["learned_hits"] >= acc["display"]["exact_hits"] - 2


def test_equal_names_win_and_each_query_gets_one_artist(spark):
    # Made-up names for the test; query 1 stands there twice.
    artists = spark.createDataFrame([(12, "Kabona Vel"), (10, "Kabona Vel"), (5, "Vel Kabona")], "artist_id long, name string")
    model = LogisticModel(dict.fromkeys(nm.FEATURES, 1.0), 0.0)
    queries = [(1, "kabona vel"), (1, "kabona vel"), (2, "Kabona Vell"), (3, "Zzz Qqq")]
    found = nm.NameMatcher(model, artists).resolve(spark.createDataFrame(queries, "qid long, name string"))
    assert sorted((r.qid, r.artist_id, r.artist_name) for r in found.collect()) == [(1, 10, "Kabona Vel"), (2, 5, "Vel Kabona")]

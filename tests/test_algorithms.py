"""Network algorithms, estimates and near duplicates against brute force."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from sorted_rows import rows

from vinylgraph.operators import network, similarity, sketches
from vinylgraph.plans import network_jobs, previous_files


def pair_df(spark, edges):
    sym = set()
    for a, b in edges:
        sym.add((a, b))
        sym.add((b, a))
    return spark.createDataFrame(sorted(sym), "source bigint, target bigint")


def credit_df(spark, edges):
    """Every edge as a node with two credits."""
    return spark.createDataFrame([(v, k) for k, edge in enumerate(edges) for v in edge] + [(77, 1000)], "artist_id bigint, node bigint")


EDGES = [(1, 2), (2, 3), (3, 4), (10, 11), (11, 12), (12, 10), (20, 21), (5, 5), (4, 30), (30, 31), (31, 32)]


def test_components_match_brute_force(spark):
    got = {r.artist_id: (r.component, r.size) for r in network.connected_components(credit_df(spark, EDGES)).collect()}
    parent = {}
    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for a, b in EDGES:
        parent[find(a)] = find(b)
    groups = {}
    for v in {v for e in EDGES for v in e}:
        groups.setdefault(find(v), []).append(v)
    expected = {v: (min(g), len(g)) for g in groups.values() for v in g}
    assert got == expected


def test_pagerank_matches_power_iteration(spark):
    rnd = random.Random(7)
    edges = [(a, b) for a, b in itertools.combinations(range(1, 25), 2) if rnd.random() < 0.2]
    edges += [(1, v) for v in range(2, 25)]
    got = {r.artist_id: r.rank for r in network.pagerank(pair_df(spark, edges)).collect()}
    out = {}
    for a, b in edges:
        out.setdefault(a, set()).add(b)
        out.setdefault(b, set()).add(a)
    n = len(out)
    r = {v: 1.0 / n for v in out}
    for _ in range(300):
        r = {v: 0.15 / n + 0.85 * sum(r[u] / len(out[u]) for u in out if v in out[u]) for v in out}
    assert set(got) == set(r)
    assert all(abs(got[v] - r[v]) / r[v] < 1e-3 for v in r)
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_hops_from_sources(spark):
    credits = credit_df(spark, EDGES)
    sources = spark.createDataFrame([(1,), (12,), (99,)], "artist_id bigint")
    got = rows(network.hops_from_sources(credits, sources))
    assert got == [
        (1, 0, 1), (2, 1, 1), (3, 2, 1), (4, 3, 1), (10, 1, 12), (11, 1, 12), (12, 0, 12),
        (30, 4, 1), (31, 5, 1), (32, 6, 1), (99, 0, 99),
    ]
    two = rows(network.hops_from_sources(credits, sources, max_hops=2), "artist_id")
    assert two == [(1,), (2,), (3,), (10,), (11,), (12,), (99,)]


def test_network_of_credits_equals_that_of_pairs(spark, small_root):
    links = {}
    for r in previous_files.catalog_co_credits(spark, small_root).collect():
        links.setdefault(r.source, set()).add(r.target)
    hops = {r.artist_id: (0, r.artist_id) for r in previous_files.favorite_artists(spark, small_root).collect()}
    latest = set(hops)
    while latest:
        reached = {}
        for v in latest:
            for other in links.get(v, set()) - set(hops):
                reached[other] = min(reached.get(other, (hops[v][0] + 1, hops[v][1])), (hops[v][0] + 1, hops[v][1]))
        hops |= reached
        latest = set(reached)
    assert {r.artist_id: (r.hops, r.nearest) for r in network_jobs.degrees_of_separation(spark, small_root).collect()} == hops
    component = {v: v for v in links}
    for v in sorted(links):
        todo = [v]
        while todo:
            for other in links[todo.pop()]:
                if component[other] > component[v]:
                    component[other] = component[v]
                    todo.append(other)
    got = {r.artist_id: (r.component, r.size) for r in network_jobs.co_credit_components(spark, small_root).collect()}
    assert got == {v: (c, list(component.values()).count(c)) for v, c in component.items()}


TRACKS = "track_id bigint, release_ids array<bigint>, artist_ids array<bigint>, title string, remixer_ids array<bigint>"


def test_titles_and_tracks_per_artist(spark):
    rows = [(k, [k], [1], f"title {k % 1000}", []) for k in range(3000)] + [(9000 + k, [1], [2, 2], title, [3]) for k, title in enumerate(["", "???", "a", "A", "b"])]
    tracks = spark.createDataFrame(rows, TRACKS)
    titles = {r.artist_id: r.titles for r in sketches.distinct_titles_per_artist(tracks).collect()}
    assert abs(titles[1] - 1000) <= 50 and titles[2] == len({"", "???", "a", "b"})
    top = [(r.artist_id, r.est_tracks) for r in sketches.top_credited_estimate(tracks, 2).collect()]
    assert top[0][0] == 1 and abs(top[0][1] - 1000) <= 1 and top[1] == (2, 4)


def test_pair_estimate_close_to_exact(spark):
    rnd = random.Random(3)
    edges = []
    for node in range(2000):
        members = rnd.sample(range(1, 300), rnd.randint(1, 4))
        if node % 50 == 0:
            members.append(members[0])
        edges += [(a, node) for a in members]
        edges.append((194, node))
    df = spark.createDataFrame(edges, "artist_id bigint, dst bigint")
    est = sketches.co_credit_pair_estimate(df).collect()[0]
    by_node = {}
    for a, n in edges:
        by_node.setdefault(n, []).append(a)
    exact = set()
    for members in by_node.values():
        for i, a in enumerate(members):
            for j, b in enumerate(members):
                if i != j:
                    exact.add((a, b))
    assert abs(est.pairs - len(exact)) <= 0.02 * len(exact)
    assert est.nodes == sum(1 for m in by_node.values() if len(m) >= 2)


def test_quantiles_within_rank_error(spark):
    values = [(i, (i * 37) % 101) for i in range(5000)]
    df = spark.createDataFrame(values, "release_id bigint, tracks bigint")
    got = sketches.tracklist_length_quantiles(df).collect()[0]
    ordered = sorted(v for _, v in values)
    n = len(ordered)
    for q, est in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(ordered) if v == est]
        assert min(abs(r - target) for r in ranks) <= 0.01 * n
    assert got.max_tracks == max(ordered)


def grams(s):
    return {s} if len(s) < 3 else {s[i:i + 3] for i in range(len(s) - 2)}


@pytest.mark.parametrize("crowd", [similarity.CROWD, 2])
def test_near_duplicates_match_brute_force(spark, crowd):
    rnd = random.Random(11)
    words = ["moonlight", "sonata", "river", "night", "dance", "remix", "blue", "sky"]
    data = []
    for i in range(300):
        title = " ".join(rnd.sample(words, rnd.randint(1, 3)))
        if rnd.random() < 0.3:
            title = title + rnd.choice(["", "s", "!", " 2", "x"])
        data.append((i, [i], [rnd.choice([1, 2, 194])], title, []))
    tracks = spark.createDataFrame(
        data, "track_id bigint, release_ids array<bigint>, artist_ids array<bigint>, title string, remixer_ids array<bigint>"
    )
    got = {(r.track_a, r.track_b): r.similarity for r in similarity.near_duplicate_pairs(tracks, crowd=crowd).collect()}
    key = {d[0]: d[3].lower().replace(" ", "") for d in data}
    expected = {}
    for a, b in itertools.combinations(data, 2):
        if a[2] != b[2] or key[a[0]] == key[b[0]]:
            continue
        ga, gb = grams(key[a[0]]), grams(key[b[0]])
        j = len(ga & gb) / len(ga | gb)
        if j >= 0.8:
            expected[(a[0], b[0])] = j
    assert set(got) == set(expected)
    assert all(abs(got[k] - expected[k]) < 1e-12 for k in expected)
    assert expected


@pytest.mark.parametrize("crowd", [similarity.CROWD, 2])
def test_near_duplicates_with_very_few_grams(spark, crowd):
    titles = ["aaa", "aaaa", "ab", "abc", "ababa", "bababa", ""]  # made up: some share all of their one or two grams
    tracks = spark.createDataFrame(
        [(i, [1], t, []) for i, t in enumerate(titles)], "track_id bigint, artist_ids array<bigint>, title string, remixer_ids array<bigint>"
    )
    got = {(r.track_a, r.track_b) for r in similarity.near_duplicate_pairs(tracks, crowd=crowd).collect()}
    assert got == {(0, 1), (4, 5)}


def test_near_duplicates_join_no_titles(spark):
    """Only hashes, ids and numbers meet; titles are read for the pairs that remain."""
    tracks = spark.createDataFrame([(1, [1], "abc", [])], "track_id bigint, artist_ids array<bigint>, title string, remixer_ids array<bigint>")
    plan = similarity.near_duplicate_pairs(tracks)._jdf.queryExecution().optimizedPlan().toString()
    (distinct,) = (line for line in plan.splitlines() if "Aggregate [track_a" in line)
    assert "title" not in distinct and "grams" not in distinct

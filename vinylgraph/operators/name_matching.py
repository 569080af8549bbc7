"""Learned resolution of typed artist names to artist ids.

Exact lookup (``operators.resolve``) misses names typed with the words in
another order ('Persuader, The' for 'The Persuader'), with a typo, or
without accents. This module resolves such names with a trained scorer:

1. **Match key.** Every name is folded (accents decomposed, lower case,
   non-ASCII removed, punctuation and the disambiguation number dropped)
   and its words are sorted, so an inversion gives the same key.
2. **Candidates.** Pairs of keys that have a Jaccard index of 3-character
   grams of at least ``threshold``, or differ by one edit or one swap of
   neighbouring characters. The first come from counting common grams,
   block by block, the second from joining the keys'
   one-deletion neighbourhoods; both are exact. Names with one key are
   compared once.
3. **Features** of each pair, all built-in column expressions: gram
   Jaccard, normalized edit distance, equal keys, equal lower-cased
   names, equal sound codes, relative length difference. Only the equality
   of names tells artists with one key apart, so it is counted per pair of
   keys.
4. **Model.** A logistic regression (``operators.logistic``) trained on
   name variants that Spark derives from the artist table itself: the
   display name, the raw catalogue spelling, one deleted character, two
   swapped characters and the name without accents, each labelled with the
   artist it came from. Artists are split into training and held-out sets
   by a hash of their id, so accuracy is measured on artists the model
   never saw.

A typed name that equals an artist's name (ignoring case) resolves to it,
as a dictionary lookup would; any other name resolves to its best-scoring
candidate when the score reaches ``min_score``. Ties go to the lower id.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinylgraph.functions.text import DISAMBIGUATOR, display_name, fold_ascii
from vinylgraph.operators.logistic import LogisticModel, fit_logistic
from vinylgraph.operators.similarity import title_grams
from vinylgraph.runtime import materialize

DEFAULT_THRESHOLD = 0.3
DEFAULT_MIN_SCORE = 0.5
HELD_OUT_PERCENT = 20
#: The matcher learns from typed forms of the artists whose id is divisible by this, compared with all artists.
TRAINING_STEP = 20
#: Typed keys and artists' keys that one task compares.
QUERY_BLOCK, ARTIST_BLOCK = 5_000, 200_000
FEATURES = [
    "jaccard",
    "edit_similarity",
    "same_key",
    "same_lower",
    "same_sound",
    "length_gap",
    "edit_lead",
    "jaccard_lead",
]


def match_key(name: Column) -> Column:
    """Folded, word-sorted form of a name; '' when nothing is left."""
    folded = fold_ascii(F.regexp_replace(name, DISAMBIGUATOR, " "))
    words = F.split(F.trim(F.regexp_replace(folded, r"[^a-z0-9]+", " ")), " ")
    return F.array_join(F.array_sort(F.filter(words, lambda w: w != "")), " ")


def key_grams(key: Column) -> Column:
    """Distinct 3-character grams of a key, or [key] when shorter."""
    return title_grams(key)


def deletion_neighbours(key: Column) -> Column:
    """The key and every string made by deleting one of its characters.

    Two keys within one edit (insertion, deletion, substitution) or one
    swap of neighbouring characters share an entry, so joining on these
    finds every such pair exactly.
    """
    n = F.length(key)
    dropped = F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.concat(F.substring(key, F.lit(1), i - 1), F.substring(key, i + 1, n)),
    )
    return F.array_distinct(F.concat(F.array(key), dropped))


def _keyed(df: DataFrame) -> DataFrame:
    """Names with their match ``key`` and their ``lower`` form; names without a key are left out.

    The table is stored: a key is a long expression, and later steps read it many times.
    """
    return materialize(df.withColumns({"key": match_key(F.col("name")), "lower": F.lower(F.trim("name"))})).where("key != ''")


def _grams(keys: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams of all keys as numbers: the key's place and the gram, in this order. They equal those of ``key_grams``."""
    texts = [key.encode() for key in keys.to_pylist()]
    text = np.frombuffer(b"\0\0".join([*texts, b""]), np.uint8).astype(np.int64)
    ends = np.cumsum([len(key) + 2 for key in texts])
    first, second, third = text[:-2], text[1:-1], text[2:]
    within = (first > 0) & (third > 0)
    within[0], within[ends[:-1]] = True, True  # a shorter key is its own gram
    starts = np.flatnonzero(within)
    grams = first[starts] << 14 | second[starts] << 7 | third[starts]
    both = np.unique(np.searchsorted(ends, starts, "right") << 21 | grams)
    return both >> 21, both & (1 << 21) - 1


def _search(threshold: float):
    """A function that finds the similar pairs of two blocks of keys."""

    def search(queries: pa.Table, artists: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if queries.num_rows and artists.num_rows:
            (query, gram), (artist, listed) = _grams(queries["key"]), _grams(artists["key"])
            by_gram = np.argsort(listed, kind="stable")
            artist_lists, listed, sizes = artist[by_gram], listed[by_gram], np.bincount(artist)
            begin, end = (np.searchsorted(listed, gram, side) for side in ("left", "right"))
            edges = np.searchsorted(query, np.arange(queries.num_rows + 1))
            for i, (low, high) in enumerate(pairwise(edges)):
                met = np.concatenate([artist_lists[begin[g] : end[g]] for g in range(low, high)])
                common = np.bincount(met, minlength=artists.num_rows)
                jaccard = common / (high - low + sizes - common)
                near = np.flatnonzero(jaccard >= threshold)
                found.append((np.full(len(near), i), near, jaccard[near]))
        query, artist, jaccard = (np.concatenate(column) for column in zip(*found, strict=True))
        return pa.table({"query_key": queries["key"].take(pa.array(query)), "artist_key": artists["key"].take(pa.array(artist)), "jaccard": jaccard})

    return search


def _similar_keys(query_keys: DataFrame, artist_keys: DataFrame, threshold: float) -> DataFrame:
    """``query_key, artist_key, jaccard``: every pair of keys with Jaccard >= threshold.

    Each block of typed keys meets each block of the artists' keys in one task, which counts common grams and
    returns similar pairs only.
    """
    queries, artists = (-(-side.count() // size) for side, size in ((query_keys, QUERY_BLOCK), (artist_keys, ARTIST_BLOCK)))
    block = lambda n: F.pmod(F.xxhash64("key"), F.lit(max(n, 1)))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(n, 1) - 1).cast("long")))
    q = query_keys.select("key", block(queries).alias("q"), every(artists).alias("a"))
    a = artist_keys.select("key", every(queries).alias("q"), block(artists).alias("a"))
    return q.groupBy("q", "a").cogroup(a.groupBy("q", "a")).applyInArrow(_search(threshold), "query_key string, artist_key string, jaccard double")


def key_pairs(query_keys: DataFrame, artist_keys: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """``query_key, artist_key, jaccard``: every pair of keys within one edit or with Jaccard >= threshold.

    Both tables have distinct values in their column ``key``.
    """
    by_grams = _similar_keys(query_keys, artist_keys, threshold)
    q, a = (
        side.select(F.col("key").alias(f"{name}_key"), F.explode(deletion_neighbours(F.col("key"))).alias("d"))
        for side, name in ((query_keys, "query"), (artist_keys, "artist"))
    )
    grams = key_grams(F.col("query_key")), key_grams(F.col("artist_key"))
    jaccard = F.size(F.array_intersect(*grams)) / F.size(F.array_union(*grams))
    by_edits = q.join(a, "d").select("query_key", "artist_key", jaccard.alias("jaccard"))
    # the others have been found by their grams
    return by_grams.unionByName(by_edits.where(F.col("jaccard") < F.lit(threshold)).distinct())


def candidate_pairs(
    queries: DataFrame, artists: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Every (query, artist) pair whose keys are a pair of ``key_pairs``.

    ``queries`` has ``qid`` and ``name``; ``artists`` has ``artist_id`` and
    ``name`` (display form). Output: qid, query_name, artist_id,
    artist_name, the two keys and their Jaccard index.
    """
    q = _keyed(queries).select("qid", F.col("name").alias("query_name"), F.col("key").alias("query_key"))
    a = _keyed(artists).select("artist_id", F.col("name").alias("artist_name"), F.col("key").alias("artist_key"))
    keys = (side.select(F.col(name).alias("key")).distinct() for side, name in ((q, "query_key"), (a, "artist_key")))
    return key_pairs(*keys, threshold).join(q, "query_key").join(a, "artist_key")


def _lead(col: str) -> Column:
    """How far a candidate's ``col`` exceeds the best other candidate of its name.

    Positive only for a unique best candidate; a name with one candidate
    gets the value itself. A key stands for all ``artists`` that have it.
    """
    ordered = Window.partitionBy("query_key").orderBy(F.col(col).desc(), F.col("artists").desc()).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first, artists = F.nth_value(col, 1).over(ordered), F.nth_value("artists", 1).over(ordered)
    second = F.when(artists > 1, first).otherwise(F.nth_value(col, 2).over(ordered))
    other_best = F.when(F.col(col) >= first, second).otherwise(first)
    return F.col(col) - F.coalesce(other_best, F.lit(0.0))


def pair_features(pairs: DataFrame) -> DataFrame:
    """Add the feature columns of ``FEATURES``, without ``same_lower``, to pairs of keys.

    ``artists`` says how many artists have the artist's key. The two
    ``*_lead`` features compare a candidate with the other candidates of the
    same key (a window per key, whose size is its candidate count).
    """
    qk, ak = F.col("query_key"), F.col("artist_key")
    longest = F.greatest(F.length(qk), F.length(ak))
    base = pairs.select(
        "*",
        (F.lit(1.0) - F.levenshtein(qk, ak) / longest).alias("edit_similarity"),
        (qk == ak).cast("double").alias("same_key"),
        (F.soundex(qk) == F.soundex(ak)).cast("double").alias("same_sound"),
        (F.abs(F.length(qk) - F.length(ak)) / longest).alias("length_gap"),
    )
    return base.withColumn("edit_lead", _lead("edit_similarity")).withColumn(
        "jaccard_lead", _lead("jaccard")
    )


def _candidates(typed: DataFrame, artists: DataFrame, threshold: float) -> DataFrame:
    """Features of all pairs of keys of typed names and artists (both with their keys).

    ``first`` is the artist with the lowest id that has the artist's key.
    """
    known = artists.groupBy("key").agg(
        F.count(F.lit(1)).alias("artists"), F.min(F.struct("artist_id", "name")).alias("first")
    )
    pairs = key_pairs(typed.select("key").distinct(), known.select("key"), threshold)
    return pair_features(pairs.join(known.withColumnRenamed("key", "artist_key"), "artist_key"))


def name_variants(artists: DataFrame) -> DataFrame:
    """Typed-name variants of each artist: ``qid, name, true_id, kind``.

    ``artists`` has artist_id and raw_name. The typo position comes from a
    hash of the id, so the variants are the same on every run.
    """
    d = F.col("_d")
    p = F.col("_p")
    base = artists.select(
        F.col("artist_id").alias("true_id"), "raw_name", display_name(F.col("raw_name")).alias("_d")
    ).withColumn(
        "_p", (F.pmod(F.xxhash64("true_id"), F.greatest(F.length(d) - 1, F.lit(1))) + 1).cast("int")
    )
    variants = {
        "display": d,
        "raw": F.col("raw_name"),
        "deleted": F.concat(F.substring(d, F.lit(1), p - 1), F.substring(d, p + 1, F.length(d))),
        "swapped": F.concat(
            F.substring(d, F.lit(1), p - 1),
            F.substring(d, p + 1, F.lit(1)),
            F.substring(d, p, F.lit(1)),
            F.substring(d, p + 2, F.length(d)),
        ),
        "no_accents": fold_ascii(d),
    }
    out = None
    for kind, expr in variants.items():
        rows = base.select("true_id", expr.alias("name"), F.lit(kind).alias("kind"))
        out = rows if out is None else out.unionByName(rows)
    return out.withColumn("qid", F.xxhash64("true_id", "kind"))


def held_out(artist_id: Column) -> Column:
    """True for the artists kept out of training."""
    return F.pmod(F.xxhash64(artist_id, F.lit("held-out")), F.lit(100)) < HELD_OUT_PERCENT


@dataclass
class NameMatcher:
    """A trained scorer and the artists it resolves against."""

    model: LogisticModel
    artists: DataFrame
    threshold: float = DEFAULT_THRESHOLD

    def resolve(self, queries: DataFrame, min_score: float = DEFAULT_MIN_SCORE) -> DataFrame:
        """Best candidate per query (qid, name): qid, artist_id, artist_name, score.

        A candidate whose name equals the typed name (ignoring case and
        outer spaces) always wins, the lowest id among several; otherwise
        the best-scoring candidate wins if its score reaches ``min_score``.
        """
        typed, artists = _keyed(queries), _keyed(self.artists)
        score = F.struct(
            (-self.model.probability(same_lower=F.lit(0.0))).alias("minus"), "first.artist_id", "first.name"
        )
        equal = F.when(F.col("same_key") == 1.0, self.model.probability(same_lower=F.lit(1.0)))
        best = _candidates(typed, artists, self.threshold).groupBy(F.col("query_key").alias("key")).agg(
            F.min(score).alias("best"), F.max(equal).alias("equal_score")
        )
        exact = artists.groupBy("key", "lower").agg(F.min(F.struct("artist_id", "name")).alias("exact"))
        found = typed.join(best, "key").join(exact, ["key", "lower"], "left")
        is_exact = F.col("exact").isNotNull()
        return found.where(is_exact | (-F.col("best.minus") >= min_score)).select(
            "qid",
            F.when(is_exact, F.col("exact.artist_id")).otherwise(F.col("best.artist_id")).alias("artist_id"),
            F.when(is_exact, F.col("exact.name")).otherwise(F.col("best.name")).alias("artist_name"),
            F.when(is_exact, F.col("equal_score")).otherwise(-F.col("best.minus")).alias("score"),
        ).dropDuplicates(["qid"])


def training_rows(typed: DataFrame, artists: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """``FEATURES``, ``label`` and ``weight``: how many pairs of a typed name and an artist have these values.

    ``typed`` has name and true_id, ``artists`` artist_id and name.
    """
    typed, artists = _keyed(typed), _keyed(artists)
    true = artists.select(
        F.col("artist_id").alias("true_id"), F.col("key").alias("true_key"), F.col("lower").alias("true_lower")
    )
    same = (F.col("lower") == F.col("true_lower")).cast("int")
    hits = typed.join(true, "true_id").groupBy("key", "true_key").agg(F.count(F.lit(1)).alias("hits"), F.sum(same).alias("same"))
    hits = hits.groupBy("key").agg(
        F.map_from_entries(F.collect_list(F.struct("true_key", F.struct("hits", "same")))).alias("true")
    )
    names = artists.groupBy("key", "lower").agg(F.count(F.lit(1)).alias("n"))
    counts = (
        typed.groupBy("key", "lower").agg(F.count(F.lit(1)).alias("typed"))
        .join(names, ["key", "lower"], "left")
        .groupBy("key").agg(F.sum("typed").alias("typed"), F.sum(F.col("typed") * F.coalesce("n", F.lit(0))).alias("equal"))
    )
    of_key = counts.join(hits, "key", "left").withColumnRenamed("key", "query_key")
    pairs = _candidates(typed, artists, threshold).join(of_key, "query_key")
    hit = F.try_element_at("true", F.col("artist_key"))
    hits, same = F.coalesce(hit["hits"], F.lit(0)), F.coalesce(hit["same"], F.lit(0))
    equal = F.when(F.col("same_key") == 1.0, F.col("equal")).otherwise(0)
    kinds = {(1, 1): same, (0, 1): hits - same, (1, 0): equal - same}
    kinds[0, 0] = F.col("typed") * F.col("artists") - equal - (hits - same)
    cases = F.array(
        *(F.struct(F.lit(float(s)).alias("same_lower"), F.lit(float(y)).alias("label"), n.cast("bigint").alias("n")) for (s, y), n in kinds.items())
    )
    rows = pairs.select("*", F.explode(F.filter(cases, lambda c: c["n"] > 0)).alias("case")).select("*", "case.*")
    return rows.groupBy("label", *FEATURES).agg(F.sum("n").alias("weight"))


def train_matcher(artists: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> NameMatcher:
    """Train on variants of artists outside the held-out set.

    ``artists`` has artist_id and raw_name. Similar names grow with the
    square of the artists, so the typed names are those of every
    ``TRAINING_STEP``-th id; candidates are searched among all artists
    (display names), as at resolution time.
    """
    displayed = artists.select("artist_id", display_name(F.col("raw_name")).alias("name"))
    own = F.pmod("artist_id", F.lit(TRAINING_STEP)) == 0
    train = name_variants(artists.where(own & ~held_out(F.col("artist_id"))))
    rows = materialize(training_rows(train.select("true_id", "name"), displayed, threshold))
    return NameMatcher(fit_logistic(rows, FEATURES), displayed, threshold)


def held_out_accuracy(matcher: NameMatcher, artists: DataFrame) -> DataFrame:
    """Top-1 accuracy per variant kind on held-out artists.

    Columns: kind, names, learned_hits, exact_hits (a plain case-insensitive
    lookup of the typed name among display names, for comparison).
    """
    test = name_variants(artists.where(held_out(F.col("artist_id"))))
    found = matcher.resolve(test.select("qid", "name")).select("qid", F.col("artist_id").alias("found"))
    # A plain dictionary lookup: one id (the lowest) per lower-cased name.
    exact_keys = matcher.artists.groupBy(F.lower(F.trim("name")).alias("k")).agg(
        F.min("artist_id").alias("exact_id")
    )
    exact = (
        test.join(exact_keys, F.lower(F.trim(test["name"])) == F.col("k"))
        .where(F.col("exact_id") == F.col("true_id"))
        .select("qid")
        .withColumn("exact_hit", F.lit(1))
    )
    return (
        test.join(found, "qid", "left")
        .join(exact, "qid", "left")
        .groupBy("kind")
        .agg(
            F.count(F.lit(1)).alias("names"),
            F.count_if(F.col("found") == F.col("true_id")).alias("learned_hits"),
            F.count(F.col("exact_hit")).alias("exact_hits"),
        )
    )

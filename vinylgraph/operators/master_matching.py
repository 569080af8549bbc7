"""Learned assignment of masters to releases that have none.

Editions of one work (one master) share their credited artists and most of
their tracklist, with case changes and bonus tracks. A release without a
master is compared with releases that have one:

1. **Profile.** Each release becomes its set of normalized track titles
   plus its own normalized title (as one more token), with its distinct
   main artists.
2. **Candidates.** Pairs of releases with the same artist set and a
   Jaccard index of at least ``threshold`` between their token sets, found
   by prefix filtering, which is exact: tokens in one global order (rarest
   first), two sets with Jaccard >= t always share one of their first
   ``|S| - ceil(t |S|) + 1`` tokens. Rare tokens come first, so even the
   catch-all artist's huge group is never paired as a whole.
3. **Features** of a pair: token Jaccard, equal titles, track-count ratio,
   tracks in common.
4. **Model.** A logistic regression (``operators.logistic``) trained on pairs of
   releases that both have a master, labelled by whether the masters are
   equal. Releases are split by a hash of their id; held-out releases
   have their master hidden and are assigned like releases without one.

A release gets the master of its best-scoring neighbour when the score
reaches ``min_score``; ties go to the lower master id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinylgraph.functions.credits import title_key
from vinylgraph.operators.logistic import LogisticModel, fit_logistic
from vinylgraph.operators.similarity import prefix_length
from vinylgraph.runtime import materialize

DEFAULT_THRESHOLD = 0.5
DEFAULT_MIN_SCORE = 0.5
HELD_OUT_PERCENT = 20
FEATURES = ["jaccard", "same_title", "size_ratio", "common"]


def _match_key(title: Column) -> Column:
    """The title's key, or the title itself where no letter of it has a key (Cyrillic)."""
    key = title_key(title)
    return F.when(key == "", F.lower(F.trim(title))).otherwise(key)


def release_profiles(releases: DataFrame, tracks: DataFrame) -> DataFrame:
    """release_id, master_id, artists (sorted, distinct), tokens (sorted set).

    ``releases`` has release_id, master_id, title, artist_ids; ``tracks``
    has release_id and title (one row per tracklist entry).
    """
    track_keys = (
        tracks.select("release_id", _match_key(F.col("title")).alias("k"))
        .where(F.col("k") != "")
        .groupBy("release_id")
        .agg(F.collect_set("k").alias("_tracks"))
    )
    own = F.concat(F.lit("title:"), _match_key(F.col("title")))
    return releases.join(track_keys, "release_id", "left").select(
        "release_id",
        "master_id",
        F.array_sort(F.array_distinct("artist_ids")).alias("artists"),
        F.array_sort(
            F.array_union(F.coalesce("_tracks", F.array().cast("array<string>")), F.array(own))
        ).alias("tokens"),
        own.alias("title_token"),
    )


def held_out(release_id: Column) -> Column:
    """True for the releases whose master is hidden for evaluation."""
    return F.pmod(F.xxhash64(release_id, F.lit("held-out")), F.lit(100)) < HELD_OUT_PERCENT


def similar_pairs(profiles: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Release pairs (a < b) with equal artists and token Jaccard >= threshold.

    Output: release_a, release_b and the features of ``FEATURES``.
    """
    base = profiles.withColumn("n", F.size("tokens")).withColumn("artist_hash", F.xxhash64("artists"))
    exploded = base.select("release_id", F.explode("tokens").alias("token"))
    freq = exploded.groupBy("token").agg(F.count(F.lit(1)).alias("freq"))
    ordered = (
        exploded.join(freq, "token")
        .groupBy("release_id")
        .agg(F.array_sort(F.collect_list(F.struct("freq", "token"))).alias("ordered"))
    )
    prefixes = base.join(ordered, "release_id").select(
        "release_id",
        "artist_hash",
        "n",
        F.explode(
            F.slice(F.transform("ordered", lambda s: s["token"]), 1, prefix_length(F.col("n"), threshold))
        ).alias("token"),
    )
    a = prefixes.select(*[F.col(c).alias(f"a_{c}") for c in prefixes.columns])
    b = prefixes.select(*[F.col(c).alias(f"b_{c}") for c in prefixes.columns])
    keys = (
        a.join(
            b,
            (F.col("a_artist_hash") == F.col("b_artist_hash"))
            & (F.col("a_token") == F.col("b_token"))
            & (F.col("a_release_id") < F.col("b_release_id")),
        )
        .where(F.least("a_n", "b_n") >= F.lit(threshold) * F.greatest("a_n", "b_n"))
        .select(F.col("a_release_id").alias("release_a"), F.col("b_release_id").alias("release_b"))
        .distinct()
    )
    side = base.select("release_id", "artists", "tokens", "title_token", "n")
    pa = side.select(*[F.col(c).alias(f"a_{c}") for c in side.columns])
    pb = side.select(*[F.col(c).alias(f"b_{c}") for c in side.columns])
    joined = keys.join(pa, F.col("release_a") == F.col("a_release_id")).join(
        pb, F.col("release_b") == F.col("b_release_id")
    )
    common = F.size(F.array_intersect("a_tokens", "b_tokens"))
    scored = joined.where(F.col("a_artists") == F.col("b_artists")).select(
        "release_a",
        "release_b",
        (common / F.size(F.array_union("a_tokens", "b_tokens"))).cast("double").alias("jaccard"),
        (F.col("a_title_token") == F.col("b_title_token")).cast("double").alias("same_title"),
        (F.least("a_n", "b_n") / F.greatest("a_n", "b_n")).cast("double").alias("size_ratio"),
        F.log1p(common.cast("double")).alias("common"),
    )
    return scored.where(F.col("jaccard") >= F.lit(threshold))


def _both_ways(pairs: DataFrame) -> DataFrame:
    """Each pair as (release, neighbour) in both directions."""
    cols = ["jaccard", "same_title", "size_ratio", "common"]
    return pairs.select(F.col("release_a").alias("release_id"), F.col("release_b").alias("neighbour"), *cols).unionByName(
        pairs.select(F.col("release_b").alias("release_id"), F.col("release_a").alias("neighbour"), *cols)
    )


@dataclass
class MasterMatcher:
    model: LogisticModel

    def propose(
        self, pairs: DataFrame, known: DataFrame, wanted: DataFrame, min_score: float = DEFAULT_MIN_SCORE
    ) -> DataFrame:
        """Best master per wanted release: release_id, master_id, score.

        ``known`` has release_id, master_id of releases whose master may be
        copied; ``wanted`` has the release_id of releases to assign.
        """
        edges = _both_ways(pairs).join(wanted.select("release_id"), "release_id", "left_semi")
        with_master = edges.join(
            known.select(F.col("release_id").alias("neighbour"), "master_id"), "neighbour"
        )
        scored = with_master.withColumn("score", self.model.probability())
        per_master = scored.groupBy("release_id", "master_id").agg(F.max("score").alias("score"))
        best = Window.partitionBy("release_id").orderBy(F.col("score").desc(), F.col("master_id"))
        return (
            per_master.where(F.col("score") >= min_score)
            .withColumn("_rank", F.row_number().over(best))
            .where("_rank = 1")
            .select("release_id", "master_id", "score")
        )


def train_master_matcher(pairs: DataFrame, profiles: DataFrame) -> MasterMatcher:
    """Train on pairs whose releases both have a master and are not held out."""
    labelled_side = profiles.where(F.col("master_id").isNotNull() & ~held_out(F.col("release_id")))
    ma = labelled_side.select(F.col("release_id").alias("release_a"), F.col("master_id").alias("master_a"))
    mb = labelled_side.select(F.col("release_id").alias("release_b"), F.col("master_id").alias("master_b"))
    labelled = (
        pairs.join(ma, "release_a")
        .join(mb, "release_b")
        .withColumn("label", (F.col("master_a") == F.col("master_b")).cast("double"))
    )
    # Many pairs have the same features: they are counted, not kept.
    rows = materialize(labelled.groupBy("label", *FEATURES).agg(F.count(F.lit(1)).alias("weight")))
    return MasterMatcher(fit_logistic(rows, FEATURES))


def held_out_accuracy(matcher: MasterMatcher, pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row: held-out releases with a master, how many got a proposal,
    how many got the right one, and how many a same-title rule gets right."""
    with_master = profiles.where(F.col("master_id").isNotNull())
    known = with_master.where(~held_out(F.col("release_id")))
    test = with_master.where(held_out(F.col("release_id"))).select("release_id", F.col("master_id").alias("true_id"))
    proposed = matcher.propose(pairs, known, test)
    rule = (
        _both_ways(pairs)
        .where(F.col("same_title") == 1.0)
        .join(known.select(F.col("release_id").alias("neighbour"), "master_id"), "neighbour")
        .groupBy("release_id")
        .agg(F.min("master_id").alias("rule_id"))
    )
    return (
        test.join(proposed, "release_id", "left")
        .join(rule, "release_id", "left")
        .agg(
            F.count(F.lit(1)).alias("releases"),
            F.count("master_id").alias("proposed"),
            F.count_if(F.col("master_id") == F.col("true_id")).alias("learned_hits"),
            F.count_if(F.col("rule_id") == F.col("true_id")).alias("same_title_hits"),
        )
    )

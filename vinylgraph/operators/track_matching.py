"""Find tracks that are the same recording although their titles or credits differ.

Pairs of tracks are compared field by field, and each field gives a level of
agreement. Only how often each combination of levels occurs is counted. From
these counts, expectation-maximisation finds how likely each level is in pairs
of the same recording and in others. Reviewed pairs count for the kind that
their verdict names; open ones for both, as far as the weights so far say. These
probabilities take the fields for independent. So where many pairs with just the
same levels were reviewed, their verdicts decide the score instead.

Candidates are neighbours in sorted lists of each artist's titles, read from
either end. A track has a fixed number of them, however many tracks its artists have.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from math import prod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinylgraph.functions.credits import all_credits
from vinylgraph.functions.text import normalize_text
from vinylgraph.runtime import materialize

#: Levels of agreement by field; 0 is the least.
FIELDS = {"title": 4, "numbers": 2, "version": 2, "artists": 3, "remixers": 2, "releases": 3}
#: As many verdicts on a combination of levels weigh as much as what its single levels say.
TRUSTED = 4
#: Neighbours of a track in each sorted list.
NEIGHBOURS = 4
#: Words that make another recording of the same piece, and those that don't.
VERSIONS = ["live", "instrumental", "remix", "dub", "acoustic", "demo", "acapella", "edit", "extended", "reprise"]
PLAIN = r"\b(original|album|mix|version|bonus|track)\b"
#: A last part of a title in brackets or behind a dash.
_REMARK = r"(\s*[(\[][^()\[\]]*[)\]]|\s+-\s+[^-]*)+\W*$"


def _letters(text: Column) -> Column:
    """Letters and digits in lower case without accents; other scripts as they are."""
    plain = F.regexp_replace(text, r"[^\p{L}\p{N}]", "")
    key = normalize_text(plain)
    return F.when(key == "", F.lower(plain)).otherwise(key)


def describe(title: Column, artist_ids: Column, remixer_ids: Column, release_ids: Column, master_ids: Column) -> Column:
    """What pairs of tracks are compared by."""
    words = F.split(F.lower(title), r"[^\p{L}\p{N}]+")
    base = F.regexp_replace(title, _REMARK, "")
    return F.struct(
        _letters(F.regexp_replace(F.lower(title), PLAIN, "")).alias("title"), _letters(F.when(base == "", title).otherwise(base)).alias("base"),
        F.array_join(F.regexp_extract_all(title, F.lit(r"\d+"), F.lit(0)), " ").alias("numbers"),
        F.array_sort(F.array_intersect(words, F.array(*map(F.lit, VERSIONS)))).alias("version"),
        F.array_sort(F.array_distinct(artist_ids)).alias("artists"), F.array_sort(F.array_distinct(remixer_ids)).alias("remixers"),
        F.array_distinct(release_ids).alias("releases"), master_ids.alias("masters"),
    )


def agreement(a: Column, b: Column) -> Column:
    """The level of agreement of each field of two described tracks."""
    longer = F.greatest(F.length(a["title"]), F.length(b["title"]))
    misspelled = (F.levenshtein(a["title"], b["title"]) <= F.when(longer < 6, 1).otherwise(2)) & (a["numbers"] == b["numbers"])
    overlap = lambda name: F.coalesce(F.arrays_overlap(a[name], b[name]), F.lit(False))
    return F.struct(
        F.when(a["title"] == b["title"], 3).when(misspelled, 2).when(a["base"] == b["base"], 1).otherwise(0).alias("title"),
        F.when(a["numbers"] == b["numbers"], 1).otherwise(0).alias("numbers"),
        F.when((a["version"] == b["version"]) | misspelled, 1).otherwise(0).alias("version"),
        F.when(a["artists"] == b["artists"], 2).when(overlap("artists"), 1).otherwise(0).alias("artists"),
        F.when(a["remixers"] == b["remixers"], 1).otherwise(0).alias("remixers"),
        F.when(overlap("releases"), 0).when(overlap("masters"), 2).otherwise(1).alias("releases"),
    )


@dataclass
class Pattern:
    """A combination of levels: how many pairs have it, and how many of them are reviewed as the same recording or not."""

    levels: dict[str, int]
    pairs: int
    same: int = 0
    different: int = 0


@dataclass
class MatchWeights:
    """The share of pairs that are the same recording, and the probability of each level in either kind."""

    share: float
    same: dict[str, list[float]]
    different: dict[str, list[float]]

    def single(self, levels: dict[str, int]) -> float:
        """Probability that a pair is the same recording by its single levels."""
        same = self.share * prod(self.same[name][levels[name]] for name in FIELDS)
        other = (1 - self.share) * prod(self.different[name][levels[name]] for name in FIELDS)
        return same / (same + other)

    def score(self, pattern: Pattern) -> float:
        """The same probability, corrected by the verdicts on pairs with this combination of levels."""
        return (pattern.same + TRUSTED * self.single(pattern.levels)) / (pattern.same + pattern.different + TRUSTED)


def _normal(counts: dict[str, list[float]]) -> dict[str, list[float]]:
    return {name: [n / sum(levels) for n in levels] for name, levels in counts.items()}


def learn_weights(patterns: list[Pattern], rounds: int = 500) -> MatchWeights:
    """Weights from the counted patterns, by expectation-maximisation."""
    rising = {name: [8.0**level for level in range(n)] for name, n in FIELDS.items()}
    weights = MatchWeights(0.2, _normal(rising), _normal({name: levels[::-1] for name, levels in rising.items()}))
    total = sum(p.pairs for p in patterns)
    for _ in range(rounds if total else 0):
        same, different = ({name: [0.5] * n for name, n in FIELDS.items()} for _ in range(2))
        sure = 0.0
        for p in patterns:
            match = p.same + (p.pairs - p.same - p.different) * weights.single(p.levels)
            sure += match
            for name, level in p.levels.items():
                same[name][level] += match
                different[name][level] += p.pairs - match
        share = min(max(sure / total, 1e-6), 1 - 1e-6)
        done = abs(share - weights.share) < 1e-9
        weights = MatchWeights(share, _normal(same), _normal(different))
        if done:
            break
    return weights


def count_patterns(pairs: DataFrame) -> list[Pattern]:
    """How often each combination of ``levels`` occurs, by verdict ``same``: at most a few hundred rows."""
    verdict = F.col("same")
    counts = pairs.groupBy("levels").agg(F.count("*").alias("n"), F.count_if(verdict).alias("yes"), F.count_if(~verdict).alias("no"))
    return [Pattern(row["levels"].asDict(), row["n"], row["yes"], row["no"]) for row in counts.collect()]


def with_scores(pairs: DataFrame, reviewed: list[Pattern]) -> DataFrame:
    """``pairs`` with the ``score`` of their ``levels``, looked up in a table of all combinations."""
    weights, known = learn_weights(reviewed), {tuple(p.levels[name] for name in FIELDS): p for p in reviewed}
    patterns = [known.get(levels) or Pattern(dict(zip(FIELDS, levels, strict=True)), 0) for levels in product(*map(range, FIELDS.values()))]
    schema = "levels struct<" + ", ".join(f"{name}: int" for name in FIELDS) + ">, score double"
    scores = [(tuple(p.levels[name] for name in FIELDS), weights.score(p)) for p in patterns]
    return pairs.join(F.broadcast(pairs.sparkSession.createDataFrame(scores, schema)), "levels")


def neighbours(tracks: DataFrame) -> DataFrame:
    """``track_a, track_b``: each track with the next ones in its artists' titles, sorted from the front and from the back.

    ``tracks`` has ``track_id``, ``artist_ids``, ``remixer_ids`` and ``key``, the letters of the title. A list holds the
    titles of one artist that begin (or end) with the same two letters, so a prolific artist's are many lists.
    """
    credits = tracks.select("track_id", "key", F.explode(F.array_distinct(all_credits(F.col("artist_ids"), F.col("remixer_ids")))).alias("artist_id"))
    read = credits.select("track_id", "artist_id", F.explode(F.array(F.struct(F.lit(0).alias("end"), "key"), F.struct(F.lit(1).alias("end"), F.reverse("key").alias("key")))).alias("r"))
    listed = Window.partitionBy("artist_id", "r.end", F.substring("r.key", 1, 2)).orderBy("r.key", "track_id")
    near = read.select("track_id", F.array(*(F.lead("track_id", k).over(listed) for k in range(1, NEIGHBOURS + 1))).alias("next"))
    near = near.select("track_id", F.explode("next").alias("other"))
    return near.where("other IS NOT NULL").select(F.least("track_id", "other").alias("track_a"), F.greatest("track_id", "other").alias("track_b")).distinct()


def _masters(releases: DataFrame) -> DataFrame:
    return releases.where("master_id IS NOT NULL").select("release_id", "master_id").distinct()


def reviewed_levels(pairs: DataFrame, releases: DataFrame) -> DataFrame:
    """``pair_id``, ``levels`` and the verdict ``same`` of reviewed pairs.

    ``pairs`` has each track's release_id, artist_ids, title and remixer_ids with ``_a`` or ``_b``.
    """
    masters = _masters(releases).groupBy("release_id").agg(F.collect_set("master_id").alias("masters"))
    for name in ("a", "b"):
        pairs = pairs.join(masters.toDF(f"release_id_{name}", f"masters_{name}"), f"release_id_{name}", "left")
    of = lambda x: describe(*(F.col(f"{name}_{x}") for name in ("title", "artist_ids", "remixer_ids")), F.array(f"release_id_{x}"), F.col(f"masters_{x}"))
    return pairs.select("pair_id", "same", of("a").alias("a"), of("b").alias("b")).select("pair_id", agreement(F.col("a"), F.col("b")).alias("levels"), "same")


def match_tracks(tracks: DataFrame, releases: DataFrame, reviewed: DataFrame) -> DataFrame:
    """Score pairs of deduplicated tracks as the same recording.

    Returns ``track_a`` and ``track_b`` (the lower id first), ``title_a``, ``title_b``, ``score`` and ``same`` (whether it
    is 0.5 or more) for all candidates. ``releases`` has release_id and master_id: two tracks on different editions of
    one master are more likely the same than two on one release. ``reviewed`` are pairs with verdicts, which may be NULL
    (see ``reviewed_levels``). Tracks without a common artist, or whose titles only begin or end alike, are no candidates.
    """
    on = tracks.select("track_id", F.explode(F.array_distinct("release_ids")).alias("release_id")).join(_masters(releases), "release_id")
    on = on.groupBy("track_id").agg(F.collect_set("master_id").alias("master_ids"))
    of = describe(*map(F.col, ("title", "artist_ids", "remixer_ids", "release_ids", "master_ids")))
    described = materialize(tracks.join(on, "track_id", "left").select("track_id", F.col("title").alias("written"), "artist_ids", "remixer_ids", of.alias("of")))
    pairs = neighbours(described.withColumn("key", F.col("of.title")))
    side = lambda name: described.select(F.col("track_id").alias(f"track_{name}"), F.col("written").alias(f"title_{name}"), F.col("of").alias(name))
    pairs = pairs.join(side("a"), "track_a").join(side("b"), "track_b")
    pairs = materialize(pairs.select("track_a", "track_b", "title_a", "title_b", agreement(F.col("a"), F.col("b")).alias("levels")).where("levels.title > 0"))
    scored = with_scores(pairs, count_patterns(reviewed_levels(reviewed, releases)))
    return scored.select("track_a", "track_b", "title_a", "title_b", "score", (F.col("score") >= 0.5).alias("same"))


def held_out_verdicts(reviewed: DataFrame, releases: DataFrame) -> DataFrame:
    """Verdicts of a fifth of the reviewed pairs, hidden while learning, against the score: ``verdict, predicted, pairs``."""
    levels = materialize(reviewed_levels(reviewed, releases).withColumn("hidden", F.pmod(F.xxhash64("pair_id"), F.lit(5)) == 0))
    patterns = count_patterns(levels.withColumn("same", F.when(~F.col("hidden"), F.col("same"))))
    scored = with_scores(levels.where("hidden AND same IS NOT NULL"), patterns)
    return scored.groupBy(F.col("same").alias("verdict"), (F.col("score") >= 0.5).alias("predicted")).agg(F.count("*").alias("pairs"))

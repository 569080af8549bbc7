"""Near-duplicate tracks: same credits, nearly the same title.

Similarity is the Jaccard index of the sets of 3-character substrings
(grams) of two normalized titles; a title shorter than three characters
is its own single gram.

Candidates come from prefix filtering, which is exact: order all grams by
one global order (rarest first, ties by gram), and keep for each title
the first ``|G| - ceil(t * |G|) + 1`` grams. Two sets with Jaccard at
least ``t`` always share a gram of their prefixes, so joining tracks on
(credits, prefix gram) finds every qualifying pair. Where very many tracks
have the same credits (the catch-all artist), prefixes are one gram longer
and tracks must share two grams of them.

What is joined is small: a hash of the credits and grams, the track's id,
the number of its grams and 64 bits made of them. Each gram flips one bit, so
two tracks have no more different bits than different grams. Pairs with too
many are dropped at once, and only the few others are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinylgraph.functions.credits import credit_ids, title_key
from vinylgraph.runtime import materialize

GRAM = 3
#: Tracks with the same credits from which on two grams must be shared.
CROWD = 2000
_CODE_BITS = 23


def title_grams(key) -> F.Column:
    """Distinct 3-character substrings of ``key``, or [key] when shorter."""
    n = F.length(key)
    subs = F.transform(F.sequence(F.lit(1), n - GRAM + 1), lambda i: F.substring(key, i, GRAM))
    return F.when(n < GRAM, F.array(key)).otherwise(F.array_distinct(subs))


def gram_code(gram: Column) -> Column:
    """A gram of an ASCII text as a number, a different one for each gram."""
    out = F.length(gram)
    for i in range(1, GRAM + 1):
        out = out * 128 + F.ascii(F.substring(gram, i, 1))
    return out


def prefix_length(size, threshold: float) -> F.Column:
    """Number of leading grams that must be indexed for Jaccard >= threshold."""
    return size - F.ceil(F.lit(threshold) * size).cast("int") + 1


def rarest_first(sets: DataFrame, *ids: str) -> DataFrame:
    """``ids`` and their ``grams`` as numbers (see ``gram_code``), the grams that the fewest rows have first."""
    rows = sets.select(*ids, F.explode("grams").alias("gram")).withColumn("gram", gram_code(F.col("gram")))
    # Three ASCII characters: this table can't outgrow a broadcast.
    freq = rows.groupBy("gram").agg(F.count(F.lit(1)).alias("freq"))
    place = F.shiftleft("freq", _CODE_BITS) + F.col("gram")
    ordered = rows.join(F.broadcast(freq), "gram").groupBy(*ids).agg(F.array_sort(F.collect_list(place)).alias("places"))
    last_bits = F.lit((1 << _CODE_BITS) - 1).cast("bigint")
    return ordered.select(*ids, F.transform("places", lambda p: p.bitwiseAND(last_bits).cast("int")).alias("grams"))


def _flipped_bits(grams: Column) -> Column:
    """64 bits, of which each gram flips one."""
    one = F.lit(1).cast("bigint")
    return F.aggregate(
        grams, F.lit(0).cast("bigint"), lambda bits, g: bits.bitwiseXOR(F.call_function("shiftleft", one, F.pmod(F.hash(g), F.lit(64))))
    )


def _meeting_places(grams: Column, crowded: Column, threshold: float) -> Column:
    """Hashes of which two sets with Jaccard >= threshold share one: of a prefix gram or, if ``crowded``, of two."""
    length = prefix_length(F.size(grams), threshold)
    # The number at the end, which all sets have, stands in where only one gram is shared.
    longer = F.slice(F.concat(grams, F.array(F.lit(-1))), F.lit(1), length + 1)
    twos = F.flatten(
        F.transform(longer, lambda x, i: F.transform(F.slice(longer, i + 2, F.size(longer)), lambda y: F.xxhash64(x, y)))
    )
    return F.when(crowded, twos).otherwise(F.transform(F.slice(grams, F.lit(1), length), lambda x: F.xxhash64(x)))


def near_duplicate_pairs(tracks: DataFrame, threshold: float = 0.8, crowd: int = CROWD) -> DataFrame:
    """``track_a, track_b, similarity`` for tracks with equal credits,
    different title keys and title Jaccard at least ``threshold``."""
    keyed = materialize(
        tracks.select(
            "track_id",
            credit_ids(F.col("artist_ids"), F.col("remixer_ids")).alias("credit_ids"),
            title_key(F.col("title")).alias("title_key"),
        )
    ).withColumn("credit", F.xxhash64("credit_ids"))
    crowded = keyed.groupBy("credit").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= crowd).select("credit", F.lit(True).alias("crowded"))
    sets = rarest_first(keyed.withColumn("grams", title_grams(F.col("title_key"))), "track_id", "credit")
    places = sets.join(F.broadcast(crowded), "credit", "left").select(
        "track_id",
        "credit",
        F.size("grams").alias("n"),
        _flipped_bits(F.col("grams")).alias("bits"),
        F.explode(_meeting_places(F.col("grams"), F.col("crowded"), threshold)).alias("place"),
    ).withColumn("place", F.xxhash64("credit", "place")).drop("credit")
    a, b = places.alias("a"), places.alias("b")
    n_a, n_b = F.col("a.n"), F.col("b.n")
    most = F.lit((1 - threshold) / (1 + threshold) + 1e-9) * (n_a + n_b)
    candidates = (
        a.join(b, (F.col("a.place") == F.col("b.place")) & (F.col("a.track_id") < F.col("b.track_id")))
        .where((F.least(n_a, n_b) >= F.lit(threshold - 1e-9) * F.greatest(n_a, n_b)) & (F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= most))
        .select(F.col("a.track_id").alias("track_a"), F.col("b.track_id").alias("track_b"))
        .distinct()
    )
    for side in "ab":
        own = keyed.select(*(F.col(c).alias(f"{c}_{side}") for c in ("track_id", "credit_ids", "title_key")))
        candidates = candidates.join(own, F.col(f"track_{side}") == F.col(f"track_id_{side}"))
    grams = title_grams(F.col("title_key_a")), title_grams(F.col("title_key_b"))
    return (
        candidates.where("credit_ids_a = credit_ids_b and title_key_a != title_key_b")
        .select("track_a", "track_b", (F.size(F.array_intersect(*grams)) / F.size(F.array_union(*grams))).alias("similarity"))
        .where(F.col("similarity") >= F.lit(threshold))
    )

"""Track deduplication and edition selection.

``dedup_tracks`` merges tracks that are the same recording. Identity is
the key itself (sorted credits and normalized title), compared exactly;
the member with the lowest ``track_id`` survives and the release lists of
all members are concatenated in ascending ``track_id`` order.

Popular identities ('Untitled' by the catch-all artist, titles that
normalize to the empty string) can hold a large share of all tracks. The
merge therefore runs in two aggregation steps: first per identity and
range of track ids, where each task only orders a bounded slice of a
group, then per identity over the already-ordered slices. Both steps are
hash aggregations with map-side partial aggregation, so a hot identity is
combined before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinylgraph.functions.credits import track_identity

# Track ids per slice in the first merge step.
DEFAULT_SLICE_BITS = 16


def with_identity(tracks: DataFrame) -> DataFrame:
    """Add the ``identity`` struct (credit_ids, title_key) to tracks."""
    return tracks.withColumn(
        "identity", track_identity(F.col("artist_ids"), F.col("remixer_ids"), F.col("title"))
    )


def dedup_tracks(tracks: DataFrame, slice_bits: int = DEFAULT_SLICE_BITS) -> DataFrame:
    """Merge tracks with equal identity into one row per identity.

    Input and output columns: track_id, release_ids, artist_ids, title,
    remixer_ids. The survivor supplies id, artists, title and remixers.
    The total length of release lists is preserved, running it again on its
    output changes nothing, and the result does not depend on partitioning.
    """
    keyed = with_identity(tracks).withColumn(
        "_slice", F.shiftright(F.col("track_id"), slice_bits)
    )
    member = F.struct("track_id", "release_ids")
    # Step 1: per identity and id slice; the slice list is sorted by track id.
    slices = keyed.groupBy("identity", "_slice").agg(
        F.min(F.struct("track_id", "artist_ids", "title", "remixer_ids")).alias("first"),
        F.array_sort(F.collect_list(member)).alias("members"),
    )
    slice_lists = slices.select(
        "identity",
        "first",
        F.struct(
            F.col("first.track_id").alias("track_id"),
            F.flatten(F.transform("members", lambda m: m["release_ids"])).alias("release_ids"),
        ).alias("part"),
    )
    # Step 2: per identity; slices are ordered by their first track id.
    merged = slice_lists.groupBy("identity").agg(
        F.min("first").alias("first"),
        F.array_sort(F.collect_list("part")).alias("parts"),
    )
    return merged.select(
        F.col("first.track_id").alias("track_id"),
        F.flatten(F.transform("parts", lambda p: p["release_ids"])).alias("release_ids"),
        F.col("first.artist_ids").alias("artist_ids"),
        F.col("first.title").alias("title"),
        F.col("first.remixer_ids").alias("remixer_ids"),
    )


def dedup_groups(tracks: DataFrame) -> DataFrame:
    """One row per identity with two or more tracks, describing the merge.

    Columns: track_id (survivor), members, releases (merged list length,
    repeats counted), distinct_releases, title_key.
    """
    keyed = with_identity(tracks)
    per_release = keyed.select(
        "identity", "track_id", F.explode("release_ids").alias("release_id")
    )
    sizes = keyed.groupBy("identity").agg(
        F.min("track_id").alias("track_id"),
        F.count(F.lit(1)).alias("members"),
        F.sum(F.size("release_ids")).alias("releases"),
    )
    distinct_refs = (
        per_release.select("identity", "release_id")
        .distinct()
        .groupBy("identity")
        .agg(F.count(F.lit(1)).alias("distinct_releases"))
    )
    return (
        sizes.where(F.col("members") >= 2)
        .join(distinct_refs, "identity", "left")
        .select(
            "track_id",
            "members",
            F.col("releases").cast("bigint").alias("releases"),
            F.coalesce("distinct_releases", F.lit(0)).alias("distinct_releases"),
            F.col("identity.title_key").alias("title_key"),
        )
    )


def oldest_release_per_master(releases: DataFrame) -> DataFrame:
    """For each non-NULL master, the release with the lowest release id.

    Lowest id means oldest; dates and the master's declared main release
    play no part. A min over a struct is a partial aggregation, so a master
    with very many editions is combined map-side.
    """
    best = (
        releases.where(F.col("master_id").isNotNull())
        .groupBy("master_id")
        .agg(F.min(F.struct("release_id", "title", "artist_ids")).alias("r"))
    )
    return best.select(
        "master_id",
        F.col("r.release_id").alias("release_id"),
        F.col("r.title").alias("title"),
        F.col("r.artist_ids").alias("artist_ids"),
    )


def canonical_releases(releases: DataFrame) -> DataFrame:
    """One edition per work: releases without a master, plus the oldest
    release of each master. NULL masters never form a group."""
    no_master = releases.where(F.col("master_id").isNull()).select(
        "release_id", "master_id", "title", "artist_ids"
    )
    oldest = oldest_release_per_master(releases).select(
        "release_id", "master_id", "title", "artist_ids"
    )
    return no_master.unionByName(oldest)

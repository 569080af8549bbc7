"""Estimates with bounded memory per group.

These answer sizing questions before paying for the exact jobs. Every
estimate is a Spark aggregate with a fixed-size state (HyperLogLog
registers, a quantile summary, an HLL sketch union), so a hot group costs
the same memory as any other and is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinylgraph.functions.credits import credit_ids, title_key


def distinct_titles_per_artist(tracks: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """``artist_id, titles``: estimated distinct normalized titles per artist.

    A HyperLogLog sketch with 2^``lg_config_k`` registers at most (0.8%
    standard deviation); it starts as a plain list of hashes, so small counts
    are exact and take little memory.
    """
    per_credit = tracks.select(
        F.explode(F.array_distinct("artist_ids")).alias("artist_id"),
        F.xxhash64(title_key(F.col("title"))).alias("title_key"),  # a sketch would pass over the empty title
    )
    return per_credit.groupBy("artist_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("title_key", lg_config_k)).cast("double").alias("titles")
    )


def top_credited_estimate(tracks: DataFrame, k: int = 100, lg_config_k: int = 18) -> DataFrame:
    """``artist_id, est_tracks``: the k artists on the most distinct recordings, in one pass.

    Works on undeduplicated tracks: a recording is known by a hash of its identity (sorted credits, normalized title),
    and each artist has a sketch of those it is credited on (0.2% standard deviation, exact for small counts). Sketches
    are combined before the shuffle, and the top k is taken with a bounded operator, never a global sort.
    """
    recording = F.xxhash64(credit_ids(F.col("artist_ids"), F.col("remixer_ids")), title_key(F.col("title")))
    credits = tracks.select(recording.alias("recording"), F.explode(F.array_distinct(F.concat("artist_ids", "remixer_ids"))).alias("artist_id"))
    counts = credits.groupBy("artist_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("recording", lg_config_k)).cast("double").alias("est_tracks"))
    return counts.orderBy(F.desc("est_tracks"), F.asc("artist_id")).limit(k)


def tracklist_length_quantiles(sizes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``p50, p90, p99, max_tracks`` of the ``tracks`` column.

    Greenwald-Khanna summaries with rank error at most ``1/accuracy`` of
    the row count; the maximum is exact.
    """
    q = F.percentile_approx("tracks", [0.5, 0.9, 0.99], accuracy)
    return sizes.agg(q.alias("q"), F.max("tracks").alias("max_tracks")).select(
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
        F.col("max_tracks").cast("bigint").alias("max_tracks"),
    )


def co_credit_pair_estimate(artist_edges: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """``pairs, nodes``: estimated co-credit pairs without forming them.

    ``artist_edges`` has ``artist_id`` and ``dst`` (one row per edge from an
    Artist node). For an artist a, the partners other than a are the union
    of the artist sets of the nodes a points into, minus a itself; a pairs
    with itself when it has two edges into one node. So

        pairs = sum over a of (|union of artists(n) for n of a| - 1)
                + number of artists with a repeated edge.

    Each node's artist set becomes an HLL sketch; each artist unions the
    sketches of its nodes. Work is linear in the number of edges, never in
    the number of pairs. Small sets stay exact inside the sketches.
    ``nodes`` is exact: the number of nodes reached by two or more edges.
    """
    per_node = artist_edges.groupBy("artist_id", "dst").agg(F.count(F.lit(1)).alias("n"))
    sketches = per_node.groupBy("dst").agg(
        F.hll_sketch_agg("artist_id", lg_config_k).alias("sk"), F.sum("n").alias("edges")
    )
    unions = (
        per_node.join(sketches.select("dst", "sk"), "dst")
        .groupBy("artist_id")
        .agg(
            F.hll_union_agg("sk", True).alias("u"),
            F.max("n").alias("max_parallel"),
        )
        .select(
            (F.hll_sketch_estimate("u") - 1).alias("others"),
            (F.col("max_parallel") > 1).cast("int").alias("self_pair"),
        )
    )
    # Both totals in one aggregate over the union of the two row sets.
    rows = unions.select("others", "self_pair", F.lit(None).cast("bigint").alias("edges")).unionByName(
        sketches.select(
            F.lit(None).cast("bigint").alias("others"),
            F.lit(None).cast("int").alias("self_pair"),
            F.col("edges").cast("bigint").alias("edges"),
        )
    )
    return rows.agg(
        F.coalesce(F.sum("others") + F.sum("self_pair"), F.lit(0)).cast("double").alias("pairs"),
        F.count_if(F.col("edges") >= 2).cast("bigint").alias("nodes"),
    )

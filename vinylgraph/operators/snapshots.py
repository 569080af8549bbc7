"""Month-to-month changes: latest versions, snapshot merges and history.

The current release dump holds re-sent and late records; the latest
version of a release is the one with the greatest ``fetched_at`` (NULL is
older than any time), ties broken by the greater ``pos``. All choices are
``max_by`` aggregations keyed by id, which Spark combines map-side, so a
release re-sent many times costs no more than a few partial rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELEASE_FIELDS = ["master_id", "title", "artist_ids"]

# Times of the previous extraction and of the current dump.
PREVIOUS_EXTRACTION_TIME = dt.datetime(2014, 9, 1, tzinfo=dt.timezone.utc)
CURRENT_DUMP_TIME = dt.datetime(2014, 10, 1, tzinfo=dt.timezone.utc)


def instant(moment: dt.datetime) -> F.Column:
    """A timestamp literal for an aware datetime, whatever the session time zone."""
    return F.timestamp_seconds(F.lit(int(moment.timestamp())))


def arrival_order() -> F.Column:
    """Sort key of a landed record: NULL fetched_at first, then time, then pos."""
    return F.struct(F.col("fetched_at").isNotNull(), F.col("fetched_at"), F.col("pos"))


def latest_release_versions(releases: DataFrame) -> DataFrame:
    """One row per release_id: the most recently landed version.

    ``releases`` has release_id, master_id, title, artist_ids, fetched_at
    and pos. Output columns are the same.
    """
    best = releases.groupBy("release_id").agg(
        F.max_by(F.struct(*RELEASE_FIELDS, "fetched_at", "pos"), arrival_order()).alias("v")
    )
    return best.select("release_id", *[F.col(f"v.{c}").alias(c) for c in RELEASE_FIELDS + ["fetched_at", "pos"]])


def _change(old_present, new_present, same) -> F.Column:
    return (
        F.when(~old_present, F.lit("inserted"))
        .when(~new_present, F.lit("deleted"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("updated"))
    )


def upsert_release_snapshot(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merge the current releases into the previous table by release_id.

    ``old`` and ``new`` hold one row per release_id with master_id, title
    and artist_ids. Values come from ``new`` when present, else ``old``;
    ``change`` is inserted, deleted, unchanged (all three fields equal,
    NULL equal to NULL, lists in order) or updated.
    """
    o = old.select("release_id", *[F.col(c).alias(f"o_{c}") for c in RELEASE_FIELDS], F.lit(True).alias("o_"))
    n = new.select("release_id", *[F.col(c).alias(f"n_{c}") for c in RELEASE_FIELDS], F.lit(True).alias("n_"))
    j = o.join(n, "release_id", "full_outer")
    old_present = F.col("o_").isNotNull()
    new_present = F.col("n_").isNotNull()
    same = F.lit(True)
    for c in RELEASE_FIELDS:
        same = same & F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    return j.select(
        "release_id",
        *[F.when(new_present, F.col(f"n_{c}")).otherwise(F.col(f"o_{c}")).alias(c) for c in RELEASE_FIELDS],
        _change(old_present, new_present, same).alias("change"),
    )


def merge_artist_snapshot(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merge current artists into the previous table by artist_id.

    ``old`` and ``new`` hold one row per artist_id with a raw name. The
    merged name is the new one when present; names compare exactly.
    """
    o = old.select("artist_id", F.col("name").alias("o_name"), F.lit(True).alias("o_"))
    n = new.select("artist_id", F.col("name").alias("n_name"), F.lit(True).alias("n_"))
    j = o.join(n, "artist_id", "full_outer")
    old_present = F.col("o_").isNotNull()
    new_present = F.col("n_").isNotNull()
    return j.select(
        "artist_id",
        F.when(new_present, F.col("n_name")).otherwise(F.col("o_name")).alias("name"),
        _change(old_present, new_present, F.col("o_name") == F.col("n_name")).alias("change"),
    )


def change_counts(entity: str, merged: DataFrame) -> DataFrame:
    """``entity, change, rows`` for the change kinds that occur."""
    return merged.groupBy("change").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(entity).alias("entity"), "change", "rows"
    )


def release_history(
    previous: DataFrame,
    current: DataFrame,
    previous_time: dt.datetime = PREVIOUS_EXTRACTION_TIME,
    current_time: dt.datetime = CURRENT_DUMP_TIME,
) -> DataFrame:
    """Versioned history of each release with validity intervals.

    ``previous`` has one row per release_id (master_id, title, artist_ids),
    valid from ``previous_time``. ``current`` has every landed version
    (with fetched_at and pos), each at its fetched_at, or at
    ``current_time`` when NULL (ordered before the timed ones). A candidate
    starts a new version only when its fields differ from the version in
    force. ``valid_to`` is the next version's start; the last version is
    open (NULL), or closes at ``current_time`` when the release has no
    record in the current dump.

    The work is one window per release_id, so each task orders only the
    versions of its releases.
    """
    prev = previous.select(
        "release_id",
        F.lit(0).alias("_grp"),
        instant(previous_time).alias("_t"),
        F.lit(None).cast("bigint").alias("_pos"),
        *RELEASE_FIELDS,
    )
    cur = current.select(
        "release_id",
        F.when(F.col("fetched_at").isNull(), F.lit(1)).otherwise(F.lit(2)).alias("_grp"),
        F.coalesce(F.col("fetched_at"), instant(current_time)).alias("_t"),
        F.col("pos").alias("_pos"),
        *RELEASE_FIELDS,
    )
    cands = prev.unionByName(cur)
    w = Window.partitionBy("release_id").orderBy("_grp", "_t", "_pos")
    content = F.struct(*RELEASE_FIELDS)
    flagged = cands.withColumn("_prev", F.lag(content).over(w)).withColumn(
        "_in_dump", F.max(F.col("_grp") > 0).over(Window.partitionBy("release_id"))
    )
    starts = flagged.where(F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(content))
    w2 = Window.partitionBy("release_id").orderBy("_grp", "_t", "_pos")
    nxt = F.lead("_t").over(w2)
    return starts.select(
        "release_id",
        F.col("_t").alias("valid_from"),
        F.when(nxt.isNotNull(), nxt)
        .when(~F.col("_in_dump"), instant(current_time))
        .alias("valid_to"),
        *RELEASE_FIELDS,
    )

"""Streaming jobs over release records as they land.

Release records land as Parquet files (``pos``, ``source_file``,
``record``, ``fetched_at``) in a landing folder; each job reads the folder
with Spark's file stream source, so every file is processed exactly once
and a restarted job resumes from its checkpoint. Records may land in any
order and in batches of any size.

* ``start_release_ingest`` appends parsed releases and quarantined records
  to one Parquet table through Spark's file sink, whose commit log makes
  the output exactly once across restarts.
* ``start_latest_versions`` keeps the latest version of every release as a
  keyed table (see ``keyed_log``).
* ``start_canonical_releases`` additionally keeps, per master, the
  lowest-id release among the latest versions.
* ``start_arrivals_per_hour`` counts records per hour of arrival, however
  late they land. It adds up the counts of its batches and keeps no state.
* ``start_favorite_releases`` reports the favourite artists on new releases.

Each ``start_*`` function returns the running ``StreamingQuery``; pass
``trigger={"availableNow": True}`` to process what has landed and stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vinylgraph.functions.credits import all_credits
from vinylgraph.functions.ids import parse_int
from vinylgraph.operators.dedup import oldest_release_per_master
from vinylgraph.operators.snapshots import arrival_order, latest_release_versions
from vinylgraph.runtime import materialize
from vinylgraph.sources import xml_dump
from vinylgraph.streaming.keyed_log import DELETED, KeyedLog

RELEASE_DUMP_SCHEMA = "pos bigint, source_file string, record string, fetched_at timestamp"

# Batches between two compactions of a keyed table.
DEFAULT_COMPACT_EVERY = 20


def read_release_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The landing folder of release records as a streaming DataFrame."""
    reader = spark.readStream.schema(RELEASE_DUMP_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def parsed_releases(records: DataFrame) -> DataFrame:
    """Every record with ``ok`` and, for ok records, its release columns.

    Columns: pos, ok, release_id, master_id, title, artist_ids, fetched_at,
    record. Release columns are NULL for records that are not ok; the same
    rules as the batch reader (``xml_dump.releases_from_parsed``) apply.
    """
    parsed = xml_dump.parse_records(records, "release")
    ok = F.col("ok")
    return parsed.select(
        "pos",
        "ok",
        F.when(ok, parse_int(F.col("x._id"))).alias("release_id"),
        F.when(ok, parse_int(F.col("x.master_id"))).alias("master_id"),
        F.when(ok, F.coalesce(F.col("x.title"), F.lit(""))).alias("title"),
        F.when(ok, xml_dump.credit_ids(F.col("x.artists"))).alias("artist_ids"),
        "fetched_at",
        "record",
    )


def _writer(stream: DataFrame, checkpoint: str, trigger: dict | None):
    w = stream.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(**trigger) if trigger else w


# Ingest --------------------------------------------------------------------


def start_release_ingest(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append parsed releases and quarantined records to ``out``.

    ``out`` is partitioned by ``kind``: 'release' rows hold pos and the
    release columns, 'quarantine' rows hold pos and the record text.
    """
    p = parsed_releases(read_release_stream(spark, landing, max_files_per_trigger))
    rows = p.select(
        "pos",
        "release_id",
        "master_id",
        "title",
        "artist_ids",
        F.when(~F.col("ok"), F.col("record")).alias("record"),
        F.when(F.col("ok"), F.lit("release")).otherwise(F.lit("quarantine")).alias("kind"),
    )
    return (
        _writer(rows, checkpoint, trigger)
        .format("parquet")
        .outputMode("append")
        .partitionBy("kind")
        .start(out)
    )


def ingested_releases(spark: SparkSession, out: str) -> DataFrame:
    """Releases appended so far by ``start_release_ingest``."""
    return (
        spark.read.parquet(out)
        .where(F.col("kind") == "release")
        .select("pos", "release_id", "master_id", "title", "artist_ids")
    )


def quarantined_releases(spark: SparkSession, out: str) -> DataFrame:
    """Records quarantined so far by ``start_release_ingest``: pos, record."""
    return spark.read.parquet(out).where(F.col("kind") == "quarantine").select("pos", "record")


# Latest versions and canonical releases --------------------------------------


VERSION_COLUMNS = ["release_id", "master_id", "title", "artist_ids", "fetched_at", "pos"]
CANONICAL_COLUMNS = ["master_id", "release_id", "title", "artist_ids"]


def _version_template(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [],
        "release_id bigint, master_id bigint, title string, artist_ids array<bigint>, "
        "fetched_at timestamp, pos bigint",
    )


def _canonical_template(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "master_id bigint, release_id bigint, title string, artist_ids array<bigint>"
    )


def version_log(spark: SparkSession, root: str) -> KeyedLog:
    """Latest version per release; a version wins by arrival order."""
    return KeyedLog(spark, f"{root}/versions", ["release_id"], order=arrival_order())


def canonical_log(spark: SparkSession, root: str) -> KeyedLog:
    """Lowest-id release per master; the later batch wins."""
    return KeyedLog(spark, f"{root}/canonical", ["master_id"])


def _batch_versions(batch: DataFrame) -> DataFrame:
    """The newest version of each release within one batch."""
    ok = batch.where("ok").select(*VERSION_COLUMNS)
    return latest_release_versions(ok)


def merge_versions(root: str, compact_every: int = DEFAULT_COMPACT_EVERY):
    """``foreachBatch`` function that merges a batch into the version table."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        log = version_log(batch.sparkSession, root)
        log.commit_batch(_batch_versions(batch), batch_id)
        if compact_every and batch_id % compact_every == compact_every - 1:
            log.compact(_version_template(batch.sparkSession), batch_id)

    return merge


def merge_versions_and_masters(root: str, compact_every: int = DEFAULT_COMPACT_EVERY):
    """``foreachBatch`` function keeping versions and the per-master choice.

    The masters touched by a batch are those of releases whose latest
    version changed: their new master and the master they had before. For
    each touched master the lowest-id release among its current members is
    recomputed; a master left without members is deleted. Both tables are
    committed per batch id, so a replayed batch changes nothing.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        versions = version_log(spark, root)
        masters = canonical_log(spark, root)
        if masters.is_committed(batch_id):
            return
        template = _version_template(spark)
        incoming = materialize(_batch_versions(batch))
        before = versions.current(template, before=batch_id)
        old = before.join(incoming.select("release_id"), "release_id", "left_semi")
        versions.commit_batch(incoming, batch_id)
        after = versions.current(template, before=batch_id + 1)
        changed_ids = incoming.select("release_id")
        new_now = after.join(changed_ids, "release_id", "left_semi")
        # Kept, because it is read twice and found by going through the whole table.
        touched = materialize(
            old.select("master_id")
            .unionByName(new_now.select("master_id"))
            .where(F.col("master_id").isNotNull())
            .distinct()
        )
        best = oldest_release_per_master(after.join(touched, "master_id", "left_semi"))
        chosen = touched.join(best, "master_id", "left").withColumn(DELETED, F.col("release_id").isNull())
        masters.commit_batch(chosen, batch_id)
        if compact_every and batch_id % compact_every == compact_every - 1:
            versions.compact(template, batch_id)
            masters.compact(_canonical_template(spark), batch_id)

    return merge


def start_latest_versions(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = DEFAULT_COMPACT_EVERY,
) -> StreamingQuery:
    """Keep the latest version of every release under ``root``."""
    p = parsed_releases(read_release_stream(spark, landing, max_files_per_trigger))
    return _writer(p, checkpoint, trigger).foreachBatch(merge_versions(root, compact_every)).start()


def start_canonical_releases(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = DEFAULT_COMPACT_EVERY,
) -> StreamingQuery:
    """Keep latest versions and the lowest-id release per master under ``root``."""
    p = parsed_releases(read_release_stream(spark, landing, max_files_per_trigger))
    return (
        _writer(p, checkpoint, trigger)
        .foreachBatch(merge_versions_and_masters(root, compact_every))
        .start()
    )


def latest_versions(spark: SparkSession, root: str) -> DataFrame:
    """The current version table kept under ``root``."""
    return version_log(spark, root).current(_version_template(spark)).select(*VERSION_COLUMNS)


def canonical_releases(spark: SparkSession, root: str) -> DataFrame:
    """The current per-master table kept under ``root``."""
    return canonical_log(spark, root).current(_canonical_template(spark)).select(*CANONICAL_COLUMNS)


# Arrivals per hour ---------------------------------------------------------------


ARRIVAL_COLUMNS = ["window_start", "release_id", "counted_by"]


def _arrival_template(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "window_start timestamp, release_id bigint, counted_by bigint, records bigint, malformed bigint"
    )


def arrival_log(spark: SparkSession, root: str) -> KeyedLog:
    """Each batch's counts per hour and release (NULL release: malformed records)."""
    return KeyedLog(spark, f"{root}/arrivals", ARRIVAL_COLUMNS)


def start_arrivals_per_hour(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = DEFAULT_COMPACT_EVERY,
) -> StreamingQuery:
    """Count records per hour of ``fetched_at`` and release.

    Each batch stores its own counts, and ``arrivals_per_hour`` adds them up.
    So no state has to expire, and no record comes too late to be counted.
    """
    p = parsed_releases(read_release_stream(spark, landing, max_files_per_trigger))
    arrived = p.where(F.col("fetched_at").isNotNull()).select("fetched_at", "release_id", "ok")

    def count(batch: DataFrame, batch_id: int) -> None:
        log = arrival_log(batch.sparkSession, root)
        counts = batch.groupBy(F.window("fetched_at", "1 hour").alias("w"), "release_id").agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(~F.col("ok")).alias("malformed"),
        )
        log.commit_batch(
            counts.select(
                F.col("w.start").alias("window_start"), "release_id",
                F.lit(batch_id).cast("bigint").alias("counted_by"), "records", "malformed",
            ),
            batch_id,
        )
        if compact_every and batch_id % compact_every == compact_every - 1:
            log.compact(_arrival_template(batch.sparkSession), batch_id)

    return _writer(arrived, checkpoint, trigger).foreachBatch(count).start()


def arrivals_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """window_start, records, releases, malformed per hour with any record."""
    table = arrival_log(spark, root).current(_arrival_template(spark))
    by_release = table.groupBy("window_start", "release_id").agg(
        F.sum("records").alias("records"), F.sum("malformed").alias("malformed")
    )
    return by_release.groupBy("window_start").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.count("release_id").alias("releases"),
        F.sum("malformed").cast("bigint").alias("malformed"),
    )


# New releases of favourite artists ------------------------------------------------


def credited_artists(records: DataFrame) -> DataFrame:
    """``release_id, artist_id`` for every performer and remixer of a release's tracks; bad records have none."""
    tracks = xml_dump.tracks_from_parsed(xml_dump.parse_records(records, "release"))
    return tracks.select("release_id", F.explode(all_credits(F.col("artist_ids"), F.col("remixer_ids"))).alias("artist_id"))


def start_favorite_releases(
    spark: SparkSession,
    landing: str,
    favourites: DataFrame,
    known_releases: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Report each new release on which a favourite artist performs or remixes, once for each such artist.

    ``favourites`` (artist_id) and ``known_releases`` (release_id) stand still. The pairs reported so far are Spark's own
    keyed state. There is no watermark, so none is ever forgotten, and a record that lands late or without an arrival
    time counts like any other. The state holds pairs of favourites only. State and file sink follow one checkpoint:
    a restart neither loses nor repeats a pair.
    """
    found = credited_artists(read_release_stream(spark, landing, max_files_per_trigger))
    found = found.join(favourites.select("artist_id").distinct(), "artist_id", "left_semi")
    new = found.join(known_releases.select("release_id").distinct(), "release_id", "left_anti")
    pairs = new.dropDuplicates(["release_id", "artist_id"])
    return _writer(pairs, checkpoint, trigger).format("parquet").outputMode("append").start(out)


def favorite_releases(spark: SparkSession, out: str) -> DataFrame:
    """The pairs reported so far: release_id, artist_id."""
    return spark.read.schema("release_id bigint, artist_id bigint").parquet(out)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for queries started with an availableNow trigger; re-raise failures."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()

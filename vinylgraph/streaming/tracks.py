"""Incremental track deduplication over a stream of tracks-file lines.

Lines of the previous ``tracks`` file land as Parquet files (``line_no``,
``source_file``, ``line``) in line order. Each micro-batch:

1. numbers its lines, continuing from the number of numbered lines in
   all earlier batches (the same ids the batch reader gives the whole
   file, because batches arrive in line order);
2. merges its tracks with the stored merged track of each identity it
   touches. A stored track always has a lower id than any new member, so
   the stored row stays the survivor and new release lists are appended
   after the stored one, exactly as ``dedup_tracks`` orders them.

The numbered lines and the merged table are committed per batch id (see
``keyed_log``), so after every batch the table equals ``dedup_tracks`` on
the lines delivered so far, and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vinylgraph.operators.dedup import dedup_tracks, with_identity
from vinylgraph.sources.tsv import TRACK_COLUMNS, parse_track_lines
from vinylgraph.streaming.keyed_log import KeyedLog

TRACK_LINES_SCHEMA = "line_no bigint, source_file string, line string"

DEFAULT_COMPACT_EVERY = 20


def read_track_line_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(TRACK_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _merged_template(spark: SparkSession) -> DataFrame:
    return with_identity(
        spark.createDataFrame(
            [],
            "track_id bigint, release_ids array<bigint>, artist_ids array<bigint>, "
            "title string, remixer_ids array<bigint>",
        )
    )


def merged_log(spark: SparkSession, root: str) -> KeyedLog:
    """The merged track of each identity; the later batch wins."""
    return KeyedLog(spark, f"{root}/merged", ["identity"])


def numbered_log(spark: SparkSession, root: str) -> KeyedLog:
    """Numbered lines per batch; its commit counts give the next offset."""
    return KeyedLog(spark, f"{root}/numbered", ["line_no"])


def merge_track_batch(root: str, compact_every: int = DEFAULT_COMPACT_EVERY):
    """``foreachBatch`` function that numbers and merges one batch of lines."""

    def merge(lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        merged = merged_log(spark, root)
        if merged.is_committed(batch_id):
            return
        numbered = numbered_log(spark, root)
        counts = numbered.committed_batches()
        offset = sum(n for b, n in counts.items() if b < batch_id)
        # The reader numbers every line of three or more fields, also those
        # it then drops for a bad id; the offset counts the same lines.
        parsed = parse_track_lines(lines).where(F.col("track_id").isNotNull())
        batch_tracks = parsed.withColumn(
            "track_id", (F.col("track_id") + F.lit(offset)).cast("bigint")
        ).persist()
        if batch_id not in counts:
            numbered.commit_batch(batch_tracks.select("line_no", "track_id"), batch_id)
        valid = batch_tracks.where(F.col("reason").isNull())
        new = with_identity(valid.select(*TRACK_COLUMNS))
        stored = merged.current(_merged_template(spark), before=batch_id).join(
            new.select("identity").distinct(), "identity", "left_semi"
        )
        combined = stored.select(*TRACK_COLUMNS).unionByName(new.select(*TRACK_COLUMNS))
        merged.commit_batch(with_identity(dedup_tracks(combined)), batch_id)
        batch_tracks.unpersist()
        if compact_every and batch_id % compact_every == compact_every - 1:
            merged.compact(_merged_template(spark), batch_id)

    return merge


def start_track_dedup(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = DEFAULT_COMPACT_EVERY,
) -> StreamingQuery:
    """Deduplicate tracks as lines land; the table is kept under ``root``."""
    w = read_track_line_stream(spark, landing, max_files_per_trigger).writeStream.option(
        "checkpointLocation", checkpoint
    )
    if trigger:
        w = w.trigger(**trigger)
    return w.foreachBatch(merge_track_batch(root, compact_every)).start()


def deduplicated_tracks(spark: SparkSession, root: str) -> DataFrame:
    """The current merged track table kept under ``root``."""
    return merged_log(spark, root).current(_merged_template(spark)).select(*TRACK_COLUMNS)

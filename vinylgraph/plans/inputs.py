"""Typed inputs read from a folder of raw tables.

A catalogue folder holds one Parquet table per raw input:

* ``artist_lines``, ``release_lines``, ``track_lines``: the previous
  month's tab-separated files, one text line per row (``line_no``,
  ``source_file``, ``line``);
* ``artist_dump``, ``master_dump``, ``release_dump``: the current XML
  dumps, one record per row (``pos``, ``source_file``, ``record`` and, for
  releases, ``fetched_at``);
* ``favourite_names``: a list of artist names (``line_no``, ``name``).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinylgraph.operators.dedup import dedup_tracks
from vinylgraph.runtime import materialize, read_table
from vinylgraph.sources import tsv


class CatalogTables:
    """Raw tables of one catalogue folder and the typed tables built from them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str, cpu_heavy: bool = False) -> DataFrame:
        return read_table(self.spark, self.root, name, cpu_heavy)

    # Previous extraction (tab-separated hand-over files).
    def artist_lines(self) -> DataFrame:
        return self.table("artist_lines")

    def release_lines(self) -> DataFrame:
        return self.table("release_lines")

    def track_lines(self) -> DataFrame:
        return self.table("track_lines", cpu_heavy=True)

    def names(self) -> DataFrame:
        return self.table("favourite_names")

    def artists(self) -> DataFrame:
        """Artists of the previous file, repeats kept."""
        return tsv.read_artists_tsv(self.artist_lines())

    def releases(self) -> DataFrame:
        """Releases of the previous file, repeats kept."""
        return tsv.read_releases_tsv(self.release_lines())

    def raw_tracks(self) -> DataFrame:
        return tsv.read_tracks_tsv(self.track_lines())

    @cached_property
    def unique_tracks(self) -> DataFrame:
        """Deduplicated tracks, materialized: most jobs read them several times."""
        return materialize(dedup_tracks(self.raw_tracks()))

    def latest_artists(self) -> DataFrame:
        """One artist row per artist id: the line with the greatest line_no."""
        rows = tsv.read_artists_tsv(self.artist_lines(), keep_line_no=True)
        best = rows.groupBy("artist_id").agg(F.max_by("name", "line_no").alias("name"))
        return best

    def latest_releases(self) -> DataFrame:
        """One release row per release id: the line with the greatest line_no."""
        rows = tsv.read_releases_tsv(self.release_lines(), keep_line_no=True)
        best = rows.groupBy("release_id").agg(
            F.max_by(F.struct("master_id", "title", "artist_ids"), "line_no").alias("r")
        )
        return best.select("release_id", "r.master_id", "r.title", "r.artist_ids")

    # Current dumps (XML records).
    def artist_dump(self) -> DataFrame:
        return self.table("artist_dump", cpu_heavy=True)

    def master_dump(self) -> DataFrame:
        return self.table("master_dump", cpu_heavy=True)

    def release_dump(self) -> DataFrame:
        return self.table("release_dump", cpu_heavy=True)

"""Selection of the catalogue around a list of favourite artists.

All list-membership tests are equi-joins on exploded ids followed by a
semi join back on the row's unique key: a join on ``array_contains`` would
plan as a nested loop. Key sets are never collected to the driver; Spark
(with adaptive execution) picks a broadcast or a shuffle join from the
runtime size of the selected side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinylgraph.functions.credits import all_credits
from vinylgraph.functions.text import normalize_text


def favorite_artists(artists: DataFrame, names: DataFrame) -> DataFrame:
    """Artists whose display name equals a listed name after normalization.

    ``artists`` has artist_id and name (display form); ``names`` has name.
    Listed names are not inverted, so 'the persuader' matches 'The
    Persuader' but 'Persuader, The' does not. A blank listed name matches
    every artist whose normalized name is empty. One row per distinct
    (artist_id, name).
    """
    keys = names.select(normalize_text(F.col("name")).alias("key")).distinct()
    return (
        artists.select("artist_id", "name", normalize_text(F.col("name")).alias("key"))
        .join(keys, "key", "left_semi")
        .select("artist_id", "name")
        .distinct()
    )


def _rows_with_any(
    table: DataFrame, key: str, list_col, wanted: DataFrame, wanted_col: str
) -> DataFrame:
    """Rows of ``table`` whose exploded ``list_col`` meets ``wanted``."""
    ids = wanted.select(F.col(wanted_col).alias("_id")).distinct()
    hits = (
        table.select(key, F.explode(list_col).alias("_id"))
        .join(ids, "_id", "left_semi")
        .select(key)
        .distinct()
    )
    return table.join(hits, key, "left_semi")


def tracks_by_artists(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Tracks on which any given artist performs or remixes; each once."""
    credits = all_credits(F.col("artist_ids"), F.col("remixer_ids"))
    return _rows_with_any(tracks, "track_id", credits, artists, "artist_id")


def releases_by_tracks(releases: DataFrame, tracks: DataFrame) -> DataFrame:
    """Releases named in any given track's release list.

    A release is only ever selected through tracks, never through its own
    main artists. Releases absent from ``releases`` are simply absent.
    """
    ids = tracks.select(F.explode("release_ids").alias("release_id")).distinct()
    return releases.join(ids, "release_id", "left_semi")


def tracks_by_releases(tracks: DataFrame, releases: DataFrame) -> DataFrame:
    """Tracks with at least one release-list entry among ``releases``.

    Release lists are not trimmed, so a kept release brings its whole
    track list, whoever performs it.
    """
    return _rows_with_any(tracks, "track_id", F.col("release_ids"), releases, "release_id")

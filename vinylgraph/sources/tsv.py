"""Readers of the tab-separated hand-over files.

Each file arrives as a table of text lines with a unique, increasing
position column ``line_no`` (file order, gaps allowed between files).
Fields are the line split at every tab with trailing empty fields removed;
an integer field is an optional sign followed by ASCII digits.

Every reader is built on a ``parse_*`` function that keeps all lines and
adds a ``reason`` column: NULL for a line the reader keeps, ``'fields'``
when the field-count rule fails and ``'bad_id'`` when an id field it parses
is not valid. The readers keep the NULL-reason rows; ``tsv_quarantine``
keeps the others. The parse is one narrow projection: no shuffle, and the
line text is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinylgraph.functions.ids import parse_id_list, parse_int, split_fields
from vinylgraph.functions.text import display_name
from vinylgraph.operators.numbering import number_rows

ARTIST_COLUMNS = ["artist_id", "name"]
RELEASE_COLUMNS = ["release_id", "master_id", "title", "artist_ids"]
TRACK_COLUMNS = ["track_id", "release_ids", "artist_ids", "title", "remixer_ids"]


def _field(fields, i: int):
    """1-based field, NULL when absent."""
    return F.try_element_at(fields, F.lit(i))


def parse_artist_lines(lines: DataFrame) -> DataFrame:
    """``artist_id<TAB>name`` lines with the reason a line is dropped.

    Columns: line_no, artist_id, raw_name, name (display form), reason.
    """
    fields = split_fields(F.col("line"))
    parsed = lines.select(
        "line_no", fields.alias("_f")
    ).select(
        "line_no",
        F.size("_f").alias("_nf"),
        parse_int(_field(F.col("_f"), 1)).alias("artist_id"),
        _field(F.col("_f"), 2).alias("raw_name"),
    )
    reason = (
        F.when(F.col("_nf") < 2, F.lit("fields"))
        .when(F.col("artist_id").isNull(), F.lit("bad_id"))
    )
    return parsed.select(
        "line_no",
        "artist_id",
        "raw_name",
        display_name(F.col("raw_name")).alias("name"),
        reason.alias("reason"),
    )


def read_artists_tsv(lines: DataFrame, keep_line_no: bool = False) -> DataFrame:
    """Artists of the previous ``artists`` file: artist_id and display name.

    Lines without at least two fields or with an invalid id are dropped
    (see ``tsv_quarantine``); further fields are ignored. Repeated lines
    give repeated rows.
    """
    cols = (["line_no"] if keep_line_no else []) + ARTIST_COLUMNS
    return parse_artist_lines(lines).where(F.col("reason").isNull()).select(*cols)


def parse_release_lines(lines: DataFrame) -> DataFrame:
    """``release_id<TAB>master_id<TAB>title<TAB>artist_ids`` lines.

    Only lines of exactly four fields pass, so a release without artists
    (line ending in a tab) or with a tab in its title is dropped. An empty
    master field means no master (NULL).
    """
    fields = split_fields(F.col("line"))
    f = F.col("_f")
    master_text = _field(f, 2)
    parsed = lines.select("line_no", fields.alias("_f")).select(
        "line_no",
        F.size("_f").alias("_nf"),
        parse_int(_field(f, 1)).alias("release_id"),
        (master_text == "").alias("_no_master"),
        parse_int(master_text).alias("master_id"),
        _field(f, 3).alias("title"),
        parse_id_list(_field(f, 4)).alias("artist_ids"),
    )
    reason = (
        F.when(F.col("_nf") != 4, F.lit("fields"))
        .when(
            F.col("release_id").isNull()
            | (~F.col("_no_master") & F.col("master_id").isNull())
            | F.col("artist_ids").isNull(),
            F.lit("bad_id"),
        )
    )
    return parsed.select("line_no", *RELEASE_COLUMNS, reason.alias("reason"))


def read_releases_tsv(lines: DataFrame, keep_line_no: bool = False) -> DataFrame:
    """Releases of the previous ``releases`` file."""
    cols = (["line_no"] if keep_line_no else []) + RELEASE_COLUMNS
    return parse_release_lines(lines).where(F.col("reason").isNull()).select(*cols)


def parse_track_lines(lines: DataFrame) -> DataFrame:
    """``release_id<TAB>artist_ids<TAB>title<TAB>remixer_ids`` lines.

    Lines with fewer than three fields are dropped before numbering; the
    others are numbered 0, 1, 2, ... in line order as ``track_id``. A
    numbered line whose release id or artist list is invalid is then
    dropped and leaves its number unused.

    A tab inside a title shifts the remixer field. If field 4 is one or
    more ids it is the remixer list and later fields are ignored; else the
    title is fields 3 onward joined by single spaces and there is no
    remixer: '1<TAB>2<TAB>A<TAB>7<TAB>8' gives title 'A' and remixers [7],
    while '1<TAB>2<TAB>T<TAB>8,x' gives title 'T 8,x'.
    """
    fields = split_fields(F.col("line"))
    split = lines.select("line_no", fields.alias("_f")).withColumn("_nf", F.size("_f"))
    too_short = split.where(F.col("_nf") < 3).select(
        "line_no",
        F.lit(None).cast("bigint").alias("track_id"),
        F.lit(None).cast("array<bigint>").alias("release_ids"),
        F.lit(None).cast("array<bigint>").alias("artist_ids"),
        F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("array<bigint>").alias("remixer_ids"),
        F.lit("fields").alias("reason"),
    )
    f = F.col("_f")
    remixers = F.when(F.col("_nf") >= 4, parse_id_list(_field(f, 4)))
    has_remixers = F.coalesce(F.size(remixers) > 0, F.lit(False))
    release_id = parse_int(_field(f, 1))
    artist_ids = parse_id_list(_field(f, 2))
    # All per-line parsing happens before numbering, in the scan's tasks;
    # the numbering step then only orders the parsed rows of each range.
    typed = split.where(F.col("_nf") >= 3).select(
        "line_no",
        F.array(release_id).alias("release_ids"),
        artist_ids.alias("artist_ids"),
        F.when(has_remixers, _field(f, 3))
        .otherwise(F.array_join(F.slice(f, 3, F.col("_nf")), " "))
        .alias("title"),
        F.when(has_remixers, remixers).otherwise(F.array().cast("array<bigint>")).alias("remixer_ids"),
        F.when(
            release_id.isNull()
            | artist_ids.isNull()
            | (F.coalesce(F.size(artist_ids), F.lit(0)) == 0),
            F.lit("bad_id"),
        ).alias("reason"),
    )
    numbered = number_rows(typed, "line_no", "track_id")
    return numbered.select("line_no", *TRACK_COLUMNS, "reason").unionByName(too_short)


def read_tracks_tsv(lines: DataFrame) -> DataFrame:
    """Numbered tracks of the previous ``tracks`` file; see ``parse_track_lines``."""
    return parse_track_lines(lines).where(F.col("reason").isNull()).select(*TRACK_COLUMNS)


def read_dedup_tracks_tsv(lines: DataFrame) -> DataFrame:
    """Read a deduplicated-tracks file back with its stored ids.

    Lines are ``track_id, release_ids, artist_ids, title, remixer_ids``;
    a line with three fields has an empty title, one with four or fewer
    has no remixers. ``lines`` has a ``value`` or ``line`` text column.
    """
    text = F.col("line") if "line" in lines.columns else F.col("value")
    fields = split_fields(text)
    f = F.col("_f")
    empty = F.array().cast("array<bigint>")
    return lines.select(fields.alias("_f")).select(
        parse_int(_field(f, 1)).alias("track_id"),
        parse_id_list(_field(f, 2)).alias("release_ids"),
        parse_id_list(_field(f, 3)).alias("artist_ids"),
        F.coalesce(_field(f, 4), F.lit("")).alias("title"),
        F.when(F.size(f) >= 5, parse_id_list(_field(f, 5))).otherwise(empty).alias("remixer_ids"),
    )


def read_name_list(names: DataFrame) -> DataFrame:
    """One listed name per row; blank names and repeats are kept."""
    return names.select("line_no", "name")


def tsv_quarantine(
    artist_lines: DataFrame, release_lines: DataFrame, track_lines: DataFrame
) -> DataFrame:
    """Every line the three readers drop, with the file and the reason."""
    parts = [
        ("artist_lines", parse_artist_lines(artist_lines)),
        ("release_lines", parse_release_lines(release_lines)),
        ("track_lines", parse_track_lines(track_lines)),
    ]
    out = None
    for name, parsed in parts:
        dropped = parsed.where(F.col("reason").isNotNull()).select(
            F.lit(name).alias("file"), "line_no", "reason"
        )
        out = dropped if out is None else out.unionByName(dropped)
    return out

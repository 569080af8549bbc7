"""Readers of the catalogue XML dumps.

A dump arrives as a table with one XML record per row (``pos``,
``source_file``, ``record``; releases also carry ``fetched_at``). Each
record is parsed with Spark's built-in ``from_xml`` against a declared
schema that names only the wanted paths, so nothing else is materialized:
names under aliases or groups, video and company titles, sub-tracks and
release-level extra artists are skipped by the parser. Leaf text is read
as a string and cast strictly afterwards; surrounding white space is kept
(``ignoreSurroundingSpaces=false``), so the role 'Remix ' stays distinct
from 'Remix'.

A record is *ok* when it is one well-formed element with the dump's row
tag (surrounding white space allowed) and a decimal integer id. The
parser flags malformed XML in a corrupt-record column; pattern tests
add what a lenient parser accepts: the record must end with the closing
row tag, and open and close the row tag exactly once. Records that are not ok are
excluded from every extracted table and kept for quarantine.

Parsing is a narrow projection of each row: one file of any size is split
across tasks by the Parquet reader, and no shuffle is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinylgraph.functions.credits import inherit_release_artists, remixer_credits
from vinylgraph.functions.ids import is_int, parse_int

CORRUPT = "_corrupt_record"

_CREDITS = "struct<artist: array<struct<id: string>>>"
_ROLE_CREDITS = "struct<artist: array<struct<id: string, role: string>>>"

# Declared read schemas: only the paths the extractors use.
ARTIST_SCHEMA = f"id string, name string, {CORRUPT} string"
MASTER_SCHEMA = f"_id string, main_release string, artists {_CREDITS}, {CORRUPT} string"
RELEASE_SCHEMA = (
    f"_id string, master_id string, title string, artists {_CREDITS}, "
    f"tracklist struct<track: array<struct<title: string, artists: {_CREDITS}, "
    f"extraartists: {_ROLE_CREDITS}>>>, {CORRUPT} string"
)

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": CORRUPT,
}

ROW_TAGS = {"artist": "artist", "master": "master", "release": "release"}
SCHEMAS = {"artist": ARTIST_SCHEMA, "master": MASTER_SCHEMA, "release": RELEASE_SCHEMA}
ID_FIELDS = {"artist": "id", "master": "_id", "release": "_id"}


def record_shape_ok(record: Column, tag: str) -> Column:
    """One element with row tag ``tag``: opens once, closes once at the end or in its own tag.

    Tags within CDATA sections and comments are text and don't count. The patterns are
    anchored or begin with the tag, so that each passes over a long record quickly.
    """
    hidden = F.regexp_replace(record, r"<!\[CDATA\[[\s\S]*?\]\]>|<!--[\s\S]*?-->", "")
    markup = F.when(record.contains("<![CDATA[") | record.contains("<!--"), hidden).otherwise(record)
    whole = markup.rlike(rf"^\s*<{tag}[\s>/]") & markup.rlike(rf"</{tag}\s*>\s*\z")
    empty = markup.rlike(rf"^\s*<{tag}(\s[^<]*)?/>\s*\z")
    tags = lambda pattern: F.size(F.regexp_extract_all(markup, F.lit(pattern), F.lit(0)))
    return (whole | empty) & (tags(rf"<{tag}[\s>/]") == 1) & (tags(rf"</{tag}\s*>") <= 1)


def parse_records(dump: DataFrame, kind: str) -> DataFrame:
    """Parse every record of a dump; adds ``x`` (parsed struct) and ``ok``.

    ``kind`` is 'artist', 'master' or 'release'. All input columns are kept.
    """
    tag = ROW_TAGS[kind]
    # Passed through an array, the parsed record is a value of its own for the optimizer,
    # which would otherwise copy the parser into every later use of it.
    record = F.from_xml(F.col("record"), SCHEMAS[kind], XML_OPTIONS)
    parsed = dump.select("*", F.explode_outer(F.array(record)).alias("x"))
    ok = (
        record_shape_ok(F.col("record"), tag)
        & F.col(f"x.{CORRUPT}").isNull()
        & is_int(F.col(f"x.{ID_FIELDS[kind]}"))
    )
    return parsed.withColumn("ok", F.coalesce(ok, F.lit(False)))


def record_scan(dumps: dict[str, DataFrame]) -> DataFrame:
    """``dump, pos, ok`` for every row of the given dumps (kind -> table)."""
    out = None
    for kind, dump in dumps.items():
        rows = parse_records(dump.select("pos", "record"), kind).select(
            F.lit(kind).alias("dump"), "pos", "ok"
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def quarantined_records(dumps: dict[str, DataFrame]) -> DataFrame:
    """``dump, pos, record`` of every record that is not ok."""
    return quarantined_from_parsed(
        {kind: parse_records(dump.select("pos", "record"), kind) for kind, dump in dumps.items()}
    )


def quarantined_from_parsed(parsed: dict[str, DataFrame]) -> DataFrame:
    """``dump, pos, record`` of the records that are not ok, from parsed dumps."""
    out = None
    for kind, table in parsed.items():
        rows = table.where(~F.col("ok")).select(F.lit(kind).alias("dump"), "pos", "record")
        out = rows if out is None else out.unionByName(rows)
    return out


def credit_ids(credits: Column) -> Column:
    """Ids of a credits element (``struct<artist: array<...>>``), [] when absent.

    Credits without a valid id are left out.
    """
    ids = F.transform(
        F.coalesce(credits["artist"], F.array().cast("array<struct<id: string>>")),
        lambda a: parse_int(a["id"]),
    )
    return F.filter(ids, lambda i: i.isNotNull())


def artists_from_parsed(parsed: DataFrame) -> DataFrame:
    """Artists of ok records: pos, artist_id, name (raw, not trimmed).

    A record whose name is absent or empty is dropped; a name of spaces
    only is kept.
    """
    return (
        parsed.where("ok")
        .select("pos", parse_int(F.col("x.id")).alias("artist_id"), F.col("x.name").alias("name"))
        .where(F.col("name").isNotNull() & (F.col("name") != ""))
    )


def masters_from_parsed(parsed: DataFrame) -> DataFrame:
    """Masters of ok records: pos, master_id, main_release_id, artist_ids.

    A master is dropped when its main release is absent, empty or not an
    integer, when it has no artist id, or when an artist id is invalid.
    """
    artist_ids = credit_ids(F.col("x.artists"))
    return (
        parsed.where("ok")
        .select(
            "pos",
            parse_int(F.col("x._id")).alias("master_id"),
            parse_int(F.col("x.main_release")).alias("main_release_id"),
            artist_ids.alias("artist_ids"),
        )
        .where(
            F.col("main_release_id").isNotNull()
            & (F.size("artist_ids") > 0)
            & F.forall("artist_ids", lambda i: i.isNotNull())
        )
    )


def releases_from_parsed(parsed: DataFrame) -> DataFrame:
    """Releases of ok records, none dropped for being incomplete.

    Columns: pos, release_id, master_id (NULL when absent or empty), title
    (own title, '' when absent, not trimmed), artist_ids (main artists, []
    when none), and fetched_at when the dump has it.
    """
    extra = ["fetched_at"] if "fetched_at" in parsed.columns else []
    return parsed.where("ok").select(
        "pos",
        parse_int(F.col("x._id")).alias("release_id"),
        parse_int(F.col("x.master_id")).alias("master_id"),
        F.coalesce(F.col("x.title"), F.lit("")).alias("title"),
        credit_ids(F.col("x.artists")).alias("artist_ids"),
        *extra,
    )


def tracks_from_parsed(parsed: DataFrame) -> DataFrame:
    """One raw track per track element directly under a release's tracklist.

    Columns: pos, position (0-based), release_id, artist_ids (the track's
    own artists, else the release's main artists, never both), title ('' when
    absent), remixer_ids (extra artists with role exactly 'Remix'),
    own_artists (whether the track had artists of its own).
    """
    releases = parsed.where("ok").select(
        "pos",
        parse_int(F.col("x._id")).alias("release_id"),
        credit_ids(F.col("x.artists")).alias("main_ids"),
        F.posexplode(F.coalesce(F.col("x.tracklist.track"), F.array())).alias("position", "t"),
    )
    own = credit_ids(F.col("t.artists"))
    return releases.select(
        "pos",
        F.col("position").cast("int").alias("position"),
        "release_id",
        inherit_release_artists(own, F.col("main_ids")).alias("artist_ids"),
        F.coalesce(F.col("t.title"), F.lit("")).alias("title"),
        remixer_credits(F.col("t.extraartists.artist")).alias("remixer_ids"),
        (F.size(own) > 0).alias("own_artists"),
    )

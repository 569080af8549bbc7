"""Jobs over the current XML dumps.

Each function takes a Spark session and the folder holding the catalogue
tables (see ``vinylgraph.plans.inputs``) and returns a DataFrame; jobs that
write do so under a fresh run folder in the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinylgraph.functions.text import display_name as display_name_expr
from vinylgraph.functions.text import lookup_key as lookup_key_expr
from vinylgraph.operators import resolve, snapshots
from vinylgraph.operators.dedup import dedup_tracks
from vinylgraph.operators.graph_delta import graph_delta, keyed_edges, keyed_nodes
from vinylgraph.operators.numbering import number_rows
from vinylgraph.plans.commits import commit_table
from vinylgraph.plans.export import bundle_bodies, bundle_lines, write_bundle, DEFAULT_ID_PROPERTY
from vinylgraph.plans.ingest import ingest, slim
from vinylgraph.plans.inputs import CatalogTables
from vinylgraph.plans.subgraph import Subgraph, build_subgraph
from vinylgraph.runtime import materialize, new_output_dir
from vinylgraph.sources import xml_dump
from vinylgraph.sources.sinks import tsv_line, write_lines, write_report_tsv
from vinylgraph.plans.previous_files import VARIOUS_ID, VARIOUS_NAME, favorite_subgraph_of_files


class ParsedDumps:
    """The three dumps parsed once each; parsed releases are materialized
    because releases and tracks are both extracted from them."""

    def __init__(self, spark: SparkSession, root: str, persist_releases: bool = True):
        t = CatalogTables(spark, root)
        self.spark = spark
        self.artist = xml_dump.parse_records(t.artist_dump(), "artist")
        self.master = xml_dump.parse_records(t.master_dump(), "master")
        release = xml_dump.parse_records(t.release_dump(), "release")
        self.release = materialize(slim(release)) if persist_releases else release

    def artists(self, with_pos: bool = False) -> DataFrame:
        """artists_from_xml: kept records plus the final Various row."""
        rows = xml_dump.artists_from_parsed(self.artist)
        various = self.spark.createDataFrame(
            [(None, VARIOUS_ID, VARIOUS_NAME)], "pos bigint, artist_id bigint, name string"
        )
        out = rows.unionByName(various)
        return out if with_pos else out.select("artist_id", "name")

    def masters(self) -> DataFrame:
        return xml_dump.masters_from_parsed(self.master).select("master_id", "main_release_id", "artist_ids")

    def releases(self, with_arrival: bool = False) -> DataFrame:
        rows = xml_dump.releases_from_parsed(self.release)
        cols = ["release_id", "master_id", "title", "artist_ids"]
        return rows.select(*(cols + (["fetched_at", "pos"] if with_arrival else [])))

    def tracks(self) -> DataFrame:
        return xml_dump.tracks_from_parsed(self.release)

    def latest_releases(self) -> DataFrame:
        return snapshots.latest_release_versions(self.releases(with_arrival=True))

    def latest_tracks(self) -> DataFrame:
        """Tracks of the records chosen as latest release versions."""
        chosen = self.latest_releases().select("pos")
        return self.tracks().join(chosen, "pos", "left_semi")

    def dumps(self) -> dict[str, DataFrame]:
        return {"artist": self.artist, "master": self.master, "release": self.release}


# Record validation and extraction --------------------------------------------


def xml_record_scan(spark: SparkSession, root: str) -> DataFrame:
    """``dump, pos, ok`` for every dump row; bad records written to quarantine."""
    t = CatalogTables(spark, root)
    dumps = {"artist": t.artist_dump(), "master": t.master_dump(), "release": t.release_dump()}
    xml_dump.quarantined_records(dumps).write.mode("errorifexists").parquet(
        new_output_dir(spark, "xml_quarantine")
    )
    return xml_dump.record_scan(dumps)


def artists_from_xml(spark: SparkSession, root: str) -> DataFrame:
    return ParsedDumps(spark, root, persist_releases=False).artists()


def masters_from_xml(spark: SparkSession, root: str) -> DataFrame:
    return ParsedDumps(spark, root, persist_releases=False).masters()


def releases_from_xml(spark: SparkSession, root: str) -> DataFrame:
    return ParsedDumps(spark, root, persist_releases=False).releases()


def tracks_from_xml(spark: SparkSession, root: str) -> DataFrame:
    return ParsedDumps(spark, root, persist_releases=False).tracks().drop("own_artists")


def latest_release_versions(spark: SparkSession, root: str) -> DataFrame:
    return ParsedDumps(spark, root, persist_releases=False).latest_releases()


# Ingestion ---------------------------------------------------------------------


def various_artist(spark: SparkSession) -> DataFrame:
    """The catch-all artist, who has no record of his own."""
    return spark.createDataFrame([(VARIOUS_ID, VARIOUS_NAME)], "artist_id bigint, name string")


def ingest_catalog(spark: SparkSession, root: str, out_dir: str | None = None, files_at_once: int | None = None) -> DataFrame:
    """Three dumps to artist, master, release and raw-track tables; returns the rows of each.

    With an ``out_dir`` of an earlier run, only files that it did not finish, or that are new, are read.
    """
    t = CatalogTables(spark, root)
    dumps = {"artist": t.artist_dump(), "master": t.master_dump(), "release": t.release_dump()}
    return ingest(spark, dumps, out_dir or new_output_dir(spark, "ingest_catalog"), various_artist(spark), files_at_once)


def resume_ingest_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Ingest in three runs on one folder: some of the files, the others, and once more.

    The first run leaves what a stop after some committed files leaves. The last one finds everything finished.
    """
    out_dir = new_output_dir(spark, "ingest_catalog")
    dump = CatalogTables(spark, root).release_dump()
    first = dump.agg(F.min("source_file")).first()[0]
    ingest(spark, {"release": dump.where(F.col("source_file") == first)}, out_dir, various_artist(spark))
    ingest_catalog(spark, root, out_dir)
    return ingest_catalog(spark, root, out_dir)


# Hand-over files -------------------------------------------------------------


def export_artists_tsv(spark: SparkSession, root: str) -> DataFrame:
    """Write ``artist_id<TAB>name`` lines (raw names) and return them."""
    artists = ParsedDumps(spark, root, persist_releases=False).artists()
    lines = materialize(artists.select(tsv_line(artists, ["artist_id", "name"]).alias("line")))
    write_lines(lines, new_output_dir(spark, "export_artists_tsv"))
    return lines


def export_masters_tsv(spark: SparkSession, root: str) -> DataFrame:
    """Write ``master_id<TAB>main_release_id<TAB>artist_ids`` lines."""
    masters = ParsedDumps(spark, root, persist_releases=False).masters()
    lines = materialize(
        masters.select(tsv_line(masters, ["master_id", "main_release_id", "artist_ids"]).alias("line"))
    )
    write_lines(lines, new_output_dir(spark, "export_masters_tsv"))
    return lines


def export_releases_and_tracks_tsv(spark: SparkSession, root: str) -> DataFrame:
    """From one parse of the release dump, write the releases and tracks files."""
    p = ParsedDumps(spark, root)
    releases = p.releases()
    tracks = p.tracks()
    out = new_output_dir(spark, "export_releases_and_tracks_tsv")
    rel_lines = releases.select(
        F.lit("releases").alias("file"),
        tsv_line(releases, ["release_id", "master_id", "title", "artist_ids"]).alias("line"),
    )
    trk_lines = tracks.select(
        F.lit("tracks").alias("file"),
        tsv_line(tracks, ["release_id", "artist_ids", "title", "remixer_ids"]).alias("line"),
    )
    write_lines(rel_lines, f"{out}/releases")
    write_lines(trk_lines, f"{out}/tracks")
    malformed = p.release.where(~F.col("ok")).select("pos", "record")
    malformed.write.mode("errorifexists").parquet(f"{out}/malformed")
    return spark.read.text(f"{out}/releases").select(F.lit("releases").alias("file"), F.col("value").alias("line")).unionByName(
        spark.read.text(f"{out}/tracks").select(F.lit("tracks").alias("file"), F.col("value").alias("line"))
    )


# Name resolution ---------------------------------------------------------------


def _dictionary(spark: SparkSession, root: str) -> DataFrame:
    artists = ParsedDumps(spark, root, persist_releases=False).artists(with_pos=True)
    return resolve.name_dictionary(artists.withColumnRenamed("pos", "order"))


def lookup_key(spark: SparkSession, root: str) -> DataFrame:
    names = CatalogTables(spark, root).names()
    return names.select("line_no", "name", lookup_key_expr(F.col("name")).alias("key"))


def name_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return _dictionary(spark, root)


def resolve_artist_ids(spark: SparkSession, root: str) -> DataFrame:
    return resolve.resolve_artist_ids(CatalogTables(spark, root).names(), _dictionary(spark, root))


def unresolved_names(spark: SparkSession, root: str) -> DataFrame:
    return resolve.unresolved_names(CatalogTables(spark, root).names(), _dictionary(spark, root))


def resolution_stats(spark: SparkSession, root: str) -> DataFrame:
    return resolve.resolution_stats(CatalogTables(spark, root).names(), _dictionary(spark, root))


def resolve_names_job(
    spark: SparkSession, root: str, id_property: str = DEFAULT_ID_PROPERTY
) -> DataFrame:
    """Resolve the name list; write matches, misses and the miss rate."""
    names = CatalogTables(spark, root).names()
    dictionary = materialize(_dictionary(spark, root))
    out = new_output_dir(spark, "resolve_names_job")
    resolved = materialize(resolve.resolve_artist_ids(names, dictionary))
    write_report_tsv(resolved.select("artist_id", "name"), f"{out}/resolved", [id_property, "name"])
    missed = resolve.unresolved_names(names, dictionary)
    write_lines(missed.select(F.col("name").alias("line")), f"{out}/unresolved")
    resolve.resolution_stats(names, dictionary).write.mode("errorifexists").json(f"{out}/stats")
    return resolved


# Snapshots and history ---------------------------------------------------------


def _old_artists(t: CatalogTables) -> DataFrame:
    from vinylgraph.sources.tsv import parse_artist_lines

    parsed = parse_artist_lines(t.artist_lines()).where(
        F.col("artist_id").isNotNull() & (F.col("raw_name") != "")
    )
    return parsed.groupBy("artist_id").agg(F.max_by("raw_name", "line_no").alias("name"))


def merge_artist_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Merge the current artist dump into the previous artists by id."""
    t = CatalogTables(spark, root)
    new = xml_dump.artists_from_parsed(xml_dump.parse_records(t.artist_dump(), "artist"))
    new_latest = new.groupBy("artist_id").agg(F.max_by("name", "pos").alias("name"))
    merged = snapshots.merge_artist_snapshot(_old_artists(t), new_latest)
    return _commit_snapshot(spark, merged, "artist_snapshot")


def upsert_release_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Merge the current release dump into the previous releases by id."""
    t = CatalogTables(spark, root)
    new = ParsedDumps(spark, root, persist_releases=False).latest_releases()
    merged = snapshots.upsert_release_snapshot(t.latest_releases(), new)
    return _commit_snapshot(spark, merged, "release_snapshot")


def _commit_snapshot(spark: SparkSession, merged: DataFrame, table: str) -> DataFrame:
    """Write a merged snapshot atomically and return the stored table."""
    from vinylgraph.plans.commits import read_committed

    out = new_output_dir(spark, table)
    commit_table(spark, merged, out, table)
    return read_committed(spark, out, table)


def catalog_change_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows per entity and change kind between the two months."""
    t = CatalogTables(spark, root)
    artist_new = xml_dump.artists_from_parsed(xml_dump.parse_records(t.artist_dump(), "artist"))
    artists = snapshots.merge_artist_snapshot(
        _old_artists(t), artist_new.groupBy("artist_id").agg(F.max_by("name", "pos").alias("name"))
    )
    releases = snapshots.upsert_release_snapshot(
        t.latest_releases(), ParsedDumps(spark, root, persist_releases=False).latest_releases()
    )
    return snapshots.change_counts("artist", artists).unionByName(
        snapshots.change_counts("release", releases)
    )


def release_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history of releases across both months, stored atomically."""
    t = CatalogTables(spark, root)
    current = ParsedDumps(spark, root, persist_releases=False).releases(with_arrival=True)
    history = snapshots.release_history(t.latest_releases(), current)
    return _commit_snapshot(spark, history, "release_history")


# Dump profiling ----------------------------------------------------------------


def duplicate_dump_records(spark: SparkSession, root: str) -> DataFrame:
    """Groups of byte-identical records within each dump."""
    t = CatalogTables(spark, root)
    out = None
    for kind, dump in (("artist", t.artist_dump()), ("master", t.master_dump()), ("release", t.release_dump())):
        groups = (
            dump.groupBy(F.xxhash64("record").alias("_h"), "record")
            .agg(F.min("pos").alias("first_pos"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select(F.lit(kind).alias("dump"), "first_pos", "copies")
        )
        out = groups if out is None else out.unionByName(groups)
    return out


def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    """References to artists, masters or releases the dumps lack."""
    p = ParsedDumps(spark, root)
    artist_ids = p.artists().select(F.col("artist_id").alias("id")).distinct()
    master_ids = p.masters().select(F.col("master_id").alias("id")).distinct()
    release_ids = p.releases().select(F.col("release_id").alias("id")).distinct()
    releases = p.releases()
    tracks = p.tracks()
    refs = [
        ("release_artist", releases.select(F.explode("artist_ids").alias("id")), artist_ids),
        ("track_artist", tracks.select(F.explode("artist_ids").alias("id")), artist_ids),
        ("track_remixer", tracks.select(F.explode("remixer_ids").alias("id")), artist_ids),
        ("release_master", releases.where(F.col("master_id").isNotNull()).select(F.col("master_id").alias("id")), master_ids),
        ("main_release", p.masters().select(F.col("main_release_id").alias("id")), release_ids),
    ]
    out = None
    for kind, ids, known in refs:
        missing = (
            ids.join(known, "id", "left_anti")
            .groupBy(F.col("id").alias("referenced_id"))
            .agg(F.count(F.lit(1)).alias("references"))
            .select(F.lit(kind).alias("kind"), "referenced_id", "references")
        )
        out = missing if out is None else out.unionByName(missing)
    return out


def tracklist_sizes_by_release(spark: SparkSession, root: str) -> DataFrame:
    """Tracks, remixed tracks, distinct performers and inheriting tracks per release."""
    p = ParsedDumps(spark, root, persist_releases=False)
    return _tracklist_sizes(p)


def _tracklist_sizes(p: ParsedDumps) -> DataFrame:
    latest = p.latest_releases().select("release_id", "pos")
    tracks = p.tracks().join(latest.select("pos"), "pos", "left_semi")
    per_release = tracks.groupBy("release_id").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.count_if(F.size("remixer_ids") > 0).alias("remixed"),
        F.size(F.array_distinct(F.flatten(F.collect_list("artist_ids")))).cast("bigint").alias("performers"),
        F.count_if(~F.col("own_artists")).alias("inherited"),
    )
    return latest.select("release_id").join(per_release, "release_id", "left").select(
        "release_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("tracks", "remixed", "performers", "inherited")],
    )


def master_main_release_check(spark: SparkSession, root: str) -> DataFrame:
    """Declared main release versus the lowest-id release of each master."""
    t = CatalogTables(spark, root)
    parsed = xml_dump.masters_from_parsed(xml_dump.parse_records(t.master_dump(), "master"))
    masters = parsed.groupBy("master_id").agg(F.max_by("main_release_id", "pos").alias("main_release_id"))
    releases = ParsedDumps(spark, root, persist_releases=False).releases()
    editions = (
        releases.where(F.col("master_id").isNotNull())
        .select("master_id", "release_id")
        .distinct()
        .groupBy("master_id")
        .agg(F.min("release_id").alias("oldest_release_id"), F.count(F.lit(1)).alias("editions"))
    )
    return masters.join(editions, "master_id", "left").select(
        "master_id",
        "main_release_id",
        "oldest_release_id",
        F.coalesce("editions", F.lit(0)).alias("editions"),
        F.coalesce(F.col("main_release_id") == F.col("oldest_release_id"), F.lit(False)).alias("agrees"),
    )


# Typed chain without the hand-over files ----------------------------------------


def dump_tracks_numbered(p: ParsedDumps) -> DataFrame:
    """Tracks of the latest release versions, numbered in (pos, position) order.

    Tracks with no artist, or with an empty title and no remixer, are
    dropped before numbering.
    """
    tracks = p.latest_tracks().where(
        (F.size("artist_ids") > 0) & ((F.col("title") != "") | (F.size("remixer_ids") > 0))
    )
    numbered = number_rows(tracks, "pos", "track_id", then_by=("position",))
    return numbered.select(
        "track_id", F.array("release_id").alias("release_ids"), "artist_ids", "title", "remixer_ids"
    )


def dedup_dump_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicate the dump's tracks directly and store the result."""
    p = ParsedDumps(spark, root)
    merged = dedup_tracks(dump_tracks_numbered(p))
    out = new_output_dir(spark, "dedup_dump_tracks")
    commit_table(spark, merged, out, "tracks")
    from vinylgraph.plans.commits import read_committed

    return read_committed(spark, out, "tracks")


def dump_subgraph(spark: SparkSession, root: str) -> Subgraph:
    """The favourite subgraph of the current dumps."""
    p = ParsedDumps(spark, root)
    artists = p.artists().select("artist_id", display_name_expr(F.col("name")).alias("name")).distinct()
    releases = p.latest_releases().where(F.size("artist_ids") > 0).select(
        "release_id", "master_id", "title", "artist_ids"
    )
    tracks = materialize(dedup_tracks(dump_tracks_numbered(p)))
    names = CatalogTables(spark, root).names()
    return build_subgraph(artists, releases, tracks, names)


def dump_to_graph_bundle(
    spark: SparkSession, root: str, id_property: str = DEFAULT_ID_PROPERTY
) -> DataFrame:
    """From the dumps and the name list straight to the import bundle."""
    sub = dump_subgraph(spark, root)
    bodies = bundle_bodies(sub.artist_nodes, sub.tracklist_nodes, sub.track_nodes, sub.edges.all())
    write_bundle(spark, bodies, new_output_dir(spark, "dump_to_graph_bundle"), id_property)
    return bundle_lines(spark, bodies, id_property)


def favorite_graph_delta(spark: SparkSession, root: str) -> DataFrame:
    """Changes of the favourite subgraph from the previous extraction to the current dumps."""
    keyed = []
    for sub in (favorite_subgraph_of_files(spark, root), dump_subgraph(spark, root)):
        nodes = materialize(keyed_nodes(sub.artist_nodes, sub.tracklist_nodes, sub.track_nodes))
        keyed += [nodes, keyed_edges(sub.edges.all(), nodes)]
    return graph_delta(*keyed)


# Learned name resolution ---------------------------------------------------------


def _matcher_artists(spark: SparkSession, root: str) -> DataFrame:
    """artist_id, raw_name of the artist dump, materialized for training and lookup."""
    p = ParsedDumps(spark, root, persist_releases=False)
    return materialize(p.artists().select("artist_id", F.col("name").alias("raw_name")))


def learned_name_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Resolve the listed names with a matcher trained on the artist dump.

    One row per listed name: line_no, name, artist_id, artist_name (display
    form) and score; the artist columns are NULL when no candidate scores
    high enough.
    """
    from vinylgraph.operators.name_matching import train_matcher

    artists = _matcher_artists(spark, root)
    matcher = train_matcher(artists)
    names = CatalogTables(spark, root).names().select(F.col("line_no").alias("qid"), "name")
    resolved = matcher.resolve(names)
    return names.join(resolved, "qid", "left").select(
        F.col("qid").alias("line_no"), "name", "artist_id", "artist_name", "score"
    )


def learned_name_resolution_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Held-out top-1 accuracy of the matcher per kind of typed variant."""
    from vinylgraph.operators.name_matching import held_out_accuracy, train_matcher

    artists = _matcher_artists(spark, root)
    return held_out_accuracy(train_matcher(artists), artists)


# Learned master assignment --------------------------------------------------------


def _master_inputs(spark: SparkSession, root: str):
    from vinylgraph.operators import master_matching as mm

    p = ParsedDumps(spark, root)
    latest = p.latest_releases()
    tracks = p.latest_tracks().select("release_id", "title")
    profiles = materialize(mm.release_profiles(latest, tracks))
    pairs = materialize(mm.similar_pairs(profiles))
    return profiles, pairs


def learned_master_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Propose masters for the latest releases that have none.

    One row per such release: release_id, title, proposed_master_id and
    score (NULL when no edition with a master is close enough).
    """
    from vinylgraph.operators import master_matching as mm

    profiles, pairs = _master_inputs(spark, root)
    matcher = mm.train_master_matcher(pairs, profiles)
    known = profiles.where(F.col("master_id").isNotNull())
    wanted = profiles.where(F.col("master_id").isNull()).select("release_id")
    proposed = matcher.propose(pairs, known, wanted)
    titles = ParsedDumps(spark, root, persist_releases=False).latest_releases().select("release_id", "title")
    return (
        wanted.join(titles, "release_id")
        .join(proposed, "release_id", "left")
        .select("release_id", "title", F.col("master_id").alias("proposed_master_id"), "score")
    )


def learned_master_assignment_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accuracy of the master matcher (see ``master_matching``)."""
    from vinylgraph.operators import master_matching as mm

    profiles, pairs = _master_inputs(spark, root)
    matcher = mm.train_master_matcher(pairs, profiles)
    return mm.held_out_accuracy(matcher, pairs, profiles)

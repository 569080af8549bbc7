"""Ingest of dump records into tables, file by file and restartable.

A dump arrives as several files. The records of the files that are not finished
yet are parsed once, and all tables made from them are written to new folders.
One small commit record then names these files, folders and row counts. It
appears in one step, so a stopped run leaves a group of files either finished or
untouched, and a restart only looks at the others. A table is the union of the
folders that commit records name. Rows are counted while they are written.
"""

from __future__ import annotations

import uuid
from itertools import batched

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vinylgraph.runtime import materialize
from vinylgraph.sources import xml_dump

COMMIT = "dump string, attempt string, files array<string>, tables map<string, bigint>"
TABLES = ["artists", "masters", "releases", "raw_tracks", "malformed"]


def slim(parsed: DataFrame) -> DataFrame:
    """Parsed records without their text, which only bad ones keep."""
    return parsed.withColumn("record", F.when(~F.col("ok"), F.col("record"))).withColumn("x", F.col("x").dropFields(xml_dump.CORRUPT))


def extracted(kind: str, parsed: DataFrame) -> dict[str, DataFrame]:
    """The tables made from the parsed records of a dump, by name."""
    bad = parsed.where(~F.col("ok")).select(F.lit(kind).alias("dump"), "pos", "record")
    if kind == "artist":
        return {"artists": xml_dump.artists_from_parsed(parsed).select("artist_id", "name"), "malformed": bad}
    if kind == "master":
        return {"masters": xml_dump.masters_from_parsed(parsed).drop("pos"), "malformed": bad}
    return {
        "releases": xml_dump.releases_from_parsed(parsed).select("release_id", "master_id", "title", "artist_ids"),
        "raw_tracks": xml_dump.tracks_from_parsed(parsed).drop("own_artists"), "malformed": bad,
    }


def commits(spark: SparkSession, folder: str) -> list:
    """All commit records under ``folder``: one for each finished group of files."""
    try:
        return spark.read.schema(COMMIT).json(f"{folder}/_commits/*").collect()
    except AnalysisException:  # nothing is committed yet
        return []


def _commit(spark: SparkSession, folder: str, dump: str, files: list[str], tables: dict[str, DataFrame]) -> None:
    attempt, rows = uuid.uuid4().hex, {}
    for name, table in tables.items():
        seen = Observation()
        table.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(f"{folder}/{name}/{attempt}")
        rows[name] = seen.get["rows"]
    spark.createDataFrame([(dump, attempt, files, rows)], COMMIT).coalesce(1).write.json(f"{folder}/_commits/{attempt}")


def ingest(spark: SparkSession, dumps: dict[str, DataFrame], folder: str, extra_artists: DataFrame, files_at_once: int | None = None) -> DataFrame:
    """Add the records of all unfinished files of the dumps to the tables under ``folder``.

    ``dumps`` has the records by kind (artist, master, release). ``extra_artists`` go into the artists table once. With
    ``files_at_once``, so many files are committed together, otherwise all of a dump; a stopped run loses no more than
    those. Returns ``table, rows`` for each table as it is then.
    """
    done = {(c["dump"], file) for c in commits(spark, folder) for file in c["files"]}
    if ("extra", "") not in done:
        _commit(spark, folder, "extra", [""], {"artists": extra_artists})
    for kind, dump in dumps.items():
        files = [row[0] for row in dump.select("source_file").distinct().orderBy("source_file").collect()]
        pending = [file for file in files if (kind, file) not in done]
        for some in batched(pending, files_at_once or max(len(pending), 1)):
            records = dump if len(some) == len(files) else dump.where(F.col("source_file").isin(*some))
            parsed = materialize(slim(xml_dump.parse_records(records, kind)))
            _commit(spark, folder, kind, list(some), extracted(kind, parsed))
    totals = dict.fromkeys(TABLES, 0)
    for record in commits(spark, folder):
        for name, rows in record["tables"].items():
            totals[name] += rows
    return spark.createDataFrame(list(totals.items()), "table string, rows bigint")


def read_ingested(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table as far as its files are finished."""
    return spark.read.parquet(*(f"{folder}/{table}/{c['attempt']}" for c in commits(spark, folder) if table in c["tables"]))

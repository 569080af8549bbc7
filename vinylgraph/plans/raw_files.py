"""From the files as they are delivered to the tables that all other jobs read.

The current month arrives as XML dump files, each with all its records under one
root element; the previous extraction as tab-separated text files. A dump or an
extraction may consist of several files, which are taken in the order of their
names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vinylgraph.sources.text_files import read_numbered_lines
from vinylgraph.sources.xml_files import read_xml_records

#: Bits of a position that count within a file; those above number the file.
WITHIN_FILE = 42

Paths = str | list[str]


def read_dump_files(spark: SparkSession, files: dict[str, Paths], line_end: str = "\n") -> DataFrame:
    """One row per record of the dump files of each kind: ``dump``, ``source_file``, ``position`` and ``record``.

    ``files`` has the paths by kind (``artist``, ``master``, ``release``); ``line_end`` is that of ``read_xml_records``.
    """
    return reduce(DataFrame.unionByName, (read_xml_records(spark, paths, line_end).withColumn("dump", F.lit(kind)) for kind, paths in files.items()))


def read_extraction_files(spark: SparkSession, files: dict[str, Paths]) -> DataFrame:
    """One row per line of the extraction's files: ``file``, ``source_file``, ``line_no`` and ``line``.

    ``files`` has the paths by table (``artist_lines``, ``release_lines``, ``track_lines``).
    """
    return reduce(DataFrame.unionByName, (read_numbered_lines(spark, paths).withColumn("file", F.lit(name)) for name, paths in files.items()))


def _through_all_files(rows: DataFrame, position: str) -> DataFrame:
    """Make positions within files unique and ascending through all of them."""
    files = rows.select("source_file").distinct().withColumn("number", F.row_number().over(Window.orderBy("source_file")) - 1)
    whole = F.shiftleft(F.col("number").cast("long"), WITHIN_FILE) + F.col(position)
    return rows.join(F.broadcast(files), "source_file").withColumn(position, whole).drop("number")  # one row per file


def import_files(spark: SparkSession, dumps: dict[str, Paths], extraction: dict[str, Paths], folder: str, line_end: str = "\n") -> None:
    """Write the raw tables of a catalogue folder from the delivered files.

    Each kind of ``dumps`` becomes ``{folder}/{kind}_dump.parquet``, each table of ``extraction`` ``{folder}/{table}.parquet``.
    When a release record landed is not known from its file, so its ``fetched_at`` is NULL. Existing tables are an error.
    """
    for kind, paths in dumps.items():
        records = _through_all_files(read_xml_records(spark, paths, line_end), "position").withColumnRenamed("position", "pos")
        if kind == "release":
            records = records.withColumn("fetched_at", F.lit(None).cast("timestamp"))
        records.write.parquet(f"{folder.rstrip('/')}/{kind}_dump.parquet")
    for table, paths in extraction.items():
        _through_all_files(read_numbered_lines(spark, paths), "line_no").write.parquet(f"{folder.rstrip('/')}/{table}.parquet")

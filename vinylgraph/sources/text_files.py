"""Text files as numbered lines.

Spark reads a large file in several tasks, each from some byte on, and returns
every line exactly once, whatever its line end is and wherever the file is cut.
What it doesn't return is a line's number. Rows of one task keep the file's
order, so the number follows from the cut that a line was read from, its place
there, and the number of lines before that cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vinylgraph.runtime import materialize


def read_cut_lines(spark: SparkSession, paths: str | list[str], line_end: str | None = None) -> DataFrame:
    """``line`` with ``file`` (its path), ``source_file`` (its name), ``cut`` (where the task's part of the file begins) and ``place``.

    ``place`` ascends in file order within a cut. Lines end at LF, CR or CR LF, or only at ``line_end`` if it is given.
    """
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))  # Spark reports it as part of a URI
    reader = spark.read.option("lineSep", line_end) if line_end else spark.read
    return reader.text(paths).select(
        F.col("_metadata.file_path").alias("file"), name.alias("source_file"),
        F.col("_metadata.file_block_start").alias("cut"), F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"),
    )


def read_numbered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every line of the files: ``source_file``, ``line_no`` from 0 in file order without gaps, and ``line``.

    A line is returned without its line end (LF, CR or CR LF) and otherwise unchanged; blank lines count, and nothing
    follows the last line end. The lines are stored before they are counted, because another scan may cut the files
    elsewhere. They are not sorted or shuffled: only a table with one row per cut is.
    """
    lines = materialize(read_cut_lines(spark, paths))
    cuts = lines.groupBy("file", "cut").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("file").orderBy("cut")) - F.col("n")
    cuts = cuts.select("file", "cut", (before - F.col("first")).alias("shift"))
    return lines.join(F.broadcast(cuts), ["file", "cut"]).select("source_file", (F.col("place") + F.col("shift")).alias("line_no"), "line")

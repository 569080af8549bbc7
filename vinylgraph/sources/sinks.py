"""Writers of the flat hand-over formats.

Flat files are headerless UTF-8 text: tabs between fields, commas inside
id lists, no quoting and no escaping. A tab, CR or LF inside a text value
is written as one space so that every line keeps its field count. Lines
are built as one string column and written with the text writer, which
neither quotes nor trims; the CSV writer would quote empty strings.

Every writer writes a folder of part files in parallel and never passes
the table through a single task unless asked to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vinylgraph.functions.ids import join_ids
from vinylgraph.functions.text import flatten_line_breaks


def field_text(df: DataFrame, name: str) -> Column:
    """One field as text: id lists comma-joined, NULL as '', text flattened."""
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, T.ArrayType):
        return join_ids(col)
    if isinstance(dtype, T.StringType):
        return F.coalesce(flatten_line_breaks(col), F.lit(""))
    return F.coalesce(col.cast("string"), F.lit(""))


def tsv_line(df: DataFrame, columns: list[str]) -> Column:
    """The flat line of a row: the given columns joined by tabs."""
    return F.concat_ws("\t", *[field_text(df, c) for c in columns])


def with_tsv_line(df: DataFrame, columns: list[str], out: str = "line") -> DataFrame:
    return df.withColumn(out, tsv_line(df, columns))


def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row as a folder of part files."""
    lines.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)


def write_flat_tsv(df: DataFrame, columns: list[str], path: str) -> None:
    """Write ``df`` as a headerless tab-separated folder."""
    write_lines(df.select(tsv_line(df, columns).alias("line")), path)


def write_report_tsv(df: DataFrame, path: str, header: list[str]) -> None:
    """Tab-separated report with a header row and CSV quoting where needed.

    Columns are renamed to ``header`` for the header line.
    """
    renamed = df.toDF(*header)
    (
        renamed.write.mode("errorifexists")
        .option("sep", "\t")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .csv(path)
    )


def write_with_header(
    spark: SparkSession, lines: DataFrame, header: str, path: str, single_file: bool = False
) -> None:
    """Write a header line followed by ``lines``.

    By default the header is its own part (``{path}/header``) and the lines
    are written in parallel under ``{path}/lines``; importers take the
    header part first and then the line parts. With ``single_file`` the
    header and lines are written as one file, the header ranked first;
    that funnels the whole file through one task and is meant for small
    outputs only.
    """
    head = spark.createDataFrame([(header,)], "line string")
    if single_file:
        ranked = head.select(F.lit(0).alias("_rank"), "line").unionByName(
            lines.select(F.lit(1).alias("_rank"), "line")
        )
        (
            ranked.repartition(1)
            .sortWithinPartitions("_rank")
            .select(F.col("line").alias("value"))
            .write.mode("errorifexists")
            .text(path)
        )
        return
    write_lines(head, f"{path}/header")
    write_lines(lines.select("line"), f"{path}/lines")

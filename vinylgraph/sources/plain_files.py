"""Plain single files in a folder that the caller names.

Other programs expect one file with a header on top, not a folder of parts.
Spark writes the lines of each file through one last task, which passes them on
without keeping them, into a staging folder beside the target. Only when all
files are complete do they take the place of older ones of the same name, so a
run that stops leaves the old files as they were.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinylgraph.runtime import materialize


def _with_first_line(lines: DataFrame, first: str) -> DataFrame:
    """The lines as one partition behind ``first``."""

    def pass_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"value": [first]})
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0)], ["value"])

    return lines.coalesce(1).mapInArrow(pass_on, "value string")


def _move(spark: SparkSession, moves: list[tuple[str, str]]) -> None:
    """Move files within one file system; each replaces a file of the new name in one step."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    replace = spark._sc._gateway.new_array(hadoop.Options.Rename, 1)
    replace[0] = hadoop.Options.Rename.OVERWRITE
    for source, target in moves:
        source, target = hadoop.Path(source), hadoop.Path(target)
        store = target.getFileSystem(spark._jsc.hadoopConfiguration())
        context = hadoop.FileContext.getFileContext(store.makeQualified(target).toUri(), spark._jsc.hadoopConfiguration())
        context.rename(store.makeQualified(source), store.makeQualified(target), replace)


def write_plain_files(spark: SparkSession, folder: str, files: dict[str, tuple[str, DataFrame]]) -> None:
    """Write ``{folder}/{name}`` for every ``name: (first line, lines)``; ``lines`` has one text column.

    The lines follow in any order. Files of these names are replaced; others in the folder are left alone.
    """
    folder = folder.rstrip("/")
    staging = f"{folder}/_staging-{uuid.uuid4().hex}"
    for number, (first, lines) in enumerate(files.values()):
        # Made by many tasks and joined by one, which reads least when they are packed well.
        ready = materialize(lines.select(F.col(lines.columns[0]).alias("value")), compression="zstd")
        _with_first_line(ready, first).write.text(f"{staging}/{number}")
    path = spark._jvm.org.apache.hadoop.fs.Path(staging)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    parts = [store.globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{staging}/{number}/part-*"))[0].getPath().toString() for number in range(len(files))]
    _move(spark, [(part, f"{folder}/{name}") for part, name in zip(parts, files, strict=True)])
    store.delete(path, True)

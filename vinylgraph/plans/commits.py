"""Restartable table outputs with atomic commits.

Each output table is written to a fresh attempt folder
``{root}/{table}/attempt-{id}``; only after the write succeeded is a
one-line commit record written to ``{root}/_commits/{table}/{id}``. A
table is committed when a commit record's data file exists: Spark's file
committer moves that file into place only when its write job succeeds,
so a stopped run leaves either no record or a complete one. Readers
follow the record, so partial attempts are never visible; a restarted run
skips committed tables and writes the others again to new attempt
folders. Nothing is deleted: stale attempts from stopped runs stay behind
unreferenced for the operator to clean up.

Existence checks use Spark's own readers, so the scheme works on any
file system Spark can read and write.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

COMMIT_SCHEMA = "table string, attempt string, rows bigint"


def committed(spark: SparkSession, root: str, table: str) -> dict | None:
    """The commit record of ``table`` under ``root``, or None."""
    try:
        recs = spark.read.schema(COMMIT_SCHEMA).json(f"{root}/_commits/{table}/*").collect()
    except AnalysisException:
        return None
    if not recs:
        return None
    first = min(recs, key=lambda r: r["attempt"])
    return first.asDict()


def commit_table(
    spark: SparkSession, df: DataFrame, root: str, table: str, fmt: str = "parquet"
) -> dict:
    """Write ``df`` as ``table`` unless already committed; return its record.

    The row count is read back from the written attempt; for Parquet it
    comes from the file footers, without reading any column.
    """
    done = committed(spark, root, table)
    if done is not None:
        return done
    attempt = uuid.uuid4().hex[:16]
    path = f"{root}/{table}/attempt-{attempt}"
    df.write.mode("errorifexists").format(fmt).save(path)
    rows = spark.read.format(fmt).load(path).count()
    record = {"table": table, "attempt": attempt, "rows": int(rows)}
    spark.createDataFrame([record], COMMIT_SCHEMA).coalesce(1).write.mode("errorifexists").json(
        f"{root}/_commits/{table}/{attempt}"
    )
    return record


def read_committed(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read the committed attempt of ``table``."""
    rec = committed(spark, root, table)
    if rec is None:
        raise FileNotFoundError(f"table {table} has no commit under {root}")
    return spark.read.format(fmt).load(f"{root}/{table}/attempt-{rec['attempt']}")

"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vinylgraph.runtime import new_output_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the table to the shared folder and read it back.

    Later steps read only the columns they need, Spark knows the table's
    size when it plans a join, and a lost executor costs no recomputation.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

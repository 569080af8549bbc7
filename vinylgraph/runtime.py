"""Session-level helpers: table locations, shared work folders, materialization.

Jobs write intermediate and final tables under the shared folder the
cluster names in ``spark.checkpoint.dir``. On a local session without that
setting (tests, a laptop) a private temporary folder is created and set as
the checkpoint directory; on a cluster the setting is required, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_SCAN_PARTITIONS_KEY = "spark.vinylgraph.scan.partitions"


def read_table(spark: SparkSession, root: str, name: str, cpu_heavy: bool = False) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``{root}/{name}.parquet``.

    ``cpu_heavy`` marks tables whose rows are expensive to process (XML
    records). They are dealt out to as many partitions as the session
    setting ``spark.vinylgraph.scan.partitions`` says; unset, they stay as the
    Parquet reader splits them, which suits files of many row groups.
    """
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    partitions = spark.conf.get(_SCAN_PARTITIONS_KEY, None) if cpu_heavy else None
    return df.repartition(int(partitions)) if partitions else df


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared work folder of this session.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint directory set on
    the context). Only a local session without one gets a fresh temporary
    folder, which is then also used as its checkpoint directory.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} must name a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="vinylgraph-")
    spark.conf.set(_CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    return f"{shared_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Keep a table that several later steps read.

    The table is written to the shared work folder as Parquet and read back: it survives the loss of any executor, its
    plan becomes a plain scan, later steps read only the columns they use, and Spark knows its size when it plans joins.
    ``compression`` is one of Parquet's codecs, by default the session's.
    """
    path = new_output_dir(df.sparkSession, "tables")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Used by iterative jobs whose plans would otherwise grow each round.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)

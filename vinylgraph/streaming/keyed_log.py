"""A keyed table kept by a streaming job as a log of per-batch changes.

Spark's built-in sinks append; a table that is updated by key (the latest
version of each release, the merged track of each identity) is kept here
as a log: every micro-batch commits the rows it changed, tagged with its
batch id, and the current table is the newest row of each key across the
log. Rows may carry a ``_deleted`` flag; a key whose newest row is deleted
is absent from the current table.

Exactly once: each batch is written with ``plans.commits.commit_table``
under the name ``batch_id=N``. A batch replayed after a restart finds its
commit and writes nothing, so no row is ever doubled; a batch stopped
half-way left no commit and is written again in full.

Reading the current table is one aggregation keyed by the table key
(``max_by``, combined map-side). ``compact`` writes the current table as a
new base so that later reads start from it rather than from the first
batch; the streaming jobs call it every ``compact_every`` batches.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vinylgraph.plans.commits import COMMIT_SCHEMA, commit_table

BATCH = "_batch"
DELETED = "_deleted"


class KeyedLog:
    """The change log of one keyed table under ``root``.

    ``keys`` are the key columns. ``order`` ranks two rows of one key; the
    greater wins. It defaults to the batch id (the later batch wins); a job
    whose rows carry their own version order (arrival time) passes that.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: list[str],
        order: Column | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.order = order if order is not None else F.col(BATCH)

    # Commits ----------------------------------------------------------------

    def _records(self) -> list[dict]:
        """One commit record per committed batch or base (a few per batch)."""
        try:
            recs = self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/_commits/*/*").collect()
        except AnalysisException:
            return []
        first: dict[str, dict] = {}
        for r in recs:
            if r["table"] not in first or r["attempt"] < first[r["table"]]["attempt"]:
                first[r["table"]] = r.asDict()
        return list(first.values())

    @staticmethod
    def _batch_of(table: str) -> int:
        return int(table.split("=", 1)[1])

    def committed_batches(self) -> dict[int, int]:
        """Batch id -> rows committed, for every committed batch."""
        return {
            self._batch_of(r["table"]): r["rows"]
            for r in self._records()
            if r["table"].startswith("batch_id=")
        }

    def is_committed(self, batch_id: int) -> bool:
        return batch_id in self.committed_batches()

    def commit_batch(self, rows: DataFrame, batch_id: int) -> bool:
        """Commit the changed rows of ``batch_id``; False if already there."""
        if self.is_committed(batch_id):
            return False
        if DELETED not in rows.columns:
            rows = rows.withColumn(DELETED, F.lit(False))
        tagged = rows.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        commit_table(self.spark, tagged, self.root, f"batch_id={batch_id}")
        return True

    # Reads ------------------------------------------------------------------

    def _paths(self, before: int | None) -> list[str]:
        recs = self._records()
        bases = [
            r for r in recs
            if r["table"].startswith("base=")
            and (before is None or self._batch_of(r["table"]) < before)
        ]
        base_upto = -1
        paths = []
        if bases:
            base = max(bases, key=lambda r: self._batch_of(r["table"]))
            base_upto = self._batch_of(base["table"])
            paths.append(f"{self.root}/{base['table']}/attempt-{base['attempt']}")
        for r in recs:
            if not r["table"].startswith("batch_id="):
                continue
            b = self._batch_of(r["table"])
            if b > base_upto and (before is None or b < before):
                paths.append(f"{self.root}/{r['table']}/attempt-{r['attempt']}")
        return paths

    def current(self, like: DataFrame, before: int | None = None) -> DataFrame:
        """The current table: newest row per key, deleted keys dropped.

        ``like`` gives the schema of the value rows (the keys plus value
        columns) for the case that nothing is committed yet. ``before``
        limits the view to batches with smaller ids, as seen by that batch.
        """
        paths = self._paths(before)
        values = [c for c in like.columns if c not in self.keys and c not in (BATCH, DELETED)]
        if not paths:
            return like.limit(0).select(*self.keys, *values)
        log = self.spark.read.parquet(*paths)
        best = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values, DELETED), self.order).alias("_v")
        )
        return best.where(~F.col(f"_v.{DELETED}")).select(
            *self.keys, *[F.col(f"_v.{c}").alias(c) for c in values]
        )

    def compact(self, like: DataFrame, upto: int) -> None:
        """Write the table as of batch ``upto`` (inclusive) as a new base."""
        name = f"base={upto}"
        if any(r["table"] == name for r in self._records()):
            return
        table = self.current(like, before=upto + 1).withColumn(DELETED, F.lit(False))
        commit_table(self.spark, table.withColumn(BATCH, F.lit(upto).cast("bigint")), self.root, name)

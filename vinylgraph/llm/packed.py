"""Rows that carry whole arrays, for shuffles of many small numbers."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def schema(columns: int) -> str:
    """The schema of packed rows."""
    return "shard int, " + ", ".join(f"c{k} binary" for k in range(columns))


def packed(shards: np.ndarray, *arrays: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row for each shard with its part of each array; shards must ascend."""
    edges = np.flatnonzero(np.diff(shards, prepend=-1))
    for a, b in zip(edges, [*edges[1:], len(shards)], strict=False):
        yield pa.RecordBatch.from_arrays(
            [pa.array([int(shards[a])], pa.int32()), *(pa.array([x[a:b].tobytes()], pa.binary()) for x in arrays)],
            ["shard", *(f"c{k}" for k in range(len(arrays)))],
        )


def by_shard(rows: DataFrame) -> DataFrame:
    """Bring the rows of a shard together, one after the other."""
    return rows.repartition("shard").sortWithinPartitions("shard")


def unpacked(batches: Iterator[pa.RecordBatch], *kinds: np.dtype) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Each shard's arrays, put together again."""
    rows = ((b.column(0)[i].as_py(), [b.column(k + 1)[i].as_buffer() for k in range(len(kinds))]) for b in batches for i in range(b.num_rows))
    for shard, parts in groupby(rows, lambda row: row[0]):
        columns = zip(*(part for _, part in parts), strict=True)
        yield shard, [np.concatenate([np.frombuffer(x, kind) for x in column]) for column, kind in zip(columns, kinds, strict=True)]

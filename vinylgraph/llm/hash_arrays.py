"""Large lookup tables as sorted hash arrays that workers map into memory.

A table is cut by the leading bits of its 64-bit keys into shards, one file
each: the number of rows, the keys in ascending order, then each value column
as unsigned 32-bit numbers. Mapped files take no memory of their own, and all
workers of a machine share the pages they touch.
"""

from __future__ import annotations

import uuid

import numpy as np

from vinylgraph.llm.shared_files import map_bytes, write_arrays


def shard_of(keys: np.ndarray, bits: int) -> np.ndarray:
    """Number of the shard that each key belongs to."""
    return (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)


def write_shard(folder: str, name: str, keys: np.ndarray, *columns: np.ndarray) -> str:
    """Write one shard, keys ascending, under a name of its own; returns the path."""
    path = f"{folder}/{name}-{uuid.uuid4().hex}.shard"
    write_arrays(path, [np.array([len(keys)], np.int64), keys.astype(np.uint64), *(c.astype(np.uint32) for c in columns)])
    return path


class HashArrays:
    """A table of ``paths`` by shard number; shards may be missing."""

    def __init__(self, paths: dict[int, str], bits: int, columns: int):
        self.paths, self.bits, self.columns = paths, bits, columns
        self.open: dict[int, tuple[np.ndarray, list[np.ndarray]]] = {}

    def _shard(self, number: int) -> tuple[np.ndarray, list[np.ndarray]]:
        if number not in self.open:
            data = map_bytes(self.paths[number])
            size = int(data[:8].view(np.int64)[0])
            values = data[8 + 8 * size :].view(np.uint32).reshape(self.columns, size)
            self.open[number] = data[8 : 8 + 8 * size].view(np.uint64), list(values)
        return self.open[number]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Values of each key, a row per column; 0 for keys that the table lacks.

        The keys must be in ascending order, so that the files are read from
        front to back.
        """
        out = np.zeros((self.columns, len(keys)), np.int64)
        edges = np.searchsorted(shard_of(keys, self.bits), np.arange((1 << self.bits) + 1))
        for number in np.flatnonzero(np.diff(edges)).tolist():
            if number not in self.paths:
                continue
            known, values = self._shard(number)
            part = keys[edges[number] : edges[number + 1]]
            at = np.minimum(np.searchsorted(known, part), len(known) - 1)
            hit = known[at] == part
            for k, column in enumerate(values):
                out[k, edges[number] : edges[number + 1]] = np.where(hit, column[at], 0)
        return out

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Whether the table has each key; keys in ascending order."""
        out = np.zeros(len(keys), bool)
        edges = np.searchsorted(shard_of(keys, self.bits), np.arange((1 << self.bits) + 1))
        for number in np.flatnonzero(np.diff(edges)).tolist():
            if number in self.paths:
                known, _ = self._shard(number)
                part = keys[edges[number] : edges[number + 1]]
                out[edges[number] : edges[number + 1]] = known[np.minimum(np.searchsorted(known, part), len(known) - 1)] == part
        return out

    def rows(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All rows with one of the keys: the position of the key among ``keys``, and the values, a row per column.

        The keys must be in ascending order; the table may have several rows for a key.
        """
        which, found = [np.zeros(0, np.int64)], [np.zeros((self.columns, 0), np.int64)]
        edges = np.searchsorted(shard_of(keys, self.bits), np.arange((1 << self.bits) + 1))
        for number in np.flatnonzero(np.diff(edges)).tolist():
            if number in self.paths:
                known, values = self._shard(number)
                part = keys[edges[number] : edges[number + 1]]
                low, high = (np.searchsorted(known, part, side) for side in ("left", "right"))
                many = high - low
                at = np.arange(many.sum()) + np.repeat(low - np.cumsum(many) + many, many)
                which.append(np.repeat(np.arange(edges[number], edges[number + 1]), many))
                found.append(np.stack([column[at] for column in values]).astype(np.int64))
        return np.concatenate(which), np.concatenate(found, axis=1)

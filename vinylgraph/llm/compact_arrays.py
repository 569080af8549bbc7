"""Sorted hash arrays in little more than half the space, for the largest lookup tables.

A table is cut by the leading bits of its 64-bit keys into shards, one file
each. A file holds the next 32 bits of every key in ascending order, the rows of
values as unsigned 32-bit numbers, and a few more bits of every key, which
tell apart keys with the same 32. With 16 more bits, one lookup in some hundred
million takes a strange key for one of the table; with whole keys none does.
Mapped files take no memory of their own, and all workers of a machine share them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np

from vinylgraph.llm.hash_arrays import shard_of
from vinylgraph.llm.shared_files import map_bytes, write_arrays


def _split(keys: np.ndarray, bits: int, whole: bool) -> tuple[np.ndarray, np.ndarray]:
    """The 32 bits after the shard's number, and those after them."""
    inside = keys << np.uint64(bits)
    more = inside.astype(np.uint32)
    return (inside >> np.uint64(32)).astype(np.uint32), more if whole else (more >> np.uint32(16)).astype(np.uint16)


def write_compact(folder: str, name: str, bits: int, keys: np.ndarray, *columns: np.ndarray, whole: bool = False) -> str:
    """Write one of 2**bits shards, keys ascending, under a name of its own; returns the path."""
    path = f"{folder}/{name}-{uuid.uuid4().hex}.shard"
    first, more = _split(keys.astype(np.uint64), bits, whole)
    values = np.stack(columns, axis=1).astype(np.uint32) if columns else np.zeros(0, np.uint32)
    write_arrays(path, [np.array([len(keys)], np.int64), first, values.reshape(-1), more])
    return path


class _Shard:
    def __init__(self, data: np.ndarray, bits: int, columns: int, whole: bool):
        self.bits, self.whole = bits, whole
        size = int(data[:8].view(np.int64)[0])
        values, more = 8 + 4 * size, 8 + 4 * size * (1 + columns)
        self.first = data[8:values].view(np.uint32)
        self.values = data[values:more].view(np.uint32).reshape(size, columns)
        self.more = data[more:].view(np.uint32 if whole else np.uint16)

    def rows(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the keys are here, and their rows."""
        first, more = _split(keys, self.bits, self.whole)
        at = np.searchsorted(self.first, first)
        left, here = np.arange(len(keys)), []
        while len(left):  # seldom more than twice: few keys share their first bits
            left = left[at[left] < len(self.first)]
            left = left[self.first[at[left]] == first[left]]
            same = self.more[at[left]] == more[left]
            here.append(left[same])
            left = left[~same]
            at[left] += 1
        found = np.concatenate(here) if here else left
        return found, at[found]


class CompactArrays:
    """A table of ``paths`` by shard number; shards may be missing."""

    def __init__(self, paths: dict[int, str], bits: int, columns: int, whole: bool = False):
        self.paths, self.bits, self.columns, self.whole = paths, bits, columns, whole
        self.open: dict[int, _Shard] = {}

    def _found(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """By shard: positions of the keys that it has, and their values."""
        leading = (keys >> np.uint64(48)).astype(np.uint16) if self.bits <= 16 else keys
        order = np.argsort(leading, kind="stable")  # keys that are near in a file are looked up together
        ordered = keys[order]
        edges = np.searchsorted(shard_of(ordered, self.bits), np.arange((1 << self.bits) + 1))
        for number in np.flatnonzero(np.diff(edges)).tolist():
            if number in self.paths:
                if number not in self.open:
                    self.open[number] = _Shard(map_bytes(self.paths[number]), self.bits, self.columns, self.whole)
                own = slice(edges[number], edges[number + 1])
                found, rows = self.open[number].rows(ordered[own])
                yield order[own][found], self.open[number].values[rows]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Values of each key, a row per column; 0 for keys that the table lacks."""
        out = np.zeros((len(keys), self.columns), np.int64)
        for at, values in self._found(keys):
            out[at] = values
        return out.T

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Whether the table has each key."""
        out = np.zeros(len(keys), bool)
        for at, _ in self._found(keys):
            out[at] = True
        return out

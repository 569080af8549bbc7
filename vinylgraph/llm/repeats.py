"""Remove passages that an earlier document already has.

Any string of 50 bytes that also occurs in a document with a smaller id is
removed. Only a small part of the corpus can be such a passage, and it is found
in two readings. A third takes it out; the texts themselves are never shuffled.

The first counts anchors. The anchor of a 50-byte window is the smallest hash
among its 16-byte strings; neighbouring windows mostly share one, and equal
windows always do. Anchors found in two documents or more are stored as sorted
hash arrays. The second reading cuts out the stretches whose windows have such
an anchor, and brings equal anchors together.

There, equal stretches need no further look: the smallest id keeps its copy.
The others go into a suffix array with common-prefix lengths. One scan with a
stack visits the tree of its intervals and reports each repeat that can't be
extended on either side, with all its places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinylgraph.llm.hash_arrays import HashArrays, shard_of, write_shard
from vinylgraph.llm.packed import by_shard, packed, schema, unpacked
from vinylgraph.llm.shared_files import make_folder
from vinylgraph.llm.stored import stored
from vinylgraph.llm.text_arrays import Texts, mixed, per_text, prefix_hashes, span_hashes, summed, text_chunks
from vinylgraph.runtime import new_output_dir

#: Bytes of a passage, and of the strings that anchors are chosen from.
PASSAGE, GRAM = 50, 16
#: Most windows in a stretch, so that no stretch is longer than twice a passage.
STRETCH = 35
#: Stretches or anchors that a task gathers before it passes them on.
PENDING = 1_500_000
#: Suffixes sorted together, beyond those of a single anchor.
SUFFIXES = 50_000
_WIDTH = PASSAGE + STRETCH - 1

#: One place of a stretch: document id, hash of its text, first byte, length.
PLACE = np.dtype([("id", "<i8"), ("mark", "<u4"), ("start", "<i4"), ("size", "<i4")])


def window_anchors(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: first window, their number, anchor."""
    size = len(texts.data)
    if size < PASSAGE:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(size - GRAM + 1)
    low = span_hashes(prefix_hashes(texts.data), at, at + GRAM)
    span, wanted = 1, PASSAGE - GRAM + 1
    while 2 * span <= wanted:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if span < wanted:
        low = np.minimum(low[: span - wanted], low[wanted - span :])
    last = np.repeat(texts.bounds[1:] - PASSAGE, np.diff(texts.bounds))[: len(low)]
    whole = np.arange(len(low)) <= last
    new = np.ones(len(low), bool)
    new[1:] = (low[1:] != low[:-1]) | ~whole[:-1]
    first = texts.bounds[:-1]
    new[first[first < len(low)]] = True
    starts = np.flatnonzero(new & whole)
    ends = np.flatnonzero(np.append(new[1:] | ~whole[1:], True) & whole) + 1
    count = ends - starts
    if (count > STRETCH).any():
        pieces = -(-count // STRETCH)
        inner = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(starts, pieces) + inner * STRETCH
        count = np.minimum(np.repeat(ends, pieces) - starts, STRETCH)
    # the smallest hashes all begin with zeros; mixed again, they spread evenly over the shards
    return starts, count, mixed(low[starts])


def _anchors_of_documents(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Distinct anchors, and whether several documents of the task have them."""
    pending: list[np.ndarray] = []

    def counted() -> Iterator[pa.RecordBatch]:
        keys, owners = np.unique(np.concatenate(pending), return_counts=True)
        yield from packed(shard_of(keys, bits), keys, owners > 1)

    for batch in batches:
        for texts in text_chunks(batch.column(1)):
            starts, _, anchors = window_anchors(texts)
            of = (np.searchsorted(texts.bounds, starts, "right") - 1).astype(np.uint64)
            _, first = np.unique(anchors + mixed(of), return_index=True)
            pending.append(anchors[first])
        if sum(map(len, pending)) > PENDING:
            yield from counted()
            pending = []
    if pending:
        yield from counted()


@cache
def _table(files: tuple[tuple[int, str], ...], bits: int, columns: int) -> HashArrays:
    return HashArrays(dict(files), bits, columns)


def _shard_bits(spark: SparkSession) -> int:
    return max(7, int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length())


def _merged(places: np.ndarray) -> np.ndarray:
    """Places joined where they touch or overlap in one document."""
    if not len(places):
        return places
    places = places[np.lexsort((places["start"], places["mark"], places["id"]))]
    doc = np.ones(len(places), bool)
    doc[1:] = (places["id"][1:] != places["id"][:-1]) | (places["mark"][1:] != places["mark"][:-1])
    number = np.cumsum(doc)
    reach = np.maximum.accumulate(places["start"].astype(np.int64) + places["size"] + (number << 32))
    new = doc.copy()
    new[1:] |= places["start"][1:] + (number[1:] << 32) > reach[:-1]
    out = places[new]
    out["size"] = (reach[np.append(np.flatnonzero(new)[1:], len(new)) - 1] & 0xFFFFFFFF) - out["start"]
    return out


def _copies(hashes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which stretches are equal to one of a smaller id, and the first of each kind."""
    order = np.lexsort((places["id"], hashes))
    new = np.ones(len(order), bool)
    new[1:] = hashes[order][1:] != hashes[order][:-1]
    first = order[new]
    later = np.zeros(len(order), bool)
    later[order] = places["id"][order] > places["id"][first][np.cumsum(new) - 1]
    return later, first


def _stretches(batches: Iterator[pa.RecordBatch], repeated: HashArrays, bits: int) -> Iterator[pa.RecordBatch]:
    """Stretches with repeated anchors: anchor, place, text; copies within the task are settled here."""
    pending: list[tuple[np.ndarray, ...]] = []

    def settled() -> Iterator[pa.RecordBatch]:
        anchors, hashes, places, bodies = (np.concatenate(x) for x in zip(*pending, strict=True))
        later, _ = _copies(hashes, places)
        copies = _merged(places[later])
        shards = shard_of(mixed(copies["id"].astype(np.uint64)), bits)
        order = np.argsort(shards, kind="stable")
        none = np.zeros(len(copies), np.uint64)
        yield from packed(shards[order], none, copies[order], np.zeros((len(copies), 0), np.uint8))
        rest = np.flatnonzero(~later)
        rest = rest[np.argsort(anchors[rest], kind="stable")]
        shards = shard_of(anchors[rest], bits)
        starts = np.append(0, np.cumsum(places["size"]))[rest]
        edges = np.flatnonzero(np.diff(shards, prepend=-1))
        for a, b in zip(edges, [*edges[1:], len(shards)], strict=False):
            size = places["size"][rest[a:b]].astype(np.int64)
            take = np.arange(size.sum()) + np.repeat(starts[a:b] - np.cumsum(size) + size, size)
            yield next(packed(shards[a : a + 1], anchors[rest[a:b]][None], places[rest[a:b]][None], bodies[take][None]))

    for batch in batches:
        for texts in text_chunks(batch.column(1)):
            first, count, anchors = window_anchors(texts)
            distinct, which = np.unique(anchors, return_inverse=True)
            keep = repeated.contains(distinct)[which]
            first, size, anchors = first[keep], count[keep] + PASSAGE - 1, anchors[keep]
            sums = prefix_hashes(texts.data)
            of = np.searchsorted(texts.bounds, first, "right") - 1
            places = np.zeros(len(first), PLACE)
            places["id"] = batch.column(0).slice(texts.first, len(texts)).to_numpy(zero_copy_only=False)[of]
            places["mark"] = (span_hashes(sums, texts.bounds[:-1], texts.bounds[1:]) >> np.uint64(32))[of]
            places["start"], places["size"] = first - texts.bounds[of], size
            take = np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)
            pending.append((anchors, span_hashes(sums, first, first + size) + size.astype(np.uint64), places, texts.data[take]))
        if sum(len(p[0]) for p in pending) > PENDING // 4:
            yield from settled()
            pending = []
    if pending:
        yield from settled()


def maximal_repeats(common: list[int], left: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """Repeats of at least ``least`` letters that no letter on either side extends.

    ``common`` has for each suffix, in sorted order, the length of the prefix
    it shares with the one before, ``left`` the letter in front of it. The
    intervals of suffixes with a common prefix form a tree, which is visited
    from the leaves up by one scan with a stack. An interval is a repeat
    that can't grow to the right; if its suffixes have different letters in
    front, it can't grow to the left either. Yields length, first and end.
    """
    several = -1
    stack: list[tuple[int, int, int]] = []
    for i in range(1, len(common) + 1):
        depth = common[i] if i < len(common) else 0
        first, side = i - 1, left[i - 1]
        while stack and stack[-1][0] > depth:
            length, first, other = stack.pop()
            side = side if side == other else several
            if side == several:
                yield length, first, i
        if depth < least:
            continue
        if stack and stack[-1][0] == depth:
            _, first, other = stack.pop()
            side = side if side == other else several
        stack.append((depth, first, side))


def repeat_groups(bodies: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """All maximal repeats among some strings: length, the strings, and the places in them.

    ``bodies`` has a string in each row, filled up with zeros. What stands
    before a string isn't known and counts as different each time.
    """
    count = sizes - PASSAGE + 1
    row = np.repeat(np.arange(len(sizes)), count)
    at = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    wide = np.pad(bodies, ((0, 0), (1, _WIDTH)))
    suffixes = np.lib.stride_tricks.sliding_window_view(wide, _WIDTH, axis=1)[row, at + 1]
    order = np.argsort(suffixes.view(f"S{_WIDTH}").ravel(), kind="stable")
    suffixes, row, at = suffixes[order], row[order], at[order]
    left = np.where(at > 0, wide[row, at].astype(np.int64), 256 + np.arange(len(row)))
    room = sizes[row] - at
    common = np.zeros(len(row), np.int64)
    differ = suffixes[1:] != suffixes[:-1]
    common[1:] = np.where(differ.any(axis=1), differ.argmax(axis=1), _WIDTH)
    common[1:] = np.minimum(common[1:], np.minimum(room[1:], room[:-1]))
    for length, first, end in maximal_repeats(common.tolist(), left.tolist(), PASSAGE):
        yield length, row[first:end], at[first:end]


def _later_places(anchors: np.ndarray, places: np.ndarray, body: np.ndarray) -> np.ndarray:
    """Parts of the stretches that a smaller id has as well."""
    sizes = places["size"].astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    hashes = span_hashes(prefix_hashes(body), starts, starts + sizes) + sizes.astype(np.uint64)
    later, kinds = _copies(hashes, places)
    found = [places[later]]
    _, group, members = np.unique(anchors[kinds], return_inverse=True, return_counts=True)
    several = members[group] > 1
    kinds, group = kinds[several][order := np.argsort(group[several], kind="stable")], group[several][order]
    if len(kinds):
        # equal windows have equal anchors, so each anchor's stretches can be looked at apart
        before = np.cumsum(sizes[kinds] - PASSAGE + 1)
        block = before[np.searchsorted(group, group)] // SUFFIXES
        parts = []
        for own in np.split(np.arange(len(kinds)), np.flatnonzero(np.diff(block)) + 1):
            size = sizes[kinds[own]]
            bodies = np.zeros((len(own), _WIDTH), np.uint8)
            inside = np.arange(_WIDTH) < size[:, None]
            bodies[inside] = body[(starts[kinds[own]][:, None] + np.arange(_WIDTH))[inside]]
            owner = places["id"][kinds[own]]
            found_here = []
            for length, rows, at in repeat_groups(bodies, size):
                late = owner[rows] > owner[rows].min()
                found_here.append(np.stack([own[rows[late]], at[late], np.full(late.sum(), length)]).astype(np.int32))
            if found_here:
                parts.append(np.concatenate(found_here, axis=1))
        if parts:
            which, at, length = np.concatenate(parts, axis=1).astype(np.int64)
            # the same stretch may stand several times in the smallest document that has it
            order = np.argsort(hashes, kind="stable")
            low, high = (np.searchsorted(hashes[order], hashes[kinds[which]], side) for side in ("left", "right"))
            many = high - low
            every = order[np.arange(many.sum()) + np.repeat(low - np.cumsum(many) + many, many)]
            more = places[every].copy()
            more["start"] += np.repeat(at, many).astype(np.int32)
            more["size"] = np.repeat(length, many)
            found.append(more[~later[every]])
    return _merged(np.concatenate(found))


def find_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, mark, start, size``: stretches of bytes that documents with smaller ids have too.

    ``mark`` is a hash of the text, which tells rows with one id apart.
    Stretches of one text may touch or overlap.
    """
    spark = docs.sparkSession
    bits = _shard_bits(spark)
    folder = make_folder(new_output_dir(spark, "anchors"))
    own = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).cast("string").alias("text")).where("id is not null")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _anchors_of_documents(batches, bits)

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, (keys, several) in unpacked(batches, np.uint64, np.bool_):
            distinct, which = np.unique(keys, return_inverse=True)
            keys = distinct[np.bincount(which, 1 + several, len(distinct)) > 1]
            if len(keys):
                yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "path": [write_shard(folder, "anchors", keys)]})

    found = stored(by_shard(own.mapInArrow(anchors, schema(2))).mapInArrow(repeated, "shard int, path string"), "anchor_files")
    files = tuple((row.shard, row.path) for row in found.collect())

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _stretches(batches, _table(files, bits, 0), bits)

    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, (anchor, places, body) in unpacked(batches, np.dtype(np.uint64), PLACE, np.dtype(np.uint8)):
            settled = anchor == 0
            places = np.concatenate([places[settled], _later_places(anchor[~settled], places[~settled], body)])
            yield pa.RecordBatch.from_pydict({"id": places["id"], "mark": places["mark"].astype(np.int64), "start": places["start"], "size": places["size"]})

    return by_shard(own.mapInArrow(stretches, schema(3))).mapInArrow(later, "id long, mark long, start int, size int")


def _by_id(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``find_repeats``, dealt out by their ids."""
    parts = [[column.to_numpy() for column in rows.columns] for rows in batches]
    if parts:
        ids, *columns = map(np.concatenate, zip(*parts, strict=True))
        keys = mixed(ids.astype(np.uint64))
        order = np.argsort(keys)
        yield from packed(shard_of(keys[order], bits), keys[order], *(c[order].astype(np.uint32) for c in columns))


def _removed_bytes(texts: Texts, ids: pa.Array, spans: HashArrays) -> np.ndarray:
    """Which bytes of some texts lie in the spans of their ids."""
    known = np.flatnonzero(ids.is_valid().to_numpy(zero_copy_only=False))
    keys = mixed(ids.drop_null().to_numpy(zero_copy_only=False).astype(np.uint64))
    order = np.argsort(keys)
    which, (mark, start, size) = spans.rows(keys[order])
    of = known[order][which]
    own = (span_hashes(prefix_hashes(texts.data), texts.bounds[:-1], texts.bounds[1:]) >> np.uint64(32))[of] == mark
    first = (texts.bounds[of] + start)[own]
    change = np.zeros(len(texts.data) + 1, np.int64)
    np.add.at(change, first, 1)
    np.subtract.at(change, first + size[own], 1)
    return np.cumsum(change[:-1]) > 0


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """What each text keeps if passages of documents with smaller ids are removed.

    Returns the id, ``n_bytes`` of the text, ``n_removed``, ``n_spans``
    (unbroken runs of removed bytes) and ``kept_sha256``, the SHA-256 of the
    remaining bytes. Texts are judged as they came in, not by what is left of
    the earlier ones. Texts under 50 bytes, NULL texts and rows without an id
    lose nothing; rows with the same id don't count as earlier than each other.
    """
    spark = docs.sparkSession
    bits = _shard_bits(spark)
    folder = make_folder(new_output_dir(spark, "repeats"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, (keys, *columns) in unpacked(batches, np.uint64, *[np.uint32] * 3):
            order = np.argsort(keys)
            path = write_shard(folder, "spans", keys[order], *(c[order] for c in columns))
            yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "path": [path]})

    dealt = find_repeats(docs, id_column, text).mapInArrow(lambda batches: _by_id(batches, bits), schema(4))
    found = stored(by_shard(dealt).mapInArrow(written, "shard int, path string"), "span_files")
    files = tuple((row.shard, row.path) for row in found.collect())

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column(1)):
                ids, bounds = batch.column(0).slice(texts.first, len(texts)), texts.bounds
                removed = _removed_bytes(texts, ids, _table(files, bits, 3))
                begins = removed.copy()
                begins[1:] &= ~removed[:-1]
                heads = np.unique(bounds[bounds < len(removed)])
                begins[heads] = removed[heads]
                digests = [hashlib.sha256(texts.data[a:b][~removed[a:b]]).hexdigest() for a, b in pairwise(bounds.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [ids, *map(pa.array, (np.diff(bounds), summed(removed, bounds), per_text(begins, bounds), digests))],
                    ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
                )

    own = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    return own.mapInArrow(kept, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string").withColumnRenamed("id", id_column)

"""XML dump files as one row per record.

A dump file is a root element whose children are the records. It can be far
larger than one task should read, but where a task's part begins is unknown: it
may be inside a record, a tag, a comment or a CDATA section that was opened
long before. So the file is read in two steps:

1. Each task goes through its part piece by piece and notes what the text does
   to the reader's state, for every state it may have begun in. The states of
   all parts follow by applying these effects in file order.
2. Every piece is then cut into records by itself. A record that runs over the
   end of its piece comes out in fragments, which are put together last.

Element depth is counted from 0 outside the root to 2 and more inside a record.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vinylgraph.runtime import materialize
from vinylgraph.sources.text_files import read_cut_lines

#: Bytes of text in a piece; more only where one line is longer.
PIECE_BYTES = 1 << 20

#: What can be open where a text is cut: how it opens, and the rest of it. A start tag may hold ">" in quotes.
_IN_TAG = rb"""(?:[^"'>]|"[^"]*"|'[^']*')*+>"""
_MARKUP = {
    "text": (b"", b""),
    "comment": (b"<!--", rb"(?s:.*?)-->"),
    "cdata": (b"<![CDATA[", rb"(?s:.*?)\]\]>"),
    "instruction": (b"<?", rb"(?s:.*?)\?>"),
    "declaration": (b"<!", rb"[^>]*>"),
    "end tag": (b"</", rb"[^>]*>"),
    "start tag": (b"<", _IN_TAG),
    "double quotes": (b"", rb'[^"]*"' + _IN_TAG),
    "single quotes": (b"", rb"[^']*'" + _IN_TAG),
}
STATES = list(_MARKUP)
TEXT, END_TAG, START_TAG = (STATES.index(name) for name in ("text", "end tag", "start tag"))
_RESTS = [re.compile(rest) for _, rest in _MARKUP.values()]
#: What ends a comment, a CDATA section and an instruction. A search for it is faster than matching all before it.
_CLOSINGS = {STATES.index(name): re.compile(sign) for name, sign in (("comment", rb"-->"), ("cdata", rb"\]\]>"), ("instruction", rb"\?>"))}
_START_TAG = re.compile(b"<" + _IN_TAG)
_NO_TAG = re.compile(rb"<[!?]")
_ANY = re.compile(b"|".join(b"(" + re.escape(opening) + b"(?:" + rest + b")?+)" for opening, rest in _MARKUP.values() if opening))


def _still_open(tag: bytes) -> int:
    """The state at the end of an unfinished start tag: between quotes or not."""
    quote = re.sub(rb""""[^"]*"|'[^']*'|[^"']+""", b"", tag)[:1]
    return START_TAG + (b"", b'"', b"'").index(quote)


def markup(text: bytes, state: int, at: int = 0) -> Iterator[tuple[int, int, int, int, int]]:
    """All tags, comments and the like: start, end, what it is, its effect on the depth, and the state after it.

    ``state`` says what is open where the text begins; plain text can also be read from the place ``at`` on. The state
    after something that the text's end cuts is not ``TEXT``.
    """
    if state != TEXT:
        rest = _CLOSINGS[state].search(text) if state in _CLOSINGS else _RESTS[state].match(text)
        kind = min(state, START_TAG)
        if not rest:
            opened = b'"' if STATES[state] == "double quotes" else b"'" if STATES[state] == "single quotes" else b""
            yield 0, len(text), kind, 0, _still_open(opened + text) if kind == START_TAG else state
            return
        at = rest.end()
        yield 0, at, kind, _depth(kind, rest[0]), TEXT
    for found in _ANY.finditer(text, at):
        kind, whole = found.lastindex, found[0]
        if not whole.endswith(b">"):
            yield found.start(), len(text), kind, 0, _still_open(text[found.start() :]) if kind == START_TAG else kind
            return
        yield found.start(), found.end(), kind, _depth(kind, whole), TEXT


def _depth(kind: int, whole: bytes) -> int:
    return -1 if kind == END_TAG else int(kind == START_TAG and not whole.endswith(b"/>"))


def _tags(text: bytes, begin: int, end: int) -> tuple[np.ndarray, int] | None:
    """The tags between two places as rows of ``markup``, and where the last one begins if it isn't closed, else -1.

    There are only tags and text between these places. None if a tag holds "<" or ">", which takes a closer look.
    """
    part = np.frombuffer(text, np.uint8, end - begin, begin)
    opens, closes, quotes = (np.flatnonzero(part == ord(sign)) for sign in '<>"')
    after = np.searchsorted(closes, opens)
    cut = int(opens[-1]) + begin if len(opens) and after[-1] == len(closes) else -1
    if cut >= 0:
        opens, after = opens[:-1], after[:-1]
    if len(after) and after[-1] == len(closes):
        return None
    shut = closes[after]
    if np.any(shut[:-1] > opens[1:]) or (cut >= 0 and len(shut) and shut[-1] + begin > cut):
        return None
    ending = part[opens + 1] == ord("/")
    odd = (np.searchsorted(quotes, shut) - np.searchsorted(quotes, opens)) % 2 == 1
    single = np.flatnonzero(part == ord("'"))
    odd |= np.searchsorted(single, shut) > np.searchsorted(single, opens)
    for i in np.flatnonzero(odd & ~ending):
        whole = _START_TAG.match(text, begin + int(opens[i]))
        if not whole or whole.end() != begin + shut[i] + 1:
            return None
    change = np.where(ending, -1, part[shut - 1] != ord("/"))
    kind = np.where(ending, END_TAG, START_TAG)
    return np.stack([opens + begin, shut + begin + 1, kind, change, np.full(len(opens), TEXT)], axis=1), cut


def markup_table(text: bytes, state: int) -> np.ndarray:
    """The rows of ``markup`` as a table. Stretches that hold only tags and text, nearly all of a dump, are read at once."""
    found, at = [np.empty((0, 5), np.int64)], 0
    if state != TEXT:
        first = next(markup(text, state))
        found.append(np.array([first]))
        if first[4] != TEXT:
            return found[-1]
        at = first[1]
    while True:
        other = _NO_TAG.search(text, at)
        end = other.start() if other else len(text)
        tags = _tags(text, at, end)
        if tags is None or (other and tags[1] >= 0):
            return np.concatenate([*found, np.array(list(markup(text, TEXT, at)))])
        found.append(tags[0])
        begin = end if other else tags[1]
        if begin < 0:
            return np.concatenate(found)
        one = next(markup(text, TEXT, begin))
        found.append(np.array([one]))
        if one[4] != TEXT or not other:
            return np.concatenate(found)
        at = one[1]


def effects(text: bytes) -> list[tuple[int, int]]:
    """For each state before the text, the state after it and the change of depth.

    Whatever was open before, a reader soon finds itself between two tags where one that began in plain text is as well.
    From there on both read the same, so the text is read once and only its beginning several times.
    """
    plain = markup_table(text, TEXT)
    begins, ends, depths = plain[:, 0], plain[:, 1], np.append(0, np.cumsum(plain[:, 3]))
    last = int(plain[-1, 4]) if len(plain) else TEXT
    out = [(last, int(depths[-1]))]
    for state in range(1, len(STATES)):
        depth = 0
        for _, end, _, change, after in markup(text, state):
            depth += change
            met = np.searchsorted(ends, end, "right")
            if after == TEXT and (met == len(plain) or begins[met] >= end):
                after, depth = last if met < len(plain) else TEXT, depth + int(depths[-1] - depths[met])
                break
        out.append((after, depth))
    return out


def cut_records(text: bytes, state: int, depth: int) -> Iterator[tuple[int, int, bool, bool]]:
    """Start and end of each record, whether it began before this text, and whether it goes on after it."""
    begun_before = depth > 1 or (depth == 1 and state >= START_TAG)
    begins, ends, kinds, changes, after = markup_table(text, state).T
    depths = depth + np.cumsum(changes)
    child = depths - changes == 1
    starts = begins[(kinds == START_TAG) & child].tolist()
    if depth > 1:
        starts.insert(0, 0)
    done = ends[(kinds >= END_TAG) & (after == TEXT) & (depths == 1) & (child | (changes < 0))].tolist()
    for i, start in enumerate(starts):
        yield start, done[i] if i < len(done) else len(text), begun_before and i == 0, i >= len(done)


_EFFECTS = pa.list_(pa.struct([("state", pa.int64()), ("depth", pa.int64())]))


def _read_pieces(spark: SparkSession, paths: str | list[str], line_end: str) -> DataFrame:
    """The files' text in pieces, each with the effect of what its task has read before it and up to its end."""
    lines = read_cut_lines(spark, paths, line_end).select("file", "source_file", "cut", F.col("line").cast("binary"))
    ending = line_end.encode()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, offset, so_far = None, 0, []
        for batch in batches:
            if not batch.num_rows:
                continue
            names, cuts = pc.dictionary_encode(batch["file"]).indices.to_numpy(), batch["cut"].to_numpy()
            filled = np.cumsum(pc.binary_length(batch["line"]).to_numpy().astype(np.int64)) // PIECE_BYTES
            edges = np.flatnonzero(np.any([np.diff(x, prepend=x[0]) != 0 for x in (names, cuts, filled)], axis=0))
            for first, last in zip([0, *edges], [*edges, batch.num_rows], strict=True):
                file, source, cut = (batch[name][int(first)].as_py() for name in ("file", "source_file", "cut"))
                if (file, cut) != current:
                    current, offset, so_far = (file, cut), 0, [(state, 0) for state in range(len(STATES))]
                text = ending.join([*batch["line"].slice(first, last - first).to_pylist(), b""])
                own = effects(text)
                after = [(own[state][0], depth + own[state][1]) for state, depth in so_far]
                as_structs = lambda found: pa.array([[{"state": s, "depth": d} for s, d in found]], _EFFECTS)
                yield pa.RecordBatch.from_pydict({
                    "file": [file], "source_file": [source], "cut": [cut], "offset": [offset], "text": pa.array([text], pa.binary()),
                    "before": as_structs(so_far), "after": as_structs(after),
                })
                offset, so_far = offset + len(text), after

    effect = "array<struct<state:long,depth:long>>"
    return lines.mapInArrow(read, f"file string, source_file string, cut long, offset long, text binary, before {effect}, after {effect}")


def _follow_cuts(cuts: pa.Table) -> pa.Table:
    """State, depth and position at the beginning of each cut of a file."""
    state, depth, position, rows = TEXT, 0, 0, []
    for cut in cuts.sort_by("cut").to_pylist():
        rows.append({"file": cut["file"], "cut": cut["cut"], "state": state, "depth": depth, "position": position})
        effect = cut["effect"][state]
        state, depth, position = effect["state"], depth + effect["depth"], position + cut["bytes"]
    return pa.Table.from_pylist(rows)


def read_xml_records(spark: SparkSession, paths: str | list[str], line_end: str = "\n") -> DataFrame:
    """Every element directly under the root of each file, as its text from start tag to end tag.

    Returns ``source_file`` (the file's name), ``position`` (the record's first byte in it) and ``record``, unchanged:
    entities are not decoded. Tags inside comments, CDATA sections and quotes are text. A record that the end of a
    truncated file cuts is left out.

    The files are cut into tasks at ``line_end``; for a dump without line breaks it can be ``>``.
    """
    pieces = materialize(_read_pieces(spark, paths, line_end))
    cuts = pieces.groupBy("file", "cut").agg(F.max_by("after", "offset").alias("effect"), F.sum(F.length("text")).alias("bytes"))
    starts = cuts.groupBy("file").applyInArrow(_follow_cuts, "file string, cut long, state long, depth long, position long")
    before = F.element_at("before", (F.col("state") + 1).cast("int"))
    placed = pieces.join(F.broadcast(starts), ["file", "cut"]).select(  # one row for each task's part of a file
        "file", "source_file", (F.col("position") + F.col("offset")).alias("position"), before["state"].alias("state"),
        (F.col("depth") + before["depth"]).alias("depth"), "text",
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = list(cut_records(row["text"], row["state"], row["depth"]))
                columns = [[row[name]] * len(found) for name in ("file", "source_file")]
                columns += [[row["position"] + start for start, *_ in found], [f[2] for f in found], [f[3] for f in found]]
                kinds = [pa.string(), pa.string(), pa.int64(), pa.bool_(), pa.bool_(), pa.binary()]
                columns.append([row["text"][start:end] for start, end, *_ in found])
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], _FRAGMENT)

    found = materialize(placed.mapInArrow(cut, "file string, source_file string, position long, began boolean, open boolean, record binary"))
    found = found.withColumn("record", F.col("record").cast("string"))
    whole = found.where(~F.col("began") & ~F.col("open"))
    number = F.count_if(~F.col("began")).over(Window.partitionBy("file").orderBy("position"))
    parts = found.where(F.col("began") | F.col("open")).withColumn("number", number).groupBy("file", "source_file", "number").agg(
        F.min("position").alias("position"), F.bool_and("open").alias("open"), F.array_sort(F.collect_list(F.struct("position", "record"))).alias("parts")
    )
    joined = parts.where(~F.col("open")).select("source_file", "position", F.array_join("parts.record", "").alias("record"))
    return whole.select("source_file", "position", "record").unionByName(joined)


_FRAGMENT = ["file", "source_file", "position", "began", "open", "record"]

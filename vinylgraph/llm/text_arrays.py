"""Words, hashes and n-grams of many texts at once, as numpy arrays.

A column of texts is looked at as one run of UTF-8 bytes, so that finding and
hashing words costs a few passes over the bytes instead of a Python step per
word. Words are runs of bytes other than the ASCII white space (space and
``\\t \\n \\v \\f \\r``); a NULL text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text looked at together; a longer text is looked at on its own.
CHUNK_BYTES = 2 << 20

_RANDOM = np.random.default_rng(20_240_229)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = int(_RANDOM.integers(2**40, 2**60)) * 8 + 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; kept per process and grown on demand."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        grown = np.full(max(count, CHUNK_BYTES + 1), np.uint64(base))
        grown[0] = 1
        known = np.multiply.accumulate(grown)
        if count <= CHUNK_BYTES + 1:
            _powers[base] = known
    return known[:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Texts:
    """Consecutive texts as one byte array; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """The words of some texts: byte spans, and the words' number per text as ``bounds``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The column's texts in order, a few megabytes at a time."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + chunk_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        own = bounds[first : last + 1]
        yield Texts(first, data[own[0] : own[-1]], own - own[0])
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case."""
    return _LOWER[data]


def find_words(texts: Texts) -> Words:
    """Spans of all words; none crosses from one text into the next."""
    size = len(texts.data)
    inside = np.zeros(size + 1, bool)
    np.logical_not(_SPACE[texts.data], out=inside[:size])
    starts = inside[:size].copy()
    starts[1:] &= ~inside[: size - 1] if size else starts[1:]
    ends = inside[:size] & ~inside[1:]
    firsts = texts.bounds[:-1]
    firsts = firsts[firsts < size]
    starts[firsts] = inside[firsts]
    lasts = texts.bounds[1:][texts.bounds[1:] > 0] - 1
    ends[lasts] = inside[lasts]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(begin, end, np.searchsorted(begin, texts.bounds))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` gets the hash of any span in one step."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes between ``starts`` and ``ends``, equal for equal bytes."""
    return mixed((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(sums))[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of many short spans, equal for equal bytes.

    They are taken eight bytes at a time; spans of over 64 bytes go by ``span_hashes``.
    """
    eights = np.ndarray(len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,))
    size = ends - starts
    out = size.astype(np.uint64)
    left = np.arange(len(starts))
    for done in range(0, 64, 8):
        left = left[size[left] > done]
        value = eights[starts[left] + done] & _FIRST_BYTES[np.minimum(size[left] - done, 8)]
        out[left] = mixed(out[left] * np.uint64(_BASE) + value)
    long = np.flatnonzero(size > 64)
    if len(long):
        out[long] = span_hashes(prefix_hashes(data), starts[long], ends[long])
    return out


def ngram_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` consecutive values, in order; ``len(values) - n + 1`` of them."""
    count = len(values) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = values[:count].copy()
    for k in range(1, n):
        out *= np.uint64(_BASE)
        out += values[k : k + count]
    return mixed(out)


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between each two consecutive bounds."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def summed(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between each two consecutive bounds."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[bounds])


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of the keys that occur twice or more, and of those that are not a first occurrence."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    found, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found | later, later

"""Split texts into the pieces that byte-level BPE encodes one by one.

Byte-level BPE first splits a text into pre-tokens: contractions, runs of
letters, of digits and of other characters, each with one space before it, and
runs of white space. Merges never cross them, so the pieces of a pre-token are
the same wherever it occurs and need to be found only once.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import regex
from tokenizers import Tokenizer

from vinylgraph.llm.text_arrays import Texts, prefix_hashes, span_hashes

OTHER, LETTER, DIGIT, SPACE = 0, 1, 2, 3
#: Endings split off after an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@cache
def _classes() -> np.ndarray:
    """The class of every code point."""
    points = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    classes = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+"), (SPACE, r"\s+")):
        for run in regex.finditer(pattern, "".join(points)):
            classes[ord(run[0][0]) : ord(run[0][-1]) + 1] = kind
    classes[0xD800:0xE000] = OTHER
    return classes


def find_pretokens(texts: Texts, special: tuple[str, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Byte offset where each pre-token starts, and the pre-tokens' number per text as bounds.

    Strings in ``special`` are pre-tokens of their own and end a text for
    what stands before them.
    """
    if not len(texts.data):
        return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    joined = texts.data.tobytes()
    begins = np.append(np.flatnonzero((texts.data & 0xC0) != 0x80), len(texts.data))
    points = np.frombuffer(joined.decode().encode("utf-32-le"), np.uint32)
    size = len(points)
    kind = _classes()[points]
    edge = np.zeros(size + 1, bool)
    edge[np.searchsorted(begins, texts.bounds)] = True
    whole = []
    for word in special:
        for found in regex.finditer(regex.escape(word.encode()), joined):
            at, after = np.searchsorted(begins, found.span())
            if not edge[at + 1 : after].any():
                edge[[at, after]] = True
                whole.append((at, after))

    space, blank = kind == SPACE, points == 0x20
    start = edge[:size].copy()
    start[1:] |= kind[1:] != kind[:-1]
    last = space.copy()
    last[:-1] &= ~space[1:]
    last &= ~edge[1:]
    start |= last
    joins = np.zeros(size, bool)
    joins[1:] = last[:-1] & blank[:-1]
    start &= ~joins

    quotes = np.flatnonzero((points == 0x27) & start)
    for ending in CONTRACTIONS:
        at = quotes[quotes < size - len(ending)]
        for k, letter in enumerate(ending, 1):
            at = at[(points[at + k] == ord(letter)) & ~edge[at + k]]
        start[at + 1] = False
        after = at + 1 + len(ending)
        start[after[after < size]] = True
    for at, after in whole:
        start[at + 1 : after] = False
    found = begins[:size][start]
    return found, np.searchsorted(found, texts.bounds)


class PieceTable:
    """Pieces of all pre-tokens met so far in this process, found once each.

    Keeps the number of pieces and, ``with_ids``, the ids. Beyond ``most``
    pre-tokens the table starts anew, which bounds its memory and changes no
    result.
    """

    def __init__(self, tokenizer: str, with_ids: bool = False, most: int = 3_000_000):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.special = tuple(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.lengths = np.zeros(self.tokenizer.get_vocab_size(), np.int64)  # in bytes, each a character of the vocabulary
        for token, number in self.tokenizer.get_vocab(with_added_tokens=True).items():
            self.lengths[number] = len(token.encode()) if token in self.special else len(token)
        self.with_ids, self.most = with_ids, most
        self._clear()

    def _clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.counts = np.zeros(0, np.int32)
        self.offsets = np.zeros(0, np.int64)
        self.ids = np.zeros(1 << 16, np.uint32)
        self.used = 0

    def rows(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The table's row of every pre-token of the texts, and their bounds per text."""
        starts, bounds = find_pretokens(texts, self.special)
        ends = np.append(starts[1:], len(texts.data)) if len(starts) else starts
        distinct, first, which = np.unique(
            span_hashes(prefix_hashes(texts.data), starts, ends), return_index=True, return_inverse=True
        )
        if len(self.hashes) + len(distinct) > self.most:
            self._clear()
        at = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != distinct[inside]
        if new.any():
            data = texts.data.tobytes()
            self._add(distinct[new], at[new], [data[s:e].decode() for s, e in zip(starts[first[new]], ends[first[new]], strict=True)])
            at = np.searchsorted(self.hashes, distinct)
        return at[which], bounds

    def _add(self, hashes: np.ndarray, at: np.ndarray, strings: list[str]) -> None:
        encoded = self.tokenizer.encode_batch_fast([strings], is_pretokenized=True, add_special_tokens=False)[0]
        ids = np.array(encoded.ids, np.uint32)
        written = np.cumsum(self.lengths[ids])
        counts = np.diff(np.searchsorted(written, np.cumsum([0, *(len(s.encode()) for s in strings)]), "right")).astype(np.int32)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.counts = np.insert(self.counts, at, counts)
        if self.with_ids:
            if self.used + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids[: self.used], np.zeros(len(self.ids) + len(ids), np.uint32)])
            self.ids[self.used : self.used + len(ids)] = ids
            self.offsets = np.insert(self.offsets, at, self.used + np.cumsum(counts) - counts)
            self.used += len(ids)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and their bounds per text."""
        rows, bounds = self.rows(texts)
        counts = self.counts[rows].astype(np.int64)
        ends = np.zeros(len(rows) + 1, np.int64)
        np.cumsum(counts, out=ends[1:])
        take = np.arange(ends[-1]) + np.repeat(self.offsets[rows] - ends[:-1], counts)
        return self.ids[take], ends[bounds]

"""Score texts with an interpolated modified Kneser-Ney word model of order 3.

Spark counts all runs of three neighbouring words of the whole corpus. A word's
probability after two others is its discounted count there, plus what the
discounts leave free times its probability after the nearer one. That one
counts company instead of occurrences: how many different words come before the
pair. A word's own probability is the share of all distinct pairs that it ends,
interpolated with equal chances for all words and one unknown word.

Everything counted is stored. Most runs occur once; of these only the keys are
kept. The tables are sorted hash arrays in the shared folder, mapped by the
workers.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinylgraph.llm.batches import measure_texts
from vinylgraph.llm.compact_arrays import CompactArrays, write_compact
from vinylgraph.llm.hash_arrays import shard_of
from vinylgraph.llm.shared_files import make_folder
from vinylgraph.llm.stored import stored
from vinylgraph.llm.text_arrays import (
    Texts,
    find_words,
    lower_ascii,
    mixed,
    text_chunks,
    word_hashes,
)

#: Rows that a task gathers before it passes their counts on.
PENDING = 3_000_000
#: The texts are read 2**TURN_BITS times, each time for the runs around a part of the
#: words; only that part's runs are on their way between the workers at once.
TURN_BITS = 3
#: Text, in bytes, whose triples make up a shard; at least four shards are counted in a turn.
SHARD_BYTES = 16 << 20
#: Texts scored together, in bytes; the more there are, the nearer to each other their keys are looked up.
SCORED_BYTES = 6 << 20
#: Tables whose keys are stored whole, since every word's count must be its own.
WHOLE = {"words", "firsts"}
#: Marks before a text's first word, and after its last.
BEGIN, END, BEFORE_BEGIN = mixed(np.array([1, 2, 3], np.uint64))

#: Packed arrays of one shard, or the description of a written file.
_PART = "shard int, data binary, file string"
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and of its end, and their bounds per text."""
    words = find_words(texts)
    hashes = word_hashes(lower_ascii(texts.data), words.starts, words.ends)
    return np.insert(hashes, words.bounds[1:], END), words.bounds + np.arange(len(words.bounds))


def _before(found: np.ndarray, bounds: np.ndarray, mark: np.uint64 = BEGIN) -> np.ndarray:
    """The token before each token; the mark before a text's first."""
    before = np.roll(found, 1)
    before[bounds[:-1]] = mark
    return before


def _keys(before: np.ndarray, after: np.ndarray, leading: np.ndarray, bits: int) -> np.ndarray:
    """Hashes of both values that begin with the last bits of ``leading``."""
    both = mixed(before * np.uint64(0x9E3779B97F4A7C15) + after)
    return both >> np.uint64(bits) | leading << np.uint64(64 - bits)


def _pair_keys(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Keys of pairs as the beginning of triples, which are counted in the turn of their middle word."""
    return _keys(before, after, after, TURN_BITS)


def _company_keys(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Keys of pairs as the end of triples."""
    return _keys(before, after, before, TURN_BITS)


def _triple_keys(pair: np.ndarray, after: np.ndarray, bits: int) -> np.ndarray:
    """Keys of a pair and the word after it; their leading bits are the pair's, so they share its shard."""
    return _keys(pair, after, pair >> np.uint64(64 - bits), bits)


def _summed(key: np.ndarray, names: list[np.ndarray], values: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """One row for each key, ascending: its names, which are the same in all its rows, and the sums of its values."""
    order = np.argsort(key)
    key = key[order]
    at = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else order
    sums = [np.add.reduceat(v[order].astype(np.int64), at) if len(at) else v.astype(np.int64) for v in values]
    return key[at], [n[order[at]] for n in names], sums


def _part(shard: int, arrays: list[np.ndarray], file: dict | None = None) -> pa.RecordBatch:
    values = [shard, b"".join(x.tobytes() for x in arrays), file and json.dumps(file)]
    kinds = [pa.int32(), pa.binary(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, kinds, strict=True)], ["shard", "data", "file"])


class _Sums:
    """Rows of names and values that a task gathers, sums by key and passes on by the key's shard."""

    def __init__(self, bits: int, key: Callable[..., np.ndarray]):
        self.bits, self.key, self.pending, self.size = bits, key, [], 0

    def add(self, names: list[np.ndarray], values: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        self.pending.append((names, values))
        self.size += len(names[0])
        if self.size >= PENDING:
            yield from self.passed_on()

    def passed_on(self) -> Iterator[pa.RecordBatch]:
        if self.size:
            names, values = ([np.concatenate(x) for x in zip(*rows, strict=True)] for rows in zip(*self.pending, strict=True))
            self.pending, self.size = [], 0
            key, names, values = _summed(self.key(*names), names, values)
            arrays = [*names, *(v.astype(np.uint32) for v in values)]
            edges = np.flatnonzero(np.diff(shard_of(key, self.bits), prepend=-1))
            for a, b in zip(edges, [*edges[1:], len(key)], strict=True):
                yield _part(int(shard_of(key[a : a + 1], self.bits)[0]), [x[a:b] for x in arrays])


def _gathered(batches: Iterator[pa.RecordBatch], names: int, values: int, files: list[pa.RecordBatch]) -> Iterator[tuple[int, list[np.ndarray], list[np.ndarray]]]:
    """Each shard's names and values, put together from its rows, which follow each other.

    Rows that describe files are added to ``files``.
    """

    def rows() -> Iterator[tuple[int, pa.Buffer]]:
        for batch in batches:
            for i in range(batch.num_rows):
                if batch.column(2)[i].is_valid:
                    files.append(batch.slice(i, 1))
                else:
                    yield batch.column(0)[i].as_py(), batch.column(1)[i].as_buffer()

    kinds = [np.dtype(np.uint64)] * names + [np.dtype(np.uint32)] * values
    width = sum(kind.itemsize for kind in kinds)
    for shard, parts in groupby(rows(), lambda row: row[0]):
        columns = [[] for _ in kinds]
        for _, data in parts:
            start, size = 0, data.size // width
            for column, kind in zip(columns, kinds, strict=True):
                column.append(np.frombuffer(data, kind, size, start))
                start += size * kind.itemsize
        arrays = [np.concatenate(column) for column in columns]
        yield shard, arrays[:names], arrays[names:]


def _few(counts: np.ndarray) -> list[int]:
    """How many of the counts are one, two, three and four."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


@dataclass(frozen=True)
class Discounts:
    """What is taken off counts of one, two, and three or more."""

    one: float
    two: float
    more: float

    @classmethod
    def fitted(cls, n1: int, n2: int, n3: int, n4: int) -> Discounts:
        """By the numbers of items seen once to four times; fixed values where a corpus is too small."""
        if not (n1 and n2 and n3 and n4):
            return cls(0.5, 1.0, 1.5)
        y = n1 / (n1 + 2 * n2)
        return cls(*(min(max(k - (k + 1) * y * b / a, 0.05), k - 0.05) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))))

    def of(self, counts: np.ndarray) -> np.ndarray:
        return np.array([0.0, self.one, self.two, self.more])[np.minimum(counts, 3)]


@dataclass(frozen=True)
class Model:
    """Where the tables are, and the numbers that hold for all of them."""

    files: tuple[tuple[str, int, str], ...]
    bits: int
    word_bits: int
    n_tokens: int
    n_words: int
    n_pairs: int
    triple_discounts: Discounts
    pair_discounts: Discounts
    word_discounts: Discounts
    free: float

    def table(self, kind: str, columns: int) -> CompactArrays:
        bits = self.word_bits if kind in WHOLE else self.bits
        return CompactArrays({shard: path for k, shard, path in self.files if k == kind}, bits, columns, kind in WHOLE)


def _shard_bits(docs: DataFrame, text: str) -> int:
    """Leading bits of the keys that name a shard, so that shards keep their size as the corpus grows."""
    size = docs.agg(F.sum(F.octet_length(F.col(text).cast("string")))).first()[0] or 0
    return max(TURN_BITS + 2, (size // SHARD_BYTES).bit_length())


def train_model(docs: DataFrame, folder: str, text: str = "text") -> Model:
    """Count the texts' words, pairs and triples, and write the model under ``folder``.

    Triples meet by shards of their first two words, which gives their counts
    and what follows each pair; pairs then meet by shards of their own, for
    the number of words before them, and single words last, in as many shards
    as one turn has. The number of shards follows the size of the texts, not that
    of the cluster. Each task sums what
    it has before it passes it on, so a frequent word or pair costs a row for
    every distinct neighbour and task, not for every occurrence.

    Tables: ``triples`` (count), ``pairs`` (their count before a word, and how
    many words follow once, twice, and in all), ``company`` (how many words
    come before a pair; left out if it is one), ``firsts`` (the company of a
    word's pairs, and how many have one, two, and any) and ``words`` (count, and
    how many words come before). Triples and pairs seen once are in
    ``single_triples`` and ``single_pairs``, which hold only keys.
    """
    spark = docs.sparkSession
    bits = _shard_bits(docs, text)
    word_bits = bits - TURN_BITS
    make_folder(folder)

    def file(kind: str, shard: int, keys: np.ndarray, *columns: np.ndarray, **numbers: object) -> pa.RecordBatch:
        path = write_compact(folder, kind, word_bits if kind in WHOLE else bits, keys, *columns, whole=kind in WHOLE)
        return _part(shard, [], {"kind": kind, "shard": shard, "path": path, "size": len(keys), **numbers})

    def triples_of(turn: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = _Sums(bits, lambda earlier, before, after: _triple_keys(_pair_keys(earlier, before), after, bits))
            for batch in batches:
                for texts in text_chunks(batch.column(0)):
                    after, bounds = tokens(texts)
                    before = _before(after, bounds)
                    own = np.flatnonzero(before & np.uint64((1 << TURN_BITS) - 1) == turn)
                    names = [x[own] for x in (_before(before, bounds, BEFORE_BEGIN), before, after)]
                    yield from sums.add(names, [np.ones(len(own), np.uint32)])
            yield from sums.passed_on()

        return triples

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ended = _Sums(bits, _company_keys)
        for shard, (earlier, before, after), values in _gathered(batches, 3, 1, []):
            pair = _pair_keys(earlier, before)
            key, (pair, before, after), (count,) = _summed(_triple_keys(pair, after, bits), [pair, before, after], values)
            yield file("single_triples", shard, key[count == 1])
            yield file("triples", shard, key[count > 1], count[count > 1], few=_few(count))
            first, _, sums = _summed(pair, [], [count, count == 1, count == 2, count > 0])
            once = sums[0] == 1
            yield file("single_pairs", shard, first[once])
            yield file("pairs", shard, first[~once], *(x[~once] for x in sums))
            yield from ended.add([before, after], [np.ones(len(after), np.uint32), count.astype(np.uint32)])
        yield from ended.passed_on()

    def company(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files: list[pa.RecordBatch] = []
        sums = _Sums(word_bits, lambda word: word)
        for shard, names, values in _gathered(batches, 2, 2, files):
            key, (before, after), (different, count) = _summed(_company_keys(*names), names, values)
            told = (different > 1) | (after == END)  # no triple begins with an end, so its pairs are in no other table
            yield file("company", shard, key[told], different[told], few=_few(different))
            none, one = np.zeros(len(key), np.uint32), np.ones(len(key), np.uint32)
            yield from sums.add([before], [none, none, different, different == 1, different == 2, one])
            yield from sums.add([after], [count, one, none, none, none, none])
        yield from sums.passed_on()
        yield from files

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, (word,), values in _gathered(batches, 1, 6, []):
            word, _, sums = _summed(word, [], values)
            last, first = sums[0] > 0, sums[2] > 0
            count, before = (x[last] for x in sums[:2])
            yield file("words", shard, word[last], count, before, few=_few(before), tokens=int(count.sum()), pairs=int(before.sum()))
            yield file("firsts", shard, word[first], *(x[first] for x in sums[2:]))

    def by_shard(rows: DataFrame) -> DataFrame:
        return rows.repartition("shard").sortWithinPartitions("shard")

    body = docs.select(F.col(text).cast("string").alias("text"))
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")  # what a turn shuffled is not needed after it
    try:
        turns = []
        for turn in range(1 << TURN_BITS):
            counted = by_shard(body.mapInArrow(triples_of(turn), _PART)).mapInArrow(pairs, _PART)
            turns.append(stored(by_shard(counted).mapInArrow(company, _PART), "language_model_parts"))
    finally:
        spark.conf.set(_CLEANUP, before)
    counted = reduce(DataFrame.unionByName, turns)
    last = by_shard(counted.where("file is null")).mapInArrow(words, _PART)
    files = [json.loads(row.file) for row in counted.where("file is not null").unionByName(last).select("file").collect()]

    def total(kind: str, what: str) -> int:
        return sum(f[what] for f in files if f["kind"] == kind)

    def few(kind: str) -> list[int]:
        return [sum(f["few"][k] for f in files if f["kind"] == kind) for k in range(4)]

    of_words, (once, twice, *_) = Discounts.fitted(*few("words")), few("words")
    taken = of_words.one * once + of_words.two * twice + of_words.more * (total("words", "size") - once - twice)
    return Model(
        tuple((f["kind"], f["shard"], f["path"]) for f in files if f["size"]), bits, word_bits, total("words", "tokens"), total("words", "size"), total("words", "pairs"),
        Discounts.fitted(*few("triples")), Discounts.fitted(*few("company")), of_words, taken / max(total("words", "pairs"), 1),
    )


@cache
def _tables(model: Model) -> dict[str, CompactArrays]:
    columns = {"triples": 1, "single_triples": 0, "pairs": 4, "single_pairs": 0, "company": 1, "firsts": 4, "words": 2}
    return {kind: model.table(kind, n) for kind, n in columns.items()}


def _find(keys: np.ndarray, table: CompactArrays, singles: CompactArrays, single: tuple[int, ...]) -> np.ndarray:
    """The table's values of each key, or ``single`` for those among the singles."""
    found = table.find(keys)
    others = np.flatnonzero(found[0] == 0)
    found[:, others[singles.contains(keys[others])]] = np.array(single)[:, None]
    return found


def _interpolated(count: np.ndarray, context: np.ndarray, off: Discounts, lower: np.ndarray) -> np.ndarray:
    """Probabilities from counts in a context, given its sum and how many items it has seen once, twice and in all."""
    seen, once, twice, different = context
    left = off.one * once + off.two * twice + off.more * (different - once - twice)
    return np.where(seen > 0, (count - off.of(count) + left * lower) / np.maximum(seen, 1), lower)


def log_probabilities(model: Model, found: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10 P of each token after the two before it in its text, and its count in training."""
    tables = _tables(model)
    before = _before(found, bounds)
    count, company = tables["words"].find(found)
    one = np.maximum(company - model.word_discounts.of(company), 0) / max(model.n_pairs, 1)
    one += (model.free if model.n_pairs else 1.0) / (model.n_words + 1)

    pair = np.append(_pair_keys(before, found), _pair_keys(BEFORE_BEGIN[None], BEGIN[None]))
    followed = _find(pair, tables["pairs"], tables["single_pairs"], (1, 1, 0, 1))
    context = np.arange(-1, len(found) - 1)  # a token's context is the pair that ends before it
    context[bounds[:-1]] = len(found)
    company = np.minimum(followed[0, :-1], 1)
    several = np.flatnonzero(followed[0, :-1] != 1)  # a pair that occurs once has one word before it
    company[several] = np.maximum(tables["company"].find(_company_keys(before[several], found[several]))[0], company[several])
    two = _interpolated(company, tables["firsts"].find(before), model.pair_discounts, one)

    together = _find(_triple_keys(pair[context], found, model.bits), tables["triples"], tables["single_triples"], (1,))[0]
    return np.log10(_interpolated(together, followed[:, context], model.triple_discounts, two)), count


def score_texts(docs: DataFrame, model: Model, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """log10 probability of every text under the model.

    Returns the id, ``n_tokens`` (words and one end), ``n_known`` (those seen
    in training), ``train_tokens``, ``base_score`` (by single words, 0.1 added
    to each count), ``score`` and ``perplexity``. NULL and empty texts consist
    of their end; repeated rows are scored each. A model of no texts gives all
    words the same chance.
    """

    def measure():
        def function(texts: Texts) -> dict[str, np.ndarray]:
            found, bounds = tokens(texts)
            logs, count = log_probabilities(model, found, bounds)
            base = np.log10((count + 0.1) / (model.n_tokens + 0.1 * (model.n_words + 1)))
            size = np.diff(bounds)
            score = np.add.reduceat(logs, bounds[:-1])
            return {
                "n_tokens": size, "n_known": np.add.reduceat((count > 0).astype(np.int64), bounds[:-1]),
                "train_tokens": np.full(len(size), model.n_tokens), "base_score": np.add.reduceat(base, bounds[:-1]),
                "score": score, "perplexity": 10 ** (-score / size),
            }

        return function

    fields = "n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double"
    return measure_texts(docs, id_column, text, fields, measure, SCORED_BYTES)

"""Score texts for toxicity with a subsequence string kernel.

Insults are often written with letters added or left out, and inflected. The
kernel of two words is the weighted number of three-letter subsequences they
share: letters in order, gaps allowed, each skipped letter costing a factor.
So a new spelling stays close to the known ones.

A support vector machine learns on words. The Nyström method maps a word to its
kernel values with some landmark words, and as those values are themselves
sums over subsequences, the trained machine comes down to one weight for each
subsequence. A word's score is then a sum over the weights of its own, and long
corpora are scored at the speed of reading them. Letters with spaces or signs
between them are also read as one word. A sentence is as toxic as its worst
word, a text as its worst sentence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinylgraph.llm.batches import measure_texts
from vinylgraph.llm.text_arrays import Texts, find_words, lower_ascii, mixed, prefix_hashes, span_hashes, text_chunks

#: Distances of the second and third letter from the first.
GAPS = tuple((a, b) for b in range(2, 7) for a in range(1, b))
#: Factor for each letter of the span that a subsequence takes up.
DECAY = 0.6
#: Most bytes of single letters that are read together as a spelled-out word. Of a longer word, a part is scored.
SPELLED = 12
#: Subsequences are told apart by so many hash values.
SLOTS = 1 << 18
#: Most labelled texts to learn from, taken in the order of a hash of their id, and
#: their greatest length in characters; longer ones are not learned from.
MOST_LABELLED, LONGEST_LABELLED = 3000, 20_000
LANDMARKS = 400
ROUNDS = 4
_WEIGHTS = np.array([DECAY ** (b + 1) for _, b in GAPS], np.float32)
_LETTERS = mixed(np.arange(3 * 256, dtype=np.uint64)).reshape(3, 256)
_IS_LETTER = np.array([i >= 128 or chr(i).isalnum() for i in range(256)])
_START = mixed(np.array([999], np.uint64))[0]


def _subsequences(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slot, kind of gap and word of every subsequence in the words.

    The first letter of a word also counts with a mark before it, as word
    beginnings tell more than middles.
    """
    word = np.repeat(np.arange(len(starts), dtype=np.int32), ends - starts)
    at = np.arange(len(word)) + np.repeat(starts - np.append(0, np.cumsum(ends - starts)[:-1]), ends - starts)
    left = ends[word] - at
    slots, kinds, words = [], [], []
    for kind, (a, b) in enumerate(GAPS):
        i = at[left > b]
        value = _LETTERS[0][data[i]] + _LETTERS[1][data[i + a]] + _LETTERS[2][data[i + b]]
        value[i == starts[word[left > b]]] += _START
        slots.append((value >> np.uint64(7) & np.uint64(SLOTS - 1)).astype(np.int32))
        kinds.append(np.full(len(i), kind, np.int8))
        words.append(word[left > b])
    return np.concatenate(slots), np.concatenate(kinds), np.concatenate(words)


def _spelled_out(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' letters without separators; start, end and text of all neighbouring single letters read as one word."""
    at = np.flatnonzero(_IS_LETTER[data])
    new = np.diff(at, prepend=-2) > 1
    firsts = np.searchsorted(at, bounds[:-1])
    new[firsts[firsts < len(at)]] = True
    starts = np.flatnonzero(new)
    ends = np.append(starts, len(at))[1:]
    text = np.searchsorted(bounds, at[starts], "right") - 1
    letters = np.append(0, np.cumsum((data[at] & 0xC0) != 0x80))  # bytes that begin a letter
    long = np.append(0, np.cumsum(letters[ends] - letters[starts] > 1))
    found = [(starts[:0], ends[:0], text[:0])]
    for k in range(1, SPELLED):
        near = np.flatnonzero((long[k + 1 :] == long[: -k - 1]) & (ends[k:] - starts[:-k] <= SPELLED) & (text[k:] == text[:-k]))
        found.append((starts[near], ends[near + k], text[near]))
        if not len(near):
            break
    return data[at], *(np.concatenate(x) for x in zip(*found, strict=True))


def _norms(lengths: np.ndarray) -> np.ndarray:
    """Size of a word of each length in the kernel's space, if no subsequence repeats."""
    squares = sum(np.maximum(lengths - b, 0) * w * w for (_, b), w in zip(GAPS, _WEIGHTS, strict=True))
    return np.sqrt(np.maximum(squares, 1e-9))


@dataclass
class ToxicityModel:
    """A weight per subsequence, and the line from a text's worst word to its log odds."""

    weights: np.ndarray
    slope: float
    offset: float

    def worst_words(self, texts: Texts) -> np.ndarray:
        """Largest word score of each text; -1 for texts without words of three letters."""
        data, words = lower_ascii(texts.data), find_words(texts)
        worst = np.full(len(texts), -1.0)
        of_words = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
        for letters, starts, ends, text in ((data, words.starts, words.ends, of_words), _spelled_out(data, texts.bounds)):
            long = ends - starts >= 3
            starts, ends = starts[long], ends[long]
            if len(starts):
                slots, kinds, of = _subsequences(letters, starts, ends)
                sums = np.bincount(of, self.weights[slots] * _WEIGHTS[kinds], len(starts)) / _norms(ends - starts)
                np.maximum.at(worst, text[long], sums)
        return worst

    def scores(self, texts: Texts) -> np.ndarray:
        """Probability that each text is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.worst_words(texts) + self.offset, None, 30)))


def _features(strings: list[bytes]) -> np.ndarray:
    """Normalised subsequence counts of the words, a row each, over the slots that occur."""
    data = np.frombuffer(b" ".join(strings), np.uint8)
    size = np.array([len(s) for s in strings])
    starts = np.cumsum(size + 1) - size - 1
    slots, kinds, of = _subsequences(data, starts, starts + size)
    return slots, (_WEIGHTS[kinds] / _norms(size)[of]).astype(np.float32), of


def _machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray, passes: int = 12) -> np.ndarray:
    """Weights of a linear support vector machine, by dual coordinate descent."""
    w, alpha = np.zeros(x.shape[1]), np.zeros(len(x))
    norms = np.einsum("ij,ij->i", x, x) + 1e-9
    random = np.random.default_rng(0)
    for _ in range(passes):
        for i in random.permutation(len(x)):
            new = min(max(alpha[i] - (y[i] * (x[i] @ w) - 1) / norms[i], 0.0), cost[i])
            if new != alpha[i]:
                w += (new - alpha[i]) * y[i] * x[i]
                alpha[i] = new
    return w


def train_toxicity(texts: list[str | None], labels: list[int]) -> ToxicityModel:
    """Learn from texts with labels 0 and 1.

    All words of a harmless text are harmless; of a toxic text only some are
    toxic, and which is not known. Words that occur in no harmless text are
    tried first, those of more toxic texts with more weight; in each further
    round every toxic text puts forward the words that score highest in it, and
    the harmless words that score highest become landmarks. Without any label,
    all texts score 0.
    """
    labels = np.array(labels, bool)
    odds = float(np.log((labels.sum() + 0.5) / ((~labels).sum() + 0.5))) if len(labels) else -np.inf
    none = ToxicityModel(np.zeros(SLOTS, np.float32), 0.0, odds)
    if labels.all() or not labels.any():
        return none
    seen: dict[int, bytes] = {}
    pairs = []
    for chunk in text_chunks(pa.array(texts, pa.string())):
        data, words = lower_ascii(chunk.data), find_words(chunk)
        long = words.ends - words.starts >= 3
        of = np.repeat(np.arange(len(chunk)), np.diff(words.bounds))[long] + chunk.first
        hashes = span_hashes(prefix_hashes(data), words.starts, words.ends)[long]
        distinct, at = np.unique(hashes, return_index=True)
        raw = data.tobytes()
        for h, s, e in zip(distinct.tolist(), words.starts[long][at], words.ends[long][at], strict=True):
            seen.setdefault(h, raw[s:e])
        pairs.append(np.unique(np.stack([of.astype(np.uint64), hashes]), axis=1))
    of, hashes = np.concatenate(pairs, axis=1)
    if not len(hashes):
        return none
    names, word = np.unique(hashes, return_inverse=True)
    strings = [seen[h] for h in names.tolist()]
    toxic = labels[of.astype(np.int64)]
    bad, good = np.bincount(word[toxic], minlength=len(names)), np.bincount(word[~toxic], minlength=len(names))
    random = np.random.default_rng(1)
    harmless = np.flatnonzero(good)
    often = harmless[np.argsort(-good[harmless], kind="stable")[:1500]]
    harmless = np.union1d(often, random.choice(harmless, min(len(harmless), 6000), replace=False))
    parts, sizes = [], []
    for k in range(0, len(strings), 4096):  # sorted in parts, which takes less memory
        slots, values, owner = _features(strings[k : k + 4096])
        order = np.argsort(owner, kind="stable")
        parts.append((slots[order], values[order]))
        sizes.append(np.bincount(owner, minlength=len(strings[k : k + 4096])))
    slots, values = (np.concatenate(x) for x in zip(*parts, strict=True))
    del parts
    bounds = np.append(0, np.cumsum(np.concatenate(sizes)))

    def kernel_with(vectors: np.ndarray, place: np.ndarray, rows: np.ndarray) -> np.ndarray:
        out = np.zeros((len(rows), vectors.shape[1]), np.float32)
        for k, r in enumerate(rows):
            part = slice(bounds[r], bounds[r + 1])
            out[k] = values[part] @ vectors[place[slots[part]]]
        return out

    only_bad = np.flatnonzero((good == 0) & (bad > 0))
    suspects = only_bad[np.argsort(-bad[only_bad], kind="stable")[:2000]]
    tox_docs = of[toxic].astype(np.int64)
    tox_words = word[toxic]
    marked = random.choice(harmless, min(len(harmless), LANDMARKS // 2), replace=False)
    for _ in range(ROUNDS):
        if not len(suspects):
            return none
        marks = np.concatenate([suspects[: LANDMARKS // 2], marked])
        used = np.unique(np.concatenate([slots[bounds[r] : bounds[r + 1]] for r in marks]))
        place = np.full(SLOTS, len(used), np.int32)  # all other subsequences share a row of zeros
        place[used] = np.arange(len(used))
        vectors = np.zeros((len(used) + 1, len(marks)), np.float32)
        for k, r in enumerate(marks):
            np.add.at(vectors[:, k], place[slots[bounds[r] : bounds[r + 1]]], values[bounds[r] : bounds[r + 1]])
        among = kernel_with(vectors, place, marks).astype(np.float64)
        size, turn = np.linalg.eigh((among + among.T) / 2)
        root = turn[:, size > 1e-4] / np.sqrt(size[size > 1e-4])
        rows = np.concatenate([suspects, harmless])
        x = np.hstack([kernel_with(vectors, place, rows) @ root, np.full((len(rows), 1), 0.3)])
        y = np.append(np.ones(len(suspects)), -np.ones(len(harmless)))
        cost = np.append(np.minimum(bad[suspects], 50) / 3, np.ones(len(harmless)))
        w = _machine(x, y, cost)
        weight = np.zeros(SLOTS, np.float32)
        weight[used] = vectors[:-1] @ (root @ w[:-1])
        score = np.add.reduceat(weight[slots] * values, bounds[:-1], dtype=np.float64) + 0.3 * w[-1]
        wrong = np.setdiff1d(np.flatnonzero(good)[np.argsort(-score[good > 0])[:1500]], harmless)
        harmless = np.union1d(harmless, wrong)
        marked = harmless[np.argsort(-score[harmless], kind="stable")[: LANDMARKS // 2]]
        best = np.lexsort((-score[tox_words], tox_docs))
        rank = np.arange(len(best)) - np.searchsorted(tox_docs[best], tox_docs[best])
        suspects = np.unique(tox_words[best][(rank < 3) & (good[tox_words[best]] == 0)])
        suspects = suspects[np.argsort(-bad[suspects], kind="stable")]

    model = ToxicityModel(weight, 1.0, 0.0)
    worst = np.concatenate([model.worst_words(c) for c in text_chunks(pa.array(texts, pa.string()))])
    slope, offset = 4.0, 0.0
    share = np.where(labels, 0.5 / labels.sum(), 0.5 / (~labels).sum())
    for _ in range(4000):
        error = (1 / (1 + np.exp(-np.clip(slope * worst + offset, -30, 30))) - labels) * share
        slope, offset = slope - 20 * (error @ worst), offset - 20 * error.sum()
    return ToxicityModel(weight, float(slope), float(offset))


def score_toxicity(docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text: str = "text", most_labelled: int = MOST_LABELLED) -> DataFrame:
    """Toxicity of every text: the id, ``score`` (0 to 1) and ``predicted`` (1 from 0.5).

    ``labelled`` has ``id``, ``text`` and ``label`` (0 or 1); rows without a
    label are left out. The model is fitted on at most ``most_labelled`` of
    them, those with the smallest hash of their id, so its size doesn't follow
    the corpus; all texts are scored, whole. NULL and empty texts get the
    score of a text without words.
    """
    order = F.xxhash64(F.col("id").cast("string"))
    usable = labelled.where("label in (0, 1)").where(F.coalesce(F.length("text"), F.lit(0)) <= LONGEST_LABELLED)
    last = usable.select(order.alias("place")).orderBy("place").limit(most_labelled).agg(F.max("place")).first()[0]
    rows = usable.where(order <= F.lit(last)).select("id", "text", "label").collect()
    rows = sorted(rows, key=lambda row: (row.id is None, row.id, row.text or ""))
    model = docs.sparkSession.sparkContext.broadcast(train_toxicity([r.text for r in rows], [r.label for r in rows]))

    def measure():
        def function(texts: Texts) -> dict[str, np.ndarray]:
            scores = model.value.scores(texts)
            return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

        return function

    return measure_texts(docs, id_column, text, "score double, predicted int", measure)

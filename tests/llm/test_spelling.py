"""Spelling variants against a comparison of every two words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from vinylgraph.llm.spelling import count_words, number_nodes, spelling_variants


def _near(a: str, b: str) -> bool:
    """Whether one letter inserted, deleted or replaced tells the words apart."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def variants(counts: dict[str, int]) -> dict[str, tuple]:
    """``word: (form, root, n, n_near, form_n)`` by comparing all words with each other."""
    form, near = {}, {}
    for word, n in counts.items():
        near[word] = [other for other in counts if _near(word, other)]
        best = min(near[word], key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 5 * n else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {word: (form[word], root(word), n, len(near[word]), counts.get(form[word])) for word, n in counts.items()}


def _rows(df):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


def test_equals_comparing_all_words(spark):
    r = random.Random(4)
    words = ["".join(r.choice("abé") for _ in range(r.randint(6, 8))) for _ in range(150)]
    counts = Counter({word: r.choice([4, 5, 6, 26, 130, 700]) for word in words} | {"zzzzzz": 5, "zzzzzzz": 25, "zzzzzzzz": 125, "a" * 3000: 9})
    texts = [" ".join([word] * n) for word, n in counts.items()] + [None, "", "short 12345678 ÀÀÀÀÀÀ"]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(4)
    want = variants({word: n for word, n in counts.items() if n >= 5})
    assert any(root not in (word, form) for word, (form, root, *_) in want.items())  # some chain has two steps
    assert _rows(spelling_variants(docs)) == want


def test_words_end_at_other_characters(spark):
    docs = spark.createDataFrame([("ABCDEF-abcdef'ÀBCDÉF abcdefğ abcde",), (None,)], "text string")
    assert dict(count_words(docs).collect()) == {"abcdef": 3, "ÀbcdÉf": 1}


def test_no_words(spark):
    for rows in ([], [("",), (None,), ("one two",)]):
        assert spelling_variants(spark.createDataFrame(rows, "text string")).count() == 0


@pytest.mark.parametrize("ranges", [1, 2, 7])
def test_trie_nodes_are_the_starts(ranges):
    r = random.Random(5)
    words = sorted({"".join(r.choice("ab") for _ in range(r.randint(1, 9))) for _ in range(200)})
    parts = [words[len(words) * k // ranges : len(words) * (k + 1) // ranges] for k in range(ranges)]
    lasts = [part[-1] for part in parts]
    nodes = {}
    for k, part in enumerate(parts):
        for word, path in number_nodes(iter(part), k, lasts):
            for length, node in enumerate(path):
                assert nodes.setdefault(word[:length], node) == node
    assert len(set(nodes.values())) == len(nodes)

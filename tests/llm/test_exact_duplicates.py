"""Exact duplicates against plain grouping, with common and rare texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from vinylgraph.llm.exact_duplicates import exact_duplicates, misra_gries


def _expected(rows):
    """Digest, group size and largest id by plain grouping."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    groups = defaultdict(list)
    for i, text in rows:
        groups[(text or "").translate(lower)].append(i)
    return {
        hashlib.sha256(text.encode()).hexdigest(): (len(ids), max((i for i in ids if i is not None), default=None)) for text, ids in groups.items()
    }


@pytest.mark.parametrize("common", [2, 10, 10_000])
def test_equals_plain_grouping(spark, common):
    r = random.Random(1)
    texts = ["Not found"] * 300 + ["not FOUND"] * 50 + ["É", "é", None, "", " ", "a\u0000b"] * 5 + [f"text {r.randint(0, 200)}" for _ in range(600)] + ["long " * 50_000] * 2
    r.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, digest string, row int").repartition(5)
    got = exact_duplicates(docs, common=common).collect()
    want = _expected(rows)
    assert sorted(row.doc_id for row in got) == list(range(len(rows)))
    assert {row.text_sha256: (row.group_size, row.keep_id) for row in got} == want
    assert all(row.kept == (row.doc_id == row.keep_id) for row in got)


def test_one_row_stays_where_ids_repeat_or_are_missing(spark):
    rows = [(1, "a"), (1, "A"), (None, "a"), (None, "b"), (None, "B"), (2, "c")]
    got = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((row.keep_id, row.group_size) for row in got if row.kept) == Counter([(1, 3), (None, 2), (2, 1)])


def test_no_rows(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_summary_misses_little_of_a_frequent_value():
    r = random.Random(2)
    values = [r.choice("abc") if r.random() < 0.5 else str(r.randint(0, 10**6)) for _ in range(20_000)]
    counts = misra_gries((values[k : k + 500] for k in range(0, len(values), 500)), 20)
    assert len(counts) <= 20
    assert all(n - len(values) / 21 <= counts[value] <= n for value, n in Counter(values).most_common(3))

"""The tree of a dataset against one built plainly, level by level."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from vinylgraph.llm import merkle


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _climb(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf its siblings from below."""
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        runs = [level[k : k + 8] for k in range(0, len(level), 8)]
        for path, k in zip(paths, at, strict=True):
            path.append("".join(runs[k // 8][: k % 8] + runs[k // 8][k % 8 + 1 :]))
        at, level = [k // 8 for k in at], [_hash(*run) for run in runs]
    return level[0], paths


def _expected(rows):
    """``id: (leaf, subroot, root, siblings)`` for rows of an id, a part and a text."""
    leaf = lambda *values: _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))
    parts = defaultdict(list)
    for i, part, text in sorted(rows, key=lambda row: row[0]):
        parts[(part is not None, (part or "").encode())].append((i, leaf(i, part, text)))
    trees = {part: _climb([h for _, h in parts[part]]) for part in sorted(parts)}
    root, tops = _climb([subroot for subroot, _ in trees.values()])
    return {
        i: (h, subroot, root, path + top)
        for (part, (subroot, paths)), top in zip(trees.items(), tops, strict=True)
        for (i, h), path in zip(parts[part], paths, strict=True)
    }


def _traced(docs):
    return merkle.trace_versions(
        docs, "doc_id", "part", merkle.leaf(F.col("doc_id"), F.col("part"), F.col("text")), merkle.leaf(F.col("doc_id"), F.col("part"), F.col("received"))
    )


@pytest.mark.parametrize("block", [8, 64, 4096])
def test_equals_a_plain_tree(spark, monkeypatch, block):
    monkeypatch.setattr(merkle, "BLOCK", block)
    monkeypatch.setattr(merkle, "DEPTH", {8: 1, 64: 2, 4096: 4}[block])
    parts = ["en"] * 600 + [None, "", "de", "é", "z"] * 13 + [f"p{k}" for k in range(9)]
    rows = [(7 * k, part, None if k % 50 == 3 else f"Text {k}" * (k % 3)) for k, part in enumerate(parts)]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, part string, text string, hash string, at int").repartition(3)
    got = _traced(docs.withColumn("received", F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text")))).collect()
    want = _expected(rows)
    assert len(got) == len(rows)
    assert {r.doc_id: (r.leaf, r.subroot, r.root, [a + b for a, b in zip(r.before, r.after, strict=True)]) for r in got} == want
    texts = {i: text for i, _, text in rows}
    assert all((r.copied[-1] == r.root) == (r.doc_id % 2 == 1 or (texts[r.doc_id] or "").islower() or not texts[r.doc_id]) for r in got)


def test_a_version_is_the_tree_of_the_changed_rows(spark):
    rows = [(k, "en" if k % 3 else "de", f"Text {k}") for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, part string, text string")
    got = {r.doc_id: r.copied for r in _traced(docs.withColumn("received", F.lower("text"))).collect()}
    for k in (0, 17, 39):
        changed = [(i, part, text.lower() if i == k else text) for i, part, text in rows]
        leaf, _, root, path = _expected(changed)[k]
        assert (got[k][0], got[k][-1], len(got[k])) == (leaf, root, len(path) + 1)


def test_small_and_odd_tables(spark):
    schema = "doc_id long, part string, text string, received string"
    assert _traced(spark.createDataFrame([], schema)).count() == 0
    one = _traced(spark.createDataFrame([(1, None, "a", "a")], schema)).first()
    assert one.leaf == one.subroot == one.root == one.copied[-1] and one.before == one.after == []
    repeated = _traced(spark.createDataFrame([(1, "x", "a", "a"), (1, "x", "a", "a"), (None, "x", None, None)], schema)).collect()
    assert len(repeated) == 3 and len({r.root for r in repeated}) == 1 and all(r.copied[-1] == r.root for r in repeated)

"""A Merkle tree over a dataset's rows, and a version of it for every received row.

Each row is a leaf. The leaves of a part of the dataset (a language, say) form
one tree in the order of their ids, and the roots of these trees form the last
one. Eight consecutive nodes have one node above them.

The tree is persistent: a changed leaf makes a new version of it that shares all
nodes but those above that leaf, so a version is no more than this short list of
copied nodes. Trees are cut into aligned blocks of 4,096 nodes, each a subtree
of its own. One task builds a block's nodes and copies those that its versions
change; the blocks' top nodes are the leaves of the levels above, built alike.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from vinylgraph.llm.stored import stored

#: Nodes below one node.
WIDTH = 8
#: Levels within a block.
DEPTH = 4
BLOCK = WIDTH**DEPTH

_NODES = "tree string, at long, size long, hash string"
_ABOVE = "before array<string>, after array<string>, subroot string, root string"


def leaf(*values: Column) -> Column:
    """The hash of a row's values: each as its length in bytes, ``:`` and its text, or ``-`` for NULL."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def node(*below: str) -> str:
    """The hash above some nodes."""
    return sha256("".join(below).encode()).hexdigest()


def build_block(leaves: list[str], levels: int | None) -> list[list[str]]:
    """The nodes of a subtree, level by level from its leaves to its top.

    A block that is a whole tree ends where one node is left; one of a larger tree has ``levels`` above its leaves.
    """
    tree = [leaves]
    while len(tree) <= levels if levels else len(tree[-1]) > 1:
        tree.append([node(*tree[-1][k : k + WIDTH]) for k in range(0, len(tree[-1]), WIDTH)])
    return tree


def siblings(tree: list[list[str]], at: int) -> tuple[list[str], list[str]]:
    """For each level below the top, the nodes before and after those on the way up from leaf ``at``."""
    before, after = [], []
    for level in tree[:-1]:
        first = at - at % WIDTH
        before.append("".join(level[first:at]))
        after.append("".join(level[at + 1 : first + WIDTH]))
        at //= WIDTH
    return before, after


def copy_path(changed: str, before: list[str], after: list[str]) -> list[str]:
    """The nodes that a version with this leaf has of its own, up to its root."""
    copied = [changed]
    for left, right in zip(before, after, strict=True):
        copied.append(node(left, copied[-1], right))
    return copied


def _levels(size: int) -> int | None:
    return DEPTH if size > BLOCK else None


def _tops(nodes: DataFrame) -> DataFrame:
    """The top node of each block, numbered as a node of the level above."""

    def top(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        tree, at, size = (table[name][0].as_py() for name in ("tree", "at", "size"))
        above = build_block(table["hash"].to_pylist(), _levels(size))[-1][0]
        return pa.table({"tree": [tree], "at": [at // BLOCK], "size": [-(-size // BLOCK)], "hash": [above]})

    return nodes.select("tree", "at", "size", "hash").groupBy("tree", F.expr(f"at div {BLOCK}")).applyInArrow(top, _NODES)


def _levels_above(nodes: DataFrame) -> list[DataFrame]:
    """The nodes and the top nodes of their blocks, of those nodes' blocks, and so on until each tree has one left."""
    levels = [nodes]
    while len(levels) == 1 or not levels[-1].where("size > 1").isEmpty():
        levels.append(stored(_tops(levels[-1]), "tree_nodes"))
    return levels


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``at``, a row's place within its tree, and ``size``, the tree's number of rows.

    Rows are dealt out by ranges of the order, so that a tree of any size is
    spread over many tasks. Each task's rows have ascending numbers; what a
    range's rows of a tree start from is the sum of those in earlier ranges.
    """
    dealt = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    dealt = stored(dealt.withColumn("place", F.monotonically_increasing_id()).withColumn("range", F.shiftright("place", 33)), "numbered")
    ranges = dealt.groupBy("tree", "range").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    ranges = ranges.select(
        "tree", "range", F.sum("n").over(tree).alias("size"), (F.sum("n").over(tree.orderBy("range")) - F.col("n") - F.col("first")).alias("shift")
    )
    return dealt.join(ranges, ["tree", "range"]).withColumn("at", F.col("place") + F.col("shift")).drop("place", "range", "shift")


def _placed(nodes: DataFrame, above: DataFrame, versions: bool = False) -> DataFrame:
    """The nodes with ``before`` and ``after``, their siblings on all levels up to the root.

    ``above`` has the same for the top node of each block, by ``tree`` and ``block``. With ``versions``, ``copied``
    are the nodes of the version that has ``received`` in a leaf's place.
    """
    added = StructType.fromDDL(_ABOVE + (", copied array<string>" if versions else ""))

    def place(own: pa.Table, top: pa.Table) -> pa.Table:
        own, up = own.sort_by("at"), top.to_pylist()[0]
        tree = build_block(own["hash"].to_pylist(), _levels(own["size"][0].as_py()))
        paths = [siblings(tree, k) for k in range(len(own))]
        paths = [(before + up["before"], after + up["after"]) for before, after in paths]
        new = {"before": [p[0] for p in paths], "after": [p[1] for p in paths]} | {name: [up[name]] * len(own) for name in ("subroot", "root")}
        if versions:
            new["copied"] = [copy_path(leaf, *path) for leaf, path in zip(own["received"].to_pylist(), paths, strict=True)]
        return pa.table(dict(zip(own.column_names, own.columns, strict=True)) | {f.name: pa.array(new[f.name], to_arrow_type(f.dataType)) for f in added})

    blocks = nodes.groupBy("tree", F.expr(f"at div {BLOCK}"))
    return blocks.cogroup(above.groupBy("tree", "block")).applyInArrow(place, StructType([*nodes.schema, *added]))


def _below(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """What ``above`` is for the blocks of the lowest level, from what it is for those of the last but one."""
    for nodes in reversed(levels[1:-1]):
        above = stored(_placed(nodes, above).select("tree", F.col("at").alias("block"), "before", "after", "subroot", "root"), "tree_paths")
    return above


def trace_versions(docs: DataFrame, id_column: str, part: str, original: Column, received: Column) -> DataFrame:
    """Each row's place in the tree, and the version of the tree with the row as it was received.

    ``original`` and ``received`` are leaves (see ``leaf``). Returns the id and

    * ``leaf``, ``subroot`` and ``root``: the row's hash, and the roots of its part and of the whole tree;
    * ``before`` and ``after``: its proof, for each level the joined hashes of its siblings on either side;
    * ``copied``: the nodes that the version has of its own, from the received leaf to the root.

    The last of ``copied`` equals ``root`` only if the received row is the original. Parts are in the order of their
    names' bytes, NULL first; rows in that of their ids, NULL first. Rows of equal id are leaves of their own.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))  # NULL comes first and is unlike an empty name
    rows = docs.select(
        F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"), tree.alias("tree"), original.alias("hash"), received.alias("received")
    )
    levels = _levels_above(stored(_numbered(stored(rows, "leaves"), "id", "row"), "leaves_in_order"))
    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("part"), "hash")
    last = _levels_above(stored(_numbered(subroots, "part"), "subroots"))

    none = F.array().cast("array<string>")
    top = last[-1].select("tree", F.lit(0).cast("long").alias("block"), none.alias("before"), none.alias("after"), F.lit("").alias("subroot"), F.col("hash").alias("root"))
    parts = _placed(last[0], _below(last, top)).select(F.col("part").alias("tree"), F.lit(0).cast("long").alias("block"), "before", "after", F.col("hash").alias("subroot"), "root")
    traced = _placed(levels[0], _below(levels, stored(parts, "tree_paths")), versions=True)
    return traced.select(F.col("id").alias(id_column), F.col("hash").alias("leaf"), "subroot", "root", "before", "after", "copied")


def proof(before: Column, after: Column) -> Column:
    """The hash of a row's siblings, level by level, left to right."""
    return F.sha2(F.array_join(F.zip_with(before, after, lambda left, right: F.concat(left, right)), ""), 256)

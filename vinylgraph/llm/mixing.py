"""Mix the sources of a corpus to target weights.

Sources are the leaves of a tree (domain, language, source). A token budget
runs down the tree by weight. A node that can't fill its share leaves the rest
to its siblings, and only what all of them can't take goes to their parent's
siblings. Each leaf then supplies a prefix of its documents, shuffled anew in
each epoch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinylgraph.llm.stored import stored

#: Words, as a count of tokens that needs no tokenizer.
WORDS = r"[^\x20\x09-\x0D]+"
#: Slices of an epoch's random order; only the slice that the budget ends in is sorted.
SLICES = 4096


def _join_nodes(rows: DataFrame, nodes: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with their node's other columns; NULL is a node like any other."""
    nodes = nodes.withColumnsRenamed({key: f"{key}_of_node" for key in keys})
    same = reduce(lambda a, b: a & b, [F.col(key).eqNullSafe(F.col(f"{key}_of_node")) for key in keys])
    return rows.join(nodes, same).drop(*(f"{key}_of_node" for key in keys))


def share_budgets(leaves: DataFrame, levels: list[str], total: Column, most_epochs: int) -> DataFrame:
    """Budget of every leaf of the tree.

    ``leaves`` has the ``levels``, for each level a weight ``{level}_weight``
    among the node's siblings, and ``tokens``. At each level the budget B of
    the parent is dealt so that a child gets min(weight * x, capacity) and all
    children together B. Taken in order of capacity per weight, the children
    that are full come first, so x is the largest of the values that follow
    from each guess at their number: running sums instead of rounds. A leaf of
    weight 0, or below such a node, can supply nothing.
    """
    wanted = reduce(lambda a, b: a & b, [F.col(f"{level}_weight") > 0 for level in levels])
    capacity = F.when(wanted, F.col("tokens") * most_epochs).otherwise(0)
    budgets = leaves.withColumn("budget", F.least(total, F.sum(capacity).over(Window.partitionBy())))
    for k, level in enumerate(levels):
        nodes = budgets.groupBy(*levels[: k + 1]).agg(
            F.sum(capacity).cast("double").alias("capacity"), F.max(f"{level}_weight").cast("double").alias("weight"), F.max("budget").alias("above")
        )
        siblings = Window.partitionBy(*levels[:k]).orderBy(F.try_divide("capacity", "weight").asc_nulls_last(), level)
        before = siblings.rowsBetween(Window.unboundedPreceding, -1)
        after = siblings.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        level_if_all_before_are_full = F.try_divide(
            F.col("above") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0)), F.sum("weight").over(after)
        )
        nodes = nodes.withColumn("level", level_if_all_before_are_full)
        filled = F.coalesce(F.max("level").over(Window.partitionBy(*levels[:k])), F.lit(0.0)) * F.col("weight")
        nodes = nodes.select(*levels[: k + 1], F.least("capacity", filled).alias("share"))
        budgets = _join_nodes(budgets.drop("budget"), nodes, levels[: k + 1]).withColumnRenamed("share", "budget")
    return budgets


def mix_sources(
    docs: DataFrame,
    levels: dict[str, Column],
    weights: dict[str, dict[str, float]],
    total_tokens: int | None = None,
    most_epochs: int = 2,
    seed: int = 0,
    text: str = "text",
) -> DataFrame:
    """Documents drawn so that each node of the source tree has its weight.

    ``levels`` names the tree's levels from the top, each with the column
    that gives a row's node; ``weights`` gives nodes' weights among their
    siblings, 1 where none is named. ``total_tokens`` is the size wanted, in
    words; None means as many as the corpus holds. A document comes at most
    ``most_epochs`` times; beyond a source's first pass its documents start
    again in another order.

    Returns the documents' columns, a row for each time that a document is
    drawn. The document in which a leaf's budget ends is included whole. NULL
    nodes are a node of their own; texts without words add nothing to a
    budget and are drawn with their place in the order. Repeated rows are
    drawn each. No leaf is gathered in one task: a leaf's order is cut into
    slices, summed slice by slice, and sorted only in the slice that its
    budget ends in.
    """
    names = list(levels)
    own = {name: f"_mix_{name}" for name in names}
    tokens = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORDS)).cast("long")
    order = F.xxhash64(F.lit(seed), F.col("_mix_epoch"), *docs.columns)
    epochs = F.explode(F.sequence(F.lit(0), F.lit(most_epochs - 1)))
    rows = docs.select("*", *(levels[n].alias(own[n]) for n in names), tokens.alias("_mix_tokens"))
    sizes = rows.select(*own.values(), "_mix_tokens", epochs.alias("_mix_epoch"), *docs.columns).select(
        *own.values(), "_mix_epoch", F.pmod(F.shiftright(order, 20), F.lit(SLICES)).alias("_mix_slice"), "_mix_tokens"
    )
    keys = [*own.values(), "_mix_epoch", "_mix_slice"]
    slices = stored(sizes.groupBy(*keys).agg(F.sum("_mix_tokens").alias("tokens")), "mix_slices")

    leaves = slices.where("_mix_epoch = 0").groupBy(*own.values()).agg(F.sum("tokens").alias("tokens"))
    for n in names:
        known = F.create_map(*(F.lit(x) for pair in weights.get(n, {}).items() for x in (pair[0], float(pair[1]))))
        weight = F.coalesce(F.try_element_at(known, F.col(own[n]).cast("string")), F.lit(1.0)) if weights.get(n) else F.lit(1.0)
        leaves = leaves.withColumn(f"{own[n]}_weight", weight)
    total = F.lit(float(total_tokens)) if total_tokens is not None else F.sum("tokens").over(Window.partitionBy()).cast("double")
    budgets = share_budgets(leaves, list(own.values()), total, most_epochs)

    so_far = Window.partitionBy(*own.values()).orderBy("_mix_epoch", "_mix_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_mix_before", F.coalesce(F.sum("tokens").over(so_far), F.lit(0)))
    last = F.min(F.when(F.col("_mix_before") + F.col("tokens") >= F.col("budget"), F.struct("_mix_epoch", "_mix_slice", "_mix_before")))
    ends = _join_nodes(slices, budgets.select(*own.values(), "budget"), list(own.values()))
    ends = ends.groupBy(*own.values(), "budget").agg(last.alias("_mix_end"))
    ends = ends.where("budget > 0").withColumn("_mix_left", F.col("budget") - F.col("_mix_end._mix_before")).drop("budget")
    ends = stored(ends, "mix_ends")  # a row per source: where Spark finds it small, the texts stay where they are

    drawn = _join_nodes(rows, ends, list(own.values())).withColumn("_mix_epoch", epochs)
    drawn = drawn.withColumn("_mix_order", order).withColumn("_mix_slice", F.pmod(F.shiftright("_mix_order", 20), F.lit(SLICES)))
    place, end = F.struct("_mix_epoch", "_mix_slice"), F.struct("_mix_end._mix_epoch", "_mix_end._mix_slice")
    whole = drawn.where(F.col("_mix_end").isNull() | (place < end))
    ahead = Window.partitionBy(*keys).orderBy("_mix_order", "_mix_tokens").rowsBetween(Window.unboundedPreceding, -1)
    part = drawn.where(place == end).withColumn("_mix_ahead", F.coalesce(F.sum("_mix_tokens").over(ahead), F.lit(0)))
    return whole.select(*docs.columns).unionByName(part.where("_mix_ahead < _mix_left").select(*docs.columns))

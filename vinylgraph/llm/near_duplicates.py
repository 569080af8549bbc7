"""Find near-duplicate texts by the words they share.

Texts are compared as sets of five-word shingles. One hash function orders all
shingles, and a text's sketch is the set of its smallest values. Sketches are
turned into inverted lists, value by value; texts that meet in a list are
compared by the sketch of their union, and likely pairs on all their shingles.

Three things keep hot groups small. Texts with equal sets are one class from
the start. A text joins only the lists of its rarest values: so many that a
similar text must be in one of them. And links are sought in three steps:
each list's members are compared with one of them; then texts of different
groups are linked by their nearest candidates, until this joins no more
groups; only then are all members of different groups compared. That may be
many texts just below the threshold, so their pairs never leave the task that
compares them: it has the full sets and passes on only links that join groups.
A long list is dealt out to several tasks in blocks, each compared with each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinylgraph.llm.components import smallest_reachable
from vinylgraph.llm.stored import stored
from vinylgraph.llm.text_arrays import (
    find_words,
    lower_ascii,
    mixed,
    ngram_hashes,
    prefix_hashes,
    span_hashes,
    text_chunks,
)

#: Words in a shingle.
WORDS = 5
#: Values of a text kept to compare it, and how many of them may enter inverted lists.
SKETCH, LISTED = 128, 64
#: Standard deviations that an estimate may lie below the true similarity.
SAFETY = 4.3
#: Members of a list in a block.
MEMBERS = 8192
#: Numbers in a block of a matrix.
BLOCK = 4 << 20


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct shingles.

    A text of one to four words has one, the whole sequence; one without
    words has none.
    """
    for texts in text_chunks(column):
        words = find_words(texts)
        hashes = span_hashes(prefix_hashes(lower_ascii(texts.data)), words.starts, words.ends)
        grams = ngram_hashes(hashes, WORDS)
        for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
            yield np.unique(grams[a : b - WORDS + 1]) if b - a >= WORDS else ngram_hashes(hashes[a:b], b - a) if b > a else grams[:0]


def _arrays(sets: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, sets)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets).view(np.int64) if sets else np.zeros(0, np.int64)))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch.column(1)))
        # equal sets have equal sums; two sums of independent hashes make chance hits impossible in practice
        first = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
        second = np.array([mixed(s + np.uint64(1)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(first), pa.array(second), _arrays([s[:SKETCH] for s in sets])],
            ["id", "size", "key", "key2", "sketch"],
        )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), _arrays(list(shingle_sets(batch.column(1))))], ["id", "shingles"])


def _fewest(values: Column, similarity: float) -> Column:
    """Fewest values that the sketches of similar texts share, when so many were kept."""
    chance = F.floor(values * similarity - SAFETY * F.sqrt(values * (similarity * (1 - similarity))))
    return F.when(values < similarity * LISTED, F.ceil(values * similarity - 1e-9)).otherwise(chance)


def _spread(total: Column | np.ndarray, similarity: float) -> Column | np.ndarray:
    """Variance of the share of common values in a union's sketch, for similar texts.

    ``total`` is the sum of both texts' set sizes. The sketch is drawn from the
    union without putting values back, so little is left to chance when it
    holds most of the union.
    """
    return similarity * (1 - similarity) / SKETCH * (1 - SKETCH * (1 + similarity) / total)


def _alike(similarity: float) -> Column:
    """Whether the sketches of two texts share as much as those of similar texts must."""
    total = F.col("a.size") + F.col("b.size")
    whole = (F.col("a.size") <= SKETCH) & (F.col("b.size") <= SKETCH)
    exact = F.ceil(similarity / (1 + similarity) * total - 1e-9)
    some = SKETCH * (similarity - SAFETY * F.sqrt(F.greatest(_spread(total, similarity), F.lit(0.0)))) - 1
    return F.size(F.array_intersect("a.sketch", "b.sketch")) >= F.when(whole, exact).otherwise(some)


def _likely(similarity: float) -> Column:
    """Whether the smallest values of two texts' union say that they may be similar."""
    both = F.transform(F.array_intersect("a.sketch", "b.sketch"), _unsigned)
    union = F.slice(F.array_sort(F.transform(F.array_union("a.sketch", "b.sketch"), _unsigned)), 1, SKETCH)
    share = lambda u: F.size(F.array_intersect(both, u)) / F.size(u)
    estimate = F.element_at(F.transform(F.array(union), share), 1)
    variance = F.greatest(_spread(F.col("a.size") + F.col("b.size"), similarity), F.lit(0.0))
    return estimate >= similarity - SAFETY * F.sqrt(variance) - 1 / SKETCH


def _unsigned(value: Column) -> Column:
    """Order signed numbers as the unsigned ones with the same bits."""
    return value.bitwiseXOR(F.lit(-(2**63)))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", similarity: float = 0.85) -> DataFrame:
    """Group texts whose shingle sets have at least the given Jaccard similarity.

    Returns for each row the id, ``n_shingles`` (size of its set),
    ``component_id`` (the smallest id that can be reached over links, itself
    included) and ``kept`` (whether that is its own). Words are compared
    without regard to the case of A-Z. Texts without words (NULL, empty,
    blank) and rows without an id are linked with nothing. Rows with one id
    count as one text if their sets are equal.
    """
    own = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    rows = stored(own.mapInArrow(_sketches, "id long, size long, key long, key2 long, sketch array<long>"), "sketches")
    named = rows.where("size > 0 and id is not null")
    classes = stored(
        named.groupBy("key", "key2").agg(F.min("id").alias("id"), F.first("size").alias("size"), F.first("sketch").alias("sketch")), "classes"
    )
    lists = stored(_inverted_lists(classes, similarity), "lists")

    hubs = lists.groupBy("value").agg(F.min("id").alias("a"))
    first = lists.join(hubs, "value").where("a < id").select("a", F.col("id").alias("b")).distinct()
    about = classes.select("id", "size", "sketch")
    first = first.join(about.alias("a"), F.col("a") == F.col("a.id")).join(about.alias("b"), F.col("b") == F.col("b.id"))
    in_lists = stored(own.join(lists.select("id").distinct(), "id", "left_semi").mapInArrow(_full_sets, "id long, shingles array<long>"), "sets")
    in_lists = in_lists.dropDuplicates(["id"])
    links = stored(_verified(first.where(_alike(similarity) & _likely(similarity)).select("a.id", F.col("b.id").alias("b")).toDF("a", "b"), in_lists, similarity), "links")

    groups = smallest_reachable(links)
    while True:
        more = stored(_verified(_nearest(lists, about, groups, similarity), in_lists, similarity), "links")
        if more.isEmpty():
            break
        links = links.unionByName(more)
        groups = smallest_reachable(links)
    more = stored(_joining_links(lists, about, groups, in_lists, similarity), "links")
    if not more.isEmpty():
        groups = smallest_reachable(links.unionByName(more))

    component = classes.select("key", "key2", F.col("id").alias("node")).join(groups, "node", "left").select(
        "key", "key2", F.coalesce("component", "node").alias("component")
    )
    linked = rows.select("id", "size", F.when(F.col("id").isNotNull() & (F.col("size") > 0), F.col("key")).alias("key"), "key2").join(component, ["key", "key2"], "left")
    return linked.select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept"),
    )


def _inverted_lists(classes: DataFrame, similarity: float) -> DataFrame:
    """``value, id`` for the rarest values of each class that others have too."""
    kept = F.least(F.size("sketch"), F.lit(LISTED))
    values = classes.select("id", kept.alias("kept"), F.explode(F.slice("sketch", 1, LISTED)).alias("value"))
    common = values.groupBy("value").agg(F.count(F.lit(1)).alias("owners")).where("owners > 1")
    shared = values.join(common, "value")
    by_text = Window.partitionBy("id")
    alone = F.col("kept") - F.count(F.lit(1)).over(by_text)
    place = F.row_number().over(by_text.orderBy("owners", "value")) + alone
    return shared.select("value", "id", place.alias("place"), "kept").where(
        F.col("place") <= F.col("kept") - _fewest(F.col("kept"), similarity) + 1
    ).select("value", "id")


def _open_lists(lists: DataFrame, about: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of lists that several groups share, by list and ``part``: a pair of blocks, one in all but long lists.

    ``lists`` of a member are all of these lists that it is in.
    """
    placed = lists.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    open_lists = placed.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"))
    blocks = F.ceil(F.col("members") / MEMBERS)
    placed = stored(placed.join(open_lists.where("low < high").select("value", blocks.alias("blocks")), "value"), "open_lists")
    members = placed.groupBy("id").agg(F.first("component").alias("component"), F.array_sort(F.collect_set(F.struct("value", "blocks"))).alias("own"))
    members = members.join(about, "id").select("id", "component", "size", F.col("own.value").alias("lists"), "sketch", F.explode("own").alias("own"))
    block, other = F.pmod(F.xxhash64("id"), "own.blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("own.blocks") - 1))
    members = members.withColumn("block", block).withColumn("other", other)
    part = F.least("block", "other") * F.col("own.blocks") + F.greatest("block", "other")
    members = members.select(F.col("own.value").alias("value"), part.alias("part"), "id", "component", "size", "lists", "sketch")
    return members.repartition("value", "part").sortWithinPartitions("value", "part", "id")


def _nearest(lists: DataFrame, about: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """For each text the best candidate from another group in each list, as likely pairs ``a, b``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _lists(batches):
            for a, b in _alike_members(rows, similarity, nearest=True):
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    pairs = _open_lists(lists, about, groups).mapInArrow(compare, "a long, b long").distinct()
    pairs = pairs.join(about.alias("a"), F.col("a") == F.col("a.id")).join(about.alias("b"), F.col("b") == F.col("b.id"))
    return pairs.where(_likely(similarity)).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))


def _joining_links(lists: DataFrame, about: DataFrame, groups: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links ``a, b`` that join all groups between whose members there is a link.

    Members with a candidate in another group are found by their sketches, and compared again on all their shingles.
    A list passes on fewer rows than it has members, however many pairs are alike.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _lists(batches):
            found = [ids for pair in _alike_members(rows, similarity, nearest=False) for ids in pair]
            if found:
                yield from rows.select(["value", "part", "id", "component"]).filter(np.isin(rows["id"], np.concatenate(found))).to_batches()

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _lists(batches):
            a, b = _linked_groups(rows, similarity)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    found = stored(_open_lists(lists, about, groups).mapInArrow(find, "value long, part long, id long, component long"), "alike_members")
    found = found.join(sets, "id").select("value", "part", "id", "component", "shingles")
    return found.repartition("value", "part").sortWithinPartitions("value", "part", "id").mapInArrow(link, "a long, b long")


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each part of an inverted list, which follow each other."""
    last, parts = None, []
    for batch in batches:
        keys = np.column_stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
        edges = np.flatnonzero(np.any(np.diff(keys, axis=0), axis=1)) + 1
        for first, end in zip([0, *edges], [*edges, len(keys)], strict=True):
            if first == end:
                continue
            if parts and tuple(keys[first]) != last:
                yield pa.Table.from_batches(parts)
                parts = []
            last = tuple(keys[first])
            parts.append(batch.slice(first, end - first))
    if parts:
        yield pa.Table.from_batches(parts)


def _linked_groups(rows: pa.Table, similarity: float) -> tuple[list[int], list[int]]:
    """Links between members of different groups, none where earlier ones have already joined both."""
    ids, shingles = rows["id"].to_numpy(), _owned(rows["shingles"])
    size = np.bincount(shingles[0], minlength=len(ids))
    group = np.unique(rows["component"], return_inverse=True)[1]
    a, b = [], []
    height = max(64, BLOCK // len(ids))
    for top in range(0, len(ids), height):
        part = np.arange(top, min(top + height, len(ids)))
        shared = _in_common(*shingles, len(ids), part).astype(np.int64)
        similar = 100 * shared >= round(100 * similarity) * (size[part, None] + size[None] - shared)
        for row, own in zip(similar, part, strict=True):
            row &= group != group[own]
            while row.any():
                other = int(row.argmax())
                a.append(min(ids[own], ids[other]))
                b.append(max(ids[own], ids[other]))
                group[group == group[other]] = group[own]
                row &= group != group[own]
    return a, b


def _owned(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Owner and value of each element of a column of lists."""
    lists = column.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()


def _in_common(owner: np.ndarray, values: np.ndarray, members: int, part: np.ndarray) -> np.ndarray:
    """How many values each member of ``part`` shares with each of all members, by matrix products."""
    distinct, which, count = np.unique(values, return_inverse=True, return_counts=True)
    place = np.cumsum(count > 1) - 1
    owner, which = owner[count[which] > 1], place[which[count[which] > 1]]
    order = np.argsort(which, kind="stable")
    owner, which = owner[order], which[order]
    shared = np.zeros((len(part), members), np.float32)
    columns = int((count > 1).sum())
    width = min(columns, max(64, BLOCK // members))
    for low in range(0, columns, width or 1):
        a, b = np.searchsorted(which, [low, low + width])
        has = np.zeros((members, width), np.float32)
        has[owner[a:b], which[a:b] - low] = 1
        shared += has[part] @ has.T
    return shared


def _alike_members(rows: pa.Table, similarity: float, nearest: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a list's members from different groups whose sketches share enough.

    The members outside the list's largest group are compared with all. A
    pair is reported by the first list that it has in common only; with
    ``nearest``, only the best candidate of each member.
    """
    value = rows["value"][0].as_py()
    ids, component, size = (rows.column(k).to_numpy() for k in ("id", "component", "size"))
    _, group, members = np.unique(component, return_inverse=True, return_counts=True)
    outside = group != members.argmax()
    sketches = _owned(rows.column("sketch"))
    owner, listed = _owned(rows.column("lists"))
    earlier = owner[listed < value], listed[listed < value]
    few = np.flatnonzero(outside)
    height = max(64, BLOCK // len(ids))
    for top in range(0, len(few), height):
        part = few[top : top + height]
        shared = _in_common(*sketches, len(ids), part)
        total = size[part, None] + size[None]
        whole = (size[part, None] <= SKETCH) & (size[None] <= SKETCH)
        some = SKETCH * (similarity - SAFETY * np.sqrt(np.maximum(_spread(total, similarity), 0))) - 1
        enough = shared >= np.where(whole, np.ceil(similarity / (1 + similarity) * total - 1e-9), some)
        enough &= group[part, None] != group[None]
        enough &= _in_common(*earlier, len(ids), part) == 0
        if nearest:
            first = np.flatnonzero(enough.any(axis=1))
            second = np.where(enough, shared / np.minimum(total, 2 * SKETCH), -1)[first].argmax(axis=1)
        else:
            first, second = np.nonzero(enough & (~outside[None] | (part[:, None] < np.arange(len(ids))[None])))
        yield ids[part[first]], ids[second]


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` that are similar on all their shingles."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    enough = 100 * both >= round(100 * similarity) * (F.size("of_a") + F.size("of_b") - both)
    return pairs.join(left, "a").join(right, "b").where(enough).select("a", "b")


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text: str = "text", similarity: float = 0.85) -> DataFrame:
    """The rows that ``near_duplicates`` keeps, with all their columns."""
    dropped = near_duplicates(docs, id_column, text, similarity).where("not kept").select(F.col(id_column).alias("_dropped")).distinct()
    return docs.join(dropped, docs[id_column] == dropped["_dropped"], "left_anti")

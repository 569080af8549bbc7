"""Find benchmark items inside training documents.

An item is short and a document may be very long, so their similarity says
little; what counts is how much of the item the document contains. Items are
partitioned by size. An item of n shingles whose fraction t is contained in a
document misses at most (1 - t) n of them there, so the document holds one of
the item's (1 - t) n + 1 smallest hash values. Those few values are its MinHash
sketch. Documents are searched for them alone, and only below the largest
value of any sketch, and the few pairs found are verified on all shingles.

Everything here is DataFrame operations and SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinylgraph.llm.stored import stored

#: Words in a shingle.
WORDS = 5
#: Least fraction of an item's shingles inside a document.
CONTAINMENT = 0.8


def shingles(text: Column) -> Column:
    """Hashes of every five consecutive words; case and punctuation don't count.

    A text of one to four words has one hash, that of all its words.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    several = lambda w: F.transform(
        F.sequence(F.lit(1), F.size(w) - (WORDS - 1)), lambda i: F.xxhash64(*(F.element_at(w, i + k) for k in range(WORDS)))
    )
    none = F.array().cast("array<bigint>")
    of = lambda w: F.when(F.size(w) >= WORDS, several(w)).when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(none)
    return F.element_at(F.transform(F.array(words), of), 1)


def sketch_items(items: DataFrame, item_id: str, text: str, containment: float) -> DataFrame:
    """``item``, its distinct ``shingles`` and the ``sketch`` of its smallest hash values.

    The partition is the power of two above the item's number of shingles,
    ``size_class``; all its items keep as many values as its largest needs.
    """
    sets = items.select(F.col(item_id).alias("item"), F.array_distinct(shingles(F.col(text))).alias("shingles")).where(F.size("shingles") > 0)
    size_class = F.pow(F.lit(2), F.ceil(F.log2(F.size("shingles")))).cast("int")
    kept = F.floor(size_class * (1 - containment) + 1e-9).cast("int") + 1
    return sets.select("*", size_class.alias("size_class"), F.slice(F.array_sort("shingles"), 1, kept).alias("sketch"))


def find_contaminated(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text", containment: float = CONTAINMENT,
) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns the document's id, the item's, ``shared`` and ``item_shingles``
    (distinct five-word shingles in both, and in the item) and
    ``containment``, at least the given fraction. Items without words match
    nothing, shorter ones than five words only a document of just these
    words. NULL texts are empty; a repeated item or document is reported
    once for its id, by its best match. Which table is sent to all executors, if any, is
    left to Spark, which knows their sizes.
    """
    items = stored(sketch_items(items, item_id, item_text, containment), "item_sketches")
    wanted = items.select(F.explode("sketch").alias("hash")).distinct()
    top = wanted.agg(F.max("hash")).first()[0]
    own = docs.select(F.col(id_column).alias("doc"), F.col(text).alias("body"))
    values = own.select("doc", F.explode(shingles(F.col("body"))).alias("hash"))
    found = values.where(F.col("hash") <= F.lit(top).cast("long")).join(wanted, "hash", "left_semi")
    found = stored(found.distinct(), "found_values")
    pairs = found.join(items.select("item", F.explode("sketch").alias("hash")), "hash").select("doc", "item").distinct()

    sets = own.join(found.select("doc").distinct(), "doc", "left_semi").select("doc", F.array_distinct(shingles(F.col("body"))).alias("all"))
    shared = F.size(F.array_intersect("all", "shingles"))
    return (
        pairs.join(items.select("item", "shingles"), "item").join(sets, "doc")
        .select("doc", "item", shared.cast("long").alias("shared"), F.size("shingles").cast("long").alias("item_shingles"))
        .where(F.col("shared") >= F.col("item_shingles") * containment - 1e-9)
        .groupBy("doc", "item").agg(F.max(F.struct(F.col("shared") / F.col("item_shingles"), "shared", "item_shingles")).alias("best"))
        .select(F.col("doc").alias(id_column), F.col("item").alias(item_id), "best.shared", "best.item_shingles", F.col("best.col1").alias("containment"))
    )


def remove_contaminated(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    found = find_contaminated(docs, items, id_column, text, item_id, item_text).select(F.col(id_column).alias("_found")).distinct()
    return docs.join(found, docs[id_column] == found["_found"], "left_anti")

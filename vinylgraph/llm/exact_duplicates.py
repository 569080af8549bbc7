"""Find texts that are equal but for the case of A-Z.

Rows meet by the digest of their text. Some texts, such as an error page or an
empty one, may make up a third of a corpus, and all their rows would meet in one
task. So the common digests are found first: every task keeps a Misra-Gries
summary of those it reads, the summaries add up to a short list that misses no
common digest, and one more pass counts the listed ones exactly. The groups of
the common digests are then known before any row moves, and their rows are
finished where they are read. Only the others are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vinylgraph.llm.letter_case import lower_a_to_z
from vinylgraph.llm.stored import stored

#: A digest is common when more than one row in so many has it.
COMMON = 10_000


def misra_gries(values: Iterator[list], counters: int) -> dict:
    """Values with counts that are too low by at most one in ``counters`` of all.

    No more than ``counters`` values are kept after each list. When there are
    more, the count of the first one too many is taken off all of them.
    """
    counts: Counter = Counter()
    for some in values:
        counts.update(some)
        if len(counts) > counters:
            excess = sorted(counts.values(), reverse=True)[counters]
            counts = Counter({value: n - excess for value, n in counts.items() if n > excess})
    return counts


def common_digests(rows: DataFrame, one_in: int = COMMON) -> DataFrame:
    """The groups of all digests that more than ``1 / one_in`` of the rows have.

    ``rows`` has ``digest``, ``id`` and ``row``, a number of its own for each
    row. Returns ``digest``, ``group_size`` and ``last``, the row of the largest
    id; fewer than ``one_in`` rows.

    With twice as many counters as there can be common digests, a summary
    misses at most half of a common digest's rows. The summaries' counts add up
    to no more than all rows, so at most ``2 * one_in`` digests reach the other half.
    """
    counters = 2 * one_in

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = misra_gries((batch.column(0).to_pylist() for batch in batches), counters)
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["digest", "n"])

    total = rows.count()
    likely = rows.select("digest").mapInArrow(summarise, "digest binary, n long").groupBy("digest").agg(F.sum("n").alias("n"))
    likely = stored(likely.where(F.col("n") * counters >= total).select("digest"), "likely_digests")
    groups = rows.join(F.broadcast(likely), "digest").groupBy("digest").agg(F.count("*").alias("group_size"), F.max(F.struct("id", "row")).alias("last"))
    return groups.where(F.col("group_size") * one_in > total)


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", common: int = COMMON) -> DataFrame:
    """For every row, the one that stays of all rows with an equal text.

    Texts are equal when they are identical after A-Z are lower-cased. Returns
    the id, ``keep_id`` (the largest id of the equal texts), ``group_size``,
    ``kept`` and ``text_sha256``, the SHA-256 of the lower-cased text. Exactly
    one row of each group is kept, also where rows with one id repeat; a row
    without an id stays only if no equal one has an id. NULL counts as an empty
    text. Other columns are not looked at.
    """
    digest = F.unhex(F.sha2(lower_a_to_z(F.coalesce(F.col(text).cast("string"), F.lit(""))), 256))
    rows = docs.select(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"), digest.alias("digest"))
    rows = stored(rows, "digests")
    winners = stored(common_digests(rows, common), "common_digests")

    equal = Window.partitionBy("digest")
    others = rows.join(F.broadcast(winners.select("digest")), "digest", "left_anti").select(
        "*", F.count("*").over(equal).alias("group_size"), F.max(F.struct("id", "row")).over(equal).alias("last")
    )
    grouped = rows.join(F.broadcast(winners), "digest").unionByName(others)
    return grouped.select(
        F.col("id").alias(id_column), F.col("last.id").alias("keep_id"), "group_size", (F.col("row") == F.col("last.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )

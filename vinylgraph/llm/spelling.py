"""Group the words of a corpus that are spelling variants of one another.

Two words are near when one letter is inserted, deleted or replaced. Without
that letter, what is left of both is the same start and the same end. All words
form a trie by their starts and another by their ends. Once the nodes of both
are numbered, "the same start and the same end" is a pair of equal integers,
and near words are exactly those that meet at such a pair: a replaced letter is
skipped in both words, an inserted one only in the longer.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinylgraph.llm.stored import stored

#: Letters of western European languages; a word is a longest run of them.
LETTERS = "A-Za-zÀ-ÿ"
#: Fewest letters and occurrences of a word that is looked at.
LEAST_LETTERS = 6
LEAST_COUNT = 5
#: A variant's form is at least so many times as frequent.
RATIO = 5
#: Different words that a task counts before it passes its counts on.
COUNTED = 500_000


def count_words(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``word, n`` for every word with so many letters; A-Z are lower-cased, a NULL text has none."""
    pattern = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                counts.update(pattern.findall((value.as_py() or "").encode().lower().decode()))  # bytes know no case but that of A-Z
                if len(counts) > COUNTED:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return docs.select(F.col(text).cast("string")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def number_nodes(words: Iterator[str], range_number: int, lasts: list[str]) -> Iterator[tuple[str, list[int]]]:
    """Each of the ascending words with the trie nodes of its starts, from the empty one to the whole word.

    The words are one of several ranges of a sorted list. A start that only this
    range's words have gets the range's next number. The others are starts of the
    last word of some range; ``lasts`` has those words, and the first one with the
    start gives it the same number in all ranges.
    """
    before, nodes, next_node = "", [], range_number << 40
    for word in words:
        shared = next((k for k, (a, b) in enumerate(zip(before, word, strict=False)) if a != b), min(len(before), len(word)))
        del nodes[shared + 1 :]
        own = False
        for length in range(len(nodes), len(word) + 1):
            if not own:  # once a start is this range's own, all longer ones are
                start = word[:length]
                first = bisect_left(lasts, start)
                own = first == len(lasts) or not lasts[first].startswith(start)
            next_node += own
            nodes.append(next_node if own else -1 - (first << 40 | length))
        before = word
        yield word, list(nodes)


def trie_paths(words: DataFrame, spelled: Column, name: str) -> DataFrame:
    """``key``, the word as it is ``spelled``, with the trie nodes of all its starts as the array ``name``."""
    dealt = words.select(spelled.alias("key")).repartitionByRange("key").sortWithinPartitions("key")
    dealt = stored(dealt.withColumn("range", F.shiftright(F.monotonically_increasing_id(), 33)), "ranges_of_words")
    lasts = sorted(row.last for row in dealt.groupBy("range").agg(F.max("key").alias("last")).collect())  # one word a range

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
        for at, own in groupby(rows, lambda row: row[1]):
            for some in batched(number_nodes((key for key, _ in own), at, lasts), 5_000):
                keys, nodes = zip(*some, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(nodes, pa.list_(pa.int64()))], ["key", name])

    return dealt.repartition("range").sortWithinPartitions("range", "key").mapInArrow(number, f"key string, {name} array<long>")


def near_words(words: DataFrame) -> DataFrame:
    """The words that have near ones, with their number ``n_near`` and ``best``, the most frequent near word.

    ``words`` has distinct ``word`` and their count ``n``; ``best`` is a struct of minus the count and the word. It may
    be the word itself, when it is more frequent than all those near it.

    The rows of a pair of nodes are the words that have one letter between that start and that end, and the word that
    has none: no more than there are letters. Only counts and the best word come out of them, not pairs of words.
    """
    starts = trie_paths(words, F.col("word"), "starts").withColumnRenamed("key", "word")
    ends = trie_paths(words, F.reverse("word"), "ends").withColumn("word", F.reverse("key")).drop("key")
    letters = F.split("word", "")

    # "ab" comes from "aab" by skipping either "a"; only the first one of equal letters counts as inserted
    first = lambda k: F.coalesce(F.get("letters", k) != F.get("letters", k - 1), F.lit(True))
    pair = lambda k, skipped, inserted, whole: F.struct(
        F.get("starts", k).alias("start"), F.get("ends", F.size("letters") - k - skipped).alias("end"), inserted.alias("inserted"), F.lit(whole).alias("whole")
    )
    skips = F.transform(F.sequence(F.lit(0), F.size("letters") - 1), lambda k: pair(k, 1, first(k), False))
    wholes = F.transform(F.sequence(F.lit(0), F.size("letters")), lambda k: pair(k, 0, F.lit(False), True))
    met = (
        words.join(starts, "word").join(ends, "word").withColumn("letters", letters)
        .select(F.struct((-F.col("n")).alias("n"), "word").alias("own"), F.inline(F.concat(skips, wholes)))
    )
    here = Window.partitionBy("start", "end")
    of = lambda condition: F.min(F.when(condition, F.col("own"))).over(here)
    number = lambda condition: F.count_if(condition).over(here)
    whole, inserted = F.col("whole"), F.col("inserted")
    met = met.select(
        "own", "whole", "inserted", number(~whole).alias("replaced"), number(inserted).alias("longer"), number(whole).alias("shorter"),
        of(~whole).alias("best_replaced"), of(inserted).alias("best_longer"), of(whole).alias("best_shorter"),
    )
    near = F.when(whole, F.col("longer")).otherwise(F.col("replaced") - 1 + F.when(inserted, F.col("shorter")).otherwise(0))
    best = F.when(whole, F.col("best_longer")).otherwise(F.least("best_replaced", F.when(inserted, F.col("best_shorter"))))
    found = met.select(F.col("own.word").alias("word"), near.alias("near"), best.alias("best")).where("near > 0")
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def follow_forms(words: DataFrame) -> DataFrame:
    """``word, root``: the last word reached from each word that has a ``form``.

    In each round a word takes over how far its latest form has come, which doubles the steps.
    """
    reached = stored(words.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        reached = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return reached


def spelling_variants(
    docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, ratio: int = RATIO
) -> DataFrame:
    """The words of the texts, each with the more frequent spelling that it is a variant of.

    Returns a row for each word of at least ``least_letters`` letters that occurs ``least_count`` times or more:
    ``word``; ``form``, its most frequent near word (of equally frequent ones the first in code-point order) if that is at
    least ``ratio`` times as frequent, else NULL; ``root``, where following the forms ends, or the word itself; ``n``, its
    occurrences; ``n_near``, how many near words it has; ``form_n``, the form's occurrences. ``ratio`` must be above 1.

    A-Z are lower-cased; accents make a difference. NULL and empty texts have no words. Other columns are not looked at.
    """
    words = stored(count_words(docs, text, least_letters).where(F.col("n") >= least_count), "words")
    enough = -F.col("best.n") >= F.col("n") * ratio
    words = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, F.col("best.word")).alias("form"), F.when(enough, -F.col("best.n")).alias("form_n"),
    )
    words = stored(words, "near_words")
    return words.join(follow_forms(words), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

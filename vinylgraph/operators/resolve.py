"""Resolution of listed names to artist ids through a name dictionary.

The dictionary maps the lookup key of each raw artist name (outer white
space removed, Unicode lower case; accents and inner spaces kept) to one
artist id: the last artist in file order with that key. Listed names are
looked up by the same key, so 'X, The' finds the raw name 'X, The' but
'The X' does not.

Lookups are joins against the dictionary, never a driver-side map; the
dictionary is a partial aggregation, so a key shared by many namesakes is
combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinylgraph.functions.text import lookup_key
from vinylgraph.functions.text import _KEY_SPACE_CLASS

# Order position given to a row appended after all dump records.
LAST = 2**63 - 1


def strip_outer_space(col):
    """The name with outer white space removed, otherwise as typed."""
    return F.regexp_replace(col, rf"^{_KEY_SPACE_CLASS}+|{_KEY_SPACE_CLASS}+\z", "")


def name_dictionary(artists: DataFrame) -> DataFrame:
    """``key, artist_id``: one id per lookup key, the last in ``order``.

    ``artists`` has artist_id, name (raw) and order (file position; a NULL
    order sorts after every record).
    """
    ordered = artists.select(
        lookup_key(F.col("name")).alias("key"),
        "artist_id",
        F.coalesce(F.col("order"), F.lit(LAST)).alias("order"),
    )
    return ordered.groupBy("key").agg(F.max_by("artist_id", "order").alias("artist_id"))


def resolve_artist_ids(names: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``line_no, artist_id, name`` for each listed name found; repeats kept."""
    return names.select(
        "line_no", lookup_key(F.col("name")).alias("key"), strip_outer_space(F.col("name")).alias("name")
    ).join(dictionary, "key").select("line_no", "artist_id", "name")


def unresolved_names(names: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``line_no, name`` (as listed) of each name the dictionary lacks."""
    return (
        names.select("line_no", "name", lookup_key(F.col("name")).alias("key"))
        .join(dictionary.select("key"), "key", "left_anti")
        .select("line_no", "name")
    )


def resolution_stats(names: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One row: looked_up, missed, pct_missed (NULL when nothing looked up)."""
    keys = dictionary.select("key", F.lit(True).alias("found"))
    joined = names.select(lookup_key(F.col("name")).alias("key")).join(keys, "key", "left")
    stats = joined.agg(
        F.count(F.lit(1)).alias("looked_up"),
        F.count_if(F.col("found").isNull()).alias("missed"),
    )
    return stats.select(
        "looked_up",
        "missed",
        F.when(F.col("looked_up") > 0, F.col("missed") * 100.0 / F.col("looked_up")).alias("pct_missed"),
    )

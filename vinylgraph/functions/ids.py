"""Id parsing and list helpers for the tab-separated hand-over files.

Ids are written as decimal integers; lists of ids are joined by commas.
ANSI mode is on in Spark, so every cast here is a ``try_cast`` guarded by
a strict pattern: ``try_cast`` alone would accept ' 12 '.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional sign, then ASCII digits, nothing else.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def parse_int(col: Column) -> Column:
    """Strict decimal integer as bigint; NULL when invalid or out of range."""
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("bigint"))


def is_int(col: Column) -> Column:
    """True when ``col`` is a strict decimal integer that fits in a bigint."""
    return F.coalesce(parse_int(col).isNotNull(), F.lit(False))


def split_fields(line: Column, sep: str = "\t") -> Column:
    """Split at every separator, dropping trailing empty fields.

    'a<TAB>b<TAB>' has two fields. A line made only of separators has one
    empty field, like the empty line.
    """
    return F.split(F.regexp_replace(line, f"{sep}+\\z", ""), sep)


def split_list(col: Column) -> Column:
    """Comma list as an array of strings, trailing empty pieces removed.

    The empty string, or only commas, gives an empty array.
    """
    stripped = F.regexp_replace(col, r",+\z", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, ",")
    )


def parse_id_list(col: Column) -> Column:
    """Comma list to ``array<bigint>``, or NULL when any piece is not an id.

    Callers decide what NULL means: the strict readers drop the line, the
    lenient remixer field treats the whole field as title text.
    """
    pieces = split_list(col)
    ids = F.transform(pieces, lambda p: parse_int(p))
    return F.when(F.forall(ids, lambda x: x.isNotNull()), ids)


def join_ids(col: Column) -> Column:
    """Array of ids written as a comma list; empty array gives ''."""
    return F.coalesce(F.array_join(col.cast("array<string>"), ","), F.lit(""))

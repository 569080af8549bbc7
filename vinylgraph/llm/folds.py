"""Deal rows to folds by their id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def remainder(id_column: str, parts: int) -> Column:
    """CRC-32 of the id's decimal text modulo ``parts``; 0 for a NULL id."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % parts

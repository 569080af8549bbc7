"""Apply a numpy function to the texts of a DataFrame, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vinylgraph.llm.text_arrays import CHUNK_BYTES, Texts, text_chunks

Measure = Callable[[Texts], dict[str, np.ndarray]]


def measure_texts(
    docs: DataFrame, id_column: str, text: str, fields: str, measure: Callable[[], Measure], chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """The id column and, for each row, the measured ``fields`` (a DDL string) of its text.

    ``measure`` is called once in each task and returns the function that
    measures a chunk of texts, so that models are loaded once a task. The
    function returns one array per field with one value per text. Rows are
    read once, in batches; nothing is shuffled.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text).cast("string").alias("text"))
    measured = StructType.fromDDL(fields)
    schema = StructType([source.schema["id"], *measured])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = measure()
        for batch in batches:
            for texts in text_chunks(batch.column(1), chunk_bytes):
                found = function(texts)
                ids = batch.column(0).slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(found[f.name]) for f in measured)], ["id", *measured.names])

    return source.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def keep_texts(docs: DataFrame, text: str, keep: Callable[[Texts], np.ndarray]) -> DataFrame:
    """The rows whose text ``keep`` flags, with all their columns."""
    names = docs.columns
    at = names.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column(at)):
                yield batch.slice(texts.first, len(texts)).filter(pa.array(keep(texts)))

    return docs.mapInArrow(run, docs.schema)

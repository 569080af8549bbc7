"""Token ids of a corpus as binary files for training.

Each file holds the ids of consecutive documents, one after the other, as
unsigned 16-bit numbers (32-bit for vocabularies beyond 65,536), and the
documents' ends as an Elias-Fano sequence, which takes about two bytes for a
document. All files together hold the documents in ascending id order.

File layout, little-endian: five 64-bit numbers (``MAGIC``, bytes of an id,
documents, documents without an id, smallest id), the documents' ids minus the
smallest, their ends, both packed, zeros up to a multiple of four bytes, and
the token ids.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vinylgraph.llm.elias_fano import EliasFano
from vinylgraph.llm.pretokens import PieceTable
from vinylgraph.llm.shared_files import make_folder, map_bytes, write_arrays
from vinylgraph.llm.text_arrays import text_chunks

MAGIC = 0x31_53_4E_45_4B_4F_54  # "TOKENS1"


class TokenFile:
    """One written file; documents are read by their place in it."""

    def __init__(self, uri: str):
        data = map_bytes(uri)
        magic, width, self.size, self.without_id, self.first_id = (int(x) for x in data[:40].view(np.int64))
        if magic != MAGIC:
            raise ValueError(f"{uri} is not a token file")
        self.ids, at = EliasFano.read(data, 40)
        self.ends, at = EliasFano.read(data, at)
        self.tokens = data[at + -at % 4 :].view(np.uint16 if width == 2 else np.uint32)

    def document(self, i: int) -> np.ndarray:
        """Token ids of the i-th document."""
        return self.tokens[self.ends.select(i - 1) if i else 0 : self.ends.select(i)]

    def document_ids(self) -> list[int | None]:
        """Ids of all documents, in order; those without one come first."""
        return [None] * self.without_id + (self.ids.values() + self.first_id).tolist()


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 2, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode all texts into files under ``folder`` and return the table of files.

    Rows are dealt by ranges of the integer id, so file order is id order
    (rows with equal ids by text, rows without an id first). ``end_id`` follows every text; NULL
    and empty texts hold only that. The table has one row per file: ``part``
    (its place), ``path``, ``documents``, ``tokens`` and ``start``, the tokens
    in files before it. It is stored in the folder; a task that ran twice
    leaves a file that no row names.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    make_folder(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PieceTable(tokenizer.value, with_ids=True)
        kind = np.uint16 if max(len(table.lengths), end_id + 1) <= 1 << 16 else np.uint32
        ids, lengths, tokens = [], [], []
        for batch in batches:
            ids.append(batch.column(0))
            for texts in text_chunks(batch.column(1)):
                found, bounds = table.encode(texts)
                tokens.append(np.insert(found.astype(kind), bounds[1:], end_id))
                lengths.append(np.diff(bounds) + 1)
        if not lengths:
            return
        ids = pa.chunked_array(ids).combine_chunks()
        known = ids.drop_null().to_numpy(zero_copy_only=False).astype(np.int64)
        first = int(known[0]) if len(known) else 0
        ends = np.cumsum(np.concatenate(lengths))
        head = [np.array([MAGIC, kind().itemsize, len(ids), ids.null_count, first], np.int64)]
        head += EliasFano.pack(known - first).arrays() + EliasFano.pack(ends).arrays()
        gap = -sum(x.nbytes for x in head) % 4
        part = TaskContext.get().partitionId()
        path = f"{folder}/{part:06d}-{uuid.uuid4().hex}.tokens"
        write_arrays(path, [*head, np.zeros(gap, np.uint8), *tokens])
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "documents": [len(ids)], "tokens": [int(ends[-1])]})

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    rows = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    rows.mapInArrow(write, "part long, path string, documents long, tokens long").write.parquet(f"{folder}/files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{folder}/files").withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row per document of the files: id, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum is that
    of its ids as little-endian unsigned 32-bit numbers. Each file is read by
    one task.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(batch.column(k).to_pylist() for k in (0, 1)), strict=True):
                file = TokenFile(path)
                bounds = np.append(0, file.ends.values())
                sums = [zlib.crc32(file.tokens[a:b].astype("<u4").data) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_pydict(
                    {"id": pa.array(file.document_ids(), pa.int64()), "start": bounds[:-1] + start, "n_tokens": np.diff(bounds), "ids_crc32": pa.array(sums, pa.int64())}
                )

    paths = files.select("path", "start").repartition(max(files.count(), 1), "path")
    return paths.mapInArrow(read, "id long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id_column)

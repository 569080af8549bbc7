"""Jobs over a folder of corpus tables: ``documents``, ``benchmark``, ``labels``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinylgraph.llm.decontamination import find_contaminated
from vinylgraph.llm.exact_duplicates import exact_duplicates
from vinylgraph.llm.folds import remainder
from vinylgraph.llm.language_model import score_texts, train_model
from vinylgraph.llm.mixing import mix_sources
from vinylgraph.llm.near_duplicates import near_duplicates
from vinylgraph.llm.quality import quality_report
from vinylgraph.llm.repeats import remove_repeats
from vinylgraph.llm.secret_scan import scan_secrets
from vinylgraph.llm.token_counts import count_tokens
from vinylgraph.llm.token_files import read_token_files, write_token_files
from vinylgraph.llm.toxicity import score_toxicity
from vinylgraph.runtime import new_output_dir, read_table

#: Weights of the corpus mix: languages within a domain; other nodes weigh 1.
MIX_WEIGHTS = {"language": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}}


def byte_bpe_file(folder: str | None = None) -> str:
    """The byte-level BPE file in the tokenizer folder, by default that in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to files and report each document from them."""
    return encode_documents(read_table(spark, folder, "documents"))


def encode_documents(docs: DataFrame) -> DataFrame:
    """Write the documents' token ids under the shared folder and read them back."""
    out = new_output_dir(docs.sparkSession, "token_files")
    return read_token_files(write_token_files(docs, out, byte_bpe_file()))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the documents anew by target weights of domains, languages and sources."""
    return mix_documents(read_table(spark, folder, "documents"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """As many words as the documents hold, drawn by the weights of their sources.

    A domain is a group of ten sources that differ in the last digit of
    their number.
    """
    levels = {"domain": F.regexp_extract("source", r"^(.*?)\d?$", 1), "language": F.col("lang"), "source": F.col("source")}
    return mix_sources(docs, levels, MIX_WEIGHTS)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return find_contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(read_table(spark, folder, "documents"), byte_bpe_file())


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document; a source is an owner, its languages are the repositories."""
    docs = read_table(spark, folder, "documents")
    return scan_secrets(docs, "doc_id", "text", F.col("source"), F.concat_ws("/", "source", "lang"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition and other quality measures of every document."""
    return quality_report(read_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    known = labels.where(remainder("id", 5) != 0).join(docs.select(F.col("doc_id").alias("id"), "text"), "id")
    scored = score_toxicity(docs, known)
    return scored.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates(read_table(spark, folder, "documents"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them."""
    docs = read_table(spark, folder, "documents")
    model = train_model(docs.where(remainder("doc_id", 10) != 0), new_output_dir(spark, "language_model"))
    scored = score_texts(docs, model)
    return scored.withColumn("held_out", remainder("doc_id", 10) == 0)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    return remove_repeats(read_table(spark, folder, "documents"))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays of all with an equal text."""
    return exact_duplicates(read_table(spark, folder, "documents"))

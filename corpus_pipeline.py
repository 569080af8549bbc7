"""Prepare a corpus for training: filter, deduplicate, decontaminate, mix, encode.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before it left, and the folder of the other tables, and returns a
DataFrame: documents with all their columns, or, for the last one, the report
on the written token files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vinylgraph.llm.decontamination import remove_contaminated
from vinylgraph.llm.near_duplicates import keep_one_of_each
from vinylgraph.llm.quality import keep_good_texts
from vinylgraph.llm.queries import encode_documents, mix_documents
from vinylgraph.llm.stored import stored
from vinylgraph.runtime import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents fit for training by the quality rules."""
    return keep_good_texts(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, linked from four fifths of common passages up."""
    return keep_one_of_each(docs, similarity=0.8)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn by the target weights of their sources."""
    return mix_documents(docs)


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the documents, and where each document lies in them."""
    return encode_documents(docs)


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mix", mixed_documents),
    ("token files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the folder's documents through all stages, each written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '_')}")
    return docs

"""Prepares a document table for training a language model.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, folder)`` and
returns a table; ``run`` writes it as Parquet below the session's shared
checkpoint folder and hands it to the next step.  All steps but the last
return the columns of ``documents``; from the mixture on, ``place`` tells where
in the mixture a document stands, as rows are not read back in written order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carrierlake.llm import byte_bpe, exact_dedup, language, mixing, ngram_join
from carrierlake.llm.queries import vocabulary_path
from carrierlake.session import run_folder
from carrierlake.sources.raw import read_table


def keep_identified_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is clear, judged by dictionaries from the table's own labelled rows."""
    return language.keep_identified(docs, language.fit_dictionaries(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group linked by 80 % or more common five-word shingles."""
    return ngram_join.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their ``place`` in an order that keeps every source at its target weight."""
    return mixing.in_mixed_order(docs, place_column="place")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document and its ``place``; sorted by it, they are the mixture."""
    return byte_bpe.encode_documents(docs, byte_bpe.read_ranks(vocabulary_path()), carried=("place",))


STAGES = [
    ("language", keep_identified_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mixture", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    results = run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{results}/{name}")
        docs = spark.read.parquet(f"{results}/{name}")
    return docs

"""The training-corpus pipeline: from raw documents to token files.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame, which is written as Parquet and read
again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.mixing import cycled_weights, mixed
from tillroll.llm.near_duplicates import drop_near_duplicates
from tillroll.llm.queries import corpus_table, token_digests
from tillroll.llm.store import saved
from tillroll.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier accepts."""
    return drop_toxic(docs, corpus_table(spark, folder, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: runs of five words, similarity of 0.8 or more."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return drop_contaminated(docs, corpus_table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed(docs, cycled_weights(docs))


def token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the mix, with each document's place, length and checksum."""
    return token_digests(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_copies),
    ("decontamination", without_benchmark),
    ("mixing", source_mix),
    ("token_files", token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the `documents` table of `folder`."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs

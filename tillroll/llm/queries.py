"""Named jobs over corpus tables: each takes a SparkSession and a folder of `<name>.parquet` tables.

The tokenizer is `word_bpe_49k.json` in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import find_benchmark_passages
from tillroll.llm.html_text import extract_text
from tillroll.llm.line_dedup import drop_repeated_passages
from tillroll.llm.mixing import cycled_weights, mix
from tillroll.llm.near_duplicates import near_duplicates
from tillroll.llm.sharding import even_shards, shard_documents
from tillroll.llm.store import new_folder
from tillroll.llm.token_alignment import align_tokenizers
from tillroll.llm.token_counts import count_tokens
from tillroll.llm.token_files import read_token_files, write_token_files
from tillroll.llm.toxicity import toxicity
from tillroll.llm.url_filter import judge_urls
from tillroll.llm.vector_codes import compress_vectors
from tillroll.llm.vector_search import nearest_vectors

END_OF_DOCUMENT = 2
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that earlier documents hold too."""
    return drop_repeated_passages(corpus_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    return toxicity(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document goes into a mix of 150% of the corpus, sources weighing 3, 1, 2 in turn."""
    docs = corpus_table(spark, folder, "documents")
    columns = ["doc_id", "source", "size", "source_size", "target", "copies", "taken"]
    return mix(docs, cycled_weights(docs)).select(columns)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    return nearest_vectors(corpus_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 2,048 tokens."""
    return count_tokens(corpus_table(spark, folder, "documents"), tokenizer_file())


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages, and which."""
    return find_benchmark_passages(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_text(corpus_table(spark, folder, "pages"))


def token_digests(docs: DataFrame) -> DataFrame:
    """Write `docs` as token files, read them back, and return each document's place, length and checksum."""
    path = new_folder(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer_file(), END_OF_DOCUMENT)
    read = read_token_files(docs.sparkSession, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents, as read back."""
    return token_digests(corpus_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL."""
    return judge_urls(corpus_table(spark, folder, "pages"), URL_RULES)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by runs of four words."""
    return near_duplicates(corpus_table(spark, folder, "documents"), words=4)


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as four codebook entries, with its error."""
    return compress_vectors(corpus_table(spark, folder, "embeddings"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(
        corpus_table(spark, folder, "documents"),
        os.path.join(tokenizers, "byte_bpe_50k.json"),
        os.path.join(tokenizers, "piece_bpe_32k.model"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document among 16 shards, and its shard among 17."""
    return shard_documents(corpus_table(spark, folder, "documents"), even_shards(16), even_shards(17))

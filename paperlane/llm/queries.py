"""The operators with production settings, over whole tables.

Each function takes the session and the folder of the tables.  Tokenizer files
are found in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlane.llm.decontaminate import contaminated
from paperlane.llm.langid import identify_languages
from paperlane.llm.lengths import context_limits
from paperlane.llm.licenses import license_notices
from paperlane.llm.neighbors import nearest_neighbors
from paperlane.llm.overlap import ngram_join
from paperlane.llm.packing import pack_documents
from paperlane.llm.ppm import score_documents
from paperlane.llm.quality import quality_scores
from paperlane.llm.repeats import remove_repeats
from paperlane.llm.warc import archive_pages
from paperlane.llm.whitening import whitened
from paperlane.sources.tables import read_table


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """log10 probability of every document under a PPM model and a word-frequency base; a seventh is held out."""
    return score_documents(read_table(spark, root, "documents"), "crc32(cast(doc_id as string)) % 7 <> 2")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents whose sets of 4-word runs overlap by 85% or more."""
    return ngram_join(read_table(spark, root, "documents"), words=4, percent=85)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the 50-byte strings of earlier documents."""
    return remove_repeats(read_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, also with some words changed."""
    return contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens beyond, and tokens left by, every context limit."""
    return context_limits(read_table(spark, root, "documents"), tokenizer_file())


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one by inner product."""
    return nearest_neighbors(read_table(spark, root, "embeddings"), "vec_id % 20 = 0")


def licenses_named(spark: SparkSession, root: str) -> DataFrame:
    """License notices in documents, with the license and the words that differ."""
    return license_notices(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter is held out from training."""
    return identify_languages(read_table(spark, root, "documents"), "crc32(cast(doc_id as string)) % 4 <> 2")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_file())


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages written as WARC archives and read back."""
    return archive_pages(read_table(spark, root, "pages"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The four components of largest variance of every vector, uncorrelated and of variance one."""
    return whitened(read_table(spark, root, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is a good one, by rules learned from labels; a fifth is held out."""
    scores = quality_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"), "crc32(cast(doc_id as string)) % 5 <> 0")
    return scores.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))

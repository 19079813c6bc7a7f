"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, root), where docs has the columns doc_id, text,
lang, source and n_chars, and root is the folder of the other tables.  All but
the last return the documents that stay, with the same columns.  ``run`` writes
each stage's result to the shared folder before the next one reads it, so a
lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlane.llm.decontaminate import contaminated
from paperlane.llm.langid import UNKNOWN, identify_languages
from paperlane.llm.overlap import ngram_join
from paperlane.llm.packing import pack_documents
from paperlane.llm.queries import tokenizer_file
from paperlane.llm.repeats import remove_repeats
from paperlane.llm.storage import written
from paperlane.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Documents whose language is less certain go.
LEAST_CERTAIN = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts without letters or in no known language; a missing language is filled in.

    If no document has a language, nothing can be judged and all stay.
    """
    if docs.where("lang is not null").isEmpty():
        return docs.select(*COLUMNS)
    found = identify_languages(docs, "true", COLUMNS).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_CERTAIN))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def with_own_ids(docs: DataFrame) -> DataFrame:
    """Add ``row``, which tells rows apart: the doc_id, or a hash of the row where the doc_id is missing or shared.

    Only exact copies have the same ``row``.
    """
    shared = written(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id", F.lit(True).alias("shared")), "shared-ids")
    # Between 2**61 and 2**62, so that such rows come after those with ids of their own.
    hashed = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 3).bitwiseOR(F.lit(1 << 61))
    return docs.select(*COLUMNS).join(shared, "doc_id", "left").withColumn("row", F.when(F.col("doc_id").isNull() | F.col("shared"), hashed).otherwise(F.col("doc_id"))).drop("shared")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies; those without an id of their own come last."""
    docs = with_own_ids(docs)
    kept = ngram_join(docs.select(F.col("row").alias("doc_id"), "text")).where("doc_id = component_id").select(F.col("doc_id").alias("row"))
    return docs.join(kept, "row", "left_semi").dropDuplicates(["row"]).select(*COLUMNS)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take passages that stand in earlier documents out of the texts; what is empty after that goes."""
    rows = with_own_ids(docs).select(F.col("row").alias("doc_id"), "text", F.col("doc_id").alias("own_id"), "lang", "source")
    left = remove_repeats(rows, with_text=True, carried=("own_id", "lang", "source")).where("n_removed = 0 or kept <> ''")
    return left.select(F.col("own_id").alias("doc_id"), F.col("kept").alias("text"), "lang", "source", F.length("kept").cast("long").alias("n_chars"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    docs = with_own_ids(docs)
    found = contaminated(docs.select(F.col("row").alias("doc_id"), "text"), read_table(spark, root, "benchmark"))
    # Written first, so that Spark knows how few they are and leaves the texts where they lie.
    leaks = written(found.select(F.col("doc_id").alias("row")).distinct(), "leaks")
    return docs.join(leaks, "row", "left_anti").select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut the documents into pieces and place these in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_similar),
    ("repeated_passages", remove_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name)
    return docs

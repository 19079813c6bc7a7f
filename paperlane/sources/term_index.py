"""A stored term index that is updated in place, one bucket of documents at a time.

Postings and fingerprints lie in folders by document bucket.  An update compares
fingerprints, indexes only documents that are new or changed, and replaces only
the buckets that hold a difference.  Every written bucket carries one row
without a document, so that a bucket whose last document has gone is replaced too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlane.operators import documents, retrieval
from paperlane.session import checkpoint_root, work_dir
from paperlane.sources.sinks import _exists

BUCKETS = 64
POSTINGS = "domain STRING, term STRING, doc_id STRING, page INT, tf INT, page_terms INT, bucket INT"
PRINTS = "doc_id STRING, domain STRING, fingerprint STRING, bucket INT"


def _stored(spark: SparkSession, path: str, table: str, schema: str) -> DataFrame:
    if not _exists(spark, f"{path}/{table}"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/{table}").filter("doc_id is not null")


def _by_bucket(rows: DataFrame) -> DataFrame:
    """Rows of a bucket together, but those of a bucket that is large for one task in several."""
    return rows.hint("rebalance", "bucket")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The postings stored at ``path``."""
    return _stored(spark, path, "postings", POSTINGS).drop("bucket")


def sync_index(spark: SparkSession, path: str, docs: DataFrame, inbox: DataFrame) -> list[int]:
    """Bring the index at ``path`` up to date; a first call builds it.

    ``docs`` (doc_id, domain) are the documents that it should hold, ``inbox``
    the listed files.  Returns the buckets that were replaced.
    """
    checkpoint_root(spark)
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS)).cast("int")

    def parsed(only: DataFrame) -> DataFrame:
        return documents.parse_documents(documents.accepted_files(inbox, only=only))

    current = parsed(docs).filter("text is not null").join(docs, "doc_id").select("doc_id", "domain", F.sha2("text", 256).alias("fingerprint"), bucket.alias("bucket"))
    listed = current.select("*", F.lit(True).alias("listed"), F.lit(False).alias("stored"))
    held = _stored(spark, path, "prints", PRINTS).select("*", F.lit(False).alias("listed"), F.lit(True).alias("stored"))
    state = listed.unionByName(held).groupBy("doc_id", "domain", "fingerprint", "bucket").agg(F.max("listed").alias("listed"), F.max("stored").alias("stored")).checkpoint()
    changed = [r["bucket"] for r in state.filter("listed <> stored").select("bucket").distinct().collect()]
    if not changed:
        return []
    fresh, kept = (state.filter(rule).select("doc_id", "domain") for rule in ("listed and not stored", "listed and stored"))
    touched = F.col("bucket").isin(changed)
    old = _stored(spark, path, "postings", POSTINGS).filter(touched).join(kept, ["doc_id", "domain"], "left_semi")
    new = retrieval.index_documents(fresh, parsed(fresh)).withColumn("bucket", bucket)
    tables = {"postings": old.unionByName(new), "prints": state.filter("listed").select("doc_id", "domain", "fingerprint", "bucket").filter(touched)}
    # Written apart first: the buckets that are read are those that will be replaced.
    staged = work_dir(spark, "index_update")
    for name, rows in tables.items():
        marks = spark.createDataFrame([(b,) for b in sorted(changed)], "bucket int")
        _by_bucket(rows.unionByName(marks, allowMissingColumns=True)).write.parquet(f"{staged}/{name}")
    # Fingerprints go last, so an update that was interrupted is found and repeated.
    for name, rows in tables.items():
        write = _by_bucket(spark.read.schema(rows.schema).parquet(f"{staged}/{name}")).write
        write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(f"{path}/{name}")
    return sorted(changed)

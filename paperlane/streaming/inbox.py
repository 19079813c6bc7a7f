"""The document job for files that arrive as a stream.

Every epoch runs the batch job on the files that are new or newer than what is
known of their document, into tables of its own, and commits all of them
together.  A stage table then holds each document's rows from the epoch of its
winning file, so after any arrivals, stops and restarts it equals the table of
one batch run over all files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paperlane.operators import cases, claims, documents, invoices, labeling, privacy, retrieval
from paperlane.plans import pipeline
from paperlane.sources import sinks
from paperlane.sources.tables import SCHEMAS, stream_table
from paperlane.streaming.epochs import MERGE_AFTER, PART, EpochTables
from paperlane.streaming.jobs import start_query

LISTING = "path STRING, modification_time TIMESTAMP, length BIGINT"


def stage_schemas(spark: SparkSession) -> dict:
    """The columns of every stage table that epochs write."""
    inbox, routings, claim_extracts, invoice_extracts = (
        spark.createDataFrame([], SCHEMAS[name]) for name in ("inbox_files", "routings", "claim_extracts", "invoice_extracts")
    )
    parsed = documents.parse_documents(documents.accepted_files(inbox))
    labeled = labeling.label_documents(routings)
    routed = labeling.route_documents(labeled)
    typed = claims.extract_claims(claim_extracts)
    tables = {
        "parsed": parsed, "labeled": labeled, "routed": routed, "claims": typed, "invoices": invoices.extract_invoices(invoice_extracts),
        "findings": claims.audit_claims(typed), "masked": privacy.secure_documents(documents.documents_of_type(labeled, parsed, [])).select("doc_id", "masked", "n_masked"),
        "domains": retrieval.index_domains(routed, parsed),
    }
    return {name: df.schema for name, df in tables.items()} | {"cases": cases.CASE_STORE_SCHEMA, "events": sinks.EVENT_SCHEMA}


def _winners(tables: EpochTables) -> DataFrame:
    """(doc_id, modification_time, path, PART) of each document's winning file."""
    files = tables.read("arrivals", LISTING).withColumn("doc_id", documents.document_id(F.col("path")))
    newest = F.max_by(F.struct("modification_time", "path", PART), F.struct("modification_time", "path", -F.col(PART)))
    return files.groupBy("doc_id").agg(newest.alias("w")).select("doc_id", "w.*")


def stage_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A stage table of the batch job, as of the last committed epoch.

    The event log holds the events of every run, also of files that a newer
    one has replaced since.
    """
    tables = EpochTables(spark, out)
    if name == "documents":
        return documents.ingest_inbox(tables.read("arrivals", LISTING))
    if name == "caught":
        return claims.caught_amount(stage_table(spark, out, "claims"))
    rows = tables.read(pipeline.STAGE_FOLDERS.get(name, name), stage_schemas(spark)[name])
    return (rows if name == "events" else rows.join(_winners(tables).select("doc_id", PART), ["doc_id", PART], "left_semi")).drop(PART)


def process_inbox_stream(spark: SparkSession, source_dir: str, routings: DataFrame, claim_extracts: DataFrame, invoice_extracts: DataFrame,
                         out: str, checkpoint: str, max_files_per_trigger: int = 1, available_now: bool = True,
                         merge_after: int = MERGE_AFTER) -> StreamingQuery:
    """Start the document job over Parquet listings that arrive in ``source_dir``.

    The other tables are what the models have said about the documents so far;
    each epoch reads its documents' rows from them.  ``stage_table`` reads the
    results.  After ``merge_after`` epochs their tables are merged.
    """
    tables = EpochTables(spark, out)

    def write(batch: DataFrame, epoch: int) -> None:
        def run(folder: str) -> None:
            known = _winners(tables).select("doc_id", F.struct("modification_time", "path").alias("known"))
            best = documents.accepted_files(batch, with_content=False).select("doc_id", F.struct("modification_time", "path").alias("best"))
            newer = best.join(known, "doc_id", "left").where("known is null or best > known").select("doc_id")
            files = batch.withColumn("doc_id", documents.document_id(F.col("path"))).join(newer, "doc_id", "left_semi").drop("doc_id")
            pipeline.process_inbox(spark, files, routings, claim_extracts, invoice_extracts, folder, epoch)
            batch.select("path", "modification_time", "length").distinct().write.parquet(f"{folder}/arrivals")

        tables.add(epoch, run)
        tables.merge(merged, merge_after)

    def merged(folder: str) -> None:
        tables.read("arrivals", LISTING).drop(PART).distinct().write.parquet(f"{folder}/arrivals")
        for name in stage_schemas(spark):
            stage_table(spark, out, name).write.parquet(f"{folder}/{pipeline.STAGE_FOLDERS.get(name, name)}")

    listings = stream_table(spark, source_dir, "inbox_files", max_files_per_trigger)
    accepted = listings.filter(F.col("path").rlike(documents.PDF_NAME))
    return start_query(accepted.writeStream.foreachBatch(write), checkpoint, available_now)


def inbox_status(spark: SparkSession, out: str) -> DataFrame:
    """Each document's type, lane and claim status; null for what a document doesn't have."""
    found = stage_table(spark, out, "documents").select("doc_id")
    routed = stage_table(spark, out, "routed").select("doc_id", "doc_type", "lane")
    return found.join(routed, "doc_id", "left").join(stage_table(spark, out, "claims").select("doc_id", "claim_status"), "doc_id", "left")

"""Structured Streaming jobs that keep the latest value of every key.

``stream_document_state`` and ``stream_case_status`` hold an aggregate in
Spark's state store (checkpointed) and write each epoch's changed keys; the
state table is the newest row per key, merged from time to time.

All queries take a checkpoint folder and run with ``availableNow`` so a job
processes what has arrived and stops; rerunning resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paperlane.functions import policy
from paperlane.functions.values import lookup
from paperlane.plans.shapes import latest_per_key
from paperlane.sources.tables import stream_table
from paperlane.streaming.epochs import PART, EpochTables


def start_query(writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a stream that ends when it has read what is there, or looks for more every ten seconds."""
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def _keep_latest(spark: SparkSession, out: str, key: str, schema: str):
    """foreachBatch sink: writes each epoch's changed keys once and merges the table now and then."""
    tables = EpochTables(spark, out)

    def write(batch: DataFrame, epoch: int) -> None:
        tables.add(epoch, lambda folder: batch.write.parquet(f"{folder}/state"))
        tables.merge(lambda folder: read_upserted_state(spark, out, key, schema).write.parquet(f"{folder}/state"))

    return write


def read_upserted_state(spark: SparkSession, out: str, key: str, schema: str) -> DataFrame:
    """The state table: the newest row of every key."""
    return latest_per_key(EpochTables(spark, out).read("state", schema), [key], [PART]).drop(PART)


# ---------------------------------------------------------------- document state


def stream_document_state(spark: SparkSession, events_dir: str, out: str, checkpoint: str,
                          max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Keep each document's latest stage while the stage log streams in.

    The latest event per doc_id (greatest ts, then event_id) is a streaming
    ``max_by`` aggregate: late events with older times never replace a newer
    state and repeats change nothing.  State is kept for every document
    ever seen, because a document can receive events at any time.
    """
    events = stream_table(spark, events_dir, "stage_events", max_files_per_trigger)
    latest = events.groupBy("doc_id").agg(
        F.max_by(F.struct("stage", "detail", "ts", "run_id"), F.struct("ts", "event_id")).alias("s")
    ).select("doc_id", "s.stage", "s.detail", F.col("s.ts").alias("last_ts"), "s.run_id")
    q = latest.writeStream.outputMode("update").foreachBatch(_keep_latest(spark, out, "doc_id", DOCUMENT_STATE_SCHEMA))
    return start_query(q, checkpoint, available_now)


DOCUMENT_STATE_SCHEMA = "doc_id STRING, stage STRING, detail STRING, last_ts TIMESTAMP, run_id BIGINT"


def document_state_table(spark: SparkSession, out: str) -> DataFrame:
    return read_upserted_state(spark, out, "doc_id", DOCUMENT_STATE_SCHEMA)


# ---------------------------------------------------------------- case status


def stream_case_status(spark: SparkSession, actions_dir: str, out: str, checkpoint: str,
                       max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Maintain each case's status as decisions stream in, in any order.

    Only the four valid actions count.  The status comes from the latest
    valid action by taken_at, ties by the higher action_id.
    """
    actions = stream_table(spark, actions_dir, "case_actions", max_files_per_trigger)
    valid = actions.filter(F.col("action").isin(list(policy.ACTION_STATUS)))
    agg = valid.groupBy("case_id").agg(
        F.max_by("action", F.struct("taken_at", "action_id")).alias("last_action"),
        F.max("taken_at").alias("last_action_at"),
        F.count(F.lit(1)).alias("n_actions"),
    )
    status = agg.select(
        "case_id",
        lookup(policy.ACTION_STATUS, F.col("last_action")).alias("status"),
        "last_action_at",
        "n_actions",
    )
    q = status.writeStream.outputMode("update").foreachBatch(_keep_latest(spark, out, "case_id", CASE_STATUS_SCHEMA))
    return start_query(q, checkpoint, available_now)


CASE_STATUS_SCHEMA = "case_id STRING, status STRING, last_action_at TIMESTAMP, n_actions BIGINT"


def case_status_table(spark: SparkSession, out: str) -> DataFrame:
    return read_upserted_state(spark, out, "case_id", CASE_STATUS_SCHEMA)

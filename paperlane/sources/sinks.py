"""Sinks: stage snapshots, the event log, restricted output, domain folders, JSON records.

Snapshots are replaced whole so a rerun adds no duplicates.  The event log
is append-only, partitioned by run; each event's id is a hash of (run, doc,
stage), so a retried write is recognisable and ``append_events`` skips ids
already present.  All writes are Parquet (JSON for record exchange).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EVENT_SCHEMA = "event_key STRING, run_id BIGINT, doc_id STRING, stage STRING, detail STRING, ts TIMESTAMP"
EVENT_DETAIL_LIMIT = 250


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` with ``df``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def stage_events(df: DataFrame, run_id: int, stage: str, detail=None, ts: str | None = None) -> DataFrame:
    """One event row per row of ``df`` (which has doc_id) for ``stage``."""
    d = detail if detail is not None else F.lit(f"{stage} ok")
    when = F.lit(ts).cast("timestamp") if ts else F.current_timestamp()
    return df.select(
        F.sha2(F.concat_ws("|", F.lit(str(run_id)), F.col("doc_id"), F.lit(stage)), 256).alias("event_key"),
        F.lit(run_id).cast("bigint").alias("run_id"),
        "doc_id",
        F.lit(stage).alias("stage"),
        F.substring(d, 1, EVENT_DETAIL_LIMIT).alias("detail"),
        when.alias("ts"),
    )


def append_events(spark: SparkSession, events: DataFrame, path: str, run_ids: list[int] | None = None) -> None:
    """Append events to the log at ``path``, skipping keys already logged.

    The log is first narrowed to the runs being appended: ``run_ids``, when
    the caller knows them, becomes a partition filter so only those folders
    are read; otherwise a semi-join on run_id narrows it.  Then the anti-join on (run_id, event_key) drops events already
    logged, so rerunning a stage does not duplicate its events.
    """
    if _exists(spark, path):
        logged = spark.read.schema(EVENT_SCHEMA).parquet(path).select("run_id", "event_key")
        if run_ids is not None:
            logged = logged.filter(F.col("run_id").isin(list(run_ids)))
        else:
            logged = logged.join(events.select("run_id").distinct(), "run_id", "left_semi")
        events = events.join(logged, ["run_id", "event_key"], "left_anti")
    events.write.mode("append").partitionBy("run_id").parquet(path)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EVENT_SCHEMA).parquet(path)


def write_secure(masked: DataFrame, root: str) -> str:
    """File masked text under its own restricted root, keyed by doc_id."""
    path = os.path.join(root, "restricted", "masked_documents")
    write_snapshot(masked.select("doc_id", F.coalesce("masked", F.lit("")).alias("masked"), "n_masked"), path)
    return path


def write_domains(index: DataFrame, root: str) -> str:
    """Write the term index with one folder per domain, clearing old output.

    Static overwrite replaces every domain folder, so a domain that lost all
    its documents leaves no stale postings behind.
    """
    path = os.path.join(root, "domains")
    index.write.mode("overwrite").partitionBy("domain").parquet(path)
    return path


def domain_counts(routed_domains: DataFrame) -> DataFrame:
    """Documents per domain."""
    return routed_domains.groupBy("domain").agg(F.countDistinct("doc_id").alias("documents"))


CLAIM_RECORD_SCHEMA = (
    "doc_id STRING, unit_serial STRING, purchase_date DATE, failure_date DATE, "
    "warranty_term_months INT, claim_amount DECIMAL(18,2), production_line STRING, claim_status STRING"
)


def write_records(df: DataFrame, path: str) -> None:
    """Save records as JSON lines (dates as yyyy-MM-dd, decimals exact)."""
    df.write.mode("overwrite").option("dateFormat", "yyyy-MM-dd").json(path)


def read_records(spark: SparkSession, path: str, schema: str = CLAIM_RECORD_SCHEMA) -> DataFrame:
    """Load JSON records back with a declared schema (no inference)."""
    return spark.read.schema(schema).option("dateFormat", "yyyy-MM-dd").json(path)


def write_case_store_jdbc(cases: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Write the case snapshot to an operational database table over JDBC."""
    cases.write.mode("overwrite").jdbc(url, table, properties=properties or {})


def read_case_store_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read the case snapshot back from an operational database over JDBC."""
    return spark.read.jdbc(url, table, properties=properties or {})


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _claim_records_sql() -> str:
    from paperlane.operators.claims import EXTRACT_CLAIMS_SQL

    return EXTRACT_CLAIMS_SQL


# DuckDB statement of the claim records read back after a JSON round trip:
# exactly the claims table.
CLAIM_RECORDS_ROUND_TRIP_SQL = _claim_records_sql()

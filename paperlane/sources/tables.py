"""Declared schemas of the input tables and a reader that enforces them.

Every table is read with its schema declared here, never inferred, so a
changed file fails loudly at the scan instead of silently retyping a column.
Column pruning and filter pushdown still reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "inbox_files": "path STRING, modification_time TIMESTAMP, length BIGINT, content BINARY",
    "routings": "doc_id STRING, run_id BIGINT, doc_label STRING, routing STRING, labeled_at TIMESTAMP",
    "claim_extracts": (
        "doc_id STRING, run_id BIGINT, unit_serial STRING, purchase_date STRING, failure_date STRING, "
        "warranty_term_months STRING, claim_amount STRING, production_line STRING, extracted_at TIMESTAMP"
    ),
    "invoice_extracts": (
        "doc_id STRING, run_id BIGINT, vendor STRING, invoice_no STRING, invoice_date STRING, "
        "due_date STRING, subtotal STRING, tax STRING, total STRING, unit_serials STRING, "
        "line_items ARRAY<STRUCT<description: STRING, qty: INT, unit_price: DECIMAL(18,2), "
        "amount: DECIMAL(18,2)>>, extracted_at TIMESTAMP"
    ),
    "inspection_lines": (
        "report_id STRING, site STRING, inspection_date DATE, inspector STRING, "
        "production_line STRING, units_inspected INT, defects INT"
    ),
    "shipment_manifests": (
        "manifest_id STRING, ship_date DATE, carrier STRING, origin STRING, destination STRING, "
        "package_count INT, total_cartons INT, total_weight_lb INT, "
        "packages ARRAY<STRUCT<package_id: STRING, contents: STRING, cartons: INT, weight_lb: INT>>"
    ),
    "stage_events": "event_id BIGINT, run_id BIGINT, doc_id STRING, stage STRING, detail STRING, ts TIMESTAMP",
    "step_log": "seq BIGINT, run_id BIGINT, step STRING, status STRING, message STRING, ts TIMESTAMP",
    "case_actions": (
        "action_id BIGINT, case_id STRING, action STRING, note STRING, actor STRING, taken_at TIMESTAMP"
    ),
    "questions": "question_id BIGINT, asked_at TIMESTAMP, text STRING, draft_sql STRING",
    "profiles": "profile_id BIGINT, created_at TIMESTAMP, raw STRING",
    "deliveries": "order_id STRING, contract_id STRING, delivered_on DATE",
    "issued_documents": "issue_id BIGINT, filename STRING, issued_at TIMESTAMP, content BINARY",
    "index_reports": (
        "report_id BIGINT, source_id BIGINT, domain STRING, state STRING, total_files INT, success_files INT, "
        "failed_files INT, skipped_files INT, error_info STRING, checked_at TIMESTAMP"
    ),
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under folder ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def stream_table(spark: SparkSession, path: str, name: str, max_files: int = 1) -> DataFrame:
    """Read a folder of Parquet files of table ``name`` as a stream of arrivals."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", max_files)
        .parquet(path)
    )

"""The jobs against their DuckDB statements, on the sf0.01 tables and the odd-rows copy."""

import datetime
import decimal
import math
import os

import duckdb
import pytest

from paperlane import jobs
from paperlane.operators import cases, claims, cleaning, documents, inspections, invoices, labeling, privacy, retrieval, runlog
from paperlane.plans import pipeline
from paperlane.sources import inbox_sql

STATEMENTS = {
    "extract_claims": claims.EXTRACT_CLAIMS_SQL,
    "status_digest": claims.STATUS_DIGEST_SQL,
    "audit_claims": claims.AUDIT_CLAIMS_SQL,
    "overdue_claims": claims.OVERDUE_CLAIMS_SQL,
    "exposure_by_line_quarter": claims.EXPOSURE_BY_LINE_QUARTER_SQL,
    "finding_metrics": claims.FINDING_METRICS_SQL,
    "invoice_serials": invoices.INVOICE_SERIALS_SQL,
    "price_line_items": invoices.PRICE_LINE_ITEMS_SQL,
    "duplicate_invoices": invoices.DUPLICATE_INVOICES_SQL,
    "top_vendors": invoices.TOP_VENDORS_SQL,
    "inspection_rollup": inspections.INSPECTION_ROLLUP_SQL,
    "manifest_rollup": inspections.MANIFEST_ROLLUP_SQL,
    "defect_drift": inspections.DEFECT_DRIFT_SQL,
    "recent_events": runlog.RECENT_EVENTS_SQL,
    "run_cost": runlog.RUN_COST_SQL,
    "stage_timings": runlog.STAGE_TIMINGS_SQL,
    "collapse_steps": runlog.COLLAPSE_STEPS_SQL,
    "document_state": runlog.DOCUMENT_STATE_SQL,
    "ingest_inbox": documents.INGEST_INBOX_SQL,
    "document_excerpt": documents.DOCUMENT_EXCERPT_SQL,
    "merge_inboxes": inbox_sql.MERGE_INBOXES_SQL,
    "seed_cases": cases.SEED_CASES_SQL,
    "work_cases": cases.WORK_CASES_SQL,
    "case_trails": cases.CASE_TRAILS_SQL,
    "extract_invoices": invoices.EXTRACT_INVOICES_SQL,
    "invoices_due_soon": invoices.INVOICES_DUE_SOON_SQL,
    "crosscheck_claims": invoices.CROSSCHECK_CLAIMS_SQL,
    "extraction_metrics": claims.EXTRACTION_METRICS_SQL,
    "table_counts": claims.TABLE_COUNTS_SQL,
    "preview_table": claims.PREVIEW_TABLE_SQL,
    "stalled_steps": runlog.STALLED_STEPS_SQL,
    "scrub_messages": cleaning.SCRUB_MESSAGES_SQL,
    "conversation_context": cleaning.CONVERSATION_CONTEXT_SQL,
    "label_documents": labeling.LABEL_DOCUMENTS_SQL,
    "route_documents": labeling.ROUTE_DOCUMENTS_SQL,
    "lane_counts": labeling.LANE_COUNTS_SQL,
    "confidence_profile": labeling.CONFIDENCE_PROFILE_SQL,
    "sensitivity_counts": labeling.SENSITIVITY_COUNTS_SQL,
    "low_confidence_review": labeling.LOW_CONFIDENCE_REVIEW_SQL,
    "lane_coverage": labeling.LANE_COVERAGE_SQL,
    "parse_documents": documents.PARSE_DOCUMENTS_SQL,
    "type_counts": labeling.TYPE_COUNTS_SQL,
    "documents_of_type": retrieval.DOCUMENTS_OF_TYPE_SQL,
    "missing_clause_contracts": retrieval.MISSING_CLAUSE_CONTRACTS_SQL,
    "index_domains": retrieval.INDEX_DOMAINS_SQL,
    "extract_fields": claims.EXTRACT_FIELDS_SQL,
    "scan_guardrails": privacy.SCAN_GUARDRAILS_SQL,
    "exposure_by_supplier": invoices.EXPOSURE_BY_SUPPLIER_SQL,
    "reconcile_totals": invoices.RECONCILE_TOTALS_SQL,
    "hold_invoices_for_open_claims": invoices.HOLD_INVOICES_FOR_OPEN_CLAIMS_SQL,
    "price_variance": invoices.PRICE_VARIANCE_SQL,
    "extraction_accuracy": claims.EXTRACTION_ACCURACY_SQL,
    "late_filed_claims": pipeline.LATE_FILED_CLAIMS_SQL,
    "unwrap_json": cleaning.UNWRAP_JSON_SQL,
    "repair_claims": claims.REPAIR_CLAIMS_SQL,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(r):
    return tuple((x is None, str(x)) for x in r)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    root = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    return root, con


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, tables, name):
    root, con = tables
    df = getattr(jobs, name)(spark, root)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    rel = con.sql(STATEMENTS[name])
    idx = [rel.columns.index(c) for c in df.columns]
    want = sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)
    assert got == want

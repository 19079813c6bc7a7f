"""Plan-level properties of the jobs: no cross joins, no hidden Python, and
results that do not depend on how many shuffle partitions are used."""

import os

import pytest

from paperlane import jobs

JOBS = [
    "ingest_inbox", "parse_documents", "label_documents", "route_documents", "extract_claims",
    "extract_invoices", "audit_claims", "status_digest", "overdue_claims", "work_cases", "case_trails",
    "crosscheck_claims", "exposure_by_supplier", "hold_invoices_for_open_claims", "index_domains",
    "answer_questions", "document_state", "recent_events", "collapse_steps", "stalled_steps",
    "confidence_profile", "lane_counts", "lane_coverage", "type_counts", "defect_drift",
    "inspection_rollup", "reconcile_totals", "top_vendors", "secure_documents", "late_filed_claims",
    "price_variance",
]
CROSS = ["CartesianProduct", "BroadcastNestedLoopJoin"]
PYTHON = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas"]


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", JOBS)
def test_no_cross_join_or_python(spark, root, name):
    df = getattr(jobs, name)(spark, root)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [k for k in CROSS + PYTHON if k in plan]


@pytest.mark.parametrize("name", ["work_cases", "answer_questions", "overdue_claims", "exposure_by_supplier",
                                  "collapse_steps", "confidence_profile"])
def test_partition_count_changes_nothing(spark, root, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            rows = [tuple(r) for r in getattr(jobs, name)(spark, root).collect()]
            results.append(sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


@pytest.mark.parametrize("name", ["case_trails", "retention_expiry", "late_filed_claims", "document_state"])
def test_session_time_zone_changes_nothing(spark, root, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for tz in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append(sorted(repr(tuple(r)) for r in getattr(jobs, name)(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1]


def test_typed_invoices_read_no_line_items(spark, root):
    plan = jobs.extract_invoices(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "unit_serials" in plan and "line_items" not in plan

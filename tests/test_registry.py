"""Rescored documents, the registry and reports on issued files, on rows made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from paperlane.operators import documents, labeling, runlog
from paperlane.sources.tables import SCHEMAS

T = dt.datetime(2026, 1, 1)
HOUR = dt.timedelta(hours=1)


def test_last_two_runs_are_compared(spark):
    record = lambda c: json.dumps({"confidence": c, "needs_qa": True, "sensitivity": "internal"})
    rows = [
        ("A", 1, "Memo", record(0.1), T), ("A", 2, "Warranty claim", record(0.5), T + HOUR), ("A", 3, "HR document", record("high"), T + HOUR), ("A", 3, "HR document", record("high"), T + HOUR),
        ("B", 9, "Marketing", record(0.9), T), ("B", 4, "Marketing", None, T + HOUR), ("C", 1, "Marketing", record(1), T), ("C", 1, "Marketing", record(1), T),
    ]
    routings = spark.createDataFrame(rows, SCHEMAS["routings"])
    rescored = labeling.rescore_documents(routings)
    got = {r.doc_id: r for r in rescored.collect()}
    assert set(got) == {"A", "B"}
    assert (got["A"].old_run, got["A"].new_run, got["A"].old_type, got["A"].new_type, got["A"].old_confidence, got["A"].new_confidence) == (2, 3, "warranty_claim", "hr_document", 0.5, None)
    assert got["A"].moved and (got["B"].old_run, got["B"].new_run, got["B"].new_confidence) == (9, 4, 0.0)
    latest = labeling.label_documents(routings)
    new = latest.join(labeling.route_documents(latest).select("doc_id", "lane"), "doc_id").select("doc_id", "doc_type", "confidence", "lane")
    assert rescored.select("doc_id", "new_type", "new_confidence", "new_lane").exceptAll(new).count() == 0
    assert labeling.rescore_summary(rescored).first().asDict() == {"documents": 2, "confidence_before": 0.7, "confidence_after": 0.0, "moved": 1}


def test_confidence_profile_of_ties_and_nothing(spark):
    rows = lambda *c: spark.createDataFrame([(str(k), x) for k, x in enumerate(c)], "doc_id string, confidence double")
    profile = lambda *c: tuple(labeling.confidence_profile(rows(*c)).first())
    assert profile(0.7, 0.8, 0.9, 1.0, None) == (2, 1, 1, 0.7, 0.9)
    assert profile() == profile(None, float("nan")) == (0, 0, 0, None, None)
    assert profile(0.894, 0.899, 0.901) == (1, 2, 0, 0.89, 0.9)


def test_registry_lists_missing_stages(spark):
    ingested = spark.createDataFrame([(d, f"{d}.pdf") for d in ("WC-1", "HR-1", "MK-1", "X")], "doc_id string, filename string")
    labels = spark.createDataFrame([("WC-1", "warranty_claim", 0.9, "ie_ka"), ("HR-1", "hr_document", None, "secure"), ("MK-1", "marketing", 0.5, "archive")], "doc_id string, doc_type string, confidence double, lane string")
    pages = spark.createDataFrame([("WC-1", 2), ("HR-1", None)], "doc_id string, n_pages int")
    log = [("WC-1", "parsed", 1, 1), ("WC-1", "routed", 1, 3), ("WC-1", "labeled", 2, 2), ("WC-1", "labeled", 2, 2), ("HR-1", "secured", 1, 4), ("gone", "parsed", 1, 5)]
    log += [("MK-1", s, 1, 6) for s in ("parsed", "labeled", "routed", "audit")]
    events = spark.createDataFrame([(k if s != "labeled" else 50, run, d, s, "", T + HOUR * at) for k, (d, s, run, at) in enumerate(log)], SCHEMAS["stage_events"])
    got = {r.doc_id: r for r in runlog.register_documents(ingested, pages, labels, events).collect()}
    assert {d: r.missing for d, r in got.items()} == {"WC-1": ["extracted", "indexed"], "HR-1": ["parsed", "labeled", "routed"], "MK-1": [], "X": ["parsed", "labeled", "routed"]}
    assert (got["WC-1"].stage, got["WC-1"].run_id, float(got["WC-1"].cost_usd), got["WC-1"].pages) == ("routed", 1, 0.003, 2)
    assert (got["X"].stage, got["X"].run_id, float(got["X"].cost_usd), got["X"].updated_at) == ("inbox", None, 0, None)


def test_page_counts_equal_parsing(spark):
    rows = [("/a/D.pdf", T, 1, bytearray(b"one")), ("/b/D.PDF", T + HOUR, 1, bytearray(b"one\x0ctwo")), ("/a/E.pdf", T, 1, bytearray(b"\xff")), ("/a/F.txt", T, 1, bytearray(b"x"))]
    inbox = spark.createDataFrame(rows, SCHEMAS["inbox_files"])
    assert {tuple(r) for r in documents.page_counts(inbox).collect()} == {("D", 2), ("E", None)}


def test_every_page_needs_its_notices(spark):
    head, foot = documents.PAGE_NOTICES
    page = f"{head}\ntext\n{foot}"
    contents = [page, f"{page}\x0c{page}", f"{head}\n{page}\x0c{foot}", page.lower(), "\x0c".join([page] * 3), "", "\x0c".join(["x"] * 4)]
    rows = spark.createDataFrame([(k, "f.pdf", T, bytearray(c.encode())) for k, c in enumerate(contents)] + [(9, "f.pdf", T, bytearray(b"\xff"))], SCHEMAS["issued_documents"])
    got = {r.issue_id: (r.unmarked_pages, r.problems) for r in documents.check_page_marks(rows).collect()}
    assert got == {
        2: (1, ["missing page notice"]), 3: (1, ["missing page notice"]), 4: (0, ["page count out of range"]), 5: (None, ["unreadable"]),
        6: (4, ["missing page notice", "page count out of range"]), 9: (None, ["unreadable"]),
    }


def test_index_progress_of_stuck_and_failed_sources(spark):
    report = lambda n, source, domain, state, at, *counts: (n, source, domain, state, *counts, None, T + dt.timedelta(minutes=at))
    rows = [
        report(1, 1, "claims", "UPDATING", 0, 9, 1, 0, 0), report(3, 1, "claims", "UPDATED", 5, 9, 7, 1, 1), report(2, 1, "claims", "UPDATING", 5, 9, 5, 1, 1),
        report(4, 2, "claims", "UPDATING", 100, 5, None, 0, 0), report(5, 3, "contracts", "FAILED_UPDATE", 100, 4, 0, 4, 0), report(6, 4, "claims-7", "UPDATING", 10, 3, 2, 0, 0),
    ]
    reports = spark.createDataFrame(rows, SCHEMAS["index_reports"])
    show = lambda df: {r.domain: (r.sources, r.files, r.indexed, r.failed, r.skipped, r.stuck) for r in df.collect()}
    assert show(runlog.index_progress(reports)) == {"claims": (2, 14, 7, 1, 1, False), "contracts": (1, 4, 0, 4, 0, True), "claims-7": (1, 3, 2, 0, 0, True)}
    assert show(runlog.index_progress(reports, "2026-01-01 00:11:00").filter(F.col("domain") != "claims")) == {"claims-7": (1, 3, 2, 0, 0, False)}

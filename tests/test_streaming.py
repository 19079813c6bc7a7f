import datetime as dt
import os

import pytest

from paperlane.plans import pipeline
from paperlane.sources.tables import SCHEMAS
from paperlane.streaming import inbox
from paperlane.streaming import jobs as streams
from paperlane.streaming.epochs import EpochTables

EVENTS = "event_id bigint, run_id bigint, doc_id string, stage string, detail string, ts timestamp"
ACTIONS = "action_id bigint, case_id string, action string, note string, actor string, taken_at timestamp"


def _drop(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, "_tmp_" + name))
    src = os.path.join(folder, "_tmp_" + name)
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.rename(os.path.join(src, f), os.path.join(folder, f"{name}-{f}"))


def test_document_state_stream_survives_restart_and_late_events(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.makedirs(landing)
    t = dt.datetime(2026, 1, 1, 12)
    _drop(spark, [(1, 1, "A", "parsed", "p", t), (2, 1, "A", "labeled", "l", t)], EVENTS, landing, "b1")
    streams.stream_document_state(spark, landing, out, ckpt).awaitTermination()
    late = [(0, 1, "A", "inbox", "late", t - dt.timedelta(days=1)), (2, 1, "A", "labeled", "l", t),
            (5, 2, "B", "parsed", "p", t)]
    _drop(spark, late, EVENTS, landing, "b2")
    streams.stream_document_state(spark, landing, out, ckpt).awaitTermination()
    got = {r.doc_id: (r.stage, r.run_id) for r in streams.document_state_table(spark, out).collect()}
    assert got == {"A": ("labeled", 1), "B": ("parsed", 2)}


def test_case_status_stream(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.makedirs(landing)
    t = dt.datetime(2026, 1, 1)
    _drop(spark, [(1, "c1", "approve", None, None, t), (2, "c1", "close", None, None, t)], ACTIONS, landing, "b1")
    streams.stream_case_status(spark, landing, out, ckpt).awaitTermination()
    _drop(spark, [(3, "c1", "escalate", None, None, t), (4, "c2", "dismiss", None, None, t)], ACTIONS, landing, "b2")
    streams.stream_case_status(spark, landing, out, ckpt).awaitTermination()
    got = {r.case_id: (r.status, r.n_actions) for r in streams.case_status_table(spark, out).collect()}
    assert got == {"c1": ("escalated", 2), "c2": ("dismissed", 1)}

# Files made up for the test: a claim, an invoice and an HR letter with a later version.
WHEN = dt.datetime(2026, 1, 1)
FILES = [("WC-1", 0, "Warranty claim\nThe pump failed."), ("HR-1", 0, "HR letter\nEmployee: Ann Lee\nAnn Lee left."), ("INV-1", 0, "Invoice")]
MORE = [("HR-1", 5, "HR letter\nEmployee: Bo Ray\nBo Ray stays."), ("WC-1", 0, "Warranty claim\nThe pump failed."), ("INV-1", -9, "older"), ("CT-1", 1, "Contract\x0cPenalty"), ("CT-2", 1, "")]
LABELS = {"WC-1": "warranty_claim", "HR-1": "hr_document", "INV-1": "supplier_invoice", "CT-1": "supplier_contract", "CT-2": "supplier_contract", "CT-9": "supplier_contract"}


def _files(rows):
    return [(f"/in/{'' if days >= 0 else 'old/'}{doc}.PDF", WHEN + dt.timedelta(days=days), len(text), bytearray(text.encode())) for doc, days, text in rows]


def test_stage_tables_of_the_stream_equal_a_batch_run(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.makedirs(landing)
    routings = spark.createDataFrame([(d, 1, label, None, WHEN) for d, label in LABELS.items()], SCHEMAS["routings"])
    claims = spark.createDataFrame([(d, 1, "SN-1", "2020-01-01", "2025-01-01", "12", "$5", "Line 1", WHEN) for d in ("WC-1", "WC-9")], SCHEMAS["claim_extracts"])
    bills = spark.createDataFrame([("INV-1", 1, "Acme", "7", None, None, "1", "1", "2", None, [], WHEN)], SCHEMAS["invoice_extracts"])
    for k, rows in enumerate([FILES, MORE[:3], MORE[3:]]):
        _drop(spark, _files(rows), SCHEMAS["inbox_files"], landing, f"b{k}")
        inbox.process_inbox_stream(spark, landing, routings, claims, bills, out, ckpt, merge_after=2).awaitTermination()
    tables = EpochTables(spark, out)
    assert len(tables.replaced_folders()) == 3
    tables.add(1, lambda folder: pytest.fail("epoch 1 is committed and must not run again"))
    everything = spark.createDataFrame(_files(FILES + MORE), SCHEMAS["inbox_files"])
    paths = pipeline.process_inbox(spark, everything, routings, claims, bills, str(tmp_path / "batch"), 1)
    for name in pipeline.STAGE_TABLES:
        got, want = inbox.stage_table(spark, out, name).drop("opened_at"), spark.read.parquet(paths[name]).drop("opened_at")
        assert sorted(map(str, got.select(sorted(got.columns)).collect())) == sorted(map(str, want.select(sorted(got.columns)).collect())), name
    assert {r.doc_id: r.claim_status for r in inbox.inbox_status(spark, out).collect()} == {"WC-1": "outside window", "HR-1": None, "INV-1": None, "CT-1": None, "CT-2": None}


def test_an_epoch_that_fails_leaves_no_trace(spark, tmp_path):
    tables = EpochTables(spark, str(tmp_path))

    def broken(folder):
        spark.range(3).write.parquet(f"{folder}/t")
        raise OSError("disk full")

    with pytest.raises(OSError):
        tables.add(0, broken)
    assert tables.read("t", "id bigint").count() == 0
    tables.add(0, lambda folder: spark.range(2).write.parquet(f"{folder}/t"))
    assert tables.read("t", "id bigint").count() == 2

import datetime as dt
import itertools
import json

from paperlane.operators import labeling

RAW = "doc_id string, run_id bigint, doc_label string, routing string, labeled_at timestamp"
T0 = dt.datetime(2026, 1, 1)


def _label(spark, rows):
    return {r.doc_id: r for r in labeling.label_documents(spark.createDataFrame(rows, RAW)).collect()}


def test_decoding_layers_and_defaults(spark):
    rec = {"doc_type": "warranty_claim", "confidence": 0.88, "sensitivity": " Confidential ",
           "needs_extraction": True, "needs_qa": "yes", "retention_class": "ops-3y", "why": "x"}
    plain = json.dumps(rec)
    rows = [
        ("plain", 1, None, plain, T0),
        ("twice", 1, None, json.dumps(plain), T0),
        ("fenced", 1, None, "```json\n" + plain + "\n```", T0),
        ("prose", 1, None, "I could not determine the routing for this document.", T0),
        ("null", 1, None, None, T0),
        ("strconf", 1, None, json.dumps({"confidence": "0.9", "needs_qa": True}), T0),
        ("truncated", 1, None, plain[:40], T0),
    ]
    got = _label(spark, rows)
    for k in ("plain", "twice", "fenced"):
        r = got[k]
        assert (r.doc_type, r.confidence, r.sensitivity, r.needs_extraction, r.needs_qa, r.record_ok) == (
            "warranty_claim", 0.88, "confidential", True, False, True), k
    for k in ("prose", "null", "truncated"):
        r = got[k]
        assert (r.confidence, r.sensitivity, r.needs_extraction, r.needs_qa, r.retention_class, r.record_ok) == (
            0.0, "internal", False, False, "unclassified", False), k
    assert got["strconf"].confidence is None and got["strconf"].needs_qa is True


def test_label_resolution(spark):
    rec = json.dumps({"doc_type": "marketing"})
    rows = [
        ("a", 1, "Warranty claim", rec, T0),
        ("b", 1, "  WARRANTY CLAIM  ", rec, T0),
        ("c", 1, "warranty_claim", rec, T0),
        ("d", 1, "Memo", rec, T0),
        ("e", 1, "Memo", json.dumps({"doc_type": "not_a_type"}), T0),
        ("f", 1, None, "oops", T0),
    ]
    got = {k: r.doc_type for k, r in _label(spark, rows).items()}
    assert got == {"a": "warranty_claim", "b": "warranty_claim", "c": "warranty_claim", "d": "marketing",
                   "e": "unknown", "f": "unknown"}


def test_lane_truth_table(spark):
    rows, expect = [], {}
    flags = [True, False, None]
    for i, (e, q, s) in enumerate(itertools.product(flags, flags, ["public", "internal", "Confidential", "RESTRICTED"])):
        doc = f"d{i}"
        rows.append((doc, 1, "Memo", json.dumps({"needs_extraction": e, "needs_qa": q, "sensitivity": s}), T0))
        e2, q2 = bool(e), bool(q)
        expect[doc] = ("ie_ka" if e2 and q2 else "ie" if e2 else "ka" if q2
                       else "secure" if s.lower() in ("confidential", "restricted") else "archive")
    routed = labeling.route_documents(labeling.label_documents(spark.createDataFrame(rows, RAW)))
    got = {r.doc_id: r.recommended_lane for r in routed.collect()}
    assert got == expect
    assert all(r.lane == r.recommended_lane for r in routed.collect())


def test_confidence_profile_example(spark):
    rows = [(f"d{i}", 1, None, json.dumps({"confidence": c}) if c is not None else json.dumps({}), T0)
            for i, c in enumerate([0.7, 0.8, 0.9, 1.0, None])]
    r = labeling.confidence_profile(labeling.label_documents(spark.createDataFrame(rows, RAW))).first()
    assert (r.high, r.mid, r.low, r.minimum, r.median) == (2, 1, 1, 0.7, 0.9)


def test_lane_counts_all_lanes_when_empty(spark):
    empty = labeling.route_documents(labeling.label_documents(spark.createDataFrame([], RAW)))
    assert [(r.lane, r.documents) for r in labeling.lane_counts(empty).collect()] == [
        ("ie", 0), ("ie_ka", 0), ("ka", 0), ("secure", 0), ("archive", 0)]

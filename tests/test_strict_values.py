"""Cases in which a lenient reading of text or numbers would give another result.  All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paperlane.functions.jsonvals import strict_json
from paperlane.operators import inference, privacy
from paperlane.plans import pipeline
from paperlane.sources.tables import SCHEMAS


def test_json_with_anything_after_it_is_no_value(spark):
    texts = ['{"a": 1}', '{"a": 1} trailing', '{"a": 1}, {"b": 2}', '"x" and "y"', '{"a": 1}] {}', "12", "", None]
    got = spark.createDataFrame(list(enumerate(texts)), "k int, t string").select("k", F.to_json(strict_json(F.col("t"))).alias("v"))
    assert {r.k for r in got.collect() if r.v is not None} == {0, 5}


def test_names_beside_other_personal_data_are_masked_once(spark):
    text = "HR letter\nEmployee: Dana Reed dana@x.example\nInspector: Lee Park +1 (217) 555-0101\nDana Reed met Lee Park."
    docs = spark.createDataFrame([("HR-1", text)], "doc_id string, text string")
    first = privacy.secure_documents(docs).first()
    assert "Dana" not in first.masked and "Lee" not in first.masked
    again = privacy.secure_documents(spark.createDataFrame([("HR-1", first.masked)], docs.schema)).first()
    assert (again.masked, again.n_masked) == (first.masked, 0)


def test_labels_of_the_caller_and_late_cues(spark):
    docs = spark.createDataFrame([("a", "Notes\n" + "word " * 1000 + "claim id: 7 claim amount: 5"), ("b", "Bill of lading\nvessel: Ada")], "doc_id string, text string")
    got = {r.doc_id: r.label for r in inference.classify_documents(docs, ["Warranty claim", "Bill of lading"], {"Bill of lading": ["bill of lading"]}).collect()}
    assert got == {"a": "Warranty claim", "b": "Bill of lading"}
    with pytest.raises(ValueError):
        inference.classify_documents(docs, ["Bill of lading"])


def test_penalties_follow_the_contract_of_each_order(spark):
    terms = "Contract\nAda Ltd\nA late delivery penalty of {} per week applies"
    texts = [("c1", terms.format("5%") + "."), ("c2", terms.format("5%") + ", capped at 10%."), ("c3", terms.format("90%") + "."), ("c4", "Contract\nAda Ltd\nNo terms.")]
    orders = [(f"o{k}", "Order\nx\nVendor: Ada Ltd\nNeed by: 2026-01-01\nOrder total: $100.00") for k in range(7)]
    placed = [("o0", "c1", None), ("o1", "c2", None), ("o2", "c4", None), ("o3", None, None), ("o4", "c1", dt.date(2026, 1, 16)), ("o5", "c1", dt.date(2026, 1, 7))]
    frame = lambda rows: spark.createDataFrame(rows, "doc_id string, text string")
    deliveries = spark.createDataFrame(placed, SCHEMAS["deliveries"])
    got = pipeline.late_delivery_penalty(frame(texts), frame(orders), deliveries, as_of="2026-02-05").collect()
    assert {r.po_doc_id: (r.weeks_late, float(r.applied_pct), float(r.penalty)) for r in got} == {"o0": (5, 25.0, 25.0), "o1": (5, 10.0, 10.0), "o4": (2, 10.0, 10.0)}

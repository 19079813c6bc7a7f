import os

from pyspark.sql import functions as F

from paperlane import jobs
from paperlane.operators import cases
from paperlane.plans import pipeline
from paperlane.sources import sinks
from paperlane.sources.tables import read_table


def test_rerun_adds_no_events_and_keeps_decisions(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    t = {n: read_table(spark, root, n) for n in ("inbox_files", "routings", "claim_extracts", "invoice_extracts")}
    out = str(tmp_path / "run")
    args = (t["inbox_files"], t["routings"], t["claim_extracts"], t["invoice_extracts"], out, 7)
    first = pipeline.process_inbox(spark, *args, now="2026-06-01 00:00:00")
    n_events = sinks.read_events(spark, first["events"]).count()
    store = spark.read.parquet(first["cases"])
    n_cases = store.count()
    some = store.select("case_id").orderBy("case_id").first()[0]
    decided = store.withColumn("status", F.when(F.col("case_id") == some, "escalated").otherwise(F.col("status")))
    decided_path = str(tmp_path / "decided")
    decided.write.parquet(decided_path)
    second = pipeline.process_inbox(spark, *args, now="2026-06-02 00:00:00", previous_cases=decided_path)
    assert sinks.read_events(spark, second["events"]).count() == n_events
    merged = {r.case_id: r for r in spark.read.parquet(second["cases"]).collect()}
    assert merged[some].status == "escalated" and len(merged) == n_cases
    routed = spark.read.parquet(second["routed"])
    indexed = spark.read.parquet(second["domains"]).select("doc_id").distinct()
    secure = routed.filter(F.col("doc_type").isin("hr_document", "safety_incident")).select("doc_id")
    assert indexed.join(secure, "doc_id").count() == 0


def test_empty_inbox_writes_empty_tables(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    inbox, *rest = (read_table(spark, root, n) for n in ("inbox_files", "routings", "claim_extracts", "invoice_extracts"))
    paths = pipeline.process_inbox(spark, inbox.limit(0), *rest, str(tmp_path / "run"), 7, now="2026-06-01 00:00:00")
    rows = {r.table_name: r.rows for r in pipeline.stage_summary(spark, paths).collect()}
    assert rows.pop("caught") == 1 and set(rows.values()) == {0}


def test_model_advice_with_bad_reply(spark):
    store = spark.createDataFrame(
        [("wc-1-x", "WC-1", "Warranty window exceeded", "t", "HIGH", None, "d", "open", None)], cases.CASE_STORE_SCHEMA
    )
    parsed = spark.createDataFrame([("WC-1", "claim text")], "doc_id string, text string")

    def model(prompts):
        # A made-up model reply that is prose, not JSON.
        return ["Sorry, I cannot help with that. " * 20 for _ in prompts]

    row = cases.advise_cases(store, parsed, model=model, model_name="stub").first()
    advice = cases.decode_advice(F.lit(row.advice))
    got = spark.range(1).select(advice.alias("a")).first().a
    assert got.urgency == "routine" and got.diagnosis.startswith("Sorry") and len(got.diagnosis) == 300
    assert row.advice_model == "stub"


def test_late_filed_claims(spark):
    import datetime as dt
    from decimal import Decimal

    claims_df = spark.createDataFrame(
        [("WC-1", " sn-7 ", dt.date(2026, 1, 1), Decimal("10.00")), ("WC-2", "SN-8", dt.date(2026, 1, 1), None),
         ("WC-3", None, dt.date(2026, 1, 1), None)],
        "doc_id string, unit_serial string, failure_date date, claim_amount decimal(18,2)",
    )
    item = "array<struct<description:string,qty:int,unit_price:decimal(18,2),amount:decimal(18,2)>>"
    invoices_df = spark.createDataFrame(
        [("INV-1", "Acme Ltd", "2025-12-01", [("valve SN-7", 1, Decimal("1"), Decimal("1"))]),
         ("INV-2", "Acme Ltd", "2025-12-01", [("pump SN-8", 1, Decimal("1"), Decimal("1"))])],
        f"doc_id string, vendor string, invoice_date string, line_items {item}",
    )
    # Contract text made up for the test.
    contracts = spark.createDataFrame(
        [("CT-1", "SUPPLIER AGREEMENT\nAcme Ltd\n3. Claims\nWarranty claims must be filed within 30 days of the failure.")],
        "doc_id string, text string",
    )
    ingested = spark.createDataFrame(
        [("WC-1", dt.datetime(2026, 2, 15)), ("WC-2", dt.datetime(2026, 1, 20)), ("WC-3", dt.datetime(2026, 5, 1))],
        "doc_id string, modification_time timestamp",
    )
    rows = pipeline.late_filed_claims(claims_df, invoices_df, contracts, ingested).collect()
    assert [(r.doc_id, r.supplier, r.deadline, r.days_late) for r in rows] == [
        ("WC-1", "Acme Ltd", dt.date(2026, 1, 31), 15)]


def test_price_variance(spark):
    from decimal import Decimal

    from paperlane.operators import invoices

    # Purchase-order text made up for the test.
    po = ("PURCHASE ORDER\nBuyer operations\nPO number: PO-1\nVendor: Acme Ltd\n\n"
          "Item | Qty | Unit price | Amount\nseal kit | 2 | $100.00 | $200.00\nseal kit | 1 | $110.00 | $110.00\n"
          "drive motor | 1 | $50.00 | $50.00")
    orders = spark.createDataFrame([("PO-1", po)], "doc_id string, text string")
    item = "array<struct<description:string,qty:int,unit_price:decimal(18,2),amount:decimal(18,2)>>"
    inv = spark.createDataFrame(
        [("INV-1", " ACME LTD ", [("Replacement seal kit SN-12", 1, Decimal("120.00"), Decimal("120.00")),
                                  ("drive motor", 1, Decimal("52.00"), Decimal("52.00"))]),
         ("INV-2", "Other Co", [("seal kit", 1, Decimal("999.00"), Decimal("999.00"))])],
        f"doc_id string, vendor string, line_items {item}",
    )
    got = [(r.doc_id, r.item, r.ordered_max, r.variance_pct) for r in invoices.price_variance(inv, orders).collect()]
    assert got == [("INV-1", "seal kit", Decimal("110.00"), 9.09)]


def test_penalties_run_up_to_the_delivery(spark, sf001):
    dates = {r.order_id: r.delivered_on for r in read_table(spark, sf001, "deliveries").collect()}
    got = jobs.late_delivery_penalty(spark, sf001).collect()
    assert got and all(r.delivered_on == dates[r.po_doc_id] for r in got if dates.get(r.po_doc_id))
    assert all(r.weeks_late == (r.delivered_on - r.need_by).days // 7 > 0 for r in got)

"""Supplier settlement and the review queue, on rows made up for the tests."""

import datetime as dt
from decimal import Decimal

from paperlane.operators import cases

INVOICES = "doc_id string, vendor string, invoice_date date, total decimal(18,2)"
CHECKS = "source string, id string, check string"
PENALTIES = "po_doc_id string, vendor string, delivered_on date, penalty decimal(18,2)"
DUPLICATES = "doc_ids array<string>"
ITEMS = "line_items array<struct<description string>>"
CLAIMS = "doc_id string, unit_serial string, failure_date date, claim_amount decimal(18,2), claim_status string"


def day(month, d=1, year=2026):
    return dt.date(year, month, d)


def test_queue_keeps_what_waits(spark):
    rows = [("D1", "Missing clause", "MEDIUM", None), ("D2", "Missing clause", "MEDIUM", Decimal(9)), ("D3", "Old", "HIGH", Decimal(1)), ("D4", "Old", "HIGH", Decimal(2)), ("D5", "Old", "HIGH", Decimal(2))]
    actions = [(1, "d3-old", "approve", day(1)), (2, "d3-old", "escalate", day(2)), (3, "d4-old", "dismiss", day(1)), (4, "d5-old", "Dismiss", day(1))]
    log = spark.createDataFrame([(i, c, a, None, None, dt.datetime.combine(d, dt.time())) for i, c, a, d in actions], "action_id int, case_id string, action string, note string, actor string, taken_at timestamp")
    got = cases.review_queue(spark.createDataFrame(rows, "doc_id string, finding string, severity string, amount decimal(18,2)"), log).orderBy("queue_pos").collect()
    assert [(r.queue_pos, r.doc_id, r.status, r.amount) for r in got] == [(1, "D5", "open", 2), (2, "D3", "escalated", 1), (3, "D2", "open", 9), (4, "D1", "open", 0)]

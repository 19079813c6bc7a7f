"""Orders and invoices read from text, on forms made up for the tests."""

import datetime as dt
from decimal import Decimal

from paperlane.operators import forms

DOCS = "doc_id string, text string"
ITEMS = "Item | Qty | Unit price | Amount"


def order(rows, total="$30.00", need="2026-01-22", vendor="Vendor: Acme Ltd"):
    return "\n".join(["PURCHASE ORDER", vendor, "Order date: 2026-01-01", f"Need by: {need}", "", *rows, f"Order total: {total}", "Order total: $1.00"])


def test_orders_name_what_does_not_add_up(spark):
    good = [ITEMS, "pump | 2 | $10.00 | $20.00", "seal | 1 | $10.00 | $10.00"]
    texts = {
        "right": order(good),
        "line": order([ITEMS, "pump | 2 | $10.00 | $30.00"]),
        "total": order(good, total="$31.00"),
        "date": order(good, need="2026-01-23"),
        "all": order([ITEMS, "pump | 3 | $10.00 | $20.00"], need="2026-01-02"),
        "unreadable": order([ITEMS, "pump | two | $10.00 | $20.00", "seal | 1 | n/a | TBD"], need="soon"),
        "no items": order([ITEMS]),
        "no table": order(["pump | 2 | $10.00 | $90.00"], vendor="Supplier: X"),
        "second page": order(good).replace("\nOrder date", "\fOrder date"),
        "null": None,
    }
    got = {r.doc_id: r for r in forms.audit_orders(spark.createDataFrame(list(texts.items()), DOCS)).collect()}
    assert {k: r.failed for k, r in got.items()} == {
        "right": [], "line": ["line_amount"], "total": ["order_total"], "date": ["need_by"], "all": ["line_amount", "order_total", "need_by"],
        "unreadable": [], "no items": [], "no table": [], "second page": [],
    }
    r = got["right"]
    assert (r.vendor, r.order_date, r.need_by, r["items"], r.items_total, r.order_total) == ("Acme Ltd", dt.date(2026, 1, 1), dt.date(2026, 1, 22), 2, Decimal(30), Decimal(30))
    assert (got["unreadable"]["items"], got["unreadable"].items_total, got["no items"]["items"], got["no items"].items_total, got["no table"].vendor) == (2, None, 0, None, None)


def test_invoices_against_the_extraction(spark):
    text = "SUPPLIER INVOICE\nAcme & Co.\nBill to: Other Ltd\nInvoice number: INV-7 \nPump SN-2 and SN-10, SN-2\nTotal due: $1,420.75\nTotal due: $2"
    docs = spark.createDataFrame([("a", text), ("b", text), ("c", text), ("d", "INVOICE\nAcme\nInvoice number:\n"), ("e", None)], DOCS)
    found = [("a", "Acme & Co.", "INV-7", Decimal("1420.75"), '["sn-10", "SN-2"]'), ("b", "Other Ltd", "inv-7", None, None), ("d", None, None, None, None), ("z", "x", "x", None, None)]
    hosted = spark.createDataFrame(found, "doc_id string, vendor string, invoice_no string, total decimal(18,2), unit_serials string")
    read = forms.read_invoices(docs, hosted)
    got = {r.doc_id: r for r in read.collect()}
    assert tuple(got["a"]) == ("a", "Acme & Co.", "INV-7", Decimal("1420.75"), ["SN-10", "SN-2"], [])
    assert got["b"].differs == ["vendor", "invoice_no", "total", "unit_serials"] and got["c"].differs is None
    assert tuple(got["d"]) == ("d", None, None, None, [], []) and set(got) == set("abcd")
    assert {r.field: (r.compared, r.matched) for r in forms.reading_accuracy(read).collect()} == {f: (3, 2) for f in forms.COMPARED_FIELDS}

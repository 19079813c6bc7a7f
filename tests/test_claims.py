import datetime as dt
from decimal import Decimal

from paperlane.operators import claims

RAW = "doc_id string, run_id bigint, unit_serial string, purchase_date string, failure_date string, " \
      "warranty_term_months string, claim_amount string, production_line string, extracted_at timestamp"
T0 = dt.datetime(2026, 1, 1)

# The five planted claims of the demo corpus.
GOLDEN = [
    ("WC-2214", 1, "SN-44781", "2023-11-02", "2026-03-18", "24 months", "$2,140.00", "Line 3", T0),
    ("WC-2219", 1, "SN-51209", "2024-09-10", "2026-02-14", "24", "685.50", "Line 1", T0),
    ("WC-2222", 1, "SN-47332", "2025-01-26", "2026-04-02", "18", "1420.75", "Line 2", T0),
    ("WC-2228", 1, "SN-53867", "2024-12-05", "2026-05-20", "36", "310.00", "Line 4", T0),
    ("WC-2231", 1, "SN-49118", "2023-08-15", "2026-01-22", "24", "1170.00", "Line 3", T0),
]


def test_golden_claims(spark):
    c = claims.extract_claims(spark.createDataFrame(GOLDEN, RAW))
    digest = {r.claim_status: (r.claims, r.amount) for r in claims.status_digest(c).collect()}
    assert digest == {"outside window": (2, Decimal("3310.00")), "within warranty": (3, Decimal("2416.25"))}
    f = {r.doc_id: r for r in claims.audit_claims(c).collect()}
    assert set(f) == {"WC-2214", "WC-2231"}
    assert f["WC-2214"].detail == "coverage ended 2025-11-02, failure reported 2026-03-18, 136 days past term"
    assert f["WC-2231"].detail.endswith("160 days past term")
    assert all(r.severity == "HIGH" for r in f.values())
    m = claims.extraction_metrics(c, c.limit(0)).first()
    assert (m.outside, m.caught, m.caught_text) == (2, Decimal("3310.00"), "$3,310.00")
    ranks = [(r.doc_id, r.rank) for r in claims.overdue_claims(c).orderBy("rank").collect()]
    assert ranks == [("WC-2214", 1), ("WC-2231", 2)]


def test_status_edges(spark):
    rows = [
        ("A", 1, "s", "2024-01-15", "2026-01-15", "24", "10", "L", T0),   # last covered day
        ("B", 1, "s", "2024-01-15", "2026-01-16", "24", "10", "L", T0),   # one day later
        ("C", 1, "s", "2024-01-31", "2024-02-29", "1", "10", "L", T0),    # month-end clamp
        ("D", 1, "s", "2020-01-01", "2026-01-01", "12", "n/a", "L", T0),
        ("E", 1, "s", "2020-01-01", "2026-01-01", "12", "USD 5.00.", "L", T0),
        ("F", 1, "s", "2026-02-30", "2026-03-01", "12", "5", "L", T0),
        ("G", 1, "s", "2020-01-01", "2026-01-01", "2000000000", "5", "L", T0),
    ]
    got = {r.doc_id: r.claim_status for r in claims.extract_claims(spark.createDataFrame(rows, RAW)).collect()}
    assert got == {"A": "within warranty", "B": "outside window", "C": "within warranty", "D": "needs review",
                   "E": "needs review", "F": "needs review", "G": "needs review"}
    b = [r for r in claims.audit_claims(claims.extract_claims(spark.createDataFrame(rows, RAW))).collect()
         if r.doc_id == "B"][0]
    assert b.detail.endswith(", 1 days past term")


def test_latest_extraction_wins(spark):
    rows = [
        ("A", 1, "old", "2024-01-01", "2024-02-01", "12", "1", "L", dt.datetime(2026, 1, 1)),
        ("A", 2, "new", "2024-01-01", "2024-02-01", "12", "1", "L", dt.datetime(2026, 1, 1)),
        ("A", 9, "older", "2024-01-01", "2024-02-01", "12", "1", "L", dt.datetime(2025, 1, 1)),
        ("A", 2, "new", "2024-01-01", "2024-02-01", "12", "1", "L", dt.datetime(2026, 1, 1)),
    ]
    got = claims.extract_claims(spark.createDataFrame(rows, RAW)).collect()
    assert [(r.doc_id, r.unit_serial) for r in got] == [("A", "new")]


def test_repair_claims_defaults(spark):
    rows = [
        ("WC-1", 1, None, "garbage", None, None, "n/a", "", T0),
        ("WC-2", 1, "SN-9", "2024-03-31", "2024-01-01", "100", "12.345", "Line 9", T0),
    ]
    got = {r.doc_id: r for r in claims.repair_claims(spark.createDataFrame(rows, RAW)).collect()}
    a, b = got["WC-1"], got["WC-2"]
    assert (a.unit_serial, a.purchase_date, a.term_months) == ("SN-44781", dt.date(2024, 6, 1), 24)
    assert (a.failure_date, a.amount_cents, a.production_line) == (dt.date(2026, 8, 1), 120000, "Line 1")
    assert (b.term_months, b.failure_date, b.amount_cents) == (60, dt.date(2029, 5, 31), 1234)


EXPECTED_FROM_ORDERS = {
    "sf0.001": {"needs review": (66, Decimal("15648486.80")), "outside window": (596, Decimal("152941119.28")),
                "within warranty": (838, Decimal("205857185.53"))},
    "sf0.01": {"needs review": (653, Decimal("159370917.87")), "outside window": (5951, Decimal("1485400389.81")),
               "within warranty": (8396, Decimal("2113668312.38"))},
}


def test_status_digest_on_claims_built_from_orders(spark, data_dir):
    """Claim fields built from order keys by a fixed rule: term 12 + 6 * (k % 5)
    months, failure 30 + (k * 37) % 1200 days after the order date (unreadable
    when k % 23 = 0), amount the order total."""
    import os

    from pyspark.sql import functions as F

    for sf, expected in EXPECTED_FROM_ORDERS.items():
        orders = spark.read.parquet(os.path.join(data_dir, sf, "orders.parquet"))
        k = F.col("o_orderkey")
        purchase = F.to_date("o_orderdate")
        failure = F.date_add(purchase, (F.lit(30) + (k * 37) % 1200).cast("int"))
        raw = orders.select(
            F.concat(F.lit("WC-"), k.cast("string")).alias("doc_id"),
            F.lit(1).cast("bigint").alias("run_id"),
            F.concat(F.lit("SN-"), k.cast("string")).alias("unit_serial"),
            F.date_format(purchase, "yyyy-MM-dd").alias("purchase_date"),
            F.when(k % 23 == 0, F.lit("unreadable")).otherwise(F.date_format(failure, "yyyy-MM-dd")).alias("failure_date"),
            F.format_string("%d months", F.lit(12) + (k % 5) * 6).alias("warranty_term_months"),
            F.format_string("%.2f", F.col("o_totalprice")).alias("claim_amount"),
            F.concat(F.lit("Line "), (k % 4 + 1).cast("string")).alias("production_line"),
            F.lit(None).cast("timestamp").alias("extracted_at"),
        )
        got = {r.claim_status: (r.claims, r.amount) for r in claims.status_digest(claims.extract_claims(raw)).collect()}
        assert got == expected, sf


def test_empty_inputs_give_zeros(spark):
    empty = claims.extract_claims(spark.createDataFrame([], RAW))
    assert claims.caught_amount(empty).first().caught == Decimal("0.00")
    assert claims.caught_amount(empty).first().caught_text == "$0.00"
    f = claims.finding_metrics(claims.audit_claims(empty)).first()
    assert (f.total, f.high, f.medium) == (0, 0, 0)
    m = claims.extraction_metrics(empty, empty).first()
    assert (m.claims, m.outside, m.review, m.caught, m.invoices) == (0, 0, 0, Decimal("0.00"), 0)


def test_odd_company_name_is_kept(spark):
    from paperlane.operators import invoices

    # A made-up vendor name with an accent, an ampersand, a script tag and both quotes.
    odd = 'Briwen Été & O\'Brann "Precision" <script>alert(1)</script> Ltd'
    item = "array<struct<description:string,qty:int,unit_price:decimal(18,2),amount:decimal(18,2)>>"
    raw = spark.createDataFrame(
        [("INV-1", 1, odd, "INV-9", "2026-01-01", "2026-01-31", "1", "0.08", "$1.08", None, [], T0)],
        "doc_id string, run_id bigint, vendor string, invoice_no string, invoice_date string, due_date string, "
        f"subtotal string, tax string, total string, unit_serials string, line_items {item}, extracted_at timestamp",
    )
    typed = invoices.extract_invoices(raw)
    assert typed.first().vendor == odd
    assert invoices.top_vendors(typed).first().vendor == odd


def test_repair_claims_huge_amount_does_not_fail(spark):
    rows = [("WC-9", 1, "SN-1", "2024-01-01", "2024-05-01", "12", "9" * 30, "Line 1", T0)]
    r = claims.repair_claims(spark.createDataFrame(rows, RAW)).first()
    assert r.amount_cents is None and r.term_months == 12


def test_price_line_items_survive_absurd_quantities(spark):
    from paperlane.operators import invoices

    item = "array<struct<description:string,qty:int,unit_price:decimal(18,2),amount:decimal(18,2)>>"
    raw = spark.createDataFrame(
        [("INV-1", "2026-01-01", [("x", 2147483647, Decimal("9999999999999999.99"), None)]),
         ("INV-2", "2026-01-01", [("y", 2, Decimal("10.00"), Decimal("20.00"))])],
        f"doc_id string, invoice_date string, line_items {item}",
    )
    got = {r.doc_id: r for r in invoices.price_line_items(raw).collect()}
    assert got["INV-1"].subtotal is None
    assert (got["INV-2"].subtotal, got["INV-2"].tax, got["INV-2"].total) == (
        Decimal("20.00"), Decimal("1.65"), Decimal("21.65"))

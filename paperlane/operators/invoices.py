"""Supplier invoices: typing, serials, pricing checks and links to claims.

Invoice headers and line items come from extraction output.  Serial
numbers link invoices to warranty claims; that link is an equi-join on the
serial after exploding each invoice's serial list, so it shuffles by serial
and never compares all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlane.functions import policy
from paperlane.functions.values import clean_money, read_iso_date, strip_ws
from paperlane.operators.claims import latest_extraction
from paperlane.plans.shapes import global_positions

INVOICE_COLUMNS = ["doc_id", "vendor", "invoice_no", "unit_serials", "invoice_date", "total"]

# Tax on invoices, in basis points (8.25%), and payment terms in days.
TAX_BASIS_POINTS = 825
PAYMENT_DAYS = 30

# A unit serial printed in a line description: SN- and digits, as a whole word.
SERIAL_PATTERN = r"\bSN-\d+\b"


def type_invoices(raw: DataFrame) -> DataFrame:
    """Header fields kept as text; invoice date read as ISO; total cleaned to cents."""
    return raw.select(
        "doc_id",
        "vendor",
        "invoice_no",
        "unit_serials",
        read_iso_date(F.col("invoice_date")).alias("invoice_date"),
        clean_money(F.col("total")).alias("total"),
    )


def extract_invoices(invoice_extracts: DataFrame) -> DataFrame:
    """The invoices table: latest extraction per document, typed."""
    # Chosen before the latest row is packed up, so the scan never reads the line items.
    header = invoice_extracts.select(
        "doc_id", "vendor", "invoice_no", "unit_serials", "invoice_date", "total", "extracted_at", "run_id"
    )
    return type_invoices(latest_extraction(header))


def serials_of(items_col):
    """Sorted distinct SN-<digits> serials in an item array's descriptions."""
    found = F.flatten(
        F.transform(
            F.coalesce(items_col, F.array()),
            lambda item: F.coalesce(
                F.regexp_extract_all(item["description"], F.lit(SERIAL_PATTERN), 0),
                F.array().cast("array<string>"),
            ),
        )
    )
    return F.array_sort(F.array_distinct(found))


def invoice_serials(latest: DataFrame) -> DataFrame:
    """Sorted distinct SN-<digits> serials in each invoice's line descriptions.

    Built with array functions on each row; no explode or shuffle.
    """
    return latest.select("doc_id", serials_of(F.col("line_items")).alias("serials")).withColumn(
        "n_serials", F.size("serials").cast("int")
    )


def _cents_of(dec):
    return (dec * 100).try_cast("decimal(38,0)")


def _as_money(cents):
    """Cents to DECIMAL(18,2); an amount too large for the type becomes NULL."""
    return (cents / 100).try_cast("decimal(18,2)")


def price_line_items(latest: DataFrame) -> DataFrame:
    """Recomputed subtotal, tax, total and due date from each invoice's items.

    The subtotal is NULL when the list is empty or any qty or unit price is
    NULL.  Sums use ``aggregate`` over the item array, within the row.
    """
    items = F.coalesce(F.col("line_items"), F.array())
    any_null = F.exists(items, lambda it: it["qty"].isNull() | it["unit_price"].isNull())
    total_cents = F.aggregate(
        items,
        F.lit(0).cast("decimal(38,0)"),
        lambda acc, it: acc + (it["qty"].cast("decimal(20,0)") * _cents_of(it["unit_price"])).try_cast("decimal(38,0)"),
    )
    subtotal_cents = F.when((F.size(items) > 0) & ~any_null, total_cents)
    tax_cents = F.floor((subtotal_cents * TAX_BASIS_POINTS + 5000) / 10000)
    return latest.select(
        "doc_id",
        _as_money(subtotal_cents).alias("subtotal"),
        _as_money(tax_cents).alias("tax"),
        _as_money(subtotal_cents + tax_cents).alias("total"),
        F.date_add(read_iso_date(F.col("invoice_date")), PAYMENT_DAYS).alias("due_date"),
    )


def reconcile_invoices(latest: DataFrame) -> DataFrame:
    """Failed sum checks on invoices: line_amount, subtotal, tax, total, due_date.

    A check with a NULL operand is not reported.
    """
    items = F.coalesce(F.col("line_items"), F.array())
    line_bad = F.exists(
        items, lambda it: (it["qty"].cast("decimal(38,2)") * it["unit_price"]) != it["amount"]
    )
    amounts_known = F.forall(items, lambda it: it["amount"].isNotNull())
    line_sum = F.aggregate(items, F.lit(0).cast("decimal(38,2)"), lambda acc, it: acc + it["amount"])
    subtotal = clean_money(F.col("subtotal"))
    tax = clean_money(F.col("tax"))
    total = clean_money(F.col("total"))
    inv_date = read_iso_date(F.col("invoice_date"))
    due = read_iso_date(F.col("due_date"))
    expected_tax = (F.floor((_cents_of(subtotal) * TAX_BASIS_POINTS + 5000) / 10000) / 100).try_cast(
        "decimal(18,2)"
    )
    checks = F.array(
        F.when(line_bad, F.lit("line_amount")),
        F.when(amounts_known & (line_sum != subtotal), F.lit("subtotal")),
        F.when(expected_tax != tax, F.lit("tax")),
        F.when((subtotal + tax) != total, F.lit("total")),
        F.when(due != F.date_add(inv_date, PAYMENT_DAYS), F.lit("due_date")),
    )
    return latest.select(
        F.lit("invoice").alias("source"),
        F.col("doc_id").alias("id"),
        F.explode(F.array_compact(checks)).alias("check"),
    )


def reconcile_manifests(manifests: DataFrame) -> DataFrame:
    """Failed header checks on shipping manifests: package_count, cartons, weight."""
    pk = F.coalesce(F.col("packages"), F.array())
    cartons = F.aggregate(pk, F.lit(0).cast("bigint"), lambda acc, p: acc + p["cartons"])
    weight = F.aggregate(
        pk, F.lit(0).cast("bigint"), lambda acc, p: acc + F.coalesce(p["weight_lb"], F.lit(0))
    )
    checks = F.array(
        F.when(F.col("package_count") != F.size(pk), F.lit("package_count")),
        F.when(F.col("total_cartons") != cartons, F.lit("cartons")),
        F.when(F.col("total_weight_lb") != weight, F.lit("weight")),
    )
    return manifests.select(
        F.lit("manifest").alias("source"),
        F.col("manifest_id").alias("id"),
        F.explode(F.array_compact(checks)).alias("check"),
    )


def reconcile_totals(latest_invoices: DataFrame, manifests: DataFrame) -> DataFrame:
    """Every broken sum on invoices and shipping manifests, one row per failed check."""
    return reconcile_invoices(latest_invoices).unionByName(reconcile_manifests(manifests))


def duplicate_invoices(latest: DataFrame) -> DataFrame:
    """Invoice numbers billed on several documents by the same vendor.

    The key is the trimmed upper-cased number with the trimmed lower-cased
    vendor; NULL vendors are left out.
    """
    keyed = latest.select(
        F.upper(strip_ws("invoice_no")).alias("invoice_no"),
        F.lower(strip_ws("vendor")).alias("vendor"),
        "doc_id",
    ).filter(F.col("vendor").isNotNull() & F.col("invoice_no").isNotNull())
    return (
        keyed.groupBy("invoice_no", "vendor")
        .agg(F.array_sort(F.collect_set("doc_id")).alias("doc_ids"))
        .withColumn("copies", F.size("doc_ids").cast("bigint"))
        .filter(F.col("copies") >= 2)
    )


def invoices_due_soon(latest: DataFrame, as_of: str = "2026-06-01", days: int = 7) -> DataFrame:
    """Invoices due within ``days`` days on or after ``as_of``."""
    due = read_iso_date(F.col("due_date"))
    start = F.lit(as_of).cast("date")
    return (
        latest.select(
            "doc_id",
            "vendor",
            due.alias("due_date"),
            clean_money(F.col("total")).alias("total"),
        )
        .filter((F.col("due_date") >= start) & (F.col("due_date") <= F.date_add(start, days)))
        .withColumn("days_left", F.datediff("due_date", start).cast("int"))
    )


def top_vendors(invoices: DataFrame, k: int = 10) -> DataFrame:
    """Vendors by total billed (vendor text as extracted), top ``k``.

    The per-vendor aggregate is combined map-side (vendors are skewed, a
    few bill most invoices); the top-k is a per-partition take-ordered.
    """
    per_vendor = (
        invoices.filter(F.col("vendor").isNotNull())
        .groupBy("vendor")
        .agg(
            F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(18,2)").alias("billed"),
            F.count(F.lit(1)).alias("invoices"),
        )
    )
    top = per_vendor.orderBy(F.col("billed").desc(), F.col("vendor").asc()).limit(k)
    ranked = global_positions(top, [F.col("billed").desc(), F.col("vendor").asc()], "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def normalized_serial(c):
    return F.upper(strip_ws(c))


def invoice_serial_rows(latest_invoices: DataFrame) -> DataFrame:
    """(invoice doc_id, serial, invoice_date, vendor) rows, one per distinct serial."""
    return latest_invoices.select(
        F.col("doc_id").alias("invoice_doc_id"),
        F.explode(serials_of(F.col("line_items"))).alias("serial"),
        read_iso_date(F.col("invoice_date")).alias("invoice_date"),
        "vendor",
    )


def per_serial_invoices(latest_invoices: DataFrame) -> DataFrame:
    """One row per serial: invoices carrying it, their dates and vendors.

    Aggregating the invoice side per serial first means a claim later joins
    one row per serial, so a serial shared by many claims and many invoices
    never produces every (claim, invoice) pair.
    """
    rows = invoice_serial_rows(latest_invoices)
    return rows.groupBy("serial").agg(
        F.count_distinct("invoice_doc_id").alias("invoices"),
        F.collect_set(strip_ws("vendor")).alias("vendors"),
    )


def claim_serial_keys(claims: DataFrame) -> DataFrame:
    """Claims with the serial trimmed and upper-cased, and a join key that is NULL when it is blank."""
    serial = normalized_serial("unit_serial")
    return claims.withColumn("serial", serial).withColumn("_key", F.when(serial != "", serial))


def crosscheck_claims(claims: DataFrame, latest_invoices: DataFrame) -> DataFrame:
    """Per claim: number of invoices carrying its serial and a date verdict.

    The date check is an equi-join on (serial, date) against the distinct
    invoice dates of each serial, so each claim matches at most one row.
    """
    c = claim_serial_keys(claims)
    per_serial = per_serial_invoices(latest_invoices).select(F.col("serial").alias("_s"), "invoices")
    dated = (
        invoice_serial_rows(latest_invoices)
        .select(F.col("serial").alias("_ds"), F.col("invoice_date").alias("_dd"))
        .filter(F.col("_dd").isNotNull())
        .distinct()
    )
    j = c.join(per_serial, c["_key"] == per_serial["_s"], "left").join(
        dated, (F.col("_key") == dated["_ds"]) & (F.col("purchase_date") == dated["_dd"]), "left"
    )
    invoices = F.coalesce(F.col("invoices"), F.lit(0))
    verdict = (
        F.when(F.col("serial").isNull() | (F.col("serial") == ""), "no serial")
        .when(invoices == 0, "no invoice")
        .when(F.col("_ds").isNotNull(), "dates agree")
        .otherwise("dates differ")
    )
    return j.select("doc_id", "serial", invoices.alias("invoices"), verdict.alias("verdict"))


def exposure_by_supplier(claims: DataFrame, latest_invoices: DataFrame) -> DataFrame:
    """Claims, outside-window claims and amounts per supplier, via invoice serials.

    A claim counts once for each distinct vendor of the invoices carrying
    its serial; a claim with none belongs to vendor NULL.
    """
    c = claim_serial_keys(claims)
    per_serial = per_serial_invoices(latest_invoices).select(F.col("serial").alias("_s"), "vendors")
    rows = c.join(per_serial, c["_key"] == per_serial["_s"], "left").select(
        "doc_id", "claim_status", "claim_amount", F.explode_outer("vendors").alias("vendor")
    )
    outside = F.col("claim_status") == policy.OUTSIDE
    return rows.groupBy("vendor").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_if(outside).alias("outside"),
        F.coalesce(F.sum("claim_amount"), F.lit(0)).cast("decimal(18,2)").alias("amount"),
        F.coalesce(F.sum(F.when(outside, F.col("claim_amount"))), F.lit(0))
        .cast("decimal(18,2)")
        .alias("outside_amount"),
    )


def hold_invoices(claims: DataFrame, cases: DataFrame, latest_invoices: DataFrame) -> DataFrame:
    """Invoices carrying a serial of a claim whose case is open or escalated.

    Claims are summed per serial first (a claim has one serial, so it is
    counted under exactly one serial of an invoice), then joined to the
    invoices' distinct serials: no (claim, invoice) pairs are formed.
    """
    unresolved = cases.filter(F.col("status").isin("open", "escalated")).groupBy("doc_id").agg(
        F.sum("amount_usd").alias("amount_usd")
    )
    c = claim_serial_keys(claims).filter(F.col("_key").isNotNull()).select("doc_id", F.col("_key").alias("serial"))
    per_serial = unresolved.join(c, "doc_id").groupBy("serial").agg(
        F.count_distinct("doc_id").alias("claims"), F.sum("amount_usd").alias("amount")
    )
    inv = invoice_serial_rows(latest_invoices).select("invoice_doc_id", "serial")
    return (
        inv.join(per_serial, "serial")
        .groupBy(F.col("invoice_doc_id").alias("doc_id"))
        .agg(F.sum("claims").alias("claims"), F.sum("amount").cast("decimal(18,2)").alias("amount"))
    )


def item_key(description):
    """Item name shared by orders and invoices: lower-cased, without the
    word 'replacement', serial numbers and extra spaces."""
    d = F.regexp_replace(description, r"(?i)\breplacement\b", "")
    d = F.regexp_replace(d, SERIAL_PATTERN, "")
    return F.lower(F.trim(F.regexp_replace(d, r"\s+", " ")))


def vendor_key(vendor):
    return F.lower(strip_ws(vendor))


def order_lines(orders: DataFrame) -> DataFrame:
    """(po doc_id, vendor, item, qty, unit_price) from the item table printed
    on purchase orders ('item | qty | $unit | $amount' rows)."""
    vendor = F.trim(F.regexp_extract("text", r"(?m)^Vendor:[ \t]*(.*)$", 1))
    rows = orders.filter(F.col("text").isNotNull()).select(
        F.col("doc_id").alias("po_doc_id"), vendor.alias("vendor"), F.explode(F.split("text", "\n")).alias("line")
    ).filter(F.col("line").rlike(r"^[^|]+\|\s*\d+\s*\|\s*\$"))
    parts = F.split("line", r"\|")
    return rows.select(
        "po_doc_id",
        "vendor",
        item_key(parts[0]).alias("item"),
        F.trim(parts[1]).try_cast("int").alias("qty"),
        clean_money(parts[2]).alias("unit_price"),
    )


# Tolerance above the highest ordered price before an invoice line is flagged.
PRICE_TOLERANCE_PCT = 5


def price_variance(latest_invoices: DataFrame, orders: DataFrame, tolerance_pct: float = PRICE_TOLERANCE_PCT) -> DataFrame:
    """Invoice lines priced above the highest price ordered from that vendor
    for that item, by more than ``tolerance_pct`` percent.

    The order side is aggregated per (vendor, item) first, so each invoice
    line joins one reference row.
    """
    reference = (
        order_lines(orders)
        .filter(F.col("unit_price").isNotNull())
        .groupBy(vendor_key(F.col("vendor")).alias("_v"), "item")
        .agg(F.max("unit_price").alias("ordered_max"), F.count(F.lit(1)).alias("order_lines"))
    )
    lines = latest_invoices.select(
        "doc_id", "vendor", F.explode(F.coalesce("line_items", F.array())).alias("it")
    ).select(
        "doc_id",
        "vendor",
        vendor_key(F.col("vendor")).alias("_v"),
        item_key(F.col("it.description")).alias("item"),
        F.col("it.unit_price").alias("unit_price"),
    ).filter(F.col("unit_price").isNotNull() & F.col("_v").isNotNull())
    variance = (F.col("unit_price") - F.col("ordered_max")) * 100 / F.col("ordered_max")
    return (
        lines.join(reference, ["_v", "item"])
        .withColumn("variance_pct", F.round(variance, 2).cast("double"))
        .filter((F.col("ordered_max") > 0) & (variance > tolerance_pct))
        .select("doc_id", "vendor", "item", "unit_price", "ordered_max", "order_lines", "variance_pct")
    )


# ---------------------------------------------------------------- SQL statements
# DuckDB statements of what the invoice jobs return (tables as views).

LATEST_INVOICE_FIELDS_SQL = r"""
SELECT * FROM invoice_extracts
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY extracted_at DESC, run_id DESC) = 1
"""

INVOICE_SERIALS_SQL = r"""
WITH latest AS (""" + LATEST_INVOICE_FIELDS_SQL + r"""),
found AS (
  SELECT doc_id, unnest(regexp_extract_all(it.description, '\bSN-\d+\b')) AS s
  FROM latest, unnest(line_items) AS u(it)
)
SELECT l.doc_id, coalesce(list_sort(list_distinct(list(f.s) FILTER (WHERE f.s IS NOT NULL))), []) AS serials,
       CAST(len(coalesce(list_distinct(list(f.s) FILTER (WHERE f.s IS NOT NULL)), [])) AS INTEGER) AS n_serials
FROM latest l LEFT JOIN found f USING (doc_id) GROUP BY l.doc_id
"""

PRICE_LINE_ITEMS_SQL = r"""
WITH latest AS (""" + LATEST_INVOICE_FIELDS_SQL + r"""),
items AS (
  SELECT doc_id, invoice_date,
         CASE WHEN len(line_items) > 0
               AND len(list_filter(line_items, lambda x: x.qty IS NULL OR x.unit_price IS NULL)) = 0
              THEN list_sum(list_transform(line_items, lambda x: CAST(x.qty AS HUGEINT) * CAST(x.unit_price * 100 AS HUGEINT)))
         END AS sub_cents
  FROM latest
),
d AS (
  SELECT *, regexp_replace(invoice_date, '^\s+|\s+$', '', 'g') AS p FROM items
)
SELECT doc_id,
       CAST(sub_cents / 100 AS DECIMAL(18,2)) AS subtotal,
       CAST(((sub_cents * 825 + 5000) // 10000) / 100 AS DECIMAL(18,2)) AS tax,
       CAST((sub_cents + (sub_cents * 825 + 5000) // 10000) / 100 AS DECIMAL(18,2)) AS total,
       CAST(CASE WHEN regexp_matches(p, '(?s)^\d{4}-\d{1,2}-\d{1,2}([ T].*)?$') THEN try_cast(
         regexp_extract(p, '^(\d{4})', 1) || '-' || lpad(regexp_extract(p, '^\d{4}-(\d{1,2})', 1), 2, '0')
         || '-' || lpad(regexp_extract(p, '^\d{4}-\d{1,2}-(\d{1,2})', 1), 2, '0') AS DATE) END + 30 AS DATE) AS due_date
FROM d
"""

DUPLICATE_INVOICES_SQL = r"""
WITH latest AS (""" + LATEST_INVOICE_FIELDS_SQL + r"""),
k AS (
  SELECT upper(regexp_replace(invoice_no, '^\s+|\s+$', '', 'g')) AS invoice_no,
         lower(regexp_replace(vendor, '^\s+|\s+$', '', 'g')) AS vendor, doc_id
  FROM latest WHERE vendor IS NOT NULL
)
SELECT invoice_no, vendor, list_sort(list_distinct(list(doc_id))) AS doc_ids,
       CAST(count(DISTINCT doc_id) AS BIGINT) AS copies
FROM k GROUP BY invoice_no, vendor HAVING count(DISTINCT doc_id) >= 2
"""

TOP_VENDORS_SQL = r"""
WITH latest AS (""" + LATEST_INVOICE_FIELDS_SQL + r"""),
t AS (
  SELECT vendor, regexp_replace(total, '[^0-9.]', '', 'g') AS a FROM latest WHERE vendor IS NOT NULL
),
v AS (
  SELECT vendor,
         CAST(coalesce(sum(CASE WHEN regexp_matches(a, '^[0-9]*\.?[0-9]*$') AND regexp_matches(a, '[0-9]')
             THEN round(try_cast(CASE WHEN a LIKE '.%' THEN '0' || a ELSE a END AS DECIMAL(38,6)), 2) END), 0)
             AS DECIMAL(18,2)) AS billed,
         count(*) AS invoices
  FROM t GROUP BY vendor
)
SELECT vendor, billed, invoices, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY billed DESC, vendor) AS rank FROM v
) WHERE rank <= 10
"""

_ISO_DATE_SQL = r"""CASE WHEN regexp_matches(regexp_replace({c}, '^\s+|\s+$', '', 'g'), '(?s)^\d{{4}}-\d{{1,2}}-\d{{1,2}}([ T].*)?$')
  THEN try_cast(regexp_extract(regexp_replace({c}, '^\s+|\s+$', '', 'g'), '^(\d{{4}})', 1) || '-'
    || lpad(regexp_extract(regexp_replace({c}, '^\s+|\s+$', '', 'g'), '^\d{{4}}-(\d{{1,2}})', 1), 2, '0') || '-'
    || lpad(regexp_extract(regexp_replace({c}, '^\s+|\s+$', '', 'g'), '^\d{{4}}-\d{{1,2}}-(\d{{1,2}})', 1), 2, '0') AS DATE) END"""

_MONEY_SQL = r"""CASE WHEN regexp_matches(regexp_replace({c}, '[^0-9.]', '', 'g'), '^[0-9]*\.?[0-9]*$')
   AND regexp_matches(regexp_replace({c}, '[^0-9.]', '', 'g'), '[0-9]')
  THEN CAST(round(try_cast('0' || regexp_replace({c}, '[^0-9.]', '', 'g') AS DECIMAL(38,6)), 2) AS DECIMAL(18,2)) END"""

EXTRACT_INVOICES_SQL = r"""
WITH latest AS (""" + LATEST_INVOICE_FIELDS_SQL + r""")
SELECT doc_id, vendor, invoice_no, unit_serials, """ + _ISO_DATE_SQL.format(c="invoice_date") + r""" AS invoice_date,
       """ + _MONEY_SQL.format(c="total") + r""" AS total
FROM latest
"""

INVOICES_DUE_SOON_SQL = r"""
WITH latest AS (""" + LATEST_INVOICE_FIELDS_SQL + r"""),
d AS (SELECT doc_id, vendor, """ + _ISO_DATE_SQL.format(c="due_date") + r""" AS due_date,
             """ + _MONEY_SQL.format(c="total") + r""" AS total FROM latest)
SELECT doc_id, vendor, due_date, total, CAST(date_diff('day', DATE '2026-06-01', due_date) AS INTEGER) AS days_left
FROM d WHERE due_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-08'
"""


def _crosscheck_sql() -> str:
    from paperlane.operators.claims import TYPED_CLAIMS_SQL

    return r"""
WITH claims AS (""" + TYPED_CLAIMS_SQL + r"""),
latest AS (""" + LATEST_INVOICE_FIELDS_SQL + r"""),
found AS (
  SELECT DISTINCT doc_id, unnest(regexp_extract_all(it.description, '\bSN-\d+\b')) AS serial,
         """ + _ISO_DATE_SQL.format(c="invoice_date") + r""" AS invoice_date
  FROM latest, unnest(line_items) AS u(it)
),
c AS (SELECT doc_id, upper(regexp_replace(unit_serial, '^\s+|\s+$', '', 'g')) AS serial, purchase_date FROM claims)
SELECT c.doc_id, c.serial, count(DISTINCT f.doc_id) AS invoices,
  CASE WHEN c.serial IS NULL OR c.serial = '' THEN 'no serial'
       WHEN count(DISTINCT f.doc_id) = 0 THEN 'no invoice'
       WHEN bool_or(f.invoice_date = c.purchase_date) THEN 'dates agree'
       ELSE 'dates differ' END AS verdict
FROM c LEFT JOIN found f ON c.serial <> '' AND f.serial = c.serial
GROUP BY c.doc_id, c.serial, c.purchase_date
"""


CROSSCHECK_CLAIMS_SQL = _crosscheck_sql()


def _exposure_by_supplier_sql() -> str:
    from paperlane.operators.claims import TYPED_CLAIMS_SQL

    return r"""
WITH claims AS (""" + TYPED_CLAIMS_SQL + r"""),
latest AS (""" + LATEST_INVOICE_FIELDS_SQL + r"""),
found AS (
  SELECT DISTINCT doc_id, unnest(regexp_extract_all(it.description, '\bSN-\d+\b')) AS serial,
         regexp_replace(vendor, '^\s+|\s+$', '', 'g') AS vendor
  FROM latest, unnest(line_items) AS u(it)
),
c AS (SELECT doc_id, upper(regexp_replace(unit_serial, '^\s+|\s+$', '', 'g')) AS serial, claim_status, claim_amount FROM claims),
cv AS (
  SELECT DISTINCT c.doc_id, f.vendor, c.claim_status, c.claim_amount
  FROM c JOIN found f ON c.serial <> '' AND f.serial = c.serial WHERE f.vendor IS NOT NULL
),
rows AS (
  SELECT doc_id, vendor, claim_status, claim_amount FROM cv
  UNION ALL
  SELECT doc_id, NULL, claim_status, claim_amount FROM c WHERE doc_id NOT IN (SELECT doc_id FROM cv)
)
SELECT vendor, count(*) AS claims, count(*) FILTER (WHERE claim_status = 'outside window') AS outside,
       CAST(coalesce(sum(claim_amount), 0) AS DECIMAL(18,2)) AS amount,
       CAST(coalesce(sum(claim_amount) FILTER (WHERE claim_status = 'outside window'), 0) AS DECIMAL(18,2)) AS outside_amount
FROM rows GROUP BY vendor
"""


EXPOSURE_BY_SUPPLIER_SQL = _exposure_by_supplier_sql()

RECONCILE_TOTALS_SQL = r"""
WITH latest AS (""" + LATEST_INVOICE_FIELDS_SQL + r"""),
m AS (
  SELECT doc_id, line_items,
         """ + _MONEY_SQL.format(c="subtotal") + r""" AS sub, """ + _MONEY_SQL.format(c="tax") + r""" AS tax,
         """ + _MONEY_SQL.format(c="total") + r""" AS tot,
         """ + _ISO_DATE_SQL.format(c="invoice_date") + r""" AS inv, """ + _ISO_DATE_SQL.format(c="due_date") + r""" AS due
  FROM latest
),
checks AS (
  SELECT 'invoice' AS source, doc_id AS id, 'line_amount' AS "check" FROM m
  WHERE len(list_filter(line_items, lambda x: x.qty * x.unit_price <> x.amount)) > 0
  UNION ALL
  SELECT 'invoice', doc_id, 'subtotal' FROM m
  WHERE len(list_filter(line_items, lambda x: x.amount IS NULL)) = 0
    AND coalesce(list_sum(list_transform(line_items, lambda x: x.amount)), 0) <> sub
  UNION ALL
  SELECT 'invoice', doc_id, 'tax' FROM m
  WHERE CAST(((CAST(sub * 100 AS HUGEINT) * 825 + 5000) // 10000) / 100 AS DECIMAL(18,2)) <> tax
  UNION ALL
  SELECT 'invoice', doc_id, 'total' FROM m WHERE sub + tax <> tot
  UNION ALL
  SELECT 'invoice', doc_id, 'due_date' FROM m WHERE due <> CAST(inv + 30 AS DATE)
  UNION ALL
  SELECT 'manifest', manifest_id, 'package_count' FROM shipment_manifests WHERE package_count <> len(coalesce(packages, []))
  UNION ALL
  SELECT 'manifest', manifest_id, 'cartons' FROM shipment_manifests
  WHERE total_cartons <> coalesce(list_sum(list_transform(packages, lambda p: p.cartons)), 0)
  UNION ALL
  SELECT 'manifest', manifest_id, 'weight' FROM shipment_manifests
  WHERE total_weight_lb <> coalesce(list_sum(list_transform(packages, lambda p: coalesce(p.weight_lb, 0))), 0)
)
SELECT source, id, "check" FROM checks
"""


def _hold_invoices_sql() -> str:
    from paperlane.operators.cases import SEED_CASES_SQL, WORK_CASES_SQL
    from paperlane.operators.claims import TYPED_CLAIMS_SQL

    return r"""
WITH claims AS (""" + TYPED_CLAIMS_SQL + r"""),
seeded AS (""" + SEED_CASES_SQL + r"""),
worked AS (""" + WORK_CASES_SQL + r"""),
latest AS (""" + LATEST_INVOICE_FIELDS_SQL + r"""),
found AS (
  SELECT DISTINCT doc_id, unnest(regexp_extract_all(it.description, '\bSN-\d+\b')) AS serial
  FROM latest, unnest(line_items) AS u(it)
),
open_claims AS (
  SELECT s.doc_id, sum(w.amount_usd) AS amount
  FROM worked w JOIN seeded s USING (case_id) WHERE w.status IN ('open', 'escalated') GROUP BY s.doc_id
),
c AS (
  SELECT o.doc_id, o.amount, upper(regexp_replace(cl.unit_serial, '^\s+|\s+$', '', 'g')) AS serial
  FROM open_claims o JOIN claims cl USING (doc_id)
)
SELECT f.doc_id, count(DISTINCT c.doc_id) AS claims, CAST(sum(c.amount) AS DECIMAL(18,2)) AS amount
FROM found f JOIN c ON c.serial <> '' AND c.serial = f.serial
GROUP BY f.doc_id
"""


HOLD_INVOICES_FOR_OPEN_CLAIMS_SQL = _hold_invoices_sql()


def _price_variance_sql() -> str:
    from paperlane.operators.retrieval import _documents_of_type_sql

    item = (r"lower(trim(regexp_replace(regexp_replace(regexp_replace({c}, '(?i)\breplacement\b', '', 'g'), "
            r"'\bSN-\d+\b', '', 'g'), '\s+', ' ', 'g')))")
    return r"""
WITH orders AS (""" + _documents_of_type_sql(["purchase_order"]) + r"""),
lines AS (
  SELECT trim(regexp_extract(text, '(?m)^Vendor:[ \t]*(.*)$', 1)) AS vendor, unnest(string_split(text, chr(10))) AS line
  FROM orders WHERE text IS NOT NULL
),
po AS (
  SELECT lower(regexp_replace(vendor, '^\s+|\s+$', '', 'g')) AS v, """ + item.format(c="string_split(line, '|')[1]") + r""" AS item,
         """ + _MONEY_SQL.format(c="string_split(line, '|')[3]") + r""" AS price
  FROM lines WHERE regexp_matches(line, '^[^|]+\|\s*\d+\s*\|\s*\$')
),
ref AS (SELECT v, item, max(price) AS ordered_max, count(*) AS order_lines FROM po WHERE price IS NOT NULL GROUP BY v, item),
latest AS (""" + LATEST_INVOICE_FIELDS_SQL + r"""),
il AS (
  SELECT doc_id, vendor, lower(regexp_replace(vendor, '^\s+|\s+$', '', 'g')) AS v,
         """ + item.format(c="it.description") + r""" AS item, it.unit_price AS unit_price
  FROM latest, unnest(line_items) AS u(it)
  WHERE it.unit_price IS NOT NULL AND vendor IS NOT NULL
)
SELECT il.doc_id, il.vendor, il.item, il.unit_price, ref.ordered_max, ref.order_lines,
       round(CAST((il.unit_price - ref.ordered_max) * 100 / ref.ordered_max AS DOUBLE), 2) AS variance_pct
FROM il JOIN ref USING (v, item)
WHERE ref.ordered_max > 0 AND (il.unit_price - ref.ordered_max) * 100 > 5 * ref.ordered_max
"""


PRICE_VARIANCE_SQL = _price_variance_sql()

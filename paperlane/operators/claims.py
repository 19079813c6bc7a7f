"""Warranty claims: typing, coverage status, audit findings and claim reports.

Claim fields arrive as model-written text.  ``type_claims`` reads dates,
term and amount defensively (bad values become NULL, never an error),
``claim_status`` applies the coverage rule and ``audit_claims`` turns
out-of-window and unreadable claims into findings.  The reports are plain
aggregates over the typed table.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlane.functions import policy
from paperlane.functions.values import (
    clean_money,
    first_int,
    money_text,
    read_dashed_date,
    read_iso_date,
)
from paperlane.plans.shapes import global_positions, latest_per_key

# Longest warranty term accepted, in months; longer terms need review.
MAX_TERM_MONTHS = 1200

CLAIM_COLUMNS = [
    "doc_id",
    "unit_serial",
    "purchase_date",
    "failure_date",
    "warranty_term_months",
    "claim_amount",
    "production_line",
    "claim_status",
]

# Audit vocabulary.
EXPIRED_FINDING = "Warranty window exceeded"
EXPIRED_JUDGE = "deterministic window math, no model involved"
INCOMPLETE_FINDING = "Incomplete extraction"
INCOMPLETE_DETAIL = "one or more fields could not be read cleanly, routed for human review"
INCOMPLETE_JUDGE = "deterministic null check"


def latest_extraction(extracts: DataFrame) -> DataFrame:
    """Latest extraction per document: latest extracted_at, then greatest run_id."""
    return latest_per_key(extracts, ["doc_id"], ["extracted_at", "run_id"])


def coverage_end(purchase_date, term_months):
    """Purchase date plus the term in months, clamped to the month's end."""
    return F.add_months(purchase_date, term_months)


def claim_status(purchase_date, failure_date, term, amount):
    """needs review if a date, the term or the amount is missing; within
    warranty if coverage ends on or after the failure; else outside window."""
    return (
        F.when(
            purchase_date.isNull() | failure_date.isNull() | term.isNull() | amount.isNull(),
            policy.NEEDS_REVIEW,
        )
        .when(coverage_end(purchase_date, term) >= failure_date, policy.WITHIN)
        .otherwise(policy.OUTSIDE)
    )


def type_claims(raw: DataFrame) -> DataFrame:
    """Typed claim fields and status from raw text fields (one row in, one out)."""
    typed = raw.select(
        "doc_id",
        "unit_serial",
        read_iso_date(F.col("purchase_date")).alias("purchase_date"),
        read_iso_date(F.col("failure_date")).alias("failure_date"),
        first_int(F.col("warranty_term_months"), MAX_TERM_MONTHS).alias("warranty_term_months"),
        clean_money(F.col("claim_amount")).alias("claim_amount"),
        "production_line",
    )
    status = claim_status(
        F.col("purchase_date"),
        F.col("failure_date"),
        F.col("warranty_term_months"),
        F.col("claim_amount"),
    )
    return typed.withColumn("claim_status", status).select(*CLAIM_COLUMNS)


def extract_claims(claim_extracts: DataFrame) -> DataFrame:
    """The claims table: latest extraction per document, typed, with status."""
    return type_claims(latest_extraction(claim_extracts))


def audit_claims(claims: DataFrame) -> DataFrame:
    """One HIGH finding per outside-window claim, one MEDIUM per claim needing review.

    Both rules are evaluated in one pass over the claims; within-warranty
    claims give no row.
    """
    ends = coverage_end(F.col("purchase_date"), F.col("warranty_term_months"))
    expired_detail = F.format_string(
        "coverage ended %s, failure reported %s, %d days past term",
        F.date_format(ends, "yyyy-MM-dd"),
        F.date_format("failure_date", "yyyy-MM-dd"),
        F.datediff("failure_date", ends),
    )
    st = F.col("claim_status")
    return claims.filter(st.isin(policy.OUTSIDE, policy.NEEDS_REVIEW)).select(
        "doc_id",
        F.when(st == policy.OUTSIDE, EXPIRED_FINDING).otherwise(INCOMPLETE_FINDING).alias("finding"),
        F.when(st == policy.OUTSIDE, "HIGH").otherwise("MEDIUM").alias("severity"),
        F.when(st == policy.OUTSIDE, expired_detail).otherwise(INCOMPLETE_DETAIL).alias("detail"),
        F.when(st == policy.OUTSIDE, EXPIRED_JUDGE).otherwise(INCOMPLETE_JUDGE).alias("judge"),
    )


def caught_amount(claims: DataFrame) -> DataFrame:
    """Sum of outside-window amounts (0 if none), also as money text."""
    total = F.coalesce(
        F.sum(F.when(F.col("claim_status") == policy.OUTSIDE, F.col("claim_amount"))),
        F.lit(0),
    ).cast("decimal(18,2)")
    return claims.agg(total.alias("caught")).withColumn("caught_text", money_text("caught"))


def status_digest(claims: DataFrame) -> DataFrame:
    """Claims and total amount per claim status."""
    return claims.groupBy("claim_status").agg(
        F.count(F.lit(1)).alias("claims"),
        F.coalesce(F.sum("claim_amount"), F.lit(0)).cast("decimal(18,2)").alias("amount"),
    )


def overdue_claims(claims: DataFrame) -> DataFrame:
    """Outside-window claims with coverage end and days past term, ranked by amount.

    Ranks 1..n are assigned with a distributed sort, not a single-task window.
    """
    ends = coverage_end(F.col("purchase_date"), F.col("warranty_term_months"))
    overdue = claims.filter(F.col("claim_status") == policy.OUTSIDE).select(
        "doc_id",
        "claim_amount",
        ends.alias("coverage_ended"),
        "failure_date",
        F.datediff("failure_date", ends).alias("days_past_term"),
    )
    ranked = global_positions(overdue, [F.col("claim_amount").desc(), F.col("doc_id").asc()], "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def exposure_by_line_quarter(claims: DataFrame) -> DataFrame:
    """Claims and amount per production line, purchase quarter and status."""
    quarter = F.when(
        F.col("purchase_date").isNotNull(),
        F.format_string("%d-Q%d", F.year("purchase_date"), F.quarter("purchase_date")),
    )
    return claims.groupBy("production_line", quarter.alias("quarter"), "claim_status").agg(
        F.count(F.lit(1)).alias("claims"),
        F.coalesce(F.sum("claim_amount"), F.lit(0)).cast("decimal(18,2)").alias("amount"),
    )


def extraction_metrics(claims: DataFrame, invoices: DataFrame) -> DataFrame:
    """One row: claim rows, outside and review counts, caught amount, invoice rows.

    Both tables are tagged and unioned so one global aggregate covers them;
    no join is needed.
    """
    c = claims.select(
        F.lit(True).alias("is_claim"), "claim_status", "claim_amount"
    )
    i = invoices.select(
        F.lit(False).alias("is_claim"),
        F.lit(None).cast("string").alias("claim_status"),
        F.lit(None).cast("decimal(18,2)").alias("claim_amount"),
    )
    st = F.col("claim_status")
    row = c.unionByName(i).agg(
        F.count_if("is_claim").alias("claims"),
        F.count_if(st == policy.OUTSIDE).alias("outside"),
        F.count_if(st == policy.NEEDS_REVIEW).alias("review"),
        F.coalesce(F.sum(F.when(st == policy.OUTSIDE, F.col("claim_amount"))), F.lit(0))
        .cast("decimal(18,2)")
        .alias("caught"),
        F.count_if(~F.col("is_claim")).alias("invoices"),
    )
    return row.select(
        "claims", "outside", "review", "caught", money_text("caught").alias("caught_text"), "invoices"
    )


def finding_metrics(findings: DataFrame) -> DataFrame:
    """Findings in total and by severity; a global aggregate, so zeros when empty."""
    return findings.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("severity") == "HIGH").alias("high"),
        F.count_if(F.col("severity") == "MEDIUM").alias("medium"),
    )


def table_counts(claims: DataFrame, invoices: DataFrame, findings: DataFrame) -> DataFrame:
    """Labelled row counts of the claims, invoices and findings tables."""
    parts = [("claims", claims), ("invoices", invoices), ("findings", findings)]
    out = None
    for name, df in parts:
        row = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        out = row if out is None else out.unionByName(row)
    return out


PREVIEW_TABLES = ("claims", "invoices", "findings")


class Preview:
    """Result of ``preview_table``: the rows, or an error message for a refused name."""

    def __init__(self, rows: DataFrame, error: str | None):
        self.rows = rows
        self.error = error


def preview_table(tables: dict[str, DataFrame], name: str, k: int = 100,
                  keys: dict[str, list[str]] | None = None) -> Preview:
    """First ``k`` rows of claims, invoices or findings by key; other names are refused.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, so
    only k rows per partition move.
    """
    keys = keys or {"claims": ["doc_id"], "invoices": ["doc_id"], "findings": ["doc_id", "finding"]}
    if name not in PREVIEW_TABLES:
        some = tables["claims"]
        return Preview(some.limit(0), f"unknown table {name!r}: choose claims, invoices or findings")
    df = tables[name]
    return Preview(df.orderBy(*keys[name]).limit(k), None)


def approx_distinct_serials(claims: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct serials (HyperLogLog++) and exact claim rows per line."""
    serial = F.upper(F.trim("unit_serial"))
    return claims.groupBy("production_line").agg(
        F.approx_count_distinct(F.when(serial != "", serial), rsd).alias("serials"),
        F.count(F.lit(1)).alias("claims"),
    )


def repair_claims(claim_extracts: DataFrame) -> DataFrame:
    """Usable claim values from raw fields, with positional defaults.

    Position ``i`` is the claim's 0-based rank by doc_id, assigned with a
    distributed sort.  Bad purchase dates fall back to 2024-06-01; the term
    uses all digits of its text, clamped to 6..60 (24 without digits); a
    missing failure date, or one not after the purchase, becomes purchase +
    term + 2 months; amounts become cents (120000 + 31000 i when unusable);
    blank serials and lines get positional defaults.
    """
    latest = latest_extraction(claim_extracts)
    ranked = global_positions(latest, [F.col("doc_id").asc()], "_pos")
    i = (F.col("_pos") - 1).cast("bigint")
    purchase = F.coalesce(read_dashed_date(F.col("purchase_date")), F.lit("2024-06-01").cast("date"))
    digits = F.regexp_replace(F.coalesce(F.col("warranty_term_months"), F.lit("24")), r"[^0-9]", "")
    digits = F.when(F.col("warranty_term_months") == "", F.lit("24")).otherwise(digits)
    significant = F.regexp_replace(digits, "^0+(?=\\d)", "")
    term = (
        F.when(digits == "", F.lit(24))
        .when(F.length(significant) > 9, F.lit(60))
        .otherwise(F.least(F.greatest(significant.cast("int"), F.lit(6)), F.lit(60)))
    )
    failed = read_dashed_date(F.col("failure_date"))
    amount_text = F.regexp_replace(F.coalesce(F.col("claim_amount"), F.lit("None")), r"[^0-9.]", "")
    amount_ok = amount_text.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$")
    amount = F.when(amount_ok, amount_text.try_cast("double"))
    cents = F.when(amount > 0, F.bround(amount * 100, 0).try_cast("bigint")).otherwise(
        F.lit(120000) + F.lit(31000) * i
    )
    serial = F.when(
        F.col("unit_serial").isNull() | (F.col("unit_serial") == ""),
        F.concat(F.lit("SN-"), (F.lit(44781) + F.lit(137) * i).cast("string")),
    ).otherwise(F.col("unit_serial"))
    line = F.when(
        F.col("production_line").isNull() | (F.col("production_line") == ""),
        F.concat(F.lit("Line "), (i % 4 + 1).cast("string")),
    ).otherwise(F.col("production_line"))
    staged = ranked.select(
        "doc_id",
        F.substring(serial, 1, 20).alias("unit_serial"),
        purchase.alias("purchase_date"),
        term.cast("int").alias("term_months"),
        failed.alias("_failed"),
        cents.alias("amount_cents"),
        F.substring(line, 1, 24).alias("production_line"),
    )
    fallback = F.add_months("purchase_date", F.col("term_months") + 2)
    return staged.select(
        "doc_id",
        "unit_serial",
        "purchase_date",
        "term_months",
        F.when(F.col("_failed") > F.col("purchase_date"), F.col("_failed"))
        .otherwise(fallback)
        .alias("failure_date"),
        "amount_cents",
        "production_line",
    )


# Field captions printed on claim forms, per field; the first matching line wins.
CLAIM_CAPTIONS = {
    "unit_serial": ["Serial number:", "Unit serial:", "S/N:"],
    "purchase_date": ["Purchase date:", "Date of purchase:"],
    "failure_date": ["Failure date:", "Date of failure:"],
    "warranty_term_months": ["Warranty term:"],
    "claim_amount": ["Claim amount:"],
    "production_line": ["Production line:"],
}


def caption_value(text, captions: list[str]):
    """Trimmed text after the first line starting with one of ``captions``; NULL if none."""
    alt = "|".join(re.escape(c) for c in captions)
    found = F.regexp_substr(text, F.lit(rf"(?m)(?<=^(?:{alt})).*$"))
    return F.trim(found)


def extract_fields(docs: DataFrame, captions: dict[str, list[str]] | None = None) -> DataFrame:
    """Read captioned fields from document text; values stay text.

    ``captions`` maps each output field to the captions that print it.
    """
    captions = captions or CLAIM_CAPTIONS
    return docs.select(
        "doc_id", *[caption_value(F.col("text"), caps).alias(field) for field, caps in captions.items()]
    )


ACCURACY_FIELDS = [
    "unit_serial",
    "purchase_date",
    "failure_date",
    "warranty_term_months",
    "claim_amount",
    "production_line",
]


def extraction_accuracy(printed: DataFrame, extracted: DataFrame) -> DataFrame:
    """Per field: documents compared, matched (NULL-safe equality), accuracy.

    ``printed`` holds the raw fields read from the forms; they are typed the
    same way as the extraction before comparing.
    """
    truth = type_claims(printed).select(
        "doc_id", *[F.col(f).alias(f"t_{f}") for f in ACCURACY_FIELDS]
    )
    both = truth.join(extracted.select("doc_id", *ACCURACY_FIELDS), "doc_id", "inner")
    row = both.agg(
        F.count(F.lit(1)).alias("compared"),
        *[F.count_if(F.col(f"t_{f}").eqNullSafe(F.col(f))).alias(f) for f in ACCURACY_FIELDS],
    )
    pairs = ", ".join(f"'{f}', `{f}`" for f in ACCURACY_FIELDS)
    return row.selectExpr("compared", f"stack({len(ACCURACY_FIELDS)}, {pairs}) as (field, matched)").select(
        "field",
        "compared",
        "matched",
        F.when(F.col("compared") > 0, F.col("matched") / F.col("compared")).alias("accuracy"),
    )


# ---------------------------------------------------------------- SQL statements
# DuckDB statements of what the claim jobs return, over tables registered
# as views under their own names.  They state the rules independently of the
# Spark expressions above and are used to test them.

LATEST_CLAIM_FIELDS_SQL = r"""
SELECT * FROM claim_extracts
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY extracted_at DESC, run_id DESC) = 1
"""

def typed_claims_sql(source: str) -> str:
    """Claim typing and status over a SQL source of raw claim fields."""
    return r"""
WITH latest AS (""" + source + r"""),
trimmed AS (
  SELECT doc_id, unit_serial, production_line,
         regexp_replace(purchase_date, '^\s+|\s+$', '', 'g') AS p,
         regexp_replace(failure_date, '^\s+|\s+$', '', 'g') AS f,
         regexp_extract(warranty_term_months, '(\d+)', 1) AS t,
         regexp_replace(claim_amount, '[^0-9.]', '', 'g') AS a
  FROM latest
),
typed AS (
  SELECT doc_id, unit_serial, production_line,
    CASE WHEN regexp_matches(p, '(?s)^\d{4}-\d{1,2}-\d{1,2}([ T].*)?$') THEN try_cast(
      regexp_extract(p, '^(\d{4})', 1) || '-' || lpad(regexp_extract(p, '^\d{4}-(\d{1,2})', 1), 2, '0')
      || '-' || lpad(regexp_extract(p, '^\d{4}-\d{1,2}-(\d{1,2})', 1), 2, '0') AS DATE) END AS purchase_date,
    CASE WHEN regexp_matches(f, '(?s)^\d{4}-\d{1,2}-\d{1,2}([ T].*)?$') THEN try_cast(
      regexp_extract(f, '^(\d{4})', 1) || '-' || lpad(regexp_extract(f, '^\d{4}-(\d{1,2})', 1), 2, '0')
      || '-' || lpad(regexp_extract(f, '^\d{4}-\d{1,2}-(\d{1,2})', 1), 2, '0') AS DATE) END AS failure_date,
    CASE WHEN t <> '' AND length(ltrim(t, '0')) <= 9 AND try_cast(t AS BIGINT) <= 1200
         THEN try_cast(t AS INTEGER) END AS warranty_term_months,
    CASE WHEN regexp_matches(a, '^[0-9]*\.?[0-9]*$') AND regexp_matches(a, '[0-9]')
         THEN try_cast(round(try_cast(CASE WHEN a LIKE '.%' THEN '0' || a ELSE a END AS DECIMAL(38,6)), 2)
                       AS DECIMAL(18,2)) END AS claim_amount
  FROM trimmed
)
SELECT doc_id, unit_serial, purchase_date, failure_date, warranty_term_months, claim_amount, production_line,
  CASE WHEN purchase_date IS NULL OR failure_date IS NULL OR warranty_term_months IS NULL OR claim_amount IS NULL
         THEN 'needs review'
       WHEN CAST(purchase_date + to_months(warranty_term_months) AS DATE) >= failure_date THEN 'within warranty'
       ELSE 'outside window' END AS claim_status
FROM typed
"""


TYPED_CLAIMS_SQL = typed_claims_sql(LATEST_CLAIM_FIELDS_SQL)

EXTRACT_CLAIMS_SQL = TYPED_CLAIMS_SQL

STATUS_DIGEST_SQL = r"""
WITH claims AS (""" + TYPED_CLAIMS_SQL + r""")
SELECT claim_status, count(*) AS claims, CAST(coalesce(sum(claim_amount), 0) AS DECIMAL(18,2)) AS amount
FROM claims GROUP BY claim_status
"""

AUDIT_CLAIMS_SQL = r"""
WITH claims AS (""" + TYPED_CLAIMS_SQL + r"""),
ends AS (SELECT *, CAST(purchase_date + to_months(warranty_term_months) AS DATE) AS e FROM claims)
SELECT doc_id, 'Warranty window exceeded' AS finding, 'HIGH' AS severity,
       'coverage ended ' || strftime(e, '%Y-%m-%d') || ', failure reported ' || strftime(failure_date, '%Y-%m-%d')
       || ', ' || CAST(date_diff('day', e, failure_date) AS VARCHAR) || ' days past term' AS detail,
       'deterministic window math, no model involved' AS judge
FROM ends WHERE claim_status = 'outside window'
UNION ALL
SELECT doc_id, 'Incomplete extraction', 'MEDIUM',
       'one or more fields could not be read cleanly, routed for human review', 'deterministic null check'
FROM claims WHERE claim_status = 'needs review'
"""

OVERDUE_CLAIMS_SQL = r"""
WITH claims AS (""" + TYPED_CLAIMS_SQL + r"""),
o AS (SELECT doc_id, claim_amount, CAST(purchase_date + to_months(warranty_term_months) AS DATE) AS coverage_ended,
             failure_date FROM claims WHERE claim_status = 'outside window')
SELECT doc_id, claim_amount, coverage_ended, failure_date,
       CAST(date_diff('day', coverage_ended, failure_date) AS INTEGER) AS days_past_term,
       CAST(row_number() OVER (ORDER BY claim_amount DESC, doc_id) AS INTEGER) AS rank
FROM o
"""

EXPOSURE_BY_LINE_QUARTER_SQL = r"""
WITH claims AS (""" + TYPED_CLAIMS_SQL + r""")
SELECT production_line,
       CASE WHEN purchase_date IS NOT NULL THEN CAST(year(purchase_date) AS VARCHAR) || '-Q'
            || CAST(quarter(purchase_date) AS VARCHAR) END AS quarter,
       claim_status, count(*) AS claims, CAST(coalesce(sum(claim_amount), 0) AS DECIMAL(18,2)) AS amount
FROM claims GROUP BY ALL
"""

FINDING_METRICS_SQL = r"""
WITH findings AS (""" + AUDIT_CLAIMS_SQL + r""")
SELECT count(*) AS total, count(*) FILTER (WHERE severity = 'HIGH') AS high,
       count(*) FILTER (WHERE severity = 'MEDIUM') AS medium FROM findings
"""

TABLE_COUNTS_SQL = r"""
WITH claims AS (""" + TYPED_CLAIMS_SQL + r"""),
findings AS (""" + AUDIT_CLAIMS_SQL + r"""),
invoices AS (SELECT DISTINCT doc_id FROM invoice_extracts)
SELECT 'claims' AS table_name, (SELECT count(*) FROM claims) AS rows
UNION ALL SELECT 'invoices', (SELECT count(*) FROM invoices)
UNION ALL SELECT 'findings', (SELECT count(*) FROM findings)
"""

EXTRACTION_METRICS_SQL = r"""
WITH claims AS (""" + TYPED_CLAIMS_SQL + r""")
SELECT count(*) AS claims,
       count(*) FILTER (WHERE claim_status = 'outside window') AS outside,
       count(*) FILTER (WHERE claim_status = 'needs review') AS review,
       CAST(coalesce(sum(claim_amount) FILTER (WHERE claim_status = 'outside window'), 0) AS DECIMAL(18,2)) AS caught,
       '$' || format('{:,.2f}', CAST(coalesce(sum(claim_amount) FILTER (WHERE claim_status = 'outside window'), 0)
                                     AS DOUBLE)) AS caught_text,
       (SELECT count(DISTINCT doc_id) FROM invoice_extracts) AS invoices
FROM claims
"""

PREVIEW_TABLE_SQL = r"""
WITH claims AS (""" + TYPED_CLAIMS_SQL + r""")
SELECT * FROM claims ORDER BY doc_id LIMIT 100
"""


def _caption_sql(field_captions) -> str:
    alt = "|".join(re.escape(c) for c in field_captions)
    return (
        f"CASE WHEN regexp_matches(text, '(?m)^(?:{alt})') "
        f"THEN regexp_replace(regexp_extract(text, '(?m)^(?:{alt})(.*)$', 1), '^\\s+|\\s+$', '', 'g') END"
    )


def _extract_fields_sql() -> str:
    from paperlane.operators.retrieval import _documents_of_type_sql

    cols = ",\n       ".join(f"{_caption_sql(caps)} AS {field}" for field, caps in CLAIM_CAPTIONS.items())
    return "WITH docs AS (" + _documents_of_type_sql(["warranty_claim"]) + ")\nSELECT doc_id,\n       " + cols + "\nFROM docs"


EXTRACT_FIELDS_SQL = _extract_fields_sql()


def _extraction_accuracy_sql() -> str:
    truth = typed_claims_sql(EXTRACT_FIELDS_SQL)
    parts = []
    for f in ACCURACY_FIELDS:
        parts.append(
            f"SELECT '{f}' AS field, count(*) AS compared, "
            f"count(*) FILTER (WHERE t.{f} IS NOT DISTINCT FROM e.{f}) AS matched FROM truth t JOIN ext e USING (doc_id)"
        )
    return (
        "WITH truth AS (" + truth + "), ext AS (" + TYPED_CLAIMS_SQL + "),\nq AS (" + "\nUNION ALL\n".join(parts) + ")\n"
        "SELECT field, compared, matched, CASE WHEN compared > 0 THEN matched / compared END AS accuracy FROM q"
    )


EXTRACTION_ACCURACY_SQL = _extraction_accuracy_sql()


def _dashed_date_sql(c: str) -> str:
    parts = f"string_split(left(coalesce({c}, 'None'), 10), '-')"
    ok = " AND ".join(f"regexp_matches({parts}[{i}], '^\\s*\\+?\\d+\\s*$')" for i in (1, 2, 3))

    def num(i):
        return f"TRY_CAST(regexp_replace({parts}[{i}], '[\\s+]', '', 'g') AS BIGINT)"

    return (f"CASE WHEN len({parts}) = 3 AND {ok} AND {num(1)} BETWEEN 1 AND 9999 "
            f"THEN try(make_date({num(1)}, {num(2)}, {num(3)})) END")


def _repair_claims_sql() -> str:
    return r"""
WITH latest AS (""" + LATEST_CLAIM_FIELDS_SQL + r"""),
r AS (SELECT *, row_number() OVER (ORDER BY doc_id) - 1 AS i FROM latest),
d AS (
  SELECT *, coalesce(""" + _dashed_date_sql("purchase_date") + r""", DATE '2024-06-01') AS p,
         """ + _dashed_date_sql("failure_date") + r""" AS f,
         regexp_replace(coalesce(nullif(warranty_term_months, ''), '24'), '[^0-9]', '', 'g') AS digits,
         regexp_replace(coalesce(claim_amount, 'None'), '[^0-9.]', '', 'g') AS a
  FROM r
),
t AS (
  SELECT *, CASE WHEN digits = '' THEN 24 WHEN length(ltrim(digits, '0')) > 9 THEN 60
                 ELSE least(greatest(CAST(digits AS BIGINT), 6), 60) END AS term
  FROM d
)
SELECT doc_id,
       left(CASE WHEN unit_serial IS NULL OR unit_serial = '' THEN 'SN-' || CAST(44781 + 137 * i AS VARCHAR)
                 ELSE unit_serial END, 20) AS unit_serial,
       p AS purchase_date, CAST(term AS INTEGER) AS term_months,
       CASE WHEN f > p THEN f ELSE CAST(p + to_months(CAST(term + 2 AS INTEGER)) AS DATE) END AS failure_date,
       CASE WHEN regexp_matches(a, '^([0-9]+\.?[0-9]*|\.[0-9]+)$') AND TRY_CAST(a AS DOUBLE) > 0
            THEN TRY_CAST(round_even(TRY_CAST(a AS DOUBLE) * 100, 0) AS BIGINT)
            ELSE 120000 + 31000 * i END AS amount_cents,
       left(CASE WHEN production_line IS NULL OR production_line = '' THEN 'Line ' || CAST(i % 4 + 1 AS VARCHAR)
                 ELSE production_line END, 24) AS production_line
FROM t
"""


REPAIR_CLAIMS_SQL = _repair_claims_sql()

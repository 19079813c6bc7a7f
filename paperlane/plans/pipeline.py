"""The whole document job, erasure, and the retention and penalty reports.

``process_inbox`` runs ingest, parse, label, route, extract, audit, secure,
index and case seeding over the inbox and writes every stage's table plus
the event log under one output folder; the run's events are flushed to the
log in one append.  Parsed text is written once and read
back, so the later branches (extraction, masking, indexing) do not re-decode
files.  Every write replaces its own table; events are appended with
idempotent keys, so a rerun of the same run id adds nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlane.functions import policy
from paperlane.functions.values import lookup, read_iso_date, utc_date
from paperlane.operators import cases, claims, documents, invoices, labeling, privacy, retrieval
from paperlane.sources import sinks

STAGE_TABLES = [
    "documents",
    "parsed",
    "labeled",
    "routed",
    "claims",
    "invoices",
    "findings",
    "caught",
    "masked",
    "domains",
    "cases",
]

# Text that may name persons lies apart from all other tables.
STAGE_FOLDERS = {"parsed": "restricted/parsed", "masked": "restricted/masked_documents"}


def process_inbox(spark: SparkSession, inbox: DataFrame, routings: DataFrame, claim_extracts: DataFrame,
                  invoice_extracts: DataFrame, out: str, run_id: int, now: str | None = None,
                  previous_cases: str | None = None) -> dict[str, str]:
    """Run every stage over ``inbox`` and write the stage tables under ``out``.

    Returns the path of each written table.  An empty inbox writes empty
    tables.  Unmasked text and the masked secure documents are filed under a
    restricted folder; secure documents never reach the index.  ``previous_cases`` names the case
    snapshot to merge into (its statuses are kept); the merged store is
    written as a new snapshot, never over the one being read.
    """
    paths = {name: os.path.join(out, STAGE_FOLDERS.get(name, name)) for name in STAGE_TABLES}
    events = os.path.join(out, "events")
    staged = []  # each stage's events, flushed to the log once at the end

    files = documents.accepted_files(inbox)
    sinks.write_snapshot(documents.ingest_inbox(inbox), paths["documents"])
    sinks.write_snapshot(documents.skipped_files(inbox), os.path.join(out, "skipped_files"))
    staged.append(sinks.stage_events(spark.read.parquet(paths["documents"]), run_id, "ingest", ts=now))

    sinks.write_snapshot(documents.parse_documents(files), paths["parsed"])
    parsed = spark.read.parquet(paths["parsed"])
    detail = F.coalesce(F.col("parse_error"), F.format_string("%d pages", F.col("n_pages")))
    staged.append(sinks.stage_events(parsed, run_id, "parsed", detail, now))

    labeled = labeling.label_documents(routings).join(parsed.select("doc_id"), "doc_id", "left_semi")
    sinks.write_snapshot(labeled, paths["labeled"])
    labeled = spark.read.parquet(paths["labeled"])
    staged.append(sinks.stage_events(labeled, run_id, "labeled", F.col("doc_type"), now))

    routed = labeling.route_documents(labeled)
    sinks.write_snapshot(routed, paths["routed"])
    routed = spark.read.parquet(paths["routed"])
    staged.append(sinks.stage_events(routed, run_id, "routed", F.concat(F.lit("lane: "), F.col("lane")), now))

    # The claims and invoices tables are the typed extraction output of the
    # documents in this inbox.
    claims_df = claims.extract_claims(claim_extracts.join(labeled.select("doc_id"), "doc_id", "left_semi"))
    sinks.write_snapshot(claims_df, paths["claims"])
    claims_df = spark.read.parquet(paths["claims"])
    staged.append(sinks.stage_events(claims_df, run_id, "extracted", F.col("claim_status"), now))
    invoices_df = invoices.extract_invoices(invoice_extracts.join(labeled.select("doc_id"), "doc_id", "left_semi"))
    sinks.write_snapshot(invoices_df, paths["invoices"])
    invoices_df = spark.read.parquet(paths["invoices"])
    staged.append(sinks.stage_events(invoices_df, run_id, "extracted", F.lit("invoice"), now))

    findings = claims.audit_claims(claims_df)
    sinks.write_snapshot(findings, paths["findings"])
    findings = spark.read.parquet(paths["findings"])
    sinks.write_snapshot(claims.caught_amount(claims_df), paths["caught"])
    staged.append(sinks.stage_events(findings, run_id, "audit", F.col("finding"), now))

    secure_docs = documents.documents_of_type(labeled, parsed, policy.SECURE_TYPES)
    masked = privacy.secure_documents(secure_docs)
    paths["masked"] = sinks.write_secure(masked, out)
    staged.append(sinks.stage_events(spark.read.parquet(paths["masked"]), run_id, "secured", None, now))

    index = retrieval.index_domains(routed, parsed)
    paths["domains"] = sinks.write_domains(index, out)
    indexed = spark.read.schema(index.schema).parquet(paths["domains"]).select("doc_id").distinct()
    staged.append(sinks.stage_events(indexed, run_id, "indexed", None, now))
    sinks.write_snapshot(
        sinks.domain_counts(retrieval.domain_documents(routed)), os.path.join(out, "domain_counts")
    )

    existing = None
    if previous_cases and sinks._exists(spark, previous_cases):
        existing = spark.read.schema(cases.CASE_STORE_SCHEMA).parquet(previous_cases)
    seeded = cases.seed_cases(findings, claims_df, existing, now)
    new_cases = os.path.join(out, f"cases_run_{run_id}") if previous_cases else paths["cases"]
    if previous_cases and os.path.normpath(previous_cases) == os.path.normpath(new_cases):
        raise ValueError("the merged case store must not overwrite the store being read")
    sinks.write_snapshot(seeded, new_cases)
    paths["cases"] = new_cases
    flushed = staged[0]
    for more in staged[1:]:
        flushed = flushed.unionByName(more)
    sinks.append_events(spark, flushed, events, [run_id])
    paths["events"] = events
    return paths


def stage_summary(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Row count of every written stage table, as one DataFrame."""
    out = None
    for name in STAGE_TABLES + ["events"]:
        # A table partitioned by a column has no file to read a schema from when it is empty.
        df = spark.read.schema("doc_id STRING").parquet(paths[name]).agg(F.count(F.lit(1)).alias("rows"))
        row = df.select(F.lit(name).alias("table_name"), "rows")
        out = row if out is None else out.unionByName(row)
    return out


def erase_documents(spark: SparkSession, tables: dict[str, DataFrame], erase_ids: DataFrame, out: str):
    """Remove the given documents from every table and write the results.

    ``tables`` maps a table name to a DataFrame with a doc_id column;
    ``erase_ids`` has one column doc_id.  Each table is rewritten under
    ``out`` without those documents (never over the path it was read
    from), the erasure list is kept for audit, and the report holds one row
    per (table_name, doc_id) removed with the number of rows removed.  The
    id list is joined, not collected, so it may be as large as the tables.
    Returns (paths of the rewritten tables, report path).
    """
    ids = erase_ids.select("doc_id").distinct()
    sinks.write_snapshot(ids, os.path.join(out, "erasure_list"))
    ids = spark.read.parquet(os.path.join(out, "erasure_list"))
    written = {}
    report = None
    for name, df in tables.items():
        removed = (
            df.join(ids, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "doc_id", "rows")
        )
        report = removed if report is None else report.unionByName(removed)
        path = os.path.join(out, "tables", name)
        sinks.write_snapshot(df.join(ids, "doc_id", "left_anti"), path)
        written[name] = path
    report_path = os.path.join(out, "erasure_report")
    sinks.write_snapshot(report, report_path)
    return written, report_path


# Retention period per class, in months; classes without a period never expire.
RETENTION_MONTHS = {
    "transient": 3,
    "ops-3y": 36,
    "financial-7y": 84,
}


def retention_expiry(labeled: DataFrame, ingested: DataFrame, as_of: str = "2026-07-01",
                     months: dict[str, int] | None = None) -> DataFrame:
    """Documents whose retention period has ended by ``as_of``, by retention class.

    The period runs from the file's modification time; hr-permanent and
    unclassified records never expire here.
    """
    months = months or RETENTION_MONTHS
    period = lookup({k: str(v) for k, v in months.items()}, F.col("retention_class")).cast("int")
    j = labeled.select("doc_id", "retention_class").join(
        ingested.select("doc_id", utc_date("modification_time").alias("kept_since")), "doc_id"
    )
    return (
        j.withColumn("expires_on", F.add_months("kept_since", period))
        .filter(F.col("expires_on").isNotNull() & (F.col("expires_on") <= F.lit(as_of).cast("date")))
        .select("retention_class", "doc_id", "kept_since", "expires_on")
    )


# Contract terms read from supplier agreements and order terms from purchase orders.
PENALTY_PCT = r"(?i)late delivery penalty of\s+(\d+(?:\.\d+)?)%"
# A limit on the whole penalty, where the contract prints one.
PENALTY_LIMIT = r"(?i)penalt[^.]{0,80}?(?:capped at|not exceed|up to a maximum of|maximum of)\s+(\d+(?:\.\d+)?)%"


def contract_terms(contracts: DataFrame) -> DataFrame:
    """(supplier, penalty_pct, limit_pct) per contract: the issuer line, the stated rate and the stated limit, if any."""
    supplier = F.trim(F.regexp_extract("text", r"^[^\n]*\n([^\n]*)", 1))
    pct = F.regexp_extract("text", PENALTY_PCT, 1)
    limit = F.regexp_extract("text", PENALTY_LIMIT, 1)
    return contracts.select(
        "doc_id", supplier.alias("supplier"), F.when(pct != "", pct.try_cast("decimal(9,2)")).alias("penalty_pct"),
        F.when(limit != "", limit.try_cast("decimal(9,2)")).alias("limit_pct"),
    ).filter(F.col("penalty_pct").isNotNull())


def order_terms(orders: DataFrame) -> DataFrame:
    """(po doc_id, vendor, need_by, order_total) from purchase order text."""
    from paperlane.functions.values import clean_money

    def cap(name):
        return F.trim(F.regexp_extract("text", rf"(?m)^{name}:[ \t]*(.*)$", 1))

    return orders.select(
        F.col("doc_id").alias("po_doc_id"),
        cap("Vendor").alias("vendor"),
        read_iso_date(cap("Need by")).alias("need_by"),
        clean_money(cap("Order total")).alias("order_total"),
    )


FILING_DAYS = r"(?i)filed within\s+(\d+)\s+days"


def contract_filing_windows(contracts: DataFrame) -> DataFrame:
    """(supplier, filing_days) per supplier: the shortest stated claim filing window."""
    supplier = F.trim(F.regexp_extract("text", r"^[^\n]*\n([^\n]*)", 1))
    days = F.regexp_extract("text", FILING_DAYS, 1)
    return (
        contracts.select(supplier.alias("supplier"), F.when(days != "", days.try_cast("int")).alias("filing_days"))
        .filter(F.col("filing_days").isNotNull())
        .groupBy("supplier")
        .agg(F.min("filing_days").alias("filing_days"))
    )


def late_filed_claims(claims_df: DataFrame, latest_invoices: DataFrame, contracts: DataFrame,
                      ingested: DataFrame) -> DataFrame:
    """Claims filed after their supplier's claim filing window.

    A claim reaches its suppliers through the invoices carrying its serial
    (aggregated per serial first); each supplier's contract states how many
    days after a failure a claim may be filed; the claim's filing date is
    its file's arrival (modification) date.  One row per (claim, supplier)
    whose window had closed when the claim arrived.
    """
    from paperlane.operators.invoices import claim_serial_keys, per_serial_invoices, vendor_key

    c = claim_serial_keys(claims_df).filter(F.col("_key").isNotNull() & F.col("failure_date").isNotNull())
    vendors = per_serial_invoices(latest_invoices).select(F.col("serial").alias("_s"), "vendors")
    linked = c.join(vendors, c["_key"] == vendors["_s"]).select(
        "doc_id", "failure_date", "claim_amount", F.explode("vendors").alias("supplier")
    )
    filed = ingested.select("doc_id", utc_date("modification_time").alias("filed_on"))
    # Vendors are written in any letter case and spacing.
    windows = contract_filing_windows(contracts).select(vendor_key(F.col("supplier")).alias("_v"), "filing_days").groupBy("_v").agg(F.min("filing_days").alias("filing_days"))
    j = linked.withColumn("_v", vendor_key(F.col("supplier"))).join(windows, "_v").join(filed, "doc_id")
    deadline = F.date_add("failure_date", F.col("filing_days"))
    return j.filter(F.col("filed_on") > deadline).select(
        "doc_id",
        "supplier",
        "failure_date",
        "filing_days",
        deadline.alias("deadline"),
        "filed_on",
        F.datediff("filed_on", deadline).alias("days_late"),
        "claim_amount",
    )


def late_delivery_penalty(contracts: DataFrame, orders: DataFrame, deliveries: DataFrame, as_of: str = "2026-07-01") -> DataFrame:
    """Penalty per purchase order delivered (or still open at ``as_of``) after its need-by date.

    ``deliveries`` (order_id, contract_id, delivered_on) names the contract that
    each order was placed under.  Each full week of delay costs that contract's
    rate of the order value, up to the limit that the contract states, if it
    does.  Orders without a contract, or under one without such terms, cost nothing.
    """
    placed = deliveries.select(F.col("order_id").alias("po_doc_id"), "contract_id", "delivered_on")
    terms = contract_terms(contracts).select(F.col("doc_id").alias("contract_id"), "penalty_pct", "limit_pct")
    arrived = F.coalesce(F.col("delivered_on"), F.lit(as_of).cast("date"))
    weeks = F.floor(F.datediff(arrived, F.col("need_by")) / 7)
    late = order_terms(orders).join(placed, "po_doc_id").filter(weeks > 0).join(terms, "contract_id")
    rate = F.least(F.col("penalty_pct") * weeks, F.col("limit_pct"))
    return late.select(
        "po_doc_id",
        "vendor",
        "contract_id",
        "need_by",
        arrived.alias("delivered_on"),
        weeks.cast("int").alias("weeks_late"),
        "penalty_pct",
        rate.cast("decimal(9,2)").alias("applied_pct"),
        (F.col("order_total") * rate / 100).cast("decimal(18,2)").alias("penalty"),
    )


# ---------------------------------------------------------------- SQL statements
# DuckDB statement of what the late-filing job returns.


def _late_filed_claims_sql() -> str:
    from paperlane.operators.claims import TYPED_CLAIMS_SQL
    from paperlane.operators.documents import INGEST_INBOX_SQL
    from paperlane.operators.invoices import LATEST_INVOICE_FIELDS_SQL
    from paperlane.operators.retrieval import _documents_of_type_sql

    return r"""
WITH claims AS (""" + TYPED_CLAIMS_SQL + r"""),
latest AS (""" + LATEST_INVOICE_FIELDS_SQL + r"""),
found AS (
  SELECT DISTINCT unnest(regexp_extract_all(it.description, '\bSN-\d+\b')) AS serial,
         regexp_replace(vendor, '^\s+|\s+$', '', 'g') AS vendor
  FROM latest, unnest(line_items) AS u(it)
),
contracts AS (""" + _documents_of_type_sql(["supplier_contract"]) + r"""),
windows AS (
  SELECT lower(trim(regexp_extract(text, '^[^\n]*\n([^\n]*)', 1))) AS supplier_key,
         min(CAST(regexp_extract(text, '(?i)filed within\s+(\d+)\s+days', 1) AS INTEGER)) AS filing_days
  FROM contracts WHERE regexp_matches(text, '(?i)filed within\s+\d+\s+days') GROUP BY 1
),
ingested AS (""" + INGEST_INBOX_SQL + r"""),
c AS (
  SELECT doc_id, upper(regexp_replace(unit_serial, '^\s+|\s+$', '', 'g')) AS serial, failure_date, claim_amount
  FROM claims WHERE failure_date IS NOT NULL
),
linked AS (
  SELECT DISTINCT c.doc_id, c.failure_date, c.claim_amount, f.vendor AS supplier
  FROM c JOIN found f ON c.serial <> '' AND f.serial = c.serial WHERE f.vendor IS NOT NULL
),
j AS (
  SELECT l.*, w.filing_days, CAST(l.failure_date + w.filing_days AS DATE) AS deadline,
         CAST(i.modification_time AS DATE) AS filed_on
  FROM linked l JOIN windows w ON lower(l.supplier) = w.supplier_key JOIN ingested i USING (doc_id)
)
SELECT doc_id, supplier, failure_date, filing_days, deadline, filed_on,
       CAST(date_diff('day', deadline, filed_on) AS INTEGER) AS days_late, claim_amount
FROM j WHERE filed_on > deadline
"""


LATE_FILED_CLAIMS_SQL = _late_filed_claims_sql()

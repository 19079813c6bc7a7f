"""Named jobs over a folder of tables.

Each function takes a SparkSession and the folder holding the input tables
(``inbox_files``, ``routings``, ``claim_extracts``, ``invoice_extracts``,
``inspection_lines``, ``shipment_manifests``, ``stage_events``,
``step_log``, ``case_actions``, ``questions``, ``profiles``, ``pages``,
``conversations``) and returns the job's result as a DataFrame.  They read
whole tables and compose the operators; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlane.functions import policy
from paperlane.operators import (
    cases,
    claims,
    cleaning,
    documents,
    forms,
    inference,
    inspections,
    invoices,
    labeling,
    privacy,
    profiles,
    retrieval,
    runlog,
    suppliers,
)
from paperlane.sources import inbox as inbox_src
from paperlane.sources import sinks
from paperlane.sources.tables import read_table
from paperlane.session import checkpoint_root, work_dir


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _reused(df: DataFrame) -> DataFrame:
    """Materialise a table a job reads more than once.

    The checkpoint goes to the shared checkpoint folder and cuts the
    lineage, so the branches read it instead of recomputing it, and a lost
    executor does not send them back to the raw tables.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _filed(df: DataFrame, path: str) -> DataFrame:
    """Write a result table in place of an earlier one and read it back."""
    sinks.write_snapshot(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ---------------------------------------------------------------- shared inputs


def accepted(spark, root):
    """Accepted PDF files, one per document id, with content."""
    return documents.accepted_files(_t(spark, root, "inbox_files"))


def parsed(spark, root):
    """Parsed text and pages of the accepted files."""
    return documents.parse_documents(accepted(spark, root))


def parsed_of_type(spark, root, types):
    """Parsed text of the documents of these resolved types; other files' contents go before they are compared."""
    labels = labeled(spark, root)
    files = documents.accepted_files(_t(spark, root, "inbox_files"), only=documents.labeled_as(labels, types))
    return documents.documents_of_type(labels, documents.parse_documents(files), types)


def labeled(spark, root):
    """Latest decoded routing record and resolved type per document."""
    return labeling.label_documents(_t(spark, root, "routings"))


def routed(spark, root):
    """Policy lane, recommended lane and treatment flags per document."""
    return labeling.route_documents(labeled(spark, root))


def claims_table(spark, root):
    """The typed claims table from the latest extraction per document."""
    return claims.extract_claims(_t(spark, root, "claim_extracts"))


def invoices_table(spark, root):
    """The typed invoices table from the latest extraction per document."""
    return invoices.extract_invoices(_t(spark, root, "invoice_extracts"))


def latest_invoices(spark, root):
    """The latest raw invoice extraction per document (line items kept)."""
    return claims.latest_extraction(_t(spark, root, "invoice_extracts"))


def findings_table(spark, root):
    """Audit findings of the claims table."""
    return claims.audit_claims(claims_table(spark, root))


def cases_table(spark, root, claims_df=None):
    """Cases opened from the findings on an empty store."""
    c = claims_df if claims_df is not None else _reused(claims_table(spark, root))
    return cases.seed_cases(claims.audit_claims(c), c)


# ---------------------------------------------------------------- documents


def ingest_inbox(spark, root):
    """The document snapshot: one row per accepted PDF file id."""
    return documents.ingest_inbox(_t(spark, root, "inbox_files"))


def parse_documents(spark, root):
    """Text, pages and parse errors per accepted document."""
    return parsed(spark, root)


def document_excerpt(spark, root, n: int = 3000):
    """First n characters of each parsed document."""
    return documents.document_excerpt(parsed(spark, root), n)


def documents_of_type(spark, root, types=("warranty_claim", "supplier_invoice")):
    """Parsed content of documents of the given resolved types."""
    return parsed_of_type(spark, root, list(types))


def label_documents(spark, root):
    """Decoded routing record and resolved type per document."""
    return labeling.label_documents(_t(spark, root, "routings")).drop("run_id")


def rescore_documents(spark, root, out: str | None = None):
    """Type, confidence and lane of each document labeled again, before and after; ``out`` also gets the totals."""
    out = out or work_dir(spark, "rescore_documents")
    rescored = _filed(labeling.rescore_documents(_t(spark, root, "routings")), f"{out}/documents")
    sinks.write_snapshot(labeling.rescore_summary(rescored), f"{out}/summary")
    return rescored


def route_documents(spark, root):
    """Policy lane, recommended lane and treatment flags per document."""
    return routed(spark, root)


def classify_documents(spark, root):
    """Cue-term type label per parsed document."""
    return inference.classify_documents(parsed(spark, root))


def advise_routing(spark, root):
    """Advisory seven-key routing record per parsed document."""
    return inference.advise_routing(parsed(spark, root))


def extract_fields(spark, root):
    """Captioned claim fields read from the text of warranty-claim documents."""
    docs = parsed_of_type(spark, root, ["warranty_claim"])
    return claims.extract_fields(docs)


def secure_documents(spark, root):
    """Masked text of HR and safety documents."""
    docs = parsed_of_type(spark, root, policy.SECURE_TYPES)
    return privacy.secure_documents(docs)


def share_archive(spark, root):
    """Texts of all documents outside the secure lane, without contact data and known people.

    Unmasked texts and the table of names stay in a restricted folder.
    """
    restricted = f"{work_dir(spark, 'share_archive')}/restricted"
    sinks.write_snapshot(parsed(spark, root).filter("text is not null").select("doc_id", "text"), f"{restricted}/parsed")
    texts = spark.read.parquet(f"{restricted}/parsed")
    sinks.write_snapshot(privacy.known_people(texts), f"{restricted}/people")
    shared = routed(spark, root).filter("lane <> 'secure'").select("doc_id")
    return privacy.mask_people(texts.join(shared, "doc_id", "left_semi"), spark.read.parquet(f"{restricted}/people"))


def scan_guardrails(spark, root):
    """Personal data outside the permitted fictional ranges in document text."""
    return privacy.scan_guardrails(parsed(spark, root))


def check_page_marks(spark, root):
    """Issued files with a page that lacks a notice, too many pages or unreadable content."""
    return documents.check_page_marks(_t(spark, root, "issued_documents"))


def merge_inboxes(spark, root):
    """Inbox and upload folders combined; the upload wins a name clash."""
    return inbox_src.merge_inboxes(_t(spark, root, "inbox_files").select("path", "modification_time"))


# ---------------------------------------------------------------- claims and invoices


def extract_claims(spark, root):
    """Typed warranty claims with coverage status."""
    return claims_table(spark, root)


def extract_invoices(spark, root):
    """Typed supplier invoice headers."""
    return invoices_table(spark, root)


def audit_claims(spark, root):
    """Audit findings for out-of-window and unreadable claims."""
    return findings_table(spark, root)


def status_digest(spark, root):
    """Claims and total amount per coverage status: how much exposure sits outside warranty."""
    return claims.status_digest(claims_table(spark, root))


def overdue_claims(spark, root):
    """Outside-window claims with coverage end and days past term, largest amount first."""
    return claims.overdue_claims(claims_table(spark, root))


def exposure_by_line_quarter(spark, root):
    """Claims and amounts per production line, purchase quarter and status."""
    return claims.exposure_by_line_quarter(claims_table(spark, root))


def extraction_metrics(spark, root):
    """One-row extraction summary: claims, outside and review counts, caught amount, invoices."""
    return claims.extraction_metrics(claims_table(spark, root), invoices_table(spark, root))


def finding_metrics(spark, root):
    """Audit findings in total and by severity (zeros when none)."""
    return claims.finding_metrics(findings_table(spark, root))


def table_counts(spark, root):
    """Row counts of the claims, invoices and findings tables."""
    c = _reused(claims_table(spark, root))
    return claims.table_counts(c, invoices_table(spark, root), claims.audit_claims(c))


def preview_table(spark, root, name: str = "claims"):
    """Up to 100 rows of the claims, invoices or findings table; other names are refused."""
    c = claims_table(spark, root)
    tables = {"claims": c, "invoices": invoices_table(spark, root), "findings": claims.audit_claims(c)}
    return claims.preview_table(tables, name).rows


def repair_claims(spark, root):
    """Raw claim fields repaired to usable values with positional defaults."""
    return claims.repair_claims(_t(spark, root, "claim_extracts"))


def approx_distinct_serials(spark, root):
    """Estimated distinct unit serials and exact claim rows per production line."""
    return claims.approx_distinct_serials(claims_table(spark, root))


def extraction_accuracy(spark, root):
    """Extracted claim fields scored against the fields printed on the forms."""
    printed = extract_fields(spark, root)
    return claims.extraction_accuracy(printed, claims_table(spark, root))


def manifest_io(spark, root):
    """Claim records written as JSON lines and read back with the declared schema."""
    path = work_dir(spark, "claim_records")
    sinks.write_records(claims_table(spark, root), path)
    return sinks.read_records(spark, path)


def invoice_serials(spark, root):
    """Sorted distinct unit serials printed in each invoice's line descriptions."""
    return invoices.invoice_serials(latest_invoices(spark, root))


def price_line_items(spark, root):
    """Subtotal, 8.25% tax, total and due date recomputed from each invoice's items."""
    return invoices.price_line_items(latest_invoices(spark, root))


def reconcile_totals(spark, root):
    """Every broken sum on invoices and shipping manifests, one row per failed check."""
    return invoices.reconcile_totals(latest_invoices(spark, root), _t(spark, root, "shipment_manifests"))


def duplicate_invoices(spark, root):
    """Invoice numbers billed on several documents by the same vendor."""
    return invoices.duplicate_invoices(latest_invoices(spark, root))


def invoices_due_soon(spark, root, as_of: str = "2026-06-01", days: int = 7):
    """Invoices falling due within ``days`` days of ``as_of``."""
    return invoices.invoices_due_soon(latest_invoices(spark, root), as_of, days)


def top_vendors(spark, root, k: int = 10):
    """The ``k`` vendors billing the most on supplier invoices."""
    return invoices.top_vendors(invoices_table(spark, root), k)


def crosscheck_claims(spark, root):
    """Each claim linked to the invoices carrying its serial, with a purchase-date verdict."""
    return invoices.crosscheck_claims(claims_table(spark, root), latest_invoices(spark, root))


def exposure_by_supplier(spark, root):
    """Claims, outside-window claims and amounts per supplier via invoice serials."""
    return invoices.exposure_by_supplier(claims_table(spark, root), latest_invoices(spark, root))


def hold_invoices_for_open_claims(spark, root):
    """Invoices to hold because they carry a serial of a claim whose case is still open."""
    c = _reused(claims_table(spark, root))
    worked = cases.apply_actions(cases_table(spark, root, c), _t(spark, root, "case_actions"))
    return invoices.hold_invoices(c, worked, latest_invoices(spark, root))


# ---------------------------------------------------------------- inspections


def inspection_rollup(spark, root):
    """Units, defects and defect rate per report and line, plus an all-lines row per report."""
    return inspections.inspection_rollup(_t(spark, root, "inspection_lines"))


def defect_drift(spark, root):
    """Drift verdict per site and production line: breach, rising, stable or variable."""
    return inspections.defect_drift(_t(spark, root, "inspection_lines"))


def manifest_rollup(spark, root):
    """Package count, cartons and weight per shipment from its packages."""
    return inspections.manifest_rollup(_t(spark, root, "shipment_manifests"))


# ---------------------------------------------------------------- labels and lanes


def lane_counts(spark, root):
    """Documents per lane, all five lanes listed."""
    return labeling.lane_counts(routed(spark, root))


def confidence_profile(spark, root):
    """Routing-confidence bands, minimum and upper median."""
    return labeling.confidence_profile(labeled(spark, root))


def sensitivity_counts(spark, root):
    """Documents per sensitivity, case-insensitively."""
    return labeling.sensitivity_counts(labeled(spark, root))


def lane_coverage(spark, root):
    """Planned documents per policy lane from the resolved type mix, with empty-lane flags."""
    return labeling.lane_coverage(labeled(spark, root))


def type_counts(spark, root):
    """Documents per resolved type against the count expected from file-name prefixes."""
    return labeling.type_counts(labeled(spark, root), ingest_inbox(spark, root))


def low_confidence_review(spark, root, threshold: float = 0.8):
    """Documents to send to human review for a bad record or low or missing confidence."""
    return labeling.low_confidence_review(labeled(spark, root), threshold)


def approx_confidence_quantiles(spark, root):
    """Approximate confidence quantiles (0.1, 0.5, 0.9) per resolved type."""
    return labeling.approx_confidence_quantiles(labeled(spark, root))


def train_type_classifier(spark, root):
    """Naive Bayes type classifier trained on labelled text, scored on held-out ids.

    Documents whose id's number is divisible by 5 are held out.
    """
    lab = labeled(spark, root).filter(F.col("doc_type") != "unknown").select("doc_id", "doc_type")
    ex = _reused(parsed(spark, root).filter(F.col("text").isNotNull()).join(lab, "doc_id"))
    num = F.regexp_extract("doc_id", r"(\d+)", 1)
    held = (num != "") & (F.pmod(num.cast("decimal(38,0)"), F.lit(5)) == 0)
    pred = inference.train_type_classifier(ex.filter(~held), ex.filter(held))
    lanes = policy.POLICY_LANES
    same_lane = labeling.lookup(lanes, F.col("predicted")) == labeling.lookup(lanes, F.col("label"))
    return pred.select("doc_id", "predicted", "label", same_lane.alias("lane_match"))


# ---------------------------------------------------------------- cases


def seed_cases(spark, root):
    """One case per audit finding, opened on an empty store."""
    return cases_table(spark, root).drop("opened_at")


def work_cases(spark, root):
    """The case desk: status from the decision log, trail and queue position per case."""
    return cases.work_cases(cases_table(spark, root), _t(spark, root, "case_actions"))


def case_trails(spark, root):
    """Each case with every logged decision on it, oldest first."""
    return cases.case_trails(cases_table(spark, root), _t(spark, root, "case_actions"))


def advise_cases(spark, root):
    """Five-key advice per case from its finding and document excerpt."""
    return cases.advise_cases(cases_table(spark, root), parsed(spark, root))


def batch_prompt(spark, root):
    """Advice for every typed claim from the stand-in model, with reply checks."""
    c = claims_table(spark, root).withColumn("amount", F.coalesce(F.col("claim_amount").cast("string"), F.lit("")))
    return inference.batch_prompt(
        c,
        "Claim %s: status=%s; amount=%s. Reply with JSON advice.",
        ["doc_id", "claim_status", "amount"],
        inference.rule_advice_model,
        inference.ADVICE_KEYS,
        {"urgency": inference.URGENCY},
    )


# ---------------------------------------------------------------- retrieval


def domain_documents(spark, root):
    """(doc_id, domain) of the documents that questions may be answered from."""
    return retrieval.domain_documents(routed(spark, root))


def index_domains(spark, root):
    """Term index of every page of the claims and contracts question domains."""
    docs = _reused(domain_documents(spark, root))
    files = documents.accepted_files(_t(spark, root, "inbox_files"), only=docs)
    return retrieval.index_documents(docs, documents.parse_documents(files))


def answer_questions(spark, root):
    """Routed questions with the best three cited pages of their domain."""
    return retrieval.answer_questions(_t(spark, root, "questions"), _reused(index_domains(spark, root)))


def missing_clause_contracts(spark, root):
    """Supplier contracts lacking a required clause."""
    docs = parsed_of_type(spark, root, ["supplier_contract"])
    return retrieval.missing_clause_contracts(docs)


# ---------------------------------------------------------------- run logs


def document_state(spark, root):
    """Latest stage and detail of every ingested document, or inbox."""
    return runlog.document_state(ingest_inbox(spark, root), _t(spark, root, "stage_events"))


def recent_events(spark, root):
    """The last 80 events of each run, newest first."""
    return runlog.recent_events(_t(spark, root, "stage_events"))


def collapse_steps(spark, root):
    """Step-log entries folded into one line per step segment."""
    return runlog.collapse_steps(_t(spark, root, "step_log"))


def stalled_steps(spark, root):
    """Open steps silent for more than 100 seconds when their run's log ends."""
    return runlog.stalled_steps(_t(spark, root, "step_log"))


def stage_timings(spark, root):
    """Seconds and events per stage and per run."""
    return runlog.stage_timings(_t(spark, root, "stage_events"))


def run_cost(spark, root):
    """Estimated cost of each run from its distinct documents."""
    return runlog.run_cost(_t(spark, root, "stage_events"))


def index_progress(spark, root):
    """Indexed, failed and skipped files per question domain, with a stuck flag."""
    return runlog.index_progress(_t(spark, root, "index_reports"))


def register_documents(spark, root, out: str | None = None):
    """The document registry, written to ``out`` in place of the earlier one."""
    inbox, labels = _t(spark, root, "inbox_files"), _reused(labeled(spark, root))
    lanes = labels.select("doc_id", "doc_type", "confidence").join(labeling.route_documents(labels).select("doc_id", "lane"), "doc_id")
    registry = runlog.register_documents(documents.ingest_inbox(inbox), documents.page_counts(inbox), lanes, _t(spark, root, "stage_events"))
    return _filed(registry, out or work_dir(spark, "registry"))


# ---------------------------------------------------------------- cleaning


def scrub_messages(spark, root):
    """Step-log messages cleaned for display."""
    return cleaning.scrub_messages(_t(spark, root, "step_log"))


def unwrap_json(spark, root):
    """Layers of JSON string encoding undone per profile, and the final value's kind."""
    return cleaning.unwrap_json(_t(spark, root, "profiles"))


def coerce_profiles(spark, root):
    """Company profiles brought to a fixed shape, with the fields that had to be replaced."""
    return profiles.coerce_profiles(_t(spark, root, "profiles"))


def sanitize_html(spark, root):
    """Web pages with active content stripped and unusable pages flagged."""
    return cleaning.sanitize_html(_t(spark, root, "pages"))


def screen_statements(spark, root):
    """Each drafted SQL statement labelled with the first rule it fails, or accepted."""
    return cleaning.screen_statements(_t(spark, root, "questions"))


def conversation_context(spark, root):
    """Prompt context of each conversation from its last six turns."""
    return cleaning.conversation_context(_t(spark, root, "conversations"))


# ---------------------------------------------------------------- whole jobs


def process_inbox(spark, root, run_id: int = 1, now: str | None = None):
    """Run the whole document job into a fresh folder; one row per written table."""
    from paperlane.plans import pipeline

    out = work_dir(spark, "process_inbox")
    paths = pipeline.process_inbox(
        spark,
        _t(spark, root, "inbox_files"),
        _t(spark, root, "routings"),
        _t(spark, root, "claim_extracts"),
        _t(spark, root, "invoice_extracts"),
        out,
        run_id,
        now,
    )
    return pipeline.stage_summary(spark, paths)


def erasable_tables(spark, root):
    """The derived tables an erasure must cover, by name."""
    c = claims_table(spark, root)
    return {
        "ingest_inbox": ingest_inbox(spark, root),
        "label_documents": label_documents(spark, root),
        "extract_claims": c,
        "extract_invoices": invoices_table(spark, root),
        "audit_claims": claims.audit_claims(c),
        "stage_events": _t(spark, root, "stage_events"),
    }


def erase_documents(spark, root, erase_ids: DataFrame):
    """Erase the given doc_ids from every derived table; the erasure report."""
    from paperlane.plans import pipeline

    out = work_dir(spark, "erase_documents")
    _, report = pipeline.erase_documents(spark, erasable_tables(spark, root), erase_ids, out)
    return spark.read.parquet(report)


def retention_expiry(spark, root, as_of: str = "2026-07-01"):
    """Documents whose retention period ended by ``as_of``."""
    from paperlane.plans import pipeline

    return pipeline.retention_expiry(labeled(spark, root), ingest_inbox(spark, root), as_of)


def late_delivery_penalty(spark, root, as_of: str = "2026-07-01"):
    """Late-delivery penalties of purchase orders under their supplier's contract terms."""
    from paperlane.plans import pipeline

    docs = _reused(
        parsed_of_type(spark, root, ["supplier_contract", "purchase_order"])
    )
    contracts = docs.filter(F.col("doc_type") == "supplier_contract")
    orders = docs.filter(F.col("doc_type") == "purchase_order")
    return pipeline.late_delivery_penalty(contracts, orders, _t(spark, root, "deliveries"), as_of)


def build_review_queue(spark, root):
    """Claims, contracts, defect rates and repeated invoices that wait for a person, in one queue."""
    typed, no_amount = claims_table(spark, root), F.lit(None).cast("decimal(18,2)").alias("amount")

    def matters(rows, doc_id, finding, amount=no_amount):
        return rows.select(F.col(doc_id).alias("doc_id"), F.lit(finding).alias("finding"), F.lit("MEDIUM").alias("severity"), amount)

    audited = claims.audit_claims(typed).join(typed.select("doc_id", F.col("claim_amount").alias("amount")), "doc_id")
    clauses = missing_clause_contracts(spark, root).select("doc_id").distinct()
    defects = inspection_rollup(spark, root).where("production_line is not null and rate_pct > 4").select("report_id").distinct()
    repeated = suppliers.repeated_invoices(duplicate_invoices(spark, root)).join(invoices_table(spark, root).select("doc_id", "total"), "doc_id")
    queue = (
        audited.select("doc_id", "finding", "severity", "amount")
        .unionByName(matters(clauses, "doc_id", "Missing clause"))
        .unionByName(matters(defects, "report_id", "Defect rate outside control limits"))
        .unionByName(matters(repeated, "doc_id", "Duplicate invoice", F.col("total").alias("amount")))
    )
    return cases.review_queue(queue, _t(spark, root, "case_actions"))


def score_suppliers(spark, root):
    """Billing, repeated and wrong invoices, late deliveries and warranty exposure per supplier."""
    from paperlane.plans import pipeline

    docs = _reused(parsed_of_type(spark, root, ["supplier_contract", "purchase_order"]))
    orders, deliveries = docs.where("doc_type = 'purchase_order'"), _t(spark, root, "deliveries")
    penalties = pipeline.late_delivery_penalty(docs.where("doc_type = 'supplier_contract'"), orders, deliveries)
    latest = latest_invoices(spark, root)
    return suppliers.score_suppliers(
        invoices_table(spark, root), invoices.reconcile_invoices(latest), duplicate_invoices(spark, root),
        pipeline.order_terms(orders), deliveries, penalties, claims_table(spark, root), latest,
    )


def pay_invoices(spark, root, out: str | None = None):
    """The payment list; ``out`` gets it in place of the last one, with the penalties that found no later invoice."""
    out = out or work_dir(spark, "pay_invoices")
    checks, held = invoices.reconcile_invoices(latest_invoices(spark, root)), hold_invoices_for_open_claims(spark, root)
    decided = _reused(suppliers.decide_payments(invoices_table(spark, root), checks, duplicate_invoices(spark, root), held))
    placed = _reused(suppliers.place_penalties(decided, late_delivery_penalty(spark, root)))
    sinks.write_snapshot(placed.where("doc_id is null").drop("doc_id"), f"{out}/open_penalties")
    return _filed(suppliers.payment_list(decided, placed), f"{out}/payments")


def recover_warranty_costs(spark, root, out: str | None = None):
    """Paid warranty claims that a component's supplier has to bear; ``out`` also gets the amounts per supplier."""
    out = out or work_dir(spark, "recover_warranty_costs")
    contracts = parsed_of_type(spark, root, ["supplier_contract"])
    recovered = _filed(suppliers.recover_warranty_costs(claims_table(spark, root), latest_invoices(spark, root), contracts), f"{out}/claims")
    sinks.write_snapshot(suppliers.recoverable_by_supplier(recovered), f"{out}/by_supplier")
    return recovered


def late_filed_claims(spark, root):
    """Claims filed after their supplier contract's claim filing window."""
    from paperlane.plans import pipeline

    contracts = parsed_of_type(spark, root, ["supplier_contract"])
    return pipeline.late_filed_claims(
        claims_table(spark, root), latest_invoices(spark, root), contracts, ingest_inbox(spark, root)
    )


def audit_orders(spark, root):
    """Purchase orders read from their text, with every sum or date that doesn't add up."""
    return forms.audit_orders(parsed_of_type(spark, root, ["purchase_order"]))


def read_invoices(spark, root, out: str | None = None):
    """Invoices read from their text and compared with the hosted extraction; ``out`` also gets the score of each field."""
    out = out or work_dir(spark, "read_invoices")
    read = _filed(forms.read_invoices(parsed_of_type(spark, root, ["supplier_invoice"]), invoices_table(spark, root)), f"{out}/invoices")
    sinks.write_snapshot(forms.reading_accuracy(read), f"{out}/accuracy")
    return read


def price_variance(spark, root, tolerance_pct: float = 5):
    """Invoice lines priced above what was ordered from that vendor for that item."""
    orders = parsed_of_type(spark, root, ["purchase_order"])
    return invoices.price_variance(latest_invoices(spark, root), orders, tolerance_pct)

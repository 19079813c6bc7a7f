"""Audit cases: open one per finding, merge into the store, apply decisions.

The case store is a snapshot table; decisions are an append-only log.  A
case's status is always derived from the log (latest valid action wins), so
the two can never disagree.  Merging writes a new snapshot with a full outer
join instead of updating rows in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlane.functions import policy
from paperlane.functions.values import lookup, slug, utc_text
from paperlane.plans.shapes import global_positions

CASE_COLUMNS = [
    "case_id",
    "doc_id",
    "kind",
    "title",
    "severity",
    "amount_usd",
    "detail",
    "status",
    "opened_at",
]

CASE_STORE_SCHEMA = (
    "case_id STRING, doc_id STRING, kind STRING, title STRING, severity STRING, "
    "amount_usd DECIMAL(18,2), detail STRING, status STRING, opened_at TIMESTAMP"
)

# Limits applied to decision notes and actors, and the actor of blank entries.
NOTE_LIMIT = 500
ACTOR_LIMIT = 120
DEFAULT_ACTOR = "the app"


def open_cases(findings: DataFrame, claims: DataFrame, now: str | None = None) -> DataFrame:
    """One case per finding, with the claim amount (NULL gives 0)."""
    amounts = claims.select("doc_id", "claim_amount")
    opened = F.lit(now).cast("timestamp") if now else F.current_timestamp()
    return findings.join(amounts, "doc_id", "left").select(
        slug(F.concat_ws("-", "doc_id", "finding"), 80).alias("case_id"),
        "doc_id",
        F.col("finding").alias("kind"),
        F.concat(F.col("finding"), F.lit(" · "), F.col("doc_id")).alias("title"),
        "severity",
        F.coalesce(F.col("claim_amount"), F.lit(0)).cast("decimal(18,2)").alias("amount_usd"),
        "detail",
        F.lit("open").alias("status"),
        opened.alias("opened_at"),
    )


def upsert_cases(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming cases into the store and return the new snapshot.

    New cases start open.  Matched cases keep case_id, status and opened_at
    and take the new severity, detail and amount.  Stored cases with no
    current finding stay as they are.  Running twice gives the same store.
    """
    e = existing.select(*[F.col(c).alias(f"e_{c}") for c in CASE_COLUMNS])
    n = incoming.dropDuplicates(["case_id"]).select(*[F.col(c).alias(f"n_{c}") for c in CASE_COLUMNS])
    j = e.join(n, e["e_case_id"] == n["n_case_id"], "full_outer")
    has_new = F.col("n_case_id").isNotNull()
    has_old = F.col("e_case_id").isNotNull()

    def pick(c, new_wins):
        if new_wins:
            return F.when(has_new, F.col(f"n_{c}")).otherwise(F.col(f"e_{c}")).alias(c)
        return F.when(has_old, F.col(f"e_{c}")).otherwise(F.col(f"n_{c}")).alias(c)

    return j.select(
        pick("case_id", False),
        pick("doc_id", False),
        pick("kind", False),
        pick("title", False),
        pick("severity", True),
        pick("amount_usd", True),
        pick("detail", True),
        pick("status", False),
        pick("opened_at", False),
    )


def seed_cases(findings: DataFrame, claims: DataFrame, existing: DataFrame | None = None,
               now: str | None = None) -> DataFrame:
    """Open a case per finding and merge into ``existing`` (empty when None)."""
    incoming = open_cases(findings, claims, now)
    if existing is None:
        return incoming
    return upsert_cases(existing, incoming)


def clean_actions(actions: DataFrame) -> DataFrame:
    """Decision log rows with notes and actors cut to size and a validity flag.

    Valid actions are exactly approve, escalate, dismiss and reopen (case and
    spaces matter); others stay in the log, flagged, and change nothing.
    """
    actor = F.substring(F.col("actor"), 1, ACTOR_LIMIT)
    return actions.select(
        "action_id",
        "case_id",
        "action",
        F.substring("note", 1, NOTE_LIMIT).alias("note"),
        F.when(F.col("actor").isNull() | (F.trim("actor") == ""), F.lit(DEFAULT_ACTOR))
        .otherwise(actor)
        .alias("actor"),
        "taken_at",
        F.col("action").isin(list(policy.ACTION_STATUS)).alias("valid"),
    )


def rejected_actions(actions: DataFrame) -> DataFrame:
    """Logged actions that are not one of the four valid names."""
    return clean_actions(actions).filter(~F.col("valid"))


def case_decisions(actions: DataFrame) -> DataFrame:
    """Per case id: status from the latest valid action (taken_at, then action_id),
    last action time, number of valid actions and their names oldest first.

    ``max_by`` and the sorted trail are combined per case; the trail holds
    the case's own decisions, which is the output itself.
    """
    valid = clean_actions(actions).filter("valid")
    order = F.struct("taken_at", "action_id")
    return valid.groupBy("case_id").agg(
        F.max_by("action", order).alias("last_action"),
        F.max("taken_at").alias("last_action_at"),
        F.count(F.lit(1)).cast("int").alias("n_actions"),
        F.transform(
            F.array_sort(F.collect_list(F.struct("taken_at", "action_id", "action"))),
            lambda s: s["action"],
        ).alias("trail"),
    ).withColumn("status", lookup(policy.ACTION_STATUS, F.col("last_action")))


def review_queue(matters: DataFrame, actions: DataFrame) -> DataFrame:
    """Every matter (doc_id, finding, severity, amount) that still waits for a person, the gravest first.

    A matter is a case like any other: the decision log may have settled it.
    Without a decision it is open.
    """
    opened = matters.select(
        "doc_id", "finding", slug(F.concat_ws("-", "doc_id", "finding"), 80).alias("case_id"), "severity",
        F.coalesce("amount", F.lit(0)).cast("decimal(18,2)").alias("amount"), F.lit("open").alias("status"),
    )
    waiting = apply_actions(opened, actions).where(F.col("status").isin("open", "escalated"))
    order = [(F.col("severity") == "HIGH").desc(), F.col("amount").desc(), F.col("doc_id").asc(), F.col("finding").asc()]
    return global_positions(waiting.select("doc_id", "finding", "case_id", "severity", "amount", "status"), order, "queue_pos")


def apply_actions(cases: DataFrame, actions: DataFrame) -> DataFrame:
    """Cases with status, last action time, count and trail from the decision log.

    Actions on unknown case ids give no row; cases without valid actions
    keep their stored status.
    """
    d = case_decisions(actions)
    return cases.join(d.withColumnRenamed("status", "_logged"), "case_id", "left").select(
        *[c for c in cases.columns if c != "status"],
        F.coalesce(F.col("_logged"), F.col("status")).alias("status"),
        "last_action_at",
        F.coalesce(F.col("n_actions"), F.lit(0)).alias("n_actions"),
        F.coalesce(F.col("trail"), F.array().cast("array<string>")).alias("trail"),
    )


def case_queue(worked: DataFrame, name: str = "queue_pos") -> DataFrame:
    """Work-queue positions: HIGH first (other severities equal), then amount
    descending, then case_id; assigned with a distributed sort."""
    high_first = F.when(F.col("severity") == "HIGH", 0).otherwise(1)
    return global_positions(
        worked, [high_first.asc(), F.col("amount_usd").desc(), F.col("case_id").asc()], name
    )


def work_cases(cases: DataFrame, actions: DataFrame) -> DataFrame:
    """The case desk: each case's status, last decision, trail and queue position."""
    worked = apply_actions(cases, actions)
    return case_queue(worked).select(
        "case_id",
        "severity",
        "amount_usd",
        "status",
        "last_action_at",
        "n_actions",
        "trail",
        F.col("queue_pos").cast("int").alias("queue_pos"),
    )


def case_trails(cases: DataFrame, actions: DataFrame, with_advice: bool = False) -> DataFrame:
    """Each case with every logged action on it (valid or not) as
    'action|actor|taken_at', ordered by taken_at then action_id.

    Actions on unknown case ids are not shown.  With ``with_advice`` the
    stored advice is decoded into a struct column.
    """
    entry = F.concat_ws(
        "|",
        F.col("action"),
        F.coalesce(F.col("actor"), F.lit("")),
        utc_text("taken_at"),
    )
    per_case = actions.groupBy("case_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("taken_at", "action_id", entry.alias("e")))),
            lambda s: s["e"],
        ).alias("trail")
    )
    advice = F.col("advice") if "advice" in cases.columns else F.lit(None).cast("string")
    out = cases.select("case_id", advice.alias("advice")).join(per_case, "case_id", "left").select(
        "case_id",
        F.coalesce("trail", F.array().cast("array<string>")).alias("trail"),
        F.size(F.coalesce("trail", F.array())).cast("int").alias("n_trail"),
        decode_advice(F.col("advice")).alias("advice"),
    )
    return out if with_advice else out.drop("advice")


ADVICE_SCHEMA = "diagnosis STRING, next_step STRING, escalate_to STRING, urgency STRING, draft_note STRING"


def decode_advice(advice):
    """Stored advice text to a struct; text that is not a JSON object becomes
    next_step, cut to 400 characters; empty advice stays NULL."""
    obj = F.from_json(advice, ADVICE_SCHEMA)
    parsed_ok = F.try_parse_json(advice).isNotNull() & F.trim(advice).startswith("{")
    fallback = F.struct(
        F.lit(None).cast("string").alias("diagnosis"),
        F.substring(advice, 1, 400).alias("next_step"),
        F.lit(None).cast("string").alias("escalate_to"),
        F.lit(None).cast("string").alias("urgency"),
        F.lit(None).cast("string").alias("draft_note"),
    )
    return F.when(advice.isNull() | (F.trim(advice) == ""), F.lit(None)).when(parsed_ok, obj).otherwise(fallback)


# Template of the advice prompt: finding, severity, amount and the excerpt.
ADVICE_PROMPT = (
    "Case %s: %s (severity %s, amount %s USD). Detail: %s. Document excerpt: %s. "
    "Reply with JSON holding diagnosis, next_step, escalate_to, urgency (now, this week, routine) and draft_note."
)
DIAGNOSIS_FALLBACK_CHARS = 300


def advise_cases(cases: DataFrame, parsed: DataFrame, excerpt_chars: int = 2200, model=None,
                 model_name: str = "caller model") -> DataFrame:
    """Five-key advice per case from its finding, amount and document excerpt.

    The default adviser is a rule table on kind, severity and amount; it
    reads the excerpt for the claim's serial so the note cites the document.
    With ``model`` (a function from prompts to replies) the prompt is sent
    once per Arrow batch; a reply that is not a JSON object becomes the
    diagnosis (first 300 characters) with urgency routine.
    """
    excerpt = parsed.select("doc_id", F.substring("text", 1, excerpt_chars).alias("excerpt"))
    j = cases.join(excerpt, "doc_id", "left")
    if model is not None:
        return _model_advice(j, cases.columns, model, model_name)
    serial = F.regexp_extract("excerpt", r"(?m)^(?:Serial number|Unit serial|S/N):\s*(.*)$", 1)
    expired = F.col("kind") == "Warranty window exceeded"
    big = F.col("amount_usd") >= 5000
    diagnosis = F.when(expired, F.concat(F.lit("Claim filed after coverage: "), F.col("detail"))).otherwise(
        F.lit("Claim fields could not be read; the decision needs the source document.")
    )
    next_step = (
        F.when(expired & big, "Deny the claim and request supplier recovery")
        .when(expired, "Deny the claim and notify the customer")
        .otherwise("Re-read the claim form and complete the missing fields")
    )
    escalate_to = F.when(expired & big, "Warranty manager").when(expired, "Claims desk").otherwise("Data quality")
    urgency = F.when(F.col("severity") == "HIGH", F.when(big, "now").otherwise("this week")).otherwise("routine")
    note = F.format_string(
        "%s on %s (serial %s), amount %s USD.",
        F.col("kind"),
        F.col("doc_id"),
        F.when(serial != "", serial).otherwise(F.lit("unknown")),
        F.col("amount_usd").cast("string"),
    )
    advice = F.to_json(
        F.struct(
            diagnosis.alias("diagnosis"),
            next_step.alias("next_step"),
            escalate_to.alias("escalate_to"),
            urgency.alias("urgency"),
            note.alias("draft_note"),
        )
    )
    return j.select(*cases.columns, advice.alias("advice"), F.lit("rules").alias("advice_model"))


def _model_advice(joined: DataFrame, case_columns, model, model_name: str) -> DataFrame:
    from paperlane.operators.inference import ADVICE_KEYS, batch_prompt

    prompted = joined.withColumn("_amount", F.col("amount_usd").cast("string")).withColumn(
        "_excerpt", F.coalesce(F.col("excerpt"), F.lit(""))
    )
    replies = batch_prompt(
        prompted,
        ADVICE_PROMPT,
        ["case_id", "kind", "severity", "_amount", "detail", "_excerpt"],
        model,
        ADVICE_KEYS,
        key="case_id",
    )
    v = F.try_parse_json(F.trim(F.col("reply")))
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    fallback = F.to_json(
        F.struct(
            F.substring(F.coalesce(F.col("reply"), F.lit("")), 1, DIAGNOSIS_FALLBACK_CHARS).alias("diagnosis"),
            F.lit(None).cast("string").alias("next_step"),
            F.lit(None).cast("string").alias("escalate_to"),
            F.lit("routine").alias("urgency"),
            F.lit(None).cast("string").alias("draft_note"),
        )
    )
    advice = F.when(is_obj, F.trim(F.col("reply"))).otherwise(fallback)
    return joined.join(replies.select("case_id", advice.alias("advice")), "case_id", "left").select(
        *case_columns, "advice", F.lit(model_name).alias("advice_model")
    )


# ---------------------------------------------------------------- SQL statements
# DuckDB statements of what the case jobs return, from an empty store.

def _cases_sql() -> str:
    from paperlane.operators.claims import AUDIT_CLAIMS_SQL, TYPED_CLAIMS_SQL

    return r"""
WITH claims AS (""" + TYPED_CLAIMS_SQL + r"""),
findings AS (""" + AUDIT_CLAIMS_SQL + r""")
SELECT substr(trim(regexp_replace(lower(f.doc_id || '-' || f.finding), '[^a-z0-9]+', '-', 'g'), '-'), 1, 80) AS case_id,
       f.doc_id, f.finding AS kind, f.finding || ' · ' || f.doc_id AS title, f.severity,
       CAST(coalesce(c.claim_amount, 0) AS DECIMAL(18,2)) AS amount_usd, f.detail, 'open' AS status
FROM findings f LEFT JOIN claims c USING (doc_id)
"""


SEED_CASES_SQL = _cases_sql()

WORK_CASES_SQL = r"""
WITH cases AS (""" + SEED_CASES_SQL + r"""),
valid AS (SELECT * FROM case_actions WHERE action IN ('approve', 'escalate', 'dismiss', 'reopen')),
d AS (
  SELECT case_id, arg_max(action, (taken_at, action_id)) AS last_action, max(taken_at) AS last_action_at,
         CAST(count(*) AS INTEGER) AS n_actions, list(action ORDER BY taken_at, action_id) AS trail
  FROM valid GROUP BY case_id
),
w AS (
  SELECT c.case_id, c.severity, c.amount_usd,
         CASE d.last_action WHEN 'approve' THEN 'recovery approved' WHEN 'escalate' THEN 'escalated'
              WHEN 'dismiss' THEN 'dismissed' WHEN 'reopen' THEN 'open' ELSE c.status END AS status,
         d.last_action_at, coalesce(d.n_actions, 0) AS n_actions, coalesce(d.trail, []) AS trail
  FROM cases c LEFT JOIN d USING (case_id)
)
SELECT *, CAST(row_number() OVER (ORDER BY CASE WHEN severity = 'HIGH' THEN 0 ELSE 1 END, amount_usd DESC, case_id)
       AS INTEGER) AS queue_pos
FROM w
"""

CASE_TRAILS_SQL = r"""
WITH cases AS (""" + SEED_CASES_SQL + r"""),
t AS (
  SELECT case_id, list(action || '|' || coalesce(actor, '') || '|' || strftime(taken_at, '%Y-%m-%d %H:%M:%S')
                       ORDER BY taken_at, action_id) AS trail
  FROM case_actions GROUP BY case_id
)
SELECT c.case_id, coalesce(t.trail, []) AS trail, CAST(len(coalesce(t.trail, [])) AS INTEGER) AS n_trail
FROM cases c LEFT JOIN t USING (case_id)
"""

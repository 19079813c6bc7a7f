"""Run logs: document state, recent events, step segments, timings and cost.

The stage log is append-only and unordered, with tied timestamps broken by
the write sequence.  Latest-state questions use ``max_by`` aggregates
(combined map-side); per-run top-k uses a ranked window with a limit, which
Spark plans as a per-partition group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlane.functions import policy
from paperlane.plans.shapes import latest_per_key

DETAIL_LIMIT = 250
RECENT_EVENTS = 80
STALL_SECONDS = 100
EXEMPT_STEP_PREFIX = "Assistant"

# Per-run cost model: parse rate per document plus three task calls.
PARSE_RATE_USD = "0.0009"
TASK_RATE_USD = "0.0002"
TASK_CALLS = 3


def document_state(documents: DataFrame, events: DataFrame) -> DataFrame:
    """Latest stage and detail per ingested document; ``inbox`` without events."""
    latest = latest_per_key(
        events.select("doc_id", "stage", "detail", "ts", "event_id", "run_id"),
        ["doc_id"],
        ["ts", "event_id"],
    )
    return documents.select("doc_id").join(latest, "doc_id", "left").select(
        "doc_id",
        F.coalesce("stage", F.lit("inbox")).alias("stage"),
        "detail",
        F.col("ts").alias("last_ts"),
        "run_id",
    )


def recent_events(events: DataFrame, k: int = RECENT_EVENTS) -> DataFrame:
    """The last ``k`` events of each run by write sequence, newest first.

    Exact repeats share an event_id, so ``dense_rank`` gives them one
    position and they collapse after the limit (a run holding a large share
    of the log still only ships k rows per partition).
    """
    w = Window.partitionBy("run_id").orderBy(F.col("event_id").desc())
    top = events.withColumn("pos", F.dense_rank().over(w)).filter(F.col("pos") <= k)
    return top.dropDuplicates(["run_id", "event_id"]).select(
        "run_id",
        F.col("pos").cast("int").alias("pos"),
        "event_id",
        "doc_id",
        "stage",
        F.substring("detail", 1, DETAIL_LIMIT).alias("detail"),
        "ts",
    )


# Width of the time buckets that split a step's log for its running count.
SEGMENT_BUCKET_SECONDS = 3600


def step_segments(step_log: DataFrame, bucket_seconds: int = SEGMENT_BUCKET_SECONDS) -> DataFrame:
    """Step entries folded into segments: start and heartbeats up to the first
    closing entry (status other than run); a later entry starts a new one.

    A segment number is 1 + the closing entries before the entry (by ts,
    then seq).  That running count is split so no step's whole log lands in
    one task: closes are counted per time bucket, a prefix sum runs over the
    small per-bucket table, and only the entries of one bucket are ordered
    together.
    """
    keys = ["run_id", "step"]
    closes = F.when(F.col("status") != "run", 1).otherwise(0)
    tagged = step_log.withColumn("_b", F.floor(F.unix_micros("ts") / (bucket_seconds * 1_000_000))).withColumn(
        "_c", closes
    )
    per_bucket = tagged.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc"))
    before_bucket = per_bucket.select(
        *keys,
        "_b",
        F.coalesce(
            F.sum("_bc").over(
                Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_before_bucket"),
    )
    w = Window.partitionBy(*keys, "_b").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_before_local", F.coalesce(F.sum("_c").over(w), F.lit(0)))
    numbered = local.join(before_bucket, [*keys, "_b"]).withColumn(
        "segment", (F.col("_before_bucket") + F.col("_before_local") + 1).cast("int")
    )
    order = F.struct("ts", "seq")
    return numbered.groupBy(*keys, "segment").agg(
        F.min_by("ts", order).alias("started_at"),
        F.max_by("ts", order).alias("ended_at"),
        F.max_by("status", order).alias("status"),
        F.max_by("message", order).alias("message"),
        F.count(F.lit(1)).alias("entries"),
    )


def collapse_steps(step_log: DataFrame) -> DataFrame:
    return step_segments(step_log).select(
        "run_id", "step", "segment", "started_at", "ended_at", "status", "message", "entries"
    )


def stalled_steps(step_log: DataFrame, after_s: int = STALL_SECONDS,
                  exempt_prefix: str = EXEMPT_STEP_PREFIX) -> DataFrame:
    """Open steps silent for more than ``after_s`` seconds when the run's log ends."""
    now = step_log.groupBy("run_id").agg(F.max("ts").alias("now"))
    seg = step_segments(step_log).join(now, "run_id")
    silent = F.unix_micros("now") - F.unix_micros("ended_at")
    open_ = seg.filter(
        (F.col("status") == "run")
        & (silent > after_s * 1_000_000)
        & ~F.col("step").startswith(exempt_prefix)
    )
    return open_.groupBy("run_id", "step").agg(
        F.floor((F.unix_micros(F.first("now")) - F.unix_micros(F.max("ended_at"))) / 1_000_000)
        .cast("bigint")
        .alias("silent_s")
    )


def stage_timings(events: DataFrame) -> DataFrame:
    """Seconds from first to last event per (run, stage) and per run (stage NULL)."""
    uniq = events.dropDuplicates(["event_id"])
    agg = uniq.rollup("run_id", "stage").agg(
        F.min("ts").alias("t0"),
        F.max("ts").alias("t1"),
        F.count(F.lit(1)).alias("events"),
        F.grouping_id().alias("_g"),
    )
    return agg.filter(F.col("_g") < 3).select(
        "run_id",
        "stage",
        F.round((F.unix_micros("t1") - F.unix_micros("t0")) / 1_000_000, 1).cast("double").alias("seconds"),
        "events",
    )


def run_cost(events: DataFrame) -> DataFrame:
    """Estimated cost per run from its distinct documents (pages do not count)."""
    per_run = events.groupBy("run_id").agg(F.count_distinct("doc_id").alias("documents"))
    n = F.col("documents").cast("decimal(20,0)")
    cost = n * F.lit(PARSE_RATE_USD).cast("decimal(10,4)") + n * TASK_CALLS * F.lit(TASK_RATE_USD).cast(
        "decimal(10,4)"
    )
    return per_run.select("run_id", "documents", F.round(cost, 4).cast("decimal(12,4)").alias("cost_usd"))


#: A source that is still updating this long after its last report is stuck.
STUCK_MINUTES = 60


def index_progress(reports: DataFrame, as_of: str | None = None) -> DataFrame:
    """Files indexed, failed and skipped per question domain, from each source's latest report.

    Reports after ``as_of`` don't count; without it the time of the last
    report is taken.  Of reports at the same time the one written last counts.
    A source is stuck if its update failed, or if it has been updating without
    a report for an hour; a domain is stuck if one of its sources is.
    """
    if as_of:
        reports = reports.filter(F.col("checked_at") <= F.lit(as_of).cast("timestamp"))
    latest = latest_per_key(reports, ["source_id"], ["checked_at", "report_id"])
    silent = F.lit(as_of).cast("timestamp") if as_of else F.max("checked_at").over(Window.partitionBy(F.lit(0)))
    # One row per domain and report minute, so that the last report's time is found among few rows.
    minutes = latest.withColumn("stuck", F.when(F.col("state") == "FAILED_UPDATE", True).when(F.col("state") != "UPDATING", False)).groupBy(
        "domain", F.date_trunc("minute", "checked_at").alias("checked_at"), "stuck"
    ).agg(F.count(F.lit(1)).alias("sources"), *[F.sum(F.coalesce(f"{c}_files", F.lit(0))).alias(c) for c in ("total", "success", "failed", "skipped")])
    judged = minutes.withColumn("stuck", F.coalesce("stuck", F.col("checked_at") < silent - F.expr(f"interval {STUCK_MINUTES} minutes")))
    return judged.groupBy("domain").agg(
        F.sum("sources").alias("sources"), F.sum("total").alias("files"), F.sum("success").alias("indexed"), F.sum("failed").alias("failed"),
        F.sum("skipped").alias("skipped"), F.sum(F.when(F.col("stuck"), F.col("sources")).otherwise(0)).alias("stuck_sources"),
    ).withColumn("stuck", F.col("stuck_sources") > 0)


#: Stages in the order in which a document passes them; each is one bit of a set.
STAGES = ["parsed", "labeled", "routed", "extracted", "secured", "indexed"]
DOCUMENT_RUN_USD = "0.0015"


def register_documents(ingested: DataFrame, pages: DataFrame, labeled: DataFrame, events: DataFrame) -> DataFrame:
    """The registry: what each ingested document is, where it stands, what it cost and what is missing.

    ``labeled`` has doc_id, doc_type, confidence and lane, ``pages`` doc_id and
    n_pages.  The stages a document has passed are one number per document and
    run, combined before the log is shuffled.
    """
    bits = F.create_map(*[F.lit(x) for k, stage in enumerate(STAGES) for x in (stage, 1 << k)])
    newest = F.struct("ts", "event_id", "stage", "run_id")
    runs = events.groupBy("doc_id", "run_id").agg(F.bit_or(F.coalesce(F.try_element_at(bits, F.col("stage")), F.lit(0))).alias("passed"), F.max(newest).alias("last"))
    log = runs.groupBy("doc_id").agg(F.bit_or("passed").alias("passed"), F.max("last").alias("last"), F.count(F.lit(1)).alias("runs"))
    rows = ingested.select("doc_id", "filename").join(labeled, "doc_id", "left").join(pages, "doc_id", "left").join(log, "doc_id", "left")
    needed = {
        "extracted": F.col("doc_type").isin("supplier_invoice", "warranty_claim"),
        "secured": F.col("doc_type").isin(policy.SECURE_TYPES),
        "indexed": F.col("lane").isin("ka", "ie_ka"),
    }
    passed = lambda k: F.coalesce(F.col("passed"), F.lit(0)).bitwiseAND(F.lit(1 << k)) != 0
    missing = [F.when(needed.get(stage, F.lit(True)) & ~passed(k), F.lit(stage)) for k, stage in enumerate(STAGES)]
    return rows.select(
        "doc_id", "filename", "doc_type", "confidence", "lane", F.col("n_pages").alias("pages"),
        F.coalesce("last.stage", F.lit("inbox")).alias("stage"), "last.run_id", F.col("last.ts").alias("updated_at"),
        (F.coalesce("runs", F.lit(0)) * F.lit(DOCUMENT_RUN_USD).cast("decimal(12,4)")).cast("decimal(12,4)").alias("cost_usd"),
        F.array_compact(F.array(*missing)).alias("missing"),
    )


# ---------------------------------------------------------------- SQL statements
# DuckDB statements of what the run-log jobs return.

RECENT_EVENTS_SQL = r"""
WITH u AS (SELECT DISTINCT * FROM stage_events),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY event_id DESC) AS pos FROM u)
SELECT run_id, CAST(pos AS INTEGER) AS pos, event_id, doc_id, stage, substr(detail, 1, 250) AS detail, ts
FROM r WHERE pos <= 80
"""

RUN_COST_SQL = r"""
SELECT run_id, count(DISTINCT doc_id) AS documents,
       CAST(round(count(DISTINCT doc_id) * 0.0009 + count(DISTINCT doc_id) * 3 * 0.0002, 4) AS DECIMAL(12,4)) AS cost_usd
FROM stage_events GROUP BY run_id
"""

STAGE_TIMINGS_SQL = r"""
WITH u AS (SELECT DISTINCT * FROM stage_events)
SELECT run_id, stage,
       round((epoch_us(max(ts)) - epoch_us(min(ts))) / 1000000.0, 1) AS seconds, count(*) AS events
FROM u GROUP BY GROUPING SETS ((run_id, stage), (run_id))
"""

COLLAPSE_STEPS_SQL = r"""
WITH o AS (
  SELECT *, coalesce(sum(CASE WHEN status <> 'run' THEN 1 ELSE 0 END) OVER (
           PARTITION BY run_id, step ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 1 AS segment
  FROM step_log
)
SELECT run_id, step, CAST(segment AS INTEGER) AS segment,
       arg_min(ts, (ts, seq)) AS started_at, arg_max(ts, (ts, seq)) AS ended_at,
       arg_max(status, (ts, seq)) AS status, arg_max(message, (ts, seq)) AS message, count(*) AS entries
FROM o GROUP BY run_id, step, segment
"""

DOCUMENT_STATE_SQL = r"""
WITH files AS (
  SELECT regexp_replace(regexp_extract(path, '([^/]*)$', 1), '(?i)\.pdf$', '') AS doc_id
  FROM inbox_files WHERE regexp_matches(path, '(?i)\.pdf$')
),
docs AS (SELECT DISTINCT doc_id FROM files),
latest AS (
  SELECT doc_id, arg_max(stage, (ts, event_id)) AS stage, arg_max(detail, (ts, event_id)) AS detail,
         max(ts) AS last_ts, arg_max(run_id, (ts, event_id)) AS run_id
  FROM stage_events GROUP BY doc_id
)
SELECT d.doc_id, coalesce(l.stage, 'inbox') AS stage, l.detail, l.last_ts, l.run_id
FROM docs d LEFT JOIN latest l USING (doc_id)
"""

STALLED_STEPS_SQL = r"""
WITH seg AS (""" + COLLAPSE_STEPS_SQL + r"""),
now AS (SELECT run_id, max(ts) AS now FROM step_log GROUP BY run_id)
SELECT s.run_id, s.step,
       CAST(floor((epoch_us(n.now) - epoch_us(max(s.ended_at))) / 1000000) AS BIGINT) AS silent_s
FROM seg s JOIN now n USING (run_id)
WHERE s.status = 'run' AND epoch_us(n.now) - epoch_us(s.ended_at) > 100000000 AND NOT starts_with(s.step, 'Assistant')
GROUP BY s.run_id, s.step, n.now
"""

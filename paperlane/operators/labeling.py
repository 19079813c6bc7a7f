"""Labelling and routing: resolve each document's type and send it to a lane.

The classifier's label and the routing model's JSON record are decoded with
VARIANT functions; the type resolves to one of nine keys or ``unknown``,
and the policy lane follows the type, with the record's recommendation used
only for unknown types.  Reports over the labelled run (lane counts,
confidence profile, sensitivity counts, lane coverage, type counts, review
queue, quantiles) are single-pass aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlane.functions import policy
from paperlane.functions.jsonvals import is_number, is_true, strict_json, strip_fence, unwrap_string_layers
from paperlane.functions.values import in_list, lookup, strip_ws
from paperlane.plans.shapes import latest_per_key, stack_counts


def decode_routing(df: DataFrame, col: str = "routing") -> DataFrame:
    """Decode the seven-key routing record.

    One surrounding code fence is removed and up to four layers of JSON
    string encoding are undone.  If the result is not a JSON object the
    record is the default (confidence 0.0, internal, both flags false,
    unclassified).  confidence is kept only when it is a JSON number; the
    flags are true only for JSON true.
    """
    df = df.withColumn("_fenced", strip_fence(F.col(col)))
    df = unwrap_string_layers(df, "_fenced", "_rtext", "_rlayers", 4)
    t = F.col("_rtext")
    v = strict_json(t)
    is_obj = F.coalesce(t.startswith("{") & v.isNotNull(), F.lit(False))
    df = df.withColumn("_rec", F.when(is_obj, v)).withColumn("record_ok", is_obj)
    rec = F.col("_rec")
    conf = F.variant_get(rec, "$.confidence", "variant")
    sens = F.try_variant_get(rec, "$.sensitivity", "string")
    return (
        df.withColumn(
            "confidence",
            F.when(~is_obj, F.lit(0.0)).when(is_number(conf), F.try_variant_get(conf, "$", "double")),
        )
        .withColumn(
            "sensitivity",
            F.when(~is_obj, F.lit("internal")).otherwise(F.lower(strip_ws(sens))),
        )
        .withColumn("needs_extraction", is_obj & is_true(F.variant_get(rec, "$.needs_extraction", "variant")))
        .withColumn("needs_qa", is_obj & is_true(F.variant_get(rec, "$.needs_qa", "variant")))
        .withColumn(
            "retention_class",
            F.when(~is_obj, F.lit("unclassified")).otherwise(
                F.try_variant_get(rec, "$.retention_class", "string")
            ),
        )
        .withColumn("record_type", F.try_variant_get(rec, "$.doc_type", "string"))
        .drop("_fenced", "_rtext", "_rlayers", "_rec")
    )


# Longest display label kept.
LABEL_LIMIT = 48


def display_label_map(display: dict[str, str] | None = None) -> dict[str, str]:
    """Lowercased label -> type key, from the keys and the display labels.

    Display labels are trimmed and cut to 48 characters; a blank label
    defaults to the key; when two types share a label the first type (in
    declaration order) wins.
    """
    labels = dict(policy.DISPLAY_LABELS)
    labels.update(display or {})
    m = {}
    for t in policy.DOC_TYPES:
        m.setdefault(t.lower(), t)
    for t in policy.DOC_TYPES:
        label = (labels.get(t) or "").strip()[:LABEL_LIMIT] or t
        m.setdefault(label.lower(), t)
    return m


def normalize_labels(docs: DataFrame, display: dict[str, str] | None = None, col: str = "doc_label") -> DataFrame:
    """Map a classifier's label back to its structural type, else ``unknown``."""
    return docs.withColumn(
        "doc_type", F.coalesce(lookup(display_label_map(display), F.lower(strip_ws(F.col(col)))), F.lit("unknown"))
    )


def resolve_type(label_col, record_type_col, display: dict[str, str] | None = None):
    """Classifier label (key or display label, case and padding ignored),
    else the record's type if it is a known key, else ``unknown``."""
    from_label = lookup(display_label_map(display), F.lower(strip_ws(label_col)))
    from_record = F.when(in_list(record_type_col, policy.DOC_TYPES), record_type_col)
    return F.coalesce(from_label, from_record, F.lit("unknown"))


def label_documents(routings: DataFrame, display: dict[str, str] | None = None) -> DataFrame:
    """Latest routing record per document, decoded, with one resolved type.

    ``display`` optionally overrides display labels per type.
    """
    latest = latest_per_key(
        routings.select("doc_id", "run_id", "doc_label", "routing", "labeled_at"),
        ["doc_id"],
        ["labeled_at", "run_id"],
    )
    return typed_records(latest, display)


def typed_records(records: DataFrame, display: dict[str, str] | None = None) -> DataFrame:
    """Routing records decoded, each with its resolved type."""
    return decode_routing(records).select(
        "doc_id",
        "doc_label",
        resolve_type(F.col("doc_label"), F.col("record_type"), display).alias("doc_type"),
        "confidence",
        "sensitivity",
        "needs_extraction",
        "needs_qa",
        "retention_class",
        "record_ok",
        "run_id",
    )


def rescore_documents(routings: DataFrame) -> DataFrame:
    """Each document's type, confidence and lane in its last two runs; documents with one run are left out."""
    record = F.struct("doc_label", "routing", "labeled_at")
    runs = routings.groupBy("doc_id", "run_id").agg(F.max_by(record, "labeled_at").alias("r")).select("doc_id", "run_id", "r.*")
    newest_first = Window.partitionBy("doc_id").orderBy(F.desc("labeled_at"), F.desc("run_id"))
    last_two = runs.withColumn("nth", F.row_number().over(newest_first)).filter(F.col("nth") <= 2)
    # Both runs are labeled as one document each, and then brought together.
    typed = typed_records(last_two.withColumn("doc_id", F.struct("doc_id", "nth")))
    lanes = typed.select("doc_id.*", "run_id", "doc_type", "confidence", policy_lane()[0].alias("lane"))
    values = F.struct("run_id", "doc_type", "confidence", "lane")
    both = lanes.groupBy("doc_id").agg(F.max_by(values, "nth").alias("old"), F.min_by(values, "nth").alias("new"), F.count(F.lit(1)).alias("runs"))
    return both.filter("runs = 2").select(
        "doc_id",
        *[F.col(f"{side}.{field}").alias(f"{side}_{name}") for field, name in (("run_id", "run"), ("doc_type", "type"), ("confidence", "confidence"), ("lane", "lane")) for side in ("old", "new")],
        (F.col("old.lane") != F.col("new.lane")).alias("moved"),
    )


def rescore_summary(rescored: DataFrame) -> DataFrame:
    """One row: documents labeled again, mean confidence before and after, and documents that changed lane."""
    return rescored.agg(
        F.count(F.lit(1)).alias("documents"), F.avg("old_confidence").alias("confidence_before"), F.avg("new_confidence").alias("confidence_after"), F.count_if("moved").alias("moved")
    )


def recommend_lane(needs_extraction, needs_qa, sensitivity):
    """Lane the routing record recommends (NULL flags count as false)."""
    e = F.coalesce(needs_extraction, F.lit(False))
    q = F.coalesce(needs_qa, F.lit(False))
    sensitive = in_list(F.lower(sensitivity), policy.SENSITIVE_LEVELS)
    return (
        F.when(e & q, "ie_ka")
        .when(e, "ie")
        .when(q, "ka")
        .when(sensitive, "secure")
        .otherwise("archive")
    )


def policy_lane():
    """(lane, recommended lane) of a labeled document: its type's lane, else the recommended one."""
    recommended = recommend_lane(F.col("needs_extraction"), F.col("needs_qa"), F.col("sensitivity"))
    return F.coalesce(lookup(policy.POLICY_LANES, F.col("doc_type")), recommended), recommended


def route_documents(labeled: DataFrame) -> DataFrame:
    """Policy lane, recommended lane, disagreement and treatment flags per document."""
    t = F.col("doc_type")
    lane, recommended = policy_lane()
    return labeled.select(
        "doc_id",
        "doc_type",
        lane.alias("lane"),
        recommended.alias("recommended_lane"),
        (lane != recommended).alias("disagrees"),
        in_list(t, policy.EXTRACT_TYPES).alias("extract"),
        in_list(t, policy.AUDIT_TYPES).alias("audit"),
        in_list(t, policy.SECURE_TYPES).alias("secure"),
    )


def lane_counts(routed: DataFrame) -> DataFrame:
    """Documents per lane, all five lanes always present, in lane order."""
    row = routed.agg(*[F.count_if(F.col("lane") == lane).alias(lane) for lane in policy.LANES])
    return stack_counts(row, "lane", "documents", [(lane, lane) for lane in policy.LANES])


def _numeric_confidence(labeled: DataFrame) -> DataFrame:
    return labeled.filter(F.col("confidence").isNotNull() & ~F.isnan("confidence"))


def confidence_profile(labeled: DataFrame) -> DataFrame:
    """Counts at >= 0.9, [0.8, 0.9) and < 0.8; minimum and upper median (2 places).

    The upper median is the value at 0-based position floor(n/2) of the
    ascending values.  As it is rounded, documents are counted per rounded
    value, and running sums over these few counts find it.
    """
    c = F.col("confidence")
    values = _numeric_confidence(labeled).groupBy(F.round(c, 2).alias("value")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(c >= 0.9).alias("high"),
        F.count_if((c >= 0.8) & (c < 0.9)).alias("mid"),
        F.count_if(c < 0.8).alias("low"),
    )
    everything = Window.partitionBy(F.lit(0))
    counted = values.select("*", F.sum("n").over(everything.orderBy("value")).alias("up_to"), F.sum("n").over(everything).alias("total"))
    return counted.agg(
        *[F.coalesce(F.sum(band), F.lit(0)).cast("bigint").alias(band) for band in ("high", "mid", "low")],
        F.min("value").alias("minimum"),
        F.min(F.when(F.col("up_to") > F.floor(F.col("total") / 2), F.col("value"))).alias("median"),
    )


def sensitivity_counts(labeled: DataFrame) -> DataFrame:
    """Documents per non-empty sensitivity, case-insensitively."""
    s = F.lower(strip_ws(F.col("sensitivity")))
    return (
        labeled.select(s.alias("sensitivity"))
        .filter(F.col("sensitivity").isNotNull() & (F.col("sensitivity") != ""))
        .groupBy("sensitivity")
        .agg(F.count(F.lit(1)).alias("documents"))
    )


def lane_coverage(labeled: DataFrame) -> DataFrame:
    """Planned documents per policy lane from the resolved type mix.

    ``empty`` flags lanes other than archive with no planned document; the
    ``total`` row counts every document, unknown types included.
    """
    lane = lookup(policy.POLICY_LANES, F.col("doc_type"))
    row = labeled.agg(
        *[F.count_if(lane == name).alias(name) for name in policy.LANES],
        F.count(F.lit(1)).alias("total"),
    )
    rows = stack_counts(row, "lane", "planned", [(n, n) for n in policy.LANES + ["total"]])
    return rows.select(
        "lane",
        F.col("planned").cast("bigint"),
        ((F.col("planned") == 0) & ~F.col("lane").isin("archive", "total")).alias("empty"),
    )


def prefix_type(doc_id_col):
    """Type named by a doc id's prefix (INV-, PO-, WC-, ...), else unknown."""
    prefix = F.regexp_extract(doc_id_col, r"^([A-Z]+)-", 1)
    return F.coalesce(lookup(policy.PREFIXES, prefix), F.lit("unknown"))


def type_counts(labeled: DataFrame, ingested: DataFrame) -> DataFrame:
    """Resolved documents per type against the count expected from file-name prefixes."""
    actual = labeled.groupBy("doc_type").agg(F.count(F.lit(1)).alias("actual"))
    expected = (
        ingested.select(prefix_type(F.col("doc_id")).alias("doc_type"))
        .groupBy("doc_type")
        .agg(F.count(F.lit(1)).alias("expected"))
    )
    # Both sides are aggregates with at most one row per type plus unknown.
    return actual.join(expected, "doc_type", "full_outer").select(
        "doc_type",
        F.coalesce("actual", F.lit(0)).alias("actual"),
        F.coalesce("expected", F.lit(0)).alias("expected"),
        (F.coalesce("actual", F.lit(0)) - F.coalesce("expected", F.lit(0))).alias("diff"),
    )


def low_confidence_review(labeled: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Documents to send to human review: bad record, no confidence, or low confidence."""
    reason = (
        F.when(~F.col("record_ok"), "bad record")
        .when(F.col("confidence").isNull() | F.isnan("confidence"), "no confidence")
        .when(F.col("confidence") < threshold, "low confidence")
    )
    return labeled.select("doc_id", "doc_type", "confidence", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def approx_confidence_quantiles(labeled: DataFrame, qs=(0.1, 0.5, 0.9), accuracy: int = 10000) -> DataFrame:
    """Approximate confidence quantiles per resolved type.

    ``percentile_approx`` keeps a mergeable sketch per group, so a type
    holding most documents is still combined map-side.  With accuracy 10000
    the rank error is at most n/10000.
    """
    conf = _numeric_confidence(labeled)
    agg = conf.groupBy("doc_type").agg(
        F.percentile_approx("confidence", list(qs), accuracy).alias("values"),
        F.count(F.lit(1)).alias("n"),
    )
    return agg.select(
        "doc_type",
        F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("i", "q"),
        "values",
        "n",
    ).select("doc_type", "q", F.col("values")[F.col("i")].alias("value"), "n")


# ---------------------------------------------------------------- SQL statements
# DuckDB statements of what the labelling jobs return (tables as views).


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _label_case_sql() -> str:
    whens = " ".join(
        f"WHEN '{k.replace(chr(39), chr(39) * 2)}' THEN '{t}'" for k, t in display_label_map().items()
    )
    return f"CASE lower(regexp_replace(doc_label, '^\\s+|\\s+$', '', 'g')) {whens} END"


def _unwrap_sql(prev: str) -> str:
    return (
        f"CASE WHEN length({prev}) >= 2 AND {prev} LIKE '\"%\"' AND json_valid({prev}) "
        f"THEN regexp_replace(json_extract_string({prev}, '$'), '^\\s+|\\s+$', '', 'g') ELSE {prev} END"
    )


def _labeled_sql() -> str:
    return r"""
WITH latest AS (
  SELECT * FROM routings
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY labeled_at DESC, run_id DESC) = 1
),
f AS (
  SELECT *, regexp_replace(CASE WHEN regexp_matches(routing, '(?s)^\s*```(json)?\s*(.*?)\s*```\s*$')
                                THEN regexp_extract(routing, '(?s)^\s*```(?:json)?\s*(.*?)\s*```\s*$', 1)
                                ELSE routing END, '^\s+|\s+$', '', 'g') AS t0
  FROM latest
),
u1 AS (SELECT *, """ + _unwrap_sql("t0") + r""" AS t1 FROM f),
u2 AS (SELECT *, """ + _unwrap_sql("t1") + r""" AS t2 FROM u1),
u3 AS (SELECT *, """ + _unwrap_sql("t2") + r""" AS t3 FROM u2),
u4 AS (SELECT *, """ + _unwrap_sql("t3") + r""" AS t FROM u3),
v AS (SELECT *, CASE WHEN t LIKE '{%' AND json_valid(t) THEN t END AS j FROM u4),
o AS (SELECT * EXCLUDE (t), coalesce(json_type(j) = 'OBJECT', false) AS ok, j AS t FROM v)
SELECT doc_id, doc_label,
  coalesce(""" + _label_case_sql() + r""",
           CASE WHEN ok AND json_extract_string(t, '$.doc_type') IN (""" + _sql_list(policy.DOC_TYPES) + r""")
                THEN json_extract_string(t, '$.doc_type') END, 'unknown') AS doc_type,
  CASE WHEN NOT ok THEN 0.0
       WHEN json_type(t, '$.confidence') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'INTEGER')
       THEN CAST(json_extract(t, '$.confidence') AS DOUBLE) END AS confidence,
  CASE WHEN NOT ok THEN 'internal'
       ELSE lower(regexp_replace(json_extract_string(t, '$.sensitivity'), '^\s+|\s+$', '', 'g')) END AS sensitivity,
  coalesce(ok AND json_type(t, '$.needs_extraction') = 'BOOLEAN' AND CAST(json_extract(t, '$.needs_extraction') AS BOOLEAN), false) AS needs_extraction,
  coalesce(ok AND json_type(t, '$.needs_qa') = 'BOOLEAN' AND CAST(json_extract(t, '$.needs_qa') AS BOOLEAN), false) AS needs_qa,
  CASE WHEN NOT ok THEN 'unclassified' ELSE json_extract_string(t, '$.retention_class') END AS retention_class,
  ok AS record_ok
FROM o
"""


LABEL_DOCUMENTS_SQL = _labeled_sql()


def _routed_sql() -> str:
    lanes = " ".join(f"WHEN '{t}' THEN '{lane}'" for t, lane in policy.POLICY_LANES.items())
    return r"""
WITH labeled AS (""" + LABEL_DOCUMENTS_SQL + r"""),
r AS (
  SELECT *, CASE WHEN needs_extraction AND needs_qa THEN 'ie_ka' WHEN needs_extraction THEN 'ie'
                 WHEN needs_qa THEN 'ka' WHEN lower(sensitivity) IN ('confidential', 'restricted') THEN 'secure'
                 ELSE 'archive' END AS recommended_lane
  FROM labeled
)
SELECT doc_id, doc_type, coalesce(CASE doc_type """ + lanes + r""" END, recommended_lane) AS lane, recommended_lane,
       coalesce(CASE doc_type """ + lanes + r""" END, recommended_lane) <> recommended_lane AS disagrees,
       doc_type IN (""" + _sql_list(policy.EXTRACT_TYPES) + r""") AS extract,
       doc_type IN (""" + _sql_list(policy.AUDIT_TYPES) + r""") AS audit,
       doc_type IN (""" + _sql_list(policy.SECURE_TYPES) + r""") AS secure
FROM r
"""


ROUTE_DOCUMENTS_SQL = _routed_sql()

LANE_COUNTS_SQL = r"""
WITH routed AS (""" + ROUTE_DOCUMENTS_SQL + r"""),
lanes AS (SELECT * FROM (VALUES ('ie'), ('ie_ka'), ('ka'), ('secure'), ('archive')) v(lane))
SELECT l.lane, count(r.doc_id) AS documents FROM lanes l LEFT JOIN routed r USING (lane) GROUP BY l.lane
"""

CONFIDENCE_PROFILE_SQL = r"""
WITH labeled AS (""" + LABEL_DOCUMENTS_SQL + r"""),
c AS (SELECT confidence FROM labeled WHERE confidence IS NOT NULL AND NOT isnan(confidence))
SELECT count(*) FILTER (WHERE confidence >= 0.9) AS high,
       count(*) FILTER (WHERE confidence >= 0.8 AND confidence < 0.9) AS mid,
       count(*) FILTER (WHERE confidence < 0.8) AS low,
       round(min(confidence), 2) AS minimum,
       round(list_sort(list(confidence))[CAST(floor(count(*) / 2) AS BIGINT) + 1], 2) AS median
FROM c
"""

SENSITIVITY_COUNTS_SQL = r"""
WITH labeled AS (""" + LABEL_DOCUMENTS_SQL + r""")
SELECT sensitivity, count(*) AS documents FROM labeled
WHERE sensitivity IS NOT NULL AND sensitivity <> '' GROUP BY sensitivity
"""

LOW_CONFIDENCE_REVIEW_SQL = r"""
WITH labeled AS (""" + LABEL_DOCUMENTS_SQL + r""")
SELECT doc_id, doc_type, confidence,
       CASE WHEN NOT record_ok THEN 'bad record' WHEN confidence IS NULL THEN 'no confidence'
            ELSE 'low confidence' END AS reason
FROM labeled WHERE NOT record_ok OR confidence IS NULL OR confidence < 0.8
"""

LANE_COVERAGE_SQL = r"""
WITH labeled AS (""" + LABEL_DOCUMENTS_SQL + r"""),
p AS (SELECT CASE doc_type """ + " ".join(f"WHEN '{t}' THEN '{lane}'" for t, lane in policy.POLICY_LANES.items()) + r""" END AS lane FROM labeled),
lanes AS (SELECT * FROM (VALUES ('ie'), ('ie_ka'), ('ka'), ('secure'), ('archive')) v(lane))
SELECT l.lane, count(p.lane) AS planned, count(p.lane) = 0 AND l.lane <> 'archive' AS empty
FROM lanes l LEFT JOIN p USING (lane) GROUP BY l.lane
UNION ALL SELECT 'total', (SELECT count(*) FROM labeled), false
"""


def _type_counts_sql() -> str:
    from paperlane.operators.documents import INGEST_INBOX_SQL

    prefixes = " ".join(f"WHEN '{p}' THEN '{t}'" for p, t in policy.PREFIXES.items())
    return r"""
WITH labeled AS (""" + LABEL_DOCUMENTS_SQL + r"""),
ingested AS (""" + INGEST_INBOX_SQL + r"""),
a AS (SELECT doc_type, count(*) AS actual FROM labeled GROUP BY doc_type),
e AS (SELECT coalesce(CASE regexp_extract(doc_id, '^([A-Z]+)-', 1) """ + prefixes + r""" END, 'unknown') AS doc_type,
             count(*) AS expected FROM ingested GROUP BY 1)
SELECT coalesce(a.doc_type, e.doc_type) AS doc_type, coalesce(actual, 0) AS actual, coalesce(expected, 0) AS expected,
       coalesce(actual, 0) - coalesce(expected, 0) AS diff
FROM a FULL OUTER JOIN e ON a.doc_type = e.doc_type
"""


TYPE_COUNTS_SQL = _type_counts_sql()

"""Quality inspections and shipping manifests: rollups and drift verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Control limit on a line's defect rate, in percent.
CONTROL_LIMIT_PCT = 4.0
# A series is stable when its range is at most this and its maximum below STABLE_MAX.
STABLE_RANGE = 0.35
STABLE_MAX = 1.5
RISING_POINTS = 3


def _unique_lines(lines: DataFrame) -> DataFrame:
    """Exact repeated rows count once (rows equal in report and line are copies)."""
    return lines.dropDuplicates(["report_id", "production_line"])


def inspection_rollup(lines: DataFrame) -> DataFrame:
    """Units, defects and rate per (report, line) plus an all-lines row per report.

    Both levels come from one grouping-sets aggregate; the report row's rate
    is the ratio of its sums.
    """
    agg = _unique_lines(lines).rollup("report_id", "production_line").agg(
        F.sum("units_inspected").cast("bigint").alias("units"),
        F.sum("defects").cast("bigint").alias("defects"),
        F.grouping_id().alias("_g"),
    )
    units = F.col("units")
    return agg.filter(F.col("_g") < 3).select(
        "report_id",
        "production_line",
        "units",
        "defects",
        F.when(units.isNotNull() & (units != 0), F.lit(100.0) * F.col("defects") / units).alias("rate_pct"),
    )


def daily_rates(lines: DataFrame) -> DataFrame:
    """Defect rate per (site, line, date) over usable rows."""
    usable = _unique_lines(lines).filter(
        F.col("units_inspected").isNotNull()
        & (F.col("units_inspected") != 0)
        & F.col("defects").isNotNull()
    )
    per_day = usable.groupBy("site", "production_line", "inspection_date").agg(
        F.sum("defects").alias("d"), F.sum("units_inspected").alias("u")
    )
    return per_day.select(
        "site",
        "production_line",
        "inspection_date",
        (F.lit(100.0) * F.col("d") / F.col("u")).alias("rate"),
    )


def defect_drift(lines: DataFrame) -> DataFrame:
    """Verdict per (site, line): breach, rising, stable or variable.

    breach: the latest date's rate is above the control limit; rising: the
    last three dates' rates strictly increase; stable: range <= 0.35 and
    maximum < 1.5; otherwise variable.  The last three points come from a
    group-limited window, so no series is collected whole.
    """
    rates = daily_rates(lines)
    keys = ["site", "production_line"]
    stats = rates.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("points"),
        F.max_by("rate", "inspection_date").alias("latest_rate"),
        F.max("rate").alias("hi"),
        F.min("rate").alias("lo"),
    )
    w = Window.partitionBy(*keys).orderBy(F.col("inspection_date").desc())
    last = (
        rates.withColumn("_back", F.row_number().over(w))
        .filter(F.col("_back") <= RISING_POINTS)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct("inspection_date", "rate"))).alias("tail"))
    )
    tail = F.transform(F.col("tail"), lambda s: s["rate"])
    rising = (F.size(tail) == RISING_POINTS) & (tail[0] < tail[1]) & (tail[1] < tail[2])
    verdict = (
        F.when(F.col("latest_rate") > CONTROL_LIMIT_PCT, "breach")
        .when(rising, "rising")
        .when((F.col("hi") - F.col("lo") <= STABLE_RANGE) & (F.col("hi") < STABLE_MAX), "stable")
        .otherwise("variable")
    )
    return stats.join(last, keys).select(*keys, "points", "latest_rate", verdict.alias("verdict"))


def manifest_rollup(manifests: DataFrame) -> DataFrame:
    """Package count, cartons and weight per shipment from its package list."""
    pk = F.coalesce(F.col("packages"), F.array())
    return manifests.select(
        "manifest_id",
        F.size(pk).cast("int").alias("packages"),
        F.aggregate(pk, F.lit(0).cast("bigint"), lambda a, p: a + F.coalesce(p["cartons"], F.lit(0))).alias(
            "cartons"
        ),
        F.aggregate(pk, F.lit(0).cast("bigint"), lambda a, p: a + F.coalesce(p["weight_lb"], F.lit(0))).alias(
            "weight_lb"
        ),
    )


# ---------------------------------------------------------------- SQL statements
# DuckDB statements of what the inspection and manifest jobs return.

INSPECTION_ROLLUP_SQL = r"""
WITH u AS (SELECT DISTINCT ON (report_id, production_line) * FROM inspection_lines)
SELECT report_id, production_line, CAST(sum(units_inspected) AS BIGINT) AS units,
       CAST(sum(defects) AS BIGINT) AS defects,
       CASE WHEN sum(units_inspected) <> 0 THEN 100.0 * sum(defects) / sum(units_inspected) END AS rate_pct
FROM u GROUP BY GROUPING SETS ((report_id, production_line), (report_id))
"""

MANIFEST_ROLLUP_SQL = r"""
SELECT manifest_id, CAST(len(coalesce(packages, [])) AS INTEGER) AS packages,
       CAST(coalesce(list_sum(list_transform(packages, lambda p: coalesce(p.cartons, 0))), 0) AS BIGINT) AS cartons,
       CAST(coalesce(list_sum(list_transform(packages, lambda p: coalesce(p.weight_lb, 0))), 0) AS BIGINT) AS weight_lb
FROM shipment_manifests
"""

DEFECT_DRIFT_SQL = r"""
WITH u AS (SELECT DISTINCT ON (report_id, production_line) * FROM inspection_lines),
d AS (
  SELECT site, production_line, inspection_date, 100.0 * sum(defects) / sum(units_inspected) AS rate
  FROM u WHERE units_inspected IS NOT NULL AND units_inspected <> 0 AND defects IS NOT NULL
  GROUP BY ALL
),
r AS (SELECT *, row_number() OVER (PARTITION BY site, production_line ORDER BY inspection_date DESC) AS back FROM d),
s AS (
  SELECT site, production_line, count(*) AS points, arg_max(rate, inspection_date) AS latest_rate,
         max(rate) AS hi, min(rate) AS lo,
         max(rate) FILTER (WHERE back = 1) AS r1, max(rate) FILTER (WHERE back = 2) AS r2,
         max(rate) FILTER (WHERE back = 3) AS r3
  FROM r GROUP BY ALL
)
SELECT site, production_line, points, latest_rate,
  CASE WHEN latest_rate > 4.0 THEN 'breach'
       WHEN r3 IS NOT NULL AND r3 < r2 AND r2 < r1 THEN 'rising'
       WHEN hi - lo <= 0.35 AND hi < 1.5 THEN 'stable'
       ELSE 'variable' END AS verdict
FROM s
"""

"""Company profiles written by a model, brought to one fixed shape.

``PROFILE`` declares each column: where its value stands in the JSON, what it
must be, and what takes its place otherwise.  Every column follows the same
steps, and ``replaced`` says which ones did not come from the model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlane.functions.jsonvals import unwrap_json_value


@dataclass(frozen=True)
class Rule:
    """How one column is read.

    ``kind`` is text, list (of texts), number, or labels (texts by name).
    ``limit`` is the most characters a text may have, or the largest number.
    ``instead`` is the value for a missing one; a list that is shorter than
    ``least`` is filled up with it and a running number.
    """

    path: str
    kind: str
    limit: int
    instead: str | int | None = None
    least: int = 0


PROFILE = {
    "site": Rule("$.site", "text", 100, "Unnamed site"),
    "vendors": Rule("$.vendors", "list", 100, "Vendor", 2),
    "line_items": Rule("$.line_items", "list", 100, "Part", 2),
    "carriers": Rule("$.carriers", "list", 100, "Carrier", 1),
    "destinations": Rule("$.destinations", "list", 100, "Destination", 1),
    "penalty_pct": Rule("$.contract.late_delivery_penalty", "number", 100, 0),
    "filing_days": Rule("$.contract.claim_filing_deadline_days", "number", 730, 90),
    "type_labels": Rule("$.type_labels", "labels", 40),
    "narratives": Rule("$.narratives", "labels", 2000),
}


def _texts(value: Column) -> Column:
    """The texts of a list, or a single value as a list of one; blanks and objects are none."""
    kind = F.schema_of_variant(value)
    found = F.when(kind.startswith("ARRAY"), F.try_variant_get(value, "$", "array<string>")).when(~kind.startswith("OBJECT"), F.array(F.try_variant_get(value, "$", "string")))
    return F.filter(F.transform(F.coalesce(found, F.array().cast("array<string>")), lambda t: F.btrim(t)), lambda t: t != "")


def _read(value: Column, rule: Rule) -> tuple[Column, Column]:
    """(the column's value, whether the model gave all of it)."""
    if rule.kind == "labels":
        given = F.when(F.schema_of_variant(value).startswith("OBJECT"), F.try_variant_get(value, "$", "map<string,string>"))
        kept = F.map_filter(F.transform_values(given, lambda _, t: F.left(F.btrim(t), F.lit(rule.limit))), lambda _, t: t != "")
        return F.coalesce(kept, F.create_map().cast("map<string,string>")), given.isNotNull()
    texts = F.transform(_texts(value), lambda t: F.left(t, F.lit(rule.limit))) if rule.kind != "number" else _texts(value)
    first = F.get(texts, F.lit(0))
    if rule.kind == "text":
        return F.coalesce(first, F.lit(rule.instead)), first.isNotNull()
    if rule.kind == "number":
        number = F.regexp_extract(first, r"\d+(?:\.\d+)?", 0).try_cast("decimal(9,2)")
        fits = F.when(number <= rule.limit, number)
        return F.coalesce(fits, F.lit(rule.instead).cast("decimal(9,2)")), fits.isNotNull()
    wanted = F.transform(F.sequence(F.lit(1), F.lit(rule.least)), lambda k: F.concat_ws(" ", F.lit(rule.instead), k))
    return F.concat(texts, F.slice(wanted, F.size(texts) + 1, rule.least)), F.size(texts) >= rule.least


def coerce_profiles(profiles: DataFrame, rules: dict[str, Rule] = PROFILE) -> DataFrame:
    """One row of fixed shape per profile (profile_id, raw), whatever the model wrote.

    Text that is no JSON object gives a row of stand-ins only.
    """
    read = unwrap_json_value(profiles.select("profile_id", "raw"), "raw")
    whole = F.when(F.col("kind") == "object", F.col("value"))
    columns = {name: _read(F.try_variant_get(whole, rule.path, "variant"), rule) for name, rule in rules.items()}
    replaced = F.array_compact(F.array(*[F.when(~F.coalesce(given, F.lit(False)), F.lit(name)) for name, (_, given) in columns.items()]))
    return read.select("profile_id", *[value.alias(name) for name, (value, _) in columns.items()], replaced.alias("replaced"))

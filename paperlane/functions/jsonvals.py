"""Decoding of model-written JSON text with Spark's VARIANT functions.

Model output often arrives wrapped in a code fence, encoded again as a JSON
string (sometimes several times), truncated or as prose.  These helpers undo
the wrapping layer by layer with ``try_parse_json`` and never raise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlane.functions.values import strip_ws

# One surrounding ``` or ```json fence.
_FENCE = r"(?s)^\s*```(?:json)?\s*(.*?)\s*```\s*$"


def strip_fence(c: Column) -> Column:
    """Remove one surrounding ``` or ```json code fence, if present."""
    return F.when(c.rlike(_FENCE), F.regexp_extract(c, _FENCE, 1)).otherwise(c)


def strict_json(t: Column) -> Column:
    """The text's one JSON value as VARIANT; NULL if anything else follows it.

    The parser ignores what comes after a value.  Inside an array and inside an
    object nothing can be ignored, so a text must parse as a member of both.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}")))
    alone = member.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(alone, F.try_variant_get(listed, "$[0]", "variant"))


def _is_json_string_text(t: Column) -> Column:
    return t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)


def _is_json_container_text(t: Column) -> Column:
    return (t.startswith("{") & t.endswith("}")) | (t.startswith("[") & t.endswith("]"))


def unwrap_string_layers(df: DataFrame, text_col: str, out_text: str, out_layers: str,
                         max_layers: int = 4) -> DataFrame:
    """Undo up to ``max_layers`` layers of JSON string encoding of a text column.

    Each step trims the text; if it is a quoted JSON string that parses, the
    decoded string replaces it and the layer count grows.  The steps run as
    one ``aggregate`` over a fixed-length array, so the expression stays the
    same size whatever the number of layers (chained projections would be
    inlined into each other by the planner and grow exponentially).
    """
    init = F.struct(strip_ws(F.col(text_col)).alias("t"), F.lit(0).alias("n"))

    def step(acc, _):
        t = acc["t"]
        parsed = F.when(_is_json_string_text(t), strict_json(t))
        ok = parsed.isNotNull()
        return F.when(
            ok,
            F.struct(strip_ws(F.variant_get(parsed, "$", "string")).alias("t"), (acc["n"] + 1).alias("n")),
        ).otherwise(acc)

    done = F.aggregate(F.array_repeat(F.lit(0), max_layers), init, step)
    return (
        df.withColumn("_unwrapped", done)
        .withColumn(out_text, F.col("_unwrapped.t"))
        .withColumn(out_layers, F.when(F.col(text_col).isNotNull(), F.col("_unwrapped.n")))
        .drop("_unwrapped")
    )


def json_kind(v: Column) -> Column:
    """Kind of a VARIANT value: object, array, string, number, boolean or null."""
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "VOID", "null")
        .otherwise("number")
    )


def unwrap_json_value(df: DataFrame, raw_col: str, max_layers: int = 4) -> DataFrame:
    """Replace text by its parsed JSON value while it looks like JSON, ``max_layers`` times.

    Adds ``value`` (VARIANT object or array when the final text parsed as one,
    else NULL), ``text`` (the text left when it stays a string), ``layers``
    (replacements made) and ``kind``.  Text with prose before the JSON does
    not parse and stays a string; a NULL raw value gives kind NULL, layers 0.
    """
    df = unwrap_string_layers(df, raw_col, "_text", "_layers", max_layers)
    t = F.col("_text")
    parsed = F.when(_is_json_container_text(t), strict_json(t))
    final_parse = parsed.isNotNull() & (F.col("_layers") < max_layers)
    return (
        df.withColumn("value", F.when(final_parse, parsed))
        .withColumn("text", F.when(~final_parse, t))
        .withColumn("layers", (F.col("_layers") + F.when(final_parse, 1).otherwise(0)).cast("int"))
        .withColumn(
            "kind",
            F.when(F.col(raw_col).isNull(), F.lit(None)).otherwise(
                F.when(final_parse, json_kind(parsed)).otherwise(F.lit("string"))
            ),
        )
        .withColumn("layers", F.coalesce(F.col("layers"), F.lit(0)))
        .drop("_text", "_layers")
    )


def is_number(v: Column) -> Column:
    """True when a VARIANT holds a JSON number (not a numeric string)."""
    s = F.schema_of_variant(v)
    return v.isNotNull() & s.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$")


def is_true(v: Column) -> Column:
    """True only for a JSON true; strings such as "yes" and NULL are false."""
    return F.coalesce(
        (F.schema_of_variant(v) == "BOOLEAN") & F.try_variant_get(v, "$", "boolean"),
        F.lit(False),
    )

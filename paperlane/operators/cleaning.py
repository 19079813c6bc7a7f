"""Cleaning and screening of model output, pages, logs and conversations.

Each job applies a per-value rule to a whole table with built-in
expressions: chained ``regexp_replace`` for text, VARIANT functions for
JSON, array functions for token scans.  None of them executes or trusts the
text it cleans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperlane.functions.jsonvals import unwrap_json_value

# ---------------------------------------------------------------- messages

MESSAGE_LIMIT = 180
UNKNOWN_ERROR = "Unknown error."


def scrub_message(c: Column, limit: int = MESSAGE_LIMIT) -> Column:
    """Display text of a log message.

    In order: drop diagnostic tails (Config:, RequestId=, ErrorClass= and the
    white space before them, to the end of the line), URLs and lowercase
    UUIDs; collapse white-space runs; strip spaces, dots and commas at both
    ends; then cut to ``limit`` and end with a full stop.
    """
    s = F.regexp_replace(c, r"\s*(?:Config:|RequestId=|ErrorClass=)[^\n]*", "")
    s = F.regexp_replace(s, r"https?://\S*", "")
    s = F.regexp_replace(s, r"\b[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\b", "")
    s = F.regexp_replace(s, r"\s{2,}", " ")
    s = F.regexp_replace(s, r"^[ .,]+|[ .,]+$", "")
    cut = F.substring(s, 1, limit)
    return (
        F.when(s.isNull() | (s == ""), F.lit(UNKNOWN_ERROR))
        .when(s.endswith("."), cut)
        .otherwise(F.concat(cut, F.lit(".")))
    )


def scrub_messages(step_log: DataFrame) -> DataFrame:
    """Clean display text for every step-log row."""
    return step_log.select("seq", scrub_message(F.col("message")).alias("clean"))


# ---------------------------------------------------------------- JSON


def unwrap_json(df: DataFrame, raw_col: str = "raw", key: str = "profile_id") -> DataFrame:
    """Layers of JSON encoding undone (at most 4) and the final value's kind."""
    return unwrap_json_value(df.select(key, raw_col), raw_col).select(key, "layers", "kind")


# ---------------------------------------------------------------- HTML

PAGE_CAP = 200_000
USABLE_MIN = 80

# What a page may keep: text structure, tables, links and pictures.
PAGE_TAGS = (
    "html head title body main article section header footer nav aside div span p br hr h1 h2 h3 h4 h5 h6 "
    "ul ol li dl dt dd table caption thead tbody tfoot tr th td a img b i em strong small sub sup code pre blockquote"
).split()
PAGE_ATTRIBUTES = "href src alt title lang colspan rowspan".split()
# Elements whose content is not text for readers.
_UNREAD = r"(?is)<(script|style|template|noscript)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
_ATTRIBUTE = rf"(?i)\b(?:{'|'.join(PAGE_ATTRIBUTES)})=(?:\"[^\"]*\"|'[^']*')"
# Addresses may be relative or use one of these schemes.
_ADDRESS = r"(?i)^(?:href|src)=.\s*(?:https?:|mailto:|[^:]*$|[^:]*[/?#])"


def _kept_tag(piece: Column) -> Column:
    """A piece of a page from one '<' to the next, its tag rebuilt from what may stay."""
    tag = F.regexp_extract(piece, r"^(/?[A-Za-z][A-Za-z0-9]*)", 1)
    inner = F.regexp_extract(piece, r"(?s)^((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", 1)
    rest = F.regexp_replace(piece, r"(?s)^(?:[^>\"']|\"[^\"]*\"|'[^']*')*>", "")
    attributes = F.filter(F.regexp_extract_all(inner, F.lit(_ATTRIBUTE), 0), lambda a: ~a.rlike("(?i)^(?:href|src)=") | a.rlike(_ADDRESS))
    known = F.lower(F.ltrim(tag, F.lit("/"))).isin(PAGE_TAGS)
    return (
        F.when(tag == "", F.when(piece.startswith("!"), rest).otherwise(F.concat(F.lit("&lt;"), piece)))
        .when(known, F.concat(F.lit("<"), F.concat_ws(" ", F.array(F.lower(tag)), attributes), F.lit(">"), rest))
        .otherwise(F.when(rest == piece, "").otherwise(rest))
    )


def sanitize_html(pages: DataFrame, html_col: str = "html", key: str = "page_id") -> DataFrame:
    """Pages reduced to the tags and attributes that readable text needs.

    Everything that is not on the lists goes: unknown tags (their text stays),
    event and style attributes, and addresses with schemes other than http,
    https and mailto.  Code fences around the page are dropped.  The result is
    capped at 200,000 characters; one under 80 is flagged unusable.  Text
    cleaning only, not a security boundary.
    """
    page = F.regexp_replace(F.coalesce(F.col(html_col), F.lit("")), r"(?m)^[ \t]*```\w*[ \t]*$", "")
    pieces = F.split(F.regexp_replace(page, _UNREAD, ""), "<")
    tags = F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), _kept_tag)
    clean = F.substring(F.regexp_replace(F.concat(pieces[0], F.array_join(tags, "")), r"\A\s+|\s+\z", ""), 1, PAGE_CAP)
    return pages.select(
        key,
        clean.alias("clean_html"),
        F.char_length(clean).cast("int").alias("chars"),
        (F.char_length(clean) >= USABLE_MIN).alias("usable"),
    )


# ---------------------------------------------------------------- SQL screen

STATEMENT_LIMIT = 4000

# Tables a screened statement may read by default.
DEFAULT_ALLOWED_TABLES = ["claims", "invoices", "findings", "documents", "events"]

# Words that may stand before a bracket: plain functions and SQL's own words.
QUERY_FUNCTIONS = (
    "count sum avg min max median round floor ceil abs coalesce nullif lower upper trim length substring concat "
    "cast date year quarter month day datediff date_add date_sub date_trunc row_number rank over "
    "in and or not on as by from join where having when then else select exists"
).split()


def screen_statement(c: Column, allowed_tables: list[str] | None = None) -> Column:
    """Why a drafted statement is not a plain read of the allowed tables, or NULL if it is.

    A statement is accepted for what it consists of: one SELECT in plain
    characters, with matching brackets, known functions and allowed tables.
    Nothing is executed.
    """
    tables = [t.lower() for t in (allowed_tables or DEFAULT_ALLOWED_TABLES)]
    bare = F.regexp_replace(c, r"(?m)^\s*```\w*", "")
    bare = F.lower(F.regexp_replace(F.regexp_replace(bare, r"'(?:[^']|'')*+'", "0"), r"[\s;]+\z", ""))
    depth = F.aggregate(
        F.regexp_extract_all(bare, F.lit("[()]"), 0), F.lit(0), lambda d, b: F.when(d < 0, d).when(b == "(", d + 1).otherwise(d - 1)
    )
    calls = F.regexp_extract_all(bare, F.lit(r"([a-z_][\w.]*)\s*\("), 1)
    sources = F.regexp_extract_all(bare, F.lit(r"\b(?:from|join)\s+([a-z_][\w.]*)"), 1)
    call = F.try_element_at(F.filter(calls, lambda w: ~w.isin(QUERY_FUNCTIONS)), F.lit(1))
    source = F.try_element_at(F.filter(sources, lambda w: ~w.isin(tables)), F.lit(1))
    return (
        F.when(c.isNull() | (F.trim(bare) == ""), F.lit("no statement"))
        .when(F.char_length(c) > STATEMENT_LIMIT, F.lit("too long"))
        .when(bare.contains("'"), F.lit("quote without an end"))
        .when(bare.rlike(r"--|/\*|[^\w\s.,()*+/%<>=!|-]"), F.lit("more than a plain query: comment, second statement or unusual character"))
        .when(~bare.rlike(r"^\s*select\b") | bare.rlike(r"\binto\b"), F.lit("not a query"))
        .when(depth != 0, F.lit("brackets don't match"))
        .when(call.isNotNull(), F.concat(F.lit("unknown function: "), call))
        .when(source.isNotNull(), F.concat(F.lit("table not open to questions: "), source))
        .when(_lists_tables(bare), F.lit("several tables without a join"))
    )


# Brackets within brackets that a statement may have.
MOST_NESTED = 12
# A comma after FROM and before the clause that follows the tables.
TABLE_LIST = r"\bfrom\b(?:(?!\b(?:where|group|having|order|limit|window|union|intersect|except)\b)[^,()])*,"


def _lists_tables(bare: Column) -> Column:
    """Whether a FROM lists tables with commas, in the statement or in any bracket; also true if brackets nest too deeply."""

    def innermost(acc, _):
        inside = F.regexp_extract_all(acc["left"], F.lit(r"\(([^()]*)\)"), 1)
        return F.struct(
            F.regexp_replace(acc["left"], r"\([^()]*\)", " x ").alias("left"), (acc["found"] | F.exists(inside, lambda part: part.rlike(TABLE_LIST))).alias("found")
        )

    opened = F.aggregate(F.array_repeat(F.lit(0), MOST_NESTED), F.struct(bare.alias("left"), F.lit(False).alias("found")), innermost)
    return opened["found"] | opened["left"].rlike(TABLE_LIST) | opened["left"].contains("(")


def screen_statements(questions: DataFrame, allowed_tables: list[str] | None = None) -> DataFrame:
    """Label each drafted statement with the first rule it fails, or accepted."""
    reason = screen_statement(F.col("draft_sql"), allowed_tables)
    return questions.select(
        "question_id",
        F.when(reason.isNull(), "accepted").otherwise("rejected").alias("verdict"),
        reason.alias("reason"),
    )


# ---------------------------------------------------------------- conversations

CONTEXT_TURNS = 6
TURN_CHARS = 4000


def conversation_context(turns: DataFrame, n: int = CONTEXT_TURNS, cap: int = TURN_CHARS) -> DataFrame:
    """Prompt context per conversation from its last ``n`` turns, oldest first.

    Turns are ordered by turn, then role, then text.  The top-n filter on a
    row_number window is planned as a per-partition group limit, so only n
    rows per conversation are shuffled.
    """
    w = Window.partitionBy("conv_id").orderBy(
        F.col("turn").desc(), F.col("role").desc(), F.col("text").desc()
    )
    last = turns.withColumn("_back", F.row_number().over(w)).filter(F.col("_back") <= n)
    piece = F.concat(
        F.lit("\n["), F.coalesce(F.col("role"), F.lit("")), F.lit("]\n"),
        F.substring(F.coalesce(F.col("text"), F.lit("")), 1, cap), F.lit("\n"),
    )
    return last.groupBy("conv_id").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct(F.col("_back").alias("k"), piece.alias("p"))),
                             lambda a, b: F.when(a["k"] > b["k"], -1).when(a["k"] < b["k"], 1).otherwise(0)),
                lambda s: s["p"],
            ),
            "",
        ).alias("context"),
        F.count(F.lit(1)).cast("int").alias("turns"),
    )


# ---------------------------------------------------------------- SQL statements
# DuckDB statements of what the cleaning jobs return.

SCRUB_MESSAGES_SQL = r"""
WITH s AS (
  SELECT seq, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(message,
           '\s*(Config:|RequestId=|ErrorClass=)[^\n]*', '', 'g'),
           'https?://\S*', '', 'g'),
           '\b[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\b', '', 'g'),
           '\s{2,}', ' ', 'g'),
           '^[ .,]+|[ .,]+$', '', 'g') AS t
  FROM step_log
)
SELECT seq, CASE WHEN t = '' THEN 'Unknown error.' WHEN t LIKE '%.' THEN substr(t, 1, 180)
                 ELSE substr(t, 1, 180) || '.' END AS clean
FROM s
"""

CONVERSATION_CONTEXT_SQL = r"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn DESC, role DESC NULLS LAST, text DESC NULLS LAST) AS back
  FROM conversations
)
SELECT conv_id,
       string_agg(chr(10) || '[' || coalesce(role, '') || ']' || chr(10) || substr(coalesce(text, ''), 1, 4000) || chr(10), ''
                  ORDER BY back DESC) AS context,
       CAST(count(*) AS INTEGER) AS turns
FROM r WHERE back <= 6 GROUP BY conv_id
"""


def _unwrap_json_sql(max_layers: int = 4) -> str:
    trim = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    # One CTE per layer; each undoes a quoted JSON string when it parses.
    body = []
    src = "base"
    for i in range(1, max_layers + 1):
        pv = "t0" if i == 1 else f"t{i - 1}"
        cond = f"length({pv}) >= 2 AND {pv} LIKE '\"%\"' AND json_valid({pv})"
        body.append(
            f"s{i} AS (SELECT profile_id, raw, "
            f"CASE WHEN {cond} THEN {trim.format(x=f'json_extract_string({pv}, {chr(39)}${chr(39)})')} ELSE {pv} END AS t{i}, "
            f"layers + CASE WHEN {cond} THEN 1 ELSE 0 END AS layers FROM {src})"
        )
        src = f"s{i}"
    last = f"t{max_layers}"
    container = (f"((({last} LIKE '{{%' AND {last} LIKE '%}}') OR ({last} LIKE '[%' AND {last} LIKE '%]')) "
                 f"AND json_valid({last}) AND layers < {max_layers})")
    return (
        "WITH base AS (SELECT profile_id, raw, " + trim.format(x="raw") + " AS t0, 0 AS layers FROM profiles),\n"
        + ",\n".join(body)
        + f"\nSELECT profile_id, CAST(CASE WHEN raw IS NULL THEN 0 ELSE layers + CASE WHEN {container} THEN 1 ELSE 0 END END AS INTEGER) AS layers,\n"
        f"  CASE WHEN raw IS NULL THEN NULL WHEN {container} THEN "
        f"CASE json_type(CASE WHEN json_valid({last}) THEN {last} END) WHEN 'OBJECT' THEN 'object' ELSE 'array' END "
        f"ELSE 'string' END AS kind\nFROM {src}"
    )


UNWRAP_JSON_SQL = _unwrap_json_sql()

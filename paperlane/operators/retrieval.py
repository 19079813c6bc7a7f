"""Question domains, the page term index and cited answers.

Prose documents (lanes ka and ie_ka) go to a question domain; each page is
tokenised into a posting table (domain, term, doc_id, page, tf,
page_terms).  Questions are routed by keywords and answered with BM25 over
the postings, bucket of pages by bucket.  Secure documents never enter the index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlane.functions import policy
from paperlane.functions.values import in_list
from paperlane.operators.documents import document_pages

# Terms are maximal runs of letters and digits, lowercased.
TERM_PATTERN = r"[\p{L}\p{Nd}]+"

# Questions containing any of these (as substrings of the lowercased text)
# are about documents; the rest are about tables.
DOCUMENT_KEYWORDS = [
    "say", "says", "state", "require", "clause", "contract", "policy", "manual",
    "allow", "wording", "according",
]

# Document questions containing any of these go to the contracts domain,
# the rest to claims.
CONTRACT_KEYWORDS = [
    "contract", "agreement", "clause", "penalt", "policy", "terms", "deadline",
    "notice", "filing", "termination", "goodwill",
]

# BM25 parameters.
BM25_K1 = 1.2
BM25_B = 0.75


def domain_documents(routed: DataFrame) -> DataFrame:
    """Documents sent to a question domain: lanes ka and ie_ka, never secure types."""
    domain = F.when(in_list(F.col("doc_type"), policy.CONTRACT_DOMAIN_TYPES), "contracts").otherwise("claims")
    return (
        routed.filter(F.col("lane").isin("ka", "ie_ka") & ~F.col("secure"))
        .filter(~in_list(F.col("doc_type"), policy.SECURE_TYPES))
        .select("doc_id", domain.alias("domain"))
    )


def page_terms(pages: DataFrame) -> DataFrame:
    """Posting rows (domain, term, doc_id, page, tf, page_terms) from page texts, each page given once.

    A page's terms are counted where the page is read, so postings are neither
    held in memory nor shuffled: its terms are sorted, and a term occurs as
    often as it is places to the next one.
    """
    sorted_terms = F.sort_array(F.regexp_extract_all(F.lower("page_text"), F.lit(TERM_PATTERN), 0))
    tokens = pages.select("domain", "doc_id", "page", sorted_terms.alias("terms"))
    placed = F.transform("terms", lambda term, at: F.struct(term.alias("term"), at.alias("at")))
    first = F.filter(placed, lambda t: (t["at"] == 0) | (t["term"] != F.get("terms", t["at"] - 1)))
    firsts = tokens.select("domain", "doc_id", "page", F.size("terms").alias("page_terms"), first.alias("firsts"))
    end = lambda k: F.coalesce(F.get("firsts", k + 1)["at"], F.col("page_terms"))
    counts = F.transform("firsts", lambda t, k: F.struct(t["term"].alias("term"), (end(k) - t["at"]).alias("tf")))
    # The outer form keeps Spark from reading the terms a second time to find empty pages.
    return (
        firsts.select("domain", "doc_id", "page", "page_terms", F.explode_outer(counts).alias("t"))
        .filter("t is not null")
        .select("domain", "t.term", "doc_id", "page", "t.tf", "page_terms")
    )


def index_domains(routed: DataFrame, parsed: DataFrame) -> DataFrame:
    """The term index of every domain page."""
    return index_documents(domain_documents(routed), parsed)


def index_documents(docs: DataFrame, parsed: DataFrame) -> DataFrame:
    """The term index of the pages of ``docs`` (doc_id, domain)."""
    return page_terms(document_pages(parsed.join(docs, "doc_id"), ["domain"]))


def route_questions(questions: DataFrame) -> DataFrame:
    """Route (documents or tables) and domain (contracts or claims) per question."""
    text = F.lower(F.coalesce(F.col("text"), F.lit("")))
    to_docs = F.lit(False)
    for k in DOCUMENT_KEYWORDS:
        to_docs = to_docs | text.contains(k)
    to_contracts = F.lit(False)
    for k in CONTRACT_KEYWORDS:
        to_contracts = to_contracts | text.contains(k)
    route = F.when(to_docs, "documents").otherwise("tables")
    domain = F.when(to_docs, F.when(to_contracts, "contracts").otherwise("claims"))
    return questions.select("question_id", "text", route.alias("route"), domain.alias("domain"))


def pick_domains(routed_questions: DataFrame, domains: DataFrame) -> DataFrame:
    """Fall back when the preferred domain cannot answer.

    ``domains`` lists (domain, ready, indexed).  A document question keeps
    its preferred domain when that domain is ready and indexed; otherwise it
    takes the first ready and indexed domain, then the first ready one (in
    the order contracts, claims after the preferred one); with none it is
    answered from the tables.  ``domains`` holds one row per domain, so it
    is small by construction.
    """
    order = F.array(F.col("domain"), *[F.lit(d) for d in reversed(policy.DOMAINS)])
    status = domains.select(
        F.col("domain").alias("_d"),
        F.coalesce("ready", F.lit(False)).alias("_ready"),
        F.coalesce("indexed", F.lit(False)).alias("_indexed"),
    )
    options = routed_questions.filter(F.col("route") == "documents").select(
        "question_id", F.posexplode(order).alias("_pref", "_d")
    ).join(F.broadcast(status), "_d")
    best = options.groupBy("question_id").agg(
        F.min_by("_d", F.struct(~(F.col("_ready") & F.col("_indexed")), ~F.col("_ready"), "_pref")).alias("_pick"),
        F.max(F.col("_ready")).alias("_any_ready"),
    )
    picked = routed_questions.join(best, "question_id", "left")
    to_tables = (F.col("route") == "documents") & ~F.coalesce(F.col("_any_ready"), F.lit(False))
    return picked.select(
        "question_id",
        "text",
        F.when(to_tables, F.lit("tables")).otherwise(F.col("route")).alias("route"),
        F.when(to_tables, F.lit(None)).otherwise(F.coalesce(F.col("_pick"), F.col("domain"))).alias("domain"),
    )


def domain_status(index: DataFrame) -> DataFrame:
    """(domain, ready, indexed) from an index: a domain with postings is both."""
    return index.groupBy("domain").agg(F.lit(True).alias("ready"), (F.count(F.lit(1)) > 0).alias("indexed"))


def question_terms(routed_questions: DataFrame) -> DataFrame:
    """(question_id, domain, wording, terms) of document questions; questions with the same terms have the same wording."""
    terms = F.array_sort(F.regexp_extract_all(F.lower("text"), F.lit(TERM_PATTERN), 0))
    return routed_questions.filter(F.col("route") == "documents").select(
        "question_id", "domain", terms.alias("terms"), F.array_join(terms, " ").alias("wording")
    )


# Pages of one bucket and wordings of one group, about: what a task scores at once.
BUCKET_PAGES = 8192
GROUP_WORDINGS = 1024
# Pages of one matrix.
SLICE_PAGES = 512
# Margin that keeps rounding from skipping a wording.
ROUNDING = 2e-9


def term_weights(index: DataFrame, terms: DataFrame) -> DataFrame:
    """BM25 weight w(term, page) of every posting of the asked terms, with the bucket of its page and the number of buckets.

    Each page's occurrences add up to its page_terms, so both the number of
    pages and their mean length are sums over the index.
    """
    pages = F.round(F.sum(F.col("tf") / F.col("page_terms")))
    domain_stats = index.groupBy("domain").agg(pages.alias("n_pages"), (F.sum("tf") / pages).alias("avgdl"))
    postings = index.join(terms.select("domain", "term").distinct(), ["domain", "term"], "left_semi")
    df = postings.groupBy("domain", "term").agg(F.count(F.lit(1)).alias("df"))
    idf = df.join(domain_stats, "domain").select(
        "domain",
        "term",
        "avgdl",
        F.log(1 + (F.col("n_pages") - F.col("df") + 0.5) / (F.col("df") + 0.5)).alias("idf"),
        F.ceil(F.col("n_pages") / BUCKET_PAGES).alias("buckets"),
    )
    tf = F.col("tf")
    norm = tf + BM25_K1 * (1 - BM25_B + BM25_B * F.col("page_terms") / F.col("avgdl"))
    bucket = F.pmod(F.xxhash64("doc_id", "page"), F.col("buckets"))
    w = F.col("idf") * tf * (BM25_K1 + 1) / norm
    return postings.join(idf, ["domain", "term"]).select("domain", "term", "doc_id", "page", "buckets", bucket.alias("bucket"), w.alias("w"))


def _best_of_bucket(k: int):
    """Function of (postings, asked) of one bucket and one group of wordings: each wording's k best pages there."""
    import numpy as np
    import pandas as pd

    def best(postings: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        term_no, terms = pd.factorize(asked["term"])
        wording_no, wordings = pd.factorize(asked["wording"])
        postings = postings.assign(t=pd.Index(terms).get_indexer(postings["term"]))
        postings = postings[postings["t"] >= 0].sort_values(["doc_id", "page"], ignore_index=True)
        top, at = np.zeros((k, len(wordings))), np.zeros((k, len(wordings)), int)
        if len(postings) and len(wordings):
            new_page = (postings[["doc_id", "page"]] != postings[["doc_id", "page"]].shift()).any(axis=1).to_numpy()
            page_no, first = np.cumsum(new_page) - 1, np.flatnonzero(new_page)
            t, w = postings["t"].to_numpy(), postings["w"].to_numpy()
            for start in range(0, len(first), SLICE_PAGES):
                rows = slice(first[start], first[start + SLICE_PAGES] if start + SLICE_PAGES < len(first) else len(t))
                present, column = np.unique(t[rows], return_inverse=True)
                weights = np.zeros((page_no[rows][-1] - start + 1, len(present)))
                weights[page_no[rows] - start, column] = w[rows]
                place = np.full(len(terms), -1)
                place[present] = np.arange(len(present))
                held = place[term_no] >= 0
                times = np.zeros((len(present), len(wordings)))
                times[place[term_no[held]], wording_no[held]] = asked["qtf"].to_numpy()[held]
                # The highest weight of each term bounds what any of these pages can score.
                able = np.flatnonzero(weights.max(axis=0) @ times > np.maximum(top[-1] - ROUNDING, 0))
                scores = np.round(weights @ times[:, able], 9)
                for _ in range(min(k, len(scores))):
                    found = scores.argmax(axis=0)
                    each = np.arange(len(able))
                    tops = np.vstack([top[:, able], scores[found, each]])
                    places = np.vstack([at[:, able], first[start + found]])
                    # Pages come in order, so of equal scores the earlier one stays ahead.
                    order = np.argsort(-tops, axis=0, kind="stable")[:k]
                    top[:, able], at[:, able] = np.take_along_axis(tops, order, 0), np.take_along_axis(places, order, 0)
                    scores[found, each] = -1
        _, wording = np.nonzero(top > 0)
        rows = postings.iloc[at[top > 0]]
        domain = asked["domain"].iloc[0] if len(asked) else None
        return pd.DataFrame({"domain": domain, "wording": np.asarray(wordings, object)[wording], "doc_id": rows["doc_id"].to_numpy(), "page": rows["page"].to_numpy(), "score": top[top > 0]})

    return best


def top_pages(asked: DataFrame, weights: DataFrame, k: int = 3) -> DataFrame:
    """The k best pages of every wording, exactly.

    ``asked`` has one row (wording, domain, term, qtf) per term of a wording.
    Every bucket of pages meets every group of wordings of its domain in one
    task, which scores them as a product of matrices and keeps the k best pages
    of each wording; so no pair of a page and a wording is ever a row.
    Scores are rounded to 9 places before ranking, ties break by doc_id and page.
    """
    groups = asked.groupBy("domain").agg(F.ceil(F.count_distinct("wording") / GROUP_WORDINGS).alias("groups"))
    buckets = weights.groupBy("domain").agg(F.max("buckets").alias("buckets"))
    grouped = asked.join(groups, "domain").join(buckets, "domain").select(
        "domain", "wording", "term", "qtf", F.pmod(F.xxhash64("wording"), F.col("groups")).alias("group"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("buckets") - 1)).alias("bucket")
    )
    pages = weights.join(groups, "domain").select("domain", "term", "doc_id", "page", "w", "bucket", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("group"))
    keys = ["domain", "bucket", "group"]
    found = pages.groupBy(*keys).cogroup(grouped.groupBy(*keys)).applyInPandas(_best_of_bucket(k), "domain string, wording string, doc_id string, page int, score double")
    by_score = Window.partitionBy("domain", "wording").orderBy(F.desc("score"), "doc_id", "page")
    return found.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= k)


def answer_questions(questions: DataFrame, index: DataFrame, k: int = 3) -> DataFrame:
    """Route each question and cite its best ``k`` pages.

    A table question, or one with no scoring page, gives one row of rank 0.
    Questions of the same wording are answered once.
    """
    from paperlane.session import checkpoint_root

    routed = route_questions(questions)
    checkpoint_root(questions.sparkSession)
    worded = question_terms(routed).checkpoint()
    asked = (
        worded.select("domain", "wording", "terms").distinct()
        .select("domain", "wording", F.explode("terms").alias("term"))
        .groupBy("domain", "wording", "term")
        .agg(F.count(F.lit(1)).alias("qtf"))
        .checkpoint()
    )
    top = top_pages(asked, term_weights(index, asked).checkpoint(), k)
    cited = worded.select("question_id", "domain", "wording").join(top, ["domain", "wording"]).drop("domain", "wording")
    hits = routed.select("question_id", "route", "domain").join(cited, "question_id", "left")
    return hits.select(
        "question_id",
        "route",
        "domain",
        F.coalesce(F.col("rank"), F.lit(0)).cast("int").alias("rank"),
        "doc_id",
        F.col("page").cast("int").alias("page"),
        F.col("score").cast("double").alias("score"),
    )


# Required clauses of a supplier contract and the phrase that shows each.
REQUIRED_CLAUSES = {
    "late delivery penalty": "penalty",
    "component warranty": "warranty of",
    "filing deadline": "filed within",
}


def missing_clause_contracts(contracts: DataFrame) -> DataFrame:
    """(doc_id, clause) for each required clause a contract's text lacks."""
    low = F.lower(F.col("text"))
    missing = F.array(
        *[F.when(~low.contains(phrase), F.lit(name)) for name, phrase in REQUIRED_CLAUSES.items()]
    )
    return contracts.filter(F.col("text").isNotNull()).select(
        "doc_id", F.explode(F.array_compact(missing)).alias("clause")
    )


# ---------------------------------------------------------------- SQL statements
# DuckDB statements of what the index and clause jobs return.


def _documents_of_type_sql(types) -> str:
    from paperlane.operators.documents import PARSE_DOCUMENTS_SQL
    from paperlane.operators.labeling import LABEL_DOCUMENTS_SQL

    listed = ", ".join(f"'{t}'" for t in types)
    return r"""
WITH parsed AS (""" + PARSE_DOCUMENTS_SQL + r"""),
labeled AS (""" + LABEL_DOCUMENTS_SQL + r""")
SELECT p.doc_id, l.doc_type, p.text, p.n_pages
FROM parsed p JOIN labeled l USING (doc_id) WHERE l.doc_type IN (""" + listed + r""")
"""


DOCUMENTS_OF_TYPE_SQL = _documents_of_type_sql(["warranty_claim", "supplier_invoice"])

MISSING_CLAUSE_CONTRACTS_SQL = r"""
WITH c AS (""" + _documents_of_type_sql(["supplier_contract"]) + r""")
SELECT doc_id, clause FROM c, (VALUES ('late delivery penalty', 'penalty'), ('component warranty', 'warranty of'),
                                      ('filing deadline', 'filed within')) v(clause, phrase)
WHERE text IS NOT NULL AND NOT contains(lower(text), phrase)
"""


def _index_domains_sql() -> str:
    from paperlane.operators.documents import PARSE_DOCUMENTS_SQL
    from paperlane.operators.labeling import ROUTE_DOCUMENTS_SQL

    return r"""
WITH parsed AS (""" + PARSE_DOCUMENTS_SQL + r"""),
routed AS (""" + ROUTE_DOCUMENTS_SQL + r"""),
d AS (
  SELECT r.doc_id, CASE WHEN r.doc_type = 'supplier_contract' THEN 'contracts' ELSE 'claims' END AS domain, p.text
  FROM routed r JOIN parsed p USING (doc_id)
  WHERE r.lane IN ('ka', 'ie_ka') AND NOT r.secure AND r.doc_type NOT IN ('safety_incident', 'hr_document')
    AND p.text IS NOT NULL
),
pages AS (
  SELECT doc_id, domain, CAST(generate_subscripts(string_split(text, chr(12)), 1) AS INTEGER) AS page,
         unnest(string_split(text, chr(12))) AS page_text
  FROM d
),
terms AS (
  SELECT domain, doc_id, page, regexp_extract_all(lower(page_text), '[\p{L}\p{Nd}]+') AS ts FROM pages
),
flat AS (SELECT domain, doc_id, page, CAST(len(ts) AS INTEGER) AS page_terms, unnest(ts) AS term FROM terms)
SELECT domain, term, doc_id, page, CAST(count(*) AS INTEGER) AS tf, page_terms
FROM flat GROUP BY domain, term, doc_id, page, page_terms
"""


INDEX_DOMAINS_SQL = _index_domains_sql()

import datetime as dt
import glob
import math
import os
import random
import re
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from paperlane.operators import retrieval
from paperlane.sources import term_index
from paperlane.sources.tables import SCHEMAS

ROUTED = "doc_id string, doc_type string, lane string, recommended_lane string, disagrees boolean, " \
         "extract boolean, audit boolean, secure boolean"

# Short documents made up for the test.
DOCS = {
    "CT-1": "Supplier agreement\nA late delivery penalty of 3% applies.\x0cClaims must be filed within 60 days.",
    "CT-2": "Supplier agreement\nPenalty penalty penalty for late delivery.",
    "CT-3": "Other terms entirely. Goodwill notice.",
    "WC-1": "Warranty claim\nThe pump failed after the penalty period.",
    "HR-1": "HR document\nEmployee penalty record.",
    "MK-1": "penalty penalty",
}
TYPES = {"CT-1": ("supplier_contract", "ka", False), "CT-2": ("supplier_contract", "ka", False),
         "CT-3": ("supplier_contract", "ka", False), "WC-1": ("warranty_claim", "ie_ka", False),
         "HR-1": ("hr_document", "secure", True), "MK-1": ("unknown", "ka", True)}


def _inputs(spark):
    routed = spark.createDataFrame(
        [(d, t, lane, lane, False, False, False, sec) for d, (t, lane, sec) in TYPES.items()], ROUTED)
    parsed = spark.createDataFrame([(d, txt) for d, txt in DOCS.items()], "doc_id string, text string")
    return routed, parsed


def test_index_laws(spark):
    routed, parsed = _inputs(spark)
    idx = retrieval.index_domains(routed, parsed)
    docs = {r.doc_id for r in idx.select("doc_id").distinct().collect()}
    assert docs == {"CT-1", "CT-2", "CT-3", "WC-1"}
    bad = idx.groupBy("doc_id", "page", "page_terms").agg(F.sum("tf").alias("s")).filter("s != page_terms")
    assert bad.count() == 0
    assert idx.filter("doc_id = 'CT-1'").select("page").distinct().count() == 2


def test_postings_are_counted_page_by_page(spark):
    pages = [("claims", "A", 1, "b a B ab a A"), ("claims", "A", 2, ""), ("claims", "A", 3, "--"), ("claims", "B", 1, "Ä1 ä1")]
    index = retrieval.page_terms(spark.createDataFrame(pages, "domain string, doc_id string, page int, page_text string"))
    got = {(r.term, r.doc_id, r.page, r.tf, r.page_terms) for r in index.collect()}
    assert got == {("a", "A", 1, 3, 6), ("b", "A", 1, 2, 6), ("ab", "A", 1, 1, 6), ("ä1", "B", 1, 2, 2)}
    # Neither a shuffle nor a table of all postings in memory.
    plan = index._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Aggregate" not in plan


def _brute(question, domain_docs, k=3):
    pages = []
    for d, txt in domain_docs.items():
        for i, p in enumerate(txt.split("\x0c"), 1):
            terms = re.findall(r"[^\W_]+", p.lower())
            if terms:
                pages.append((d, i, Counter(terms), len(terms)))
    n = len(pages)
    avg = sum(p[3] for p in pages) / n
    scores = []
    for d, i, tf, dl in pages:
        s = 0.0
        for t in re.findall(r"[^\W_]+", question.lower()):
            if tf[t]:
                df = sum(1 for p in pages if p[2][t])
                idf = math.log(1 + (n - df + 0.5) / (df + 0.5))
                s += idf * tf[t] * 2.2 / (tf[t] + 1.2 * (0.25 + 0.75 * dl / avg))
        if s > 0:
            scores.append((round(s, 9), d, i))
    scores.sort(key=lambda x: (-x[0], x[1], x[2]))
    return scores[:k]


def test_bm25_matches_brute_force(spark):
    routed, parsed = _inputs(spark)
    idx = retrieval.index_domains(routed, parsed)
    qs = [(1, "What does the contract say about the late delivery penalty penalty?"),
          (2, "Show claims by production line"),
          (3, "According to the policy, zebra?")]
    questions = spark.createDataFrame(qs, "question_id bigint, text string")
    got = {}
    for r in retrieval.answer_questions(questions, idx).collect():
        got.setdefault(r.question_id, []).append(r)
    contracts = {d: DOCS[d] for d in ("CT-1", "CT-2", "CT-3")}
    want = _brute(qs[0][1], contracts)
    have = sorted(got[1], key=lambda r: r.rank)
    assert [(r.doc_id, r.page) for r in have] == [(d, p) for _, d, p in want]
    assert all(abs(r.score - s) < 1e-6 for r, (s, _, _) in zip(have, want))
    assert all(r.domain == "contracts" and r.route == "documents" for r in have)
    assert [(r.route, r.domain, r.rank, r.doc_id) for r in got[2]] == [("tables", None, 0, None)]
    assert [(r.route, r.domain, r.rank, r.doc_id) for r in got[3]] == [("documents", "contracts", 0, None)]


def test_pages_of_common_terms_equal_brute_force(spark):
    # 5600 made-up pages of different lengths that all hold "the" and mostly "penalty".
    pick = random.Random(1)
    words = ["the", "the", "penalty", "penalty", "delay", "claim", "late", "supplier", "pump", "invoice"]
    docs = {f"CT-{d}": "\x0c".join("the " + " ".join(pick.choice(words) for _ in range(pick.choice([6, 30, 90]))) for _ in range(8)) for d in range(700)}
    routed = spark.createDataFrame([(d, "supplier_contract", "ka", "ka", False, False, False, False) for d in docs], ROUTED)
    index = retrieval.index_domains(routed, spark.createDataFrame(list(docs.items()), "doc_id string, text string")).checkpoint()
    asked = ["what does the contract say about the penalty", "THE policy: late delay, late", "the contract", "a pump clause the the the invoice"]
    questions = spark.createDataFrame([(k, q) for k, q in enumerate(asked + asked[:1])], "question_id bigint, text string")
    got = {(r.question_id, r["rank"]): (r.score, r.doc_id, r.page) for r in retrieval.answer_questions(questions, index).collect()}
    for k, question in enumerate(asked + asked[:1]):
        for rank, (score, doc, page) in enumerate(_brute(question, docs), 1):
            assert got[k, rank][1:] == (doc, page) and abs(got[k, rank][0] - score) < 1e-8
    assert len(got) == 15


def test_an_update_rewrites_the_buckets_that_changed(spark, tmp_path):
    path = str(tmp_path / "index")
    when = dt.datetime(2026, 1, 1)
    inbox = lambda texts: spark.createDataFrame([(f"/in/{d}.pdf", when, len(t), bytearray(t.encode())) for d, t in texts.items()], SCHEMAS["inbox_files"])
    routed, _ = _inputs(spark)
    docs = retrieval.domain_documents(routed)

    def synced(docs, texts):
        changed = term_index.sync_index(spark, path, docs, inbox(texts))
        rebuilt = retrieval.index_documents(docs, spark.createDataFrame(list(texts.items()), "doc_id string, text string"))
        stored = term_index.read_index(spark, path)
        assert stored.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(stored).count() == 0
        return changed

    files = lambda: {f: os.path.getmtime(f) for f in glob.glob(f"{path}/postings/bucket=*/*.parquet")}
    assert len(synced(docs, DOCS)) == 4
    before = files()
    assert synced(docs, DOCS) == [] and files() == before
    assert len(synced(docs, DOCS | {"CT-2": "Another text"})) == 1
    assert len(before.items() & files().items()) == 3
    # A bucket whose only document goes is empty afterwards; a document may change its domain.
    assert len(synced(docs.filter("doc_id <> 'CT-3'"), DOCS | {"CT-2": "Another text"})) == 1
    moved = docs.withColumn("domain", F.when(F.col("doc_id") == "WC-1", "contracts").otherwise(F.col("domain")))
    assert len(synced(moved.filter("doc_id <> 'CT-3'"), DOCS | {"CT-2": "Another text"})) == 1


def test_a_large_bucket_is_written_by_several_tasks(spark, tmp_path):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        rows = spark.range(0, 200000, 1, 8).select(F.sha2(F.col("id").cast("string"), 256).alias("term"), F.lit(3).alias("bucket"))
        term_index._by_bucket(rows).write.partitionBy("bucket").parquet(str(tmp_path / "t"))
    finally:
        spark.conf.set(size, before)
    assert len(glob.glob(f"{tmp_path}/t/bucket=3/*.parquet")) > 1


def test_the_best_pages_of_a_bucket_equal_brute_force():
    # 1300 made-up pages and 40 wordings; few different weights, so that many pages score the same.
    pick = random.Random(2)
    pages = {(f"D{n:04d}", p): {t: pick.choice([0.5, 1.0, 2.0]) for t in pick.sample("abcdefgh", 3)} for n in range(650) for p in (1, 2)}
    asked = {f"q{n}": Counter(pick.choices("abcdefghz", k=4)) for n in range(40)} | {"none": Counter("z")}
    postings = pd.DataFrame([(t, d, p, w) for (d, p), terms in pages.items() for t, w in terms.items()], columns=["term", "doc_id", "page", "w"]).sample(frac=1, random_state=1)
    terms = pd.DataFrame([("claims", q, t, n) for q, held in asked.items() for t, n in held.items()], columns=["domain", "wording", "term", "qtf"])
    got = retrieval._best_of_bucket(3)(postings, terms)
    for q, held in asked.items():
        scores = {page: sum(n * w.get(t, 0) for t, n in held.items()) for page, w in pages.items()}
        want = sorted((-s, *page) for page, s in scores.items() if s > 0)[:3]
        assert sorted((-r.score, r.doc_id, r.page) for r in got[got["wording"] == q].itertuples()) == want


def test_pick_domains_falls_back(spark):
    qs = spark.createDataFrame([(1, "what does the contract say"), (2, "what does the manual say"), (3, "totals")],
                               "question_id bigint, text string")
    routed = retrieval.route_questions(qs)
    both = spark.createDataFrame([("contracts", True, True), ("claims", True, True)], "domain string, ready boolean, indexed boolean")
    only_claims = spark.createDataFrame([("contracts", True, False), ("claims", True, True)], "domain string, ready boolean, indexed boolean")
    none_ready = spark.createDataFrame([("contracts", False, False)], "domain string, ready boolean, indexed boolean")
    def picks(d):
        return {r.question_id: (r.route, r.domain) for r in retrieval.pick_domains(routed, d).collect()}
    assert picks(both) == {1: ("documents", "contracts"), 2: ("documents", "claims"), 3: ("tables", None)}
    assert picks(only_claims)[1] == ("documents", "claims")
    assert picks(none_ready) == {1: ("tables", None), 2: ("tables", None), 3: ("tables", None)}

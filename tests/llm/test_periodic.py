"""Periodic runs against a search by every period, on texts made up for the tests."""

import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from paperlane.llm.periodic import periodic_runs, run_summary, runs


def plain_runs(words):
    """Every maximal stretch for every period; a stretch counts for its smallest period only."""
    found = []
    for p in range(1, len(words) // 3 + 1):
        start = 0
        while start + p < len(words):
            end = start + p
            while end < len(words) and words[end] == words[end - p]:
                end += 1
            if end - start >= max(24, 3 * p) and not any(words[start + d : end] == words[start : end - d] for d in range(1, p)):
                found.append((start, end - start, p))
            start = end - p + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=14), st.integers(1, 70)), max_size=6))
def test_runs_equal_a_search_by_every_period(parts):
    words = [w for block, length in parts for w in (block * length)[:length]]
    assert runs(np.array(words, np.int32)) == plain_runs(words)


def test_long_periods_and_prose_between():
    pick = random.Random(4)
    prose = lambda n: [pick.randrange(400) for _ in range(n)]
    block = prose(700)
    words = prose(900) + (block * 4)[:2500] + prose(300) + [7, 8, 7] * 11 + prose(50) + block[:40] * 3
    assert runs(np.array(words, np.int32)) == plain_runs(words)
    assert {p for _, _, p in plain_runs(words)} >= {700, 3, 40}


def test_texts_and_summaries(spark):
    loop = "Spin the\twheel\n"
    texts = ["before " + loop * 10 + "after", "go " * 24, "go " * 23, None, "", " \x0b\n", loop * 8 + "x " * 30, "é é " * 40]
    rows = [(k, t, 5, "y") for k, t in enumerate(texts)] + [(0, texts[0], 5, "y"), (None, texts[1], 5, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, collapsed string").repartition(3)
    found = periodic_runs(docs)
    got = {r.doc_id: r for r in found.collect()}
    assert found.count() == len(rows) and len(got[None].runs) == 1
    assert got[0].collapsed == "before Spin the wheel after" and got[1].collapsed == "go" and got[2].collapsed == " ".join(["go"] * 23)
    assert [tuple(r) for r in got[6].runs] == [(0, 24, 3), (24, 30, 1)] and got[7].collapsed == "é é"
    short = {r.doc_id: r for r in run_summary(found).collect()}
    assert (short[0].n_runs, short[0].start, short[0].length, short[0].period, short[0].exponent_milli) == (1, 1, 30, 3, 10000)
    assert (short[6].n_runs, short[6].start, short[6].exponent_milli) == (2, 24, 30000)
    assert short[6].runs_sha256 == hashlib.sha256(b"0,24,3\n24,30,1\n").hexdigest()
    for k in (3, 4, 5):
        assert (short[k].n_runs, short[k].start, short[k].exponent_milli) == (0, None, None)
        assert short[k].runs_sha256 == short[k].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert run_summary(periodic_runs(docs.limit(0))).count() == 0

"""Vector search and web archives against plain versions, on rows made up for the tests."""

import hashlib

import numpy as np

from paperlane.llm.neighbors import nearest_neighbors
from paperlane.llm.warc import archive_pages, read_archives, write_archives


def test_recall_ties_and_unusable_vectors(spark):
    points = np.random.default_rng(3).normal(size=(600, 16))
    points[100:160] = points[100]  # many equal vectors
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] + [1.0] * 15), (904, [1.0])]
    rows = [(k, p.tolist()) for k, p in enumerate(points)] + odd
    got = nearest_neighbors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 20 = 0", 20).collect()
    found = {}
    for r in got:
        assert r.score == np.float64(r.score) and abs(r.score - points[r.query_id] @ points[r.vec_id]) < 1e-9
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
    hits = 0
    for q, ranked in found.items():
        near = [k for k in np.lexsort((np.arange(600), -np.round(points @ points[q], 9))) if k != q][:20]
        hits += len(set(near) & set(ranked.values()))
    assert len(found) == 30 and hits >= 0.9 * 600
    assert [found[100][k] for k in range(1, 21)] == list(range(101, 121)) or found[100][1] not in range(100, 160)


def test_queries_with_few_vectors_in_reach_are_complete(spark):
    points = np.random.default_rng(7).normal(size=(21, 16))
    got = nearest_neighbors(spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "vec_id long, embedding array<double>"), "true", 20).collect()
    assert {(r.query_id, r.vec_id) for r in got} == {(a, b) for a in range(21) for b in range(21) if a != b}
    assert sorted((r.query_id, r.rank) for r in got) == [(q, k) for q in range(21) for k in range(1, 21)]


def test_archives_round_trip(spark, tmp_path):
    same = "<p>ä" + "b" * 1200
    rows = [(1, "http://a.example/x y", same), (2, None, same), (9, "http://b.example", same), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (None, "u", same)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in archive_pages(pages).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        1: ("revisit", 9), 2: ("revisit", 9), 9: ("response", None), None: ("revisit", 9), 3: ("response", None), 4: ("response", None), 5: ("response", None)
    }
    assert all(r.payload_digest == hashlib.sha1((h or "").encode()).hexdigest() and r.payload_bytes == len((h or "").encode()) for i, _, h in rows for r in [got[i]])
    whole = read_archives(write_archives(pages, str(tmp_path)), with_payload=True).where("page_id = 9").first()
    assert whole.payload.decode() == same and whole.intact
    assert archive_pages(pages.limit(0)).count() == 0

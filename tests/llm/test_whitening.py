"""Whitened vectors against NumPy's eigenvectors, on rows made up for the test."""

import numpy as np
import pytest

from paperlane.llm.whitening import orthogonal_columns, triangular_factor, whitened

SHAPE = "vec_id long, embedding array<double>, whitened string, x int"


def against_numpy(spark, rows, most=4):
    """Compare all columns with what NumPy finds for the same whole numbers."""
    usable = [(i, np.floor(256 * np.array(v))) for i, v in rows if v and None not in v and np.isfinite(v).all()]
    length = max({len(x) for _, x in usable}, key=lambda d: sum(len(x) == d for _, x in usable))
    usable = [(i, x) for i, x in usable if len(x) == length]
    fit = np.unique([x for _, x in usable], axis=0)
    n, sums = len(fit), [int(c) for c in fit.sum(axis=0)]
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True).reshape(length, length))
    values, vectors = values[::-1], vectors[:, ::-1]
    got = whitened(spark.createDataFrame([(i, v, "other", 1) for i, v in rows], SHAPE).repartition(3), most).collect()
    kept = min(most, int((values > 1e-9 * values[0]).sum()))
    assert sorted(((r.vec_id, r.component) for r in got), key=str) == sorted(((i, k + 1) for i, _ in usable for k in range(kept)), key=str)
    texts = {(i, k): [] for i, _ in usable for k in range(kept)}
    for r in got:
        texts[r.vec_id, r.component - 1].append(r)
    signs = {}
    for i, x in usable:
        for k in range(kept):
            r = texts[i, k].pop()
            assert r.n == n and int(r.deviation) == sum((n * int(c) - s) ** 2 for c, s in zip(x, sums))
            want = (x - fit.mean(axis=0)) @ vectors[:, k] / np.sqrt(values[k])
            if abs(want) > 1e-3:
                assert signs.setdefault(k, np.sign(want * r.whitened)) == np.sign(want * r.whitened)
            assert abs(r.whitened) == pytest.approx(abs(want), abs=1e-6)
            assert r.explained == pytest.approx(values[k] / values.sum(), rel=1e-8) and r.identity_error < 1e-9


def test_components_repeats_and_unusable_vectors(spark):
    points = np.random.default_rng(1).normal(size=(300, 8)) * [9, 5, 3, 2, 1, 1, 0.5, 0.1] + 40
    rows = [(k, p.tolist()) for k, p in enumerate(points)] + [(k, points[0].tolist()) for k in range(400, 500)]
    against_numpy(spark, rows + [(3, points[3].tolist()), (600, None), (601, []), (602, [1.0] * 7 + [None]), (603, [float("inf")] + [0.0] * 7), (604, [1.0]), (605, [float("nan")] * 8)])


def test_large_entries_and_dependent_dimensions(spark):
    points = np.random.default_rng(2).normal(size=(60, 2)) * [1e9, 3e8]
    against_numpy(spark, [(k, [float(a), float(b), float(a), 7.0]) for k, (a, b) in enumerate(points.round())])


def test_nothing_varies(spark):
    assert whitened(spark.createDataFrame([(k, [1.0, 2.0], "", 0) for k in range(5)], SHAPE)).count() == 0
    assert whitened(spark.createDataFrame([(1, None, "", 0)], SHAPE)).count() == 0
    assert whitened(spark.createDataFrame([], SHAPE)).count() == 0


def test_small_eigenvalues_stay_accurate():
    # Scales from 1 to 1e-7: the scatter spans 14 decimal places.
    scales = 10.0 ** -np.arange(8)
    mixed = np.tril(np.random.default_rng(3).normal(size=(8, 8))) * 0.1 + np.eye(8)
    exact = scales[:, None] * mixed
    factor = triangular_factor(exact @ exact.T)
    columns = orthogonal_columns(factor)
    lengths = np.sort(np.linalg.norm(columns, axis=0))[::-1]
    assert lengths == pytest.approx(np.linalg.svd(exact, compute_uv=False), rel=1e-9)
    cosines = (columns / np.linalg.norm(columns, axis=0)).T @ (columns / np.linalg.norm(columns, axis=0))
    assert np.abs(cosines - np.eye(8)).max() < 1e-13

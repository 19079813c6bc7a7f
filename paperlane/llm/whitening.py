"""Whitening of embeddings: uncorrelated components of variance one.

Vectors become whole numbers first, so sums over any number of rows are exact.
Their scatter around the mean is added up by all tasks; only this matrix, whose
size depends on the number of dimensions alone, reaches the driver.  There a
Cholesky factorisation with pivoting gives a triangular factor, and rotations
of pairs of its columns (one-sided Jacobi) make them orthogonal.  The squared
lengths of the columns are then the eigenvalues, their directions the
components.  Working on the factor instead of the scatter keeps small
eigenvalues accurate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlane.llm.storage import written

#: Steps into which a unit of a vector entry is cut.
STEPS = 256
#: Larger whole numbers are not exact as floating-point numbers; such entries count as not finite.
LARGEST = 2**53
EPS = np.finfo(float).eps


def whole_numbers(vector: str) -> Column:
    """floor(256 * entry) of each entry; null if the vector is null or empty, or an entry is null or not finite."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) * STEPS < LARGEST, F.lit(False)) & ~F.isnan(c))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def triangular_factor(scatter: np.ndarray) -> np.ndarray:
    """L with L @ L.T = scatter and a column for each direction that varies, the largest pivot first."""
    size, own = len(scatter), np.diag(scatter)
    factor, rest = np.zeros((size, size)), own.copy()
    for k in range(size):
        rest[rest <= size * EPS * own] = 0  # what is left is rounding
        pivot = int(rest.argmax())
        if rest[pivot] == 0:
            return factor[:, :k]
        column = (scatter[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(rest[pivot])
        column[rest == 0] = 0
        factor[:, k] = column
        rest -= column**2
        rest[pivot] = 0
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; L @ L.T stays the same."""
    rows = np.pad(factor.T, ((0, factor.shape[1] % 2), (0, 0)))  # an even number, each column as a row
    order, half = np.arange(len(rows)), len(rows) // 2
    for _ in range(60):
        skew = 0.0
        for _ in range(len(rows) - 1):
            # Every column meets one other in each turn, and all others in a sweep.
            a, b = order[:half], order[half:][::-1]
            x, y = rows[a], rows[b]
            xx, yy, xy = (np.einsum("ij,ij->i", *p) for p in ((x, x), (y, y), (x, y)))
            lengths = np.sqrt(xx * yy)
            apart = np.abs(xy) > EPS * lengths
            skew = max(skew, float((np.abs(xy[apart]) / lengths[apart]).max(initial=0)))
            ratio = np.divide(yy - xx, 2 * xy, out=np.zeros_like(xy), where=apart)
            tangent = np.where(apart, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
            cosine = (1 / np.hypot(1, tangent))[:, None]
            rows[a], rows[b] = cosine * (x - tangent[:, None] * y), cosine * (y + tangent[:, None] * x)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if skew <= 4 * len(rows) * EPS:
            break
    return rows[: factor.shape[1]].T


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)


class Whitening:
    """Sums of a list of distinct whole-number vectors, and the components with the largest variance."""

    def __init__(self, fit: DataFrame, dims: int, most: int):
        def add(batches):
            rows, total = 0, [0] * dims
            for batch in batches:
                rows += batch.num_rows
                # Halves of 32 bits can't overflow within a batch.
                x = _matrix(batch)
                total = [t + (int(high) << 32) + int(low) for t, high, low in zip(total, (x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0))]
            yield pa.RecordBatch.from_pydict({"i": pa.array(range(dims), pa.int32()), "n": pa.array([rows] * dims), "total": pa.array(total, pa.decimal128(38))})

        found = fit.mapInArrow(add, "i int, n long, total decimal(38,0)").groupBy("i").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect()
        self.n = found[0]["n"]
        self.sums = [int(r["total"]) for r in sorted(found, key=lambda r: r["i"])]
        self.whole = np.array([s // self.n for s in self.sums])
        self.part = np.array([s % self.n / self.n for s in self.sums])
        scatter = self._scatter(fit, dims)
        columns = orthogonal_columns(triangular_factor(scatter))
        lengths = np.sqrt((columns**2).sum(axis=0))
        first = np.argsort(-lengths, kind="stable")[:most]
        deviation = lengths[first] / np.sqrt(self.n)
        self.explained = lengths[first] ** 2 / max(np.trace(scatter), EPS)
        self.to_white = columns[:, first] / lengths[first] / deviation
        self.identity_error = self._identity_error(fit)

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.part

    def _scatter(self, fit: DataFrame, dims: int) -> np.ndarray:
        def multiply(batches):
            total = np.zeros((dims, dims))
            for batch in batches:
                x = self.centred(_matrix(batch))
                total += x.T @ x
            yield pa.RecordBatch.from_pydict({"i": pa.array(range(dims), pa.int32()), "row": pa.array(list(total), pa.list_(pa.float64()))})

        def add(batches):
            rows: dict[int, np.ndarray] = {}
            for batch in batches:
                for i, row in zip(batch["i"].to_pylist(), batch["row"]):
                    rows[i] = rows.get(i, 0) + row.values.to_numpy()
            yield pa.RecordBatch.from_pydict({"i": pa.array(rows, pa.int32()), "row": pa.array(list(rows.values()), pa.list_(pa.float64()))})

        shape = "i int, row array<double>"
        rows = fit.mapInArrow(multiply, shape).repartition("i").mapInArrow(add, shape).collect()
        return np.array([r["row"] for r in sorted(rows, key=lambda r: r["i"])])

    def _identity_error(self, fit: DataFrame) -> float | None:
        """How far the covariance of the whitened list is from the identity, at its worst entry."""
        kept = range(self.to_white.shape[1])
        if not kept:
            return None

        def whiten(batches):
            for batch in batches:
                white = self.centred(_matrix(batch)) @ self.to_white
                yield pa.RecordBatch.from_pydict({f"w{k}": white[:, k] for k in kept})

        gaps = [F.abs(F.covar_pop(f"w{a}", f"w{b}") - float(a == b)) for a in kept for b in kept if a <= b]
        return max(fit.mapInArrow(whiten, ", ".join(f"w{k} double" for k in kept)).agg(*gaps).first())


def whitened(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Project ``vectors`` (vec_id, embedding) on their components of largest variance, each scaled to variance one.

    Entries are rounded down to steps of 1/256, and every distinct vector
    counts once in the fit.  Returns for each row and component: vec_id,
    component (from 1, by falling variance), n (distinct vectors), deviation
    (squared distance of n times the vector from the sum of all, exact),
    whitened, explained (share of the whole variance) and identity_error (the
    same for all rows).

    Left out are vectors that are null or empty or hold null or non-finite
    entries, and those of another length than most (of the greatest, if
    lengths are equally frequent).  Repeated rows and rows without vec_id each
    get their results.  Directions without variance are no components, so equal vectors
    alone give no rows.
    """
    rows = vectors.select("vec_id", whole_numbers("embedding").alias("x")).where("x is not null")
    fit = written(rows.select("x").distinct(), "fit-list")
    size = fit.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    shape = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if size is None:
        return vectors.sparkSession.createDataFrame([], shape)
    dims = size["dims"]
    model = Whitening(fit.where(F.size("x") == dims), dims, components)
    kept = model.to_white.shape[1]

    def project(batches):
        for batch in batches:
            x = _matrix(batch)
            if not len(x):
                continue
            n, sums = model.n, np.array(model.sums, object)
            if dims * (2 * n * (int(np.abs(x).max()) + max(map(abs, model.sums)) // n + 1)) ** 2 < 2**63:
                sums = sums.astype(np.int64)
            else:
                x = x.astype(object)
            gap = n * x - sums
            deviation = [d if d < 10**38 else None for d in (gap * gap).sum(axis=1).tolist()]
            white = model.centred(_matrix(batch)) @ model.to_white
            each = np.repeat(np.arange(len(x)), kept)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch["vec_id"].take(pa.array(each)),
                "component": np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x)),
                "n": np.full(len(each), n),
                "deviation": pa.array(deviation, pa.decimal128(38)).take(pa.array(each)),
                "whitened": white.ravel(),
                "explained": np.tile(model.explained, len(x)),
                "identity_error": np.full(len(each), model.identity_error, float),
            })

    return rows.where(F.size("x") == dims).mapInArrow(project, shape)

"""Counts in tables of a fixed size, added up over all tasks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PARTS = 64


def counted(rows: DataFrame, size: int, add: Callable[[np.ndarray, pa.RecordBatch], None]) -> np.ndarray:
    """Let ``add`` count each Arrow batch into a table of ``size`` numbers; returns the sum of all tasks' tables.

    ``size`` must be a multiple of 64.  Tables travel in parts, in the
    narrowest type that holds them, and each part is summed as a stream.
    """
    width = size // PARTS

    def count(batches):
        table = np.zeros(size, np.int64)
        for batch in batches:
            add(table, batch)
        parts = [x.astype(np.min_scalar_type(int(x.max()))).tobytes() for x in table.reshape(PARTS, width)]
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(PARTS), pa.int32()), "counts": pa.array(parts, pa.binary())})

    def total(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, held in zip(batch["part"].to_pylist(), batch["counts"]):
                raw = held.as_buffer()
                sums[part] = sums.get(part, 0) + np.frombuffer(raw, f"u{len(raw) // width}").astype(np.int64)
        yield pa.RecordBatch.from_pydict({"part": pa.array(sums, pa.int32()), "counts": pa.array([x.tobytes() for x in sums.values()], pa.binary())})

    shape = "part int, counts binary"
    out = np.zeros(size, np.int64)
    for part, held in rows.mapInArrow(count, shape).repartition(PARTS, "part").mapInArrow(total, shape).collect():
        out[part * width : (part + 1) * width] = np.frombuffer(held, np.int64)
    return out

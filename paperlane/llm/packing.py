"""Harmonic packing of documents into training sequences of a fixed length.

Each document is cut into pieces whose lengths are the capacity divided by a
whole number, or short lengths of which many fit.  All pieces of one length form
a class, and a sequence of that class takes a fixed number of them, so a
piece's sequence and place follow from its number within the class: workers
only need to know how many pieces came before theirs.  The few pieces that are
left over in each class (fewer than one sequence holds) are placed first-fit
together.
"""

from __future__ import annotations

import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlane.llm.bytetext import slices
from paperlane.llm.storage import written
from paperlane.llm.wordbpe import word_bpe

CAPACITY = 2048
#: Classes are capacity / 1 ... capacity / PARTS, and every length below the last of these.
PARTS = 32
END_ID = 1


@lru_cache(maxsize=8)
def classes(capacity: int) -> tuple[int, ...]:
    """Piece lengths, longest first."""
    exact = {capacity // k for k in range(1, min(PARTS, capacity) + 1)}
    return tuple(sorted(exact | set(range(1, min(exact))), reverse=True))


@lru_cache(maxsize=8)
def cuts(capacity: int) -> tuple[tuple[int, ...], ...]:
    """For each rest of up to one capacity the fewest pieces that make it up; among these, those that fill sequences best."""
    best: list[tuple[int, int, tuple[int, ...]]] = [(0, 0, ())]
    for rest in range(1, capacity + 1):
        best.append(min((best[rest - c][0] + 1, best[rest - c][1] + capacity % c, (c, *best[rest - c][2])) for c in classes(capacity) if c <= rest))
    return tuple(x[2] for x in best)


def left_over(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """(length, number, sequence, offset) of the pieces after the last full sequence of their class, first-fit."""
    free: list[int] = []
    out = []
    for length in sorted(counts, reverse=True):
        fit = capacity // length
        for number in range(counts[length] // fit * fit, counts[length]):
            at = next((k for k, room in enumerate(free) if room >= length), len(free))
            if at == len(free):
                free.append(capacity)
            out.append((length, number, at, capacity - free[at]))
            free[at] -= length
    return out


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack all texts of ``docs`` (doc_id, text) into sequences of at most ``capacity`` ids.

    ``tokenizer`` is the path of a word-end BPE file that every worker can
    read.  A document is its text's ids and the end id 1; a null or empty text
    is the end id alone.  Returns one row per piece: doc_id, start (the
    document's ids before it), length, ids_crc32 (of the ids as little-endian
    32-bit numbers), doc_tokens, sequence_id and offset (its place there).
    Offsets have no gaps.  Repeated rows are packed like any others; a null
    doc_id is carried along, and other columns are ignored.
    """

    def cut(batches):
        encoder, ways, nth = word_bpe(tokenizer), cuts(capacity), Counter()
        part = TaskContext.get().partitionId()
        for batch in batches:
            for rows, data, offsets in slices(batch, "text"):
                ids, sizes = encoder.encode(data, offsets)
                out = []
                for row, own in enumerate(np.split(ids, np.cumsum(sizes)[:-1])):
                    own = np.append(own, END_ID).astype("<u4")
                    held, start = memoryview(own.tobytes()), 0
                    for length in [capacity] * (len(own) // capacity) + [*ways[len(own) % capacity]]:
                        out.append((row, start, length, zlib.crc32(held[4 * start : 4 * (start + length)]), len(own), nth[length]))
                        start += length
                        nth[length] += 1
                columns = np.array(out, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"].take(pa.array(columns[0])), *map(pa.array, columns[1:]), pa.array(np.full(len(out), part))],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "nth", "part"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = written(
        docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, nth long, part long"), "pieces"
    )
    counted = written(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece_counts")
    before = counted.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).drop("n")
    # One count for each class, of which there are fewer than 2 * PARTS + capacity / PARTS.
    totals = {r["length"]: r["n"] for r in counted.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    rest = docs.sparkSession.createDataFrame(left_over(totals, capacity), "length long, number long, bin long, place long")
    kinds = classes(capacity)
    code = F.element_at(F.create_map(*[F.lit(x) for k, c in enumerate(kinds) for x in (c, k + 1)]), F.col("length").cast("int"))
    fit = F.expr(f"{capacity} div length")
    return (
        pieces.join(before, ["length", "part"]).withColumn("number", F.col("before") + F.col("nth")).join(F.broadcast(rest), ["length", "number"], "left")
        .select(
            "doc_id", "start", "length", "ids_crc32", "doc_tokens",
            (F.coalesce("bin", F.floor(F.col("number") / fit)) * (len(kinds) + 1) + F.when(F.col("bin").isNull(), code).otherwise(0)).cast("long").alias("sequence_id"),
            F.coalesce("place", F.col("number") % fit * F.col("length")).cast("long").alias("offset"),
        )
    )

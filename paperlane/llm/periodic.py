"""Periodic runs: stretches in which a text repeats the same words over and over.

A run is a stretch of consecutive words that equals itself moved by its period,
is at least three periods and 24 words long, and that no neighbouring word
extends.  Every word of a run therefore occurs three times in it or more.
Words that are rarer than that can't be in a run, so they cut the text into
segments; within a segment more words may be too rare, which cuts it again,
until nothing changes.  Ordinary prose is gone by then.  Only what is left is
compared with itself moved by every lag at which a long enough block follows
itself.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlane.llm.bytetext import slices

#: Words and periods that a run has at least.
SHORTEST = 24
TURNS = 3
#: Parts of about a million bytes that end with a word's last byte; a long text is never held as a list of all its words.
PARTS = re.compile(rb"(?s).{1,1000000}[^\x20\x09-\x0D]*")
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def numbered(raw: bytes) -> tuple[np.ndarray, list[bytes]]:
    """(each word's number, the words by number); white space is 0x20 and 0x09-0x0D."""
    known: defaultdict[bytes, int] = defaultdict(count().__next__)
    parts = [np.fromiter(map(known.__getitem__, part[0].split()), np.int32) for part in PARTS.finditer(raw)]
    return np.concatenate(parts) if parts else np.zeros(0, np.int32), list(known)


def _stretches(holds: np.ndarray, shortest: int) -> list[tuple[int, int]]:
    """(first, end) of each stretch of true values that is long enough."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], holds, [False]]).astype(np.int8))).reshape(-1, 2)
    return edges[edges[:, 1] - edges[:, 0] >= shortest].tolist()


def segments(words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(start, words) of the longest stretches in which every word occurs three times or more."""
    waiting = [(0, words)] if len(words) >= SHORTEST else []
    while waiting:
        start, own = waiting.pop()
        frequent = np.bincount(own)[own] >= TURNS
        if frequent.all():
            yield start, own
        else:
            # Numbers are made dense again, so that a short segment has a short table of counts.
            waiting += [(start + a, np.unique(own[a:b], return_inverse=True)[1]) for a, b in _stretches(frequent, SHORTEST)]


def lags(words: np.ndarray) -> list[int]:
    """All periods that a run in ``words`` can have, and few others.

    A block of at least one period recurs within a run exactly one period
    later, never sooner.  So for blocks of 1, 2, 4, ... words the distance to
    the last equal block is enough, if it lies between half a block and one.
    """
    found: set[int] = set()
    names, size = words.astype(np.int64), 1
    while TURNS * (size // 2 + 1) <= len(words):
        order = np.argsort(names, kind="stable")
        gaps = np.diff(order)[np.diff(names[order]) == 0]
        if not len(gaps):
            break
        found.update(np.unique(gaps[(gaps > size // 2) & (gaps <= size)]).tolist())
        names = np.unique(names[:-size] * (names.max() + 1) + names[size:], return_inverse=True)[1]
        size *= 2
    return sorted(found)


def runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and period."""
    found = []
    for start, own in segments(words):
        for lag in lags(own):
            for a, b in _stretches(own[lag:] == own[:-lag], max(SHORTEST, TURNS * lag) - lag):
                block = own[a : a + lag]
                if not any(lag % d == 0 and (block[d:] == block[:-d]).all() for d in range(1, lag // 2 + 1)):
                    found.append((start + a, b - a + lag, lag))
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find all runs of each whole text of ``docs`` (doc_id, text), and the text without their repetitions.

    Returns doc_id, n_words, runs (start, length and period in words, numbered
    from 0; by start, then period) and collapsed: the words, joined by one
    space, without those that stand in a run after its first period.  A null
    text is empty; repeated rows and rows without doc_id each get a result.
    """

    def find(batches):
        for batch in batches:
            for rows, data, offsets in slices(batch, "text"):
                sizes, found, left = [], [], []
                for a, b in zip(offsets, offsets[1:]):
                    words, names = numbered(data[a:b].tobytes())
                    own = runs(words)
                    kept = np.ones(len(words), bool)
                    for start, length, period in own:
                        kept[start + period : start + length] = False
                    sizes.append(len(words))
                    found.append([{"start": s, "length": n, "period": p} for s, n, p in own])
                    left.append(b" ".join(map(names.__getitem__, words[kept])))
                one = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
                yield pa.RecordBatch.from_pydict({"doc_id": rows["doc_id"], "n_words": pa.array(sizes, pa.int64()), "runs": pa.array(found, pa.list_(one)), "collapsed": pa.array(left, pa.binary()).view(pa.string())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, n_words long, runs {RUNS}, collapsed string")


def run_summary(found: DataFrame) -> DataFrame:
    """One short row per document of ``periodic_runs``, to compare results by.

    start, length, period and exponent_milli are those of the run with the
    most periods (ties: the first, then the shortest period); null without
    runs.  runs_sha256 covers a line ``start,length,period`` for every run,
    collapsed_sha256 the text that is left.
    """
    more = lambda best, r: best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"])
    best = F.reduce("runs", F.lit(None).cast(RUNS[6:-1]), lambda best, r: F.when(more(best, r), r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")
    ).select("doc_id", "n_runs", "best.*", F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")

"""Benchmark passages in training documents, found by spaced seeds.

A spaced seed is a mask over consecutive words; its hash ignores the masked-out
places, so it still matches where those words were replaced.  The seeds of all
benchmark items are joined with those of the documents.  Around each hit the item
is laid beside the document word by word, and the places that agree within
mostly equal stretches are counted.  A document that holds enough of an item,
or a long excerpt of it, is contaminated.

Benchmark seeds go to every task in portions of bounded size; a larger
benchmark takes more passes over the documents.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlane.llm.bytetext import _STEPS, SPACE, hashes_at, mix, slices, word_starts
from paperlane.llm.storage import written

#: Places that count (1) and places that may differ (0).
MASKS = ("1101100111", "1110010111", "1011110011")
#: Items of fewer words than LONG have masks of their own.  They match wherever one word, or two of eight, were replaced.
LONG = 15
SHORT_MASKS = ("11111", "101111", "110111", "111011", "111101", "1100111", "11010011", "11100011")
SHORTEST_MASKS = ("1111", "10111", "11011", "11101")
#: Items of fewer words are no evidence of a leak.
LEAST_WORDS = 5
#: Part of an item's words that a document must hold.
COVERED = 0.6
#: Words of one excerpt that are a leak, however long the item is.
EXCERPT = 20
#: Words count as held within stretches of this many words of which so many agree.
STRETCH, EQUAL = 8, 6
#: Words added or lost at once that a stretch without a seed of its own can follow.
SLACK = 2
#: Benchmark words in one pass over the documents at most.
PORTION_WORDS = 2_000_000
_ASCII_MARKS = np.isin(np.arange(256), list(string.punctuation.encode()))


def _marks(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text are punctuation: ASCII marks, and the dashes, quotes and dots from U+2010 to U+203F, « and »."""
    marks = _ASCII_MARKS[data]
    if len(data) > 2:
        wide = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80) & (data[2:] >= 0x90))
        marks[wide] = marks[wide + 1] = marks[wide + 2] = True
    if len(data) > 1:
        quotes = np.flatnonzero((data[:-1] == 0xC2) & ((data[1:] == 0xAB) | (data[1:] == 0xBB)))
        marks[quotes] = marks[quotes + 1] = True
    return marks


def bare_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word without punctuation at its edges, number of words of each text); words of punctuation only stay."""
    begins, counts = word_starts(data, offsets)
    if not len(begins):
        return hashes_at(data, begins), counts
    core = ~(SPACE[data] | _marks(data))
    at = np.flatnonzero(core)
    ends = np.append(begins[1:], len(data))
    before = np.concatenate([[0], np.cumsum(core)])
    first, last = before[begins], before[ends]
    some = last > first
    # Marks between the first and the last other byte of a word belong to it.
    inside = np.zeros(len(data) + 1, np.int8)
    inside[at[first[some]]] += 1
    inside[at[last[some] - 1] + 1] -= 1
    keep = np.cumsum(inside[:-1], dtype=np.int8) > 0
    keep[begins[0] :] |= np.repeat(~some, ends - begins)
    begins[some] = at[first[some]]
    return hashes_at(np.where(keep, data, np.uint8(0x20)), begins), counts


def masks_for(n_words: int) -> tuple[str, ...]:
    """The masks that seed an item of so many words."""
    return MASKS if n_words >= LONG else SHORT_MASKS if n_words > LEAST_WORDS else SHORTEST_MASKS


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the mask at every place where it fits."""
    fits = max(0, len(words) - len(mask) + 1)
    out = np.full(fits, len(mask), np.uint64)
    for k, counts in enumerate(mask):
        if counts == "1":
            out += words[k : k + fits] * _STEPS[k]
    return mix(out)


def held_places(own: np.ndarray, item: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Which words of ``item`` stand in ``own`` when laid beside it at about any of these places."""
    held = np.zeros(len(item), bool)
    width = min(STRETCH, len(item))
    for shift in np.unique(shifts[:, None] + np.arange(-SLACK, SLACK + 1)):
        if shift <= -len(item) or shift >= len(own):
            continue
        first, last = max(0, -shift), min(len(item), len(own) - shift)
        same = np.zeros(len(item), bool)
        same[first:last] = own[first + shift : last + shift] == item[first:last]
        sums = np.concatenate([[0], np.cumsum(same)])
        dense = sums[width:] - sums[:-width] >= width * EQUAL / STRETCH
        near = np.concatenate([[0], np.cumsum(np.concatenate([dense, np.zeros(width, bool)]))])
        held |= same & (near[1 : len(item) + 1] - near[np.maximum(0, np.arange(len(item)) - width + 1)] > 0)
    return held


def longest_excerpt(own: np.ndarray, item: np.ndarray, shifts: np.ndarray) -> int:
    """Most words of ``item`` that stand in one piece of ``own``, with few others in between."""
    shifts = np.unique(shifts)
    most = 0
    for near in np.split(shifts, np.flatnonzero(np.diff(shifts) > 2 * SLACK) + 1):
        places = np.flatnonzero(held_places(own, item, near))
        pieces = np.split(places, np.flatnonzero(np.diff(places) > STRETCH - EQUAL + 1) + 1)
        most = max(most, *map(len, pieces))
    return most


class Seeds:
    """The seeds of benchmark items, sorted by hash."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.items = items
        self.masks = sorted({m for _, words in items for m in masks_for(len(words))})
        self.tables = []
        for mask in self.masks:
            rows = [(k, s) for k, (_, words) in enumerate(items) if mask in masks_for(len(words)) for s in [_seeds(words, mask)] if len(s)]
            hashes = np.concatenate([s for _, s in rows])
            item = np.repeat([k for k, _ in rows], [len(s) for _, s in rows])
            place = np.concatenate([np.arange(len(s)) for _, s in rows])
            order = np.argsort(hashes, kind="stable")
            self.tables.append((hashes[order], item[order], place[order]))

    def hits(self, words: np.ndarray) -> np.ndarray:
        """Distinct (place of the item's start among the words, item) of all seeds found."""
        found = []
        for mask, (hashes, item, place) in zip(self.masks, self.tables):
            own = _seeds(words, mask)
            low = np.searchsorted(hashes, own)
            at = np.flatnonzero(hashes[np.minimum(low, len(hashes) - 1)] == own)
            low, high = low[at], np.searchsorted(hashes, own[at], "right")
            each = np.repeat(low - np.concatenate([[0], np.cumsum(high - low)[:-1]]), high - low) + np.arange((high - low).sum())
            found.append(np.stack([np.repeat(at, high - low) - place[each], item[each]], axis=1))
        return np.unique(np.concatenate(found), axis=0)


def contaminated(docs: DataFrame, benchmark: DataFrame, covered: float = COVERED) -> DataFrame:
    """The documents of ``docs`` (doc_id, text) that hold items of ``benchmark`` (item_id, text).

    Returns one row per document and item: doc_id, item_id, item_words,
    held_words and first_word, the place in the document where the item would
    start.  An item is held if ``covered`` of its words are, in order, with
    words replaced, added or lost in between, or if EXCERPT of its words stand
    in one piece.  Letter case
    and punctuation at the edges of words don't matter.
    Items of fewer than five words, null texts and null item ids take no part;
    of equal items only the smallest item_id is named.  A document that is
    listed twice is reported twice.
    """
    spark = docs.sparkSession

    def count(batches):
        for batch in batches:
            for rows, data, offsets in slices(batch, "text"):
                hashes, sizes = bare_words(data, offsets)
                own = [x.view(np.int64) for x in np.split(hashes, np.cumsum(sizes)[:-1])]
                yield pa.RecordBatch.from_pydict({"item_id": rows["item_id"], "words": pa.array(own, pa.list_(pa.int64()))})

    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long"), "text").mapInArrow(count, "item_id long, words array<long>")
    items = written(items.where(F.size("words") >= LEAST_WORDS).groupBy("words").agg(F.min("item_id").alias("item_id")), "benchmark")
    total = items.agg(F.coalesce(F.sum(F.size("words")), F.lit(0))).first()[0]
    portions = -(-total // PORTION_WORDS)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id long, item_words long, held_words long, first_word long"
    out = spark.createDataFrame([], schema)
    for portion in range(portions):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(portions)) == portion).orderBy("item_id").toArrow()
        if own.num_rows:
            seeds = spark.sparkContext.broadcast(Seeds([(k, w.values.to_numpy().view(np.uint64)) for k, w in zip(own["item_id"].to_pylist(), own["words"])]))
            out = out.unionByName(docs.select("doc_id", "text").mapInArrow(_scan(seeds, covered), schema))
    return out


def _scan(seeds, covered: float):
    def scan(batches):
        known = seeds.value
        for batch in batches:
            for rows, data, offsets in slices(batch, "text"):
                words, sizes = bare_words(data, offsets)
                ends = np.cumsum(sizes)
                # Seeds run over the whole slice; a hit belongs to the text in which its item mostly lies, which the check decides.
                hits = known.hits(words)
                if not len(hits):
                    continue
                pairs: dict[tuple[int, int], list[int]] = {}
                for start, item in hits.tolist():
                    last = start + len(known.items[item][1]) - 1
                    for row in range(int(np.searchsorted(ends, max(start, 0), "right")), min(int(np.searchsorted(ends, last, "right")), len(ends) - 1) + 1):
                        pairs.setdefault((row, item), []).append(start - int(ends[row] - sizes[row]))
                out = []
                for (row, item), shifts in pairs.items():
                    item_id, wanted = known.items[item]
                    own = words[ends[row] - sizes[row] : ends[row]]
                    held = int(held_places(own, wanted, np.array(shifts)).sum())
                    if held >= covered * len(wanted) or held >= EXCERPT and longest_excerpt(own, wanted, np.array(shifts)) >= EXCERPT:
                        out.append((row, item_id, len(wanted), held, max(0, min(shifts))))
                if out:
                    row, *columns = zip(*out)
                    yield pa.RecordBatch.from_arrays([rows["doc_id"].take(pa.array(row)), *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", "item_id", "item_words", "held_words", "first_word"])

    return scan

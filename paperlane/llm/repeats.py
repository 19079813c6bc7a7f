"""Removal of passages that stand in an earlier document, by sorting suffixes.

A byte goes if a string of SPAN bytes around it also starts in a document with a
smaller doc_id.  To find such strings without sorting every suffix of the corpus:

1. Texts are put into blocks.  Each string of SPAN bytes names an anchor, the
   GRAM bytes within it that have the smallest hash, so equal strings name equal
   anchors.  About one place in fourteen is an anchor.
2. The strings that name one anchor form a passage.  A passage that an earlier
   document holds as well is settled by its hash, and an anchor that stands in
   no other passage can't be part of a match.  What is left, mostly the edges of
   repeated text, is gathered by anchor.
3. These suffixes are sorted as deep-shallow sorting does: by multikey quicksort
   up to a shallow depth, and what still agrees there by blind tries, which look
   only at the bytes where suffixes part.  Each class of equal strings keeps its
   smallest doc_id.  The strings around an anchor of very many passages are
   spread over tasks by their hash instead, so no task holds all of them.
4. Each block learns which of its strings stand in an earlier document.

A passage in very many documents is one row for each block that holds it, not
for each document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlane.llm.bytetext import BYTE_VALUES, mix, powers, slices
from paperlane.llm.storage import written

SPAN = 50
GRAM = 24
#: Depth in bytes up to which suffixes are sorted by multikey quicksort.
SHALLOW = 16
#: Bytes of passages that are sorted at once.
SORTED_BYTES = 3_000_000
#: Passages of one anchor that are sorted in one task at most.
SORTED_PASSAGES = 20_000


class Block:
    """Texts of one block with the anchors of their strings."""

    def __init__(self, docs: np.ndarray, offsets: np.ndarray, data: np.ndarray):
        self.docs, self.offsets, self.data = docs, offsets, data
        windows = np.maximum(np.diff(offsets) - SPAN + 1, 0)
        self.anchors = self.low = self.high = self.row = np.zeros(0, np.int64)
        self.gram = self.passage = np.zeros(0, np.uint64)
        if not windows.sum():
            return
        up, down = powers(len(data) + 1)
        self._sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_VALUES[data] * up[: len(data)])])
        self._down = down
        at = np.arange(len(data) - GRAM + 1)
        grams = self._hash(at, at + GRAM)
        # The smallest hash in each window, the first of equals: hash above, place below.
        least, wide, want = (grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64), 1, SPAN - GRAM + 1
        while wide * 2 <= want:
            least, wide = np.minimum(least[:-wide], least[wide:]), wide * 2
        least = np.minimum(least[: len(least) - (want - wide)], least[want - wide :])
        starts = np.arange(windows.sum()) + np.repeat(offsets[:-1] - np.cumsum(windows) + windows, windows)
        anchor = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        last = np.append(first[1:], len(anchor)) - 1
        self.anchors, self.low, self.high = anchor[first], starts[first], starts[last]
        self.row = np.searchsorted(offsets, self.low, "right") - 1
        self.gram = grams[self.anchors]
        self.passage = mix(self._hash(self.low, self.high + SPAN) + (self.high - self.low).astype(np.uint64))

    def _hash(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[first]) * self._down[first])

    def earliest(self, keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(distinct keys, place of one with the smallest doc_id, number of each key)."""
        order = np.lexsort((self.docs[rows], keys))
        new = np.concatenate([[True], keys[order][1:] != keys[order][:-1]]) if len(keys) else np.zeros(0, bool)
        number = np.empty(len(keys), np.int64)
        number[order] = np.cumsum(new) - 1
        return keys[order][new], order[new], number


def equal_strings(text: np.ndarray, starts: np.ndarray, length: int = SPAN) -> np.ndarray:
    """A number for each start; equal for equal strings of ``length`` bytes, which must lie within ``text``."""
    held = np.ascontiguousarray(np.concatenate([text, np.zeros(8, np.uint8)]))
    words = np.ndarray(len(text), ">u8", held.data, strides=(1,))  # eight bytes from every place
    group = np.zeros(len(starts), np.int64)
    open_ = np.arange(len(starts))

    def split(keys: list[np.ndarray]) -> np.ndarray:
        """Number the open strings anew by these keys and leave open those that aren't alone."""
        nonlocal group
        order = np.lexsort(keys)
        new = np.zeros(len(order), bool)
        new[:1] = True
        for key in keys:
            new[1:] |= key[order][1:] != key[order][:-1]
        number = np.cumsum(new)
        group[open_[order]] = group.max() + number
        return open_[order][np.bincount(number)[number] > 1]

    for depth in range(0, min(SHALLOW, length), 8):
        if len(open_):
            open_ = split([words[starts[open_] + depth].astype(np.uint64), group[open_]])
    while len(open_):
        # One string of each group is the trie's spine; the others leave it where they first differ.
        first = np.concatenate([[True], group[open_][1:] != group[open_][:-1]])
        spine = open_[first][np.cumsum(first) - 1]
        depth = np.full(len(open_), length)
        for at in [*range(SHALLOW, length - 7, 8), length - 8][::-1]:
            apart = words[starts[open_] + at].astype(np.uint64) ^ words[starts[spine] + at].astype(np.uint64)
            differs = np.flatnonzero(apart)
            bits = np.frexp(apart[differs].astype(float))[1]
            # Rounding up to the next power can only name the bit before a byte's first, so test that byte.
            place = at + (64 - np.minimum(bits, 64)) // 8
            same = text[starts[open_[differs]] + place] == text[starts[spine[differs]] + place]
            depth[differs] = place + same
        apart = depth < length
        open_, depth = open_[apart], depth[apart]
        if len(open_):
            open_ = split([text[starts[open_] + depth], depth, group[open_]])
    return group


def _earlier(rows: pa.Table) -> pa.RecordBatch:
    """For each passage, the strings (as bits, from its start) that a smaller doc_id holds too."""
    held = rows["bytes"].combine_chunks()
    offsets = np.frombuffer(held.buffers()[1], np.int32)[held.offset : held.offset + len(held) + 1].astype(np.int64)
    text, docs = np.frombuffer(held.buffers()[2], np.uint8), rows["doc_id"].to_numpy()
    windows = np.diff(offsets) - SPAN + 1
    row = np.repeat(np.arange(len(docs)), windows)
    place = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    group = equal_strings(text, offsets[row] + place)
    order = np.argsort(group, kind="stable")
    first = np.flatnonzero(np.concatenate([[True], group[order][1:] != group[order][:-1]]))
    least = np.repeat(np.minimum.reduceat(docs[row[order]], first), np.diff(np.append(first, len(order))))
    earlier = np.zeros(len(row), np.uint64)
    earlier[order] = (least < docs[row[order]]).astype(np.uint64)
    bits = np.add.reduceat(earlier << place.astype(np.uint64), np.cumsum(windows) - windows).view(np.int64)
    found = np.flatnonzero(bits)
    return pa.RecordBatch.from_pydict({"block": rows["block"].to_numpy()[found], "passage": rows["passage"].to_numpy()[found], "bits": bits[found]})


def _sorted_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare passages anchor by anchor; rows come sorted by anchor."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) > SORTED_BYTES:
            rows = pa.Table.from_batches(held)
            grams = rows["gram"].to_numpy()
            cut = int(np.searchsorted(grams, grams[-1]))  # the last anchor may go on
            if cut:
                yield _earlier(rows.slice(0, cut).combine_chunks())
                held = rows.slice(cut).combine_chunks().to_batches()
    if held and (rows := pa.Table.from_batches(held)).num_rows:
        yield _earlier(rows)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Block, pa.RecordBatch]]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1)
            data = np.frombuffer(zstandard.decompress(row["data"][0].as_py()), np.uint8)
            yield row["block"][0].as_py(), Block(row["docs"][0].values.to_numpy(), row["offsets"][0].values.to_numpy(), data), row


def remove_repeats(docs: DataFrame, with_text: bool = False, carried: Sequence[str] = ()) -> DataFrame:
    """Remove from each text of ``docs`` (doc_id, text) what stands in a document with a smaller doc_id.

    Texts are judged as UTF-8 bytes and as given, not as left after removal.
    Returns per row doc_id, n_bytes, n_removed, n_spans (runs of removed bytes)
    and kept_sha256; with ``with_text`` also kept, the text that is left, where a
    character stays unless all its bytes go, and the columns ``carried``.  A null text is empty.  Rows that
    share a doc_id take nothing from each other.  A row without doc_id loses
    nothing and takes nothing from others.
    """

    def gather(batches):
        for batch in batches:
            for rows, data, offsets in slices(batch, "text"):
                yield pa.RecordBatch.from_pydict({
                    "docs": pa.array([rows["doc_id"].to_numpy()], pa.list_(pa.int64())), "offsets": pa.array([offsets], pa.list_(pa.int64())),
                    "data": pa.array([zstandard.compress(data.tobytes(), 1)], pa.binary()),
                    "rest": pa.ListArray.from_arrays(pa.array([0, rows.num_rows], pa.int32()), pa.StructArray.from_arrays(rows["rest"].flatten(), fields=list(rows["rest"].type))),
                })

    def anchors(batches):
        for number, block, _ in _blocks(batches):
            if len(block.gram):
                distinct, first, _ = block.earliest(block.passage, block.row)
                yield pa.RecordBatch.from_pydict({
                    "gram": (block.gram[first] >> np.uint64(24)).view(np.int64), "passage": distinct.view(np.int64),
                    "doc_id": block.docs[block.row[first]], "block": np.full(len(distinct), number),
                })

    def passages(batches):
        for number, block, row in _blocks(batches):
            unsure = row["unsure"][0].values.to_numpy().view(np.uint64)
            if len(unsure):
                distinct, first, _ = block.earliest(block.passage, block.row)
                own = first[np.searchsorted(distinct, unsure)]
                sizes = block.high[own] + SPAN - block.low[own]
                ends = np.cumsum(sizes)
                text = block.data[np.arange(ends[-1]) + np.repeat(block.low[own] - ends + sizes, sizes)]
                held = pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer(np.concatenate([[0], ends]).astype(np.int32)), pa.py_buffer(text)])
                yield pa.RecordBatch.from_pydict({
                    "gram": (block.gram[own] >> np.uint64(24)).view(np.int64), "block": np.full(len(own), number), "passage": unsure.view(np.int64),
                    "doc_id": block.docs[block.row[own]], "bytes": held,
                })

    def strings(batches):
        for number, block, row in _blocks(batches):
            often = row["often"][0].values.to_numpy().view(np.uint64)
            distinct, first, _ = block.earliest(block.passage, block.row)
            for k in range(0, len(often), 10_000):
                passage = often[k : k + 10_000]
                own = first[np.searchsorted(distinct, passage)]
                each = block.high[own] - block.low[own] + 1
                place = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
                start = np.repeat(block.low[own], each) + place
                yield pa.RecordBatch.from_pydict({
                    "string": block._hash(start, start + SPAN).view(np.int64), "block": np.full(len(start), number), "passage": np.repeat(passage, each).view(np.int64),
                    "place": place.astype(np.int32), "doc_id": np.repeat(block.docs[block.row[own]], each),
                })

    def clean(batches):
        for _, block, row in _blocks(batches):
            gone = np.zeros(len(block.data) + 1, np.int32)
            if len(block.passage):
                distinct, first, number_of = block.earliest(block.passage, block.row)
                bits = np.zeros(len(distinct), np.uint64)
                if row["earlier"][0].is_valid:
                    bits[np.searchsorted(distinct, row["earlier"][0].values.to_numpy().view(np.uint64))] = np.uint64(2**64 - 1)
                if row["found"][0].is_valid:
                    found = row["found"][0].values
                    bits[np.searchsorted(distinct, found.field("passage").to_numpy().view(np.uint64))] = found.field("bits").to_numpy().view(np.uint64)
                # A later document of the block with the same passage loses all of it.
                later = block.docs[block.row] > block.docs[block.row[first]][number_of]
                own = np.where(later, np.uint64(2**64 - 1), bits[number_of])
                for k in range(SPAN - GRAM + 1):
                    at = block.low[((own >> np.uint64(k)) & np.uint64(1) == 1) & (block.low + k <= block.high)] + k
                    np.add.at(gone, at, 1)
                    np.add.at(gone, at + SPAN, -1)
            gone = np.cumsum(gone[:-1]) > 0
            out = []
            for a, b in zip(block.offsets[:-1], block.offsets[1:]):
                own, cut = block.data[a:b], gone[a:b]
                spans = int(np.count_nonzero(cut[1:] & ~cut[:-1]) + cut[:1].sum())
                text = None
                if with_text:
                    lead = np.flatnonzero((own & 0xC0) != 0x80)
                    whole = np.repeat(np.logical_and.reduceat(cut, lead), np.diff(np.append(lead, len(own)))) if len(lead) else cut
                    text = own[~whole].tobytes().decode("utf-8", "replace")
                out.append((b - a, int(cut.sum()), spans, hashlib.sha256(own[~cut].tobytes()).hexdigest(), text))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays([pa.array(block.docs), *columns, *row["rest"][0].values.flatten()[1:]], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept", *carried])

    held = docs.select(F.col("doc_id").cast("long"), "text", F.struct("doc_id", *carried).alias("rest"))
    kind = held.schema["rest"].dataType.simpleString()
    whole = held.where("doc_id is not null").mapInArrow(gather, f"docs array<long>, offsets array<long>, data binary, rest array<{kind}>")
    whole = written(whole.select(F.monotonically_increasing_id().alias("block"), "*"), "blocks")
    blocks = whole.drop("rest")
    known = blocks.mapInArrow(anchors, "gram long, passage long, doc_id long, block long").repartition("gram")
    known = known.withColumn("first", F.min("doc_id").over(Window.partitionBy("gram", "passage")))
    anchor = Window.partitionBy("gram")
    known = known.withColumn("kinds", F.min("passage").over(anchor) != F.max("passage").over(anchor))
    later = F.col("doc_id") > F.col("first")
    known = known.withColumn("often", F.count(F.when(~later, 1)).over(anchor) > SORTED_PASSAGES)
    # Passages of an earlier document as a whole go; others with a shared anchor are compared string by string.
    settled = known.where(later | F.col("kinds")).groupBy("block").agg(
        F.collect_list(F.when(later, F.col("passage"))).alias("earlier"), F.collect_list(F.when(~later & ~F.col("often"), F.col("passage"))).alias("unsure"),
        F.collect_list(F.when(~later & F.col("often"), F.col("passage"))).alias("often"),
    )
    settled = written(settled, "settled")
    around = blocks.join(settled.select("block", "unsure"), "block").mapInArrow(passages, "gram long, block long, passage long, doc_id long, bytes binary")
    found = around.repartition("gram").sortWithinPartitions("gram").mapInArrow(_sorted_strings, "block long, passage long, bits long")
    often = settled.where(F.size("often") > 0).select("block", "often")
    if not often.isEmpty():
        single = written(blocks.join(often, "block").mapInArrow(strings, "string long, block long, passage long, place int, doc_id long"), "strings")
        least = single.groupBy("string").agg(F.min("doc_id").alias("least"))
        repeated = single.join(least, "string").where("doc_id > least")
        found = found.unionByName(repeated.groupBy("block", "passage").agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("bits")))
    found = found.groupBy("block").agg(F.collect_list(F.struct("passage", "bits")).alias("found"))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string" + "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in carried)
    out = whole.join(settled.select("block", "earlier").join(found, "block", "left"), "block", "left").mapInArrow(clean, schema)
    text = F.coalesce("text", F.lit(""))
    loose = held.where("doc_id is null").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"), F.sha2(text, 256).alias("kept_sha256"), text.alias("kept"),
        *[F.col(f"rest.{c}") for c in carried],
    )
    out = out.unionByName(loose)
    return out if with_text else out.drop("kept")

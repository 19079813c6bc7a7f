"""Vectorised views of text columns: bytes, words and word n-grams as 64-bit hashes.

Everything here works on one Arrow batch inside a task.  Words are maximal
runs of bytes outside 0x20 and 0x09-0x0D, with A-Z lower-cased; a word's hash
is a polynomial in its bytes, so all words of a batch are hashed with a few
array operations.  Two different words share a 64-bit hash with negligible
probability (about 3 in 100,000 for 30 million distinct words).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Most text bytes handled at once; a longer single text is handled alone.
SLICE_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_rng = np.random.default_rng(20250101)
BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEPS = _rng.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD_VALUES = np.where(SPACE, np.uint64(0), BYTE_VALUES[_LOWER])
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES + 1)
        for key, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[key] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows with at most ``most`` text bytes.

    Yields (rows, data, offsets): the text of row i is data[offsets[i]:offsets[i+1]];
    a null text is empty.
    """
    if not batch.num_rows:
        return
    text = batch.column(batch.schema.get_field_index(column)).fill_null("").cast(pa.large_binary())
    _, where, held = text.buffers()
    offsets = np.frombuffer(where, np.int64)[text.offset : text.offset + len(text) + 1]
    data = np.frombuffer(held, np.uint8) if held else np.zeros(0, np.uint8)
    first = 0
    while first < len(text):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        own = offsets[first : last + 1]
        yield batch.slice(first, last - first), data[own[0] : own[-1]], own - own[0]
        first = last


def word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place of every word's first byte, number of words of each text)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(offsets) - 1, np.int64)
    inside = ~SPACE[data]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    edge = offsets[:-1][offsets[:-1] < len(data)]
    start[edge] = inside[edge]
    begins = np.flatnonzero(start)
    return begins, np.diff(np.searchsorted(begins, offsets))


def hashes_at(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Hash of the word that begins at each of these places, all words given."""
    if not len(begins):
        return np.zeros(0, np.uint64)
    up, down = powers(len(data))
    return mix(np.add.reduceat(_WORD_VALUES[data] * up, begins) * down[begins])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word in order, number of words of each text)."""
    begins, counts = word_starts(data, offsets)
    return hashes_at(data, begins), counts


def grams(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every run of ``size`` words, number of runs of each text).

    A text of fewer words, but at least one, has its whole sequence as its
    only run.
    """
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    ends = np.cumsum(counts)
    at = np.arange(runs.sum()) + np.repeat(ends - counts - (np.cumsum(runs) - runs), runs)
    end = np.repeat(ends, runs)
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        out += np.where(at + k < end, padded[at + k], np.uint64(0)) * _STEPS[k]
    return mix(out), runs

"""Array look-up of 64-bit keys inside tasks."""

from __future__ import annotations

import numpy as np


class Lookup:
    """Positions of many keys in a sorted key array.

    Keys first try one slot of a hash table, which the keys of greatest
    ``weight`` hold; the few others are searched for.
    """

    def __init__(self, keys: np.ndarray, weight: np.ndarray):
        self.keys = keys
        self.bits = max(8, int(len(keys)).bit_length() + 2)
        self.slots = np.full(1 << self.bits, -1, np.int32)
        order = np.argsort(weight, kind="stable")
        self.slots[self._slot(keys[order])] = order

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key in the sorted array, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1, np.int64)
        at = self.slots[self._slot(keys)].astype(np.int64)
        rest = np.flatnonzero((self.keys[at] != keys) & (at >= 0))
        if len(rest):
            want = keys[rest]
            near = np.minimum(np.searchsorted(self.keys, want), len(self.keys) - 1)
            at[rest] = np.where(self.keys[near] == want, near, -1)
        return at

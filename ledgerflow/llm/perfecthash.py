"""A minimal perfect hash of byte strings, looked up for many strings at once."""

from __future__ import annotations

import numpy as np

from ledgerflow.llm.piececache import spread
from ledgerflow.llm.textarrays import mix, span_hashes

_STEP = np.uint64(0xD1B54A32D192ED03)


class PerfectHash:
    """Maps each of n distinct strings to a slot of its own in 0 to n - 1, and any other string to -1.

    Strings are dealt into small buckets; each bucket stores the displacement that sends its strings to free slots,
    found for the largest buckets first.  A bucket of one string stores its slot itself.  The string found in a slot is
    compared byte by byte, so a look-up never errs.
    """

    def __init__(self, strings: list[bytes]):
        self.size = len(strings)
        self.data = np.frombuffer(b"".join(strings), np.uint8)
        lengths = np.fromiter(map(len, strings), np.int64, self.size)
        ends = np.cumsum(lengths)
        keys = span_hashes(self.data, ends - lengths, ends)
        if len(np.unique(keys)) < self.size:
            raise ValueError("the strings must be distinct")
        self.buckets = max(1, self.size // 3)
        home = (keys % np.uint64(self.buckets)).astype(np.int64)
        order = np.argsort(home, kind="stable")
        bounds = np.searchsorted(home[order], np.arange(self.buckets + 1))
        self.displacement = np.zeros(self.buckets, np.int64)
        self.item = np.full(self.size, -1, np.int64)
        tries = np.arange(1, 257, dtype=np.uint64)
        singles = []
        for bucket in np.argsort(-np.diff(bounds), kind="stable"):
            members = order[bounds[bucket] : bounds[bucket + 1]]
            if len(members) < 2:
                singles += [(bucket, members[0])] if len(members) else []
                continue
            offset = 0
            while True:
                slots = self._slots(keys[members][None, :], (tries + np.uint64(offset))[:, None])
                free = (self.item[slots] < 0).all(axis=1)
                in_order = np.sort(slots, axis=1)
                free &= (in_order[:, 1:] != in_order[:, :-1]).all(axis=1)
                if free.any():
                    chosen = int(np.argmax(free))
                    self.displacement[bucket] = offset + chosen + 1
                    self.item[slots[chosen]] = members
                    break
                offset += len(tries)
        for (bucket, member), slot in zip(singles, np.flatnonzero(self.item < 0), strict=True):
            self.displacement[bucket] = -slot - 1
            self.item[slot] = member
        self.starts, self.lengths = (ends - lengths)[self.item], lengths[self.item]

    def _slots(self, keys: np.ndarray, displacement: np.ndarray) -> np.ndarray:
        return (mix(keys + displacement * _STEP) % np.uint64(self.size)).astype(np.int64)

    def find(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Number of each string ``data[start:end]`` (fingerprints ``keys``) in the order given, or -1."""
        moved = self.displacement[(keys % np.uint64(self.buckets)).astype(np.int64)]
        slots = np.where(moved < 0, -moved - 1, self._slots(keys, moved.astype(np.uint64)))
        found = np.where(self.lengths[slots] == ends - starts, self.item[slots], -1)
        hits = np.flatnonzero(found >= 0)
        if len(hits):
            lengths = self.lengths[slots[hits]]
            same = data[spread(starts[hits], lengths)] == self.data[spread(self.starts[slots[hits]], lengths)]
            wrong = np.add.reduceat(~same, np.cumsum(lengths) - lengths) > 0
            found[hits[wrong]] = -1
        return found

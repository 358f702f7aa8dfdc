"""A bounded table from text fingerprints to token ids, kept by one Python worker between batches."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Entries kept; a fuller table starts anew, which costs time but never changes a result.
LIMIT = 1_500_000


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``start, start + 1, ...`` of every span, one span after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


class PieceCache:
    """Remembers the token ids of strings that ``encode`` (a list of strings' bytes to lists of ids) has seen."""

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]]):
        self.encode = encode
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.blocks: list[np.ndarray] = []
        self.used = 0

    def look_up(self, keys: np.ndarray, data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of distinct strings ``data[start:end]`` with fingerprints ``keys``: all ids, and their number for each."""
        if len(self.keys) + len(keys) > LIMIT:
            self._clear()
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), dtype=bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        new = np.flatnonzero(~known)
        if len(new):
            found = self.encode([data[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)])
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            block = np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum()))
            order = np.argsort(keys[new])
            places = np.searchsorted(self.keys, keys[new][order])
            self.keys = np.insert(self.keys, places, keys[new][order])
            self.starts = np.insert(self.starts, places, (self.used + np.cumsum(lengths) - lengths)[order])
            self.lengths = np.insert(self.lengths, places, lengths[order])
            self.blocks.append(block)
            self.used += len(block)
            at = np.searchsorted(self.keys, keys)
        if len(self.blocks) > 1:
            self.blocks = [np.concatenate(self.blocks)]
        lengths = self.lengths[at]
        return (self.blocks[0] if self.blocks else np.zeros(0, np.uint32))[spread(self.starts[at], lengths)], lengths

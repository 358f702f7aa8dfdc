"""Fast similarity sketches of integer sets by rounds of hashed bin placement."""

from __future__ import annotations

import numpy as np

from ledgerflow.llm.textarrays import mix


def bin_sketches(elements: np.ndarray, bounds: np.ndarray, coordinates: int) -> np.ndarray:
    """Sketch every set ``elements[bounds[i]:bounds[i + 1]]`` into ``coordinates`` values, one row per set.

    Round r throws each element into one random bin with a random value; a bin keeps the smallest value of the
    first round that reaches it.  Rounds from ``coordinates`` on aim all elements at one given bin each, so every
    bin fills after at most twice as many rounds.  A set of n elements needs about ``coordinates * ln(coordinates) / n``
    rounds, so large sets are sketched in one or two passes.  The share of equal coordinates of two sets estimates
    their Jaccard similarity and concentrates as sampling without replacement does.  Empty sets give rows of zeros.
    """
    sizes = np.diff(bounds)
    sketch = np.zeros((len(sizes), coordinates), dtype=np.uint64)
    open_sets = np.flatnonzero(sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    values = elements
    empty = np.uint64(0xFFFFFFFF)
    for turn in range(2 * coordinates):
        if not len(open_sets):
            break
        drawn = mix(values + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        low = drawn & np.uint64(0xFFFFFFFF)
        if turn < coordinates:
            bins = ((drawn >> np.uint64(32)) * np.uint64(coordinates) >> np.uint64(32)).astype(np.int64)
        else:
            bins = np.full(len(drawn), turn - coordinates, dtype=np.int64)
        rank = np.zeros(len(sizes), dtype=np.int64)
        rank[open_sets] = np.arange(len(open_sets))
        least = np.full(len(open_sets) * coordinates, empty, dtype=np.uint64)
        np.minimum.at(least, rank[owner] * coordinates + bins, low)
        least = least.reshape(len(open_sets), coordinates)
        rows = sketch[open_sets]
        fresh = (rows == 0) & (least != empty)
        rows[fresh] = (least[fresh] << np.uint64(16)) + np.uint64(turn + 1)
        sketch[open_sets] = rows
        still = (rows == 0).any(axis=1)
        if not still.all():
            keep = np.zeros(len(sizes), dtype=bool)
            keep[open_sets[still]] = True
            kept = keep[owner]
            owner, values, open_sets = owner[kept], values[kept], open_sets[still]
    return sketch


def band_codes(sketch: np.ndarray, rows: int) -> np.ndarray:
    """Fold every ``rows`` neighbouring coordinates into one 64-bit code that also tells the band's number."""
    bands = sketch.shape[1] // rows
    parts = sketch[:, : bands * rows].reshape(len(sketch), bands, rows)
    codes = np.zeros((len(sketch), bands), dtype=np.uint64) + np.arange(1, bands + 1, dtype=np.uint64)
    for k in range(rows):
        codes = mix(codes + parts[:, :, k])
    return codes

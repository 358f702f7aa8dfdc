"""Whole texts as NumPy arrays: word boundaries and 64-bit word and shingle fingerprints.

Operators that scan every character use these helpers inside ``mapInArrow``: one pass of array operations
covers many documents at once, and memory is bounded by ``SLICE_BYTES`` or, above that, by the longest text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Texts are handled together until they reach this many bytes.
SLICE_BYTES = 1 << 20

#: Space, tab, line feed, vertical tab, form feed and carriage return part words.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Longer spans are hashed one by one, as patterns of this length and more can cancel out in a polynomial modulo 2 ** 64.
LONG_SPAN = 64

_FOLD = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

_BASE = np.uint64(0x9E3779B97F4A7C15 & ~7 | 5)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SHINGLE = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=2)
def _byte_codes(lower: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    if lower:
        codes[65:91] = codes[97:123]
    return codes


_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, grown to the longest slice seen so far."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        grown = []
        for base in (_BASE, _BASE_INVERSE):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            grown.append(np.multiply.accumulate(table))
        _powers = (grown[0], grown[1])
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit fingerprints of the byte spans ``data[start:end]``; ``lower`` folds A-Z to a-z."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_codes(lower)[data] * up[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    for k in np.flatnonzero(ends - starts > LONG_SPAN):
        span = data[starts[k] : ends[k]].tobytes()
        hashes[k] = int.from_bytes(hashlib.blake2b(span.translate(_FOLD) if lower else span, digest_size=8).digest(), "little")
    return hashes


def column_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``limit`` bytes: first row, end row, bytes, row offsets.

    Nulls read as empty texts.  A text longer than ``limit`` forms a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        end = min(end, len(column))
        low, high = int(offsets[first]), int(offsets[end])
        yield first, end, data[low:high], (offsets[first : end + 1] - low).astype(np.int64)
        first = end


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and ``bounds``: row i holds the words ``bounds[i]:bounds[i + 1]``."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(IS_SPACE[data], out=inside[1:-1])
    begins = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[1:-1][edges]
    closes[edges - 1] = inside[1:-1][edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct fingerprints of each text's ``width``-word shingles, A-Z folded, and their bounds by row.

    A text with fewer words than ``width`` has one shingle, its whole word sequence; one without words has none.
    """
    starts, ends, bounds = words(data, offsets)
    codes = span_hashes(data, starts, ends, lower=True)
    multipliers = mix(np.arange(1, width + 1, dtype=np.uint64) * _SHINGLE[0]) | np.uint64(1)
    sets, sizes = [], np.zeros(len(offsets), dtype=np.int64)
    if len(codes) >= width:
        runs = np.zeros(len(codes) - width + 1, dtype=np.uint64)
        for k in range(width):
            runs += codes[k : len(codes) - width + 1 + k] * multipliers[k]
        runs = mix(runs)
    for row in range(len(offsets) - 1):
        low, high = bounds[row], bounds[row + 1]
        if high - low >= width:
            found = np.sort(runs[low : high - width + 1])
            found = found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif high > low:
            few = codes[low:high] * multipliers[: high - low]
            found = mix(np.array([few.sum(dtype=np.uint64) + np.uint64(high - low)], dtype=np.uint64))
        else:
            continue
        sets.append(found)
        sizes[row + 1] = len(found)
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), np.cumsum(sizes)


def with_fields(rows: DataFrame, **fields: T.DataType) -> T.StructType:
    """The schema of ``rows`` with more fields after its own."""
    return T.StructType([*rows.schema.fields, *(T.StructField(name, kind) for name, kind in fields.items())])

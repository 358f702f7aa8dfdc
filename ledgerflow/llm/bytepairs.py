"""Byte-level BPE encoding and decoding of whole texts with a public vocabulary."""

from __future__ import annotations

import base64
import hashlib
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.perfecthash import PerfectHash
from ledgerflow.llm.piececache import PieceCache, spread
from ledgerflow.llm.textarrays import column_slices, span_hashes, with_fields

#: Vocabularies are sent to every executor; larger files are refused.
MOST_TOKENS = 1_000_000

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)

#: Characters with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    kinds = {"L": _LETTER, "N": _NUMBER}
    classes = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    classes[WHITE_SPACE] = _SPACE
    return classes


def pre_tokens(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which the pre-tokens of UTF-8 texts start; ``offsets`` bound the texts.

    Pre-tokens are the matches of
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``:
    runs of letters, numbers or other characters that take one blank before them along, common English endings,
    and the white space that is left.
    """
    leads = np.flatnonzero((data & 0xC0) != 0x80)
    if not len(leads):
        return leads
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    kind = _character_classes()[points]
    first = np.zeros(len(points) + 1, dtype=bool)
    first[np.searchsorted(leads, offsets)] = True  # texts start here, and one past the end
    start = first.copy()
    start[1:-1] |= kind[1:] != kind[:-1]
    before = np.flatnonzero((kind[:-1] == _SPACE) & (kind[1:] != _SPACE) & ~first[1:-1])  # last space before a run
    start[before] = True
    start[before + 1] = points[before] != 0x20
    quotes = np.flatnonzero((points == 0x27) & start[:-1])
    if len(quotes):
        padded = np.concatenate((points, np.zeros(2, np.uint32)))
        one = np.where(first[quotes + 1], 0, padded[quotes + 1])
        two = np.where(first[np.minimum(quotes + 2, len(points))], 0, padded[quotes + 2])
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(quotes), dtype=bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        start[quotes[short | long] + 1] = False
        start[quotes[short] + 2] = True
        start[quotes[long] + 3] = True
    return leads[start[:-1]]


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token: merge the neighbouring parts of least rank, the leftmost first, until none is left.

    Parts form a linked list over the bytes; a heap holds the possible merges, and outdated ones are passed over.
    """
    n = len(word)
    after = list(range(1, n + 1))  # where the part that starts here ends
    before = list(range(-1, n))
    rank = ranks.get
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(word[i : i + 2])) is not None]
    heapify(heap)
    while heap:
        _, i, end = heappop(heap)
        middle = after[i]
        if middle < 0 or middle >= n or after[middle] != end:
            continue
        after[i] = end
        after[middle] = -1
        before[end] = i
        if end < n and (r := rank(word[i : after[end]])) is not None:
            heappush(heap, (r, i, after[end]))
        if i and (r := rank(word[before[i] : end])) is not None:
            heappush(heap, (r, before[i], end))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[word[i : after[i]]])
        i = after[i]
    return ids


class BytePairs:
    """Encoder and decoder over a vocabulary of byte strings and ranks, which must hold every single byte."""

    def __init__(self, vocabulary: dict[bytes, int]):
        self.vocabulary = vocabulary
        tokens = list(vocabulary)
        self.whole = PerfectHash(tokens)
        self.ids = np.fromiter(vocabulary.values(), np.uint32, len(tokens))
        self.misses = PieceCache(lambda words: [merge_bytes(w, vocabulary) for w in words])
        lengths = np.zeros(int(self.ids.max()) + 1, np.int64)
        lengths[self.ids] = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.token_lengths, self.token_starts = lengths, np.cumsum(lengths) - lengths
        self.token_bytes = np.frombuffer(b"".join(t for _, t in sorted((i, t) for t, i in vocabulary.items())), np.uint8)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of UTF-8 texts, one text after the other, and the bounds of each text's ids."""
        starts = pre_tokens(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        ends = np.append(starts[1:], len(data))
        keys, at, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        a, b = starts[at], ends[at]
        number = self.whole.find(keys, data, a, b)
        missed = np.flatnonzero(number < 0)
        merged, merged_lengths = self.misses.look_up(keys[missed], data.tobytes(), a[missed], b[missed])
        lengths = np.ones(len(keys), np.int64)
        lengths[missed] = merged_lengths
        table_starts = np.zeros(len(keys), np.int64)
        hit = number >= 0
        table_starts[hit] = np.arange(hit.sum())
        table_starts[missed] = hit.sum() + np.cumsum(merged_lengths) - merged_lengths
        table = np.concatenate((self.ids[number[hit]], merged))
        counts = lengths[which]
        sums = np.concatenate(([0], np.cumsum(counts)))
        return table[spread(table_starts[which], counts)], sums[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that token ids stand for, and the bounds of each text's bytes."""
        lengths = self.token_lengths[ids]
        sums = np.concatenate(([0], np.cumsum(lengths)))
        return self.token_bytes[spread(self.token_starts[ids], lengths)], sums[bounds]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: a Base64 token and its id on each line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    if len(ranks) > MOST_TOKENS:
        raise ValueError(f"{path} has more than {MOST_TOKENS} tokens")
    return ranks


_encoders: dict[str, BytePairs] = {}


def _encoder(shared) -> BytePairs:
    """One encoder for each Python worker, built when a task first needs it and kept for later tasks."""
    name = str(len(shared.value)) + hashlib.sha256(b"".join(shared.value)).hexdigest()
    if name not in _encoders:
        _encoders.clear()
        _encoders[name] = BytePairs(shared.value)
    return _encoders[name]


def default_ranks_path() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int32)))


def encode_texts(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add ``token_ids`` (array of int) to documents with a ``text``; other columns stay, null texts give no tokens.

    A ``token_ids`` column that the input already has is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path or default_ranks_path()))
    docs = docs.drop("token_ids")
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        for batch in batches:
            for first, end, data, offsets in column_slices(batch.column(place)):
                rows = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([*rows.columns, _lists(*encoder.encode(data, offsets))], [*batch.schema.names, "token_ids"])

    return docs.mapInArrow(run, with_fields(docs, token_ids=T.ArrayType(T.IntegerType())))


def encoding_digests(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Encode every text, decode the ids again, and return the token count and SHA-256 digests of ids and bytes.

    Ids are hashed as little-endian unsigned 32-bit integers.  Equal digests show two encoders to agree without
    storing tokens; the digest of the decoded bytes equals that of the UTF-8 text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path or default_ranks_path()))

    def digests(values: np.ndarray, bounds: np.ndarray) -> list[str]:
        view = memoryview(np.ascontiguousarray(values)).cast("B")
        cuts = (bounds * values.itemsize).tolist()
        return [hashlib.sha256(view[a:b]).hexdigest() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        for batch in batches:
            for first, end, data, offsets in column_slices(batch.column(1)):
                ids, bounds = encoder.encode(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, end - first),
                        pa.array(np.diff(bounds)),
                        pa.array(digests(ids.astype("<u4"), bounds)),
                        pa.array(digests(*encoder.decode(ids, bounds))),
                    ],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document under the 50k byte-level vocabulary."""
    return encoding_digests(spark.read.parquet(f"{source_dir}/documents.parquet"))

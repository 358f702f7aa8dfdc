"""Quality rules: repetition and length, then how well public tokenizers fit a text, with bands by language."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.piececache import PieceCache, spread
from ledgerflow.llm.textarrays import IS_SPACE, column_slices, mix, span_hashes, words
from ledgerflow.sources.workspace import shared_dir

#: Characters that stand for markup or code rather than prose.
SYMBOLS = "#*$%&|<>"


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum ``flags`` within each text."""
    return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[bounds])


def text_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts of words, their characters, symbols, repeated lines and words in repeated three-word windows."""
    starts, ends, bounds = words(data, offsets)
    texts = np.arange(len(offsets) - 1)
    is_symbol = np.zeros(256, dtype=bool)
    is_symbol[[ord(c) for c in SYMBOLS]] = True
    counts = {
        "n_words": np.diff(bounds),
        "word_chars": _per_text(~IS_SPACE[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": _per_text(is_symbol[data], offsets),
    }

    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.sort(np.concatenate((offsets[:-1], breaks + 1)))
    line_ends = np.sort(np.concatenate((breaks, offsets[1:])))
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    text = np.searchsorted(offsets, line_starts, side="right") - 1
    lines = mix(span_hashes(data, line_starts, line_ends) + text.astype(np.uint64))
    _, at = np.unique(lines, return_index=True)
    again = np.ones(len(lines), dtype=bool)
    again[at] = False
    counts["n_dup_lines"] = np.bincount(text[again], minlength=len(texts))

    codes = span_hashes(data, starts, ends)
    owner = np.repeat(texts, np.diff(bounds))
    repeated = np.zeros(len(codes), dtype=bool)
    if len(codes) >= 3:
        windows = mix(mix(mix(codes[:-2] + owner[:-2].astype(np.uint64)) + codes[1:-1]) + codes[2:])
        whole = np.flatnonzero(owner[:-2] == owner[2:])
        _, which, times = np.unique(windows[whole], return_inverse=True, return_counts=True)
        found = whole[times[which] > 1]
        for k in range(3):
            repeated[found + k] = True
    counts["n_repeat_words"] = _per_text(repeated, bounds)
    return counts


#: How far, in robust standard deviations, a measure may lie below (negative) or above the median of its language and
#: length.  Noise and tables take more tokens for the same characters, and repeat them; good texts may well lie on the other side.
WIDTHS = {"chars_per_token": -3.5, "byte_share": 6.0, "token_entropy": -3.5}

#: The same for the median of all texts of the language, for junk that fills a length of its own.
LANGUAGE_WIDTHS = {"chars_per_token": -12.0, "byte_share": 12.0}

#: Least standard deviation assumed of each measure, so that a group of near-equal texts rejects no neighbour.
MEASURES = {"chars_per_token": 0.03, "byte_share": 0.02, "token_entropy": 0.1}


def fertility(data: np.ndarray, offsets: np.ndarray, pieces: PieceCache, byte_ids: np.ndarray) -> dict[str, np.ndarray]:
    """Characters per token, share of byte-fallback tokens, and entropy in bits of each text's token distribution."""
    starts, ends, bounds = words(data, offsets)
    texts = len(offsets) - 1
    keys, at, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    ids, lengths = pieces.look_up(keys, data.tobytes(), starts[at], ends[at])
    owner = np.repeat(np.arange(texts), np.diff(bounds))
    fallback = np.zeros(len(keys), np.int64)
    np.add.at(fallback, np.repeat(np.arange(len(keys)), lengths), np.isin(ids, byte_ids))
    tokens = np.bincount(owner, weights=lengths[which], minlength=texts)

    # Token counts by text: each distinct word counts as often as the text has it.
    pairs, times = np.unique(owner * np.int64(len(keys)) + which, return_counts=True)
    text, word = np.divmod(pairs, max(1, len(keys)))
    firsts = np.cumsum(lengths) - lengths
    token = ids[spread(firsts[word], lengths[word])].astype(np.int64)
    weight = np.repeat(times, lengths[word])
    cells, cell = np.unique(np.repeat(text, lengths[word]) << 32 | token, return_inverse=True)
    n = np.bincount(cell, weights=weight, minlength=len(cells))
    spent = np.bincount(cells >> 32, weights=n * np.log2(np.maximum(n, 1)), minlength=texts)
    some = np.maximum(tokens, 1)
    chars = _per_text(~IS_SPACE[data] & ((data & 0xC0) != 0x80), offsets)
    return {
        "n_pieces": tokens.astype(np.int64),
        "chars_per_token": chars / some,
        "byte_share": np.bincount(owner, weights=fallback[which], minlength=texts) / some,
        "token_entropy": np.where(tokens > 0, np.log2(some) - spent / some, 0.0),
    }


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_pieces"]

_pieces: dict[int, tuple[PieceCache, np.ndarray]] = {}


def _tokenizer(model: bytes) -> tuple[PieceCache, np.ndarray]:
    """The worker's tokenizer cache and the ids of its byte-fallback tokens."""
    from sentencepiece import SentencePieceProcessor

    if hash(model) not in _pieces:
        pieces = SentencePieceProcessor(model_proto=model)
        fallback = np.array([i for i in range(pieces.get_piece_size()) if pieces.is_byte(i)])
        cache = PieceCache(lambda found: pieces.encode([w.decode("utf-8") for w in found], num_threads=1))
        _pieces.clear()
        _pieces[hash(model)] = cache, fallback
    return _pieces[hash(model)]


def default_model_path() -> str:
    """The 32k vocabulary with byte fallback in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def measure_texts(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Counts and tokenizer measures of every text: ``doc_id``, ``text_key``, ``lang``, ``COUNTS`` and ``MEASURES``."""
    with open(model_path or default_model_path(), "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, byte_ids = _tokenizer(shared.value)
        for batch in batches:
            for first, end, data, offsets in column_slices(batch.column("text")):
                found = text_counts(data, offsets) | fertility(data, offsets, pieces, byte_ids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).slice(first, end - first) for c in ("doc_id", "text_key", "lang")]
                    + [pa.array(found[c].astype(np.int64)) for c in COUNTS]
                    + [pa.array(found[c].astype(np.float64)) for c in MEASURES],
                    ["doc_id", "text_key", "lang", *COUNTS, *MEASURES],
                )

    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    rows = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), lang.alias("lang"), F.col("text").cast("string")
    )
    numbers = ", ".join([f"{c} long" for c in COUNTS] + [f"{c} double" for c in MEASURES])
    return rows.mapInArrow(run, f"doc_id long, text_key long, lang string, {numbers}")


def _bands(measured: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Quartiles of every measure over the texts that pass the simple counts, by ``keys``."""
    return (
        measured.where("NOT base_failed")
        .groupBy(*(F.col(key).alias(f"{name}_{key}") for key in keys))
        .agg(
            F.count("*").alias(f"{name}_texts"),
            *(F.percentile_approx(c, [0.25, 0.5, 0.75], 10_000).alias(f"{name}_{c}") for c in MEASURES),
        )
    )


def _inside(name: str, widths: dict[str, float]) -> Column:
    """Whether the measures stray from the group's median by no more than their ``widths``."""
    inside = F.lit(True)
    for measure, width in widths.items():
        band = F.col(f"{name}_{measure}")
        deviation = F.greatest((band[2] - band[0]) / 1.349, F.lit(MEASURES[measure])) * (1 + 3 / F.sqrt(f"{name}_texts"))
        inside &= (F.col(measure) - band[1]) * math.copysign(1, width) <= abs(width) * deviation
    return F.coalesce(inside, F.lit(True))


def judge_quality(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Judge every document by simple counts, then by how a public tokenizer splits it.

    ``base_failed`` marks texts of fewer than 50 words, or with more than half of their words in repeated three-word
    windows.  The others are compared with texts of their language and like length (to half a doubling of words): characters
    per token and the entropy of the tokens may not lie far below the median, nor the share of byte-fallback tokens far above
    it (``WIDTHS``).  Characters per token and byte-fallback tokens are also held against all texts of the language, more
    loosely.  Random strings, tables and symbol noise take many tokens or repeat few; ordinary prose stays within the bands.
    Bands widen where a group has few texts.  Null texts count as empty, and rows without a language form a group of their
    own.  Returns one row per input row.
    """
    shared_dir(docs.sparkSession)
    measured = (
        measure_texts(docs, model_path)
        .withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))
        .withColumn("length", F.floor(2 * F.log2(F.greatest("n_words", F.lit(1)))).cast("int"))
        .checkpoint()
    )
    fits = _inside("all", LANGUAGE_WIDTHS) & _inside("like", WIDTHS)
    return (
        measured.join(_bands(measured, ["lang"], "all"), F.col("lang").eqNullSafe(F.col("all_lang")), "left")
        .join(
            _bands(measured, ["lang", "length"], "like"),
            F.col("lang").eqNullSafe(F.col("like_lang")) & (F.col("length") == F.col("like_length")),
            "left",
        )
        .select("doc_id", *COUNTS[:5], "base_failed", (~F.col("base_failed") & fits).alias("kept"), "n_pieces", *MEASURES, "lang", "text_key")
    )


def keep_good_texts(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Keep the documents that ``judge_quality`` keeps, with all their columns."""
    gone = judge_quality(docs, model_path).where("NOT kept").select(F.col("doc_id").alias("gone_id"), "text_key").distinct()
    same = docs["doc_id"].eqNullSafe(gone["gone_id"]) & (F.xxhash64(docs["text"]) == gone["text_key"])
    return docs.join(gone, same, "left_anti")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality verdicts over the whole corpus."""
    return judge_quality(spark.read.parquet(f"{source_dir}/documents.parquet")).drop("text_key")

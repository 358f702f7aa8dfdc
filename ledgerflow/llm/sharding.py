"""Deal documents into shards of near-equal bytes by histogram sort."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.numbering import number_within
from ledgerflow.llm.sealing import seal, unseal
from ledgerflow.sources.workspace import shared_dir

#: Sort keys are hashes from 0 to this number, exclusive.
KEYS = 1 << 62

#: Boundaries tried within one open range in each pass over the keys.
PROBES = 512

#: A splitter may miss its aim by this share of a shard, which lets it fall between groups of equal texts.
TOLERANCE = 0.002


class Splitter(NamedTuple):
    """The smallest key pair of a shard."""

    text_key: int
    row_key: int


class _Range(NamedTuple):
    """Keys among which a splitter lies: within all texts, or within the rows of one text."""

    low: int
    high: int
    below: int
    text_key: int | None = None


def _histogram(keys: DataFrame, ranges: list[_Range]) -> dict[_Range, list]:
    """Exact bytes, rows and extreme keys between neighbouring probes of every open range, in one pass."""
    cases = []
    for number, r in enumerate(ranges):
        column = F.col("text_key" if r.text_key is None else "row_key")
        inside = (column >= r.low) & (column < r.high)
        if r.text_key is not None:
            inside &= F.col("text_key") == r.text_key
        step = -(-(r.high - r.low) // PROBES)
        cell = F.floor((column - r.low) / F.lit(step)) if step > 1 else column - r.low
        cases.append(F.when(inside, F.struct(F.lit(number).alias("range"), cell.cast("long").alias("cell"), column.alias("key"))))
    counted = (
        keys.select("size", F.explode(F.array_compact(F.array(*cases))).alias("at"))
        .groupBy("at.range", "at.cell")
        .agg(F.sum("size").alias("bytes"), F.min("at.key").alias("first"), F.max("at.key").alias("last"))
        .collect()  # at most PROBES rows for each splitter
    )
    return {r: sorted((c for c in counted if c["range"] == n), key=lambda c: c["first"]) for n, r in enumerate(ranges)}


def find_splitters(keys: DataFrame, shards: int) -> list[Splitter]:
    """Boundaries that part the rows of ``keys`` (``text_key``, ``row_key``, ``size``) into shards of near-equal size.

    Each pass counts the exact bytes below many candidate boundaries at once and keeps, for every splitter whose best
    candidate misses its aim by more than the tolerance, only the range between the two nearest.  A group of equal texts
    that holds an aim and is too large to leave whole is parted by the rows' own keys.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    allowed = TOLERANCE * total / shards
    open_ranges = {aim: _Range(0, KEYS, 0) for aim in (total * k / shards for k in range(1, shards))} if total else {}
    found: dict[float, Splitter] = {}
    while open_ranges:
        histogram = _histogram(keys, sorted(set(open_ranges.values()), key=str))
        for aim, r in list(open_ranges.items()):
            below = r.below
            for cell in histogram[r]:
                if below + cell["bytes"] >= aim:
                    break
                below += cell["bytes"]
            after = below + cell["bytes"]
            single = cell["first"] == cell["last"]
            if min(aim - below, after - aim) <= allowed or single and r.text_key is not None:
                key = cell["first"] if aim - below <= after - aim else cell["last"] + 1
                found[aim] = Splitter(key, 0) if r.text_key is None else Splitter(r.text_key, key)
                del open_ranges[aim]
            elif single:
                open_ranges[aim] = _Range(0, KEYS, below, cell["first"])
            else:
                open_ranges[aim] = _Range(cell["first"], cell["last"] + 1, below, r.text_key)
    return sorted(found.values()) if total else []


def shard_by_bytes(docs: DataFrame, shards: int) -> DataFrame:
    """Add ``size``, ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard) to documents.

    A document's size is the UTF-8 bytes of its text plus one; null texts have size 1.  Documents are sorted by a hash of
    the text, so that equal texts lie together and sources spread evenly, and change place once.  A group of equal texts
    stays in one shard unless the shards would become uneven.  Shards differ by no more than the tolerance or, in small
    tables, by about one document.  Rows equal in doc_id and text stay together.  Earlier columns of these names are
    replaced.
    """
    shared_dir(docs.sparkSession)
    keyed = seal(docs, "doc_id", "text").withColumns(
        {
            "size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1,
            "text_key": F.shiftrightunsigned(F.xxhash64("text"), 2),
            "row_key": F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2),
        }
    )
    keys = keyed.select("size", "text_key", "row_key").checkpoint()
    shard = F.lit(0)
    for text_key, row_key in find_splitters(keys, shards):
        reached = (F.col("text_key") > text_key) | ((F.col("text_key") == text_key) & (F.col("row_key") >= row_key))
        shard = shard + reached.cast("int")
    placed = {"shard": shard, "stretch": F.shiftright("text_key", 56).cast("int")}
    numbered = number_within(keyed.withColumns(placed), keys.withColumns(placed), "shard", "stretch", ["text_key", "row_key"], "row_key")
    return unseal(numbered, docs.columns, {"size": F.col("size"), "shard": F.col("shard"), "slot": F.col("place")}, "doc_id", "text")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corpus in eight shards of near-equal bytes, with a checksum of every text."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select(
        "doc_id", "text", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    )
    return shard_by_bytes(docs, 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )

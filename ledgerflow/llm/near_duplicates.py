"""Near-duplicate documents: fast similarity sketches, banding, and exact verification of word-shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.sketches import band_codes, bin_sketches
from ledgerflow.llm.textarrays import column_slices, mix, shingle_sets
from ledgerflow.sources.workspace import shared_dir

#: Two documents of Jaccard similarity 0.8 share no band with a probability of 0.00006; at 0.85, of 0.0000003.
BANDS, ROWS = 32, 6

#: Shingles compared together in one tile; a document weighs ``DOCUMENT_WEIGHT`` more than its set, so the
#: number of documents in a tile is bounded as well.
TILE_WEIGHT, DOCUMENT_WEIGHT = 1_000_000, 512


def _sketcher(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for first, end, data, offsets in column_slices(texts):
                elements, bounds = shingle_sets(data, offsets, width)
                codes = band_codes(bin_sketches(elements, bounds, BANDS * ROWS), ROWS)
                totals = [
                    np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(elements + np.uint64(salt)))))[bounds]
                    for salt in (1, 2)
                ]
                bands = pa.FixedSizeListArray.from_arrays(pa.array(codes.view(np.int64).ravel()), BANDS)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(name).slice(first, end - first) for name in ("doc_id", "text_key")),
                        pa.array(np.diff(bounds)),
                        *(pa.array(np.diff(total).view(np.int64)) for total in totals),
                        bands.cast(pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "text_key", "n_shingles", "set_a", "set_b", "bands"],
                )

    return run


def linked_labels(sets: list[np.ndarray], side: np.ndarray, percent: int) -> np.ndarray:
    """Label each set with the first set of the tile that it reaches over links of ``percent`` similarity or more.

    If ``side`` holds two values, only sets of different sides are compared.  Intersections are counted exactly,
    as products of membership matrices over the shared elements, a bounded number of columns at a time.
    """
    sizes = np.array([len(s) for s in sets])
    elements = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(elements, kind="stable")
    elements, owner = elements[order], owner[order]
    new = np.concatenate(([True], elements[1:] != elements[:-1]))
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], column[shared]
    if len(column):
        column = np.cumsum(np.concatenate(([0], column[1:] != column[:-1])))
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (low, low + width))
        block = np.zeros((len(sets), width), dtype=np.float32)
        block[owner[a:b], column[a:b] - low] = 1
        common += block @ block.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    if side.min() != side.max():
        linked &= side[:, None] != side[None, :]
    np.fill_diagonal(linked, True)
    labels = np.arange(len(sets))
    while True:
        lower = np.where(linked, labels[None, :], len(sets)).min(axis=1)
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def _comparer(width: int, percent: int):
    def links(members: list[tuple[int, int, np.ndarray]]) -> Iterator[tuple[int, int]]:
        members = sorted({m[0]: m for m in members}.values(), key=lambda m: m[0])
        if len(members) > 1:
            labels = linked_labels([m[2] for m in members], np.array([m[1] for m in members]), percent)
            for k in np.flatnonzero(labels != np.arange(len(members))):
                yield members[k][0], members[labels[k]][0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, members, found = None, [], []
        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("code", "tile_a", "tile_b")), strict=True))
            ids, parts = batch.column("id").to_pylist(), batch.column("part").to_pylist()
            for first, end, data, offsets in column_slices(batch.column("text")):
                elements, bounds = shingle_sets(data, offsets, width)
                for row in range(first, end):
                    if keys[row] != tile:
                        found += links(members)
                        tile, members = keys[row], []
                    own = elements[bounds[row - first] : bounds[row - first + 1]]
                    members.append((ids[row], parts[row], own.copy()))
            yield pa.RecordBatch.from_pylist([{"u": u, "v": v} for u, v in found], LINK)
            found = []
        yield pa.RecordBatch.from_pylist([{"u": u, "v": v} for u, v in links(members)], LINK)

    return run


LINK = pa.schema([("u", pa.int64()), ("v", pa.int64())])


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    Takes ``doc_id`` and ``text``; returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest doc_id reachable over links) and ``kept`` (true for that smallest document).

    Equal sets are merged first.  Sets that share a band of sketch coordinates are compared in full, so no link
    rests on an estimate.  A large bucket is cut into tiles of bounded size that are compared pair by pair on
    different tasks and return only a spanning forest of their links, never all pairs.

    Null and empty texts have empty sets and stay alone.  Rows without a doc_id are kept with a null
    ``component_id``.  Rows that repeat a doc_id are each judged by their own text, and at most one of these texts is
    kept in a group; rows that repeat the text as well are judged alike.  ``percent`` must be 80 or more, for which the
    banding is laid out.
    """
    return _judged(docs, width, percent).drop("text_key")


def _judged(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The rows of ``near_duplicate_groups`` with the hash of their text, which names a set where a doc_id may repeat."""
    if percent < 80:
        raise ValueError("the banding finds similarities of 80 percent or more")
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_key"))
    schema = "doc_id long, text_key long, n_shingles long, set_a long, set_b long, bands array<long>"
    sketched = rows.mapInArrow(_sketcher(width), schema).checkpoint()

    same = ["set_a", "set_b", "n_shingles"]
    distinct_sets = (
        sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*same)
        .agg(F.min("doc_id").alias("id"), F.min_by(F.struct("text_key", "bands"), F.struct("doc_id", "text_key")).alias("own"))
    )
    banded = distinct_sets.select(
        "id", "own.text_key", (F.col("n_shingles") + DOCUMENT_WEIGHT).alias("weight"), F.explode("own.bands").alias("code")
    )
    buckets = (
        banded.groupBy("code")
        .agg(
            F.count("*").alias("n"),
            F.sum("weight").alias("weight"),
            F.min("text_key").alias("least"),
            F.expr("bit_xor(xxhash64(text_key))").alias("who"),
        )
        .where("n > 1")
        .groupBy("n", "least", "who")  # bands that hold the same documents are compared once
        .agg(F.min("code").alias("code"), F.max("weight").alias("bucket_weight"))
        .select("code", F.ceil(F.col("bucket_weight") / TILE_WEIGHT).cast("int").alias("parts"))
    )
    members = (
        banded.join(buckets, "code")
        .withColumn("part", F.expr("cast(pmod(xxhash64(text_key), parts) AS int)"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            "id", "text_key", "code", "part", F.least("part", "other").alias("tile_a"), F.greatest("part", "other").alias("tile_b")
        )
    )
    texts = rows.select(F.col("doc_id").alias("id"), "text_key", "text")
    links = (
        members.join(texts, ["id", "text_key"])
        .select("code", "tile_a", "tile_b", "part", F.col("text_key").alias("id"), "text")
        .repartition("code", "tile_a", "tile_b")
        .sortWithinPartitions("code", "tile_a", "tile_b")
        .mapInArrow(_comparer(width, percent), "u long, v long")
        .checkpoint()
    )
    roots = connected_components(links)
    sets = distinct_sets.select(*same, F.struct("id", "own.text_key").alias("own")).join(roots, F.col("own.text_key") == F.col("node"), "left")
    firsts = sets.where("root IS NOT NULL").groupBy("root").agg(F.min("own").alias("first"))
    groups = sets.join(firsts, "root", "left").select(*same, F.coalesce("first", "own").alias("first"))
    is_first = (F.col("doc_id") == F.col("first.id")) & (F.col("text_key") == F.col("first.text_key"))
    return sketched.select("doc_id", "text_key", *same).join(groups, same, "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("first.id", "doc_id")).alias("component_id"),
        (F.col("doc_id").isNull() | F.coalesce(is_first, F.lit(True))).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each near-duplicate group, with all columns; the smallest doc_id stays.

    Of rows that repeat both doc_id and text, one stays.  Rows without a doc_id all stay.
    """
    marked = (
        _judged(docs, width, percent)
        .where("doc_id IS NOT NULL")
        .groupBy(F.col("doc_id").alias("marked_id"), "text_key")
        .agg(F.first("kept").alias("stays"), F.count("*").alias("times"))
        .where("NOT stays OR times > 1")
        .select("marked_id", F.col("text_key").alias("marked_text"), "stays")
        .checkpoint()
    )
    same = (docs["doc_id"] == marked["marked_id"]) & (F.xxhash64(docs["text"]) == marked["marked_text"])
    single = docs.join(marked, same, "left_anti")
    repeated = marked.where("stays")
    if repeated.isEmpty():
        return single
    return single.union(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole corpus, on three-word shingles at 85 percent similarity."""
    return near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"), width=3, percent=85)

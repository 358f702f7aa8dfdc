"""Exact top-k search by inner product: tiled matrix products, running top lists, and a tree of merges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.sources.workspace import shared_dir

#: Rows of a tile on the side of the queries and of the candidates.
QUERY_ROWS, CANDIDATE_ROWS = 1024, 4096

#: Top lists merged at once, and tiles of candidates that a shard holds, about, where there are many.
FAN_IN = 64

_BLOCK = "dim int, ids binary, numbers binary"


def _packer(rows: int, scale: float):
    """Pack vectors of equal length into blocks of at most ``rows``, in order of id, as integers floor(scale * x)."""

    def blocks(ids: np.ndarray, numbers: np.ndarray) -> Iterator[dict]:
        for first in range(0, len(ids), rows):
            some = slice(first, first + rows)
            order = np.argsort(ids[some], kind="stable")
            own = numbers[some][order]
            fits = np.abs(own).max(initial=0) < 1 << 30
            yield {"dim": own.shape[1], "ids": ids[some][order].tobytes(), "numbers": own.astype(np.int32 if fits else np.int64).tobytes()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("dim", pa.int32()), ("ids", pa.binary()), ("numbers", pa.binary())])
        for batch in batches:
            vectors = batch.column("vector")
            lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
            values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False) * scale).astype(np.int64)
            ids, starts = batch.column("id").to_numpy(), np.cumsum(lengths) - lengths
            found = []
            for dim in np.unique(lengths):
                own = np.flatnonzero(lengths == dim)
                found += blocks(ids[own], values[starts[own][:, None] + np.arange(dim)])
            yield pa.RecordBatch.from_pylist(found, schema)

    return run


class TopLists:
    """The ``k`` best candidates of every query of a block, over all tiles seen so far; ties go to the smaller id."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self.query_ids, self.queries, self.k = query_ids, queries, k
        self.largest = int(np.abs(queries).max(initial=0))
        self.names = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.scores = np.full((len(queries), k), np.iinfo(np.int64).min)

    def take(self, ids: np.ndarray, candidates: np.ndarray) -> None:
        """Merge a tile of candidates; a query is not its own candidate.

        The product runs in the narrowest type that holds every partial sum exactly.  The first few columns already give
        bounds that most of the others don't reach.
        """
        bound = self.largest * int(np.abs(candidates).max(initial=0)) * candidates.shape[1]
        kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
        scores = self.queries.astype(kind) @ candidates.astype(kind).T
        first, last = 0, 16 * self.k
        while first < len(ids):
            self._merge(ids[first:last], scores[:, first:last])
            first, last = last, 8 * last

    def _merge(self, ids: np.ndarray, scores: np.ndarray) -> None:
        least = self.scores[:, -1].astype(scores.dtype)
        row, column = np.divmod(np.flatnonzero(scores >= least[:, None]), len(ids))
        better = (scores[row, column] > least[row]) | (ids[column] < self.names[row, -1])
        better &= self.query_ids[row] != ids[column]
        row, column = row[better], column[better]
        who = np.unique(row)
        rows = np.concatenate([np.repeat(who, self.k), row])
        names = np.concatenate([self.names[who].ravel(), ids[column]])
        values = np.concatenate([self.scores[who].ravel(), scores[row, column].astype(np.int64)])
        order = np.lexsort((names, ~values, rows))
        best = order[np.searchsorted(rows[order], who)[:, None] + np.arange(self.k)]
        self.names[who], self.scores[who] = names[best], values[best]

    def found(self, shard: int) -> pa.RecordBatch:
        held = self.scores > np.iinfo(np.int64).min
        ids = np.broadcast_to(self.query_ids[:, None], held.shape)[held]
        columns = [ids, self.names[held], self.scores[held], np.full(len(ids), shard, np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["query_id", "vec_id", "score", "shard"])


def _searcher(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def matrix(row: int, ids: str, numbers: str) -> tuple[np.ndarray, np.ndarray]:
            names = np.frombuffer(batch.column(ids)[row].as_buffer(), np.int64)
            raw = batch.column(numbers)[row].as_buffer()
            dim = batch.column("dim")[row].as_py()
            wide = raw.size == 8 * dim * len(names) and dim > 0
            return names, np.frombuffer(raw, np.int64 if wide else np.int32).reshape(len(names), dim)

        # Tiles that meet the same block of queries one after another share its lists.
        block, lists = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                query_ids, queries = matrix(row, "query_ids", "query_numbers")
                now = (batch.column("shard")[row].as_py(), queries.shape[1], query_ids.tobytes())
                if now != block:
                    if lists is not None:
                        yield lists.found(block[0])
                    block, lists = now, TopLists(query_ids.copy(), queries.copy(), k)
                lists.take(*matrix(row, "ids", "numbers"))
        if lists is not None:
            yield lists.found(block[0])

    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0) -> DataFrame:
    """The ``k`` vectors of highest inner product for each query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``.  Components become the integers floor(scale * x), so that scores are
    exact; ties go to the smaller vec_id.  A query is not its own candidate; vectors of another length are none either.
    Rows without an id, and vectors that are null or hold null or non-finite components, take no part.  A query id that
    comes twice is searched once, by the longest and then the greatest of its vectors; candidate rows that repeat an id are
    separate candidates.

    Every block of queries meets every block of candidates once, in a join by shard.  A shard gathers several blocks of
    candidates, so that queries are copied a few times only, and both sides are shuffled: the copies are far more than the
    queries, and no single machine has to hold them.
    """
    shared_dir(vectors.sparkSession)

    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        sound = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        named = rows.select(F.col("vec_id").cast("long").alias("id"), vector.alias("vector")).where("id IS NOT NULL AND vector IS NOT NULL")
        return named.where(sound)

    candidates = usable(vectors).mapInArrow(_packer(CANDIDATE_ROWS, scale), _BLOCK).checkpoint()
    tiles = max(1, candidates.count())
    shards = max(min(tiles, FAN_IN), tiles // FAN_IN)
    once = usable(queries).groupBy("id").agg(F.max(F.struct(F.size("vector"), "vector"))["vector"].alias("vector"))
    asked = once.mapInArrow(_packer(QUERY_ROWS, scale), _BLOCK).select(
        "dim",
        F.col("ids").alias("query_ids"),
        F.col("numbers").alias("query_numbers"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
    )
    held = candidates.withColumn("shard", F.pmod(F.xxhash64("ids"), F.lit(shards)))
    found = asked.join(held.hint("merge"), ["shard", "dim"]).mapInArrow(_searcher(k), "query_id long, vec_id long, score long, shard long")

    def best(lists: DataFrame, *group: str) -> DataFrame:
        order = Window.partitionBy("query_id", *group).orderBy(F.desc("score"), "vec_id")
        return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    while shards > FAN_IN:
        shards = -(-shards // FAN_IN)
        found = best(found.withColumn("shard", F.floor(F.col("shard") / FAN_IN)), "shard").drop("rank")
    return best(found).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches of every fiftieth stored vector among all others."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))

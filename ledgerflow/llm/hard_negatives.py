"""Hard-negative mining: cover trees over norm-augmented vectors, searched best-first within score windows."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.sources.workspace import shared_dir

#: Vectors of one tree, and those that a leaf may hold without being split.
TREE_ROWS, LEAF_ROWS = 16_384, 128

#: Anchors that are sent to a tree together, and those that descend it together.
BLOCK_ANCHORS, STEP_ANCHORS = 1_024, 64

#: Shards that the trees are dealt to, at least where there are as many trees, and trees that a shard holds on average, at most.
SHARDS, SHARD_TREES = 64, 16

#: How much smaller the covering radius gets with each level.
SHRINK = 0.7

_TREE = "dim int, ids binary, labels binary, numbers binary, nodes binary"
_ARROW_TREE = pa.schema([("dim", pa.int32()), *((name, pa.binary()) for name in ("ids", "labels", "numbers", "nodes"))])

#: Rows of a node in the order of the tree, its centre's row, the covering radius, and where its children are.
_NODE = np.dtype([("first", "i4"), ("last", "i4"), ("centre", "i4"), ("radius", "f8"), ("child", "i4"), ("children", "i4")])


def on_sphere(numbers: np.ndarray) -> np.ndarray:
    """Add one component that gives all vectors the norm of the longest; products with (query, 0) stay the same."""
    squares = np.einsum("ij,ij->i", numbers, numbers, dtype=np.float64)
    return np.column_stack([numbers.astype(np.float64), np.sqrt(squares.max(initial=0) - squares)])


def _cover(points: np.ndarray, radius: float, most: int) -> list[np.ndarray] | None:
    """Deal points to centres more than ``radius`` apart, each covering what is near it; None if it takes over ``most``."""
    left, found = np.arange(len(points)), []
    while len(left):
        if len(found) == most:
            return None
        near = np.einsum("ij,ij->i", d := points[left] - points[left[0]], d) <= radius * radius
        found.append(left[near])
        left = left[~near]
    return found


def build_cover_tree(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order in which to store the rows, so that every node's rows lie together, and the nodes, level by level.

    A node's first row is its centre, and no row of it is farther from there than its radius.  Rows that a smaller radius
    doesn't gather into fewer groups stay in one leaf.
    """
    points, order = on_sphere(numbers), np.arange(len(numbers))
    nodes, k = [(0, len(order), 0, 0.0, 0, 0)], 0
    while k < len(nodes):
        first, last = nodes[k][:2]
        own = order[first:last].copy()
        distance = np.sqrt(np.square(points[own] - points[own[0]]).sum(axis=1))
        radius, groups = float(distance.max()), None
        if last - first > LEAF_ROWS and radius > 0:
            # Two halves of a leaf that was just too large are worth having, and so are groups of that size elsewhere.
            groups = _cover(points[own], radius * SHRINK, max(2, 2 * len(own) // LEAF_ROWS))
        nodes[k] = (first, last, first, radius, len(nodes), len(groups or ()))
        for group in groups or ():
            order[first : first + len(group)] = own[group]
            nodes.append((first, first + len(group), first, 0.0, 0, 0))
            first += len(group)
        k += 1
    return order, np.array(nodes, _NODE)


def _tree_packer(scale: float):
    """Turn a partition's vectors into cover trees of at most ``TREE_ROWS`` integer vectors floor(scale * x)."""

    def tree(ids: np.ndarray, labels: np.ndarray, numbers: np.ndarray) -> dict:
        order, nodes = build_cover_tree(numbers)
        parts = {"ids": ids[order], "labels": labels[order], "numbers": numbers[order], "nodes": nodes}
        return {"dim": numbers.shape[1]} | {name: part.tobytes() for name, part in parts.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple]] = {}
        for batch in batches:
            vectors = batch.column("vector")
            lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
            values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False) * scale).astype(np.int64)
            ids, labels, starts = batch.column("id").to_numpy(), batch.column("label").to_numpy(), np.cumsum(lengths) - lengths
            for dim in np.unique(lengths):
                own = np.flatnonzero(lengths == dim)
                waiting.setdefault(int(dim), []).append((ids[own], labels[own], values[starts[own][:, None] + np.arange(dim)]))
                if sum(len(part[0]) for part in waiting[int(dim)]) >= TREE_ROWS:
                    parts = [np.concatenate(column) for column in zip(*waiting.pop(int(dim)), strict=True)]
                    for k in range(0, len(parts[0]), TREE_ROWS):
                        yield pa.RecordBatch.from_pylist([tree(*(part[k : k + TREE_ROWS] for part in parts))], _ARROW_TREE)
        for own in waiting.values():
            yield pa.RecordBatch.from_pylist([tree(*(np.concatenate(column) for column in zip(*own, strict=True)))], _ARROW_TREE)

    return run


class CoverTree:
    """A stored tree with its rows, searched by several anchors at once."""

    def __init__(self, dim: int, ids: bytes, labels: bytes, numbers: bytes, nodes: bytes) -> None:
        self.ids, self.labels, self.nodes = np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64), np.frombuffer(nodes, _NODE)
        self.numbers = np.frombuffer(numbers, np.int64).reshape(len(self.ids), dim)
        self.largest = int(np.abs(self.numbers).max(initial=0))
        self.norm = float(np.sqrt(np.square(self.numbers.astype(np.float64)).sum(axis=1).max(initial=0)))
        self.angles = 2 * np.arcsin(np.clip(self.nodes["radius"] / (2 * self.norm or 1.0), 0, 1))
        self.typed, self.compared = {}, 0

    def scores(self, queries: np.ndarray, rows: slice | np.ndarray) -> np.ndarray:
        """Exact integer products of queries with stored rows, in the narrowest type that holds every partial sum."""
        bound = self.largest * int(np.abs(queries).max(initial=0)) * queries.shape[1]
        kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
        if kind not in self.typed:
            self.typed[kind] = self.numbers.astype(kind)
        return (queries.astype(kind) @ self.typed[kind][rows].T).astype(np.int64)

    def bounds(self, queries: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest product that any row below each node can have with each query.

        All augmented rows lie on one sphere, so a node is a cap around its centre, and products follow from angles.
        """
        reach = np.sqrt(np.square(queries.astype(np.float64)).sum(axis=1))[:, None] * self.norm
        angle = np.arccos(np.clip(self.scores(queries, self.nodes["centre"][nodes]) / np.maximum(reach, 1.0), -1, 1))
        slack = 1 + 1e-6 * reach
        return reach * np.cos(np.minimum(angle + self.angles[nodes], np.pi)) - slack, reach * np.cos(np.maximum(angle - self.angles[nodes], 0)) + slack

    def search(self, anchors: list[Anchor], same: bool, k: int) -> None:
        """Add to each anchor's windows the ``k`` best rows of the same, or of another, label.

        Every anchor opens nodes in the order of their greatest possible score.  A node that reaches none of its windows, or
        nothing better than what they already have, is skipped with all below it.  Anchors that open the same node at the
        same step share one matrix product.
        """
        queries = np.array([anchor.vector for anchor in anchors], np.int64).reshape(len(anchors), -1)
        heaps = [[(-np.inf, 0, -np.inf)] for _ in anchors]
        while True:
            opened: dict[int, list[int]] = {}
            for a, heap in enumerate(heaps):
                while heap:
                    high, at, low = heapq.heappop(heap)
                    if ((anchors[a].floor <= -high) & (anchors[a].ceiling >= low)).any():
                        opened.setdefault(at, []).append(a)
                        break
            if not opened:
                return
            for at, who in opened.items():
                first, last, _, _, child, children = self.nodes[at].tolist()
                if children:
                    below = np.arange(child, child + children)
                    lows, highs = self.bounds(queries[who], below)
                    for a, low, high in zip(who, lows.tolist(), (-highs).tolist(), strict=True):
                        for item in zip(high, below.tolist(), low, strict=True):
                            heapq.heappush(heaps[a], item)
                else:
                    self.compared += (last - first) * len(who)
                    for a, scores in zip(who, self.scores(queries[who], slice(first, last)), strict=True):
                        fits = (self.labels[first:last] == anchors[a].label) == same
                        anchors[a].take(self.ids[first:last], scores, fits, k)


class Anchor:
    """An anchor with its windows of scores and the best rows found for each."""

    def __init__(self, name: int, label: int, vector: list[int], windows: list[tuple[int, int]]) -> None:
        self.name, self.label, self.vector = name, label, vector
        self.floor, self.ceiling = (np.array(side, np.int64) for side in zip(*windows, strict=True))
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in windows]

    def take(self, ids: np.ndarray, scores: np.ndarray, fits: np.ndarray, k: int) -> None:
        """Merge rows into the windows they fall in; a full window's floor rises to its last score."""
        fits = np.flatnonzero(fits & (scores >= self.floor.min()) & (scores <= self.ceiling.max()) & (ids != self.name))
        ids, scores = ids[fits], scores[fits]
        for w, (names, values) in enumerate(self.best):
            own = np.flatnonzero((scores >= self.floor[w]) & (scores <= self.ceiling[w]))
            if len(own) > 4 * k:
                own = own[scores[own] >= np.partition(scores[own], -k)[-k]]
            if len(own):
                names, values = np.append(names, ids[own]), np.append(values, scores[own])
                top = np.lexsort((names, -values))[:k]
                self.best[w] = names[top], values[top]
                if len(top) == k:
                    self.floor[w] = values[top[-1]]


_FOUND = "anchor_id long, window int, vec_id long, score long, positive_id long, positive_score long"
_ARROW_FOUND = pa.schema([(part.split()[0], pa.int32() if part.endswith("int") else pa.int64()) for part in _FOUND.split(", ")])


def _found(searched: list[tuple[dict, Anchor]]) -> Iterator[pa.RecordBatch]:
    found = []
    for asked, anchor in searched:
        for w, (window, (names, scores)) in enumerate(zip(asked["windows"], anchor.best, strict=True)):
            for name, score in zip(names.tolist(), scores.tolist(), strict=True):
                found.append((anchor.name, w, name, score, window["vec_id"], window["score"]))
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), _ARROW_FOUND, strict=True)], schema=_ARROW_FOUND)


def _searcher(same: bool, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Trees that meet the same block of anchors one after another add to the same lists.
        block, searched = None, []
        for batch in batches:
            for row in range(batch.num_rows):
                dim, *parts = (batch.column(name)[row].as_py() for name in _ARROW_TREE.names)
                now = (batch.column("shard")[row].as_py(), batch.column("block")[row].as_py(), dim)
                if now != block:
                    yield from _found(searched)
                    own = [a for a in batch.column("anchors")[row].as_py() if len(a["vector"]) == dim]
                    block, searched = now, [(a, Anchor(a["id"], a["label"], a["vector"], [(w["low"], w["high"]) for w in a["windows"]])) for a in own]
                tree = CoverTree(dim, *parts)
                for start in range(0, len(searched), STEP_ANCHORS):
                    tree.search([anchor for _, anchor in searched[start : start + STEP_ANCHORS]], same, k)
        yield from _found(searched)

    return run


def _search(trees: DataFrame, shards: int, asked: DataFrame, same: bool, k: int) -> DataFrame:
    """Meet every block of anchors with every tree, and keep the ``k`` best rows of each anchor's windows over all trees.

    Both sides are shuffled: the anchors' copies for all shards are far more than the anchors, too much for one machine.
    """
    blocks = 1 + asked.count() // BLOCK_ANCHORS
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard")
    packed = asked.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct(*asked.columns)).alias("anchors"))
    found = packed.select("block", "anchors", every).join(trees.hint("merge"), "shard").mapInArrow(_searcher(same, k), _FOUND)
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _percent(score: Column, percent: int) -> Column:
    """The greatest whole number that is at most ``percent`` percent of the score."""
    share = score * percent
    return ((share - F.pmod(share, F.lit(100))) / 100).cast("long")


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, k: int = 5, low: int = 80, high: int = 100, scale: float = 256.0
) -> DataFrame:
    """For each anchor and each of its positives, the ``k`` best vectors of other labels within a window below the positive.

    Both tables have ``vec_id``, ``embedding`` and ``label``.  An anchor's positives are its ``positives`` best other vectors
    of the same label; a negative scores at least ``low`` and at most ``high`` percent of the positive.  Scores are inner
    products of the integers floor(scale * x); ties go to the smaller vec_id.  Returns ``anchor_id``, ``positive_id``,
    ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without id, label or vector, and vectors that hold null or non-finite components, take no part; vectors of another
    length than the anchor's are never compared with it.  An anchor id that comes twice is searched once, by the greatest of
    its labels and vectors; other repeated rows count each time.  An anchor without positives, or a positive without
    negatives, gives no row.

    Trees of ``TREE_ROWS`` vectors are stored once; every block of anchors visits every tree, first for the positives, then
    for the negatives.  A task holds one tree and one block at a time.
    """
    shared_dir(vectors.sparkSession)

    def usable(rows: DataFrame) -> DataFrame:
        named = rows.select(
            F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vector")
        )
        sound = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return named.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").where(sound)

    packed = usable(vectors).mapInArrow(_tree_packer(scale), _TREE).checkpoint()
    count = max(1, packed.count())
    shards = max(min(count, SHARDS), count // SHARD_TREES)
    # Deal the trees out in turn, as each is much work: a hash would leave some shards empty and others with several.
    place, parts = F.monotonically_increasing_id(), packed.rdd.getNumPartitions()
    turn = F.shiftright(place, 33) + parts * place.bitwiseAND(F.lit((1 << 33) - 1))
    trees = packed.withColumn("shard", F.pmod(turn, F.lit(shards)))
    whole = F.transform(F.col("one.vector"), lambda x: F.floor(x * scale).cast("long"))
    asked = (
        usable(anchors).groupBy("id").agg(F.max(F.struct("label", "vector")).alias("one")).select("id", "one.label", whole.alias("vector")).checkpoint()
    )
    everything = F.expr(f"array(struct({-(1 << 63) + 1}L AS low, {(1 << 63) - 1}L AS high, 0L AS vec_id, 0L AS score))")
    near = _search(trees, shards, asked.withColumn("windows", everything), True, positives)
    window = F.struct(
        "rank",
        (-_percent(-F.col("score"), low)).alias("low"),
        _percent(F.col("score"), high).alias("high"),
        "vec_id",
        "score",
    )
    windows = near.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(window)).alias("windows"))
    found = _search(trees, shards, asked.join(windows.hint("merge"), "id").checkpoint(), False, k)
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )

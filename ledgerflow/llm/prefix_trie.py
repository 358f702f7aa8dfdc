"""Conversation prefix trie: which opening turns dialogues share, and what storing them once would save."""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.sources.workspace import new_run_dir

#: Turns (of distinct conversations) that one ternary search tree takes, about.
SHARD_TURNS = 500_000

#: Ids of equal conversations are written out in pieces that each span this many ids.
PIECE_IDS = 65_536

_NODES = pa.schema(
    [
        ("node_key", pa.binary()),
        ("parent_key", pa.binary()),
        ("parent_conv_id", pa.int64()),
        ("conv_id", pa.int64()),
        ("depth", pa.int64()),
        ("n_convs", pa.int64()),
        ("n_children", pa.int64()),
        ("n_leaves", pa.int64()),
        ("saved_tokens", pa.int64()),
        ("ends_sha256", pa.string()),
    ]
)


class TernarySearchTree:
    """Sequences of turn ids; node 0 is the root, and every node is made after the one it hangs from."""

    def __init__(self) -> None:
        self.turn, self.size, self.depth, self.up = [0], [0], [0], [-1]
        self.low, self.high, self.down = [0], [0], [0]

    def insert(self, turns: list[int], sizes: list[int]) -> int:
        """Walk along ``turns``, adding what is missing, and return the last node."""
        turn, low, high, down = self.turn, self.low, self.high, self.down
        node = 0
        for sought, size in zip(turns, sizes, strict=True):
            side, at, here = down, node, down[node]
            while here and turn[here] != sought:
                side, at = (low if sought < turn[here] else high), here
                here = side[at]
            if not here:
                here = side[at] = len(turn)
                turn.append(sought)
                self.size.append(size)
                self.depth.append(self.depth[node] + 1)
                self.up.append(node)
                for links in (low, high, down):
                    links.append(0)
            node = here
        return node

    def path(self, node: int) -> list[int]:
        """The nodes from the root to ``node``."""
        found = [node]
        while found[-1]:
            found.append(self.up[found[-1]])
        return found[::-1]


def medians_first(n: int) -> Iterator[int]:
    """The numbers below ``n``, the middle one first, then the middles of both halves, and so on."""
    open_ranges = deque([(0, n)])
    while open_ranges:
        low, high = open_ranges.popleft()
        if low < high:
            middle = (low + high) // 2
            yield middle
            open_ranges += [(low, middle), (middle + 1, high)]


def _shard_nodes(sequences: list[tuple], before: int, after: int) -> dict[str, list]:
    """All nodes of a shard's sorted ``sequences`` (turns, sizes, members, least id, digest).

    The shard's first sequence shares ``before`` turns with the shard in front, the last one ``after`` turns with the next
    (-1: there is none).  Nodes on those stretches get a key, by which their parts are added up later; only the first shard
    that has such a node counts it as a child and subtracts its one stored copy.
    """
    tree, ends = TernarySearchTree(), {}
    for k in medians_first(len(sequences)):
        ends[k] = tree.insert(*sequences[k][:2])
    n = len(tree.turn)
    members, least, digest = [0] * n, [None] * n, [None] * n
    for k, node in ends.items():
        members[node], least[node], digest[node] = sequences[k][2:]
    first, last = tree.path(ends[0]), tree.path(ends[len(sequences) - 1])
    keys, counted_before = {}, set(first[: before + 1])
    for path, shared in ((first, before), (last, after)):
        running = hashlib.blake2b(digest_size=16)
        for node in path[: shared + 1]:
            if node:
                running.update(tree.turn[node].to_bytes(8, "little", signed=True))
            keys[node] = running.digest()
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    goes_on = last[-1] if after == len(last) - 1 else None
    for node in range(n - 1, -1, -1):
        if not tree.down[node] and node != goes_on:
            leaves[node] = 1
        saved[node] += tree.size[node] * (members[node] - (node not in counted_before))
        if node:
            up = tree.up[node]
            children[up] += node not in counted_before
            members[up] += members[node]
            leaves[up] += leaves[node]
            saved[up] += saved[node]
            least[up] = least[node] if least[up] is None else min(least[up], least[node])
    parents = tree.up
    return {
        "node_key": [keys.get(v) for v in range(n)],
        "parent_key": [keys.get(u) for u in parents],
        "parent_conv_id": [None if u < 0 or u in keys else least[u] for u in parents],
        "conv_id": least,
        "depth": tree.depth,
        "n_convs": members,
        "n_children": children,
        "n_leaves": leaves,
        "saved_tokens": saved,
        "ends_sha256": digest,
    }


def _trie_builder(shared: dict[int, tuple[int, int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, shard, running = [], None, None
        for batch in batches:
            for row in batch.to_pylist():
                shard = row["shard"]
                turns = [said["turn"] for said in row["said"]]
                if sequences and sequences[-1][0] == turns:
                    running.update(b",")
                    sequences[-1][2] += row["members"]
                    sequences[-1][3] = min(sequences[-1][3], row["least"])
                else:
                    running = hashlib.sha256()
                    sequences.append([turns, [said["size"] for said in row["said"]], row["members"], row["least"], running])
                running.update(row["ids"].encode())
        if sequences:
            for own in sequences:
                own[4] = own[4].hexdigest()
            found = pa.Table.from_pydict(_shard_nodes(sequences, *shared[shard]), _NODES)
            yield from found.to_batches(max_chunksize=65_536)

    return run


def encode_turns(turns: DataFrame) -> DataFrame:
    """Add ``turn_id``, a number that stands for the role and text of a turn; null roles and texts are empty ones.

    The number is a hash.  Should two different turns get the same one, all are hashed anew with another seed.
    """
    said = turns.withColumns({"role": F.coalesce("role", F.lit("")), "text": F.coalesce("text", F.lit(""))})
    seed = 0
    while True:
        coded = said.withColumn("turn_id", F.xxhash64(F.lit(seed), "role", "text"))
        other = F.xxhash64(F.lit(~seed), "text", "role")
        if coded.groupBy("turn_id").agg(F.min(other).alias("a"), F.max(other).alias("b")).where("a != b").isEmpty():
            return coded
        seed += 1


def _common_turns(a: Column, b: Column) -> Column:
    """How many turns two sequences share from the start."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False))
    return F.when(differs > 0, differs - 1).otherwise(F.size(a))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct opening of the conversations: the textless root, then every sequence of first turns.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``.  Returns ``conv_id`` (the smallest conversation that opens so),
    ``depth`` in turns, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (openings below that nothing continues,
    itself included), ``saved_tokens`` (code points that storing each opening once would save, below and here) and
    ``ends_sha256`` (digest of the ids, in order, of the conversations that end here).

    Turns are ordered by number, null first, then role and text; a repeated row is a turn of its own.  Null roles and texts
    are empty ones.  Rows without conv_id take no part.  ``conversations`` names further ``conv_id`` values that may have no
    turn; they end at the root.  Without any conversation there is no node.

    Conversations are cut into ranges of their turn numbers, and each range grows one tree.  Openings that neighbouring
    ranges share are added up at the end.  A conversation's turns are held together as numbers, 16 bytes each, never its texts.
    """
    spark, folder = turns.sparkSession, new_run_dir(turns.sparkSession, "trie")
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    coded = encode_turns(turns.where("conv_id IS NOT NULL")).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(F.row_number().over(order).alias("place"), F.col("turn_id").alias("turn"), F.length("text").alias("size")).alias("said"),
    )
    if conversations is not None:
        named = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"))
        coded = coded.unionByName(named.distinct(), allowMissingColumns=True)
    said = F.transform(F.array_sort(F.collect_list("said")), lambda s: F.struct(s["turn"].alias("turn"), s["size"].alias("size")))
    (
        coded.groupBy("conv_id")
        .agg(said.alias("said"))
        .groupBy("said", F.floor(F.col("conv_id") / PIECE_IDS).alias("piece"))
        .agg(F.count("*").alias("members"), F.min("conv_id").alias("least"), F.sort_array(F.collect_list("conv_id")).alias("ids"))
        .withColumn("ids", F.array_join("ids", ","))
        .write.parquet(f"{folder}/sequences")
    )
    sequences = spark.read.parquet(f"{folder}/sequences")
    total = sequences.agg(F.sum(F.size("said") + 1)).first()[0] or 0
    shards = (
        sequences.repartitionByRange(1 + total // SHARD_TURNS, "said")
        .sortWithinPartitions("said", "piece")
        .withColumn("shard", F.spark_partition_id())
        .checkpoint()
    )
    edges = shards.groupBy("shard").agg(F.min("said").alias("first"), F.max("said").alias("last"))
    previous = F.lag("last").over(Window.orderBy("shard"))
    rows = edges.select("shard", F.coalesce(_common_turns(previous, F.col("first")), F.lit(-1)).alias("before")).orderBy("shard").collect()
    after = [row.before for row in rows[1:]] + [-1]
    shared = {row.shard: (row.before, then) for row, then in zip(rows, after, strict=False)}
    kinds = "node_key binary, parent_key binary, " + ", ".join(f"{name} long" for name in _NODES.names[2:-1]) + ", ends_sha256 string"
    shards.drop("piece").mapInArrow(_trie_builder(shared), kinds).write.parquet(f"{folder}/nodes")

    nodes = spark.read.parquet(f"{folder}/nodes")
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    (
        nodes.where("node_key IS NOT NULL")
        .groupBy("node_key", "parent_key", "depth")
        .agg(F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"))
        .write.parquet(f"{folder}/shared")
    )
    merged = spark.read.parquet(f"{folder}/shared")
    whole = nodes.where("node_key IS NULL").unionByName(merged, allowMissingColumns=True)
    parents = merged.select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("shared_parent"))
    linked = whole.where("parent_key IS NOT NULL").join(parents, "parent_key").withColumn("parent_conv_id", F.col("shared_parent"))
    return (
        whole.where("parent_key IS NULL")
        .unionByName(linked.drop("shared_parent"))
        .select(*_NODES.names[3:5], "parent_conv_id", *_NODES.names[5:9], F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
    )

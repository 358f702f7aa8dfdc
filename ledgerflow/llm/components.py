"""Connected components of a link table, by alternating star contractions on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.workspace import shared_dir


def _toward_minimum(edges: DataFrame) -> DataFrame:
    """Hand every node's neighbours the smallest id the node can see; ``edges`` holds both directions."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    return edges.join(least, "u").select("u", "v", F.least("u", "least").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns ``u``, ``v``) with the smallest id it can reach.

    Returns ``node`` and ``root``, one row per linked node.  Each round points larger neighbours, then smaller
    ones, at the least neighbour, so a chain of n links needs about log n rounds.  The links stay distributed;
    each round is checkpointed to the shared folder, which also lets the job survive lost executors.
    """
    shared_dir(links.sparkSession)
    edges = links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    seen = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _toward_minimum(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = _toward_minimum(large)
        edges = (
            small.select(F.col("v").alias("u"), F.col("least").alias("v"))
            .union(small.select("u", F.col("least").alias("v")))
            .where("u != v")
            .distinct()
            .checkpoint()
        )
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        roots.select("node", F.col("node").alias("root"))
    )

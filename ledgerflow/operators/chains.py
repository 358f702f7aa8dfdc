"""Following next-link chains across stored pages.

Chains are walked by pointer doubling: after round k every page knows the page 2^k links on, and every endpoint the
pages that its first 2^(k+1) links reach.  A chain of a thousand pages takes ten rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.sources.workspace import shared_dir


def page_index(pages: DataFrame) -> DataFrame:
    """(endpoint, page, status, next_page, n_results) with one row per stored page."""
    latest = Window.partitionBy("endpoint", "page").orderBy(F.desc("fetched_at"), F.desc("body"))
    one = pages.withColumn("_v", F.row_number().over(latest)).filter("_v = 1")
    link = F.get_json_object("body", "$.next")
    return one.select(
        "endpoint", "page", "status",
        F.when(link.isNotNull() & (link != ""), F.regexp_extract(link, r"[?&]page=(\d+)", 1))
        .try_cast("int").alias("next_page"),
        F.when(link.isNotNull() & (link != ""), F.lit(True)).otherwise(F.lit(False)).alias("has_link"),
        F.coalesce(F.json_array_length(F.get_json_object("body", "$.results")), F.lit(0)).alias("n"),
        F.coalesce(F.array_contains(F.json_object_keys("body"), "results"), F.lit(False)).alias("has_results"),
    )


def follow_chains(pages: DataFrame) -> DataFrame:
    """One row per endpoint whose page 1 is JSON with a ``results`` key:
    pages reached, last page, records summed over visited pages, end reason."""
    shared_dir(pages.sparkSession)
    index = page_index(pages).checkpoint()
    good = index.where("status = 200").select("endpoint", F.col("page").alias("next_page"))
    jumps = index.join(good, ["endpoint", "next_page"]).select("endpoint", "page", F.col("next_page").alias("far")).checkpoint()
    reached = index.where("page = 1 AND has_results").select("endpoint", "page", F.lit(0).cast("long").alias("place"))
    size, step = reached.count(), 1
    while True:
        onward = reached.join(jumps, ["endpoint", "page"]).select("endpoint", F.col("far").alias("page"), (F.col("place") + step).alias("place"))
        # A page of a circle comes again further on; its first place counts.
        reached = reached.unionByName(onward).groupBy("endpoint", "page").agg(F.min("place").alias("place")).checkpoint()
        before, size = size, reached.count()
        if size == before:
            break
        ahead = jumps.select("endpoint", F.col("page").alias("far"), F.col("far").alias("further"))
        jumps = jumps.join(ahead, ["endpoint", "far"]).select("endpoint", "page", F.col("further").alias("far")).checkpoint()
        step *= 2
    walked = reached.join(index, ["endpoint", "page"]).groupBy("endpoint").agg(
        F.count("*").cast("int").alias("pages_reached"),
        F.max(F.struct("place", "page", "has_link", "next_page")).alias("last"),
        F.sum("n").cast("bigint").alias("records"),
    )
    target = index.select("endpoint", F.col("page").alias("target"), "status")
    ends = walked.join(target, (walked["endpoint"] == target["endpoint"]) & (F.col("last.next_page") == F.col("target")), "left")
    reason = (
        F.when(~F.col("last.has_link"), "end")
        .when(F.col("status").isNull(), "missing")
        .when(F.col("status") != 200, "error")
        .otherwise("cycle")
    )
    return ends.select(walked["endpoint"], "pages_reached", F.col("last.page").cast("int").alias("last_page"), "records", reason.alias("end_reason"))

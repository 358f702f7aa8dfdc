"""Gapless row numbers within large groups, without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within(rows: DataFrame, counted: DataFrame, group: str, coarse: str, order: list[str], tie: str) -> DataFrame:
    """Add ``place``, counting from 0 within each ``group`` value in the order of ``coarse``.

    Rows are dealt into cells by ``group``, ``coarse`` and a hash bucket of ``tie``; only a cell's rows, which are few
    even in a hot group, are sorted together by ``order``.  ``counted`` is a stored copy of the same rows that has at
    least ``group``, ``coarse`` and ``tie``: its cell counts give where each cell's numbers start.  ``group``, ``coarse``
    and ``tie`` must not be null.
    """
    buckets = 16 + counted.count() // 1_000_000
    bucket = F.pmod(F.xxhash64(tie), F.lit(buckets)).alias("bucket")
    cells = [group, coarse, "bucket"]
    earlier = Window.partitionBy(group).orderBy(coarse, "bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        counted.select(group, coarse, bucket)
        .groupBy(*cells)
        .agg(F.count("*").alias("in_cell"))
        .select(*cells, F.coalesce(F.sum("in_cell").over(earlier), F.lit(0)).alias("cell_start"))
    )
    within = F.row_number().over(Window.partitionBy(*cells).orderBy(*order))
    return (
        rows.withColumn("bucket", bucket)
        .join(starts, cells)
        .withColumn("place", F.col("cell_start") + within - 1)
        .drop("bucket", "cell_start")
    )

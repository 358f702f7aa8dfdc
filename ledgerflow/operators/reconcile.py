"""Comparing two copies of a table that are nearly equal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys are spread over this many ranges of their hash; both copies of a range are joined only if their digests differ.
RANGES = 65_536


def _digests(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per range of keys, the number of rows and two independent digests of them, whatever their order.

    A null is told from the text that it may look like, as hashing passes over nulls.
    """
    nulls = F.concat(*(F.col(name).isNull().cast("int").cast("string") for name in [*keys, *values]))
    whole = F.struct(*keys, *values, nulls.alias("nulls"))
    return rows.groupBy(_range(keys).alias("range")).agg(
        F.count("*").alias("n"),
        F.bit_xor(F.xxhash64(whole)).alias("first"),
        F.sum(F.xxhash64(F.lit("second"), whole).cast("decimal(38,0)")).alias("second"),
    )


def _range(keys: list[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(RANGES)).cast("int")


def differences(local: DataFrame, remote: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Rows of two tables that differ: the keys, ``difference`` and ``changed_fields``.

    ``new`` rows are only in ``local`` and ``absent`` ones only in ``remote``; for ``changed`` ones the differing ``values``
    are named in their order.  Null equals null, and texts are compared exactly.  Each table holds a key once, never null.
    Digests of key ranges are compared first, so that only rows of ranges with a difference are shuffled and joined.
    """
    both = _digests(local, keys, values).alias("l").join(_digests(remote, keys, values).alias("r"), "range", "full")
    same = F.lit(True)
    for name in ("n", "first", "second"):
        same = same & F.col(f"l.{name}").eqNullSafe(F.col(f"r.{name}"))
    unequal = F.broadcast(both.where(~same).select("range"))  # at most RANGES numbers

    def open_rows(rows: DataFrame, side: str) -> DataFrame:
        kept = rows.withColumn("range", _range(keys)).join(unequal, "range", "left_semi")
        return kept.select(*keys, F.struct(*values).alias(side))

    joined = open_rows(local, "local").join(open_rows(remote, "remote"), keys, "full")
    changed = F.array_compact(F.array(*(F.when(~F.col(f"local.{v}").eqNullSafe(F.col(f"remote.{v}")), F.lit(v)) for v in values)))
    kind = F.when(F.col("remote").isNull(), "new").when(F.col("local").isNull(), "absent").when(F.size(changed) > 0, "changed")
    found = joined.select(*keys, kind.alias("difference"), F.when(kind == "changed", changed).alias("changed_fields"))
    return found.where("difference IS NOT NULL")

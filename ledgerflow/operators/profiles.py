"""Column profiles that add up: small sketches per file, from which any period is profiled without its records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Precision of the sketches: distinct counts within about 1 %, ranks of quantiles within about 0.7 %.
DISTINCT_BITS, QUANTILE_ITEMS = 14, 400

QUARTILES = {"approx_q1": 0.25, "approx_median": 0.5, "approx_q3": 0.75}


def file_profiles(records: DataFrame, file: str, columns: list[str]) -> DataFrame:
    """A profile of each column in each file: ``records``, ``missing`` (null or NaN) and two sketches.

    ``distinct`` is a sketch of the other values, text compared exactly; ``ranks``, for number columns, one of their order.
    """
    kinds = {field.name: field.dataType for field in records.schema}

    def profile(name: str) -> Column:
        number = isinstance(kinds[name], T.NumericType)
        value = F.nanvl(F.col(name).cast("double"), F.lit(None)) if number else F.col(name).cast("string")
        ranks = F.kll_sketch_agg_double(value, F.lit(QUANTILE_ITEMS)) if number else F.lit(None).cast("binary")
        missing = F.count("*") - F.count(value)
        # Zero has two signs as a number and one as text.
        distinct = F.hll_sketch_agg((value + F.lit(0.0)).cast("string") if number else value, F.lit(DISTINCT_BITS))
        return F.struct(F.lit(name).alias("column_name"), F.count("*").alias("records"), missing.alias("missing"), distinct.alias("distinct"), ranks.alias("ranks"))

    wide = records.groupBy(F.col(file).alias("file_name")).agg(*(profile(name).alias(name) for name in columns))
    return wide.select("file_name", F.explode(F.array(*columns)).alias("profile")).select("file_name", "profile.*")


def merge_profiles(profiles: DataFrame, *groups: str) -> DataFrame:
    """One profile for each of ``groups`` and column, from stored ones: counts add up and sketches merge."""
    merged = profiles.groupBy(*groups, "column_name").agg(
        F.sum("records").alias("records"),
        F.sum("missing").alias("missing"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct")).alias("approx_distinct"),
        F.kll_merge_agg_double("ranks").alias("ranks"),
        F.count("ranks").alias("ranked"),
    )
    some = (F.col("ranked") > 0) & (F.col("records") > F.col("missing"))
    quartiles = [F.when(some, F.kll_sketch_get_quantile_double("ranks", F.lit(share))).alias(name) for name, share in QUARTILES.items()]
    return merged.select(*groups, "column_name", "records", "missing", "approx_distinct", *quartiles)

"""Exact quantiles against Spark's own, which holds all distinct values in memory."""

from pyspark.sql import functions as F

from ledgerflow.operators import quantiles

FRACTIONS = [0.0, 0.25, 0.5, 0.9, 1.0]


def test_quantiles_equal_percentile(spark):
    """Many distinct values, heavy ties, far outliers, infinities, few values, one value and none."""
    rows = spark.range(400_000).select(
        F.xxhash64("id").cast("double").alias("spread"),
        F.pmod("id", F.lit(2)).cast("double").alias("ties"),
        F.when(F.col("id") % 3 > 0, F.exp(F.pmod(F.xxhash64("id"), F.lit(1400)) - 700.0)).alias("scales"),
        F.when(F.col("id") < 5, F.col("id") * 1.5).when(F.col("id") == 5, F.lit(float("inf"))).alias("few"),
        F.when(F.col("id") == 7, F.lit(-3.0)).alias("one"),
        F.lit(None).cast("double").alias("none"),
    )
    expected = rows.agg(*(F.percentile(c, FRACTIONS).alias(c) for c in rows.columns)).first().asDict()
    found = quantiles.exact_quantiles(rows, {c: F.col(c) for c in rows.columns}, FRACTIONS)
    assert found == expected


def test_every_rank_is_found_by_narrowing(spark, monkeypatch):
    """With rough candidates and little room, the search takes many steps and still finds each rank."""
    monkeypatch.setattr(quantiles, "ACCURACY", 10)
    monkeypatch.setattr(quantiles, "FEW", 2)
    values = sorted([1.0] * 20 + [2.0, 3.5] + [4.0] * 9 + [float(v * v) for v in range(40)])
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    ranks = range(0, len(values), 7)
    found = quantiles.exact_quantiles(rows, {"v": F.col("v")}, [r / (len(values) - 1) for r in ranks])
    assert [round(v, 9) for v in found["v"]] == [values[r] for r in ranks]

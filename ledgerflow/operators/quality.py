"""Data-quality profiles of any table.

Each profile scans the table a fixed number of times whatever its column
count: one wide aggregate for per-column statistics, one grouping for whole-row
duplicates, one unpivoted grouping for value frequencies, and one pass to count
values outside fences computed from a one-row aggregate.  Results are long
tables, one row per column or issue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.numbers import round_half_even
from ledgerflow.operators.quantiles import exact_quantiles

MISSING_ISSUE_PCT = 20.0
ID_LIKE_SHARE = 0.9
IQR_FACTOR = 1.5
Z_LIMIT = 3.0


def _missing(df: DataFrame, col: str) -> Column:
    c = F.col(col)
    dtype = df.schema[col].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def numeric_columns(df: DataFrame, cols: list[str]) -> list[str]:
    """Numeric columns among ``cols`` (booleans and text are not numeric)."""
    return [c for c in cols if isinstance(df.schema[c].dataType, T.NumericType)]


def text_columns(df: DataFrame, cols: list[str]) -> list[str]:
    return [c for c in cols if isinstance(df.schema[c].dataType, T.StringType)]


def _values(df: DataFrame, col: str) -> Column:
    """The column as double with NaN as NULL."""
    c = F.col(col).cast("double")
    return F.nanvl(c, F.lit(None).cast("double"))


def null_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row: ``_n`` and the null count of every column (one pass)."""
    return df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(_missing(df, c)).alias(c) for c in cols],
    )


def _long(one_row: DataFrame, cols: list[str], value_name: str) -> DataFrame:
    return one_row.select(
        "_n",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias(value_name))
                    for c in cols
                ]
            )
        ).alias("_c"),
    ).select("_n", "_c.column_name", f"_c.{value_name}")


def profile_missing(df: DataFrame, cols: list[str]) -> DataFrame:
    """Columns with nulls: count, percent (2 places), issue above a fifth empty."""
    raw_pct = F.col("null_count") / F.col("_n") * F.lit(100.0)
    return (
        _long(null_counts(df, cols), cols, "null_count")
        .filter(F.col("null_count") > 0)
        .select(
            "column_name",
            "null_count",
            round_half_even(raw_pct, 2).alias("null_pct"),
            (raw_pct > MISSING_ISSUE_PCT).alias("issue"),
        )
    )


def profile_duplicates(df: DataFrame, cols: list[str]) -> DataFrame:
    """Whole-row duplicates over ``cols``: copies after the first, nulls equal."""
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    stats = groups.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    )
    dup = F.col("rows") - F.col("distinct_rows")
    return stats.select(
        "rows",
        "distinct_rows",
        dup.alias("duplicate_rows"),
        F.when(F.col("rows") == 0, F.lit(0.0))
        .otherwise(round_half_even(dup / F.col("rows") * F.lit(100.0), 2))
        .alias("duplicate_pct"),
        (dup > 0).alias("issue"),
    )


def profile_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """min, max, mean, sample std (0 below two values) and missing per numeric column."""
    nums = numeric_columns(df, cols)
    if not nums:
        return df.sparkSession.createDataFrame(
            [], "column_name string, min double, max double, mean double, std double, missing bigint"
        )
    aggs = []
    for c in nums:
        v = _values(df, c)
        aggs += [
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
            F.avg(v).alias(f"{c}__mean"),
            F.coalesce(F.stddev_samp(v), F.lit(0.0)).alias(f"{c}__std"),
            F.count_if(v.isNull()).cast("bigint").alias(f"{c}__missing"),
        ]
    wide = df.agg(*aggs)
    return wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__min").alias("min"),
                        F.col(f"{c}__max").alias("max"),
                        F.col(f"{c}__mean").alias("mean"),
                        F.col(f"{c}__std").alias("std"),
                        F.col(f"{c}__missing").alias("missing"),
                    )
                    for c in nums
                ]
            )
        ).alias("s")
    ).select("s.*")


def _fence_counts(df: DataFrame, fences: dict[str, tuple], outside) -> dict[str, int]:
    """Count, per column, values for which ``outside(value, fence)`` holds (one pass)."""
    aggs = [
        F.count_if(outside(_values(df, c), fence)).alias(c)
        for c, fence in fences.items()
        if fence is not None
    ]
    if not aggs:
        return {c: 0 for c in fences}
    row = df.agg(*aggs).first()
    return {c: (int(row[c]) if fences[c] is not None else 0) for c in fences}


def outliers_iqr(df: DataFrame, cols: list[str], approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Values strictly outside [q1 - 1.5 IQR, q3 + 1.5 IQR] per numeric column.

    Exact quartiles interpolate linearly at p * (n - 1) and are found in a few
    passes of bounded memory.  ``approximate=True`` uses ``percentile_approx``
    (rank error 1 / accuracy) in one pass; the outlier count for the returned
    fences is exact either way.
    """
    spark = df.sparkSession
    schema = "column_name string, q1 double, q3 double, lower double, upper double, outlier_count bigint"
    nums = numeric_columns(df, cols)
    if not nums:
        return spark.createDataFrame([], schema)
    values = {c: _values(df, c).cast("double") for c in nums}
    if approximate:
        qrow = df.agg(*(F.percentile_approx(v, [0.25, 0.75], accuracy).alias(c) for c, v in values.items())).first()
    else:
        qrow = exact_quantiles(df, values, [0.25, 0.75])
    fences = {}
    for c in nums:
        q = qrow[c]
        if q is None or q[0] is None:
            fences[c] = None
        else:
            q1, q3 = float(q[0]), float(q[1])
            iqr = q3 - q1
            fences[c] = (q1, q3, q1 - IQR_FACTOR * iqr, q3 + IQR_FACTOR * iqr)
    counts = _fence_counts(df, fences, lambda v, f: (v < F.lit(f[2])) | (v > F.lit(f[3])))
    rows = [
        (c, *(fences[c] if fences[c] else (None, None, None, None)), counts[c]) for c in nums
    ]
    return spark.createDataFrame(rows, schema)


def outliers_zscore(df: DataFrame, cols: list[str]) -> DataFrame:
    """Values with |x - mean| / sample std > 3; 0 when the std is 0 or undefined."""
    spark = df.sparkSession
    nums = numeric_columns(df, cols)
    schema = "column_name string, outlier_count bigint"
    if not nums:
        return spark.createDataFrame([], schema)
    stats = df.agg(
        *[F.avg(_values(df, c)).alias(f"{c}__m") for c in nums],
        *[F.stddev_samp(_values(df, c)).alias(f"{c}__s") for c in nums],
    ).first()
    fences = {}
    for c in nums:
        m, s = stats[f"{c}__m"], stats[f"{c}__s"]
        fences[c] = (m, s) if (s is not None and s > 0) else None
    counts = _fence_counts(
        df, fences, lambda v, f: F.abs((v - F.lit(f[0])) / F.lit(f[1])) > Z_LIMIT
    )
    return spark.createDataFrame([(c, counts[c]) for c in nums], schema)


def profile_categorical(df: DataFrame, cols: list[str], top: int = 3) -> DataFrame:
    """Per text column: distinct count, top values and counts, missing, id-likeness.

    Columns are unpivoted to (column_name, value), grouped once, and ranked
    with a top-k window that Spark limits per partition before the shuffle.
    """
    texts = text_columns(df, cols)
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in texts])
        ).alias("_c")
    ).select("_c.column_name", "_c.value")
    freq = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    per_col = freq.groupBy("column_name").agg(
        F.count("value").cast("bigint").alias("distinct_count"),
        F.sum("cnt").alias("_n"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("cnt"))), F.lit(0)).cast("bigint").alias("missing"),
    )
    w = Window.partitionBy("column_name").orderBy(F.desc("cnt"), F.asc("value"))
    tops = (
        freq.filter(F.col("value").isNotNull())
        .withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") <= top)
        .groupBy("column_name")
        .agg(F.sort_array(F.collect_list(F.struct("_r", "value", "cnt"))).alias("_t"))
    )
    names = df.sparkSession.createDataFrame([(c,) for c in texts], "column_name string")
    return (
        names.join(per_col, "column_name", "left")
        .join(tops, "column_name", "left")
        .select(
            "column_name",
            F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
            F.coalesce(F.transform("_t", lambda s: s["value"]), F.array().cast("array<string>")).alias("top_values"),
            F.coalesce(F.transform("_t", lambda s: s["cnt"]), F.array().cast("array<bigint>")).alias("top_counts"),
            F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"),
            F.coalesce(F.col("distinct_count") > F.col("_n") * F.lit(ID_LIKE_SHARE), F.lit(False)).alias("id_like"),
        )
    )


def quality_score(df: DataFrame, cols: list[str]) -> DataFrame:
    """Overall 0-100 score with its three deductions (missing, duplicates, outliers)."""
    spark = df.sparkSession
    nulls = null_counts(df, cols).first()
    n = int(nulls["_n"])
    dup = profile_duplicates(df, cols).first()
    outl = outliers_iqr(df, cols).agg(F.sum("outlier_count")).first()[0] or 0
    if n == 0:
        missing_p = dup_p = out_p = 0.0
    else:
        null_cells = sum(int(nulls[c]) for c in cols)
        missing_p = min(20.0, null_cells / (n * len(cols)) * 100)
        dup_p = min(15.0, float(dup["duplicate_pct"]))
        out_p = min(10.0, outl / 10)
    base = spark.createDataFrame(
        [(missing_p, dup_p, float(out_p))],
        "missing_penalty double, duplicate_penalty double, outlier_penalty double",
    )
    return base.select(
        "*",
        round_half_even(
            F.greatest(F.lit(0.0), F.lit(100.0) - F.col("missing_penalty") - F.col("duplicate_penalty") - F.col("outlier_penalty")),
            1,
        ).alias("quality_score"),
    )


def quality_issues(df: DataFrame, cols: list[str]) -> DataFrame:
    """Every issue the profiler raises, in check order (missing, duplicates, types, outliers, id_like)."""
    spark = df.sparkSession
    missing = profile_missing(df, cols).filter("issue").select(
        F.lit(1).alias("check_order"), F.lit("missing").alias("check"), "column_name",
        F.col("null_pct").cast("double").alias("measure"),
    )
    dups = profile_duplicates(df, cols).filter("issue").select(
        F.lit(2).alias("check_order"), F.lit("duplicates").alias("check"),
        F.lit(None).cast("string").alias("column_name"), F.col("duplicate_rows").cast("double").alias("measure"),
    )
    # Typed columns hold one value type plus NULL, so the mixed-type check
    # (more than two types) cannot fire on them; raw cells use sheet_column_types.
    types = spark.createDataFrame([], "check_order int, check string, column_name string, measure double")
    outl = outliers_iqr(df, cols).filter(F.col("outlier_count") > 0).select(
        F.lit(4).alias("check_order"), F.lit("outliers").alias("check"), "column_name",
        F.col("outlier_count").cast("double").alias("measure"),
    )
    ids = profile_categorical(df, cols).filter("id_like").select(
        F.lit(5).alias("check_order"), F.lit("id_like").alias("check"), "column_name",
        F.col("distinct_count").cast("double").alias("measure"),
    )
    return missing.unionByName(dups).unionByName(types).unionByName(outl).unionByName(ids)


THRESHOLDS = {
    "max_missing_pct": 20.0,
    "duplicate_pct": 5.0,
    "outlier_count": 50.0,
    "quality_score": 0.8,
}


def check_thresholds(df: DataFrame, cols: list[str], thresholds: dict[str, float] | None = None) -> DataFrame:
    """Pass or fail per configured rule; a failure does not stop anything."""
    t = {**THRESHOLDS, **(thresholds or {})}
    spark = df.sparkSession
    nulls = null_counts(df, cols).first()
    n = int(nulls["_n"])
    max_missing = max((int(nulls[c]) / n * 100 for c in cols), default=0.0) if n else 0.0
    dup_pct = float(profile_duplicates(df, cols).first()["duplicate_pct"])
    outl = float(outliers_iqr(df, cols).agg(F.sum("outlier_count")).first()[0] or 0)
    score = float(quality_score(df, cols).first()["quality_score"]) / 100
    rows = [
        ("max_missing_pct", max_missing, t["max_missing_pct"], max_missing <= t["max_missing_pct"]),
        ("duplicate_pct", dup_pct, t["duplicate_pct"], dup_pct <= t["duplicate_pct"]),
        ("outlier_count", outl, t["outlier_count"], outl <= t["outlier_count"]),
        ("quality_score", score, t["quality_score"], score >= t["quality_score"]),
    ]
    return spark.createDataFrame(rows, "rule string, measured double, threshold double, passed boolean")


def profile_shape(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, column count and column names of a table."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table_name).alias("table_name"),
        F.col("rows").cast("bigint"),
        F.lit(len(df.columns)).alias("column_count"),
        F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
    )


def approx_distinct_profile(df: DataFrame, cols: list[str], rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct estimates per text column, in one pass."""
    texts = text_columns(df, cols)
    wide = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.approx_count_distinct(c, rsd).alias(c) for c in texts],
    )
    return _long(wide, texts, "approx_distinct").select(
        "column_name",
        F.col("_n").cast("bigint").alias("n"),
        "approx_distinct",
        (F.col("approx_distinct") > F.col("_n") * F.lit(ID_LIKE_SHARE)).alias("id_like"),
    )

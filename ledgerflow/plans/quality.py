"""Data-quality jobs over the raw feedback records and the raw export tables.

The feedback profile covers its nine raw columns; lineage columns
(``source_file``, ``record_no``) are left out and repeated rows count.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import quality as Q
from ledgerflow.plans.sqlparts import round2
from ledgerflow.sources.landed import ENTITY_TABLES, read_table
from ledgerflow.sources.workspace import new_run_dir

FEEDBACK_RAW = [
    "feedback_id", "customer", "feedback_type", "rating", "comment", "submitted_date",
    "responded", "response_days", "source",
]
FEEDBACK_TEXT = [c for c in FEEDBACK_RAW if c not in ("rating", "responded")]


def _feedback(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "feedback_records").select(*FEEDBACK_RAW)


def profile_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.profile_missing(_feedback(spark, source_dir), FEEDBACK_RAW)


def _null_unpivot() -> str:
    parts = [
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
        + (" OR isnan(rating)" if c == "rating" else "")
        + ") AS null_count, count(*) AS n FROM feedback_records"
        for c in FEEDBACK_RAW
    ]
    return " UNION ALL ".join(parts)


PROFILE_MISSING_SQL = f"""
SELECT column_name, CAST(null_count AS BIGINT) AS null_count, {round2('null_count / n * 100')} AS null_pct,
  null_count / n * 100 > 20 AS issue
FROM ({_null_unpivot()}) WHERE null_count > 0
"""


def profile_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.profile_duplicates(_feedback(spark, source_dir), FEEDBACK_RAW)


_DUPS = f"""(SELECT CAST(count(*) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT {', '.join(FEEDBACK_RAW)} FROM feedback_records)) AS BIGINT) AS distinct_rows
  FROM feedback_records)"""

PROFILE_DUPLICATES_SQL = f"""
SELECT rows, distinct_rows, rows - distinct_rows AS duplicate_rows,
  CASE WHEN rows = 0 THEN 0.0 ELSE {round2('(rows - distinct_rows) / rows * 100')} END AS duplicate_pct,
  rows - distinct_rows > 0 AS issue
FROM {_DUPS}
"""


def profile_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.profile_numeric(_feedback(spark, source_dir), FEEDBACK_RAW)


PROFILE_NUMERIC_SQL = """
SELECT 'rating' AS column_name, min(rating) AS min, max(rating) AS max, avg(rating) AS mean,
  coalesce(stddev_samp(rating), 0) AS std, CAST(count(*) FILTER (WHERE rating IS NULL) AS BIGINT) AS missing
FROM feedback_records
"""


def outliers_iqr(spark: SparkSession, source_dir: str) -> DataFrame:
    counted = Q.outliers_iqr(_feedback(spark, source_dir), FEEDBACK_RAW)
    return counted.withColumn("issue", F.col("outlier_count") > 0)


_IQR = """(SELECT q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM
  (SELECT quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.75) AS q3 FROM feedback_records))"""

OUTLIERS_IQR_SQL = f"""
SELECT *, outlier_count > 0 AS issue FROM (SELECT 'rating' AS column_name, q1, q3, lower, upper,
  CAST((SELECT count(*) FROM feedback_records WHERE rating < lower OR rating > upper) AS BIGINT) AS outlier_count
  FROM {_IQR})
"""


def outliers_zscore(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.outliers_zscore(_feedback(spark, source_dir), FEEDBACK_RAW)


OUTLIERS_ZSCORE_SQL = """
WITH s AS (SELECT avg(rating) AS m, stddev_samp(rating) AS sd FROM feedback_records)
SELECT 'rating' AS column_name,
  CAST(CASE WHEN sd > 0 THEN (SELECT count(*) FROM feedback_records WHERE abs((rating - m) / sd) > 3) ELSE 0 END AS BIGINT) AS outlier_count
FROM s
"""


def profile_categorical(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.profile_categorical(_feedback(spark, source_dir), FEEDBACK_RAW)


def _categorical_sql() -> str:
    parts = []
    for c in FEEDBACK_TEXT:
        parts.append(
            f"""SELECT '{c}' AS column_name,
  (SELECT count(DISTINCT {c}) FROM feedback_records) AS distinct_count,
  (SELECT coalesce(list(v ORDER BY n DESC, v), []) FROM (SELECT {c} AS v, count(*) AS n FROM feedback_records
     WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 3)) AS top_values,
  (SELECT coalesce(list(n ORDER BY n DESC, v), []) FROM (SELECT {c} AS v, count(*) AS n FROM feedback_records
     WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 3)) AS top_counts,
  (SELECT count(*) FROM feedback_records WHERE {c} IS NULL) AS missing,
  (SELECT count(DISTINCT {c}) FROM feedback_records) > 0.9 * (SELECT count(*) FROM feedback_records) AS id_like"""
        )
    inner = "\nUNION ALL ".join(parts)
    return f"""SELECT column_name, CAST(distinct_count AS BIGINT) AS distinct_count,
  CAST(top_values AS VARCHAR[]) AS top_values, CAST(top_counts AS BIGINT[]) AS top_counts,
  CAST(missing AS BIGINT) AS missing, id_like FROM ({inner})
"""


PROFILE_CATEGORICAL_SQL = _categorical_sql()


def quality_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.quality_score(_feedback(spark, source_dir), FEEDBACK_RAW)


_NULL_CELLS = " + ".join(
    f"count(*) FILTER (WHERE {c} IS NULL" + (" OR isnan(rating)" if c == "rating" else "") + ")"
    for c in FEEDBACK_RAW
)

_PENALTIES = f"""WITH d AS (SELECT * FROM {_DUPS}),
i AS {_IQR},
o AS (SELECT count(*) AS outliers FROM feedback_records, i WHERE rating < lower OR rating > upper),
m AS (SELECT count(*) AS n, {_NULL_CELLS} AS null_cells FROM feedback_records),
p AS (SELECT
  CASE WHEN n = 0 THEN 0.0 ELSE least(20.0, null_cells / (n * 9) * 100) END AS missing_penalty,
  CASE WHEN n = 0 THEN 0.0 ELSE least(15.0, {round2('(rows - distinct_rows) / rows * 100')}) END AS duplicate_penalty,
  CASE WHEN n = 0 THEN 0.0 ELSE least(10.0, outliers / 10) END AS outlier_penalty
  FROM m, d, o)
"""

QUALITY_SCORE_SQL = _PENALTIES + """
SELECT missing_penalty, duplicate_penalty, outlier_penalty,
  round_even(greatest(0.0, 100 - missing_penalty - duplicate_penalty - outlier_penalty) * 10, 0) / 10 AS quality_score
FROM p
"""


def check_thresholds(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_thresholds(_feedback(spark, source_dir), FEEDBACK_RAW)


CHECK_THRESHOLDS_SQL = _PENALTIES + f""",
mm AS (SELECT coalesce(max(null_count / n * 100), 0) AS v FROM ({_null_unpivot()})),
s AS (SELECT round_even(greatest(0.0, 100 - missing_penalty - duplicate_penalty - outlier_penalty) * 10, 0) / 10 AS score FROM p)
SELECT 'max_missing_pct' AS rule, v AS measured, 20.0 AS threshold, v <= 20 AS passed FROM mm
UNION ALL SELECT 'duplicate_pct', {round2('(rows - distinct_rows) / rows * 100')}, 5.0,
  {round2('(rows - distinct_rows) / rows * 100')} <= 5 FROM d
UNION ALL SELECT 'outlier_count', CAST(outliers AS DOUBLE), 50.0, outliers <= 50 FROM o
UNION ALL SELECT 'quality_score', score / 100, 0.8, score / 100 >= 0.8 FROM s
"""


def feedback_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Issues in check order; the report and the score are written as one JSON document."""
    df = _feedback(spark, source_dir)
    issues = Q.quality_issues(df, FEEDBACK_RAW)
    out = new_run_dir(spark, "quality_report")
    write_quality_report(issues, Q.quality_score(df, FEEDBACK_RAW), out)
    return issues


def write_quality_report(issues: DataFrame, score: DataFrame, out_dir: str) -> None:
    """Write the issues and the score as one JSON document (the report is small)."""
    doc = issues.agg(
        F.sort_array(F.collect_list(F.struct("check_order", "check", "column_name", "measure"))).alias("issues")
    ).join(score.select(F.struct("*").alias("score")))
    doc.coalesce(1).write.json(out_dir)


FEEDBACK_QUALITY_REPORT_SQL = f"""
SELECT 1 AS check_order, 'missing' AS "check", column_name, {round2('null_count / n * 100')} AS measure
FROM ({_null_unpivot()}) WHERE null_count / n * 100 > 20
UNION ALL
SELECT 2, 'duplicates', NULL, CAST(rows - distinct_rows AS DOUBLE) FROM {_DUPS} WHERE rows - distinct_rows > 0
UNION ALL
SELECT 4, 'outliers', 'rating', CAST(outlier_count AS DOUBLE) FROM ({OUTLIERS_IQR_SQL}) WHERE outlier_count > 0
UNION ALL
SELECT 5, 'id_like', column_name, CAST(distinct_count AS DOUBLE) FROM ({PROFILE_CATEGORICAL_SQL}) WHERE id_like
"""


def profile_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    parts = [Q.profile_shape(read_table(spark, source_dir, t), t) for t in ENTITY_TABLES.values()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def approx_outliers_iqr(spark: SparkSession, source_dir: str) -> DataFrame:
    df = read_table(spark, source_dir, "opportunity_records")
    return Q.outliers_iqr(df, ["amount", "probability", "actual_revenue"], approximate=True)


def approx_distinct_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    df = read_table(spark, source_dir, "opportunity_records")
    cols = [c for c in df.columns if c not in ("source_file", "record_no")]
    return Q.approx_distinct_profile(df, cols)



"""Sales CSV files: per-file summaries, head samples and the record-file ETL.

The landed ``sales_entries`` table holds the CSV lines (values as text) with
their file name and line number (the header is line 1).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.operators.cleaning import lower_strip_columns, nullify_sentinels
from ledgerflow.sources.files import write_records
from ledgerflow.sources.landed import read_table
from ledgerflow.sources.workspace import new_run_dir

SALES_VALUES = ["date", "category", "amount", "product"]


def mean_cents(total: str, count: str) -> Column:
    """Mean of amounts in cents, rounded half to even once: whole cents, and the exact rest compared with one half."""
    micro = F.expr(f"CAST(abs({total}) * 1000000 AS decimal(38,0))")
    unit = (F.col(count) * 10_000).cast("decimal(38,0)")
    whole = F.floor((micro - micro % unit) / unit)
    twice = (micro % unit) * 2
    up = (twice > unit) | ((twice == unit) & (whole % 2 == 1))
    return (whole + up.cast("int")).cast("double") * F.when(F.col(total) < 0, -1).otherwise(1)


def summarize_sales(entries: DataFrame, top: int = 3) -> DataFrame:
    """Per file: transactions, exact total and mean amount, top categories by line count.

    Category ties go to the category whose first line comes first.  The top-k
    per file is a window with a row limit, which Spark applies per partition
    before the shuffle.
    """
    amount = F.col("amount").try_cast("decimal(38,6)")
    totals = entries.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum(amount).alias("_sum"),
        F.count(amount).alias("_n"),
    )
    cats = entries.groupBy("file_name", "category").agg(
        F.count(F.lit(1)).alias("cnt"), F.min("line_no").alias("first_line")
    )
    w = Window.partitionBy("file_name").orderBy(F.desc("cnt"), F.asc("first_line"))
    ranked = cats.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= top)
    wide = ranked.groupBy("file_name").agg(
        *[F.max(F.when(F.col("_r") == i, F.col("category"))).alias(f"top_category_{i}") for i in range(1, top + 1)],
        *[F.max(F.when(F.col("_r") == i, F.col("cnt"))).cast("bigint").alias(f"top_count_{i}") for i in range(1, top + 1)],
    )
    out = totals.join(wide, "file_name", "left")
    cols = ["file_name", F.col("total_transactions").cast("bigint").alias("total_transactions"),
            F.coalesce(F.bround(F.col("_sum"), 2), F.lit(0)).cast("double").alias("total_revenue"),
            F.coalesce(mean_cents("_sum", "_n") / 100, F.lit(0.0)).alias("average_sale")]
    for i in range(1, top + 1):
        cols += [f"top_category_{i}", f"top_count_{i}"]
    return out.select(*cols)


def sales_csv_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-file sales report; each file's report is also written as JSON."""
    report = summarize_sales(read_table(spark, source_dir, "sales_entries"))
    out = new_run_dir(spark, "sales_reports")
    report.write.partitionBy("file_name").json(out)
    return report


SALES_CSV_REPORT_SQL = """
WITH t AS (SELECT file_name, count(*) AS total_transactions, sum(CAST(amount AS DECIMAL(38,6))) AS s,
             count(CAST(amount AS DECIMAL(38,6))) AS n FROM sales_entries GROUP BY file_name),
c AS (SELECT file_name, category, count(*) AS cnt, row_number() OVER (PARTITION BY file_name
        ORDER BY count(*) DESC, min(line_no)) AS r FROM sales_entries GROUP BY file_name, category)
SELECT t.file_name, CAST(total_transactions AS BIGINT) AS total_transactions,
  CAST(round_even(s, 2) AS DOUBLE) AS total_revenue, CAST(round_even(s / n, 2) AS DOUBLE) AS average_sale,
  max(CASE WHEN r = 1 THEN category END) AS top_category_1, CAST(max(CASE WHEN r = 1 THEN cnt END) AS BIGINT) AS top_count_1,
  max(CASE WHEN r = 2 THEN category END) AS top_category_2, CAST(max(CASE WHEN r = 2 THEN cnt END) AS BIGINT) AS top_count_2,
  max(CASE WHEN r = 3 THEN category END) AS top_category_3, CAST(max(CASE WHEN r = 3 THEN cnt END) AS BIGINT) AS top_count_3
FROM t LEFT JOIN c ON c.file_name = t.file_name GROUP BY t.file_name, total_transactions, s, n
"""


def head_lines(entries: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` data lines of each file, values unchanged."""
    w = Window.partitionBy("file_name").orderBy("line_no")
    return (
        entries.withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= n)
        .select("file_name", "position", "line_no", *SALES_VALUES)
    )


def sales_file_head(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    return head_lines(read_table(spark, source_dir, "sales_entries"), n)


SALES_FILE_HEAD_SQL = """
SELECT file_name, CAST(position AS INTEGER) AS position, line_no, date, category, amount, product FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS position FROM sales_entries)
WHERE position <= 3
"""


def clean_records(entries: DataFrame, run_ts: str) -> DataFrame:
    """Normalise names, null the sentinel strings, stamp run time and source."""
    df = nullify_sentinels(lower_strip_columns(entries), [c for c in SALES_VALUES])
    return df.select(
        "file_name", "line_no", *SALES_VALUES,
        F.lit(run_ts).alias("processed_date"),
        F.col("file_name").alias("data_source"),
    )


def records_file_etl(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Clean the sales records and write them out (JSON for a ``.json`` target, else CSV)."""
    run_ts = dt.datetime.now().isoformat()
    cleaned = clean_records(read_table(spark, source_dir, "sales_entries"), run_ts)
    out = target or f"{new_run_dir(spark, 'records_etl')}/sales_records.json"
    write_records(cleaned, out)
    return cleaned



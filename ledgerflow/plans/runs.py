"""Scheduled-run step logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.dates import parse_iso_timestamp
from ledgerflow.functions.numbers import percent
from ledgerflow.plans.sqlparts import ts
from ledgerflow.sources.landed import read_table


def summarize_runs(log: DataFrame) -> DataFrame:
    """Per run: entries, completed and failed steps, success rates, duration.

    ``success_rate`` divides by all entries, STARTED ones included, as the
    historical run report does; ``finished_success_rate`` counts finished steps.
    """
    at = parse_iso_timestamp("logged_at")
    runs = log.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("status") == "COMPLETED").alias("completed"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.min(at).alias("started_at"),
        F.max(at).alias("ended_at"),
    )
    return runs.select(
        "run_id",
        "entries",
        "completed",
        "failed",
        percent(F.col("completed"), F.col("entries")).alias("success_rate"),
        percent(F.col("completed"), F.col("completed") + F.col("failed")).alias("finished_success_rate"),
        "started_at",
        "ended_at",
        (F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at")) / F.lit(1e6)).alias(
            "duration_seconds"
        ),
        (F.col("failed") > 0).alias("failed_run"),
    )


def run_log_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return summarize_runs(read_table(spark, source_dir, "run_log"))


RUN_LOG_SUMMARY_SQL = f"""
SELECT run_id, count(*) AS entries, count(*) FILTER (WHERE status = 'COMPLETED') AS completed,
  count(*) FILTER (WHERE status = 'FAILED') AS failed,
  CAST(count(*) FILTER (WHERE status = 'COMPLETED') AS DOUBLE) / count(*) * 100 AS success_rate,
  CAST(count(*) FILTER (WHERE status = 'COMPLETED') AS DOUBLE)
    / NULLIF(count(*) FILTER (WHERE status IN ('COMPLETED', 'FAILED')), 0) * 100 AS finished_success_rate,
  min({ts('logged_at')}) AS started_at, max({ts('logged_at')}) AS ended_at,
  date_diff('microsecond', min({ts('logged_at')}), max({ts('logged_at')})) / 1e6 AS duration_seconds,
  count(*) FILTER (WHERE status = 'FAILED') > 0 AS failed_run
FROM run_log GROUP BY run_id
"""

"""Stored summaries that each load updates from the changed ids alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import warehouse as W
from ledgerflow.operators.entities import opportunity_columns
from ledgerflow.operators.totals import Summary, daily_sales_changes
from ledgerflow.plans.current import opportunity_versions
from ledgerflow.plans.sqlparts import OPP_REJECT, nan_null, ts
from ledgerflow.sources import tablestore as T


def refresh_summary(spark: SparkSession, warehouse_root: str, summary: Summary) -> DataFrame:
    """Bring a stored summary up to date with its warehouse table, and return the report.

    The totals remember the last load they hold.  Of later loads, only the ids they bring are looked up in the table as it
    was then: their earlier rows leave the totals and their current ones join.  A run after a failure therefore goes on from
    what is stored, and one without new loads changes nothing.
    """
    table, folder = W.stored_table(warehouse_root, summary.entity), f"{warehouse_root}/totals/{summary.name}"
    stored, last = T.read_current(spark, folder), table.last_load(spark)
    held = stored.select("upto").first() if stored is not None else None
    upto = held.upto if held else 0
    if upto < last:
        new = table.loads(spark, upto, last)
        before = table.read(spark, upto) if upto else None
        if before is None:
            changes = table.current(new).withColumn("sign", F.lit(1))
        else:
            replaced = before.join(new.select(table.key).distinct(), table.key, "left_semi").withColumn("v", F.lit(0))
            now = table.current(replaced.unionByName(new))
            changes = now.withColumn("sign", F.lit(1)).unionByName(replaced.withColumn("sign", F.lit(-1)))
        totals = summary.totals(changes)
        totals = summary.add(stored, totals) if before is not None else totals
        stored = spark.read.parquet(T.write_new_version(totals.withColumn("upto", F.lit(last)), folder))
    return summary.report(stored)


def sales_summary_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each day's exports changed the sales summary."""
    versions = opportunity_versions(spark, source_dir)
    return daily_sales_changes(opportunity_columns(versions))


SALES_SUMMARY_CHANGES_SQL = f"""
WITH files AS (SELECT file_name, max({ts('export_date')}) AS export_ts FROM exports GROUP BY 1),
versions AS (
  SELECT DISTINCT ON (r.source_file, r.record_no) r.*, export_ts, CAST(export_ts AS DATE) AS export_day,
    strftime({ts('created_date')}, '%Y-%m') AS report_date
  FROM opportunity_records r JOIN files ON file_name = source_file
  WHERE export_ts IS NOT NULL AND ({OPP_REJECT}) IS NULL),
daily AS (SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY opportunity_id, export_day ORDER BY export_ts DESC, source_file DESC, record_no DESC) = 1),
terms AS (
  SELECT opportunity_id, export_day, report_date, region, coalesce({nan_null('amount')}, 0) AS total,
    CASE WHEN stage = 'Closed Won' THEN coalesce({nan_null('actual_revenue')}, 0) ELSE 0 END AS won,
    CASE WHEN stage = 'Closed Lost' THEN coalesce({nan_null('amount')}, 0) ELSE 0 END AS lost,
    lead(export_day) OVER (PARTITION BY opportunity_id ORDER BY export_day) AS left_on
  FROM daily),
moves AS (
  SELECT export_day, report_date, region, 1 AS sign, total, won, lost FROM terms
  UNION ALL SELECT left_on, report_date, region, -1, total, won, lost FROM terms WHERE left_on IS NOT NULL)
SELECT export_day, report_date, region, CAST(sum(sign) AS BIGINT) AS opportunities,
  round(sum(sign * total), 2) AS total_amount, round(sum(sign * won), 2) AS won_amount, round(sum(sign * lost), 2) AS lost_amount
FROM moves GROUP BY 1, 2, 3
"""

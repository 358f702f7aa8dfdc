"""History jobs over all landed exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import history as H
from ledgerflow.plans.sqlparts import INV_REJECT, OPP_REJECT, nan_null, ts
from ledgerflow.sources.landed import read_records, read_table


def _versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.daily_versions(read_records(spark, source_dir, "opportunities"), read_table(spark, source_dir, "exports"))


def opportunity_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every opportunity's states as dated periods."""
    return H.opportunity_periods(_versions(spark, source_dir))


def forecast_calibration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast win probabilities against outcomes."""
    return H.forecast_calibration(_versions(spark, source_dir))


def inventory_stockouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods in which items were out of stock."""
    return H.stockouts(read_records(spark, source_dir, "inventory"), read_table(spark, source_dir, "exports"))


def stage_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long opportunities stay in each pipeline stage."""
    return H.stage_durations(_versions(spark, source_dir), read_table(spark, source_dir, "exports"))


def inventory_reorder_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each item runs out of stock, and by when it must be reordered."""
    return H.reorder_plan(read_records(spark, source_dir, "inventory"), read_table(spark, source_dir, "exports"))


_FILES = f"files AS (SELECT file_name, max({ts('export_date')}) AS exported FROM exports GROUP BY 1)"

_DAILY_SQL = f"""
WITH {_FILES}, daily AS (
  SELECT opportunity_id, CAST(exported AS DATE) AS day, stage, {nan_null('amount')} AS amount, probability
  FROM opportunity_records JOIN files ON source_file = file_name WHERE ({OPP_REJECT}) IS NULL AND exported IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY opportunity_id, day ORDER BY exported DESC, source_file DESC, record_no DESC) = 1)
"""

OPPORTUNITY_HISTORY_SQL = _DAILY_SQL + """
, numbered AS (SELECT *, lag(day) OVER w IS NULL OR stage IS DISTINCT FROM lag(stage) OVER w OR amount IS DISTINCT FROM lag(amount) OVER w
    OR probability IS DISTINCT FROM lag(probability) OVER w AS starts FROM daily WINDOW w AS (PARTITION BY opportunity_id ORDER BY day))
SELECT opportunity_id, day AS valid_from, lead(day) OVER w AS valid_to, stage, amount, probability, lead(day) OVER w IS NULL AS is_current
FROM numbered WHERE starts WINDOW w AS (PARTITION BY opportunity_id ORDER BY day)
"""

FORECAST_CALIBRATION_SQL = _DAILY_SQL + """
, newest AS (SELECT opportunity_id, stage FROM daily QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY day DESC) = 1),
forecasts AS (SELECT opportunity_id, probability FROM daily WHERE stage NOT IN ('Closed Won', 'Closed Lost') AND probability IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY day DESC) = 1)
SELECT CAST(floor(probability / 10) * 10 AS INTEGER) AS band, count(*) AS deals, count(*) FILTER (WHERE stage = 'Closed Won') AS won,
  count(*) FILTER (WHERE stage = 'Closed Won') / count(*) * 100 AS won_pct, avg(probability) AS mean_forecast
FROM newest JOIN forecasts USING (opportunity_id) WHERE stage IN ('Closed Won', 'Closed Lost') GROUP BY 1
"""

INVENTORY_STOCKOUTS_SQL = f"""
WITH {_FILES}, snapshots AS (
  SELECT item_id, {ts('last_updated')} AS seen, quantity <= 0 AS gone, product, location
  FROM inventory_records LEFT JOIN files ON source_file = file_name
  WHERE ({INV_REJECT}) IS NULL AND quantity IS NOT NULL AND {ts('last_updated')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY item_id, seen ORDER BY exported DESC NULLS LAST, source_file DESC, record_no DESC) = 1),
runs AS (SELECT *, count(*) FILTER (WHERE NOT gone) OVER (PARTITION BY item_id ORDER BY seen) AS run,
  min(CASE WHEN NOT gone THEN seen END) OVER (PARTITION BY item_id ORDER BY seen ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS restocked FROM snapshots),
starts AS (SELECT *, count(*) OVER (PARTITION BY item_id, run) AS snapshots FROM runs WHERE gone
  QUALIFY row_number() OVER (PARTITION BY item_id, run ORDER BY seen) = 1)
SELECT item_id, seen AS started, restocked, snapshots, CAST(floor(date_diff('microsecond', seen, restocked) / 86400000000.0) AS BIGINT) AS days_out,
  product, location FROM starts
"""

STAGE_DURATIONS_SQL = _DAILY_SQL + f"""
, starts AS (SELECT opportunity_id, day, stage FROM daily WHERE stage IS NOT NULL
  QUALIFY stage IS DISTINCT FROM lag(stage) OVER (PARTITION BY opportunity_id ORDER BY day)),
stays AS (SELECT stage, day, lead(day) OVER (PARTITION BY opportunity_id ORDER BY day) - day AS days FROM starts)
SELECT stage, count(*) AS stays, count(*) FILTER (WHERE days IS NULL) AS unfinished, CAST(median(days) AS DOUBLE) AS median_days,
  avg(days) AS mean_days, max(CASE WHEN days IS NULL THEN (SELECT CAST(max({ts('export_date')}) AS DATE) FROM exports) - day END) AS longest_unfinished_days
FROM stays GROUP BY stage
"""

INVENTORY_REORDER_PLAN_SQL = f"""
WITH {_FILES}, snapshots AS (
  SELECT item_id, {ts('last_updated')} AS seen, quantity, supplier, lead_time_days
  FROM inventory_records LEFT JOIN files ON source_file = file_name
  WHERE ({INV_REJECT}) IS NULL AND quantity IS NOT NULL AND {ts('last_updated')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY item_id, seen ORDER BY exported DESC NULLS LAST, source_file DESC, record_no DESC) = 1),
moves AS (SELECT *, lag(quantity) OVER w - quantity AS fall, row_number() OVER (PARTITION BY item_id ORDER BY seen DESC) AS back,
  min(seen) OVER (PARTITION BY item_id) AS since FROM snapshots WINDOW w AS (PARTITION BY item_id ORDER BY seen)),
usage AS (SELECT item_id, sum(CASE WHEN fall > 0 THEN fall ELSE 0 END) AS used FROM moves GROUP BY 1),
rates AS (SELECT item_id, supplier, quantity, lead_time_days, seen, used / (date_diff('microsecond', since, seen) / 86400000000.0) AS daily_use
  FROM moves JOIN usage USING (item_id) WHERE back = 1 AND since < seen),
covers AS (SELECT *, CASE WHEN daily_use > 0 THEN greatest(quantity, 0) / daily_use END AS days_of_cover FROM rates)
SELECT item_id, supplier, quantity, lead_time_days, daily_use, days_of_cover,
  DATE '1970-01-01' + CAST(floor(epoch_us(seen) / 86400000000.0 + days_of_cover - lead_time_days) AS INTEGER) AS order_by,
  coalesce(days_of_cover <= lead_time_days, false) AS urgent
FROM covers
"""

"""Business report jobs over the current warehouse rows.

Each job reads the landed tables under ``source_dir`` and returns its report.
The ``*_SQL`` constants state the same report in DuckDB SQL over the landed
tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import reports as R
from ledgerflow.plans.current import (
    current_feedback,
    current_inventory,
    current_opportunities,
    opportunity_versions,
)
from ledgerflow.plans.sqlparts import (
    CURRENT_ALL,
    CURRENT_FEEDBACK,
    CURRENT_INVENTORY,
    CURRENT_OPPS,
    FILE_ORDER,
    OPP_REJECT,
    nan_null,
    pct,
    round2,
    strip,
    xavg,
    xsum,
)

# --- opportunities -----------------------------------------------------------


def monthly_deal_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.monthly_deal_summary(current_opportunities(spark, source_dir))


MONTHLY_DEAL_SUMMARY_SQL = CURRENT_OPPS + f"""
SELECT CAST(date_trunc('month', created_date) AS TIMESTAMP) AS month, region,
  count(*) AS total_deals, {xsum('amount')} AS pipeline_value, {xsum('weighted_amount')} AS weighted_value,
  avg(CASE WHEN stage IN ('Closed Won', 'Closed Lost') THEN 1.0 END) AS close_rate,
  CAST(count(*) FILTER (WHERE stage IN ('Closed Won', 'Closed Lost')) AS DOUBLE) / count(*) AS closed_share
FROM opps GROUP BY ALL
"""


def stage_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.stage_distribution(current_opportunities(spark, source_dir))


STAGE_DISTRIBUTION_SQL = CURRENT_OPPS + f"""
SELECT stage, count(*) AS opportunity_count,
  {pct('count(*)', 'sum(count(*)) OVER ()')} AS share_pct,
  coalesce({xsum('amount')}, 0) AS total_amount
FROM opps WHERE stage IS NOT NULL GROUP BY stage
"""


def deal_value_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.deal_value_totals(current_opportunities(spark, source_dir))


DEAL_VALUE_TOTALS_SQL = CURRENT_OPPS + f"""
SELECT count(*) AS opportunity_count, coalesce({xsum('amount')}, 0) AS total_pipeline,
  coalesce({xsum('weighted_amount')}, 0) AS weighted_pipeline FROM opps
"""


def win_loss_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.win_loss_kpis(current_opportunities(spark, source_dir))


WIN_LOSS_KPIS_SQL = CURRENT_OPPS + f"""
SELECT count(*) FILTER (WHERE stage IN ('Closed Won','Closed Lost')) AS closed_deals,
  count(*) FILTER (WHERE stage = 'Closed Won') AS won_deals,
  coalesce({pct("count(*) FILTER (WHERE stage = 'Closed Won')", "count(*) FILTER (WHERE stage IN ('Closed Won','Closed Lost'))")}, 0) AS win_rate_pct,
  {xavg("CASE WHEN stage = 'Closed Won' THEN amount END")} AS avg_won_amount,
  avg(CASE WHEN stage IN ('Closed Won','Closed Lost') THEN days_to_close END) AS avg_days_to_close
FROM opps
"""


def win_rate_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.win_rate_by_region(current_opportunities(spark, source_dir))


WIN_RATE_BY_REGION_SQL = CURRENT_OPPS + f"""
SELECT region, count(*) AS closed_deals, count(*) FILTER (WHERE stage = 'Closed Won') AS won_deals,
  {pct("count(*) FILTER (WHERE stage = 'Closed Won')", 'count(*)')} AS win_rate_pct
FROM opps WHERE region IS NOT NULL AND stage IN ('Closed Won','Closed Lost') GROUP BY region
"""


def deal_size_by_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.deal_size_by_outcome(current_opportunities(spark, source_dir))


DEAL_SIZE_BY_OUTCOME_SQL = CURRENT_OPPS + f"""
SELECT stage, count(*) AS deals, {xavg('amount')} AS avg_amount
FROM opps WHERE stage IN ('Closed Won','Closed Lost') GROUP BY stage
"""


def days_to_close_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.days_to_close_by_region(current_opportunities(spark, source_dir))


DAYS_TO_CLOSE_BY_REGION_SQL = CURRENT_OPPS + """
SELECT region, count(*) AS won_deals, avg(days_to_close) AS avg_days_to_close
FROM opps WHERE stage = 'Closed Won' AND region IS NOT NULL GROUP BY region
"""


def monthly_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.monthly_trends(current_opportunities(spark, source_dir))


MONTHLY_TRENDS_SQL = CURRENT_OPPS + f"""
SELECT created_month AS month, count(opportunity_id) AS opportunity_count,
  coalesce({xsum('amount')}, 0) AS total_amount, coalesce({xsum('weighted_amount')}, 0) AS weighted_amount
FROM opps WHERE created_month IS NOT NULL GROUP BY created_month
"""


def monthly_won_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.monthly_won_revenue(current_opportunities(spark, source_dir))


MONTHLY_WON_REVENUE_SQL = CURRENT_OPPS + f"""
SELECT created_month AS month, count(*) AS won_deals, coalesce({xsum('amount')}, 0) AS won_amount
FROM opps WHERE stage = 'Closed Won' AND created_month IS NOT NULL GROUP BY created_month
"""


def top_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_regions(current_opportunities(spark, source_dir))


TOP_REGIONS_SQL = CURRENT_OPPS + f"""
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC NULLS LAST, region) AS INTEGER) AS rank, region, total_amount
FROM (SELECT region, {xsum('amount')} AS total_amount FROM opps WHERE region IS NOT NULL GROUP BY region)
QUALIFY rank <= 3
"""


def stage_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.stage_transitions(opportunity_versions(spark, source_dir))


STAGE_TRANSITIONS_SQL = f"""WITH {FILE_ORDER},
v AS (SELECT DISTINCT ON (source_file, record_no) r.*, f.export_ts FROM opportunity_records r
      LEFT JOIN file_order f ON r.source_file = f.file_name WHERE ({OPP_REJECT}) IS NULL),
s AS (SELECT opportunity_id, lag(stage) OVER (PARTITION BY opportunity_id
        ORDER BY export_ts ASC NULLS FIRST, source_file, record_no) AS from_stage, stage AS to_stage
      FROM v WHERE stage IS NOT NULL)
SELECT from_stage, to_stage, count(*) AS transitions, count(DISTINCT opportunity_id) AS opportunities
FROM s WHERE from_stage IS NOT NULL AND from_stage <> to_stage GROUP BY ALL
"""


def deal_book_month_end(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.deal_book_month_end(opportunity_versions(spark, source_dir))


DEAL_BOOK_MONTH_END_SQL = f"""WITH {FILE_ORDER},
v AS (SELECT DISTINCT ON (source_file, record_no) r.*, f.export_ts FROM opportunity_records r
      LEFT JOIN file_order f ON r.source_file = f.file_name WHERE ({OPP_REJECT}) IS NULL),
m AS (SELECT CAST(last_day(make_date(2024, k, 1)) AS DATE) AS month_end FROM range(1, 13) t(k)),
book AS (SELECT m.month_end, v.* FROM m JOIN v ON CAST(v.export_ts AS DATE) <= m.month_end
         QUALIFY row_number() OVER (PARTITION BY m.month_end, v.opportunity_id
           ORDER BY v.export_ts DESC, v.source_file DESC, v.record_no DESC) = 1)
SELECT month_end, stage, count(*) AS deals, {xsum(nan_null('amount'))} AS total_amount,
  {xsum(nan_null('amount') + ' * probability / 100')} AS weighted_amount
FROM book WHERE stage IS NOT NULL GROUP BY ALL
"""

# --- feedback ----------------------------------------------------------------


def customer_satisfaction(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.customer_satisfaction(current_feedback(spark, source_dir))


CUSTOMER_SATISFACTION_SQL = CURRENT_FEEDBACK + f"""
SELECT CAST(date_trunc('month', submitted_date) AS TIMESTAMP) AS month, feedback_type,
  {xavg('rating')} AS avg_rating, count(*) AS total_feedback,
  count(*) FILTER (WHERE sentiment = 'Positive') AS positive_count,
  {xavg('response_days')} AS avg_response_days
FROM fb GROUP BY ALL
"""


def rating_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.rating_distribution(current_feedback(spark, source_dir))


RATING_DISTRIBUTION_SQL = CURRENT_FEEDBACK + """
SELECT rating, count(*) AS feedback_count FROM fb WHERE rating IS NOT NULL GROUP BY rating
"""


def rating_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.rating_by_type(current_feedback(spark, source_dir))


RATING_BY_TYPE_SQL = CURRENT_FEEDBACK + f"""
SELECT feedback_type, count(*) AS feedback_count, {xavg('rating')} AS avg_rating
FROM fb WHERE feedback_type IS NOT NULL GROUP BY feedback_type
"""


def sentiment_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.sentiment_distribution(current_feedback(spark, source_dir))


SENTIMENT_DISTRIBUTION_SQL = CURRENT_FEEDBACK + f"""
SELECT sentiment, count(*) AS feedback_count, {pct('count(*)', 'sum(count(*)) OVER ()')} AS share_pct
FROM fb GROUP BY sentiment
"""


def feedback_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.feedback_kpis(current_feedback(spark, source_dir))


FEEDBACK_KPIS_SQL = CURRENT_FEEDBACK + f"""
SELECT count(*) AS feedback_count, {xavg('rating')} AS avg_rating,
  count(*) FILTER (WHERE has_comment) AS with_comment,
  {pct('count(*) FILTER (WHERE has_comment)', 'count(*)')} AS comment_pct,
  {pct('count(*) FILTER (WHERE responded)', 'count(responded)')} AS response_rate_pct,
  {xavg('CASE WHEN responded THEN response_days END')} AS avg_response_days,
  count(*) FILTER (WHERE responded_within_2days) AS within_2days,
  {pct('count(*) FILTER (WHERE responded_within_2days)', 'count(*)')} AS within_2days_pct
FROM fb
"""


def response_time_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.response_time_histogram(current_feedback(spark, source_dir))


RESPONSE_TIME_HISTOGRAM_SQL = CURRENT_FEEDBACK + """,
vals AS (SELECT response_days AS v FROM fb WHERE responded AND response_days IS NOT NULL),
rng0 AS (SELECT min(v) AS lo0, max(v) AS hi0 FROM vals),
rng AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
               CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM rng0 WHERE lo0 IS NOT NULL),
bins AS (SELECT CAST(i AS INTEGER) AS bin, lo + i * (hi - lo) / 10 AS lower, lo + (i + 1) * (hi - lo) / 10 AS upper
         FROM rng, range(0, 10) t(i))
SELECT b.bin, b.lower, b.upper,
  (SELECT count(*) FROM vals WHERE v >= b.lower AND (v < b.upper OR (b.bin = 9 AND v <= b.upper))) AS feedback_count
FROM bins b
"""


def response_rate_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.response_rate_by_type(current_feedback(spark, source_dir))


RESPONSE_RATE_BY_TYPE_SQL = CURRENT_FEEDBACK + f"""
SELECT feedback_type, count(*) AS feedback_count,
  {pct('count(*) FILTER (WHERE responded)', 'count(responded)')} AS response_rate_pct
FROM fb WHERE feedback_type IS NOT NULL GROUP BY feedback_type
"""

# --- inventory ---------------------------------------------------------------


def inventory_status_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.inventory_status_distribution(current_inventory(spark, source_dir))


INVENTORY_STATUS_DISTRIBUTION_SQL = CURRENT_INVENTORY + f"""
SELECT status, count(*) AS item_count, {pct('count(*)', 'sum(count(*)) OVER ()')} AS share_pct
FROM inv WHERE status IS NOT NULL GROUP BY status
"""


def inventory_value_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.inventory_value_by_category(current_inventory(spark, source_dir))


INVENTORY_VALUE_BY_CATEGORY_SQL = CURRENT_INVENTORY + f"""
SELECT category, count(*) AS item_count, coalesce({xsum('inventory_value')}, 0) AS inventory_value
FROM inv WHERE category IS NOT NULL GROUP BY category
"""


def reorder_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.reorder_status(current_inventory(spark, source_dir))


REORDER_STATUS_SQL = CURRENT_INVENTORY + f"""
SELECT CASE WHEN needs_reorder THEN 'Needs Reorder' ELSE 'OK' END AS reorder_label, count(*) AS item_count,
  {pct('count(*)', 'sum(count(*)) OVER ()')} AS share_pct
FROM inv GROUP BY 1
"""


def margin_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.margin_by_category(current_inventory(spark, source_dir))


MARGIN_BY_CATEGORY_SQL = CURRENT_INVENTORY + f"""
SELECT category, count(*) AS item_count, {xavg('margin_percent')} AS avg_margin_percent
FROM inv WHERE category IS NOT NULL GROUP BY category
"""


def top_inventory_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_inventory_items(current_inventory(spark, source_dir))


TOP_INVENTORY_ITEMS_SQL = CURRENT_INVENTORY + """
SELECT CAST(row_number() OVER (ORDER BY inventory_value DESC, item_id) AS INTEGER) AS rank,
  item_id, product, inventory_value, quantity, status
FROM inv WHERE inventory_value IS NOT NULL QUALIFY rank <= 10
"""

# --- across entities ---------------------------------------------------------


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.product_performance(
        current_opportunities(spark, source_dir), current_inventory(spark, source_dir)
    )


_PERF = f"""sales AS (SELECT product, {round2(xsum('amount'))} AS total_revenue, count(amount) AS units_sold
  FROM opps WHERE stage = 'Closed Won' AND product IS NOT NULL GROUP BY product),
stock AS (SELECT product, {xsum('inventory_value')} AS stock_value, CAST(sum(quantity) AS BIGINT) AS stock_units,
  {xavg('margin_percent')} AS avg_margin_percent FROM inv WHERE product IS NOT NULL GROUP BY product),
perf AS (SELECT coalesce(s.product, k.product) AS product, coalesce(total_revenue, 0) AS total_revenue,
  CAST(coalesce(units_sold, 0) AS BIGINT) AS units_sold, coalesce(stock_value, 0) AS stock_value,
  CAST(coalesce(stock_units, 0) AS BIGINT) AS stock_units, coalesce(avg_margin_percent, 0) AS avg_margin_percent
  FROM sales s FULL OUTER JOIN stock k ON s.product = k.product)
"""

PRODUCT_PERFORMANCE_SQL = CURRENT_ALL + "," + _PERF + "SELECT * FROM perf\n"


def product_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.product_correlations(
        R.product_performance(
            current_opportunities(spark, source_dir), current_inventory(spark, source_dir)
        )
    )


def _corr_sql() -> str:
    m = R.PERFORMANCE_METRICS
    parts = []
    for a in m:
        for b in m:
            cond = f"count(*) >= 2 AND stddev_samp({a}) > 0 AND stddev_samp({b}) > 0"
            val = "1.0" if a == b else f"covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b}))"
            parts.append(
                f"SELECT '{a}' AS metric_a, '{b}' AS metric_b, CASE WHEN {cond} THEN {val} END AS correlation FROM perf"
            )
    return "\nUNION ALL ".join(parts)


PRODUCT_CORRELATIONS_SQL = CURRENT_ALL + "," + _PERF + _corr_sql() + "\n"


def executive_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.executive_summary(
        current_opportunities(spark, source_dir),
        current_feedback(spark, source_dir),
        current_inventory(spark, source_dir),
    )


def customer_account_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.customer_account_overview(
        current_opportunities(spark, source_dir), current_feedback(spark, source_dir)
    )


CUSTOMER_ACCOUNT_OVERVIEW_SQL = CURRENT_ALL + f""",
o AS (SELECT customer, count(*) AS opportunities, coalesce({xsum('amount')}, 0) AS pipeline_amount,
  coalesce({xsum("CASE WHEN stage = 'Closed Won' THEN amount END")}, 0) AS won_amount
  FROM opps WHERE customer IS NOT NULL AND customer <> '' GROUP BY customer),
f AS (SELECT {strip('customer')} AS customer, count(*) AS feedback_items, {xavg('rating')} AS avg_rating,
  count(*) FILTER (WHERE sentiment = 'Negative') AS negative_feedback
  FROM fb WHERE {strip('customer')} IS NOT NULL AND {strip('customer')} <> '' GROUP BY 1)
SELECT coalesce(o.customer, f.customer) AS customer, coalesce(opportunities, 0) AS opportunities,
  coalesce(pipeline_amount, 0) AS pipeline_amount, coalesce(won_amount, 0) AS won_amount,
  coalesce(feedback_items, 0) AS feedback_items, avg_rating, coalesce(negative_feedback, 0) AS negative_feedback
FROM o FULL OUTER JOIN f ON o.customer = f.customer
"""


"""SQL fragments that state the same rules as the Spark operators in DuckDB SQL.

They are used to write independent reference queries for the jobs: the
tests run those queries in DuckDB over the same Parquet tables and compare.
"""

from __future__ import annotations

ISO_RE = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?))?(?:Z|[+-]\d{2}:\d{2})?$"

# Unicode white space as Python's str.strip() sees it, in RE2 syntax.
WS_CLASS = (
    r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)


def ts(col: str) -> str:
    """ISO text -> TIMESTAMP, else NULL."""
    return (
        f"try_cast(CASE WHEN regexp_matches({col}, '{ISO_RE}') THEN "
        f"regexp_extract({col}, '{ISO_RE}', 1) || ' ' || "
        f"coalesce(nullif(regexp_extract({col}, '{ISO_RE}', 2), ''), '00:00:00') END AS TIMESTAMP)"
    )


def bad_date(col: str) -> str:
    return f"({col} IS NOT NULL AND {ts(col)} IS NULL)"


def strip(col: str) -> str:
    return f"regexp_replace({col}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def blank(col: str) -> str:
    return f"({col} IS NULL OR {strip(col)} = '')"


def nan_null(col: str) -> str:
    return f"(CASE WHEN isnan({col}) THEN NULL ELSE {col} END)"


def xsum(expr: str) -> str:
    """Exact decimal sum, as the Spark reports compute it."""
    return f"CAST(sum(CAST({expr} AS DECIMAL(30,4))) AS DOUBLE)"


def xavg(expr: str) -> str:
    return f"(CAST(sum(CAST({expr} AS DECIMAL(30,4))) AS DOUBLE) / CAST(count({expr}) AS DOUBLE))"


def round2(expr: str) -> str:
    return f"(round_even(({expr}) * 100, 0) / 100)"


def pct(part: str, whole: str) -> str:
    return f"(CAST({part} AS DOUBLE) / NULLIF(CAST({whole} AS DOUBLE), 0) * 100)"


FILE_ORDER = f"""file_order AS (
  SELECT file_name, max({ts('export_date')}) AS export_ts FROM exports GROUP BY file_name
)"""

OPP_REJECT = (
    f"CASE WHEN {blank('opportunity_id')} THEN 'missing_key' "
    f"WHEN {bad_date('created_date')} THEN 'bad_date:created_date' "
    f"WHEN {bad_date('close_date')} THEN 'bad_date:close_date' END"
)
FB_REJECT = (
    f"CASE WHEN {blank('feedback_id')} THEN 'missing_key' "
    f"WHEN {bad_date('submitted_date')} THEN 'bad_date:submitted_date' END"
)
INV_REJECT = (
    f"CASE WHEN {blank('item_id')} THEN 'missing_key' "
    f"WHEN {bad_date('last_updated')} THEN 'bad_date:last_updated' END"
)


def _newest(table: str, key: str, reject: str) -> str:
    return f"""SELECT r.*, f.export_ts FROM {table} r LEFT JOIN file_order f ON r.source_file = f.file_name
    WHERE ({reject}) IS NULL
    QUALIFY row_number() OVER (PARTITION BY r.{key}
      ORDER BY f.export_ts DESC NULLS LAST, r.source_file DESC, r.record_no DESC) = 1"""


OPP_ENRICH = f"""
  opportunity_id, name, {strip('customer')} AS customer, {strip('product')} AS product,
  {nan_null('amount')} AS amount, probability, stage, region, sales_rep,
  {ts('created_date')} AS created_date, {ts('close_date')} AS close_date, actual_revenue,
  {strip("coalesce(notes, '')")} AS notes,
  {nan_null('amount')} * (probability / 100) AS weighted_amount,
  CAST(floor(date_diff('microsecond', {ts('created_date')}, {ts('close_date')}) / 86400000000.0) AS INTEGER) AS days_to_close,
  CASE WHEN {nan_null('amount')} IS NULL THEN 'Unknown' WHEN amount < 50000 THEN 'Small'
       WHEN amount < 100000 THEN 'Medium' WHEN amount < 250000 THEN 'Large' ELSE 'Enterprise' END AS deal_size,
  coalesce({nan_null('amount')} > 100000, false) AS high_value,
  strftime({ts('created_date')}, '%Y-%m') AS created_month,
  CAST(year({ts('created_date')}) AS INTEGER) AS created_year,
  strftime({ts('created_date')}, '%B') AS created_month_name"""

FB_ENRICH = f"""
  feedback_id, customer, feedback_type, rating, {strip("coalesce(comment, '')")} AS comment,
  {ts('submitted_date')} AS submitted_date, responded,
  try_cast(trim(response_days) AS DOUBLE) AS response_days, source,
  CASE WHEN rating <= 2 THEN 'Negative' WHEN rating = 3 THEN 'Neutral' WHEN rating >= 4 THEN 'Positive'
       ELSE 'Unknown' END AS sentiment,
  coalesce(comment IS NOT NULL AND comment <> '', false) AS has_comment,
  coalesce(try_cast(trim(response_days) AS DOUBLE) <= 2, false) AS responded_within_2days,
  strftime({ts('submitted_date')}, '%Y-%m') AS submitted_month"""

INV_ENRICH = f"""
  item_id, sku, product, category, quantity, status, location, reorder_point, unit_cost, unit_price,
  {ts('last_updated')} AS last_updated, supplier, lead_time_days,
  quantity * unit_cost AS inventory_value, quantity * unit_price AS potential_revenue,
  unit_price - unit_cost AS margin,
  CASE WHEN unit_price <> 0 THEN {round2('(unit_price - unit_cost) / unit_price * 100')} END AS margin_percent,
  coalesce(quantity <= reorder_point, false) AS needs_reorder,
  CASE status WHEN 'In Stock' THEN 100 WHEN 'Low Stock' THEN 50 WHEN 'On Order' THEN 25 ELSE 0 END AS health_score,
  CASE WHEN quantity > reorder_point * 3 THEN 'High' WHEN quantity > reorder_point THEN 'Medium'
       ELSE 'Low' END AS turnover_category"""

CURRENT_OPPS = f"""WITH {FILE_ORDER},
newest AS ({_newest('opportunity_records', 'opportunity_id', OPP_REJECT)}),
opps AS (SELECT {OPP_ENRICH}, export_ts AS _export_ts, source_file AS _source_file, record_no AS _record_no FROM newest)
"""

CURRENT_FEEDBACK = f"""WITH {FILE_ORDER},
newest AS ({_newest('feedback_records', 'feedback_id', FB_REJECT)}),
fb AS (SELECT {FB_ENRICH} FROM newest)
"""

CURRENT_INVENTORY = f"""WITH {FILE_ORDER},
newest AS ({_newest('inventory_records', 'item_id', INV_REJECT)}),
inv AS (SELECT {INV_ENRICH} FROM newest)
"""

CURRENT_ALL = f"""WITH {FILE_ORDER},
newest_o AS ({_newest('opportunity_records', 'opportunity_id', OPP_REJECT)}),
opps AS (SELECT {OPP_ENRICH} FROM newest_o),
newest_f AS ({_newest('feedback_records', 'feedback_id', FB_REJECT)}),
fb AS (SELECT {FB_ENRICH} FROM newest_f),
newest_i AS ({_newest('inventory_records', 'item_id', INV_REJECT)}),
inv AS (SELECT {INV_ENRICH} FROM newest_i)
"""

"""The executive dashboard, from the stored warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import reports as R
from ledgerflow.operators import warehouse as W
from ledgerflow.plans.loading import ENTITIES, upsert_entity
from ledgerflow.plans.sqlparts import CURRENT_ALL
from ledgerflow.sources.workspace import new_run_dir


def refresh_dashboard(spark: SparkSession, warehouse_root: str, out_dir: str) -> DataFrame:
    """Build all panels from the warehouse under ``warehouse_root`` and write them to ``out_dir`` as Parquet, JSON and CSV.

    Exports are not read, so a refresh costs a scan of a few columns of the current rows.
    """
    tables = [W.stored_table(warehouse_root, entity).read(spark) for entity in ENTITIES]
    missing = [entity for entity, table in zip(ENTITIES, tables, strict=True) if table is None]
    if missing:
        raise ValueError(f"the warehouse has no loads yet for: {', '.join(missing)}")
    R.dashboard_panels(*tables).write.parquet(f"{out_dir}/panels")
    panels = spark.read.parquet(f"{out_dir}/panels")
    panels.write.json(f"{out_dir}/json")
    panels.write.option("header", True).option("escape", '"').csv(f"{out_dir}/csv")
    return panels


def executive_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all exports into a warehouse, then build the dashboard from its tables."""
    root = new_run_dir(spark, "dashboard")
    for entity in ENTITIES:
        upsert_entity(spark, source_dir, f"{root}/warehouse", entity)
    return refresh_dashboard(spark, f"{root}/warehouse", f"{root}/dashboard")


def _counts(panel: str, table: str, label: str) -> str:
    return f"SELECT '{panel}' AS panel, {label} AS label, CAST(count(*) AS DOUBLE) AS value FROM {table} WHERE {label} IS NOT NULL GROUP BY {label}"


_SUM = "coalesce(CAST(sum(CAST(amount AS DECIMAL(30,4))) AS DOUBLE), 0)"

EXECUTIVE_DASHBOARD_SQL = CURRENT_ALL + f"""
{_counts('sales_pipeline', 'opps', 'stage')}
UNION ALL {_counts('customer_sentiment', 'fb', 'sentiment')}
UNION ALL {_counts('inventory_health', 'inv', 'status')}
UNION ALL SELECT 'monthly_revenue', created_month, {_SUM} FROM opps WHERE stage = 'Closed Won' AND created_month IS NOT NULL GROUP BY 2
UNION ALL (SELECT 'top_regions', region, {_SUM} FROM opps WHERE region IS NOT NULL GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 3)
UNION ALL SELECT 'reorder_status', 'Needs Reorder', count(*) FILTER (WHERE needs_reorder) FROM inv
UNION ALL SELECT 'reorder_status', 'OK', count(*) FILTER (WHERE NOT needs_reorder) FROM inv
"""

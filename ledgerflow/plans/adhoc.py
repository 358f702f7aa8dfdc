"""Ad-hoc SQL over the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import warehouse as W
from ledgerflow.plans.current import current_table

DEFAULT_SQL = """
SELECT region, stage, count(*) AS deals, sum(amount) AS amount, avg(days_to_close) AS avg_days_to_close
FROM opportunities
GROUP BY region, stage
"""


def register_tables(spark: SparkSession, source_dir: str) -> None:
    """Expose the current warehouse tables as temp views under their table names."""
    for entity, name in W.WAREHOUSE_TABLE_NAMES.items():
        W.public_columns(current_table(spark, source_dir, entity), entity).createOrReplaceTempView(name)


def run_sql(spark: SparkSession, source_dir: str, sql: str) -> DataFrame:
    register_tables(spark, source_dir)
    return spark.sql(sql)


def adhoc_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the default example query (deals, amount and sales cycle per region and stage)."""
    return run_sql(spark, source_dir, DEFAULT_SQL)

"""Loading export records into the keyed warehouse.

:func:`run_daily_load` is the full job: stage enriched batches by export day,
quarantine rejects, upsert the three keyed tables (each written as a new
version and switched to after success), append the load history once per
file and entity, and replace the monthly sales summary.  The other functions
are its parts, exposed as jobs of their own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import entities as E
from ledgerflow.operators import staging as S
from ledgerflow.functions.dates import parse_iso_timestamp
from ledgerflow.operators import warehouse as W
from ledgerflow.operators.totals import SALES
from ledgerflow.plans.sqlparts import (
    CURRENT_OPPS,
    FB_REJECT,
    INV_REJECT,
    OPP_REJECT,
    nan_null,
    strip,
    ts,
    xavg,
    xsum,
)
from ledgerflow.plans.summaries import refresh_summary
from ledgerflow.sources import tablestore as T
from ledgerflow.sources.keyedtable import KeyedTable
from ledgerflow.sources.landed import read_records, read_table
from ledgerflow.sources.workspace import new_run_dir

ENTITIES = ["opportunities", "feedback", "inventory"]


@dataclass(frozen=True)
class WarehouseLayout:
    """Folder layout of a warehouse rooted at ``root``."""

    root: str

    def table(self, entity: str) -> KeyedTable:
        return W.stored_table(self.root, entity)

    @property
    def load_history(self) -> str:
        return f"{self.root}/load_history"

    @property
    def sales_summary(self) -> str:
        return f"{self.root}/sales_summary"

    @property
    def rejects(self) -> str:
        return f"{self.root}/load_rejects"

    @property
    def unreadable(self) -> str:
        return f"{self.root}/unreadable_exports"

    def staged(self, entity: str) -> str:
        return f"{self.root}/staged/{entity}"


# --- enrichment jobs ---------------------------------------------------------


def enrich_opportunities(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.enrich_opportunities(read_records(spark, source_dir, "opportunities"))


def enrich_feedback(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.enrich_feedback(read_records(spark, source_dir, "feedback"))


def enrich_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.enrich_inventory(read_records(spark, source_dir, "inventory"))


_OPP_ALL_NULL = " AND ".join(
    f"{nan_null(c) if c in ('amount', 'actual_revenue') else c} IS NULL" for c in E.OPPORTUNITY_FIELDS
)

ENRICH_OPPORTUNITIES_SQL = f"""
SELECT source_file, record_no, opportunity_id, {strip('customer')} AS customer, {strip('product')} AS product,
  {nan_null('amount')} AS amount, probability, stage, region, {ts('created_date')} AS created_date,
  {ts('close_date')} AS close_date, {strip("coalesce(notes, '')")} AS notes,
  CAST(floor(date_diff('microsecond', {ts('created_date')}, {ts('close_date')}) / 86400000000.0) AS INTEGER) AS days_to_close,
  {nan_null('amount')} * (probability / 100) AS weighted_amount,
  CASE WHEN {nan_null('amount')} IS NULL THEN 'Unknown' WHEN amount < 50000 THEN 'Small'
       WHEN amount < 100000 THEN 'Medium' WHEN amount < 250000 THEN 'Large' ELSE 'Enterprise' END AS deal_size,
  coalesce({nan_null('amount')} > 100000, false) AS high_value,
  strftime({ts('created_date')}, '%Y-%m') AS created_month,
  CAST(year({ts('created_date')}) AS INTEGER) AS created_year,
  strftime({ts('created_date')}, '%B') AS created_month_name
FROM (SELECT DISTINCT ON (source_file, record_no) * FROM opportunity_records)
WHERE NOT ({_OPP_ALL_NULL})
"""

ENRICH_FEEDBACK_SQL = f"""
SELECT source_file, record_no, feedback_id, customer, feedback_type, rating,
  {strip("coalesce(comment, '')")} AS comment, {ts('submitted_date')} AS submitted_date, responded,
  try_cast(trim(response_days) AS DOUBLE) AS response_days, source,
  coalesce(comment IS NOT NULL AND comment <> '', false) AS has_comment,
  CASE WHEN rating <= 2 THEN 'Negative' WHEN rating = 3 THEN 'Neutral' WHEN rating >= 4 THEN 'Positive'
       ELSE 'Unknown' END AS sentiment,
  coalesce(try_cast(trim(response_days) AS DOUBLE) <= 2, false) AS responded_within_2days,
  strftime({ts('submitted_date')}, '%Y-%m') AS submitted_month
FROM (SELECT DISTINCT ON (source_file, record_no) * FROM feedback_records)
"""

ENRICH_INVENTORY_SQL = f"""
SELECT source_file, record_no, item_id, product, category, quantity, status, reorder_point, unit_cost,
  unit_price, {ts('last_updated')} AS last_updated, quantity * unit_cost AS inventory_value,
  quantity * unit_price AS potential_revenue, unit_price - unit_cost AS margin,
  CASE WHEN unit_price <> 0 THEN round_even((unit_price - unit_cost) / unit_price * 100 * 100, 0) / 100 END AS margin_percent,
  coalesce(quantity <= reorder_point, false) AS needs_reorder,
  CASE status WHEN 'In Stock' THEN 100 WHEN 'Low Stock' THEN 50 WHEN 'On Order' THEN 25 ELSE 0 END AS health_score,
  CASE WHEN quantity > reorder_point * 3 THEN 'High' WHEN quantity > reorder_point THEN 'Medium'
       ELSE 'Low' END AS turnover_category
FROM (SELECT DISTINCT ON (source_file, record_no) * FROM inventory_records)
"""

# --- warehouse tables --------------------------------------------------------


def merge_rows(spark: SparkSession, incoming: DataFrame, warehouse_root: str, entity: str) -> DataFrame:
    """Upsert conformed rows into a warehouse table; returns it as users see it."""
    table = W.stored_table(warehouse_root, entity)
    table.append(incoming)
    return W.public_columns(table.read(spark), entity)


def fold_warehouse(spark: SparkSession, warehouse_root: str) -> dict[str, int]:
    """Write the current rows of every table together, so that readers need not look through all earlier loads.

    Run it now and then; loads and reports give the same results before and after.  Returns the last load of each entity.
    """
    return {entity: W.stored_table(warehouse_root, entity).fold(spark) for entity in ENTITIES}


def upsert_entity(
    spark: SparkSession,
    source_dir: str,
    warehouse_root: str,
    entity: str,
    run_ts: Column | None = None,
    batches: DataFrame | None = None,
) -> DataFrame:
    """Upsert one entity's export records into its warehouse table; with ``batches``, only those source files' records.

    Only the incoming rows are written; readers see them after the write
    committed.  Returns the table as users see it.
    """
    records = read_records(spark, source_dir, entity)
    if batches is not None:
        records = records.join(batches.select("source_file").distinct(), "source_file", "left_semi")
    exports = read_table(spark, source_dir, "exports")
    incoming = W.current_rows(records, exports, entity, run_ts)
    return merge_rows(spark, incoming, warehouse_root, entity)


def warehouse_opportunities(spark: SparkSession, source_dir: str) -> DataFrame:
    return upsert_entity(spark, source_dir, new_run_dir(spark, "warehouse"), "opportunities")


def warehouse_feedback(spark: SparkSession, source_dir: str) -> DataFrame:
    return upsert_entity(spark, source_dir, new_run_dir(spark, "warehouse"), "feedback")


def warehouse_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return upsert_entity(spark, source_dir, new_run_dir(spark, "warehouse"), "inventory")


def all_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    parts = [W.rejects(read_records(spark, source_dir, e), e) for e in ENTITIES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def load_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records that cannot load, with the reason."""
    return all_rejects(spark, source_dir)


LOAD_REJECTS_SQL = f"""
SELECT DISTINCT 'opportunities' AS entity, source_file, record_no, {OPP_REJECT} AS reason
FROM opportunity_records WHERE ({OPP_REJECT}) IS NOT NULL
UNION ALL
SELECT DISTINCT 'feedback', source_file, record_no, {FB_REJECT} FROM feedback_records WHERE ({FB_REJECT}) IS NOT NULL
UNION ALL
SELECT DISTINCT 'inventory', source_file, record_no, {INV_REJECT} FROM inventory_records WHERE ({INV_REJECT}) IS NOT NULL
"""


def history_rows(spark: SparkSession, source_dir: str, run_ts: Column | None = None) -> DataFrame:
    parts = [W.load_history_rows(read_records(spark, source_dir, e), e, run_ts) for e in ENTITIES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def append_load_history(spark: SparkSession, rows: DataFrame, history_dir: str) -> DataFrame:
    """Append history rows for (source_file, entity) pairs not logged before.

    A rerun or a restart after a failure therefore adds no second row.
    """
    if T.path_exists(spark, f"{history_dir}/_SUCCESS"):  # a first write that failed leaves none
        existing = spark.read.parquet(history_dir).select("source_file", "entity")
        rows = rows.join(existing, ["source_file", "entity"], "left_anti")
    T.append(rows, history_dir)
    return spark.read.parquet(history_dir)


def load_history(spark: SparkSession, source_dir: str) -> DataFrame:
    history_dir = WarehouseLayout(new_run_dir(spark, "warehouse")).load_history
    return append_load_history(spark, history_rows(spark, source_dir), history_dir)


def summarize_load_history(history: DataFrame) -> DataFrame:
    return (
        history.groupBy(F.to_date("load_timestamp").alias("load_date"), "entity")
        .agg(
            F.count(F.lit(1)).alias("batches"),
            F.sum("records_loaded").cast("bigint").alias("total_records"),
        )
        .orderBy(F.desc("load_date"), "entity")
    )


def load_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return summarize_load_history(load_history(spark, source_dir))


def table_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per warehouse table after a full load: the distinct accepted keys."""
    counts = None
    for entity in ENTITIES:
        key = E.ENTITY_KEYS[entity]
        one = W.accepted(read_records(spark, source_dir, entity), entity).agg(
            F.count_distinct(key).alias("row_count")
        ).select(F.lit(W.WAREHOUSE_TABLE_NAMES[entity]).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    total = counts.agg(F.sum("row_count").alias("row_count")).select(
        F.lit("total").alias("table_name"), "row_count"
    )
    return counts.unionByName(total).select("table_name", F.col("row_count").cast("bigint"))


TABLE_COUNTS_SQL = f"""
WITH c AS (
  SELECT 'opportunities' AS table_name, count(DISTINCT opportunity_id) AS row_count FROM opportunity_records WHERE ({OPP_REJECT}) IS NULL
  UNION ALL SELECT 'customer_feedback', count(DISTINCT feedback_id) FROM feedback_records WHERE ({FB_REJECT}) IS NULL
  UNION ALL SELECT 'inventory', count(DISTINCT item_id) FROM inventory_records WHERE ({INV_REJECT}) IS NULL)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM c
UNION ALL SELECT 'total', CAST(sum(row_count) AS BIGINT) FROM c
"""

# --- staging -----------------------------------------------------------------


#: Staged files written for each export day and entity, at most.
FILES_PER_DAY = 8


def stage_batches(
    spark: SparkSession, source_dir: str, staging_root: str
) -> DataFrame:
    """Write enriched rows per entity partitioned by export day; return batch scores.

    Dynamic partition overwrite replaces only the export days being written,
    so rerunning a day replaces that day's batches and nothing else.  Scores
    are taken from the staged rows, so that every record is enriched once.
    """
    exports = read_table(spark, source_dir, "exports")
    scores = None
    day = exports.filter(F.col("export_date").isNotNull()).groupBy("file_name").agg(
        F.date_format(F.max(parse_iso_timestamp("export_date")), "yyyy-MM-dd").alias("export_day")
    )
    for entity in ENTITIES:
        records = read_records(spark, source_dir, entity)
        rows = S.enriched_batch_rows(records, entity)
        staged = rows.join(day, rows["source_file"] == day["file_name"], "inner").drop("file_name")
        salt = F.pmod(F.xxhash64("source_file"), F.lit(FILES_PER_DAY))
        (
            staged.repartition("export_day", salt)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("export_day")
            .parquet(f"{staging_root}/{entity}")
        )
        written = spark.read.schema(staged.schema).parquet(f"{staging_root}/{entity}")
        # An export whose date was corrected may still be staged under its earlier day.
        same_batch = (written["source_file"] == day["file_name"]) & written["export_day"].eqNullSafe(day["export_day"])
        one = S.batch_scores(records, exports, entity, written.join(day, same_batch, "left_semi"))
        scores = one if scores is None else scores.unionByName(one)
    return scores


def batch_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch counts and scores of every (entity, source_file), without writing."""
    exports = read_table(spark, source_dir, "exports")
    parts = [S.batch_scores(read_records(spark, source_dir, e), exports, e) for e in ENTITIES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def export_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage enriched batches by export day, write batch reports and the run rollup."""
    run = new_run_dir(spark, "staging")
    scores = stage_batches(spark, source_dir, f"{run}/staged")
    scores.write.parquet(f"{run}/batch_reports")
    report = spark.read.parquet(f"{run}/batch_reports")
    S.quality_rollup(report).write.parquet(f"{run}/rollup")
    return report


def transform_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    exports = read_table(spark, source_dir, "exports")
    parts = [S.transform_audit(read_records(spark, source_dir, e), exports, e) for e in ENTITIES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def quality_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.quality_rollup(batch_report(spark, source_dir))


def load_passing_batches(
    spark: SparkSession, source_dir: str, warehouse_root: str, threshold: float = 0.95
) -> DataFrame:
    """Score all batches, upsert the records of passing ones, and write the others to ``held_back``; returns the verdicts."""
    S.quality_gate(batch_report(spark, source_dir), threshold).write.parquet(f"{warehouse_root}/gate")
    gate = spark.read.parquet(f"{warehouse_root}/gate")
    for entity in ENTITIES:
        verdicts = gate.filter(F.col("entity") == entity)
        upsert_entity(spark, source_dir, warehouse_root, entity, batches=verdicts.filter("passed"))
        rows = S.enriched_batch_rows(read_records(spark, source_dir, entity), entity)
        held_back = rows.join(verdicts.filter("NOT passed").select("source_file"), "source_file", "left_semi")
        held_back.write.parquet(f"{warehouse_root}/held_back/{entity}")
    return gate


def quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load a fresh warehouse from the batches that pass the quality gate; return every batch's verdict."""
    return load_passing_batches(spark, source_dir, new_run_dir(spark, "quality_gate"))


def route_by_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Route each batch by score and write its records under the route."""
    run = new_run_dir(spark, "routes")
    routes = S.route_by_quality(batch_report(spark, source_dir))
    routes.write.parquet(f"{run}/routes")
    routes = spark.read.parquet(f"{run}/routes")
    for entity in ENTITIES:
        rows = S.enriched_batch_rows(read_records(spark, source_dir, entity), entity)
        routed = rows.join(
            routes.filter(F.col("entity") == entity).select("source_file", "route"), "source_file"
        )
        routed.write.partitionBy("route").parquet(f"{run}/records/{entity}")
    return routes


# --- export file checks ------------------------------------------------------


def export_file_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readability, landings, declared versus actual counts and lateness per landed file."""
    exports = read_table(spark, source_dir, "exports")
    files = exports.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("landings"),
        F.max(F.col("export_date").isNotNull()).alias("readable"),
        F.max("record_counts.opportunities").alias("claimed_opportunities"),
        F.max("record_counts.feedback").alias("claimed_feedback"),
        F.max("record_counts.inventory").alias("claimed_inventory"),
        F.max(parse_iso_timestamp("export_date")).alias("_d"),
        F.max(parse_iso_timestamp("export_timestamp")).alias("_t"),
    )
    out = files
    for entity in ENTITIES:
        actual = (
            read_records(spark, source_dir, entity)
            .groupBy("source_file")
            .agg(F.count_distinct("record_no").alias(f"actual_{entity}"))
        )
        out = out.join(actual, out["file_name"] == actual["source_file"], "left").drop("source_file")
    match = F.col("readable")
    for entity in ENTITIES:
        claimed, actual = F.col(f"claimed_{entity}"), F.coalesce(F.col(f"actual_{entity}"), F.lit(0))
        match = match & claimed.isNotNull() & (claimed == actual)
    return out.select(
        "file_name",
        F.col("landings").cast("bigint"),
        "readable",
        "claimed_opportunities",
        F.coalesce("actual_opportunities", F.lit(0)).cast("bigint").alias("actual_opportunities"),
        "claimed_feedback",
        F.coalesce("actual_feedback", F.lit(0)).cast("bigint").alias("actual_feedback"),
        "claimed_inventory",
        F.coalesce("actual_inventory", F.lit(0)).cast("bigint").alias("actual_inventory"),
        F.coalesce(match, F.lit(False)).alias("counts_match"),
        F.floor(
            F.timestamp_diff("MICROSECOND", F.col("_d"), F.col("_t")) / F.lit(86_400_000_000.0)
        ).cast("bigint").alias("lateness_days"),
    )


def unreadable_exports(checks: DataFrame) -> DataFrame:
    """The landed files that could not be read."""
    return checks.filter(~F.col("readable")).select("file_name", "landings")


EXPORT_FILE_CHECK_SQL = f"""
WITH f AS (SELECT file_name, count(*) AS landings, bool_or(export_date IS NOT NULL) AS readable,
  max(record_counts.opportunities) AS co, max(record_counts.feedback) AS cf, max(record_counts.inventory) AS ci,
  max({ts('export_date')}) AS d, max({ts('export_timestamp')}) AS t FROM exports GROUP BY file_name),
o AS (SELECT source_file, count(DISTINCT record_no) AS n FROM opportunity_records GROUP BY 1),
b AS (SELECT source_file, count(DISTINCT record_no) AS n FROM feedback_records GROUP BY 1),
i AS (SELECT source_file, count(DISTINCT record_no) AS n FROM inventory_records GROUP BY 1)
SELECT f.file_name, CAST(landings AS BIGINT) AS landings, readable,
  co AS claimed_opportunities, CAST(coalesce(o.n, 0) AS BIGINT) AS actual_opportunities,
  cf AS claimed_feedback, CAST(coalesce(b.n, 0) AS BIGINT) AS actual_feedback,
  ci AS claimed_inventory, CAST(coalesce(i.n, 0) AS BIGINT) AS actual_inventory,
  coalesce(readable AND co IS NOT NULL AND cf IS NOT NULL AND ci IS NOT NULL
    AND co = coalesce(o.n, 0) AND cf = coalesce(b.n, 0) AND ci = coalesce(i.n, 0), false) AS counts_match,
  CAST(floor(date_diff('microsecond', d, t) / 86400000000.0) AS BIGINT) AS lateness_days
FROM f LEFT JOIN o ON o.source_file = f.file_name LEFT JOIN b ON b.source_file = f.file_name
  LEFT JOIN i ON i.source_file = f.file_name
"""

# --- the daily load ----------------------------------------------------------


def run_daily_load(
    spark: SparkSession, source_dir: str, warehouse_root: str, run_ts: Column | None = None
) -> DataFrame:
    """Full load of all landed exports into the warehouse under ``warehouse_root``.

    Returns the rebuilt monthly sales summary.  Rerunning over the same files
    leaves every table as it was (history gains no rows, upserts tie).
    """
    layout = WarehouseLayout(warehouse_root)
    ts_col = run_ts if run_ts is not None else F.lit(_now()).cast("timestamp_ntz")
    checks = export_file_check(spark, source_dir)
    T.write_new_version(unreadable_exports(checks), layout.unreadable)
    stage_batches(spark, source_dir, f"{warehouse_root}/staged")
    T.write_new_version(all_rejects(spark, source_dir), layout.rejects)
    for entity in ENTITIES:
        upsert_entity(spark, source_dir, warehouse_root, entity, ts_col)
    append_load_history(spark, history_rows(spark, source_dir, ts_col), layout.load_history)
    summary = refresh_summary(spark, warehouse_root, SALES).withColumn("generated_at", ts_col)
    path = T.write_new_version(summary, layout.sales_summary)
    return spark.read.parquet(path).drop("generated_at")


def _now():
    import datetime as dt

    return dt.datetime.now().replace(microsecond=0)


def warehouse_daily_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_daily_load(spark, source_dir, new_run_dir(spark, "warehouse"))


WAREHOUSE_DAILY_LOAD_SQL = CURRENT_OPPS + f"""
SELECT created_month AS report_date, region, count(*) AS total_opportunities,
  {xsum('amount')} AS total_amount, {xsum('amount * probability / 100')} AS weighted_amount,
  {xsum("CASE WHEN stage = 'Closed Won' THEN actual_revenue ELSE 0 END")} AS won_amount,
  {xsum("CASE WHEN stage = 'Closed Lost' THEN amount ELSE 0 END")} AS lost_amount,
  avg(CASE WHEN stage IN ('Closed Won','Closed Lost') THEN 1.0 END) AS win_rate,
  CAST(count(*) FILTER (WHERE stage = 'Closed Won') AS DOUBLE)
    / NULLIF(count(*) FILTER (WHERE stage IN ('Closed Won','Closed Lost')), 0) AS won_share,
  {xavg('amount')} AS avg_deal_size
FROM opps GROUP BY ALL
"""


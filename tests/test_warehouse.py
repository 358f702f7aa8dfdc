"""Warehouse loads: reruns change nothing, newest version wins, history once per file."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import reports
from ledgerflow.operators import warehouse as W
from ledgerflow.operators.entities import opportunity_columns
from ledgerflow.operators.totals import SALES, SATISFACTION
from ledgerflow.plans import loading, summaries
from ledgerflow.plans.current import opportunity_versions
from ledgerflow.sources.keyedtable import KeyedTable
from ledgerflow.sources.landed import RECORD_SCHEMAS
from tests.test_functions import OPP_SCHEMA


def _fresh():
    return tempfile.mkdtemp(prefix="wh-")


def test_daily_load_rerun_changes_nothing(spark, small_dir):
    root = _fresh()
    first = loading.run_daily_load(spark, small_dir, root).collect()
    layout = loading.WarehouseLayout(root)
    tables = {e: layout.table(e).read(spark).collect() for e in loading.ENTITIES}
    history = spark.read.parquet(layout.load_history).count()
    second = loading.run_daily_load(spark, small_dir, root).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, second), key=str)
    for e in loading.ENTITIES:
        again = layout.table(e).read(spark).collect()
        assert sorted(map(tuple, again), key=str) == sorted(map(tuple, tables[e]), key=str)
    assert spark.read.parquet(layout.load_history).count() == history
    # accepted + rejected = distinct records
    recs = spark.read.parquet(os.path.join(small_dir, "opportunity_records.parquet"))
    distinct = recs.select("source_file", "record_no").distinct().count()
    hist = spark.read.parquet(layout.load_history).filter(F.col("entity") == "opportunities")
    totals = hist.agg(F.sum("records_loaded"), F.sum("records_rejected")).first()
    assert totals[0] + totals[1] == distinct


def _exports(spark, rows):
    return spark.createDataFrame(
        [(f, d, d, "s", "Production", None) for f, d in rows],
        "file_name string, export_date string, export_timestamp string, source_system string, environment string, "
        "record_counts struct<opportunities:int,feedback:int,inventory:int>",
    )


def _rec(file, no, oid, stage, created, amount=1000.0):
    return (file, no, oid, "n", "c", "p", amount, 50, stage, "EMEA", "r", created, None, 0.0, None, None)


def test_newest_version_and_late_file(spark):
    exports = _exports(spark, [("a.json", "2024-03-01T00:00:00"), ("b.json", "2024-05-01T00:00:00"),
                               ("late.json", "2024-02-01T00:00:00")])
    recs = spark.createDataFrame(
        [_rec("a.json", 0, "x", "Proposal", "2024-01-10"), _rec("b.json", 0, "x", "Closed Won", "2024-04-10"),
         _rec("late.json", 0, "x", "Prospecting", "2024-01-10"), _rec("a.json", 1, " ", "Proposal", "2024-01-10"),
         _rec("a.json", 2, "y", "Proposal", "10/01/2024")],
        OPP_SCHEMA,
    )
    cur = W.current_rows(recs, exports, "opportunities").collect()
    assert [(r.opportunity_id, r.stage, r.created_month) for r in cur] == [("x", "Closed Won", "2024-04")]
    rej = {(r.record_no, r.reason) for r in W.rejects(recs, "opportunities").collect()}
    assert rej == {(1, "missing_key"), (2, "bad_date:created_date")}


def test_upsert_keeps_newer_target_and_replaces_month(spark):
    exports = _exports(spark, [("a.json", "2024-03-01T00:00:00"), ("b.json", "2024-05-01T00:00:00")])
    old = W.current_rows(spark.createDataFrame([_rec("b.json", 0, "x", "Negotiation", "2024-04-10")], OPP_SCHEMA), exports, "opportunities")
    older_batch = W.current_rows(spark.createDataFrame([_rec("a.json", 0, "x", "Proposal", "2024-01-10"), _rec("a.json", 1, "z", "Proposal", "2024-01-10")], OPP_SCHEMA), exports, "opportunities")
    merged = {r.opportunity_id: r for r in W.upsert(old, older_batch, "opportunities").collect()}
    assert merged["x"].stage == "Negotiation" and merged["z"].stage == "Proposal"
    newer = W.current_rows(spark.createDataFrame([_rec("b.json", 1, "z", "Closed Won", "2024-06-10")], OPP_SCHEMA), exports, "opportunities")
    again = {r.opportunity_id: r for r in W.upsert(W.upsert(old, older_batch, "opportunities"), newer, "opportunities").collect()}
    assert again["z"].created_month == "2024-06" and len(again) == 2


def test_a_load_writes_only_its_rows(spark, tmp_path):
    table = KeyedTable(str(tmp_path), "id", ("version",))
    assert table.read(spark) is None

    def rows():
        return {r.id: r.state for r in table.read(spark).collect()}

    table.append(spark.range(20_000).selectExpr("id", "1 AS version", "'old' AS state"))
    table.append(spark.range(100, 300).selectExpr("id", "2 AS version", "'new' AS state"))
    assert spark.read.parquet(f"{tmp_path}/loads/v=000002").count() == 200
    expected = dict.fromkeys(range(20_000), "old") | dict.fromkeys(range(100, 300), "new")
    assert rows() == expected
    table.append(spark.range(100, 110).selectExpr("id", "2 AS version", "'same version' AS state"))
    table.append(spark.range(100, 110).selectExpr("id", "0 AS version", "'older' AS state"))
    assert rows() == expected
    assert table.fold(spark) == table.fold(spark) == 4
    assert rows() == expected
    assert table.read(spark, 1).where("state != 'old'").count() == 0
    table.append(spark.createDataFrame([(5, 3, "newer"), (-1, 1, "added")], "id long, version int, state string"))
    assert rows() == expected | {5: "newer", -1: "added"}


def test_summaries_follow_each_load(spark, small_dir, tmp_path):
    """Loaded file by file, in any order, with a fold between and a load twice, totals equal a full recount."""
    exports = spark.read.parquet(os.path.join(small_dir, "exports.parquet"))
    for summary, recount in ((SALES, reports.sales_summary), (SATISFACTION, reports.customer_satisfaction)):
        records = spark.read.parquet(os.path.join(small_dir, f"{'opportunity' if summary is SALES else 'feedback'}_records.parquet"))
        table = W.stored_table(str(tmp_path), summary.entity)
        for part in (2, 0, 1, 1):
            table.append(W.current_rows(records.where(F.pmod(F.hash("source_file"), F.lit(3)) == part), exports, summary.entity))
            found = summaries.refresh_summary(spark, str(tmp_path), summary)
            expected = recount(table.read(spark))
            assert found.columns == expected.columns
            numbers = {tuple(r)[:2]: [None if v is None else pytest.approx(v) for v in tuple(r)[2:]] for r in expected.collect()}
            assert {tuple(r)[:2]: list(r)[2:] for r in found.collect()} == numbers
            if part == 0:
                table.fold(spark)
        again = summaries.refresh_summary(spark, str(tmp_path), summary)
        assert sorted(map(str, again.collect())) == sorted(map(str, found.collect()))


def test_daily_changes_add_up_to_the_summary(spark, small_dir):
    changes = summaries.sales_summary_changes(spark, small_dir)
    added = changes.groupBy("report_date", "region").agg(F.sum("opportunities").alias("n"), F.sum("total_amount").alias("amount")).where("n != 0")
    dated = opportunity_versions(spark, small_dir).where("_export_ts IS NOT NULL")
    newest = reports.sales_summary(opportunity_columns(W.newest_versions(dated, "opportunity_id")))
    expected = {(r.report_date, r.region): (r.total_opportunities, pytest.approx(r.total_amount or 0, abs=0.05)) for r in newest.collect()}
    assert {(r.report_date, r.region): (r.n, r.amount) for r in added.collect()} == expected


def test_scores_come_from_the_staged_rows(spark, tmp_path):
    """Staging enriches records once; a batch whose date was corrected is scored by its new copy alone."""
    source, staged = str(tmp_path / "landed"), str(tmp_path / "staged")
    records = [_rec("a.json", 0, "x", "Proposal", "2024-01-10"), _rec("b.json", 0, "y", "Proposal", "2024-01-10"),
               _rec("b.json", 1, "y", "Proposal", "2024-01-10"), _rec("undated.json", 0, "z", "Proposal", "2024-01-10")]
    spark.createDataFrame(records, OPP_SCHEMA).select(*RECORD_SCHEMAS["opportunities"].names).write.parquet(f"{source}/opportunity_records.parquet")
    for entity in ("feedback", "inventory"):
        spark.createDataFrame([], RECORD_SCHEMAS[entity]).write.parquet(f"{source}/{entity}_records.parquet")
    for day in ("2024-03-01", "2024-03-02"):
        _exports(spark, [("a.json", "2024-02-01"), ("b.json", day), ("undated.json", "soon")]).write.mode("overwrite").parquet(f"{source}/exports.parquet")
        scores = loading.stage_batches(spark, source, staged)
        assert sorted(map(tuple, scores.collect())) == sorted(map(tuple, loading.batch_report(spark, source).collect()))
        assert [r.transformed_row_count for r in scores.orderBy("source_file").collect()] == [1, 2, 1]
        assert any(f"{staged}/opportunities/" in path for path in scores.inputFiles())

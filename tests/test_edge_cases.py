"""Cases with expected values written by hand: rounding, odd numbers, stops of paged sources, caps, gates and reruns."""

import datetime as dt
import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.numbers import exact_avg, exact_sum, text_to_double
from ledgerflow.operators import lists as L
from ledgerflow.operators import payloads as P
from ledgerflow.plans import api, lists, loading, quality, sales_files


def _pages(spark, rows):
    at = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(*r, at) for r in rows], "endpoint string, page int, status int, body string, fetched_at timestamp")


def test_text_is_a_number_only_if_written_as_one(spark):
    texts = {"3": 3.0, " 2.0 ": 2.0, "-1": -1.0, "1e2": 100.0, ".5": 0.5, "3d": None, "2f": None, "three": None, "": None, "NaN": None, None: None}
    df = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("n", text_to_double(F.col("t")))
    assert {r.t: r.n for r in df.collect()} == texts


def test_exact_sums_pass_over_values_beyond_their_range(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (1e30,), (float("inf"),), (None,)], "x double")
    assert df.agg(exact_sum(F.col("x")), exact_avg(F.col("x"))).first() == (3.0, 1.5)


@pytest.mark.parametrize(("total", "count", "mean"), [("25000.05", 200_000, 0.13), ("0.25", 2, 0.12), ("0.75", 2, 0.38), ("-0.25", 2, -0.12), ("10", 3, 3.33)])
def test_mean_sale_is_rounded_once(spark, total, count, mean):
    df = spark.sql(f"SELECT CAST({total} AS decimal(38,6)) AS s, CAST({count} AS bigint) AS n")
    assert df.select(sales_files.mean_cents("s", "n") / 100).first()[0] == mean


def test_stop_log_tells_failed_from_empty_and_ignores_later_pages(spark):
    full = [{"id": i} for i in range(100)]
    rows = [
        ("/a", 1, 200, json.dumps({"results": full})),
        ("/a", 2, 200, json.dumps({"results": []})),
        ("/a", 3, 500, "down"),
        ("/b", 1, 200, json.dumps({"results": full[:3]})),
        ("/b", 2, 500, "never asked for"),
        ("/c", 1, 500, "down"),
        ("/d", 1, 200, json.dumps({"results": full})),
        ("/e", 2, 200, json.dumps({"results": full})),
    ]
    records, stops = P.harvest(_pages(spark, rows))
    assert {r.endpoint: (r.last_page, r.stop_reason, r.failed_page) for r in stops.collect()} == {
        "/a": (1, "empty_page", None), "/b": (1, "last_page", None), "/c": (0, "failed_page", 1),
        "/d": (1, "not_stored", None), "/e": (0, "not_stored", None),
    }
    assert records.count() == 203


def test_library_times_are_utc_in_any_session_zone(spark):
    body = json.dumps({"d": {"results": [{"Name": "a", "Length": "1", "ServerRelativeUrl": "/a", "TimeLastModified": "2024-07-01T12:00:00Z"}]}})
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = P.library_files(_pages(spark, [("/_api/x/Files", 1, 200, body)])).select(F.unix_seconds("modified")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == dt.datetime(2024, 7, 1, 12, tzinfo=dt.timezone.utc).timestamp()


def test_all_pages_are_fetched(spark, tmp_path):
    _pages(spark, [("/v2/x", p, 200, "[]") for p in range(1, 61)]).write.parquet(f"{tmp_path}/api_pages.parquet")
    assert api.api_fetch_pages(spark, str(tmp_path)).count() == 60
    assert api.api_fetch_pages(spark, str(tmp_path), max_pages=7).count() == 7


def test_item_export_has_no_cap_of_its_own(spark):
    items = spark.range(5001).selectExpr("'l' AS list_name", "id AS item_id", *(f"'' AS {c}" for c in ("title", "status", "created", "modified")), "1L AS author_id")
    assert L.export_items(items).count() == 5001
    assert L.export_items(items, 5000).agg(F.count("*"), F.max("item_id")).first() == (5000, 4999)


def test_write_back_sends_each_request_once(spark, small_dir):
    def send(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"change_id": batch.change_id, "idempotency_key": batch.idempotency_key, "status": 201, "sent_at": pd.Timestamp("2024-01-01")})

    outbox = lists.list_write_back(spark, small_dir)
    answers = lists.send_requests(outbox, send)
    assert sorted(r.change_id for r in answers.collect()) == sorted(r.change_id for r in outbox.collect())


def test_a_rerun_changes_no_column(spark, small_dir, tmp_path):
    first = loading.upsert_entity(spark, small_dir, str(tmp_path), "feedback", F.lit("2024-01-01 00:00:00"))
    again = loading.upsert_entity(spark, small_dir, str(tmp_path), "feedback", F.lit("2025-01-01 00:00:00"))
    assert first.exceptAll(again).count() == 0
    assert again.exceptAll(first).count() == 0


def test_the_gate_keeps_failing_batches_out_of_the_warehouse(spark, small_dir, tmp_path):
    scores = loading.batch_report(spark, small_dir).filter("entity = 'feedback'")
    best = scores.agg(F.max("data_quality_score")).first()[0]
    gate = loading.load_passing_batches(spark, small_dir, str(tmp_path), threshold=best / 100)
    failed = gate.filter("entity = 'feedback' AND NOT passed").select(F.col("source_file").alias("_source_file"))
    assert failed.count() > 0
    table = loading.WarehouseLayout(str(tmp_path)).table("feedback").read(spark)
    assert table.count() > 0
    assert table.join(failed, "_source_file").count() == 0
    assert os.path.isdir(f"{tmp_path}/held_back/feedback")


def test_outlier_issue_follows_the_count(spark, small_dir):
    rows = quality.outliers_iqr(spark, small_dir).collect()
    assert rows and all(r.issue == (r.outlier_count > 0) for r in rows)

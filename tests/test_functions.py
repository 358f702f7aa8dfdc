"""Value and boundary cases of the column functions and entity enrichment."""

import datetime as dt
import math

from pyspark.sql import functions as F

from ledgerflow.functions.dates import floor_days_between, parse_iso_timestamp
from ledgerflow.functions.text import snake_case_name, strip_unicode, table_name_for_sheet
from ledgerflow.operators import entities as E


def test_parse_iso_timestamp(spark):
    rows = [
        ("2024-01-15",), ("2024-01-15T10:11:12",), ("2024-01-15 10:11:12.5",),
        ("2024-01-15T10:11:12Z",), ("2024-01-15T10:11:12+02:00",), ("15/01/2024",), ("",),
        ("not recorded",), ("2024-02-30",), (None,),
    ]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_iso_timestamp("s")).collect()]
    assert got[:5] == [
        dt.datetime(2024, 1, 15), dt.datetime(2024, 1, 15, 10, 11, 12), dt.datetime(2024, 1, 15, 10, 11, 12, 500000),
        dt.datetime(2024, 1, 15, 10, 11, 12), dt.datetime(2024, 1, 15, 10, 11, 12),
    ]
    assert got[5:] == [None] * 5


def test_floor_days(spark):
    df = spark.createDataFrame(
        [("2024-01-01 23:00:00", "2024-01-02 01:00:00"), ("2024-01-02 01:00:00", "2024-01-01 23:00:00"),
         ("2024-01-15", "2024-03-15")],
        "a string, b string",
    )
    got = [r[0] for r in df.select(floor_days_between(parse_iso_timestamp("a"), parse_iso_timestamp("b"))).collect()]
    assert got == [0, -1, 60]


def test_strip_unicode_and_names(spark):
    df = spark.createDataFrame([(" \t Acme　\n",), (None,), ("  ",)], "s string")
    assert [r[0] for r in df.select(strip_unicode("s")).collect()] == ["Acme", None, ""]
    assert snake_case_name("Price ($) Net") == "price_____net"
    assert snake_case_name("Unit Price ($)") == "unit_price"
    assert table_name_for_sheet("Sales Q1") == "sales_q1"


def _opp(amount, probability=50, created="2024-01-15", close="2024-03-15"):
    return ("f.json", 0, "id1", "n", " Acme ", "p", amount, probability, "Proposal", "EMEA", "r",
            created, close, 0.0, None, None)


OPP_SCHEMA = (
    "source_file string, record_no int, opportunity_id string, name string, customer string, product string, "
    "amount double, probability int, stage string, region string, sales_rep string, created_date string, "
    "close_date string, actual_revenue double, notes string, last_modified string"
)


def test_deal_size_bands(spark):
    amounts = [49999.99, 50000.0, 100000.0, 250000.0, None, float("nan")]
    df = spark.createDataFrame([_opp(a) for a in amounts], OPP_SCHEMA)
    rows = E.enrich_opportunities(df, dedupe=False).select("deal_size", "high_value", "weighted_amount").collect()
    assert [r.deal_size for r in rows] == ["Small", "Medium", "Large", "Enterprise", "Unknown", "Unknown"]
    assert [r.high_value for r in rows] == [False, False, False, True, False, False]
    assert math.isclose(rows[1].weighted_amount, 25000.0)


def test_documented_opportunity_example(spark):
    df = spark.createDataFrame([_opp(50000.0, 80)], OPP_SCHEMA)
    r = E.enrich_opportunities(df).collect()[0]
    assert (r.weighted_amount, r.deal_size, r.days_to_close, r.created_month, r.created_month_name) == (
        40000.0, "Medium", 60, "2024-01", "January"
    )
    assert r.customer == "Acme" and r.notes == ""


FB_SCHEMA = (
    "source_file string, record_no int, feedback_id string, customer string, feedback_type string, rating double, "
    "comment string, submitted_date string, responded boolean, response_days string, source string"
)


def test_feedback_flags(spark):
    rows = [
        ("f", 0, "a", "c", "Product", 2.0, None, "2024-02-01", True, "2", "Web"),
        ("f", 1, "b", "c", "Product", 2.5, "", "2024-02-01", False, " 2", "Web"),
        ("f", 2, "c", "c", "Product", 3.0, "  ", "2024-02-01", True, "three", "Web"),
        ("f", 3, "d", "c", "Product", None, "ok ", "2024-02-01", None, "3", "Web"),
        ("f", 4, "e", "c", "Product", 4.0, "fine", "bad", True, "2.0", "Web"),
    ]
    out = E.enrich_feedback(spark.createDataFrame(rows, FB_SCHEMA)).orderBy("record_no").collect()
    assert [r.sentiment for r in out] == ["Negative", "Unknown", "Neutral", "Unknown", "Positive"]
    assert [r.has_comment for r in out] == [False, False, True, True, True]
    assert [r.comment for r in out] == ["", "", "", "ok", "fine"]
    assert [r.response_days for r in out] == [2.0, 2.0, None, 3.0, 2.0]
    assert [r.responded_within_2days for r in out] == [True, True, False, False, True]
    assert out[4].submitted_date is None and out[0].submitted_month == "2024-02"


INV_SCHEMA = (
    "source_file string, record_no int, item_id string, sku string, product string, category string, quantity int, "
    "status string, location string, reorder_point int, unit_cost double, unit_price double, last_updated string, "
    "supplier string, lead_time_days int"
)


def test_inventory_fields(spark):
    rows = [
        ("f", 0, "a", "s", "p", "Hardware", 100, "In Stock", "l", 20, 800.0, 1200.0, "2024-01-01", "x", 3),
        ("f", 1, "b", "s", "p", "Hardware", 20, "On Order", "l", 20, 10.0, 0.0, None, "x", 3),
        ("f", 2, "c", "s", "p", "Hardware", 60, "in stock", "l", 20, 10.0, 20.0, None, "x", 3),
        ("f", 3, "d", "s", "p", "Hardware", None, None, "l", 20, 10.0, 20.0, None, "x", 3),
    ]
    out = E.enrich_inventory(spark.createDataFrame(rows, INV_SCHEMA)).orderBy("record_no").collect()
    assert (out[0].inventory_value, out[0].margin, out[0].margin_percent, out[0].potential_revenue) == (
        80000.0, 400.0, 33.33, 120000.0
    )
    assert [r.health_score for r in out] == [100, 25, 0, 0]
    assert [r.turnover_category for r in out] == ["High", "Low", "Medium", "Low"]
    assert [r.needs_reorder for r in out] == [False, True, False, False]
    assert out[1].margin_percent is None


def test_copies_collapse(spark):
    rows = [_opp(1000.0), _opp(1000.0)]
    assert E.enrich_opportunities(spark.createDataFrame(rows, OPP_SCHEMA)).count() == 1
    assert spark.range(1).select(F.lit(1)).count() == 1

"""Profiles of periods from stored sketches against exact counts over the records."""

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.profiles import file_profiles, merge_profiles
from ledgerflow.plans.profiles import column_profile_history


def test_merged_profiles_stay_within_their_bounds(spark):
    rows = spark.range(60_000).select(
        F.pmod(F.hash("id"), F.lit(50)).alias("file"),
        F.when(F.col("id") % 10 == 0, F.lit(float("nan"))).when(F.col("id") % 10 == 1, F.lit(None)).otherwise(F.pow(F.col("id") / 1000, F.lit(3))).alias("amount"),
        F.concat(F.lit("Name "), F.col("id") % 7000).alias("name"),
        F.lit(None).cast("int").alias("nothing"),
    )
    stored = file_profiles(rows, "file", ["amount", "name", "nothing"]).withColumn("period", F.lit("all"))
    found = {r.column_name: r for r in merge_profiles(stored, "period").collect()}
    values = sorted(r.amount for r in rows.where("amount IS NOT NULL AND NOT isnan(amount)").collect())
    amount = found["amount"]
    assert (amount.records, amount.missing) == (60_000, 12_000)
    assert amount.approx_distinct == pytest.approx(48_000, rel=0.05)
    for value, share in ((amount.approx_q1, 0.25), (amount.approx_median, 0.5), (amount.approx_q3, 0.75)):
        assert abs(values.index(value) - share * len(values)) <= 0.02 * len(values) + 1
    assert found["name"].approx_distinct == pytest.approx(7000, rel=0.05)
    assert found["name"].approx_median is None
    assert tuple(found["nothing"])[2:] == (60_000, 60_000, 0, None, None, None)


def test_history_counts_each_record_once(spark, odd_dir):
    found = {(r.period, r.column_name): (r.records, r.missing) for r in column_profile_history(spark, odd_dir).where("entity = 'opportunities'").collect()}
    exact = duckdb.sql(
        f"""
        WITH files AS (SELECT file_name, max(try_cast(export_date AS TIMESTAMP)) AS day FROM '{odd_dir}/exports.parquet' GROUP BY 1),
        once AS (SELECT DISTINCT ON (source_file, record_no) * FROM '{odd_dir}/opportunity_records.parquet')
        SELECT strftime(day, '%Y'), count(*), count(*) - count(CASE WHEN NOT isnan(amount) THEN 1 END), count(*) - count(stage)
        FROM once JOIN files ON file_name = source_file WHERE day IS NOT NULL GROUP BY 1
        """
    ).fetchall()
    assert exact
    for year, records, no_amount, no_stage in exact:
        assert found[year, "amount"] == (records, no_amount)
        assert found[year, "stage"] == (records, no_stage)

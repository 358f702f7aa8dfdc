"""History of column profiles, built from what was stored with each export file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.entities import drop_copies
from ledgerflow.operators.profiles import file_profiles, merge_profiles
from ledgerflow.operators.warehouse import file_export_dates
from ledgerflow.sources.landed import read_records, read_table
from ledgerflow.sources.workspace import new_run_dir

ENTITIES = ("opportunities", "feedback", "inventory")


def store_profiles(spark: SparkSession, source_dir: str, folder: str) -> None:
    """Write a profile of every column for each export file and entity, with the file's date."""
    dates = file_export_dates(read_table(spark, source_dir, "exports"))
    for entity in ENTITIES:
        records = drop_copies(read_records(spark, source_dir, entity))
        columns = [name for name in records.columns if name not in ("source_file", "record_no")]
        file_profiles(records, "source_file", columns).join(dates, "file_name").write.parquet(f"{folder}/entity={entity}")


def profile_periods(profiles: DataFrame) -> DataFrame:
    """Merge stored profiles by month and by year of export; files without a date are left out."""
    periods = F.explode(F.array(F.date_format("_export_ts", "yyyy-MM"), F.date_format("_export_ts", "yyyy"))).alias("period")
    dated = profiles.where("_export_ts IS NOT NULL").select("entity", periods, "column_name", "records", "missing", "distinct", "ranks")
    return merge_profiles(dated, "entity", "period")


def column_profile_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every raw column by month and year, to show how quality drifts."""
    folder = new_run_dir(spark, "profiles")
    store_profiles(spark, source_dir, folder)
    return profile_periods(spark.read.parquet(folder)).select(
        "entity", "period", "column_name", "records", "missing", "approx_distinct", "approx_q1", "approx_median", "approx_q3"
    )

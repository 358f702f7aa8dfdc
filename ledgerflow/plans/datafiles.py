"""Quality checks of uploaded CSV and JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import datafiles as D
from ledgerflow.sources.landed import read_table
from ledgerflow.sources.textfiles import file_values
from ledgerflow.sources.workspace import new_run_dir


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def check_files(files: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Profile and score files (``file_name``, ``content``); returns (column profiles, file scores).

    Writes both under ``folder``, and under ``reports`` one JSON document per file with its columns; those of
    unreadable files say so.
    """
    values = _stored(file_values(files), f"{folder}/values")
    profiles = _stored(D.column_profiles(values), f"{folder}/columns")
    quality = _stored(D.file_quality(values, profiles), f"{folder}/files")
    columns = profiles.groupBy(F.col("file_name").alias("file")).agg(
        F.array_sort(F.collect_list(F.struct("column_no", "column_name", "numeric", "types", "missing", "distinct_values", "outliers", "issues"))).alias("columns")
    )
    quality.join(columns, F.col("file_name").eqNullSafe(F.col("file")), "left").drop("file").write.json(f"{folder}/reports")
    return profiles, quality


def data_file_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the uploaded files."""
    values = _stored(file_values(read_table(spark, source_dir, "data_files")), f"{new_run_dir(spark, 'data_files')}/values")
    return D.column_profiles(values).drop("column_no", "row_count")


def data_file_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every uploaded file and write its report."""
    return check_files(read_table(spark, source_dir, "data_files"), new_run_dir(spark, "data_files"))[1]

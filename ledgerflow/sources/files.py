"""Record files: CSV with a header and JSON arrays of objects, read and written.

Readers choose the format by extension; an unknown extension is an error.
CSV values are read as text (the files' own types are not guessed), with a
doubled quote as the escape so quoted commas and quotes survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV, every value as text, with the file name as ``_source_file``."""
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
        .withColumn("_source_file", F.col("_metadata.file_name"))
    )


def scan_json_records(spark: SparkSession, path: str) -> DataFrame:
    """Files each holding one JSON array of objects."""
    return (
        spark.read.option("multiLine", True)
        .json(path)
        .withColumn("_source_file", F.col("_metadata.file_name"))
    )


def scan_auto(spark: SparkSession, path: str) -> DataFrame:
    """Pick the reader from the extension of ``path`` (a file or a glob)."""
    lower = path.lower()
    if lower.endswith(".csv"):
        return scan_csv(spark, path)
    if lower.endswith(".json"):
        return scan_json_records(spark, path)
    raise ValueError(f"unsupported file type: {path}")


def write_records(df: DataFrame, target: str, mode: str = "overwrite") -> str:
    """JSON when the target ends in ``.json``, otherwise CSV with a header.

    Spark writes a folder of part files at ``target``; nulls are kept in JSON.
    """
    if target.lower().endswith(".json"):
        df.write.mode(mode).option("ignoreNullFields", False).json(target)
    else:
        df.write.mode(mode).option("header", True).option("escape", '"').csv(target)
    return target

"""Jobs over all stored JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import documents as D
from ledgerflow.operators import payloads as P
from ledgerflow.sources.landed import read_table


def stored_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored text that may be JSON, with the table it comes from; a response stored twice counts once."""
    responses = [
        P.distinct_pages(read_table(spark, source_dir, name)).select(F.lit(name).alias("source"), F.col("body").alias("content"))
        for name in ("api_pages", "site_pages")
    ]
    exports = read_table(spark, source_dir, "export_envelopes").select(F.lit("export_envelopes").alias("source"), "content")
    uploads = read_table(spark, source_dir, "data_files").where(F.col("file_name").endswith(".json"))
    return responses[0].union(responses[1]).union(exports).union(uploads.select(F.lit("data_files"), "content"))


def json_schema_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every path in the stored JSON documents with its value types, to plan schemas and to catch odd nesting."""
    return D.schema_catalog(stored_documents(spark, source_dir))

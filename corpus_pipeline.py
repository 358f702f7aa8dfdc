"""Corpus preparation: from raw documents to tokens in five stages, each stored before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.bytepairs import encode_texts
from ledgerflow.llm.fertility import keep_good_texts
from ledgerflow.llm.mixing import mix_sources
from ledgerflow.llm.near_duplicates import drop_near_duplicates
from ledgerflow.llm.secrets import redact_secrets
from ledgerflow.sources.workspace import new_run_dir


def keep_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop short, repetitive and unreadable documents."""
    return keep_good_texts(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace passwords and keys in the texts."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target shares."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Add the token ids of every text."""
    return encode_texts(docs)


STAGES = [
    ("quality", keep_quality),
    ("near duplicates", drop_copies),
    ("secrets", hide_secrets),
    ("mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; stage results are kept in the shared folder."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Prepare a corpus of documents for training: from raw texts to packed token sequences.

Each stage takes ``(spark, docs, folder)``, works on all documents that the stage before
it kept, and returns them with the same columns; the last returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from recordflow.llm.lines import drop_repeated_lines
from recordflow.llm.near_duplicates import keep_one_of_each
from recordflow.llm.packing import pack_documents
from recordflow.llm.repetition import judge_repetition
from recordflow.llm.secrets import redact_secrets
from recordflow.sources.tables import read_table
from recordflow.workspace import fresh_path


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars`` brought up to date where there is one."""
    return docs.select(*(F.length("text").cast("long").alias(c) if c == "n_chars" else c for c in columns))


def drop_repetitive(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    return judge_repetition(docs).where("kept").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop long lines that many documents share, except in the last document that holds them."""
    return _with_length(drop_repeated_lines(docs), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts."""
    return _with_length(redact_secrets(docs), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", drop_repetitive),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the stored documents; each stage's result is written under the shared folder and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

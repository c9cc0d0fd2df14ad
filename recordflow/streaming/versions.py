"""Maintaining the current version of every document as saves stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from recordflow.operators.versions import latest_versions
from recordflow.plans.appended import append_rows, read_current
from recordflow.schemas import SAVED_DOCUMENT
from recordflow.streaming.ingest import trigger_options


def _current(rows: DataFrame) -> DataFrame:
    return latest_versions(rows, count_versions=None)


def latest_versions_stream(stream: DataFrame, target: str, checkpoint: str, trigger: str = "available_now") -> StreamingQuery:
    """Append each batch's latest version per document to the table at ``target``.

    Readers take the greatest ``(saved_at, body)`` per document, so a late, older save
    never displaces a newer one, and a replayed batch changes nothing. Read the table
    with ``read_latest``.
    """
    return (
        stream.writeStream.foreachBatch(lambda batch, _: append_rows(_current(batch), target))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )


def read_latest(spark: SparkSession, target: str) -> DataFrame:
    """The current version of every document written by ``latest_versions_stream``."""
    return read_current(spark, target, SAVED_DOCUMENT, _current)

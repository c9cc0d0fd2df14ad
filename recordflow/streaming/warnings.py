"""Warnings from two streams: documents changed soon after a login from a new device."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from recordflow.streaming.counts import as_instant, as_wall_clock
from recordflow.streaming.ingest import trigger_options

LOGIN = "new_device_login"
WARNING = "event_id BIGINT, doc_id STRING, happened_at TIMESTAMP_NTZ, saved_at TIMESTAMP_NTZ"


def takeover_warnings(
    events: DataFrame, saves: DataFrame, target: str, checkpoint: str, within: str = "30 minutes", lateness: str = "7 days", trigger: str = "available_now"
) -> StreamingQuery:
    """Append a warning for each save of a document ``within`` that time after a login from a new device.

    Either row may arrive first. Both sides are kept only while the other may still bring
    a partner: until event time, less ``lateness``, has passed it. Rows that arrive later
    than that are dropped. Repeated rows are dropped on each side before the join, so
    every warning is unique; progress and output are committed together by the file sink.
    """
    logins = events.where((F.col("kind") == LOGIN) & F.col("doc_id").isNotNull())
    logins = logins.select("event_id", "doc_id", as_instant(F.col("happened_at")).alias("login")).withWatermark("login", lateness)
    logins = logins.dropDuplicatesWithinWatermark(["event_id", "doc_id", "login"])
    changes = saves.select(F.col("doc_id").alias("saved_doc"), as_instant(F.col("saved_at")).alias("saved")).withWatermark("saved", lateness)
    changes = changes.dropDuplicatesWithinWatermark(["saved_doc", "saved"])
    soon = F.expr(f"saved_doc = doc_id AND saved >= login AND saved <= login + INTERVAL {within}")
    found = logins.join(changes, soon).select("event_id", "doc_id", as_wall_clock(F.col("login")).alias("happened_at"), as_wall_clock(F.col("saved")).alias("saved_at"))
    return (
        found.writeStream.outputMode("append")
        .format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )

"""Structured Streaming jobs over saved documents.

Every job keeps its progress in a checkpoint folder and writes through a sink that
is exactly-once on restart: Spark's file sink (which commits files through its
metadata log), or ``foreachBatch`` into an appended table (see
``recordflow.plans.appended``) whose rule for current rows is idempotent and
order-free, so a replayed batch changes nothing.
"""

from recordflow.streaming.bursts import read_bursts, save_bursts
from recordflow.streaming.counts import hourly_saves, hourly_saves_watermarked, read_hourly, read_young, young_counts
from recordflow.streaming.ingest import ingest_documents, read_document_stream, read_table_stream
from recordflow.streaming.versions import latest_versions_stream, read_latest

__all__ = [
    "hourly_saves",
    "hourly_saves_watermarked",
    "ingest_documents",
    "latest_versions_stream",
    "read_bursts",
    "read_document_stream",
    "read_hourly",
    "read_latest",
    "read_table_stream",
    "read_young",
    "save_bursts",
    "young_counts",
]

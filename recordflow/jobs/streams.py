"""Streaming jobs over the save history, run to completion over the rows available now.

Each job reads ``member_docs`` as a file stream, keeps its progress in a checkpoint
folder and returns its output table once every available row has been processed.
Without a ``base`` folder each call starts afresh; with the same ``base`` a job
resumes after its last committed batch. Deployed continuously, the same functions
in ``recordflow.streaming`` run with a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.jobs.events import MEMBER_EVENT
from recordflow.plans.export import read_exported
from recordflow.streaming.bursts import read_bursts, save_bursts
from recordflow.streaming.counts import hourly_saves, hourly_saves_watermarked, read_hourly, read_young, young_counts
from recordflow.streaming.ingest import ingest_documents, read_table_stream
from recordflow.streaming.versions import latest_versions_stream, read_latest
from recordflow.streaming.warnings import WARNING, takeover_warnings
from recordflow.workspace import fresh_path

TABLE = "member_docs"


def _stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, spread: bool = False) -> DataFrame:
    return read_table_stream(spark, folder, TABLE, max_files_per_trigger, spread_single_file=spread)


def _finish(*queries) -> None:
    for query in queries:
        query.awaitTermination()


def ingest_to_users(spark: SparkSession, folder: str, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the document ingestion into ``base``/documents; restartable with the same ``base``.

    Returns the typed user output; ``read_exported(spark, base + "/documents", "quarantine")``
    gives the quarantine.
    """
    _finish(ingest_documents(_stream(spark, folder, max_files_per_trigger, spread=True), f"{base}/documents", f"{base}/_checkpoint"))
    return read_exported(spark, f"{base}/documents")


def stream_docs_to_users(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Ingest newly saved documents into the typed user table, quarantining unusable ones.

    Run again with the same ``base`` to resume after a stop (only new files are
    read); without one, each call starts a fresh ingestion.
    """
    return ingest_to_users(spark, folder, base or fresh_path(spark, "ingest"))


def resume_collection_export(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Export the collection in committed batches, so a stopped run resumes after its last committed batch.

    A batch takes twice as many input files as the cluster has cores: enough to keep
    every core busy, small enough that a restart repeats little work. Restart with
    the same ``base`` to resume; without one, each call starts a fresh export.
    """
    files_per_batch = 2 * spark.sparkContext.defaultParallelism
    return ingest_to_users(spark, folder, base or fresh_path(spark, "resumable-export"), max_files_per_trigger=files_per_batch)


def stream_young_counts(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Running per-collection counts of all saves and of saves younger than ten."""
    base = base or fresh_path(spark, "young-counts")
    _finish(young_counts(_stream(spark, folder, spread=True), f"{base}/counts", f"{base}/_checkpoint"))
    return read_young(spark, f"{base}/counts")


STREAM_LATEST_VERSIONS_SQL = """
SELECT doc_id, coll, saved_at, body FROM (
  SELECT doc_id, coll, saved_at, body,
         ROW_NUMBER() OVER (PARTITION BY doc_id ORDER BY saved_at DESC, body DESC, coll DESC) AS rn
  FROM member_docs)
WHERE rn = 1
"""


def stream_latest_versions(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """The current version of every document, upserted batch by batch."""
    base = base or fresh_path(spark, "latest-versions")
    _finish(latest_versions_stream(_stream(spark, folder), f"{base}/current", f"{base}/_checkpoint"))
    return read_latest(spark, f"{base}/current")


STREAM_HOURLY_SAVES_SQL = (
    "SELECT coll, date_trunc('hour', saved_at) AS window_start, COUNT(*) AS n FROM member_docs GROUP BY 1, 2"
)


def stream_hourly_saves(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Saves per collection per hour of save time; late rows counted in their own hour."""
    base = base or fresh_path(spark, "hourly-saves")
    _finish(hourly_saves(_stream(spark, folder), f"{base}/counts", f"{base}/_checkpoint"))
    return read_hourly(spark, f"{base}/counts")


def stream_hourly_saves_watermarked(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Saves per collection per hour, each hour closed one hour after event time passes it."""
    base = base or fresh_path(spark, "hourly-saves-watermarked")
    _finish(hourly_saves_watermarked(_stream(spark, folder), f"{base}/counts", f"{base}/_checkpoint"))
    return spark.read.schema("coll STRING, window_start TIMESTAMP_NTZ, n BIGINT").parquet(f"{base}/counts")


STREAM_TAKEOVER_WARNINGS_SQL = """
SELECT DISTINCT e.event_id, e.doc_id, e.happened_at, d.saved_at
FROM member_events e JOIN member_docs d ON e.doc_id = d.doc_id
WHERE e.kind = 'new_device_login' AND d.saved_at >= e.happened_at AND d.saved_at <= e.happened_at + INTERVAL 30 MINUTE
"""


def stream_takeover_warnings(spark: SparkSession, folder: str, base: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Documents saved within half an hour after a login from a new device, as both streams come in."""
    base = base or fresh_path(spark, "takeover-warnings")
    events = read_table_stream(spark, folder, "member_events", max_files_per_trigger, schema=MEMBER_EVENT)
    _finish(takeover_warnings(events, _stream(spark, folder, max_files_per_trigger), f"{base}/warnings", f"{base}/_checkpoint"))
    return spark.read.schema(WARNING).parquet(f"{base}/warnings")


STREAM_SAVE_BURSTS_SQL = """
WITH saves AS (SELECT DISTINCT doc_id, saved_at, body FROM member_docs),
loads AS (
  SELECT DISTINCT doc_id, saved_at,
         COUNT(*) OVER (PARTITION BY doc_id ORDER BY saved_at
                        RANGE BETWEEN INTERVAL 3599999999 MICROSECONDS PRECEDING AND CURRENT ROW) AS load
  FROM saves),
runs AS (
  SELECT *, COUNT(*) FILTER (WHERE load < 5) OVER (PARTITION BY doc_id ORDER BY saved_at) AS run FROM loads)
SELECT doc_id, MIN(saved_at) AS started_at, MAX(saved_at) AS ended_at, MAX(load) AS peak
FROM runs WHERE load >= 5 GROUP BY doc_id, run
"""


def stream_save_bursts(spark: SparkSession, folder: str, base: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Documents saved at least five times within an hour, with the times and the peak of each burst."""
    base = base or fresh_path(spark, "save-bursts")
    _finish(save_bursts(_stream(spark, folder, max_files_per_trigger), f"{base}/hours", f"{base}/_checkpoint"))
    return read_bursts(spark, f"{base}/hours")

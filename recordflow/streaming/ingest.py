"""Continuous ingestion of saved documents into the typed user table and a quarantine.

Both outputs are written by one streaming query through Spark's file sink, into
one folder partitioned by ``output`` (``users`` or ``quarantine``) and ``coll``.
Each body is therefore parsed once, and both outputs advance together in the same
committed batches. The sink's metadata log makes the write exactly-once: after a
stop and restart, batches resume after the last committed one and readers never
see files of an uncommitted batch. Read the outputs with ``plans.export.read_exported``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from recordflow.plans.export import PARTITIONS, classify_documents, routed
from recordflow.schemas import SAVED_DOCUMENT
from recordflow.sources.tables import table_path
from recordflow.workspace import is_dir

#: Spark skips files that are older than the newest by more than this; its default is a week.
MAX_FILE_AGE = "36500d"


def read_document_stream(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    schema: StructType | str = SAVED_DOCUMENT,
) -> DataFrame:
    """Stream saved documents, or rows of another ``schema``, from the Parquet files in ``folder`` whose names match ``pattern``.

    New files are taken in modification-time order, each exactly once; with
    ``max_files_per_trigger`` a backlog is worked off in batches of that many files.
    Files count however old they are, as when they are restored with their old times.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
    spread_single_file: bool = False,
    schema: StructType | str = SAVED_DOCUMENT,
) -> DataFrame:
    """Stream the rows (by default saved documents) of stored table ``name`` in ``folder``.

    A table stored as a folder of files is streamed from that folder, and each
    batch of files splits across tasks by itself. A table stored as one file is
    streamed from its folder, picking that file by name; such a batch is a single
    task, so with ``spread_single_file`` its rows are spread over the cluster's
    cores for per-row work such as parsing (a replayed batch reads the same rows in
    the same order, so the spread repeats exactly).
    """
    path = table_path(folder, name)
    if is_dir(spark, path):
        return read_document_stream(spark, path, "*", max_files_per_trigger, schema)
    stream = read_document_stream(spark, folder, path.rsplit("/", 1)[-1], max_files_per_trigger, schema)
    if spread_single_file:
        return stream.repartition(2 * spark.sparkContext.defaultParallelism)
    return stream


def trigger_options(mode: str, interval: str = "10 seconds") -> dict:
    """Keyword arguments for ``DataStreamWriter.trigger``: ``available_now``, ``once`` or a processing interval."""
    if mode == "available_now":
        return {"availableNow": True}
    if mode == "once":
        return {"once": True}
    return {"processingTime": interval}


def ingest_documents(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    trigger: str = "available_now",
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Start ingesting: usable documents to the ``users`` output, the rest to ``quarantine``.

    A document is usable when its body is one strict JSON object holding a 32-bit
    integer ``age``. Quarantined rows keep their body unchanged.
    """
    return (
        routed(classify_documents(stream))
        .writeStream.format("parquet")
        .partitionBy(*PARTITIONS)
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger, interval))
        .start()
    )

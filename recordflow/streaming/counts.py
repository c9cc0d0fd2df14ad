"""Running counts over streamed documents.

Each batch appends the counts that it changed to a table (see ``recordflow.plans.appended``).
A count never decreases, so its current value is the largest one recorded, whatever the
order of batches or a replay. The watermarked variant of the hourly counts
closes each hour once event time has passed it by the lateness allowance, drops
rows that arrive later, and appends closed hours through the exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from recordflow.functions.documents import held_int, strict_json
from recordflow.plans.appended import append_rows, read_current
from recordflow.streaming.ingest import trigger_options


YOUNG = "coll STRING, n_young BIGINT, n_rows BIGINT"


def young_counts(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    threshold: int = 10,
    trigger: str = "available_now",
) -> StreamingQuery:
    """Keep ``coll, n_young, n_rows`` up to date: all rows, and rows whose body holds an age below ``threshold``."""
    age = held_int(strict_json(F.col("body")), "age")
    counts = (
        stream.select("coll", (age < threshold).alias("_young"))
        .groupBy("coll")
        .agg(
            F.count_if(F.coalesce("_young", F.lit(False))).alias("n_young"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda batch, _: append_rows(batch, target))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )


def read_young(spark: SparkSession, target: str) -> DataFrame:
    """The counts written by ``young_counts``: one row per collection."""
    largest = [F.max(name).alias(name) for name in ("n_young", "n_rows")]
    return read_current(spark, target, YOUNG, lambda rows: rows.groupBy("coll").agg(*largest))


def _hourly(stream: DataFrame) -> DataFrame:
    return stream.groupBy("coll", F.window("saved_at", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("n"))


# Rows of the hourly count table.
HOURLY = StructType(
    [
        StructField("coll", StringType()),
        StructField("window_start", TimestampNTZType()),
        StructField("n", LongType()),
    ]
)


def _largest_count(df: DataFrame) -> DataFrame:
    return df.groupBy("coll", "window_start").agg(F.max("n").alias("n"))


def hourly_saves(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    trigger: str = "available_now",
) -> StreamingQuery:
    """Keep ``coll, window_start, n`` for every hour of save time, late rows counted in their own hour.

    Every hour stays in the aggregation state, since a late row may arrive for any
    of them; each batch writes only the hours it changed. Read with ``read_hourly``.
    """
    counts = _hourly(stream).select("coll", F.col("w.start").alias("window_start"), "n")
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda batch, _: append_rows(batch, target))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )


def read_hourly(spark: SparkSession, target: str) -> DataFrame:
    """The hourly counts written by ``hourly_saves``: one row per collection and hour."""
    return read_current(spark, target, HOURLY, _largest_count)


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def as_instant(wall_clock: Column) -> Column:
    """A ``TIMESTAMP_NTZ`` taken as UTC, as the ``TIMESTAMP`` instant watermarks need; no time zone shifts it."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), wall_clock))


def as_wall_clock(instant: Column) -> Column:
    """Inverse of ``as_instant``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def hourly_saves_watermarked(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    lateness: str = "1 hour",
    trigger: str = "available_now",
) -> StreamingQuery:
    """Append ``coll, window_start, n`` for each hour once it closes.

    An hour closes when the greatest save time seen, less ``lateness``, passes its
    end; its count is then written once and its state dropped. A save that arrives
    after its hour was written is dropped rather than counted.
    """
    counts = (
        stream.select("coll", as_instant(F.col("saved_at")).alias("event_time"))
        .withWatermark("event_time", lateness)
        .groupBy("coll", F.window("event_time", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("coll", as_wall_clock(F.col("w.start")).alias("window_start"), "n")
    )
    return (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )

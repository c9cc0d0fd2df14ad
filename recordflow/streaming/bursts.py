"""Alerts on documents that are saved unusually often, as by a client stuck in a loop.

The load of a document at one of its save times is the number of its saves in the hour
up to then. A burst is a longest run of successive save times with at least a given load.

The stream's state holds one row per document and hour, with the saves of that hour and
of the hour before, which is all that the loads of that hour depend on. A document that is
saved all the time is thus spread over many rows. After each batch, the runs of the hours
that it changed are appended to the alert table; ``read_bursts`` joins the runs of
neighbouring hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from recordflow.plans.appended import append_rows, read_current
from recordflow.streaming.counts import as_instant, as_wall_clock
from recordflow.streaming.ingest import trigger_options

HOUR = 3_600_000_000
LEAST_LOAD = 5
#: Runs of high load in one hour of one document. Times are microseconds; ``n_seen`` counts the saves the runs were found in.
HOUR_RUNS = (
    "doc_id STRING, hour BIGINT, n_seen BIGINT, "
    "runs ARRAY<STRUCT<started: BIGINT, ended: BIGINT, peak: BIGINT, from_first: BOOLEAN, to_last: BOOLEAN>>"
)


def _runs_of_hours(hours: DataFrame, least_load: int) -> DataFrame:
    """The runs of each hour that has saves of its own, from rows of ``doc, hour, saves``."""
    hour = Window.partitionBy("doc_id", "hour")
    in_order = hour.orderBy("at")
    saves = hours.select(F.col("doc").alias("doc_id"), "hour", F.size("saves").cast("long").alias("n_seen"), F.explode("saves.at").alias("at"))
    loads = saves.withColumn("load", F.count(F.lit(1)).over(in_order.rangeBetween(1 - HOUR, 0))).where("at >= hour")
    high = F.col("load") >= least_load
    # Save times between two low loads share the count of low loads before them.
    loads = loads.select("*", F.count_if(~high).over(in_order).alias("run"), F.min("at").over(hour).alias("first"), F.max("at").over(hour).alias("last"))
    of_high = lambda column: F.when(high, F.col(column))
    runs = loads.groupBy("doc_id", "hour", "n_seen", "first", "last", "run").agg(
        F.min(of_high("at")).alias("started"), F.max(of_high("at")).alias("ended"), F.max(of_high("load")).alias("peak")
    )
    run = F.struct("started", "ended", "peak", (F.col("started") == F.col("first")).alias("from_first"), (F.col("ended") == F.col("last")).alias("to_last"))
    return runs.groupBy("doc_id", "hour", "n_seen").agg(F.collect_list(F.when(F.col("started").isNotNull(), run)).alias("runs"))


def save_bursts(stream: DataFrame, target: str, checkpoint: str, least_load: int = LEAST_LOAD, trigger: str = "available_now") -> StreamingQuery:
    """Append the runs of high load to ``target`` as saves stream in; late saves correct their own hours.

    Saves are the distinct ``(saved_at, body)`` of a document, bodies told apart by a 64-bit
    hash. No hour is ever closed, since a late save may change it.
    """
    at = F.unix_micros(as_instant(F.col("saved_at")))
    # Under a name of its own, Spark knows in each batch that the hours are already partitioned by document and hour.
    saves = stream.select(F.col("doc_id").alias("doc"), at.alias("at"), F.xxhash64("body").alias("version"))
    start = F.col("at") - F.pmod("at", F.lit(HOUR))
    hours = saves.select("*", F.explode(F.array(start, start + HOUR)).alias("hour")).groupBy("doc", "hour")
    return (
        hours.agg(F.collect_set(F.struct("at", "version")).alias("saves"))
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, _: append_rows(_runs_of_hours(batch, least_load), target))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )


def _fullest(rows: DataFrame) -> DataFrame:
    """The runs found with the most saves; saves are only ever added."""
    newest = F.max_by(F.struct("n_seen", "runs"), "n_seen").alias("newest")
    return rows.groupBy("doc_id", "hour").agg(newest).select("doc_id", "hour", "newest.*")


def _time(micros: str) -> Column:
    return as_wall_clock(F.timestamp_micros(micros)).alias(micros)


def read_bursts(spark: SparkSession, target: str) -> DataFrame:
    """Every burst known so far: ``doc_id, started_at, ended_at, peak``."""
    hours = read_current(spark, target, HOUR_RUNS, _fullest)
    # An hour without a run keeps a row, as its saves part the runs before and after it.
    runs = hours.select("doc_id", "hour", F.explode_outer("runs").alias("run")).select("doc_id", "hour", "run.*")
    in_order = Window.partitionBy("doc_id").orderBy("hour", "started")
    goes_on = F.coalesce(F.lag("to_last").over(in_order) & F.col("from_first"), F.lit(False))
    bursts = runs.withColumn("begins", ~goes_on).withColumn("burst", F.count_if("begins").over(in_order)).where("started IS NOT NULL")
    bursts = bursts.groupBy("doc_id", "burst").agg(F.min("started").alias("started_at"), F.max("ended").alias("ended_at"), F.max("peak").alias("peak"))
    return bursts.select("doc_id", _time("started_at"), _time("ended_at"), "peak")

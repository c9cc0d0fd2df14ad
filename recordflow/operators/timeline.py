"""Joining what happened to what was true at the time.

Bodies and other wide columns are moved once. A key that holds a large part of all rows
is cut into stretches of time, so no such key ends up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from recordflow.operators.versions import frequent_keys
from recordflow.workspace import shared_dir, shuffle_partitions


def latest_marks(points: DataFrame, marks: DataFrame, key: str, time: str, partitions: int | None = None, whole_keys: bool = False) -> DataFrame:
    """Add to each row of ``points`` the latest mark with its ``key`` at or before its ``time``, as ``_mark``; null if there is none.

    ``marks`` holds ``key``, ``time`` and ``_mark``, a value that grows with time; of several
    at one time, the greatest counts. Rows without a key are left out.

    Points and marks are merged into one order of key and time, which range partitions cut
    into chunks. Each chunk finds the latest mark within itself, and a table with one row
    per key and chunk carries the last mark of earlier chunks over. The merged rows are
    checkpointed, as both steps must see the same chunks.

    With ``whole_keys`` each key is held in one task instead, which suits keys that
    ``frequent_keys`` leaves out. Every row is then moved only once.
    """
    told = marks.where(F.col(time).isNotNull()).select(key, time, "_mark", F.lit(False).alias("_asked"))
    merged = points.withColumn("_asked", F.lit(True)).unionByName(told, allowMissingColumns=True).where(F.col(key).isNotNull())
    # False comes before true, so a mark counts from its own time on.
    latest = lambda *within: F.max("_mark").over(Window.partitionBy(*within).orderBy(time, "_asked").rowsBetween(Window.unboundedPreceding, 0))
    if whole_keys:
        return merged.withColumn("_mark", latest(key)).where("_asked").select(*points.columns, "_mark")
    spark = points.sparkSession
    shared_dir(spark)
    ranged = merged.repartitionByRange(partitions or shuffle_partitions(spark), key, time).withColumn("_chunk", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.groupBy(key, "_chunk").agg(F.max("_mark").alias("_last")).select(key, "_chunk", F.max("_last").over(earlier).alias("_carried"))
    found = ranged.withColumn("_mark", latest(key, "_chunk")).where("_asked").join(carried, [key, "_chunk"])
    return found.select(*points.columns, F.coalesce("_mark", "_carried").alias("_mark"))


def as_of_join(events: DataFrame, versions: DataFrame, key: str, event_time: str, version_time: str, value: str) -> DataFrame:
    """Add to each event the ``version_time`` and ``value`` of its key's version that was current then.

    The current version is the latest one at or before the event; of versions saved at the
    same time, the one with the greatest ``value``. Both columns are null for events
    without a key, or before the key's first version. All events are kept, repeats included.

    Events and versions of most keys simply meet in one task. For keys with very many of
    either, only times are compared, spread over many tasks, before values are attached.
    """
    busy = F.col(key).isNull() | F.col(key).isin(frequent_keys(events, key) + frequent_keys(versions, key))
    marked = versions.where(~busy).select(key, F.col(version_time).alias(event_time), F.struct(version_time, value).alias("_mark"))
    few = latest_marks(events.where(~busy), marked, key, event_time, whole_keys=True)
    few = few.select(*events.columns, F.col("_mark").getField(version_time).alias(version_time), F.col("_mark").getField(value).alias(value))
    return few.unionByName(_as_of_busy(events.where(busy), versions.where(busy), key, event_time, version_time, value))


def _as_of_busy(events: DataFrame, versions: DataFrame, key: str, event_time: str, version_time: str, value: str) -> DataFrame:
    current = versions.where(F.col(key).isNotNull()).groupBy(key, version_time).agg(F.max(value).alias(value))
    times = versions.select(key, F.col(version_time).alias(event_time), F.col(version_time).alias("_mark")).distinct()
    marks = latest_marks(events.select(key, event_time).distinct(), times, key, event_time)
    marks = marks.select(F.col(key).alias("_key"), F.col(event_time).alias("_at"), "_mark")
    dated = events.join(marks, (F.col(key) == F.col("_key")) & (F.col(event_time) == F.col("_at")), "left").drop("_key", "_at")
    # Rows of one key compress so well that Spark would take them for few and join them all in one task.
    dated = dated.repartition(shuffle_partitions(events.sparkSession), key, "_mark")
    current = current.select(F.col(key).alias("_key"), F.col(version_time).alias("_time"), F.col(value).alias("_value"))
    found = dated.join(current, (F.col(key) == F.col("_key")) & (F.col("_mark") == F.col("_time")), "left")
    return found.select(*events.columns, F.col("_mark").alias(version_time), F.col("_value").alias(value))


def steps_reached(events: DataFrame, key: str, time: str, kind: str, steps: list[str], within_days: int) -> DataFrame:
    """How far each ``key`` gets through ``steps``, in order and within ``within_days`` of the first, as ``reached`` and ``reached_at``.

    Each step comes strictly later than the one before; other events in between don't
    matter. ``reached`` is the furthest step (from 1) and ``reached_at`` the earliest time
    at which it was completed. Keys that never make the first step are left out.

    A step only looks back ``within_days``. So the timeline is cut into periods of that
    length and each event also joins the next period, as what came before; a busy key is
    thereby spread over its periods.

    Only the latest start counts for an event: if that is too long ago, so are all others.
    One running maximum over all earlier events therefore answers each step, in a single
    pass however many events a period holds.
    """
    micros = within_days * 86_400_000_000
    held = events.where(F.col(key).isNotNull() & F.col(time).isNotNull() & F.col(kind).isin(steps)).select(F.col(key).alias("key"), F.col(time).alias("time"), F.col(kind).alias("kind")).distinct()
    at = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), "time")
    held = held.withColumn("at", at).withColumn("own", F.floor(F.col("at") / micros)).withColumn("period", F.explode(F.array("own", F.col("own") + 1)))
    earlier = Window.partitionBy("key", "period").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    # The latest start that still leads to an event leaves the most time for the steps to come.
    start: Column = F.when(F.col("kind") == steps[0], F.col("at"))
    for number, step in enumerate(steps[1:], 1):
        held = held.withColumn(f"start_{number}", start)
        before = F.max(f"start_{number}").over(earlier)
        start = F.when((F.col("kind") == step) & (before >= F.col("at") - micros), before)
    held = held.withColumn(f"start_{len(steps)}", start).where("period = own")
    done = F.explode(F.array_compact(F.array(*(F.when(F.col(f"start_{n}").isNotNull(), F.lit(n)) for n in range(1, len(steps) + 1)))))
    firsts = held.select("key", "time", done.alias("step")).groupBy("key", "step").agg(F.min("time").alias("first"))
    furthest = firsts.groupBy("key").agg(F.max(F.struct("step", "first")).alias("best"))
    return furthest.select(F.col("key").alias(key), F.col("best.step").alias("reached"), F.col("best.first").alias("reached_at"))

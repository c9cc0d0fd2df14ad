"""Finding texts that differ in few characters, without comparing all with all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def segment_start(length: str, number: str, parts: int) -> str:
    """SQL for where segment ``number`` starts (from 0) in a text of this length."""
    return f"({number}) * ({length}) div {parts}"


def closest_texts(asked: DataFrame, stored: DataFrame, text: str, most: int = 2) -> DataFrame:
    """For each distinct ``text`` asked for, all stored ones at the least edit distance, if that is at most ``most``.

    Returns ``asked``, ``text`` and ``distance``, the number of code points to insert,
    delete or replace. Nulls are ignored. A stored text is cut into ``most`` + 1 segments.
    So few edits leave one of them whole, with at most as many edits before it as there
    are segments before it, and at most as many after it as segments after it. This
    leaves few places to look for it, counted from either end. The texts that share a
    segment are compared exactly. The keys of a text thus don't grow with its length.

    Each text asked for has many times its own size in keys, so both sides are shuffled
    even where the table they come from is small enough to broadcast.
    """
    parts = most + 1
    held = stored.select(F.col(text).alias("text")).where("text IS NOT NULL").distinct().withColumn("size", F.length("text"))
    held = held.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(most))))
    start, end = segment_start("size", "part", parts), segment_start("size", "part + 1", parts)
    held = held.select("text", "size", "part", F.expr(f"xxhash64(substring(text, {start} + 1, {end} - {start}))").alias("segment"))

    wanted = asked.select(F.col(text).alias("asked")).where("asked IS NOT NULL").distinct()
    nearby = F.sequence(F.greatest(F.length("asked") - most, F.lit(0)), F.length("asked") + most)
    wanted = wanted.withColumn("size", F.explode(nearby)).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(most))))
    shifted = f"{start} + length(asked) - size"
    first, last = f"greatest({start} - part, {shifted} - {most} + part, 0)", f"least({start} + part, {shifted} + {most} - part)"
    wanted = wanted.where(F.expr(f"{first} <= {last}")).withColumn("at", F.explode(F.expr(f"sequence({first}, {last})")))
    wanted = wanted.where(F.expr(f"at + {end} - {start} <= length(asked)"))
    wanted = wanted.select("asked", "size", "part", F.expr(f"xxhash64(substring(asked, at + 1, {end} - {start}))").alias("segment")).distinct()

    pairs = wanted.hint("merge").join(held, ["size", "part", "segment"]).select("asked", "text").distinct()
    near = pairs.withColumn("distance", F.levenshtein("asked", "text", most)).where("distance >= 0")
    return near.withColumn("rank", F.rank().over(Window.partitionBy("asked").orderBy("distance"))).where("rank = 1").drop("rank")

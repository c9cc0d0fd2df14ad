"""Grouping, counting and summing.

``group_by_key`` gathers every value of a key into one sorted array. Keys can be
very uneven (one key may hold a third of all rows), so values are first counted
per ``(key, value)`` with map-side partial aggregation; only distinct values and
their counts cross the shuffle, and each key's array is rebuilt from those counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_counts(df: DataFrame, key: Column | str, value: Column | str) -> DataFrame:
    """``(key, value, cnt)`` for every distinct pair, nulls kept as their own key or value."""
    return df.groupBy(_col(key).alias("key"), _col(value).alias("value")).agg(F.count(F.lit(1)).alias("cnt"))


def _sorted_non_null() -> Column:
    # Distinct non-null values with their counts, sorted by value in code point order.
    return F.array_sort(F.collect_list(F.when(F.col("value").isNotNull(), F.struct("value", "cnt"))))


def _expanded(sorted_counts: Column) -> Column:
    # Each value repeated as often as it occurred.
    return F.flatten(F.transform(sorted_counts, lambda e: F.array_repeat(e["value"], e["cnt"].cast("int"))))


def group_by_key(
    df: DataFrame,
    key: Column | str = "key",
    value: Column | str = "value",
    items: str = "items",
    count: str = "n",
) -> DataFrame:
    """One row per distinct key (a null key included) with all of its values.

    ``items`` holds one entry per input row: repeats stay repeated and null values
    stay as null entries. Entries are sorted ascending by code point with nulls
    first. ``count`` is the number of entries.
    """
    counted = value_counts(df, key, value)
    grouped = counted.groupBy("key").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("cnt")).otherwise(F.lit(0))).alias("_nulls"),
        _sorted_non_null().alias("_counted"),
        F.sum("cnt").alias(count),
    )
    nulls = F.array_repeat(F.lit(None).cast("string"), F.col("_nulls").cast("int"))
    return grouped.select(
        "key",
        F.concat(nulls, _expanded(F.col("_counted"))).alias(items),
        F.col(count).cast("bigint").alias(count),
    )


def joined_names(df: DataFrame, key: Column | str, value: Column | str, separator: str = ",") -> DataFrame:
    """Per key: ``n`` rows and the non-null values joined by ``separator``, sorted, repeats kept."""
    counted = value_counts(df, key, value)
    grouped = counted.groupBy("key").agg(
        F.sum("cnt").alias("n"),
        _sorted_non_null().alias("_counted"),
    )
    names = F.array_join(_expanded(F.col("_counted")), separator)
    return grouped.select("key", F.col("n").cast("bigint").alias("n"), names.alias("names"))


def count_rows(df: DataFrame, name: str = "n") -> DataFrame:
    """Exact row count as a one-row table; 0 for an empty input."""
    return df.agg(F.count(F.lit(1)).alias(name))


def reduce_sum(df: DataFrame, value: Column | str = "value", name: str = "value") -> DataFrame:
    """Exact 64-bit sum of the non-null values; null when there are none."""
    return df.agg(F.sum(_col(value).cast("bigint")).alias(name))

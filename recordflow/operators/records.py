"""Row-wise projections and single-row retrieval."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def key_by(df: DataFrame, key: Column | str, value: Column | str) -> DataFrame:
    """Project each record into a ``(key, value)`` pair, nulls kept."""
    key = F.col(key) if isinstance(key, str) else key
    value = F.col(value) if isinstance(value, str) else value
    return df.select(key.alias("key"), value.alias("value"))


def map_values(df: DataFrame, expression: Column, name: str = "value") -> DataFrame:
    """Transform every row with a Column expression, one output row per input row."""
    return df.select(expression.alias(name))


def first_row(df: DataFrame, order_by: Sequence[Column] | None = None) -> DataFrame:
    """One row of ``df``: the first by ``order_by`` when given (repeatable), otherwise any row.

    With an order this plans as a top-1 per partition followed by a merge of those
    candidates, so no partition is sorted in full.
    """
    if order_by:
        return df.orderBy(*order_by).limit(1)
    return df.limit(1)

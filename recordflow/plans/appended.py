"""Keyed tables in plain Parquet: every merge appends its rows, and readers take the current row of each key.

The rule that picks the current row (the newest version, the largest count) must be
associative, commutative and idempotent. Then neither the order of merges nor a repeated
one changes what is read, so a retried streaming batch may simply append again, and a
merge costs time in proportion to its own rows. To shorten a table that has grown long,
write what ``read_current`` returns to a new path and go on there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from recordflow.workspace import path_exists


def append_rows(rows: DataFrame, path: str) -> None:
    """Add rows to the table at ``path``, which is made if there is none."""
    rows.write.mode("append").parquet(path)


def read_current(spark: SparkSession, path: str, stored: StructType | str, current: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The table at ``path`` after ``current`` has reduced its rows to one per key; empty if nothing was written yet."""
    rows = spark.read.schema(stored).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], stored)
    return current(rows).select(*rows.columns)

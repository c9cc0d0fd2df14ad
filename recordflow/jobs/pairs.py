"""Jobs over the key/value table (``age_name_pairs``: key INT, value STRING)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.operators.grouping import group_by_key
from recordflow.schemas import PAIRS
from recordflow.sources.tables import read_table

TABLE = "age_name_pairs"


def pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The stored key/value pairs under ``key INT, value STRING``."""
    return read_table(spark, folder, TABLE, PAIRS)


GROUP_PAIRS_BY_KEY_SQL = (
    "SELECT key, list_sort(list(value), 'ASC', 'NULLS FIRST') AS items, COUNT(*) AS n "
    "FROM age_name_pairs GROUP BY key"
)


def group_pairs_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """All values of each key in one sorted array, repeats and nulls kept."""
    return group_by_key(pairs(spark, folder), "key", "value", "items", "n")

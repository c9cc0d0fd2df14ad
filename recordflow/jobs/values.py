"""Jobs over the scalar table of integers (``int_values``: value INT)."""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame, SparkSession, functions as F

from recordflow.functions.integers import is_odd, plus_one, remainder_of_two, render_decimal
from recordflow.operators.grouping import reduce_sum
from recordflow.operators.records import map_values
from recordflow.operators.udfs import udf_reduce
from recordflow.schemas import INT_VALUES
from recordflow.sources.tables import read_table

TABLE = "int_values"


def values(spark: SparkSession, folder: str) -> DataFrame:
    """The stored integers under ``value INT``."""
    return read_table(spark, folder, TABLE, INT_VALUES)


ODD_VALUES_SQL = "SELECT value FROM int_values WHERE value % 2 <> 0"


def odd_values(spark: SparkSession, folder: str) -> DataFrame:
    """Odd integers (negatives included); nulls are not odd."""
    return values(spark, folder).where(is_odd("value"))


ODD_VALUES_TEXT_COUNT_SQL = "SELECT COUNT(*) AS n FROM int_values WHERE value % 2 <> 0"


def odd_values_text_count(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the odd integers, render them as decimal text and count the texts."""
    texts = map_values(values(spark, folder).where(is_odd("value")), render_decimal("value"))
    return texts.agg(F.count("value").alias("n"))


VALUES_AS_TEXT_SQL = "SELECT CAST(value AS VARCHAR) AS value FROM int_values"


def values_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every integer rendered as decimal text; null stays null."""
    return map_values(values(spark, folder), render_decimal("value"))


DISTINCT_VALUES_SQL = "SELECT DISTINCT value FROM int_values"


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct integer once; all nulls count as one value."""
    return values(spark, folder).distinct()


SUM_VALUES_SQL = "SELECT CAST(SUM(value) AS BIGINT) AS value FROM int_values"


def sum_values(spark: SparkSession, folder: str) -> DataFrame:
    """Exact 64-bit total of the non-null integers; null when there are none."""
    return reduce_sum(values(spark, folder))


CUSTOM_FOLD_SUM_SQL = SUM_VALUES_SQL


def custom_fold_sum(spark: SparkSession, folder: str) -> DataFrame:
    """The total again, folded in Python by a caller-supplied associative, commutative function."""
    return udf_reduce(values(spark, folder), operator.add, "value", "bigint")


INT_EXPRESSIONS_SQL = (
    "SELECT value, value < 10 AS is_lt, value >= 5 AS is_ge, value <> 10 AS is_ne, "
    "CAST(value AS BIGINT) + 1 AS plus_one, CAST(value % 2 AS INTEGER) AS rem FROM int_values"
)


def int_expressions(spark: SparkSession, folder: str) -> DataFrame:
    """The comparison and arithmetic operators of the record filters, evaluated per integer."""
    value = F.col("value")
    return values(spark, folder).select(
        value,
        (value < 10).alias("is_lt"),
        (value >= 5).alias("is_ge"),
        (value != 10).alias("is_ne"),
        plus_one(value).alias("plus_one"),
        remainder_of_two(value).alias("rem"),
    )

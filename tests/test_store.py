"""The document store filters before Spark reads, shown by counting what it hands over."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Observation, functions as F

from recordflow.sources.store import PUSHDOWN, read_matches, save_to_store

COLUMNS = "_id STRING, name STRING, age BIGINT"
# Made up for the test.
ROWS = [("a", " Ann\t", 5), ("b", "é 'q' \"x\"", 4), ("c", None, 5_000_000_000), ("d", "漢", None), ("e", "", -7)]


@pytest.fixture()
def stored(spark, scratch):
    save_to_store(spark.createDataFrame(ROWS, COLUMNS).repartition(2), f"{scratch}/users", index=["age"])
    save_to_store(spark.range(3, 2003).select(F.concat(F.lit("n"), "id").alias("_id"), F.lit("x").alias("name"), (F.col("id") % 10).alias("age")), f"{scratch}/users")
    return f"{scratch}/users"


@pytest.mark.parametrize("parts", [1, 7])
def test_only_matches_leave_the_store(spark, stored, parts):
    seen = Observation()
    found = read_matches(spark, stored, COLUMNS, [{"$match": {"age": {"$gte": 5}}}, {"$match": {"age": {"$lt": 10**10}}}], parts, seen).collect()
    assert {tuple(row) for row in found if row._id in "abcde"} == {ROWS[0], ROWS[2]}
    assert len(found) == seen.get["n"] == 1002


def test_everything_comes_back_as_saved(spark, stored):
    assert {tuple(row) for row in read_matches(spark, stored, COLUMNS).collect() if row._id in "abcde"} == set(ROWS)
    # A value of another type than the column's reads as null, as an absent member does.
    assert {tuple(row) for row in read_matches(spark, stored, "name BIGINT, other STRING").collect()} == {(None, None)}
    assert read_matches(spark, stored, COLUMNS).count() == 2005


def test_comparisons_in_where_reach_the_store(spark, stored):
    spark.conf.set(PUSHDOWN, "true")
    try:
        found = read_matches(spark, stored, COLUMNS).where("age >= 5 AND name = 'x'")
        left_to_spark = found._jdf.queryExecution().optimizedPlan().toString()
        assert "= x" in left_to_spark and ">= 5" not in left_to_spark
        assert found.count() == 1000
    finally:
        spark.conf.unset(PUSHDOWN)


def test_unfinished_saves_are_not_read(spark, stored):
    saved = lambda: sorted(name for name in os.listdir(stored) if name.endswith(".db"))
    before = saved()
    broken = spark.range(4, numPartitions=4).select(F.when(F.col("id") == 3, F.raise_error(F.lit("stop"))).otherwise("x").alias("name"))
    with pytest.raises(Exception, match="stop"):
        save_to_store(broken, stored)
    assert saved() == before
    assert read_matches(spark, stored, COLUMNS).count() == 2005


def test_refuses_other_stages_and_overwriting(spark, stored):
    with pytest.raises(ValueError, match="unsupported stage"):
        read_matches(spark, stored, COLUMNS, [{"$group": {}}])
    with pytest.raises(Exception, match="always appends"):
        spark.range(1).write.format("filedocs").option("path", stored).mode("overwrite").save()

"""Daily summaries of who was there, small enough to keep and mergeable to any period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F

from recordflow.workspace import path_exists

#: A summary has at most 2 to this power cells of a byte or less; estimates are within 2.5 % in all but one case of a thousand.
PRECISION = 14
DAILY = "day DATE, sketch BINARY"


def add_daily_sketches(rows: DataFrame, path: str, day: str, item: str, since: date | None = None) -> None:
    """Store one summary of the distinct ``item`` values for each ``day`` that has none at ``path`` yet.

    Days already stored stay as they are. ``since`` limits the reading to newer rows, for
    tables that are laid out by day.
    """
    spark = rows.sparkSession
    rows = rows.where(F.col(day).isNotNull() & F.col(item).isNotNull())
    rows = rows.where(F.col(day) >= F.lit(since)) if since else rows
    if path_exists(spark, path):
        rows = rows.join(F.broadcast(spark.read.schema(DAILY).parquet(path).select(F.col("day").alias("_stored"))), F.col(day) == F.col("_stored"), "left_anti")
    daily = rows.groupBy(F.col(day).alias("day")).agg(F.hll_sketch_agg(item, PRECISION).alias("sketch"))
    daily.write.mode("append").parquet(path)


def rolling_estimates(spark: SparkSession, path: str, days: int) -> DataFrame:
    """For each stored day, ``n_est``: about how many distinct items the ``days`` days that end with it hold.

    Every summary is merged into the days that follow it, so the work is in proportion to
    the number of stored days and the events aren't read.
    """
    stored = spark.read.schema(DAILY).parquet(path)
    ends = stored.select(F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("end"), "day", "sketch")
    merged = ends.groupBy("end").agg(F.hll_union_agg("sketch").alias("sketch"), F.max("day").alias("last"))
    return merged.where("last = end").select(F.col("end").alias("day"), F.hll_sketch_estimate("sketch").alias("n_est"))

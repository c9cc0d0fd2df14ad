"""Training shards that each hold the corpus's mixture of sources.

Within each source the rows are shuffled by a seeded hash and ranked; a row's rank as a
fraction of its source's size is its place between 0 and 1. In order of place the
sources interleave in proportion, so cutting that order into equal runs gives shards
that all match the mixture. Ranks over any number of rows come from counts per hash
bucket and a row number within the bucket, so no source is ranked in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from recordflow.sources.tables import read_table

#: Runs that each source, and the whole order, are split into for ranking.
BUCKETS = 4096


def _before(bucket: str, *group: str) -> Column:
    """Rows in the buckets of the same group that come before this one."""
    window = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("count").over(window), F.lit(0))


def interleave(rows: DataFrame, n_shards: int, *, key: str = "doc_id", source: str = "source", seed: int = 17) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (place in the shard, without gaps from 0) to each row.

    Shard sizes differ by one row at most, and each shard holds its share of every
    source to within a few rows. Rows without a source count as the source "". The order depends on ``key``
    and ``seed``; rows with equal keys are told apart by their other columns. All
    columns travel through two shuffles, so pass long texts by their key.
    """
    rows = rows.drop("shard", "slot")
    columns = rows.columns
    keyed = rows.withColumns(
        {
            "_source": F.coalesce(F.col(source).cast("string"), F.lit("")),
            "_hash": F.xxhash64(F.lit(seed), key),
            "_other": F.xxhash64(*columns) if columns else F.lit(0),
        }
    ).withColumn("_bucket", F.shiftrightunsigned("_hash", 52))

    sizes = keyed.groupBy("_source", "_bucket").count()
    sizes = sizes.select("_source", "_bucket", _before("_bucket", "_source").alias("_before"), F.sum("count").over(Window.partitionBy("_source")).alias("_size"))
    in_bucket = Window.partitionBy("_source", "_bucket").orderBy("_hash", key, "_other")
    ranked = keyed.join(sizes, ["_source", "_bucket"]).withColumn("_rank", F.col("_before") + F.row_number().over(in_bucket) - 1)
    # Each source starts at its own fraction of a step, so that many small sources do not meet in one place.
    start = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_source"), 12) / F.lit(float(1 << 52))
    placed = ranked.withColumn("_place", (F.col("_rank") + start) / F.col("_size"))
    placed = placed.withColumn("_run", F.least(F.floor(F.col("_place") * BUCKETS), F.lit(BUCKETS - 1)))

    # One row for each of at most BUCKETS runs.
    runs = placed.groupBy("_run").count()
    runs = runs.select("_run", _before("_run").alias("_earlier"), F.sum("count").over(Window.partitionBy()).alias("_total"))
    in_run = Window.partitionBy("_run").orderBy("_place", "_source", "_hash", key, "_other")
    ordered = placed.join(F.broadcast(runs), "_run").withColumn("_at", F.col("_earlier") + F.row_number().over(in_run) - 1)
    shard = F.expr(f"_at * {n_shards} div _total")
    first = F.expr(f"(_shard * _total + {n_shards - 1}) div {n_shards}")
    cut = ordered.withColumn("_shard", shard)
    return cut.select(*columns, F.col("_shard").cast("int").alias("shard"), (F.col("_at") - first).cast("long").alias("slot"))


def document_shards(spark: SparkSession, folder: str, n_shards: int = 8) -> DataFrame:
    """Deal the stored corpus into shards of equal row counts that match its mixture of sources."""
    docs = read_table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    # Texts are read once; only their sizes and checksums are shuffled.
    digests = docs.select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")).checkpoint()
    shards = interleave(digests, n_shards)
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

"""Exact nearest vectors by inner product, through distributed score histograms.

For a block of queries, every task scores all of its vectors. Instead of sorting scores,
tasks count them in a histogram per query; the summed histograms show which bin holds
each query's k-th best score, and the next pass splits only that bin, until the k-th
value itself is known. A last pass returns the scores at or above it. Each block's
matches are written to the shared folder, so neither the plan nor the driver grows
with the number of blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from recordflow.sources.tables import read_table
from recordflow.workspace import fresh_path, path_exists

#: Queries that are searched together; the driver and each task hold this many vectors.
BLOCK = 2048
#: A histogram splits scores by one byte, the highest that still differs.
BINS = 256
#: Scores that a task holds at once.
CELLS = 1 << 20


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros."""
    widths = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), int(widths.max(initial=0))))
    rows[np.arange(rows.shape[1]) < widths[:, None]] = vectors.flatten().to_numpy()
    return rows


def products(candidates: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Exact integer inner products, one row per candidate."""
    width = min(candidates.shape[1], queries.shape[1])
    a, b = candidates[:, :width], queries[:, :width]
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * width
    # Doubles hold integers exactly up to 2^53; larger ones are multiplied as integers.
    return (a @ b.T).astype(np.int64) if largest < 2**53 else a.astype(np.int64) @ b.T.astype(np.int64)


def scored(batches: Iterable[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, scores against all queries, and which pairs count (not a query with itself)."""
    step = max(1, CELLS // max(1, len(ids)))
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            part = batch.slice(start, step)
            own = part.column("id").to_numpy()
            yield own, products(matrix(part.column("vector")), queries), own[:, None] != ids


def ordered(scores: np.ndarray) -> np.ndarray:
    """Signed numbers as unsigned ones in the same order, so that their differences always fit."""
    return scores.view(np.uint64) ^ np.uint64(1 << 63)


def kth_scores(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int, bound: int) -> np.ndarray:
    """Each query's k-th best score, or the least possible one where there are fewer; scores lie within ``bound``."""
    low, wanted = np.full(len(ids), (1 << 63) - bound, np.uint64), np.full(len(ids), k, np.int64)
    for shift in range(((2 * bound).bit_length() - 1) // 8 * 8, -1, -8):

        def counted(batches: Iterable[pa.RecordBatch], low=low, shift=shift) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(ids) * BINS, np.int64)
            for _, scores, valid in scored(batches, ids, queries):
                above = ordered(scores)
                bins = (above - low) >> np.uint64(shift)
                valid &= (above >= low) & (bins < BINS)
                counts += np.bincount((bins.astype(np.int64) + np.arange(len(ids)) * BINS)[valid], minlength=len(counts))
            cells = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], names=["cell", "n"])

        # At most BINS rows for each query of the block.
        total = vectors.mapInArrow(counted, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(len(ids) * BINS, np.int64)
        counts[total.column("cell").to_numpy()] = total.column("n").to_numpy()
        from_top = np.cumsum(counts.reshape(-1, BINS)[:, ::-1], axis=1)
        place = np.argmax(from_top >= wanted[:, None], axis=1)
        enough = from_top[:, -1] >= wanted
        above = np.where(place > 0, from_top[np.arange(len(ids)), np.maximum(place - 1, 0)], 0)
        wanted = np.where(enough, wanted - above, wanted)
        low = np.where(enough, low + ((BINS - 1 - place).astype(np.uint64) << np.uint64(shift)), low)
    return (low ^ np.uint64(1 << 63)).view(np.int64)


def best_matches(vectors: DataFrame, queries: DataFrame, k: int, block: int = BLOCK) -> DataFrame:
    """Each query's ``k`` vectors with the highest integer inner product, ties to the smaller id.

    Both tables have ``id`` (long) and ``vector`` (integers held as array<double>). A
    query is not matched with its own id. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``. Queries are taken in blocks of bounded size. Every score
    has to fit into 64 bits.
    """
    spark = vectors.sparkSession
    total = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.abs(x))
    largest = F.aggregate("vector", F.lit(0.0), lambda most, x: F.greatest(most, F.abs(x)))
    sizes = lambda table: [value or 0.0 for value in table.agg(F.max(total), F.max(largest)).first()]
    (sum_a, most_a), (sum_b, most_b) = sizes(vectors), sizes(queries)
    bound = min(int(min(sum_a * most_b, most_a * sum_b)) + 1, (1 << 63) - 1)
    schema, path = "query_id long, vec_id long, score long", fresh_path(spark, "top-scores")
    rows = queries.select("id", "vector").toLocalIterator()
    while held := list(islice(rows, block)):
        ids = np.array([row.id for row in held], np.int64)
        wanted = matrix(pa.array([row.vector for row in held], pa.list_(pa.float64())))
        least = kth_scores(vectors, ids, wanted, k, bound)

        def reached(batches: Iterable[pa.RecordBatch], ids=ids, wanted=wanted, least=least) -> Iterator[pa.RecordBatch]:
            best = np.zeros((3, 0), np.int64)
            for own, scores, valid in scored(batches, ids, wanted):
                row, query = np.nonzero(valid & (scores >= least))
                best = np.concatenate([best, [query, own[row], scores[row, query]]], axis=1)
                best = best[:, np.lexsort((best[1], -best[2], best[0]))]
                first = np.searchsorted(best[0], best[0])
                best = best[:, np.arange(best.shape[1]) - first < k]
            yield pa.RecordBatch.from_arrays([pa.array(ids[best[0]]), pa.array(best[1]), pa.array(best[2])], names=["query_id", "vec_id", "score"])

        vectors.mapInArrow(reached, schema).write.mode("append").parquet(path)
    found = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """Vectors with each component times ``scale``, rounded down; rows with a missing id or a null or non-finite component are left out."""
    wide = table.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where("id is not null and vector is not null")
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return wide.where(~F.exists("vector", odd)).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))


def nearest_embeddings(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The five best matches of every fiftieth stored embedding among all others."""
    vectors = whole_vectors(read_table(spark, folder, "embeddings"))
    queries = vectors.where("id % 50 = 0").groupBy("id").agg(F.max("vector").alias("vector"))
    return best_matches(vectors, queries, k)

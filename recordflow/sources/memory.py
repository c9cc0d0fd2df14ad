"""Tables from data the caller holds: records, scalar lists, integer ranges and RDDs.

Caller-held lists start on the driver. They are converted to Arrow column by
column, cut into chunks, and the chunks are handed to executors as an RDD and
decoded there in Arrow batches, so the rows are neither pickled one at a time nor
embedded in the query plan (which would keep every row on the driver for as long
as the plan lives). The schema is always explicit, so Python integers never widen
a 32-bit column to 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructField, StructType

from recordflow.schemas import INT_VALUES


def _nullable(schema: StructType) -> StructType:
    # Spark reads Arrow input as nullable; required fields are checked by binding.
    return StructType([StructField(f.name, f.dataType, True) for f in schema.fields])


# Rows per Arrow chunk when caller-held data is shipped to executors.
CHUNK_ROWS = 65_536


def distribute_arrow(spark: SparkSession, table: pa.Table, schema: StructType) -> DataFrame:
    """Distribute an Arrow table held on the driver as a DataFrame under ``schema``.

    The table is cut into chunks of ``CHUNK_ROWS`` rows in Arrow's streaming format;
    the chunks become an RDD spread over the cluster's cores and are decoded back
    into Arrow batches on the executors. A lost executor gets its chunks again from
    the driver, like any parallelized collection.
    """
    schema = _nullable(schema)
    table = table.cast(to_arrow_schema(schema))
    payloads = []
    for batch in table.to_batches(max_chunksize=CHUNK_ROWS):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch)
        payloads.append((sink.getvalue().to_pybytes(),))
    if not payloads:
        return spark.createDataFrame([], schema)

    def decode(batches):
        for batch in batches:
            for payload in batch.column(0).to_pylist():
                yield from pa.ipc.open_stream(payload)

    slices = min(len(payloads), 2 * spark.sparkContext.defaultParallelism)
    chunks = spark.createDataFrame(spark.sparkContext.parallelize(payloads, slices), "payload BINARY")
    return chunks.mapInArrow(decode, schema)


def from_records(spark: SparkSession, records: Iterable[Sequence] | RDD, schema: StructType) -> DataFrame:
    """Turn caller-supplied records into a table under ``schema``, keeping every record.

    Each record is a sequence of field values in schema order; ``None`` is kept as null.
    Records in an RDD stay where they are; others are distributed from the driver.
    """
    if isinstance(records, RDD):
        return from_rdd(spark, records.map(tuple), schema)
    rows = list(records)
    columns = {}
    for index, field in enumerate(schema.fields):
        columns[field.name] = pa.array([row[index] for row in rows], type=to_arrow_type(field.dataType))
    return distribute_arrow(spark, pa.table(columns), schema)


def from_values(spark: SparkSession, values: Iterable[int | None] | RDD) -> DataFrame:
    """Turn caller-supplied integers, a list or an RDD, into a one-column table ``value INT``, keeping repeats and nulls."""
    if isinstance(values, RDD):
        return from_rdd(spark, values.map(lambda value: (value,)), INT_VALUES)
    return distribute_arrow(spark, pa.table({"value": pa.array(list(values), type=pa.int32())}), INT_VALUES)


def from_range(spark: SparkSession, start: int, end: int, num_partitions: int | None = None) -> DataFrame:
    """The integers in ``[start, end)`` as ``value INT``, generated in parallel without a driver-side list."""
    return spark.range(start, end, 1, num_partitions).select(F.col("id").cast("int").alias("value"))


def from_rdd(spark: SparkSession, rdd, schema: StructType) -> DataFrame:
    """Turn an already distributed collection of tuples into a table under an explicit schema."""
    return spark.createDataFrame(rdd, schema=_nullable(schema), verifySchema=True)

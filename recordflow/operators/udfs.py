"""Caller-supplied Python functions: filter, map and fold.

Prefer Column expressions; these exist for logic that has none. Rows travel to
Python in Arrow batches through ``mapInArrow``, each row is visited once, and the
output is built as Arrow arrays, so no row-at-a-time serialization happens.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def udf_filter(df: DataFrame, predicate: Callable[[Row], object]) -> DataFrame:
    """Keep the rows for which ``predicate(record)`` is true; the record is a ``Row`` of all columns.

    A result of ``None`` counts as false, as a null condition does in SQL.
    """
    names = df.columns

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask = []
            for record in batch.to_pylist():
                verdict = predicate(Row(**record))
                mask.append(verdict is not None and bool(verdict))
            yield batch.filter(pa.array(mask, type=pa.bool_()))

    return df.select(*names).mapInArrow(keep, df.schema)


def udf_map(df: DataFrame, function: Callable[[Row], tuple], schema: StructType | str) -> DataFrame:
    """Map each record to a tuple with ``function``; tuples become rows of ``schema``, one per input row."""
    out_schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(out_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [function(Row(**record)) for record in batch.to_pylist()]
            columns = [pa.array([r[i] for r in results], type=arrow_schema.field(i).type) for i in range(len(arrow_schema))]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return df.mapInArrow(apply, out_schema)


def udf_reduce(
    df: DataFrame,
    function: Callable[[object, object], object],
    column: str = "value",
    result_type: str = "bigint",
) -> DataFrame:
    """Fold ``column`` with an associative, commutative ``function``; one row, null when nothing to fold.

    Nulls are skipped. Each partition folds its own values (an empty partition emits
    nothing); the per-partition results, one row each, are moved into one task and
    folded again. The result therefore does not depend on how rows are split.
    """
    out_schema = StructType.fromDDL(f"{column} {result_type}")
    arrow_type = to_arrow_schema(out_schema).field(0).type

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial = None
        seen = False
        for batch in batches:
            values = [v for v in batch.column(0).to_pylist() if v is not None]
            if not values:
                continue
            folded = functools.reduce(function, values)
            partial = folded if not seen else function(partial, folded)
            seen = True
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([partial], type=arrow_type)], names=[column])

    partials = df.select(F.col(column)).mapInArrow(fold, out_schema)
    total = partials.repartition(1).mapInArrow(fold, out_schema)
    return total.agg(F.max(column).alias(column))

"""Parquet tables under an explicit schema.

Writes refuse to replace an existing table unless the caller asks for another
save mode, so a second write of the same path fails and leaves it as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


# Save modes that never remove existing files.
SAFE_MODES = ("errorifexists", "error", "append", "ignore")


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] | None = None,
) -> None:
    """Write ``df`` as a Parquet table at ``path``; by default fail if the path exists.

    ``mode`` may also be ``append`` or ``ignore``; modes that would delete what is
    at ``path`` are refused.
    """
    if mode not in SAFE_MODES:
        raise ValueError(f"save mode {mode!r} is not allowed; use one of {', '.join(SAFE_MODES)}")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Scan a Parquet table under ``schema``: columns are matched by name, others are not read.

    Filters applied to the result are pushed into the scan. ``NOT NULL`` in the schema
    is not enforced by the reader; bind with ``recordflow.operators.as_records`` for that.
    """
    return spark.read.schema(schema).parquet(path)

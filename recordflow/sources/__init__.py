"""Inputs and outputs: in-memory data, Parquet tables, stored tables and document collections."""

from recordflow.sources.collections import (
    Collection,
    copy_collection,
    documents_as_table,
    load_documents,
    load_table,
    read_collection,
    save_documents,
)
from recordflow.sources.memory import distribute_arrow, from_range, from_rdd, from_records, from_values
from recordflow.sources.parquet import read_parquet, write_parquet
from recordflow.sources.tables import read_table

__all__ = [
    "Collection",
    "copy_collection",
    "distribute_arrow",
    "documents_as_table",
    "from_range",
    "from_rdd",
    "from_records",
    "from_values",
    "load_documents",
    "load_table",
    "read_collection",
    "read_parquet",
    "read_table",
    "save_documents",
    "write_parquet",
]

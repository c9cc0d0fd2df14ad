"""A document store that filters before Spark reads: the ``filedocs`` data source.

A collection is a folder of SQLite files, one per task that saved to it, with one JSON
document per row. SQLite is a library inside the tasks, so there is no server to run; the
folder has to be on storage that every executor can open as files. The source

* evaluates conditions inside the store, on an index where one was made, so that only
  matching documents reach Spark, and reads only the columns of the given schema;
* reads each file in one or more independent parts;
* commits a save as a whole: files of failed or repeated tasks, which may stay as ``*.open``, are never read.

``read_matches`` hands a list of ``$match`` stages to the store. With the session setting
``spark.sql.python.filterPushdown.enabled``, comparisons in ``DataFrame.where`` reach it too.
"""

from __future__ import annotations

import json
import os
import sqlite3
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession, functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, GreaterThan, GreaterThanOrEqual, InputPartition, LessThan, LessThanOrEqual, WriterCommitMessage
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from recordflow.plans.match import match_terms

FORMAT = "filedocs"
PUSHDOWN = "spark.sql.python.filterPushdown.enabled"
COMPARISONS = {"$gt": ">", "$gte": ">=", "$lt": "<", "$lte": "<=", "$eq": "="}
FILTERS = {GreaterThan: "$gt", GreaterThanOrEqual: "$gte", LessThan: "$lt", LessThanOrEqual: "$lte", EqualTo: "$eq"}
#: The JSON types that a column of each Spark type takes; any other value reads as null.
HELD = {StringType: ("text",), IntegerType: ("integer",), LongType: ("integer",), DoubleType: ("integer", "real")}
NUMBERS = ("integer", "real")
ROWS = 10_000


def member(name: str) -> str:
    """SQL for a document's top-level member ``name``."""
    return "body, '$." + json.dumps(name, ensure_ascii=False).replace("'", "''") + "'"


def local_path(options: Mapping[str, str]) -> str:
    """The collection's folder as executors open it."""
    return "/" + options["path"].removeprefix("file:").lstrip("/")


@dataclass
class Part(InputPartition):
    """Some rows of one file: those numbered from ``first`` up to, but without, ``end``."""

    file: str
    first: int
    end: int


@dataclass
class Saved(WriterCommitMessage):
    file: str


class StoreReader(DataSourceReader):
    """Reads the columns of ``schema`` from documents for which all ``terms`` hold."""

    def __init__(self, schema: StructType, options: Mapping[str, str]):
        self.schema, self.folder, self.parts = schema, local_path(options), int(options.get("parts", "1"))
        self.terms = [(name, operator, literal, NUMBERS) for name, operator, literal in json.loads(options.get("match", "[]"))]

    def partitions(self) -> list[Part]:
        found = []
        for name in sorted(os.listdir(self.folder)):
            if name.endswith(".db"):
                file = os.path.join(self.folder, name)
                with closing(sqlite3.connect(f"file:{file}?mode=ro", uri=True)) as store:
                    rows = store.execute("SELECT coalesce(max(rowid), 0) FROM documents").fetchone()[0]
                edges = [1 + rows * k // self.parts for k in range(self.parts + 1)]
                found += [Part(file, a, b) for a, b in zip(edges, edges[1:]) if a < b]
        return found or [Part("", 0, 0)]

    def read(self, part: Part) -> Iterator[pa.RecordBatch]:
        if not part.file:
            return
        columns = [f"CASE WHEN json_type({member(f.name)}) IN {_listed(HELD[type(f.dataType)])} THEN json_extract({member(f.name)}) END" for f in self.schema]
        where = [f"json_extract({member(name)}) {COMPARISONS[operator]} ? AND json_type({member(name)}) IN {_listed(kinds)}" for name, operator, _, kinds in self.terms]
        query = f"SELECT {', '.join(columns) or '1'} FROM documents WHERE {' AND '.join(['rowid >= ? AND rowid < ?', *where])}"
        kinds = to_arrow_schema(self.schema)
        with closing(sqlite3.connect(f"file:{part.file}?mode=ro", uri=True)) as store:
            found = store.execute(query, [part.first, part.end, *(literal for _, _, literal, _ in self.terms)])
            while rows := found.fetchmany(ROWS):
                yield pa.RecordBatch.from_arrays([pa.array(column, kind.type) for column, kind in zip(zip(*rows), kinds)], schema=kinds)


def _listed(kinds: Sequence[str]) -> str:
    return "(" + ", ".join(f"'{kind}'" for kind in kinds) + ")"


class FilteringStoreReader(StoreReader):
    """Also takes the comparisons with whole numbers that Spark would make after the scan."""

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for condition in filters:
            operator = FILTERS.get(type(condition))
            name = condition.attribute[0] if operator and len(condition.attribute) == 1 else None
            kind = type(self.schema[name].dataType) if name in self.schema.names else None
            if kind in (IntegerType, LongType) and isinstance(condition.value, int):
                self.terms.append((name, operator, condition.value, HELD[kind]))
            else:
                yield condition


class StoreWriter(DataSourceWriter):
    """Saves each row as a document without its null fields; a task's file counts once the whole save is committed."""

    def __init__(self, options: Mapping[str, str]):
        self.folder, self.indexed = local_path(options), [name for name in options.get("index", "").split(",") if name]
        os.makedirs(self.folder, exist_ok=True)

    def write(self, rows: Iterator) -> Saved:
        file = os.path.join(self.folder, f"part-{uuid.uuid4().hex}.open")
        bodies = (json.dumps({k: v for k, v in row.asDict(True).items() if v is not None}, ensure_ascii=False) for row in rows)
        try:
            with closing(sqlite3.connect(file)) as store, store:
                store.execute("CREATE TABLE documents (body TEXT)")
                store.executemany("INSERT INTO documents VALUES (?)", ((body,) for body in bodies))
                for number, name in enumerate(self.indexed):
                    store.execute(f"CREATE INDEX member_{number} ON documents (json_extract({member(name)}))")
        except BaseException:
            os.remove(file)
            raise
        return Saved(file)

    def commit(self, messages: list[Saved | None]) -> None:
        for saved in messages:
            os.rename(saved.file, saved.file.removesuffix(".open") + ".db")

    def abort(self, messages: list[Saved | None]) -> None:
        for saved in messages:
            if saved:
                os.remove(saved.file)


class DocumentStore(DataSource):
    """The ``filedocs`` format. Options: ``path``; ``parts`` per file and ``match`` for reading; ``index``, member names, for saving."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        raise ValueError("documents have no fixed columns; give a schema to read them")

    def reader(self, schema: StructType) -> StoreReader:
        return (FilteringStoreReader if self.options.get("pushdown") == "true" else StoreReader)(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> StoreWriter:
        if overwrite:
            raise ValueError("saving always appends")
        return StoreWriter(self.options)


def read_matches(spark: SparkSession, path: str, schema: StructType | str, stages: Sequence[Mapping] = (), parts: int = 1, handed_over: Observation | None = None) -> DataFrame:
    """Read the documents of a stored collection for which all ``$match`` stages hold.

    A comparison holds for numbers only, whatever their size; null and absent members
    never match. ``parts`` is the number of tasks per file. ``handed_over`` gets ``n``,
    how many documents the store returned, once the result has been computed.
    """
    spark.dataSource.register(DocumentStore)
    options = {"path": path, "parts": str(parts), "match": json.dumps(match_terms(stages)), "pushdown": spark.conf.get(PUSHDOWN, "false")}
    found = spark.read.format(FORMAT).options(**options).schema(schema).load()
    return found.observe(handed_over, F.count(F.lit(1)).alias("n")) if handed_over else found


def save_to_store(df: DataFrame, path: str, index: Sequence[str] = ()) -> None:
    """Append each row of ``df`` to the collection at ``path``, with an index on each member named in ``index``."""
    df.sparkSession.dataSource.register(DocumentStore)
    df.write.format(FORMAT).options(path=path, index=",".join(index)).mode("append").save()

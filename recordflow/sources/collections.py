"""Document collections stored as JSON Lines folders, or through a connector.

A collection is addressed per call as ``<root>/<database>/<collection>/``. Every
save appends a new sub-folder of JSON Lines files, so saving never replaces
documents already there, and a save can be read back on its own. Readers look at
all sub-folders of the collection and at nothing outside it, so each collection
holds only the documents saved to it.

A deployment with a document-store connector can set ``format`` and ``options``
on the ``Collection``; those are passed through to Spark's reader and writer
unchanged.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from recordflow.functions.documents import variant_member
from recordflow.workspace import path_exists


#: The most columns that a table inferred from documents may have.
MAX_COLUMNS = 10_000


@dataclass(frozen=True)
class Collection:
    """Where a collection lives: a root folder, a database and a collection name."""

    root: str
    database: str
    name: str
    format: str = "json"
    options: dict = field(default_factory=dict)

    @property
    def path(self) -> str:
        return f"{self.root.rstrip('/')}/{self.database}/{self.name}"

    @property
    def is_files(self) -> bool:
        return self.format == "json"


def save_documents(df: DataFrame, collection: Collection, mode: str = "append") -> str:
    """Store each row of ``df`` as one document of ``collection`` and return where this save went.

    The rows land in a new sub-folder, so earlier documents stay and saving the same
    rows again adds further copies. Null fields are left out of the stored
    documents. Only appending is supported; nothing already saved is removed.
    """
    if mode != "append":
        raise ValueError(f"save mode {mode!r} is not supported; saving always appends")
    if not collection.is_files:
        df.write.format(collection.format).options(**collection.options).mode("append").save()
        return collection.path
    target = f"{collection.path}/save-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").json(target)
    return target


def read_collection(spark: SparkSession, collection: Collection, schema: StructType | str, path: str | None = None) -> DataFrame:
    """Read documents of ``collection`` (or of one save ``path`` inside it) under ``schema``."""
    if not collection.is_files:
        return spark.read.format(collection.format).options(**collection.options).schema(schema).load()
    location = path or collection.path
    if not path_exists(spark, location):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").json(location)


def distinct_names(names: list[str]) -> list[str]:
    """Make column names unique without regard to case, as Spark's default resolution needs.

    In each group of names equal but for case, the all-lower-case spelling (or else
    the first) keeps its name and the others get the lowest numbered suffix not
    already taken: ``age``, ``Age_2``.
    """
    groups: dict[str, list[str]] = {}
    for name in names:
        groups.setdefault(name.lower(), []).append(name)
    taken = {name.lower() for name in names}
    renamed = {}
    for lowered, spellings in groups.items():
        keeper = lowered if lowered in spellings else spellings[0]
        number = 2
        for spelling in spellings:
            if spelling == keeper:
                continue
            while f"{spelling}_{number}".lower() in taken:
                number += 1
            renamed[spelling] = f"{spelling}_{number}"
            taken.add(renamed[spelling].lower())
            number += 1
    return [renamed.get(name, name) for name in names]


def _spark_type(variant_type: str) -> str:
    # Variant schemas name objects OBJECT<...> and untyped nulls VOID; the rest is Spark DDL.
    # A type that stays untyped anywhere (an empty list, a member that is always null) is read as text there.
    return re.sub(r"\bVOID\b(?!:)", "STRING", variant_type.replace("OBJECT<", "STRUCT<"))


def infer_members(docs: DataFrame, column: str = "doc", root: str = "$") -> list[tuple[str, str]]:
    """Top-level member names of the object documents in ``column`` and a Spark type for each.

    ``root`` is the path of the document inside the variant (``$[0]`` for documents
    parsed by ``recordflow.functions.strict_json``). One distributed pass: documents
    are split into members, and each member's variant schemas are merged per name
    with partial aggregation. Names are compared exactly, so ``age`` and ``Age`` are
    separate members; members whose values disagree in type are typed ``VARIANT``.
    Only the list of names and types reaches the driver; documents with more than
    ``MAX_COLUMNS`` names use data as names, which no table can hold, and fail.
    """
    members = docs.select(F.explode(F.try_variant_get(F.col(column), root, "map<string,variant>")).alias("member", "value"))
    merged = members.groupBy("member").agg(F.schema_of_variant_agg("value").alias("type"))
    found = sorted((row.member, _spark_type(row.type)) for row in merged.limit(MAX_COLUMNS + 1).collect())
    if len(found) > MAX_COLUMNS:
        raise ValueError(f"the documents have more than {MAX_COLUMNS} different member names; load them as raw documents")
    return found


def documents_as_table(docs: DataFrame, column: str = "doc", root: str = "$") -> DataFrame:
    """One column per top-level member of the documents in ``column``, typed by inference.

    Columns come in alphabetical order, integers at 64 bits (see ``infer_members``).
    Because ``age`` and ``Age`` are different members but Spark resolves column
    names without regard to case, colliding names are made distinct by
    ``distinct_names``. Documents that are not objects give rows of nulls.
    """
    members = infer_members(docs, column, root)
    names = distinct_names([member for member, _ in members])
    return docs.select(
        *[
            variant_member(F.col(column), member, root, data_type).alias(name)
            for (member, data_type), name in zip(members, names)
        ]
    )


def load_table(spark: SparkSession, collection: Collection) -> DataFrame:
    """Scan a collection as a table without a given schema; columns and types are inferred.

    See ``documents_as_table``. Bind the result with
    ``recordflow.operators.as_records`` to get the user record.
    """
    if not collection.is_files:
        return spark.read.format(collection.format).options(**collection.options).load()
    return documents_as_table(load_documents(spark, collection))


def load_documents(spark: SparkSession, collection: Collection, column: str = "doc") -> DataFrame:
    """Scan a collection as raw schemaless documents: one ``VARIANT`` column per stored document.

    A collection with nothing saved yet reads as an empty table. Through a connector,
    each row it returns becomes one document with the row's columns as members.
    """
    if not collection.is_files:
        rows = spark.read.format(collection.format).options(**collection.options).load()
        return rows.select(F.to_variant_object(F.struct(*[F.col("`" + c.replace("`", "``") + "`") for c in rows.columns])).alias(column))
    if not path_exists(spark, collection.path):
        return spark.createDataFrame([], f"`{column}` VARIANT")
    return (
        spark.read.option("singleVariantColumn", column)
        .option("recursiveFileLookup", "true")
        .json(collection.path)
    )


def copy_collection(spark: SparkSession, source: Collection, target: Collection) -> DataFrame:
    """Copy every document of ``source`` to ``target``, each through its own store's format.

    Documents are read raw, so no schema has to be known. A JSON Lines target gets each
    document with every member and value as it is. A connector takes rows, so for one the
    columns are inferred, and members that differ only in case get distinct names. Returns
    the target's raw documents. Fails when ``source`` cannot be read, also when nothing was
    ever saved there, and when a row is not a document.
    """
    if source.is_files and not path_exists(spark, source.path):
        raise FileNotFoundError(f"no such collection: {source.path}")
    found = F.col("doc")
    is_document = F.schema_of_variant(found).startswith("OBJECT")
    failed = F.raise_error(F.lit("the source holds a row that is not a document")).cast("boolean")
    docs = load_documents(spark, source).where(F.when(is_document, True).otherwise(failed))
    if target.is_files:
        docs.select(F.to_json("doc")).write.mode("errorifexists").text(f"{target.path}/save-{uuid.uuid4().hex}")
    else:
        save_documents(documents_as_table(docs), target)
    return load_documents(spark, target)

"""Jobs over the document collection's save history (``member_docs``).

Each row is one saved document: ``doc_id``, ``coll`` (``database.collection``),
``saved_at`` and ``body``, the document as JSON text. Bodies are irregular, so every
job reads them through ``recordflow.functions.documents`` and never fails on
malformed text unless the job's purpose is to fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from recordflow.functions.documents import (
    age_kind,
    held_int,
    is_object,
    json_kind,
    json_leaves,
    member_count,
    parse_documents,
    relaxed_user,
    strict_json,
    text_member,
)
from recordflow.operators.binding import documents_to_records, parsed_to_records
from recordflow.operators.versions import latest_versions, name_changes, version_history
from recordflow.plans.appended import append_rows, read_current
from recordflow.plans.export import classify_documents, export_documents, recover_quarantined
from recordflow.plans.match import match_pipeline, run_match_requests as run_requests
from recordflow.schemas import MATCH_REQUEST, SAVED_DOCUMENT
from recordflow.sources.collections import documents_as_table
from recordflow.sources.tables import read_table
from recordflow.workspace import fresh_path

TABLE = "member_docs"
YOUNG_AGE = 10
PARSE_PARTITIONS = "spark.recordflow.parsePartitions"

# The stored match condition of the raw-document read: age at least five.
AGE_AT_LEAST_FIVE = [{"$match": {"age": {"$gte": 5}}}]
# The same threshold as the typed reads, as a match condition: age below ten.
AGE_BELOW_TEN = [{"$match": {"age": {"$lt": YOUNG_AGE}}}]


def saved_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The save history as stored."""
    return read_table(spark, folder, TABLE, SAVED_DOCUMENT)


def documents_to_parse(spark: SparkSession, folder: str) -> DataFrame:
    """The save history for jobs that parse bodies, the heavy per-row work of this module.

    The setting ``spark.recordflow.parsePartitions`` spreads the rows over that many
    tasks first. It helps a table stored as few large row groups, whose scan would
    keep few cores busy; without it, tasks follow the scan.
    """
    docs = saved_documents(spark, folder)
    partitions = spark.conf.get(PARSE_PARTITIONS, None)
    # Row ids follow the scan's fixed order, so a retried task sends every row to the same place again.
    return docs.repartition(int(partitions), F.monotonically_increasing_id()) if partitions else docs


def with_parsed(docs: DataFrame) -> DataFrame:
    """Add ``_doc``, the strict parse of ``body``, computed once per row."""
    return parse_documents(docs, "body", "_doc")


# ---------------------------------------------------------------- save history


LATEST_DOC_VERSIONS_SQL = """
WITH ranked AS (
  SELECT doc_id, coll, saved_at, body,
         ROW_NUMBER() OVER (PARTITION BY doc_id ORDER BY saved_at DESC, body DESC, coll DESC) AS rn
  FROM member_docs),
versions AS (
  SELECT doc_id, COUNT(*) AS n_versions
  FROM (SELECT DISTINCT doc_id, saved_at, body FROM member_docs) GROUP BY doc_id)
SELECT r.doc_id, r.coll, r.saved_at, r.body, v.n_versions
FROM ranked r JOIN versions v ON r.doc_id = v.doc_id
WHERE r.rn = 1
"""


def latest_doc_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every document and how many distinct versions it had."""
    latest = latest_versions(saved_documents(spark, folder))
    return latest.select("doc_id", "coll", "saved_at", "body", F.col("n_versions").cast("bigint"))


DOC_VERSIONS_HISTORY_SQL = """
WITH v AS (SELECT doc_id, saved_at, body, MAX(coll) AS coll FROM member_docs GROUP BY doc_id, saved_at, body)
SELECT doc_id, coll,
       CAST(ROW_NUMBER() OVER w AS BIGINT) AS version,
       saved_at AS valid_from,
       LEAD(saved_at) OVER w AS valid_to,
       LEAD(saved_at) OVER w IS NULL AS is_current,
       body
FROM v
WINDOW w AS (PARTITION BY doc_id ORDER BY saved_at, body)
"""


def doc_versions_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's distinct versions in save order, with when each became and stopped being current.

    For auditing edits and late saves: ``version`` numbers a document's versions by
    ``(saved_at, body)``, ``valid_to`` is the next version's ``saved_at`` (null for the
    current one). A very hot document is split across tasks, not held in one.
    """
    return version_history(saved_documents(spark, folder))


def doc_name_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of each document whose user name differs from the version before, to audit renames.

    The name is the body's member ``name`` when it is a JSON string, else null; a
    change to or from null counts. Versions are ordered by ``(saved_at, body)``.
    """
    name = text_member(strict_json(F.col("body")), "name")
    return name_changes(saved_documents(spark, folder), name)


DROP_REDELIVERED_DOCS_SQL = "SELECT DISTINCT doc_id, coll, saved_at, body FROM member_docs"


def drop_redelivered_docs(spark: SparkSession, folder: str) -> DataFrame:
    """The save history with exact re-deliveries removed; every distinct saved row kept once."""
    return saved_documents(spark, folder).dropDuplicates(["doc_id", "coll", "saved_at", "body"])


COLLECTION_DOC_COUNTS_SQL = (
    "SELECT coll, COUNT(*) AS n_rows, COUNT(DISTINCT doc_id) AS n_docs FROM member_docs GROUP BY coll"
)


def collection_doc_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows and distinct documents per collection."""
    return saved_documents(spark, folder).groupBy("coll").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("doc_id").alias("n_docs"),
    )


# ---------------------------------------------------------------- profiles


def age_kind_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per collection, how many stored documents write ``age`` each way (integer, string, fraction, ...)."""
    docs = with_parsed(documents_to_parse(spark, folder).select("coll", "body"))
    kinds = docs.select("coll", age_kind(F.col("body"), F.col("_doc")).alias("age_kind"))
    return kinds.groupBy("coll", "age_kind").agg(F.count(F.lit(1)).alias("n"))


def collection_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per collection, each top-level field of its object documents: how often it occurs and is null."""
    docs = with_parsed(documents_to_parse(spark, folder).select("coll", "body"))
    objects = docs.where(is_object(F.col("body"), F.col("_doc")))
    members = objects.select("coll", F.explode(F.try_variant_get("_doc", "$[0]", "map<string,variant>")).alias("field", "value"))
    return members.groupBy("coll", "field").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.is_variant_null("value")).alias("n_null"),
    )


# Relative standard deviation of the distinct-name sketch; results stay well within 5%.
DISTINCT_NAMES_RSD = 0.01


def approx_distinct_names(spark: SparkSession, folder: str) -> DataFrame:
    """Per collection, an estimate of the distinct string names held by its object documents."""
    docs = with_parsed(documents_to_parse(spark, folder).select("coll", "body"))
    names = docs.select("coll", text_member("_doc", "name").alias("name"))
    return names.groupBy("coll").agg(F.approx_count_distinct("name", DISTINCT_NAMES_RSD).cast("bigint").alias("n_names_est"))


# ---------------------------------------------------------------- parsing


def doc_age(spark: SparkSession, folder: str) -> DataFrame:
    """Each saved document's integer age, null where the body holds no usable one."""
    docs = with_parsed(documents_to_parse(spark, folder).select("doc_id", "saved_at", "body"))
    return docs.select("doc_id", "saved_at", held_int("_doc", "age").alias("age"))


def parse_docs_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Each body parsed as strict JSON and reported by kind; null where it does not parse."""
    docs = with_parsed(documents_to_parse(spark, folder).select("doc_id", "saved_at", "body"))
    return docs.select("doc_id", "saved_at", json_kind(F.col("body"), F.col("_doc")).alias("kind"))


def parse_docs_relaxed(spark: SparkSession, folder: str) -> DataFrame:
    """Each body read under the user schema with unquoted member names accepted."""
    docs = documents_to_parse(spark, folder).select("doc_id", "saved_at", relaxed_user(F.col("body")).alias("u"))
    return docs.select("doc_id", "saved_at", F.col("u.name").alias("name"), F.col("u.age").alias("age"))


def raw_documents(docs: DataFrame, counts: Observation) -> DataFrame:
    """Saved rows whose body is a JSON object, with its member count.

    ``doc`` is the verified body text itself: it parses to the same object, and
    numbers keep their written form (``7.0`` stays ``7.0``), which re-serializing
    the parsed value would not guarantee.

    Rows that are not documents are left out; ``counts`` reports ``documents`` and
    ``not_documents`` once an action has run on the result.
    """
    parsed = with_parsed(docs).withColumn("_is_doc", is_object(F.col("body"), F.col("_doc")))
    observed = parsed.observe(
        counts,
        F.count_if("_is_doc").alias("documents"),
        F.count_if(~F.col("_is_doc")).alias("not_documents"),
    )
    return observed.where("_is_doc").select(
        "doc_id", "coll", "saved_at", member_count("_doc").alias("n_members"), F.col("body").alias("doc")
    )


def load_raw_documents(spark: SparkSession, folder: str, counts: Observation | None = None) -> DataFrame:
    """The saved rows that are JSON objects, one document each; other rows are set aside.

    Pass an ``Observation`` as ``counts`` to read both numbers from it after an action.
    """
    return raw_documents(documents_to_parse(spark, folder), counts or Observation())


LEAVES = "array<struct<path: string, kind: string, text: string, number: double>>"


def flatten_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every value in every saved document as a row, however deeply nested, with its JSON Pointer.

    Bodies that are not one strict JSON object give no rows. The depth of a document is
    unknown, so its values are listed by a function that Arrow feeds, not by a plan per level.
    """
    docs = with_parsed(documents_to_parse(spark, folder))
    leaves = F.udf(json_leaves, LEAVES, useArrow=True)
    return docs.where(is_object("body", "_doc")).select("doc_id", "coll", "saved_at", F.inline(leaves("body")))


def load_collection_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """The saved documents as a table whose columns and types are inferred from the documents.

    Each top-level member of the object documents becomes a column; rows whose
    body is not a document give nulls. See ``recordflow.sources.documents_as_table``.
    """
    docs = with_parsed(documents_to_parse(spark, folder).select("body"))
    return documents_as_table(docs, "_doc", root="$[0]")


# Width of the age bands in ``age_bands_by_collection``.
AGE_BAND_WIDTH = 10


def age_bands_by_collection(spark: SparkSession, folder: str, width: int = AGE_BAND_WIDTH) -> DataFrame:
    """Per collection, documents counted by ``width``-year age band of their usable age.

    ``band_start`` is the age rounded down to a multiple of ``width`` (negative ages
    fall in negative bands); documents without a usable integer age are counted
    in a row whose ``band_start`` is null. Counts per collection sum to its rows.
    """
    docs = with_parsed(documents_to_parse(spark, folder).select("coll", "body"))
    ages = docs.select("coll", held_int("_doc", "age").alias("age"))
    band = (F.floor(F.col("age") / width) * width).cast("int")
    return ages.groupBy("coll", band.alias("band_start")).agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- typed reads


def classified(spark: SparkSession, folder: str) -> DataFrame:
    """The save history with ``name``, ``age`` and ``usable`` read from each body."""
    return classify_documents(documents_to_parse(spark, folder))


def typed_young_users(spark: SparkSession, folder: str) -> DataFrame:
    """Documents bound to the user record with an age below ten."""
    users = classified(spark, folder).where(F.col("age") < YOUNG_AGE)
    return users.select("doc_id", "coll", "name", "age")


def typed_young_count(spark: SparkSession, folder: str) -> DataFrame:
    """How many documents, bound to the user record, are younger than ten."""
    users = classified(spark, folder).where(F.col("age") < YOUNG_AGE)
    return users.agg(F.count(F.lit(1)).alias("n"))


def raw_young_doc_count(spark: SparkSession, folder: str) -> DataFrame:
    """How many raw documents have an age field below ten, read per document."""
    docs = match_pipeline(documents_to_parse(spark, folder).select("body"), AGE_BELOW_TEN, body="body")
    return docs.agg(F.count(F.lit(1)).alias("n"))


def young_docs(spark: SparkSession, folder: str) -> DataFrame:
    """The raw documents whose age field is below ten, returned whole."""
    return match_pipeline(documents_to_parse(spark, folder), AGE_BELOW_TEN, body="body")


def young_docs_per_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Per collection: all rows, rows with a usable integer age, and those younger than ten."""
    docs = with_parsed(documents_to_parse(spark, folder).select("coll", "body"))
    ages = docs.select("coll", held_int("_doc", "age").alias("age"))
    return ages.groupBy("coll").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("age").alias("n_aged"),
        F.count_if(F.col("age") < YOUNG_AGE).alias("n_young"),
    )


def raw_docs_to_users(spark: SparkSession, folder: str) -> DataFrame:
    """Every document projected onto the user record; fails when one cannot supply the required age."""
    return documents_to_records(documents_to_parse(spark, folder).select("body"))


def matched_users_gte5(spark: SparkSession, folder: str) -> DataFrame:
    """Raw documents filtered by the stored condition ``age >= 5``, then projected onto the user record."""
    parsed = with_parsed(documents_to_parse(spark, folder).select("body"))
    return parsed_to_records(match_pipeline(parsed, AGE_AT_LEAST_FIVE, doc="_doc"))


def distinct_doc_users(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct ``(name, age)`` users each collection's documents hold."""
    users = classified(spark, folder).where(F.col("age").isNotNull())
    return users.select("coll", "name", "age").dropDuplicates()


# ---------------------------------------------------------------- exports and merges


def export_collection_parquet(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Export the collection to a Parquet user table partitioned by collection, with a quarantine.

    ``base`` is a new folder unless given; the job fails, writing nothing, when it
    exists. ``recordflow.plans.read_exported`` reads either output.
    """
    return export_documents(spark, documents_to_parse(spark, folder), base or fresh_path(spark, "export"))


def recover_quarantined_docs(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Export the collection, then add the quarantined users whose age can be read without loss.

    Returns the users recovered. They join the user table in ``base``/export; the
    documents that remain set aside are the quarantine of ``base``/recovered.
    """
    base = base or fresh_path(spark, "recovery")
    export_documents(spark, documents_to_parse(spark, folder), f"{base}/export")
    return recover_quarantined(spark, f"{base}/export", f"{base}/recovered")


# The user snapshot keeps each current version's body, which breaks ties between saves.
SNAPSHOT_SCHEMA = StructType(
    list(SAVED_DOCUMENT.fields) + [StructField("name", StringType()), StructField("age", IntegerType())]
)


def with_user_fields(latest: DataFrame) -> DataFrame:
    """Add ``name`` and ``age`` read from each current version's body."""
    parsed = with_parsed(latest)
    return parsed.select(
        "doc_id", "coll", "saved_at", "body", text_member("_doc", "name").alias("name"), held_int("_doc", "age").alias("age")
    )


def current_users(rows: DataFrame) -> DataFrame:
    """The newest version of each user document."""
    return latest_versions(rows, carry=("coll", "name", "age"), count_versions=None)


def merge_users(spark: SparkSession, updates: DataFrame, root: str) -> DataFrame:
    """Merge saved documents into the user table at ``root``, keyed by ``doc_id``; return it with bodies.

    Only the updates are written; a stored row is never replaced by an older one.
    """
    append_rows(with_user_fields(latest_versions(updates, count_versions=None)), root)
    return read_current(spark, root, SNAPSHOT_SCHEMA, current_users)


def upsert_user_snapshot(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge the save history into a user table keyed by document id (a new one unless ``target`` is given).

    Merging the same history into the same ``target`` again leaves its rows unchanged.
    """
    return merge_users(spark, saved_documents(spark, folder), target or fresh_path(spark, "user-snapshot")).drop("body")


def run_match_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Run every stored match request against its collection and count the matches."""
    requests = read_table(spark, folder, "match_requests", MATCH_REQUEST)
    return run_requests(requests, documents_to_parse(spark, folder).select("coll", "body"))

"""Jobs over the stored user records (``member_rows``: name STRING, age INT)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from recordflow.functions.names import caseless, folded, trimmed
from recordflow.jobs.exports import exported
from recordflow.operators.binding import bind_with_rejects
from recordflow.operators.fuzzy import closest_texts
from recordflow.operators.grouping import count_rows, group_by_key, joined_names
from recordflow.operators.records import first_row, key_by
from recordflow.operators.udfs import udf_filter, udf_map
from recordflow.schemas import USER, USER_STORED
from recordflow.sources.collections import Collection, read_collection, save_documents
from recordflow.sources.parquet import read_parquet, write_parquet
from recordflow.sources.tables import read_table
from recordflow.workspace import fresh_path, path_exists

TABLE = "member_rows"
YOUNG_AGE = 10


def users(spark: SparkSession, folder: str) -> DataFrame:
    """The stored user records under the explicit user schema."""
    return read_table(spark, folder, TABLE, USER_STORED)


READ_USERS_PARQUET_SQL = "SELECT name, age FROM member_rows"


def read_users_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored user row, scanned under ``name STRING, age INT``; nulls are returned as they are."""
    return users(spark, folder)


COUNT_STORED_USERS_SQL = "SELECT COUNT(*) AS n, COUNT(age) AS n_aged FROM member_rows"


def count_stored_users(spark: SparkSession, folder: str) -> DataFrame:
    """Exact count of the stored rows, and of those with an age."""
    return users(spark, folder).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("age").alias("n_aged"),
    )


FIRST_STORED_USER_SQL = (
    "SELECT name, age FROM member_rows WHERE age IS NOT NULL ORDER BY age, name NULLS LAST LIMIT 1"
)


def first_stored_user(spark: SparkSession, folder: str) -> DataFrame:
    """The youngest stored user, ties broken by name (nulls last), so the answer is repeatable."""
    candidates = users(spark, folder).where(F.col("age").isNotNull())
    return first_row(candidates, [F.col("age").asc(), F.col("name").asc_nulls_last()])


NAMES_BY_AGE_SQL = (
    "SELECT age, list_sort(list(name), 'ASC', 'NULLS FIRST') AS names, COUNT(*) AS n "
    "FROM member_rows GROUP BY age"
)


def names_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Every age (null included) with all names of that age, one entry per row, sorted with nulls first."""
    grouped = group_by_key(users(spark, folder), key="age", value="name", items="names", count="n")
    return grouped.select(F.col("key").alias("age"), "names", "n")


YOUNG_AGES_SUMMARY_SQL = (
    "SELECT age, COUNT(*) AS n, COALESCE(string_agg(name, ',' ORDER BY name), '') AS names "
    "FROM member_rows WHERE age < 10 GROUP BY age"
)


def young_ages_summary(spark: SparkSession, folder: str) -> DataFrame:
    """For each age under ten: how many users have it and their names, sorted and joined by commas."""
    young = users(spark, folder).where(F.col("age") < YOUNG_AGE)
    summary = joined_names(young, "age", "name")
    return summary.select(F.col("key").alias("age"), "n", "names")


USER_COUNTS_BY_AGE_SQL = "SELECT age, COUNT(*) AS n FROM member_rows GROUP BY age"


def user_counts_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Number of stored rows per age, a null age included."""
    return users(spark, folder).groupBy("age").agg(F.count(F.lit(1)).alias("n"))


USER_PAIRS_SQL = "SELECT age AS key, name AS value FROM member_rows"


def user_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored user as an ``(age, name)`` key/value pair."""
    return key_by(users(spark, folder), "age", "name")


USERS_UNDER_AGE_SQL = "SELECT name, age FROM member_rows WHERE age < 10"


def users_under(df: DataFrame, threshold: int = YOUNG_AGE) -> DataFrame:
    """Rows whose age is not null and below ``threshold``; the filter reaches the Parquet scan."""
    return df.where(F.col("age") < threshold)


def users_under_age(spark: SparkSession, folder: str, threshold: int = YOUNG_AGE) -> DataFrame:
    """Stored users younger than ``threshold`` (ten by default)."""
    return users_under(users(spark, folder), threshold)


DISTINCT_USERS_SQL = "SELECT DISTINCT name, age FROM member_rows"


def distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Stored users with duplicates removed over all fields; nulls compare equal."""
    return users(spark, folder).dropDuplicates()


CUSTOM_PREDICATE_FILTER_SQL = USERS_UNDER_AGE_SQL


def custom_predicate_filter(spark: SparkSession, folder: str, threshold: int = YOUNG_AGE) -> DataFrame:
    """Stored users kept by a Python predicate of the whole record: age present and below ``threshold``."""
    return udf_filter(users(spark, folder), lambda record: record.age is not None and record.age < threshold)


CUSTOM_MAP_PAIRS_SQL = USER_PAIRS_SQL


def custom_map_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Stored users mapped to ``(key, value)`` pairs by a Python function returning a tuple, nulls passed through."""
    return udf_map(users(spark, folder), lambda record: (record.age, record.name), "key INT, value STRING")


WRITE_USERS_PARQUET_SQL = "SELECT name, age FROM member_rows WHERE age IS NOT NULL"


def write_users(spark: SparkSession, records: DataFrame, target: str, rejects: str) -> DataFrame:
    """Write user records to a new Parquet table at ``target``; rows without the required age go to ``rejects``, whole and with a reason.

    Fails, leaving ``target`` unchanged, when it already exists. Returns the table read back.
    """
    for path in (target, rejects):
        if path_exists(spark, path):
            raise FileExistsError(f"already exists: {path}")
    good, bad = bind_with_rejects(records, USER, whole_rejects=True)
    write_parquet(good, target)
    write_parquet(bad, rejects)
    return read_parquet(spark, target, USER_STORED)


def write_users_parquet(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Write the stored users to a new Parquet table (``base``/users) and return it as read back.

    Rows without the required age go to ``base``/rejects; ``base`` is new unless given,
    and the job fails, leaving things as they were, when either output exists.
    """
    base = base or fresh_path(spark, "write-users")
    return write_users(spark, users(spark, folder), f"{base}/users", f"{base}/rejects")


ROUNDTRIP_BAG_CHECK_SQL = (
    "SELECT COUNT(*) AS n_in, COUNT(*) AS n_out, CAST(0 AS BIGINT) AS n_missing, "
    "CAST(0 AS BIGINT) AS n_extra FROM member_rows"
)


def bag_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two bags of rows: ``n_in``, ``n_out`` and the rows missing or extra, with multiplicity.

    Both sides are tagged and counted per distinct row in one aggregation (nulls
    compare equal in grouping), so no join is needed.
    """
    columns = before.columns
    tagged = before.select(*columns, F.lit(1).alias("_in"), F.lit(0).alias("_out")).unionByName(
        after.select(*columns, F.lit(0).alias("_in"), F.lit(1).alias("_out"))
    )
    per_row = tagged.groupBy(*columns).agg(F.sum("_in").alias("cin"), F.sum("_out").alias("cout"))
    return per_row.agg(
        F.coalesce(F.sum("cin"), F.lit(0)).cast("bigint").alias("n_in"),
        F.coalesce(F.sum("cout"), F.lit(0)).cast("bigint").alias("n_out"),
        F.coalesce(F.sum(F.greatest(F.col("cin") - F.col("cout"), F.lit(0))), F.lit(0)).cast("bigint").alias("n_missing"),
        F.coalesce(F.sum(F.greatest(F.col("cout") - F.col("cin"), F.lit(0))), F.lit(0)).cast("bigint").alias("n_extra"),
    )


def roundtrip_bag_check(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored users to Parquet as they are, read them back and compare the bags."""
    source = users(spark, folder)
    target = fresh_path(spark, "roundtrip")
    write_parquet(source, target)
    return bag_difference(source, read_parquet(spark, target, USER_STORED))


SAVE_USERS_COLLECTION_SQL = "SELECT name, age FROM member_rows"


def save_users_collection(spark: SparkSession, folder: str, collection: Collection | None = None) -> DataFrame:
    """Append every stored user as one document to ``collection`` (a new one unless given) and return this save read back."""
    collection = collection or Collection(fresh_path(spark, "collections"), "crm", "users")
    saved = save_documents(users(spark, folder), collection)
    return read_collection(spark, collection, USER_STORED, path=saved)


APPEND_USERS_TWICE_SQL = "SELECT name, age, 2 * COUNT(*) AS copies FROM member_rows GROUP BY name, age"


def append_users_twice(spark: SparkSession, folder: str) -> DataFrame:
    """Save the users twice to a new collection and count the copies of each distinct user read back."""
    collection = Collection(fresh_path(spark, "collections"), "crm", "users")
    records = users(spark, folder)
    save_documents(records, collection)
    save_documents(records, collection)
    stored = read_collection(spark, collection, USER_STORED)
    return stored.groupBy("name", "age").agg(F.count(F.lit(1)).alias("copies"))


# Target rank error for the age quantiles; percentile_approx's accuracy is its inverse.
QUANTILE_RANK_ERROR = 0.001


def approx_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile age within a rank error of 0.1%, from a mergeable sketch."""
    accuracy = int(1 / QUANTILE_RANK_ERROR)
    quantiles = F.percentile_approx("age", [0.5, 0.9, 0.99], accuracy)
    return users(spark, folder).agg(quantiles.alias("q")).select(
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def count_users(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of the stored users as a one-row table."""
    return count_rows(users(spark, folder))


RECONCILE_USER_STORES_SQL = """
WITH held AS (
  SELECT name, CAST(age AS BIGINT) AS age, 1 AS in_table FROM member_rows
  UNION ALL
  SELECT name, age, 0 FROM member_export)
SELECT name, age, CAST(SUM(in_table) AS BIGINT) AS n_table, CAST(SUM(1 - in_table) AS BIGINT) AS n_collection
FROM held GROUP BY name, age HAVING SUM(in_table) <> SUM(1 - in_table)
"""


def reconcile_user_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Every user that the user table and the loaded collection hold a different number of times.

    Nulls equal nulls and names compare exactly. Both tables are counted in one
    grouping, which needs no join and counts repeated users before the shuffle.
    """
    table = users(spark, folder).select("name", F.col("age").cast("bigint"), F.lit(1).alias("in_table"))
    collection = exported(spark, folder).select("name", F.col("age").cast("bigint"), F.lit(0).alias("in_table"))
    held = table.unionByName(collection).groupBy("name", "age")
    counts = held.agg(F.sum("in_table").alias("n_table"), F.sum(1 - F.col("in_table")).alias("n_collection"))
    return counts.where("n_table != n_collection")


def standardize_names(people: DataFrame, name: str = "name") -> DataFrame:
    """Add ``std_name``, the most frequent spelling among all names that are the same.

    Names are the same when they match without regard to case, to how accents are
    composed and to white space at the ends; ties go to the least spelling. Null names
    stay null. Only the distinct spellings are compared, not every row.
    """
    spelt = people.withColumn("_spelling", trimmed(name))
    spellings = spelt.where("_spelling IS NOT NULL").groupBy("_spelling").agg(F.count("*").alias("n"))
    keyed = spellings.withColumn("_same", caseless("_spelling"))
    best = keyed.groupBy("_same").agg(F.min(F.struct(-F.col("n"), "_spelling"))["_spelling"].alias("std_name"))
    standard = keyed.join(best, "_same").select("_spelling", "std_name")
    return spelt.join(standard, "_spelling", "left").select(*people.columns, "std_name")


def standardize_user_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored user with one standard spelling of their name."""
    return standardize_names(users(spark, folder))


def find_members_by_misspelt_name(spark: SparkSession, folder: str) -> DataFrame:
    """For each name that support staff typed, the stored names closest to it and how many users have them.

    Names are compared without outer white space, case and ways to compose accents. At
    most two characters may differ; of equally close names, all are answers.
    """
    common = lambda name: folded(trimmed(name))
    searches = read_table(spark, folder, "name_searches", "search_id BIGINT, typed STRING").select("search_id", common("typed").alias("name"))
    names = read_table(spark, folder, "member_rows", USER_STORED).where("name IS NOT NULL").groupBy("name").agg(F.count("*").alias("n"))
    names = names.select(common("name").alias("name"), "n").groupBy("name").agg(F.sum("n").alias("n_users"))
    closest = closest_texts(searches, names, "name").withColumnRenamed("text", "name")
    found = searches.withColumnRenamed("name", "asked").hint("merge").join(closest, "asked").join(names.hint("merge"), "name")
    return found.select("search_id", "name", "distance", "n_users")

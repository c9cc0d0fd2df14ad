"""Schemas shared by the jobs.

The user record has a nullable ``name`` and a required 32-bit ``age``. Spark file
readers do not enforce ``NOT NULL``, so the requirement is checked by
``recordflow.operators.binding`` rather than by the schema alone.
"""

from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

# The user record: field names and types as the record type declares them.
USER = StructType(
    [
        StructField("name", StringType(), True),
        StructField("age", IntegerType(), False),
    ]
)

# The same fields as stored in files, where nothing is enforced.
USER_STORED = StructType(
    [
        StructField("name", StringType(), True),
        StructField("age", IntegerType(), True),
    ]
)

# A one-column table of integers.
INT_VALUES = StructType([StructField("value", IntegerType(), True)])

# Key/value pairs keyed by an age.
PAIRS = StructType(
    [
        StructField("key", IntegerType(), True),
        StructField("value", StringType(), True),
    ]
)

# One saved document of a collection's save history.
SAVED_DOCUMENT = StructType(
    [
        StructField("doc_id", StringType(), True),
        StructField("coll", StringType(), True),
        StructField("saved_at", TimestampNTZType(), True),
        StructField("body", StringType(), True),
    ]
)

# A user table exported from documents.
DOCUMENT_USER = StructType(
    [
        StructField("doc_id", StringType(), True),
        StructField("coll", StringType(), True),
        StructField("saved_at", TimestampNTZType(), True),
        StructField("name", StringType(), True),
        StructField("age", IntegerType(), True),
    ]
)

# A stored match request: an id, a collection (null for all) and the stage list as text.
MATCH_REQUEST = StructType(
    [
        StructField("request_id", LongType(), True),
        StructField("coll", StringType(), True),
        StructField("pipeline", StringType(), True),
    ]
)


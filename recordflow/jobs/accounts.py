"""Jobs about the people behind the saved documents, found by the email addresses in the bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from recordflow.functions.documents import held_int, is_object, text_member
from recordflow.functions.names import pseudonym
from recordflow.jobs.documents import documents_to_parse, saved_documents, with_parsed
from recordflow.jobs.exports import exported
from recordflow.operators.components import connected_components
from recordflow.operators.versions import frequent_keys, with_neighbours
from recordflow.schemas import SAVED_DOCUMENT
from recordflow.workspace import fresh_path, shared_dir


def document_emails(docs: DataFrame) -> DataFrame:
    """Each distinct ``doc_id, email`` that any version of a document holds as a JSON string."""
    emails = with_parsed(docs.select("doc_id", "body")).select("doc_id", text_member("_doc", "email").alias("email"))
    return emails.where(F.col("email").isNotNull()).distinct()


def erase_people(docs: DataFrame, emails: DataFrame, history: str, review: str) -> DataFrame:
    """Write the save history without the people in ``emails`` (one column, ``email``); return it read back.

    A document goes with all its versions when any of them holds a listed email, so
    none is erased in part and a second run removes nothing. The rows that remain go to
    the new table ``history``. Those whose body is no strict JSON object may still name
    a listed person and go to the new table ``review`` as well. Fails if either exists.
    """
    spark = docs.sparkSession
    erased = document_emails(docs).join(emails, "email", "left_semi").select("doc_id").distinct()
    docs.join(erased, "doc_id", "left_anti").select(docs.columns).write.mode("errorifexists").parquet(history)
    remaining = spark.read.schema(SAVED_DOCUMENT).parquet(history)
    unreadable = with_parsed(remaining).where(~is_object("body", "_doc")).drop("_doc")
    unreadable.write.mode("errorifexists").parquet(review)
    return remaining


def erase_listed_users(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Erase everyone whose email the exported user table lists from the save history.

    Writes ``base``/history and ``base``/review; ``base`` is new unless given.
    """
    base = base or fresh_path(spark, "erasure")
    listed = exported(spark, folder).select("email").where("email IS NOT NULL").distinct()
    return erase_people(documents_to_parse(spark, folder), listed, f"{base}/history", f"{base}/review")


def link_accounts(docs: DataFrame) -> DataFrame:
    """``doc_id, account_id, n_docs``: documents that share emails, directly or through others, as one account.

    ``account_id`` is the least ``doc_id`` of the account. Each email ties its documents
    to the least of them, so a common email gives one link per document, not all pairs.
    """
    # Spark takes what is read from parsed bodies for far smaller than it is and would broadcast it; the size of a stored table is known.
    path = fresh_path(docs.sparkSession, "emails")
    document_emails(docs).where("email != ''").write.parquet(path)
    emails = docs.sparkSession.read.schema("doc_id STRING, email STRING").parquet(path)
    least = emails.groupBy("email").agg(F.min("doc_id").alias("b"))
    links = emails.join(least, "email").select(F.col("doc_id").alias("a"), "b")
    members = connected_components(links)
    sizes = members.groupBy("component").agg(F.count("*").alias("size"))
    linked = members.join(sizes, "component").select(F.col("item").alias("doc_id"), "component", "size")
    # Most documents are linked to no other, so only the linked ones are counted.
    every = docs.select("doc_id").where("doc_id IS NOT NULL").distinct()
    return every.join(linked, "doc_id", "left").select("doc_id", F.coalesce("component", "doc_id").alias("account_id"), F.coalesce("size", F.lit(1).cast("long")).alias("n_docs"))


def link_accounts_by_email(spark: SparkSession, folder: str) -> DataFrame:
    """Which saved documents, across all collections, belong to the same account holder."""
    return link_accounts(saved_documents(spark, folder))


def email_periods(docs: DataFrame) -> DataFrame:
    """The longest unbroken periods in which each document held an email: ``email``, ``doc_id``, ``held_from``, ``held_to`` (null: still does).

    Documents with few saves are brought together once, by ``doc_id``, and everything
    else happens where they are. Those with very many saves are spread over many tasks.
    """
    busy = F.col("doc_id").isin(frequent_keys(docs, "doc_id"))
    saves = docs.select("doc_id", "saved_at", "body")
    return _periods_held(saves.where(~busy).repartition("doc_id"), whole=True).unionByName(_periods_held(saves.where(busy), whole=False))


def _periods_held(saves: DataFrame, whole: bool) -> DataFrame:
    # Cutting a document into chunks reads the input twice, so bodies are parsed and changes found once before it.
    shared_dir(saves.sparkSession)
    once = lambda rows: rows if whole else rows.checkpoint()
    current = saves.groupBy("doc_id", "saved_at").agg(F.max("body").alias("body"))
    held = once(with_parsed(current).select("doc_id", "saved_at", F.nullif(text_member("_doc", "email"), F.lit("")).alias("email")))
    linked = with_neighbours(held, "doc_id", ["saved_at"], ["email"], whole_keys=whole)
    changes = once(linked.where(~F.col("_has_prev") | ~F.col("email").eqNullSafe(F.col("_prev_email"))).select("doc_id", "saved_at", "email"))
    ended = with_neighbours(changes, "doc_id", ["saved_at"], ["saved_at"], whole_keys=whole)
    # Finished here too: beside the larger rest, Spark would put all busy documents in a few tasks.
    return once(ended.where("email IS NOT NULL").select("email", "doc_id", F.col("saved_at").alias("held_from"), F.col("_next_saved_at").alias("held_to")))


def shared_periods(periods: DataFrame) -> DataFrame:
    """When two documents held the same email: ``email``, ``doc_a``, ``doc_b``, ``held_from``, ``held_to``.

    A common period starts with the later of the two, by start and then ``doc_id``. So
    each period meets, in the month of its start, the earlier ones that reach into that
    month. Each pair is thereby compared once, and an email with many holders is spread
    over the months. Emails that only one document ever held, as most are, are left out
    before that.
    """
    holders = Window.partitionBy("email")
    several = periods.withColumn("several", F.min("doc_id").over(holders) != F.max("doc_id").over(holders)).where("several").drop("several")
    # Stored, as it is read more than once, and Spark knows the size of a stored table when it plans the join.
    path = fresh_path(periods.sparkSession, "shared-emails")
    several.write.parquet(path)
    periods = periods.sparkSession.read.schema(several.schema).parquet(path)
    # No period needs months after the last one in which any starts.
    latest = F.lit(periods.agg(F.trunc(F.max("held_from"), "month")).first()[0]).cast("date")
    months = F.sequence(F.trunc("held_from", "month"), F.least(F.trunc("held_to", "month"), latest), F.expr("INTERVAL 1 MONTH"))
    earlier = periods.select("email", F.explode(months).alias("month"), F.col("doc_id").alias("doc"), F.col("held_from").alias("from"), F.col("held_to").alias("to"))
    later = periods.withColumn("month", F.trunc("held_from", "month"))
    order = (F.col("from") < F.col("held_from")) | ((F.col("from") == F.col("held_from")) & (F.col("doc") < F.col("doc_id")))
    # Spark doesn't count the months when it judges a size, so it might broadcast years of them.
    both = later.join(earlier.hint("merge"), ["email", "month"]).where(order & (F.col("doc") != F.col("doc_id")) & (F.col("to").isNull() | (F.col("held_from") < F.col("to"))))
    return both.select("email", F.least("doc", "doc_id").alias("doc_a"), F.greatest("doc", "doc_id").alias("doc_b"), "held_from", F.least("to", "held_to").alias("held_to"))


def shared_email_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Email addresses that two saved documents held at the same time, and for how long."""
    return shared_periods(email_periods(documents_to_parse(spark, folder)))


def pseudonymize(docs: DataFrame, secret: bytes, quarantine: str) -> DataFrame:
    """The save history with tokens in place of ids, names and emails, and the age; nothing else is passed on.

    Rows whose body is no strict JSON object go unchanged to the new table ``quarantine``,
    which analysts must not see.
    """
    parsed = with_parsed(docs)
    readable = F.coalesce(is_object("body", "_doc"), F.lit(False))
    parsed.where(~readable).drop("_doc").write.mode("errorifexists").parquet(quarantine)
    token = lambda value, purpose: pseudonym(value, secret, purpose).alias(f"{purpose}_token")
    members = [token(text_member("_doc", name), name) for name in ("name", "email")]
    return parsed.where(readable).select(token(F.col("doc_id"), "doc"), "coll", "saved_at", *members, held_int("_doc", "age").alias("age"))

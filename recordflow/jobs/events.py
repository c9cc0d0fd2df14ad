"""Jobs over what members did (``member_events``) and the documents that describe them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from recordflow.jobs.documents import saved_documents
from recordflow.operators.sketches import add_daily_sketches, rolling_estimates
from recordflow.operators.timeline import as_of_join, steps_reached
from recordflow.sources.tables import read_table
from recordflow.workspace import fresh_path

MEMBER_EVENT = "event_id BIGINT, happened_at TIMESTAMP_NTZ, doc_id STRING, kind STRING"
FUNNEL = ["visit", "cart", "order"]


def member_events(spark: SparkSession, folder: str) -> DataFrame:
    """The events as stored."""
    return read_table(spark, folder, "member_events", MEMBER_EVENT)


ATTACH_PROFILE_SQL = """
WITH versions AS (SELECT doc_id, saved_at, MAX(body) AS body FROM member_docs GROUP BY doc_id, saved_at)
SELECT e.event_id, e.happened_at, e.doc_id, e.kind, v.saved_at, v.body
FROM member_events e ASOF LEFT JOIN versions v ON e.doc_id = v.doc_id AND e.happened_at >= v.saved_at
"""


def attach_profile_at_event(spark: SparkSession, folder: str) -> DataFrame:
    """Every event with the version of the member's document that was current when it happened."""
    return as_of_join(member_events(spark, folder), saved_documents(spark, folder), "doc_id", "happened_at", "saved_at", "body")


ORDER_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT doc_id, happened_at AS t, kind FROM member_events WHERE doc_id IS NOT NULL),
s1 AS (SELECT doc_id, t FROM e WHERE kind = 'visit'),
s2 AS (SELECT DISTINCT c.doc_id, c.t, v.t AS v FROM e c JOIN s1 v ON c.doc_id = v.doc_id AND v.t < c.t AND c.t <= v.t + INTERVAL 7 DAY WHERE c.kind = 'cart'),
last AS (SELECT doc_id, t, MAX(v) AS v FROM s2 GROUP BY 1, 2),
s3 AS (SELECT o.doc_id, o.t FROM e o JOIN last c ON o.doc_id = c.doc_id AND c.t < o.t AND o.t <= c.v + INTERVAL 7 DAY WHERE o.kind = 'order'),
firsts AS (SELECT doc_id, 1 AS step, MIN(t) AS t FROM s1 GROUP BY 1 UNION ALL SELECT doc_id, 2, MIN(t) FROM s2 GROUP BY 1 UNION ALL SELECT doc_id, 3, MIN(t) FROM s3 GROUP BY 1)
SELECT doc_id, MAX(step) AS reached, arg_max(t, step) AS reached_at FROM firsts GROUP BY doc_id
"""


def order_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """How far each member gets from a visit over a cart to an order within seven days."""
    return steps_reached(member_events(spark, folder), "doc_id", "happened_at", "kind", FUNNEL, within_days=7)


def rolling_active_members(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """For each day with active members, an estimate of how many were active in the 30 days that end with it.

    Writes one summary per new day to ``base``/days, and answers from those. Run again
    with the same ``base`` as days go by; without one, each call starts afresh.
    """
    path = f"{base or fresh_path(spark, 'active-members')}/days"
    active = member_events(spark, folder).where("doc_id IS NOT NULL").select(F.to_date("happened_at").alias("day"), "doc_id")
    add_daily_sketches(active, path, "day", "doc_id")
    return rolling_estimates(spark, path, days=30).select("day", F.col("n_est").alias("n_members_est"))


MEMBER_RETENTION_SQL = """
WITH cohorts AS (SELECT doc_id, date_trunc('month', MIN(saved_at))::DATE AS cohort FROM member_docs GROUP BY doc_id),
sizes AS (SELECT cohort, COUNT(*) AS n_members FROM cohorts GROUP BY cohort),
active AS (SELECT DISTINCT doc_id, date_trunc('month', happened_at)::DATE AS active FROM member_events WHERE doc_id IS NOT NULL),
months AS (SELECT cohort, n_members, unnest(range(0, date_diff('month', cohort, (SELECT MAX(date_trunc('month', happened_at))::DATE FROM member_events)) + 1))::INT AS month_no FROM sizes),
seen AS (SELECT cohort, date_diff('month', cohort, active)::INT AS month_no, COUNT(*) AS n_active FROM cohorts JOIN active USING (doc_id) GROUP BY 1, 2)
SELECT cohort, month_no, COALESCE(n_active, 0) AS n_active, n_members FROM months LEFT JOIN seen USING (cohort, month_no)
"""


def member_retention(spark: SparkSession, folder: str) -> DataFrame:
    """For each month in which members joined, how many of them were active in each month since."""
    events = member_events(spark, folder)
    month_of = lambda time: F.trunc(time, "month")
    months_since = lambda month: (12 * (F.year(month) - F.year("cohort")) + F.month(month) - F.month("cohort")).cast("int")
    cohorts = saved_documents(spark, folder).groupBy("doc_id").agg(month_of(F.min("saved_at")).alias("cohort"))
    active = events.where("doc_id IS NOT NULL").select("doc_id", month_of("happened_at").alias("active")).distinct()
    seen = active.join(cohorts, "doc_id").groupBy("cohort", months_since(F.col("active")).alias("month_no")).agg(F.count("*").alias("n_active"))
    last = F.lit(events.agg(month_of(F.max("happened_at"))).first()[0]).cast("date")
    months = cohorts.where(F.col("cohort") <= last).groupBy("cohort").agg(F.count("*").alias("n_members"))
    months = months.select("cohort", "n_members", F.explode(F.sequence(F.lit(0), months_since(last))).alias("month_no"))
    return months.join(seen, ["cohort", "month_no"], "left").select("cohort", "month_no", F.coalesce("n_active", F.lit(0)).cast("bigint").alias("n_active"), "n_members")

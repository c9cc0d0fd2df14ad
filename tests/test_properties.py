"""Property tests: the strict document reading agrees with Python's json module on generated bodies."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from recordflow.functions.documents import age_kind, held_int, json_kind, relaxed_user, strict_json, text_member
from tests import brute_force

NAMES = st.sampled_from(["age", "name", "Age", "a", "b", "né", "x y"])
SCALARS = (
    st.none()
    | st.booleans()
    | st.integers(min_value=-(2**70), max_value=2**70)
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(max_size=8)
)
VALUES = st.recursive(SCALARS, lambda inner: st.lists(inner, max_size=3) | st.dictionaries(NAMES, inner, max_size=4), max_leaves=12)
DOCUMENTS = st.dictionaries(NAMES, VALUES, max_size=5)


@st.composite
def bodies(draw):
    """A body made up for the test: a serialized document, sometimes spoiled on purpose."""
    value = draw(DOCUMENTS | VALUES)
    text = json.dumps(
        value,
        ensure_ascii=draw(st.booleans()),
        separators=draw(st.sampled_from([(",", ":"), (", ", ": "), (" ,", " : ")])),
    )
    text = draw(st.sampled_from(["", " ", "\n", "\t"])) + text + draw(st.sampled_from(["", " ", "\r\n"]))
    spoil = draw(st.sampled_from(["none", "none", "trail", "truncate", "repeat", "unquote", "wrap", "two"]))
    if spoil == "trail":
        text += draw(st.sampled_from([" x", "}", "]", ",1", " {}"]))
    elif spoil == "truncate" and len(text) > 1:
        text = text[: draw(st.integers(min_value=0, max_value=len(text) - 1))]
    elif spoil == "repeat" and text.lstrip().startswith("{") and text.rstrip() != "{}":
        text = text.replace("{", '{"age":1,', 1)
    elif spoil == "unquote":
        text = text.replace('"age"', "age")
    elif spoil == "wrap":
        text = f"[{text}]"
    elif spoil == "two":
        text = f"{text} {text}"
    return text


@settings(max_examples=6, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(bodies(), min_size=20, max_size=60))
def test_strict_reading_agrees_with_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "body STRING").withColumn("doc", strict_json(F.col("body")))
    got = df.select(
        json_kind(F.col("body"), F.col("doc")).alias("kind"),
        age_kind(F.col("body"), F.col("doc")).alias("age_kind"),
        held_int("doc", "age").alias("age"),
        text_member("doc", "name").alias("name"),
        relaxed_user(F.col("body")).alias("relaxed"),
    ).collect()
    want = [
        (
            brute_force.kind(t),
            brute_force.age_kind(t),
            brute_force.held_age(t),
            brute_force.text_name(t),
            brute_force.relaxed_user(t),
        )
        for t in texts
    ]
    got = [(r.kind, r.age_kind, r.age, r.name, (r.relaxed.name, r.relaxed.age)) for r in got]
    assert got == want


FIELDS = st.sampled_from(["age", "visits", "Age", "name"])
OPERATORS = st.sampled_from(["$gt", "$gte", "$lt", "$lte", "$eq", "$eq", "$in", "$ne"])
LITERALS = st.integers(min_value=-5, max_value=60) | st.sampled_from([2**31, 7.5, 5.0, "5", None, [1, 2]])


@st.composite
def pipelines(draw):
    """A stored stage list made up for the test, sometimes invalid or spoiled on purpose."""
    stages = []
    for _ in range(draw(st.integers(min_value=0, max_value=3))):
        if draw(st.integers(min_value=0, max_value=9)) == 0:
            stages.append({"$group": {"_id": "$age"}})
            continue
        conditions = {
            draw(FIELDS): {draw(OPERATORS): draw(LITERALS) for _ in range(draw(st.integers(min_value=0, max_value=2)))}
            for _ in range(draw(st.integers(min_value=0, max_value=2)))
        }
        stages.append({"$match": conditions})
    text = json.dumps(stages)
    spoil = draw(st.sampled_from(["none", "none", "none", "unquote", "space", "truncate", "trail"]))
    if spoil == "unquote":
        text = text.replace('"$match"', "$match").replace('"age"', "age")
    elif spoil == "space":
        text = f"  {text} \n"
    elif spoil == "truncate" and len(text) > 1:
        text = text[:-1]
    elif spoil == "trail":
        text += " ]"
    return text


# Documents made up for the test, with usable and unusable ages and visit counts.
MATCH_DOCUMENTS = [
    ("crm.members", '{"name":"a","age":4}'), ("crm.members", '{"name":"b","age":5,"visits":100}'),
    ("crm.members", '{"name":"c","age":9}'), ("crm.members", '{"name":"d","age":"7"}'),
    ("shop.accounts", '{"name":"e","age":10}'), ("shop.accounts", '{"name":"f","age":42,"visits":7}'),
    ("shop.accounts", '{"name":"g","Age":3}'), ("shop.accounts", '{"name":"h","age":7.0}'),
    ("club.guests", '{"age":60}'), ("club.guests", '{name:"i",age:6}'), ("club.guests", ""),
    ("club.guests", '{"age":-1}'), ("club.guests", '{"age":2147483647}'), ("crm.members", '{"age":1,"age":2}'),
]


@settings(max_examples=4, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.tuples(st.sampled_from([None, "crm.members", "club.guests", "nowhere.empty"]), pipelines()), min_size=5, max_size=25))
def test_stored_requests_agree_with_python(spark, requests):
    from recordflow.plans.match import run_match_requests

    rows = [(i, coll, text) for i, (coll, text) in enumerate(requests)]
    request_df = spark.createDataFrame(rows, "request_id BIGINT, coll STRING, pipeline STRING")
    docs = spark.createDataFrame(MATCH_DOCUMENTS, "coll STRING, body STRING")
    got = {r.request_id: (r.status, r.n_matched) for r in run_match_requests(request_df, docs).collect()}
    want = {}
    for i, coll, text in rows:
        conditions = brute_force.match_conditions(text)
        if conditions is None:
            want[i] = ("invalid", None)
        else:
            scope = [body for c, body in MATCH_DOCUMENTS if coll is None or c == coll]
            want[i] = ("ok", brute_force.count_matches(conditions, scope))
    assert got == want


# Pairs made up for the test: few keys (so some are hot), values with case and blank variants.
PAIR_ROWS = st.lists(
    st.tuples(st.sampled_from([None, 0, 1, 2, 7]), st.sampled_from([None, "a", "A", " a", "b", "é", "é"])),
    max_size=120,
)


@settings(max_examples=5, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.too_slow])
@given(PAIR_ROWS, st.integers(min_value=1, max_value=9))
def test_grouping_agrees_with_python(spark, rows, partitions):
    from recordflow.operators.grouping import group_by_key

    df = spark.createDataFrame(rows, "key INT, value STRING").repartition(partitions)
    got = {r.key: (r.items, r.n) for r in group_by_key(df).collect()}
    want = {}
    for key, value in rows:
        want.setdefault(key, []).append(value)
    want = {k: ([None] * v.count(None) + sorted(x for x in v if x is not None), len(v)) for k, v in want.items()}
    assert got == want


# Saves made up for the test: a few documents, coarse times so that ties occur, short bodies.
SAVES = st.lists(
    st.tuples(st.sampled_from(["d1", "d2", "hot"]), st.integers(min_value=0, max_value=20), st.sampled_from(["{}", "{\"a\":1}", "b", "B"])),
    max_size=150,
)


@settings(max_examples=5, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.too_slow])
@given(SAVES, st.integers(min_value=1, max_value=7))
def test_versions_agree_with_python(spark, saves, partitions):
    from datetime import datetime, timedelta

    from recordflow.operators.versions import latest_versions, name_changes, version_history

    start = datetime(2026, 1, 1)
    rows = [(d, "c", start + timedelta(minutes=m), b) for d, m, b in saves]
    df = spark.createDataFrame(rows, "doc_id STRING, coll STRING, saved_at TIMESTAMP_NTZ, body STRING").repartition(partitions)
    versions = {}
    for d, _, t, b in rows:
        versions.setdefault(d, set()).add((t, b))
    want_latest = {d: (max(v), len(v)) for d, v in versions.items()}
    got_latest = {r.doc_id: ((r.saved_at, r.body), r.n_versions) for r in latest_versions(df).collect()}
    assert got_latest == want_latest
    want_history = set()
    for d, v in versions.items():
        ordered = sorted(v)
        for i, (t, b) in enumerate(ordered):
            nxt = ordered[i + 1][0] if i + 1 < len(ordered) else None
            want_history.add((d, i + 1, t, nxt, b))
    got_history = {(r.doc_id, r.version, r.valid_from, r.valid_to, r.body) for r in version_history(df, partitions=partitions).collect()}
    assert got_history == want_history
    want_changes = set()
    for d, v in versions.items():
        ordered = sorted(v)
        for (_, old), (t, new) in zip(ordered, ordered[1:]):
            if old != new:
                want_changes.add((d, t, old, new))
    changes = name_changes(df, F.col("body"), partitions=partitions).collect()
    assert {(r.doc_id, r.changed_at, r.old_name, r.new_name) for r in changes} == want_changes


# Users made up for the test, with nulls and repeats.
USERS = st.lists(st.tuples(st.sampled_from([None, "a", "b", "A"]), st.sampled_from([None, 1, 2])), max_size=40)


@settings(max_examples=5, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.too_slow])
@given(USERS, USERS)
def test_bag_difference_agrees_with_python(spark, before, after):
    from collections import Counter

    from recordflow.jobs.users import bag_difference

    schema = "name STRING, age INT"
    got = bag_difference(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema)).first()
    b, a = Counter(before), Counter(after)
    assert tuple(got) == (len(before), len(after), sum((b - a).values()), sum((a - b).values()))


# Member names made up for the test: identifiers, names that need quotes, and names
# that are not identifiers (which relaxed reading must refuse when left unquoted).
RELAXED_KEYS = st.sampled_from(["age", "name", "Age", "_x", "$y", "né", "a1", "x y", "1a", "a-b"])
RELAXED_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(min_value=-(2**40), max_value=2**40) | st.text(max_size=6),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(RELAXED_KEYS, inner, max_size=3),
    max_leaves=8,
)


def _relaxed_text(value, unquote: bool) -> str:
    """Serialize ``value`` with identifier member names left unquoted when ``unquote`` is set."""
    if isinstance(value, dict):
        parts = []
        for k, v in value.items():
            bare = unquote and (k[0].isalpha() or k[0] in "_$") and all(c.isalnum() or c in "_$" for c in k)
            parts.append(f"{k if bare else json.dumps(k)}: {_relaxed_text(v, unquote)}")
        return "{" + ", ".join(parts) + "}"
    if isinstance(value, list):
        return "[" + ", ".join(_relaxed_text(v, unquote) for v in value) + "]"
    return json.dumps(value)


@settings(max_examples=5, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(
    st.lists(
        st.tuples(st.dictionaries(RELAXED_KEYS, RELAXED_VALUES, max_size=5), st.booleans(), st.sampled_from(["", "1a: 1, ", "a-b: 2, "])),
        min_size=10,
        max_size=40,
    )
)
def test_relaxed_reading_agrees_with_python(spark, items):
    texts = []
    for doc, unquote, extra in items:
        text = _relaxed_text(doc, unquote)
        texts.append("{" + extra + text[1:] if extra and text != "{}" else text)
    df = spark.createDataFrame([(t,) for t in texts], "body STRING")
    got = [(r.u.name, r.u.age) for r in df.select(relaxed_user(F.col("body")).alias("u")).collect()]
    assert got == [brute_force.relaxed_user(t) for t in texts]


# Exported rows made up for the test: 64-bit ages around the 32-bit limits, nulls included.
EXPORTED = st.lists(
    st.tuples(
        st.sampled_from([None, "a", "b"]),
        st.none() | st.sampled_from([-(2**31) - 1, -(2**31), -1, 0, 7, 2**31 - 1, 2**31]) | st.integers(min_value=-(2**62), max_value=2**62),
    ),
    max_size=40,
)

"""Sources and operators on small inputs built here, including odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recordflow.functions.documents import held_int, json_kind, relaxed_user, strict_json, text_member
from recordflow.functions.integers import is_odd, render_decimal
from recordflow.operators.grouping import count_rows, group_by_key, reduce_sum
from recordflow.operators.records import first_row, key_by, map_values
from recordflow.operators.udfs import udf_filter, udf_map, udf_reduce
from recordflow.plans.match import match_pipeline
from recordflow.schemas import INT_VALUES, PAIRS, USER, USER_STORED
from recordflow.sources.collections import Collection, read_collection, save_documents
from recordflow.sources.memory import from_range, from_rdd, from_records, from_values
from recordflow.sources.parquet import read_parquet, write_parquet

# Sample users for these tests.
MASKS = [("okame", 45), ("hyottoko", 19), ("okina", 37)]
ANIMALS = [("bear", 10), ("rabbit", 5)]


def test_range_filter_map_count(spark):
    values = from_range(spark, 1, 1_000_000)
    texts = map_values(values.where(is_odd("value")), render_decimal("value"))
    assert count_rows(texts).first().n == 500_000


def test_group_names_by_age(spark):
    users = from_records(spark, [("name1", 10), ("name2", 10), ("name3", 35)], USER)
    grouped = group_by_key(key_by(users, "age", "name")).collect()
    assert {r.key: r.items for r in grouped} == {10: ["name1", "name2"], 35: ["name3"]}


def test_grouping_keeps_repeats_and_nulls_first(spark):
    pairs = from_records(spark, [(1, "a"), (1, None), (1, "a"), (None, "b"), (2, "B"), (2, "a")], PAIRS)
    grouped = {r.key: (r.items, r.n) for r in group_by_key(pairs).collect()}
    assert grouped == {1: ([None, "a", "a"], 3), None: (["b"], 1), 2: (["B", "a"], 2)}


def test_distinct_values(spark):
    values = from_values(spark, [1, 2, 3, 4, 5, 2, 3, 4, None, None])
    assert sorted(r.value for r in values.distinct().collect() if r.value is not None) == [1, 2, 3, 4, 5]
    assert values.distinct().count() == 6


def test_reduce_from_rdd(spark):
    rdd = spark.sparkContext.parallelize([(v,) for v in [1, 2, 3, 4, 5]], 16)
    values = from_rdd(spark, rdd, INT_VALUES)
    assert reduce_sum(values).first().value == 15
    assert udf_reduce(values, lambda a, b: a + b).first().value == 15


def test_records_and_values_that_tasks_hold(spark):
    records = spark.sparkContext.parallelize([("name1", 10), (None, None), ("name1", 10)], 2)
    users = from_records(spark, records, USER)
    assert [f.dataType for f in users.schema] == [f.dataType for f in USER]
    assert sorted(map(tuple, users.collect()), key=str) == [("name1", 10), ("name1", 10), (None, None)]
    values = from_values(spark, spark.sparkContext.parallelize([3, None, 3], 2))
    assert values.dtypes == [("value", "int")] and sorted((r.value for r in values.collect()), key=str) == [3, 3, None]


def test_sums_are_64_bit_and_null_when_empty(spark):
    values = from_values(spark, [2_147_483_647, 1])
    assert reduce_sum(values).first().value == 2_147_483_648
    assert udf_reduce(values, lambda a, b: a + b).first().value == 2_147_483_648
    empty = from_values(spark, [])
    assert reduce_sum(empty).first().value is None
    assert udf_reduce(empty, lambda a, b: a + b).first().value is None
    only_nulls = from_values(spark, [None, None])
    assert udf_reduce(only_nulls.repartition(5), lambda a, b: a + b).first().value is None


def test_fold_does_not_depend_on_partitioning(spark):
    values = from_range(spark, -500, 1500)
    totals = {udf_reduce(values.repartition(n), lambda a, b: a + b).first().value for n in (1, 3, 17, 64)}
    assert totals == {sum(range(-500, 1500))}


def test_parquet_round_trip_and_second_write_fails(spark, scratch):
    users = from_records(spark, MASKS, USER)
    path = f"{scratch}/user.parquet"
    write_parquet(users, path)
    back = read_parquet(spark, path, USER_STORED)
    assert sorted(tuple(r) for r in back.collect()) == sorted(MASKS)
    with pytest.raises(Exception, match="already exists|PATH_ALREADY_EXISTS"):
        write_parquet(users, path)
    assert first_row(back, [F.col("age")]).collect()[0].name == "hyottoko"
    assert first_row(back.where("age > 100"), [F.col("age")]).collect() == []


def test_collections_are_separate_and_saves_append(spark, scratch):
    first = Collection(scratch, "db", "masks")
    second = Collection(scratch, "db", "animals")
    save_documents(from_records(spark, MASKS, USER), first)
    save_documents(from_records(spark, ANIMALS, USER), second)
    save_documents(from_records(spark, ANIMALS, USER), second)
    assert read_collection(spark, first, USER_STORED).count() == 3
    assert read_collection(spark, second, USER_STORED).count() == 4


def test_match_on_typed_rows(spark):
    users = spark.createDataFrame([("a", 4), ("b", 5), ("c", 9), ("d", 10), ("e", None)], "name STRING, age INT")
    kept = match_pipeline(users, [{"$match": {"age": {"$gte": 5}}}])
    assert sorted(r.age for r in kept.collect()) == [5, 9, 10]
    assert match_pipeline(users, []).count() == 5
    dotted = users.withColumnRenamed("age", "user.age")
    assert match_pipeline(dotted, [{"$match": {"user.age": {"$lt": 5}}}]).count() == 1
    with pytest.raises(ValueError, match="unsupported stage"):
        match_pipeline(users, [{"$group": {"_id": "$age"}}])
    with pytest.raises(ValueError, match="unsupported operator"):
        match_pipeline(users, [{"$match": {"age": {"$in": [1, 2]}}}])
    with pytest.raises(ValueError, match="integer literal"):
        match_pipeline(users, [{"$match": {"age": {"$gt": 20.5}}}])


def test_typed_match_reaches_the_scan(spark, scratch):
    path = f"{scratch}/users.parquet"
    write_parquet(from_records(spark, MASKS, USER), path)
    plan = match_pipeline(read_parquet(spark, path, USER_STORED), [{"$match": {"age": {"$gte": 5}}}])._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(age), GreaterThanOrEqual(age,5)]" in plan


# Irregular document bodies, made up for this test (many deliberately malformed), and the
# integer age each one holds (None when it holds none).
IRREGULAR = [
    ('{"name":"ok","age":7}', 7),
    ('  {"name":"ok","age":-7}\n', -7),
    ('{"name":"missing"}', None),
    ('{"name":"null","age":null}', None),
    ('{"name":"text","age":"7"}', None),
    ('{"name":"frac","age":7.5}', None),
    ('{"name":"whole","age":7.0}', None),
    ('{"name":"exp","age":7e0}', None),
    ('{"name":"big","age":3000000000}', None),
    ('{"name":"edge","age":2147483647}', 2147483647),
    ('{"name":"list","age":[7]}', None),
    ('{"name":"obj","age":{"v":7}}', None),
    ('{"name":"upper","Age":7}', None),
    ('{"name":', None),
    ('{name:"bare",age:7}', None),
    ('{"name":"twice","age":7,"age":8}', None),
    ('{"name":"deep","a":{"b":1,"b":2},"age":7}', None),
    ('{"name":"tail","age":7} x', None),
    ('{"name":"two","age":7}{"age":8}', None),
    ('{"name":"two","age":7}, {"age":8}', None),
    ('{"name":"close","age":7}]', None),
    ('[{"name":"array","age":7}]', None),
    ("{'name':'single','age':7}", None),
    ('{"name":"nan","age":NaN}', None),
    ("", None),
]


def test_held_age_on_irregular_documents(spark):
    docs = spark.createDataFrame([(b,) for b, _ in IRREGULAR], "body STRING")
    got = [r.age for r in docs.select(held_int(strict_json(F.col("body")), "age").alias("age")).collect()]
    assert got == [age for _, age in IRREGULAR]
    young = match_pipeline(docs, [{"$match": {"age": {"$lt": 10}}}], body="body")
    assert sorted(r.body for r in young.collect()) == sorted(b for b, a in IRREGULAR if a is not None and a < 10)


def test_kinds_and_names(spark):
    # Bodies made up for this test.
    rows = [('{"name":"\\u00e9"}', "object", "é"), ("[1]", "array", None), ('"s"', "string", None), ("12", "number", None),
            (" true ", "boolean", None), ("null", "null", None), ('{"name":5}', "object", None), ("nope", None, None)]
    docs = spark.createDataFrame([(b,) for b, _, _ in rows], "body STRING").withColumn("doc", strict_json(F.col("body")))
    got = docs.select(json_kind(F.col("body"), F.col("doc")).alias("k"), text_member("doc", "name").alias("n")).collect()
    assert [(r.k, r.n) for r in got] == [(k, n) for _, k, n in rows]


def test_relaxed_reading(spark):
    # Bodies made up for this test, several of them deliberately malformed.
    rows = [
        ('{age: 7}', None, 7),
        ('{ name : "x" , age : 5 }', "x", 5),
        ('{"name":"a","age":1,"age":2}', "a", 2),
        ('{name: 1, age: "7"}', None, None),
        ('{name: "f", age: 7.0}', "f", None),
        ('{name: "b", age: 3000000000}', "b", None),
        ('{name: "t", age: 7} junk', None, None),
        ("{'name': 'q', age: 7}", None, None),
        ('[{"age": 7}]', None, None),
        ('{"name":"x"', None, None),
        ("", None, None),
        ("{1a: 5, age: 3}", None, None),
        ("{a-b: 1, age: 3}", None, None),
        ("{$x: 1, _y: 2, né: 3, age: 4}", None, 4),
        ('{name: "a, b: c", age: 5}', "a, b: c", 5),
    ]
    docs = spark.createDataFrame([(b,) for b, _, _ in rows], "body STRING")
    got = docs.select(relaxed_user(F.col("body")).alias("u")).collect()
    assert [(r.u.name, r.u.age) for r in got] == [(n, a) for _, n, a in rows]
    strict_age = docs.select(held_int(strict_json(F.col("body"))).alias("a")).first().a
    assert strict_age is None


def test_caller_functions(spark):
    users = spark.createDataFrame([("a", 4), ("b", None), (None, 12), ("d", 9)], "name STRING, age INT").repartition(3)
    young = udf_filter(users, lambda r: r.age is not None and r.age < 10)
    assert sorted(tuple(r) for r in young.collect()) == [("a", 4), ("d", 9)]
    pairs = udf_map(users, lambda r: (r.age, r.name), "key INT, value STRING")
    assert sorted(map(tuple, pairs.collect()), key=repr) == sorted([(4, "a"), (None, "b"), (12, None), (9, "d")], key=repr)
    assert udf_filter(users.where("age > 100"), lambda r: True).count() == 0
    import numpy as np

    assert udf_filter(users, lambda r: np.bool_(r.age is not None and r.age > 10)).count() == 1
    assert udf_filter(users, lambda r: None).count() == 0


# Bodies made up for this test that spell a number or an age unusually; the kind of each
# must match the Python reading.
NUMBER_SPELLINGS = [
    '{"age":99999999999999999999}', '{"age":-99999999999999999999}', '{"age":1e400}', '{"age":1E2}',
    '{"age":12345678901234567890123456789012345678901234567890}', '{"age":1.0e1}', '{"age":10000000000000000000.0}',
    '{"age":0.0}', '{"age":-0}', '{"age":true}', '{"age":{}}', '{"age":[]}', '{"a":"\\ud800","age":3}',
    '﻿{"age":3}', '{"age":3} ', '{"age":3}\t\r\n', '{"age":2147483648}', '{"age":-2147483649}',
]


def test_age_kind_matches_python_reading(spark):
    from recordflow.functions.documents import age_kind
    from tests import brute_force

    docs = spark.createDataFrame([(b,) for b in NUMBER_SPELLINGS], "body STRING").withColumn("doc", strict_json(F.col("body")))
    got = [r.k for r in docs.select(age_kind(F.col("body"), F.col("doc")).alias("k")).collect()]
    assert got == [brute_force.age_kind(b) for b in NUMBER_SPELLINGS]


def test_relaxed_reading_of_long_strings(spark):
    # Bodies made up for this test: long string values, one with many escapes,
    # and a non-identifier name after a long string.
    rows = [
        ('{name: "x", notes: "' + "word, other: " * 20000 + '", age: 4}', "x", 4),
        ('{name: "y", notes: "' + '\\"\\u00e9' * 20000 + '", age: 5}', "y", 5),
        ('{name: "z", notes: "' + "a" * 50000 + '", 1a: 2, age: 6}', None, None),
    ]
    docs = spark.createDataFrame([(b,) for b, _, _ in rows], "body STRING")
    got = docs.select(relaxed_user(F.col("body")).alias("u")).collect()
    assert [(r.u.name, r.u.age) for r in got] == [(n, a) for _, n, a in rows]


def test_members_with_quotes_and_backslashes_in_their_names(spark):
    from recordflow.sources.collections import documents_as_table

    # A body made up for this test whose member names hold quotes, a backslash and a bracket.
    body = '{"it\'s": 5, "a\\"b\'c": 6, "x\\\\y": 7, "a]b": 8}'
    docs = spark.createDataFrame([(body,), ('{"it\'s": 9}',)], "body STRING").withColumn("doc", strict_json(F.col("body")))
    names = ["it's", "a\"b'c", "x\\y", "a]b"]
    got = docs.select(*[held_int("doc", n).alias(f"c{i}") for i, n in enumerate(names)]).collect()
    assert [tuple(r) for r in got] == [(5, 6, 7, 8), (9, None, None, None)]
    table = documents_as_table(docs, "doc", root="$[0]")
    assert sorted(table.columns) == sorted(names)
    rows = [r.asDict() for r in table.collect()]
    assert rows[0] == {"it's": 5, "a\"b'c": 6, "x\\y": 7, "a]b": 8}
    assert rows[1] == {"it's": 9, "a\"b'c": None, "x\\y": None, "a]b": None}


def test_text_after_a_document_or_request_makes_it_invalid(spark):
    from recordflow.functions.documents import relaxed_user
    from recordflow.plans.match import parse_match_requests

    bodies = ['{name:"a",age:7}', ' {"age":7} ', '{"name":"a","age":7}, "x": 1', '{"age":7},"d":{"age":8}', '{"age":7},{"age":8}', '{"age":7}],[{"age":8}']
    df = spark.createDataFrame([(b,) for b in bodies], "body STRING").select(relaxed_user("body").alias("u"))
    assert [r.u.age for r in df.collect()] == [7, 7, None, None, None, None]
    texts = ['[{$match: {age: {$lt: 10}}}]', '[{"$group":1}],"p":[]', '[{"$match":{"age":{"$lt":99999999999999999999}}}]', '[{"$match":{"age":{"$lt":7.5}}}]']
    found = parse_match_requests(spark.createDataFrame([(t,) for t in texts], "pipeline STRING")).collect()
    assert [r.valid for r in found] == [True, False, True, False]
    assert found[2].conditions[0].lit == 2**63 - 1


def test_current_versions_take_one_shuffle(spark):
    from recordflow.operators.versions import latest_versions

    rows = [("a", 1, "x", "c"), ("a", 2, "y", "c"), ("b", 1, "z", "c")]
    latest = latest_versions(spark.createDataFrame(rows, "doc_id STRING, saved_at INT, body STRING, coll STRING"), count_versions=None)
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert sorted((r.doc_id, r.body) for r in latest.collect()) == [("a", "y"), ("b", "z")]

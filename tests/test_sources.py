"""Sources and workspace helpers: connector pass-through, naming, paths and save modes."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from recordflow.schemas import USER, USER_STORED
from recordflow.sources import collections
from recordflow.sources.collections import Collection, copy_collection, distinct_names, load_documents, load_table, read_collection, save_documents
from recordflow.sources.memory import from_records
from recordflow.sources.parquet import write_parquet
from recordflow.workspace import fresh_path, path_exists, shared_dir


def test_connector_format_and_options_pass_through(spark, scratch):
    collection = Collection(scratch, "db", "users", format="parquet", options={"path": f"{scratch}/store"})
    records = from_records(spark, [("a", 1), ("b", None)], USER)
    save_documents(records, collection)
    save_documents(records, collection)
    assert read_collection(spark, collection, USER_STORED).count() == 4
    assert sorted(load_table(spark, collection).columns) == ["age", "name"]


def test_saving_only_appends(spark, scratch):
    collection = Collection(scratch, "db", "users")
    with pytest.raises(ValueError, match="always appends"):
        save_documents(from_records(spark, [("a", 1)], USER), collection, mode="overwrite")


def test_writers_refuse_modes_that_delete(spark, scratch):
    with pytest.raises(ValueError, match="not allowed"):
        write_parquet(from_records(spark, [("a", 1)], USER), f"{scratch}/t", mode="overwrite")
    assert not path_exists(spark, f"{scratch}/t")


def test_empty_collection_reads_as_empty(spark, scratch):
    from recordflow.sources.collections import load_documents

    empty = Collection(scratch, "db", "none")
    assert read_collection(spark, empty, USER_STORED).count() == 0
    assert load_documents(spark, empty).count() == 0
    assert load_table(spark, empty).count() == 0


def test_distinct_names_keeps_lower_case_spelling():
    assert distinct_names(["Age", "age", "name", "NAME", "Name"]) == ["Age_2", "age", "name", "NAME_2", "Name_3"]
    assert distinct_names(["B", "a"]) == ["B", "a"]
    assert distinct_names(["Age", "Age_2", "age"]) == ["Age_3", "Age_2", "age"]


def test_fresh_paths_live_under_the_shared_folder(spark):
    first, second = fresh_path(spark, "job"), fresh_path(spark, "job")
    assert first != second
    assert first.startswith(shared_dir(spark) + "/recordflow/job-")


def test_records_keep_timestamps_and_nulls(spark):
    schema = StructType([StructField("name", StringType()), StructField("at", TimestampNTZType())])
    rows = [("a", datetime(2026, 1, 2, 3, 4, 5, 6)), (None, None)]
    assert [tuple(r) for r in from_records(spark, rows, schema).collect()] == rows


def test_copy_keeps_every_member_name_and_value(spark, scratch):
    # Bodies made up for the test: names that differ only in case, nesting, fractions and lists of mixed kinds.
    bodies = ['{"age":1,"Age":2}', '{"name":"é \\"q\\"","at":{"Age":7.0,"age":null,"l":[1,"a",{"b":[]}]}}', '{"n":12345678901234567890,"x":1e300}', "{}"]
    source, target = Collection(scratch, "crm", "raw"), Collection(scratch, "crm", "raw_copy")
    spark.createDataFrame([(b,) for b in bodies], "value string").write.text(source.path + "/save-1")
    copied = copy_collection(spark, source, target)
    as_text = lambda docs: sorted(row[0] for row in docs.select(F.to_json("doc")).collect())
    assert as_text(copied) == as_text(load_documents(spark, source))
    held = [json.loads(text) for text in as_text(copied)]
    assert len(held) == len(bodies) and all(json.loads(body) in held for body in bodies)


def test_copy_collection_goes_through_both_formats_and_needs_a_source(spark, scratch):
    rows = [("1", "Ann ", 5_000_000_000), ("2", None, 7), ("3", "e\u0301", None)]
    source = Collection(scratch, "crm", "from", "orc", {"path": f"{scratch}/from"})
    target = Collection(scratch, "crm", "to", "parquet", {"path": f"{scratch}/to"})
    save_documents(spark.createDataFrame(rows, "_id STRING, name STRING, age BIGINT"), source)
    copied = copy_collection(spark, source, target)
    members = [F.try_variant_get("doc", f"$.{name}", kind) for name, kind in [("_id", "string"), ("name", "string"), ("age", "bigint")]]
    assert sorted(tuple(r) for r in copied.select(*members).collect()) == rows
    for format_ in ("json", "orc"):
        with pytest.raises(Exception, match="no such collection|PATH_NOT_FOUND"):
            copy_collection(spark, Collection(scratch, "crm", "absent", format_, {"path": f"{scratch}/absent"}), target)


def test_inference_refuses_documents_that_use_data_as_names(spark, monkeypatch):
    monkeypatch.setattr(collections, "MAX_COLUMNS", 3)
    docs = spark.range(5).select(F.parse_json(F.concat(F.lit('{"k'), "id", F.lit('": 1}'))).alias("doc"))
    with pytest.raises(ValueError, match="more than 3"):
        collections.documents_as_table(docs)


def test_cli_finds_jobs_by_name():
    from recordflow.cli import find_job
    from recordflow.jobs import documents

    assert find_job("documents.latest_doc_versions") is documents.latest_doc_versions
    for bad in ["nope.x", "documents", "documents.nope", "os.system"]:
        with pytest.raises(ValueError):
            find_job(bad)


def test_cli_lists_every_job():
    from recordflow.cli import list_jobs

    names = {name for name, _ in list_jobs()}
    assert {"documents.latest_doc_versions", "users.young_ages_summary", "streams.stream_hourly_saves"} <= names
    assert all(summary for _, summary in list_jobs())


def test_fields_that_never_hold_a_typed_value_load_as_text(spark, scratch):
    from recordflow.sources.collections import documents_as_table

    bodies = ['{"a":1,"tags":[],"addr":{"line2":null}}', '{"a":2,"tags":[]}']
    docs = spark.createDataFrame([(b,) for b in bodies], "body STRING").selectExpr("parse_json(body) AS doc")
    assert [r.a for r in documents_as_table(docs).collect()] == [1, 2]


def test_documents_load_through_a_connector(spark, scratch):
    from recordflow.sources.collections import Collection, load_documents

    spark.createDataFrame([("a", 7)], "name STRING, age INT").write.parquet(f"{scratch}/stand-in")
    found = load_documents(spark, Collection(scratch, "db", "c", format="parquet", options={"path": f"{scratch}/stand-in"}))
    assert [r.age for r in found.selectExpr("variant_get(doc, '$.age', 'int') AS age").collect()] == [7]


def test_old_files_are_streamed_too(spark, scratch):
    import os
    import time

    from recordflow.streaming.ingest import read_document_stream

    row = "SELECT '{0}' AS doc_id, 'c' AS coll, TIMESTAMP_NTZ'2026-01-01' AS saved_at, '{{}}' AS body"

    def run(name, age_days):
        spark.sql(row.format(name)).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        newest = max((os.path.join(f"{scratch}/in", f) for f in os.listdir(f"{scratch}/in") if f.startswith("part")), key=os.path.getmtime)
        os.utime(newest, (time.time() - age_days * 86400,) * 2)
        stream = read_document_stream(spark, f"{scratch}/in").writeStream.option("checkpointLocation", f"{scratch}/state")
        stream.trigger(availableNow=True).start(f"{scratch}/out").awaitTermination()
        return sorted(r.doc_id for r in spark.read.parquet(f"{scratch}/out").collect())

    assert run("new", 0) == ["new"]
    assert run("restored", 8) == ["new", "restored"]

"""Jobs that write: Parquet tables, exports with quarantine, snapshots and streams."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from recordflow.jobs import documents, streams, users
from recordflow.operators.versions import latest_versions
from recordflow.plans.appended import append_rows, read_current
from recordflow.plans.match import run_match_requests
from recordflow.schemas import MATCH_REQUEST, SAVED_DOCUMENT
from recordflow.streaming.counts import hourly_saves, read_hourly, read_young, young_counts
from recordflow.streaming.ingest import read_document_stream
from recordflow.streaming.versions import latest_versions_stream, read_latest
from tests import brute_force
from tests.conftest import data_dir


def stored_docs(folder="odd"):
    """The stored save history of a test folder, read directly with Arrow."""
    return pq.read_table(f"{data_dir(folder)}/member_docs.parquet")


def split_into_files(table: pa.Table, folder: str, pieces: int) -> list[str]:
    """Write ``table`` as ``pieces`` Parquet files in arrival order; returns their paths."""
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // pieces)
    paths = []
    for i in range(pieces):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        # The file stream source takes new files in modification-time order.
        os.utime(path, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))
        paths.append(path)
    return paths


def test_write_users_rejects_null_ages_and_refuses_existing_target(spark, odd_dir, scratch):
    records = users.users(spark, odd_dir)
    back = users.write_users(spark, records, f"{scratch}/users", f"{scratch}/rejects")
    rows = pq.read_table(f"{odd_dir}/member_rows.parquet").to_pylist()
    assert Counter(tuple(r) for r in back.collect()) == Counter((r["name"], r["age"]) for r in rows if r["age"] is not None)
    assert spark.read.parquet(f"{scratch}/rejects").count() == sum(r["age"] is None for r in rows)
    before = sorted(os.listdir(f"{scratch}/users"))
    with pytest.raises(Exception, match="already exists|PATH_ALREADY_EXISTS"):
        users.write_users(spark, records, f"{scratch}/users", f"{scratch}/rejects2")
    assert sorted(os.listdir(f"{scratch}/users")) == before


def test_an_appended_table_is_empty_until_written_and_ignores_repeats(spark, scratch):
    largest = lambda rows: rows.groupBy("k").agg(F.max("n").alias("n"))
    read = lambda: sorted(map(tuple, read_current(spark, f"{scratch}/counts", "k STRING, n BIGINT", largest).collect()))
    assert read() == []
    for rows in ([("a", 1), ("b", 2)], [("a", 3)], [("a", 1), ("b", 2)]):
        append_rows(spark.createDataFrame(rows, "k STRING, n BIGINT"), f"{scratch}/counts")
    assert read() == [("a", 3), ("b", 2)]


def test_streamed_versions_equal_batch_versions(spark, scratch):
    table = stored_docs()
    split_into_files(table, f"{scratch}/source", 5)
    base = f"{scratch}/out"
    for _ in range(2):
        stream = read_document_stream(spark, f"{scratch}/source", "*.parquet", 1)
        latest_versions_stream(stream, f"{base}/current", f"{base}/_checkpoint").awaitTermination()
    got = read_latest(spark, f"{base}/current")
    docs = spark.createDataFrame(table.to_pylist(), SAVED_DOCUMENT)
    want = latest_versions(docs, count_versions=None).select("doc_id", "coll", "saved_at", "body")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_streamed_counts_equal_batch_counts(spark, odd_dir, scratch):
    table = stored_docs()
    split_into_files(table, f"{scratch}/source", 4)
    stream = read_document_stream(spark, f"{scratch}/source", "*.parquet", 1)
    young_counts(stream, f"{scratch}/young", f"{scratch}/_young").awaitTermination()
    got = {r.coll: (r.n_young, r.n_rows) for r in read_young(spark, f"{scratch}/young").collect()}
    want = {r.coll: (r.n_young, r.n_rows) for r in documents.young_docs_per_collection(spark, odd_dir).collect()}
    assert got == want
    stream = read_document_stream(spark, f"{scratch}/source", "*.parquet", 1)
    hourly_saves(stream, f"{scratch}/hourly", f"{scratch}/_hourly").awaitTermination()
    hours = read_hourly(spark, f"{scratch}/hourly")
    rows = table.to_pylist()
    want_hours = Counter((r["coll"], r["saved_at"].replace(minute=0, second=0, microsecond=0)) for r in rows)
    assert {(r.coll, r.window_start): r.n for r in hours.collect()} == dict(want_hours)


def test_upsert_never_replaces_with_older_and_is_idempotent(spark, scratch):
    # Saves made up for this test.
    rows = [
        ("d1", "crm.members", "2026-01-01 10:00:00", '{"name":"old","age":1}'),
        ("d1", "crm.members", "2026-01-02 10:00:00", '{"name":"new","age":2}'),
        ("d2", "crm.members", "2026-01-01 10:00:00", '{"name":"a","age":3}'),
        ("d2", "crm.members", "2026-01-01 10:00:00", '{"name":"b","age":4}'),
        ("d3", "shop.accounts", "2026-01-03 10:00:00", '{"name":"x","age":"5"}'),
    ]
    df = spark.createDataFrame(rows, "doc_id STRING, coll STRING, saved_at STRING, body STRING").withColumn(
        "saved_at", F.col("saved_at").cast("timestamp_ntz")
    )
    root = f"{scratch}/snapshot"
    newer = df.where("NOT (doc_id = 'd1' AND body LIKE '%old%')")
    documents.merge_users(spark, newer, root)
    older = df.where("doc_id = 'd1' AND body LIKE '%old%'")
    first = sorted(map(tuple, documents.merge_users(spark, older, root).drop("body").collect()))
    again = sorted(map(tuple, documents.merge_users(spark, df, root).drop("body").collect()))
    assert first == again
    assert [(r[0], r[3], r[4]) for r in first] == [("d1", "new", 2), ("d2", "b", 4), ("d3", "x", None)]


def test_run_match_requests_matches_brute_force(spark, odd_dir):
    requests = pq.read_table(f"{odd_dir}/match_requests.parquet").to_pylist()
    docs = stored_docs().to_pylist()
    want = {}
    for req in requests:
        conditions = brute_force.match_conditions(req["pipeline"])
        if conditions is None:
            want[req["request_id"]] = ("invalid", None)
        else:
            scope = [d["body"] for d in docs if req["coll"] is None or d["coll"] == req["coll"]]
            want[req["request_id"]] = ("ok", brute_force.count_matches(conditions, scope))
    got = run_match_requests(spark.read.schema(MATCH_REQUEST).parquet(f"{odd_dir}/match_requests.parquet"),
                             documents.saved_documents(spark, odd_dir).select("coll", "body"))
    assert {r.request_id: (r.status, r.n_matched) for r in got.collect()} == want


def test_stream_jobs_run_to_completion(spark, small_dir):
    assert streams.stream_docs_to_users(spark, small_dir).count() == documents.typed_young_users(spark, small_dir).count() + \
        documents.classified(spark, small_dir).where("age >= 10").count()
    hours = streams.stream_hourly_saves_watermarked(spark, small_dir)
    assert set(hours.columns) == {"coll", "window_start", "n"}


def test_watermarked_hours_drop_rows_after_their_hour_closed(spark, scratch):
    from datetime import datetime

    from recordflow.streaming.counts import hourly_saves_watermarked

    # Saves made up for this test.
    def save(hour, minute):
        return {"doc_id": f"d{hour}{minute}", "coll": "crm.members", "saved_at": datetime(2026, 3, 1, hour, minute), "body": "{}"}

    # Hours 10 and 11 close in the third batch (event time 13:20 less one hour); the
    # save at 10:40 arrives in the fourth batch, after its hour was emitted, and is dropped.
    batches = [[save(10, 5), save(10, 30), save(11, 10)], [save(13, 20)], [save(12, 50)], [save(10, 40)]]
    source = f"{scratch}/source"
    os.makedirs(source)
    schema = pa.schema([("doc_id", pa.string()), ("coll", pa.string()), ("saved_at", pa.timestamp("us")), ("body", pa.string())])
    for i, rows in enumerate(batches):
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), f"{source}/part-{i}.parquet")
        os.utime(f"{source}/part-{i}.parquet", (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))
    stream = read_document_stream(spark, source, "*.parquet", 1)
    hourly_saves_watermarked(stream, f"{scratch}/hours", f"{scratch}/_hours", lateness="1 hour").awaitTermination()
    got = {(r.coll, r.window_start): r.n for r in spark.read.parquet(f"{scratch}/hours").collect()}
    assert got == {("crm.members", datetime(2026, 3, 1, 10)): 2, ("crm.members", datetime(2026, 3, 1, 11)): 1}


def test_stream_jobs_read_tables_stored_as_folders(spark, small_dir, scratch):
    split_into_files(stored_docs("sf0.001"), f"{scratch}/member_docs.parquet", 3)
    from_folder = streams.stream_docs_to_users(spark, scratch)
    from_file = streams.stream_docs_to_users(spark, small_dir)
    assert Counter(map(tuple, from_folder.collect())) == Counter(map(tuple, from_file.collect()))
    assert from_file.count() > 0


def test_running_counts_survive_a_restart(spark, odd_dir, scratch):
    paths = split_into_files(stored_docs(), f"{scratch}/all", 4)
    source = f"{scratch}/source"
    os.makedirs(source)
    for path in paths[:2]:
        os.link(path, f"{source}/{os.path.basename(path)}")
    young_counts(read_document_stream(spark, source, "*.parquet", 1), f"{scratch}/young", f"{scratch}/_young").awaitTermination()
    for path in paths[2:]:
        os.link(path, f"{source}/{os.path.basename(path)}")
    young_counts(read_document_stream(spark, source, "*.parquet", 1), f"{scratch}/young", f"{scratch}/_young").awaitTermination()
    got = {r.coll: (r.n_young, r.n_rows) for r in read_young(spark, f"{scratch}/young").collect()}
    want = {r.coll: (r.n_young, r.n_rows) for r in documents.young_docs_per_collection(spark, odd_dir).collect()}
    assert got == want


def test_stale_rows_are_those_a_newer_save_replaces(spark):
    from recordflow.operators.versions import stale_rows

    # Snapshot rows and saves made up for this test.
    snapshot = spark.createDataFrame(
        [("d1", "2026-01-02 00:00:00", "b"), ("d2", "2026-01-02 00:00:00", "b"), ("d3", "2026-01-02 00:00:00", "b")],
        "doc_id STRING, saved_at STRING, body STRING",
    ).withColumn("saved_at", F.col("saved_at").cast("timestamp_ntz"))
    history = spark.createDataFrame(
        [
            ("d1", "2026-01-03 00:00:00", "a"),
            ("d2", "2026-01-02 00:00:00", "c"),
            ("d3", "2026-01-01 00:00:00", "z"),
            ("d3", "2026-01-02 00:00:00", "b"),
            ("d4", "2026-01-05 00:00:00", "a"),
        ],
        "doc_id STRING, saved_at STRING, body STRING",
    ).withColumn("saved_at", F.col("saved_at").cast("timestamp_ntz"))
    got = sorted((r.doc_id, str(r.newer_saved_at)) for r in stale_rows(snapshot, history).collect())
    assert got == [("d1", "2026-01-03 00:00:00"), ("d2", "2026-01-02 00:00:00")]


def test_export_job_resumes_with_the_same_base(spark, scratch):
    split_into_files(stored_docs("sf0.001"), f"{scratch}/member_docs.parquet", 4)
    first = streams.resume_collection_export(spark, scratch, base=f"{scratch}/export")
    rows = Counter(map(tuple, first.collect()))
    again = streams.resume_collection_export(spark, scratch, base=f"{scratch}/export")
    assert Counter(map(tuple, again.collect())) == rows
    assert sum(rows.values()) == sum(1 for r in stored_docs("sf0.001").to_pylist() if brute_force.held_age(r["body"]) is not None)


def test_upsert_job_rerun_leaves_the_target_unchanged(spark, small_dir, scratch):
    first = sorted(map(tuple, documents.upsert_user_snapshot(spark, small_dir, target=f"{scratch}/users").collect()), key=repr)
    again = sorted(map(tuple, documents.upsert_user_snapshot(spark, small_dir, target=f"{scratch}/users").collect()), key=repr)
    assert first == again
    assert len(first) == len({r[0] for r in first})


def test_output_jobs_refuse_existing_targets(spark, small_dir, scratch):
    documents.export_collection_parquet(spark, small_dir, base=f"{scratch}/export")
    with pytest.raises(FileExistsError):
        documents.export_collection_parquet(spark, small_dir, base=f"{scratch}/export")
    users.write_users_parquet(spark, small_dir, base=f"{scratch}/write")
    with pytest.raises(FileExistsError):
        users.write_users_parquet(spark, small_dir, base=f"{scratch}/write")

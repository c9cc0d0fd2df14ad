"""Line de-duplication against a plain count, with insertions and withdrawals, on invented lines."""

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from recordflow.llm import lines
from recordflow.llm.lines import CuckooFilter, LineLedger, drop_repeated_lines, maybe_held, places

SHARED = [f"This shared passage number {i} is long enough to be counted, é" for i in range(4)]


def expected(docs, min_docs=5):
    trim = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            if len(trim(line)) >= 40:
                holders[trim(line)].add(doc_id)
    result = {}
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(holders.get(trim(x), ())) < min_docs or max(holders[trim(x)]) == doc_id]
        result[doc_id] = ("\n".join(stay), len(lines), len(lines) - len(stay))
    return result


def invented_docs():
    docs = [(i, "\n".join([f"own line {i}", *(s for k, s in enumerate(SHARED) if i % (k + 2) == 0), "tail"])) for i in range(24)]
    docs += [(100, None), (101, ""), (102, "\n\n"), (103, f"  {SHARED[0].upper().replace('É', 'é')}\t\n{SHARED[0]}\v"), (104, "É" * 39 + "\n" + "É" * 40)]
    docs += [(110 + i, "é" * 40 + "\n" + "é" * 39) for i in range(5)]
    return docs


def result(frame):
    return {row.doc_id: (row.text, row.n_lines, row.n_dropped) for row in frame.collect()}


def test_repeated_lines_stay_in_the_last_document_only(spark):
    docs = invented_docs()
    # n_lines clashes with a column that the operator adds.
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, n_lines string")
    assert result(drop_repeated_lines(frame)) == expected(docs)


def test_withdrawn_documents_no_longer_count(spark, scratch):
    docs = invented_docs()
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    early, late = frame.where("doc_id < 12"), frame.where("doc_id >= 12")
    ledger = LineLedger(spark, f"{scratch}/ledger")
    ledger.add(early)
    assert result(ledger.clean(early)) == expected([d for d in docs if d[0] < 12])
    ledger.add(late)
    assert result(ledger.clean(frame)) == expected(docs)
    ledger.remove(late)
    assert result(ledger.clean(early)) == expected([d for d in docs if d[0] < 12])


def rows_scanned(frame):
    """How many rows the file scans of a collected DataFrame handed on."""
    frame.collect()
    found, waiting = 0, [frame._jdf.queryExecution().executedPlan()]
    while waiting:
        node = waiting.pop()
        if node.nodeName().startswith("Scan"):
            found += node.metrics().apply("numOutputRows").value()
        children = node.children()
        waiting += [children.apply(i) for i in range(children.size())]
        if node.nodeName().startswith("AdaptiveSparkPlan"):
            waiting.append(node.executedPlan())
    return found


def test_a_small_change_reads_a_small_part_of_the_history(spark, scratch):
    ledger = LineLedger(spark, f"{scratch}/ledger", min_docs=2)
    own = "concat('This invented line is long enough to be counted: ', id)"
    ledger.add(spark.range(400_000).selectExpr("id div 100 AS doc_id", f"{own} AS line").groupBy("doc_id").agg(F.concat_ws("\n", F.collect_list("line")).alias("text")))
    added = spark.range(7, 8).selectExpr("id + 1000000 AS doc_id", f"{own} AS text")
    earlier = ledger.earlier_references(ledger.versions(), ledger._references(added))
    assert 0 < rows_scanned(earlier) < 100_000
    ledger.add(added)
    assert [row.n_dropped for row in ledger.clean(spark.range(7, 8).selectExpr("id AS doc_id", f"{own} AS text")).collect()] == [1]


def test_changes_of_any_size_and_growing_filters_give_the_same_result(spark, scratch, monkeypatch):
    monkeypatch.setattr(lines, "LOOKED_UP", 1)
    monkeypatch.setattr(lines, "LOAD", 1 / (lines.SHARDS * lines.SLOTS * lines.BUCKETS))
    docs = invented_docs()
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    ledger = LineLedger(spark, f"{scratch}/ledger")
    sizes = []
    for part in ("doc_id < 9", "doc_id between 9 and 20", "doc_id > 20"):
        ledger.add(frame.where(part))
        sizes.append(ledger._read(ledger.versions()[-1:], "filters").agg(F.max("buckets")).first()[0])
    assert result(ledger.clean(frame)) == expected(docs)
    assert sizes[0] < sizes[-1]
    ledger.remove(frame.where("doc_id > 20"))
    left = [d for d in docs if d[0] <= 20]
    assert result(ledger.clean(frame.where("doc_id <= 20"))) == expected(left)


def test_a_filter_that_ran_full_is_built_anew_once_it_has_room(spark, scratch, monkeypatch):
    monkeypatch.setattr(lines, "MAX_KICKS", 0)
    ledger = LineLedger(spark, f"{scratch}/ledger", min_docs=1)
    frame = spark.createDataFrame([(i, s) for i, s in enumerate(SHARED)], "doc_id long, text string")
    full = CuckooFilter()
    full.full = True
    ledger.add(frame)
    monkeypatch.setattr(ledger, "_filters", lambda before, version: spark.createDataFrame([(0, lines.BUCKETS, True, full.saved())], "shard long, buckets int, full boolean, saved binary"))
    ledger.add(frame.limit(0))
    monkeypatch.undo()
    ledger.add(frame.limit(0))
    filters = ledger._read(ledger.versions()[-1:], "filters")
    assert filters.where("full").count() == 0 and filters.count() > 0


def test_documents_without_an_id_and_empty_table(spark):
    frame = spark.createDataFrame([(None, SHARED[0])] * 5 + [(7, SHARED[0])], "doc_id long, text string")
    assert sorted(row.text for row in drop_repeated_lines(frame).collect()) == [""] * 5 + [SHARED[0]]
    assert drop_repeated_lines(frame.limit(0)).count() == 0


def test_filters_hold_every_inserted_key_and_forget_deleted_ones():
    keys = np.random.default_rng(1).integers(0, 256, (9000, 16), np.uint8)
    keys = keys[places(keys.reshape(-1))[0] == 0]
    one = CuckooFilter()
    spots = list(zip(*(x.tolist() for x in places(keys.reshape(-1))[1:]), strict=True))
    for spot in spots:
        one.insert(*spot)
    assert not one.full and maybe_held({0: one.saved()}, keys.reshape(-1)).all()
    for spot in spots[:50]:
        one.delete(*spot)
    held = maybe_held({0: one.saved()}, keys.reshape(-1))
    assert held[50:].all() and not held[:50].any()


def test_a_full_filter_answers_maybe():
    one = CuckooFilter()
    for mark in range(1, 60):
        one.insert(3, 7)
    assert one.full
    keys = np.random.default_rng(2).integers(0, 256, (500, 16), np.uint8).reshape(-1)
    assert maybe_held({0: one.saved()}, keys)[places(keys)[0] == 0].all()

"""Secrets are told from look-alikes. All keys here are made up for the test."""

import random

from pyspark.sql import Observation, functions as F

from recordflow.llm.secrets import find_candidates, find_secrets, judge_findings, label_clear_cases, redact_secrets


def invented():
    pick = random.Random(8)
    key = lambda: "".join(pick.choice("0123456789abcdef") for _ in range(40))
    rows, secrets = [], {}
    for i in range(120):
        secrets[i] = key()
        rows.append((i, f'some words then token = "{secrets[i]}" and more', "src1"))
        rows.append((1000 + i, f"call {pick.randrange(10**15, 10**16)} or see www{i}.mail{i}.example.com today", "src2"))
    return rows, secrets


def test_secrets_are_found_and_hidden(spark):
    rows, secrets = invented()
    # score clashes with a column of the findings.
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, source string, score int")
    found = find_secrets(docs).collect()
    assert {row.doc_id: row.value for row in found if row.is_secret} == secrets
    assert any(not row.is_secret for row in found)
    hidden = {row.doc_id: row.text for row in redact_secrets(docs).collect()}
    assert hidden == {i: text.replace(secrets.get(i, "none"), "[SECRET]") for i, text, _ in rows}


def test_odd_texts_and_empty_table(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", "a"), (None, "word " * 50_000, "a")], "doc_id long, text string, source string")
    assert find_secrets(docs).count() == 0
    assert redact_secrets(docs).count() == 3
    assert redact_secrets(docs.limit(0)).count() == 0


def test_rare_secrets_are_learned_from_and_copies_count_once(spark):
    rows, secrets = invented()
    rows += [(5000 + i, "see www1.mail1.example.com today", "src2") for i in range(300)]
    findings = find_candidates(spark.createDataFrame(rows, "doc_id long, text string, source string")).checkpoint()
    clear = label_clear_cases(findings)
    few = clear.where("label = 0 OR doc_id < 20")
    found = judge_findings(findings, few, max_labelled=30).where("is_secret").collect()
    assert {row.doc_id for row in found} == set(secrets)


def test_without_clear_secrets_harmless_findings_stay(spark):
    rows = [row for row in invented()[0] if row[0] >= 1000]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert find_secrets(docs).count() == 240
    assert {row.doc_id: row.text for row in redact_secrets(docs).collect()} == {i: text for i, text, _ in rows}


def test_every_secret_of_a_word_is_found(spark):
    rows, secrets = invented()
    a, b, c = (secrets[i][::-1] for i in range(3))
    dense = [
        f'{{"id":7,"token":"{a}","host":"www1.mail1.example.com","password":"{b}"}}',
        f'tokens=["{a}","{b}","{c}"]',
        f"https://example.com/?page=2&token:{a}&secret:{b}",
    ]
    docs = spark.createDataFrame([*rows, *((9000 + i, text, "src1") for i, text in enumerate(dense))], "doc_id long, text string, source string")
    found = find_secrets(docs).where("doc_id >= 9000 AND is_secret").orderBy("doc_id", "position", "place").collect()
    assert [(row.doc_id, row.value) for row in found] == [(9000, a), (9000, b), (9001, a), (9001, b), (9001, c), (9002, a), (9002, b)]


def test_unquoted_assignments(spark):
    rows, _ = invented()
    pick = random.Random(9)
    signs = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    part = lambda n: "".join(pick.choice(signs) for _ in range(n)) + "7"
    keys = [f"{part(20)}/{part(18)}+{part(8)}==", f"{part(30)}.{part(40)}.{part(30)}", part(40), part(40)]
    texts = [f"export AWS_SECRET_ACCESS_KEY={keys[0]}", f"AUTH_TOKEN={keys[1]}", f"S3_STORE_2_SECRET_KEY={keys[2]}", f"https://example.com/?page=2&token={keys[3]}&lang=en"]
    docs = spark.createDataFrame([*rows, *((9000 + i, text, "src1") for i, text in enumerate(texts))], "doc_id long, text string, source string")
    clear = label_clear_cases(find_candidates(docs)).where("doc_id >= 9000 AND label = 1").collect()
    assert {row.doc_id: row.value for row in clear} == {9000 + i: key for i, key in enumerate(keys)}
    hidden = {row.doc_id: row.text for row in redact_secrets(docs).where("doc_id >= 9000").collect()}
    assert hidden == {9000 + i: text.replace(keys[i], "[SECRET]") for i, text in enumerate(texts)}


def test_scan_runs_in_a_session_that_has_observed_something(spark):
    spark.range(3).observe(Observation(), F.count("*").alias("n")).collect()
    rows, secrets = invented()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {row.doc_id for row in find_secrets(docs).where("is_secret").collect()} == set(secrets)

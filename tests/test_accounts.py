"""Erasing, linking, recovering and flattening saved documents, and standard names, checked against plain Python."""

from __future__ import annotations

import json
import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from unicodedata import normalize

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from recordflow.functions.documents import json_leaves, recovered_user
from recordflow.functions.names import WHITE_SPACE
from recordflow.jobs import accounts, documents, users
from recordflow.operators.fuzzy import closest_texts
from recordflow.schemas import SAVED_DOCUMENT
from recordflow.workspace import fresh_path
from tests import brute_force
from tests.conftest import data_dir


def stored(folder: str, table: str = "member_docs") -> list[dict]:
    return pq.read_table(f"{data_dir(folder)}/{table}.parquet").to_pylist()


def email(body: str) -> str | None:
    return brute_force.text_name(body, "email")


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_erasure_removes_whole_documents_and_keeps_the_rest(spark, scratch, folder):
    listed = {r["email"] for r in stored(folder, "member_export")} - {None}
    rows = stored(folder)
    gone = {r["doc_id"] for r in rows if email(r["body"]) in listed}
    want = Counter(tuple(r.values()) for r in rows if r["doc_id"] not in gone)
    assert Counter(map(tuple, accounts.erase_listed_users(spark, data_dir(folder), f"{scratch}/out").collect())) == want
    review = spark.read.parquet(f"{scratch}/out/review").collect()
    assert Counter(map(tuple, review)) == Counter({row: n for row, n in want.items() if brute_force.kind(row[3]) != "object"})


def test_an_email_in_one_version_erases_all_versions(spark, scratch):
    # Addresses made up for the test.
    rows = [("a", '{"email": "x@example.org"}'), ("a", '{"email": "other@example.org"}'), ("a", "{"), ("b", '{"email": "X@example.org"}'), ("c", "{")]
    docs = spark.createDataFrame(rows, "doc_id STRING, body STRING").selectExpr("doc_id", "'k' AS coll", "timestamp_ntz'2026-01-01' AS saved_at", "body")
    left = accounts.erase_people(docs, spark.createDataFrame([("x@example.org",)], "email STRING"), f"{scratch}/h", f"{scratch}/r")
    assert sorted(r.doc_id for r in left.collect()) == ["b", "c"]
    assert [r.doc_id for r in spark.read.parquet(f"{scratch}/r").collect()] == ["c"]


def least_linked(emails: dict[str, set[str]]) -> dict[str, str]:
    holders = defaultdict(set)
    for doc, held in emails.items():
        for address in held:
            holders[address].add(doc)
    account = {}
    for doc in sorted(emails):
        open_docs = [] if doc in account else [doc]
        while open_docs:
            at = open_docs.pop()
            if at not in account:
                account[at] = doc
                open_docs += [other for address in emails[at] for other in holders[address]]
    return account


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_accounts_are_the_documents_linked_by_emails(spark, folder):
    emails = defaultdict(set)
    for row in stored(folder):
        emails[row["doc_id"]] |= {email(row["body"])} - {None, ""}
    account = least_linked(emails)
    sizes = Counter(account.values())
    got = sorted(map(tuple, accounts.link_accounts_by_email(spark, data_dir(folder)).collect()))
    assert got == sorted((doc, least, sizes[least]) for doc, least in account.items())


def test_a_long_chain_of_emails_is_one_account(spark):
    rows = [(f"d{at:03d}", f'{{"email": "{address}"}}') for at in range(60) for address in (at, at + 1)]
    got = accounts.link_accounts(spark.createDataFrame([*rows, ("e", '{"email": ""}'), ("f", '{"email": ""}')], "doc_id STRING, body STRING"))
    assert Counter((r.account_id, r.n_docs) for r in got.collect()) == {("d000", 60): 60, ("e", 1): 1, ("f", 1): 1}


def test_many_emails_are_not_broadcast(spark, scratch, monkeypatch):
    # Addresses made up for the test; together they are larger than what may be broadcast.
    made = spark.range(5000).selectExpr("sha1(string(id)) AS doc_id", """concat('{"email": "', sha1(string(id DIV 2)), '@example.org"}') AS body""")
    made.write.parquet(f"{scratch}/docs")
    plans, components = [], accounts.connected_components
    monkeypatch.setattr(accounts, "connected_components", lambda links: plans.append(links._jdf.queryExecution().toString()) or components(links))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        got = accounts.link_accounts(spark.read.parquet(f"{scratch}/docs")).groupBy("n_docs").count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert [tuple(row) for row in got] == [(2, 5000)]
    assert "SortMergeJoin" in plans[0] and "BroadcastHashJoin" not in plans[0]


def recovered_age(body: str) -> int | None:
    try:
        value = json.loads(brute_force.quote_names(body), parse_float=Decimal)
    except ValueError:
        return None
    age = value.get("age") if isinstance(value, dict) else None
    if isinstance(age, dict) and list(age) == ["$numberInt"] and isinstance(age["$numberInt"], str):
        age = age["$numberInt"]
    if isinstance(age, str):
        age = int(age) if re.fullmatch("-?[0-9]+", age) else None
    if age is None or isinstance(age, (bool, dict, list)) or age != int(age) or not -(2**31) <= age < 2**31:
        return None
    return int(age)


def test_ages_are_recovered_only_without_loss(spark):
    ages = {
        "7.0": 7, "7e0": 7, "70E-1": 7, "2147483647.0": 2147483647, "-0.0": 0, '"-7"': -7, '"007"': 7, '{"$numberInt": "7"}': 7,
        '{$numberInt: "6", "$numberInt": "7"}': 7, '"5", age: 8': 8, "7.5": None, "2147483648.0": None, "7.000000000000000000000001": None,
        "1e999": None, '"7 "': None, '"7\\n"': None, '"+7"': None, '"٧"': None, '"7.0"': None, "true": None, "[7]": None,
        '{"$numberInt": 7}': None, '{"$numberInt": "7", "x": 1}': None, '"{$numberInt: \\"7\\"}"': None, "{}": None, '7}, "x": {"age": 8': None,
    }
    bodies = spark.createDataFrame([(f'{{"age": {age}}}', want) for age, want in ages.items()], "body STRING, want INT")
    got = bodies.select("body", "want", recovered_user("body")["age"].alias("got")).collect()
    assert {r.body: r.got for r in got} == {r.body: r.want for r in got}


def leaves(value, path=""):
    if value and isinstance(value, (dict, list)):
        for name, child in value.items() if isinstance(value, dict) else enumerate(value):
            yield from leaves(child, f"{path}/{str(name).replace('~', '~0').replace('/', '~1')}")
    elif isinstance(value, bool) or value is None:
        yield path, "null" if value is None else "boolean", None if value is None else str(value).lower(), None
    elif isinstance(value, (int, float)):
        yield path, "number", None, float(value)
    else:
        yield path, {str: "string", dict: "object", list: "array"}[type(value)], value if isinstance(value, str) else None, None


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_flattened_documents(spark, folder):
    want = Counter()
    for row in stored(folder):
        ok, value = brute_force.strict(row["body"])
        if ok and value and isinstance(value, dict):
            want.update((row["doc_id"], row["coll"], row["saved_at"], *leaf) for leaf in leaves(value))
    assert Counter(map(tuple, documents.flatten_documents(spark, data_dir(folder)).collect())) == want


def test_leaves_of_odd_objects():
    assert json_leaves("{}") == []
    got = json_leaves('{"a/b~": [[], {"": "\\ud800"}], "n": 123456789012345678901234567890}')
    assert sorted(got) == [("/a~1b~0/0", "array", None, None), ("/a~1b~0/1/", "string", "?", None), ("/n", "number", None, 123456789012345678901234567890.0)]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_names_get_their_most_frequent_spelling(spark, folder):
    space = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f")
    same = lambda name: normalize("NFD", normalize("NFD", name).casefold())
    spellings = defaultdict(Counter)
    rows = stored(folder, "member_rows")
    for row in rows:
        if row["name"] is not None:
            spellings[same(row["name"].strip(space))][row["name"].strip(space)] += 1
    best = {key: min(counts, key=lambda name: (-counts[name], name)) for key, counts in spellings.items()}
    want = Counter((r["name"], r["age"], r["name"] if r["name"] is None else best[same(r["name"].strip(space))]) for r in rows)
    assert Counter(map(tuple, users.standardize_user_names(spark, data_dir(folder)).collect())) == want


def test_names_match_across_case_and_composition_but_not_accents(spark):
    names = ["\u00c9va", "e\u0301va ", "e\u0301VA", "e\u0301va", "Eva", "STRASSE", "stra\u00dfe", "stra\u00dfe", "\u2003 ", None]
    got = users.standardize_names(spark.createDataFrame([(name,) for name in names], "name STRING"))
    standard = {r.name: r.std_name for r in got.collect()}
    assert standard == dict(zip(names, ["e\u0301va"] * 4 + ["Eva"] + ["stra\u00dfe"] * 3 + ["", None], strict=True))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_shared_email_periods(spark, folder):
    versions = defaultdict(dict)
    for row in stored(folder):
        at = versions[row["doc_id"]]
        at[row["saved_at"]] = max(at.get(row["saved_at"], ""), row["body"])
    holders = defaultdict(list)
    for doc, at in versions.items():
        times = sorted(at)
        open_email, since = None, None
        for time in times:
            held = email(at[time]) or None
            if held != open_email:
                if open_email:
                    holders[open_email].append((doc, since, time))
                open_email, since = held, time
        if open_email:
            holders[open_email].append((doc, since, None))
    want, never = set(), max(r["saved_at"] for r in stored(folder)) + timedelta(days=1)
    for address, periods in holders.items():
        for a, from_a, to_a in periods:
            for b, from_b, to_b in periods:
                start, end = max(from_a, from_b), min(to_a or never, to_b or never)
                if a < b and start < end:
                    want.add((address, a, b, start, None if end == never else end))
    found = accounts.shared_email_periods(spark, data_dir(folder)).collect()
    assert len(found) == len(want) and {tuple(row) for row in found} == want


def test_each_body_is_parsed_once_for_email_periods(spark, monkeypatch):
    # Documents made up for the test.
    rows = [(f"d{i % 7}", "crm.members", datetime(2026, 1, 1 + i), f'{{"email": "e{i % 2}"}}') for i in range(20)]
    parsed, parse = spark.sparkContext.accumulator(0), accounts.with_parsed

    @F.udf("string")
    def counted(body):
        parsed.add(1)
        return body

    monkeypatch.setattr(accounts, "with_parsed", lambda docs: parse(docs.withColumn("body", counted("body"))))
    found = accounts.email_periods(spark.createDataFrame(rows, SAVED_DOCUMENT)).collect()
    assert len(found) == 20 and parsed.value == 20


def test_documents_with_few_saves_are_moved_once_for_email_periods(spark):
    # Documents made up for the test: one is saved very often, the others twice; some rows come twice or have no id.
    busy = [("busy", datetime(2026, 1, 1) + timedelta(hours=h), f'{{"email": "b{h // 100}"}}') for h in range(2000)]
    few = [(f"d{i}", datetime(2026, 1, day), f'{{"email": "e{i}"}}') for i in range(1000) for day in (1, 2, 2)]
    rows = [(doc, "crm.members", at, body) for doc, at, body in [*busy, *few, (None, datetime(2026, 1, 1), '{"email": "e1"}')]]
    found = accounts.email_periods(spark.createDataFrame(rows, SAVED_DOCUMENT))
    # The first branch of the plan's union holds the documents with few saves.
    few_saves = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if line.startswith("   :")]
    assert sum("Exchange" in line for line in few_saves) == 1 and any("body" in line for line in few_saves)
    want = [(f"e{i}", f"d{i}", datetime(2026, 1, 1), None) for i in range(1000)]
    hours = lambda h: datetime(2026, 1, 1) + timedelta(hours=h)
    want += [(f"b{n}", "busy", hours(100 * n), hours(100 * n + 100) if n < 19 else None) for n in range(20)]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))


def test_emails_of_one_document_are_not_compared(spark, monkeypatch):
    start = datetime(2026, 1, 1)
    periods = [(f"e{i}", f"d{i}", start, None) for i in range(50)] + [("own", "a", start + timedelta(days=2 * i), start + timedelta(days=2 * i + 1)) for i in range(50)]
    periods += [("both", "a", start, None), ("both", "b", start + timedelta(days=1), None)]
    stored = []
    monkeypatch.setattr(accounts, "fresh_path", lambda *given: stored.append(fresh_path(*given)) or stored[-1])
    found = accounts.shared_periods(spark.createDataFrame(periods, "email STRING, doc_id STRING, held_from TIMESTAMP_NTZ, held_to TIMESTAMP_NTZ"))
    assert list(map(tuple, found.collect())) == [("both", "a", "b", start + timedelta(days=1), None)]
    assert spark.read.parquet(stored[0]).count() == 2


def test_pseudonyms(spark, scratch):
    rows = [row for row in stored("odd")]
    docs = spark.read.parquet(f"{data_dir('odd')}/member_docs.parquet")
    found = accounts.pseudonymize(docs, b"made up for the test", f"{scratch}/q1").collect()
    readable = [row for row in rows if brute_force.kind(row["body"]) == "object"]
    held = Counter((row["coll"], row["saved_at"]) for row in readable)
    assert Counter((row.coll, row.saved_at) for row in found) == held
    assert spark.read.parquet(f"{scratch}/q1").count() == len(rows) - len(readable)
    assert len({row.doc_token for row in found}) == len({row["doc_id"] for row in readable})
    names = [brute_force.text_name(row["body"], "name") for row in readable]
    assert len({row.name_token for row in found} - {None}) == len(set(names) - {None})
    assert sum(row.name_token is None for row in found) == names.count(None)
    assert {len(row.doc_token) for row in found} == {64}
    other = accounts.pseudonymize(docs, b"another one", f"{scratch}/q2").select("doc_token").distinct().collect()
    assert not {row.doc_token for row in found} & {row.doc_token for row in other}


def edits(a: str, b: str) -> int:
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        now = [i]
        for j, y in enumerate(b, 1):
            now.append(min(last[j] + 1, now[-1] + 1, last[j - 1] + (x != y)))
        last = now
    return last[-1]


def closest(typed: str, names: set[str]) -> set[tuple[str, int]]:
    """Skips names that can't be near by length and letters alone, and very long ones that differ at both ends."""
    bag, near = Counter(typed), {}
    for name in names:
        if abs(len(name) - len(typed)) <= 2 and (len(name) > 200 or sum(((other := Counter(name)) - bag).values()) <= 2 and sum((bag - other).values()) <= 2):
            if name[:1] == typed[:1] or name[-1:] == typed[-1:] or len(name) < 200:
                near[name] = edits(typed, name)
    least = min(near.values(), default=3)
    return {(name, n) for name, n in near.items() if n == least <= 2}


def test_closest_texts_equal_brute_force(spark):
    pick = random.Random(2)
    text = lambda: "".join(pick.choice("abé漢😀") for _ in range(pick.randrange(0, 9)))
    names, typed = {text() for _ in range(150)}, {text() for _ in range(80)}
    as_table = lambda texts: spark.createDataFrame([(t,) for t in [*texts, None]], "name STRING")
    found = closest_texts(as_table(typed), as_table(names), "name").collect()
    assert sorted(map(tuple, found)) == sorted((t, *answer) for t in typed for answer in closest(t, names))


def test_search_keys_are_not_broadcast(spark, scratch):
    spark.range(100).selectExpr("'name ' || id AS name").write.parquet(scratch + "/names")
    names = spark.read.parquet(scratch + "/names")
    assert "Broadcast" not in closest_texts(names, names, "name")._jdf.queryExecution().executedPlan().toString()


def test_misspelt_names_lead_to_stored_ones(spark):
    common = lambda name: normalize("NFC", name.strip(WHITE_SPACE).casefold())
    counts = Counter(common(row["name"]) for row in stored("sf0.001", "member_rows") if row["name"] is not None)
    want = {(row["search_id"], name, n, counts[name]) for row in stored("sf0.001", "name_searches") if row["typed"] is not None for name, n in closest(common(row["typed"]), set(counts))}
    assert {tuple(row) for row in users.find_members_by_misspelt_name(spark, data_dir("sf0.001")).collect()} == want

"""Fingerprints and groups against brute force, on invented texts."""

import random
import re

import numpy as np
import xxhash

from recordflow.operators.components import connected_components
from recordflow.llm.near_duplicates import fingerprint_links, keep_one_of_each, near_duplicate_groups, neighbour_labels


def components(items, linked):
    label = {i: i for i in items}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def fingerprint(text):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_groups_match_brute_force(spark):
    pick = random.Random(3)
    texts = [None, "", " \n", "One", "one", "É two three", "a b c d", "A  b\tc\nd"]
    for _ in range(12):
        words = [f"w{pick.randrange(500)}" for _ in range(300)]
        for _ in range(5):
            texts.append(" ".join(words))
            words = list(words)
            words[pick.randrange(300)] = "changed"
    docs = [(i * 3 % 97, text, 1) for i, text in enumerate(texts)]
    prints = {doc_id: fingerprint(text) for doc_id, text, _ in docs}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    # fingerprint clashes with a column that the operator adds.
    frame = spark.createDataFrame(docs, "doc_id long, text string, fingerprint int")
    found = near_duplicate_groups(frame).collect()
    assert {row.doc_id: row.fingerprint % (1 << 64) for row in found} == prints
    expected = components(prints, linked)
    assert {row.doc_id: row.component_id for row in found} == expected
    assert {row.doc_id for row in keep_one_of_each(frame).collect()} == set(expected.values())


def near_prints(seed, centres, copies, flips):
    pick = random.Random(seed)
    found = set()
    for _ in range(centres):
        centre = pick.getrandbits(64)
        for _ in range(copies):
            found.add(centre)
            for _ in range(pick.randrange(flips + 1)):
                centre ^= 1 << pick.randrange(64)
    return sorted(found)


def test_trees_find_every_component():
    prints = near_prints(1, 60, 25, 7)
    linked = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4]
    expected = components(range(len(prints)), linked)
    labels = neighbour_labels(np.array(prints, np.uint64), np.zeros(len(prints), np.int64), 4)
    assert labels.tolist() == [expected[i] for i in range(len(prints))]


def test_shards_and_tiles_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr("recordflow.llm.near_duplicates.TILE", 20)
    prints = near_prints(2, 8, 120, 5)
    linked = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4]
    expected = components(range(len(prints)), linked)
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    links = fingerprint_links(spark.createDataFrame(rows, "first long, fingerprint long"), 4)
    found = {row.item: row.component for row in connected_components(links).collect()}
    assert [found.get(i, i) for i in range(len(prints))] == [expected[i] for i in range(len(prints))]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 100 + i) for i in range(40)] + [(200, 201), (201, 200), (None, 3)]
    found = {row.item: row.component for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {100 + i: 100 for i in range(40)} | {200: 200, 201: 200}


def test_missing_ids_and_empty_table(spark):
    frame = spark.createDataFrame([(None, "same text here"), (4, "same text here"), (None, "alone")], "doc_id long, text string")
    found = sorted(near_duplicate_groups(frame).select("doc_id", "component_id").collect(), key=str)
    assert [tuple(row) for row in found] == [(4, 4), (None, 4), (None, None)]
    assert keep_one_of_each(frame).count() == 3
    assert near_duplicate_groups(frame.limit(0)).count() == 0

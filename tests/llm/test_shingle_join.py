"""Components against a comparison of all pairs, on invented texts."""

import random
import re

from recordflow.llm import shingle_join
from recordflow.llm.shingle_join import similar_documents, similar_stored_documents


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(docs):
    sets = {doc_id: shingles(text) for doc_id, text in docs}
    label = {doc_id: doc_id for doc_id in sets}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if label[a] != label[b] and min(len(sets[a]), len(sets[b])) * 5 >= max(len(sets[a]), len(sets[b]), 1) * 4:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    low, high = sorted((label[a], label[b]))
                    label = {k: low if v == high else v for k, v in label.items()}
    return sorted((doc_id, len(sets[doc_id]), label[doc_id]) for doc_id in ids)


def invented():
    pick = random.Random(12)
    words = lambda n: [f"w{pick.randrange(4000)}" for _ in range(n)]
    docs, shared = [], words(60)
    for base in (words(n) for n in (3, 8, 12, 40, 150, 400)):
        for _ in range(40):
            copy = list(base)
            for _ in range(pick.randrange(0, 1 + len(base) // 20)):
                copy[pick.randrange(len(copy))] = f"x{pick.randrange(10**6)}"
            docs.append(copy[: len(copy) - pick.randrange(0, 1 + len(copy) // 12)])
    docs += [shared + words(pick.randrange(5, 60)) for _ in range(150)]
    docs += [words(pick.randrange(1, 80)) for _ in range(150)]
    texts = [" ".join(doc) for doc in docs] + [None, "", " \t\n", "One two", "one\nTWO", "É x", "é x", "same " * 50_000, "same " * 7]
    pick.shuffle(texts)
    return [(10 + i, text) for i, text in enumerate(texts)]


def test_components_equal_all_pairs(spark, monkeypatch):
    docs = invented()
    # label and n clash with columns that the join works with.
    table = spark.createDataFrame([(*doc, 1, "x") for doc in docs], "doc_id long, text string, label int, n string")
    assert sorted(map(tuple, similar_documents(table).collect())) == expected(docs)
    monkeypatch.setattr(shingle_join, "TILE", 2_000)
    assert sorted(map(tuple, similar_documents(table).collect())) == expected(docs)
    assert similar_documents(table.limit(0)).count() == 0


def test_rows_without_or_with_equal_ids(spark):
    rows = [(5, "a b c"), (5, "a b c"), (None, "A B C"), (None, "other words"), (None, None)]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=repr) == sorted([(5, 1, 5), (5, 1, 5), (None, 1, 5), (None, 1, None), (None, 0, None)], key=repr)


def test_stored_documents(spark, odd_dir):
    docs = [tuple(row) for row in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, similar_stored_documents(spark, odd_dir).collect())) == expected(docs)

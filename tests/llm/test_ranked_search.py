"""Search results against scores of every document for every query, on invented texts."""

import math
import random
import re
from collections import Counter

from recordflow.llm import ranked_search
from recordflow.llm.ranked_search import benchmark_matches, search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, queries, k=10):
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    n_docs, total = len(held), sum(sum(counts.values()) for _, counts in held)
    held_by = Counter(term for _, counts in held for term in counts)
    rows = []
    for item_id, text in set(queries):
        scores = []
        for doc_id, counts in held:
            m = 100 - 75 + 75 * sum(counts.values()) * n_docs // total
            score = 0
            for term in terms(text):
                if tf := counts.get(term):
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by[term] + 1))) * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1) if score < 0]
    return sorted(rows, key=repr)


def test_matches_equal_full_scores(spark, monkeypatch):
    pick = random.Random(6)
    words = [f"w{int(pick.paretovariate(0.7)) % 300}" for _ in range(3000)] + ["Éa", "éA", "x-y", "İ", "漢字", "don't"]
    text = lambda n: " ".join(pick.choice(words) for _ in range(n))
    docs = [(i, text(pick.randrange(1, 60))) for i in range(1200)] + [(2000 + i, "same words here") for i in range(30)]
    docs += [(3000, None), (3001, ""), (3002, "?!"), (3003, "w1 " * 40_000)]
    queries = [(i, text(pick.randrange(1, 30))) for i in range(40)] + [(50, "same same here"), (51, None), (52, "!"), (53, "unheardof"), (50, "same same here"), (50, "w7")]
    # score clashes with a column of the result.
    table = spark.createDataFrame([(*doc, 1) for doc in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    for block_terms, chunk in [(200_000, 4_000_000), (150, 2_000)]:
        monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block_terms)
        monkeypatch.setattr(ranked_search, "CHUNK", chunk)
        assert sorted(map(tuple, search_documents(table, asked).collect()), key=repr) == expected(docs, queries)
    assert search_documents(table.limit(0), asked).count() == search_documents(table, asked.limit(0)).count() == 0


def test_stored_benchmark_items(spark, odd_dir):
    docs, queries = ([tuple(row) for row in spark.read.parquet(f"{odd_dir}/{name}.parquet").select(key, "text").collect()] for name, key in [("documents", "doc_id"), ("benchmark", "item_id")])
    assert sorted(map(tuple, benchmark_matches(spark, odd_dir).collect()), key=repr) == expected(docs, queries)

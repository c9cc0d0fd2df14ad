"""Best matches against brute force, with ties, odd vectors and several query blocks, on invented vectors."""

import math
import random

from recordflow.llm.top_scores import best_matches, whole_vectors


def expected(vectors, queries, k):
    found = []
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        found += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(found)


def test_matches_equal_brute_force(spark):
    pick = random.Random(4)
    rows = [(i, [pick.uniform(-1, 1) for _ in range(6)]) for i in range(90)]
    rows += [(100 + i, rows[0][1]) for i in range(30)]
    odd = [(200, None), (201, [None, 1.0]), (202, [math.nan] * 6), (203, [math.inf] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    vectors = whole_vectors(table)
    held = {row.id: [int(x) for x in row.vector] for row in vectors.collect()}
    assert sorted(held) == [i for i, _ in rows]
    queries = [i for i in held if i % 10 == 0]
    found = best_matches(vectors, vectors.where("id % 10 = 0"), 5, block=7)
    assert sorted(tuple(row) for row in found.collect()) == expected(held, queries, 5)


def test_fewer_candidates_than_asked_for_and_large_numbers(spark):
    rows = [(1, [3e8, 1.0]), (2, [3e8, -1.0]), (3, [-3e8, 0.0])]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>")
    found = best_matches(vectors, vectors, 5).collect()
    assert sorted(tuple(row) for row in found) == expected({i: [int(x) for x in v] for i, v in rows}, [1, 2, 3], 5)
    assert best_matches(vectors, vectors.limit(0), 5).count() == 0


def test_scores_near_the_64_bit_limit_over_several_blocks(spark):
    pick = random.Random(5)
    rows = [(i, [pick.choice([-1e6, 1e6]) for _ in range(64)]) for i in range(20)] + [(20, [1e6] * 64), (21, [1e6] * 64), (22, [-1e6] * 64)]
    # score clashes with a column of the result.
    vectors = whole_vectors(spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<double>, score int"))
    held = {row.id: [int(x) for x in row.vector] for row in vectors.collect()}
    found = best_matches(vectors, vectors, 5, block=4).collect()
    assert sorted(tuple(row) for row in found) == expected(held, list(held), 5)

"""Shards have equal sizes and the mixture of the whole, on invented rows."""

from collections import Counter

from recordflow.llm.shards import interleave


def test_every_shard_matches_the_mixture(spark):
    sources = ["big"] * 700 + ["mid"] * 200 + [None] * 60 + [f"one{i}" for i in range(43)]
    # slot clashes with a column of the result.
    rows = spark.createDataFrame([(i, source, "x") for i, source in enumerate(sources)], "doc_id long, source string, slot string")
    found = interleave(rows, 8).collect()
    assert sorted(row.doc_id for row in found) == list(range(len(sources)))
    sizes = Counter(row.shard for row in found)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(row.slot for row in found if row.shard == shard) == list(range(size))
    for source, count in (("big", 700), ("mid", 200), (None, 60)):
        held = Counter(row.shard for row in found if row.source == source)
        assert all(abs(held[shard] - count / 8) <= 6 for shard in range(8))
    ones = Counter(row.shard for row in found if row.source and row.source.startswith("one"))
    assert max(ones.values()) < 15


def test_repeated_and_missing_keys_and_empty_table(spark):
    rows = spark.createDataFrame([(1, "a")] * 5 + [(None, "a")] * 4, "doc_id long, source string")
    found = interleave(rows, 2).collect()
    assert sorted((row.shard, row.slot) for row in found) == [(0, k) for k in range(5)] + [(1, k) for k in range(4)]
    assert interleave(rows.limit(0), 2).count() == 0

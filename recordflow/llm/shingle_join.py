"""Documents that share most of their word shingles, found by trees over counted groups.

A document's distinct shingles are hashed into groups, and the sizes of its groups make it
a point. Two documents share at most the sum of the smaller coordinates, so an R-tree over
points, whose nodes know the largest coordinates and the smallest set below them, leaves
few pairs whose sets must be compared.

No tree holds the whole corpus. Two similar sets, each read from its rarest shingles on,
have one in common near the start; documents therefore meet in a shard for each of their
first shingles, and each shard has its tree. A first pass over one shard per document joins
most copies. The second takes every shard that still holds documents not yet connected, and
compares only these. There the trees first tell who may have a partner at all, so that few
whole sets have to move.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from recordflow.llm.near_duplicates import merged, whole_groups
from recordflow.llm.text import LOWER, binary_column, encoded, joined_bytes, text_slices, word_bounds
from recordflow.operators.components import connected_components
from recordflow.sources.tables import read_table
from recordflow.workspace import fresh_path

#: Least number of groups that shingles are counted in, the coordinates of a point.
GROUPS = 64
#: Entries of a tree's node, and points that search a tree together.
FAN = 16
ASKED = 64
#: Coordinates that are compared at once.
COMPARED = 1 << 18
#: A shard with more shingles is cut into tiles.
TILE = 2_000_000
#: Bytes of texts or sets that a task works on at once.
SLICE = 1 << 19
#: Most rows of ids or other numbers that are sent to every task instead of being shuffled.
SENT = 1_000_000

#: One odd multiplier for each word of a shingle; two of them also mix the sum.
MULTIPLIERS = np.random.default_rng(23).integers(1 << 62, 1 << 63, 5, np.uint64) * np.uint64(2) + np.uint64(1)
#: Shingles are counted by their highest 16 bits; the others tell them apart within such a range.
RANGE, REST = np.uint64(48), np.uint64((1 << 48) - 1)


def shingles_of(texts: pa.LargeBinaryArray) -> Iterator[np.ndarray]:
    """The distinct hashes of each text's five-word shingles, sorted; a text of fewer words has one, without words none."""
    data, offsets = joined_bytes(texts)
    data = LOWER[data]
    inside, starts, ends = word_bounds(data)
    codes, words = encoded(data[inside], ends - starts)
    hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in words.to_pylist()], np.uint64)[codes] if len(codes) else np.zeros(0, np.uint64)
    first = np.searchsorted(starts, offsets)
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(hashes))
    sums, padded = np.zeros(len(hashes), np.uint64), np.concatenate((hashes, np.zeros(len(MULTIPLIERS), np.uint64)))
    for k, multiplier in enumerate(MULTIPLIERS):
        sums += np.where(left > k, padded[k : k + len(hashes)] * multiplier, np.uint64(0))
    for multiplier in MULTIPLIERS[:2]:
        sums = (sums ^ sums >> np.uint64(32)) * multiplier
    sums ^= sums >> np.uint64(32)
    for a, b in zip(first[:-1], first[1:], strict=True):
        yield np.unique(sums[a : max(b - len(MULTIPLIERS) + 1, min(a + 1, b))])


def with_shingles(docs: DataFrame) -> DataFrame:
    """For each document ``id`` the number ``n`` of its shingles, their hashes and a ``digest`` of them, null for none."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = list(shingles_of(binary_column(batch, "text")))
            held = [s.tobytes() for s in sets]
            columns = [pa.array([len(s) for s in sets], pa.int64()), pa.array([xxhash.xxh3_128_digest(h) if h else None for h in held], pa.binary()), pa.array(held, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], names=["id", "n", "digest", "shingles"])

    return docs.mapInArrow(hashed, f"id {dict(docs.dtypes)['id']}, n long, digest binary, shingles binary")


def slices(batches: Iterable[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    """Cut batches to a size that a task can work on; workers live on, so what a task no longer needs is given back."""
    yield from text_slices(batches, name, SLICE)
    pa.default_memory_pool().release_unused()


def sets_in(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """The hashes that each value of a binary column holds."""
    return [np.frombuffer(value, np.uint64) for value in column.to_pylist()]


def rank_ranges(sets: DataFrame) -> np.ndarray:
    """The place of each of the 65,536 ranges of hashes when ordered by how many shingles of the corpus fall into it."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in slices(batches, "shingles"):
            hashes = np.concatenate([*sets_in(batch.column("shingles")), np.zeros(0, np.uint64)])
            total += np.bincount((hashes >> RANGE).astype(np.int64), minlength=1 << 16)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(1 << 16)), pa.array(total)], names=["range", "n"])

    found = sets.select("shingles").mapInArrow(counted, "range long, n long").groupBy("range").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << 16, np.int64)
    counts[found.column("range").to_numpy()] = found.column("n").to_numpy()
    ranks = np.empty(1 << 16, np.uint64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(1 << 16, dtype=np.uint64)
    return ranks


def first_shingles(sets: DataFrame, ranks: np.ndarray, percent: int, most: int | None = None) -> DataFrame:
    """Each document's ``shards``: so many of its shingles, rare ranges first, that any similar document shares one of them.

    Similar sets have at least ``percent`` of the larger one in common, so not all of a
    set's first shingles can be missing from the other. ``most`` cuts the list short.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "shingles"):
            shards = []
            for hashes in sets_in(batch.column("shingles")):
                ranked = np.sort(ranks[hashes >> RANGE] << RANGE | hashes & REST)
                shards.append(ranked[: len(ranked) - -(-percent * len(ranked) // 100) + 1][:most].view(np.int64))
            offsets = np.concatenate(([0], np.cumsum([len(s) for s in shards]))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*shards, np.zeros(0, np.int64)])))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n"), lists], names=["id", "n", "shards"])

    return sets.where("n > 0").select("id", "n", "shingles").mapInArrow(cut, f"id {dict(sets.dtypes)['id']}, n long, shards array<long>")


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """How many hashes two sorted sets share."""
    a, b = (a, b) if len(a) < len(b) else (b, a)
    return int(np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a))


def group_tree(points: np.ndarray, sizes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Levels of an R-tree, from the points up: each node's largest coordinates and smallest set size."""
    levels = [(points, sizes)]
    while len(sizes) > FAN:
        starts = np.arange(0, len(sizes), FAN)
        points, sizes = np.maximum.reduceat(points, starts), np.minimum.reduceat(sizes, starts)
        levels.append((points, sizes))
    return levels


def possible_partners(levels: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, start: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Search the tree for the points from ``start`` on, ``ASKED`` of them: later points that may be similar, likely ones first.

    Each pair is met once, from its first point; points with equal ``labels`` aren't compared.
    """
    uniform, low, high = [], labels, labels
    for _ in levels:
        uniform.append(np.where(low == high, low, -1))
        starts = np.arange(0, len(low), FAN)
        low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
    points, sizes = levels[0]
    asked, top = np.arange(start, min(start + ASKED, len(sizes))), len(levels[-1][1])
    asked, node = np.repeat(asked, top), np.tile(np.arange(top), len(asked))
    for height in range(len(levels) - 1, -1, -1):
        open_ = ((node + 1) * FAN**height - 1 > asked) & (uniform[height][node] != labels[asked])
        asked, node = asked[open_], node[open_]
        largest, smallest = levels[height]
        step = max(1, COMPARED // points.shape[1])
        shared = np.concatenate([np.minimum(points[asked[i : i + step]], largest[node[i : i + step]]).sum(axis=1) for i in range(0, len(asked), step)] or [asked])
        near = shared * (100 + percent) >= percent * (sizes[asked] + smallest[node])
        asked, node, shared = asked[near], node[near], shared[near]
        if height:
            asked, node = np.repeat(asked, FAN), (node[:, None] * FAN + np.arange(FAN)).ravel()
            inside = node < len(levels[height - 1][1])
            asked, node = asked[inside], node[inside]
    likely_first = np.lexsort((-shared, asked))
    return asked[likely_first], node[likely_first]


def groups_for(size: float) -> int:
    """How many groups tell sets of this size apart: a power of two, and one for every few shingles of a large set."""
    return max(GROUPS, 1 << (int(size) // 8).bit_length())


def point_of(hashes: np.ndarray, groups: int) -> np.ndarray:
    """How many shingles of a set fall into each group."""
    return np.bincount((hashes & np.uint64(groups - 1)).astype(np.int64), minlength=groups).astype(np.int32)


def packed(point: np.ndarray) -> bytes:
    """A point in as few bytes for each coordinate as its largest one needs; their number comes first."""
    small = point.astype(np.min_scalar_type(point.max()))
    return bytes([small.itemsize]) + small.tobytes()


def unpacked(point: bytes) -> np.ndarray:
    return np.frombuffer(point, f"u{point[0]}", offset=1).astype(np.int32)


def possible_links(points: np.ndarray, labels: np.ndarray, percent: int) -> np.ndarray:
    """For each point another one that it is connected to by pairs that may be similar, judged by points alone."""
    sizes = points.sum(axis=1)
    order = np.lexsort((sizes, labels))
    levels, labels, linked = group_tree(points[order], sizes[order]), labels[order], np.arange(len(sizes))
    for start in range(0, len(sizes), ASKED):
        linked = merged(linked, *possible_partners(levels, labels, start, percent))
    found = np.empty(len(sizes), np.int64)
    found[order] = order[linked]
    return found


def similar_links(sets: list[np.ndarray], labels: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between similar sets, enough to connect all of them; sets with equal ``labels`` are connected already."""
    sizes = np.array([len(s) for s in sets], np.int64)
    order = np.lexsort((sizes, labels))
    sizes, labels, sets = sizes[order], labels[order], [sets[i] for i in order]
    groups, links = groups_for(sizes.mean()), []
    levels = group_tree(np.stack([point_of(s, groups) for s in sets]), sizes)
    for start in range(0, len(sets), ASKED):
        asked, node = possible_partners(levels, labels, start, percent)
        while len(asked):
            _, turn = np.unique(asked, return_index=True)
            for a, b in zip(asked[turn].tolist(), node[turn].tolist(), strict=True):
                if labels[a] != labels[b] and overlap(sets[a], sets[b]) * (100 + percent) >= percent * (sizes[a] + sizes[b]):
                    links.append((int(order[a]), int(order[b])))
                    labels[labels == labels[b]] = labels[a]
            asked, node = np.delete(asked, turn), np.delete(node, turn)
            apart = labels[asked] != labels[node]
            asked, node = asked[apart], node[apart]
    return links


def whole_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The groups of sorted batches that have two documents or more, with labels numbered from 0."""
    for table in whole_groups(batches, "group", least=1):
        groups = table.column("group").to_numpy()
        labels = pa.array(np.unique(table.column("label").to_numpy(), return_inverse=True)[1])
        table = table.append_column("number", labels)
        edges = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(groups)]
        for a, b in zip(edges, edges[1:]):
            if b - a > 1:
                yield table.slice(a, b - a)
    pa.default_memory_pool().release_unused()


def if_small(keys: DataFrame) -> DataFrame:
    """Send ``keys``, a checkpointed table of numbers, to every task if it has at most ``SENT`` rows; larger ones are shuffled."""
    return F.broadcast(keys) if keys.count() <= SENT else keys


def group_possible_partners(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Gather all members that may be similar, directly or through others, in one ``shard``, so that each has to move only once."""
    ids = members.select("id").distinct().checkpoint()

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "shingles"):
            points = [packed(point_of(s, groups_for(len(s)))) for s in sets_in(batch.column("shingles"))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(points, pa.binary())], names=["id", "point"])

    def linked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_shards(batches):
            points = [unpacked(point) for point in table.column("point").to_pylist()]
            # Groups are powers of two, so a point folds into one with fewer groups.
            points = np.stack([point.reshape(-1, min(map(len, points))).sum(axis=0) for point in points])
            other, ids = possible_links(points, table.column("number").to_numpy(), percent), table.column("id").combine_chunks()
            own = np.flatnonzero(other != np.arange(len(other)))
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(own)), ids.take(pa.array(other[own]))], names=["a", "b"])

    kind = dict(sets.dtypes)["id"]
    points = sets.select("id", "shingles").join(if_small(ids), "id", "left_semi").mapInArrow(counted, f"id {kind}, point binary")
    dealt = members.join(points, "id").repartition("group").sortWithinPartitions("group").select("group", "id", "label", "point")
    return connected_components(dealt.mapInArrow(linked, f"a {kind}, b {kind}")).select(F.xxhash64("component").alias("shard"), F.col("item").alias("id"))


def link_members(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between similar documents of each group; ``members`` has ``group``, ``id`` and ``label``."""
    ids = members.select("id").distinct().checkpoint()
    near = sets.select("id", "shingles").join(if_small(ids), "id", "left_semi")
    held = members.join(near, "id").repartition("group").sortWithinPartitions("group").select("group", "id", "label", "shingles")

    def linked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_shards(batches):
            links = similar_links(sets_in(table.column("shingles")), table.column("number").to_numpy().copy(), percent)
            ends, ids = np.array(links, np.int64).reshape(-1, 2), table.column("id").combine_chunks()
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(ends[:, 0])), ids.take(pa.array(ends[:, 1]))], names=["a", "b"])

    kind = dict(sets.dtypes)["id"]
    return held.mapInArrow(linked, f"a {kind}, b {kind}")


def mixed_shards(rows: DataFrame, percent: int) -> DataFrame:
    """Leave out shards in which nothing new can be linked; ``rows`` has ``shard``, ``id``, ``n`` and ``label``.

    That holds where all documents are connected, which have equal labels, or too
    different in size: shards are parted by size such that similar sets stay together in
    their own part or the next. Of shards with the same documents one is kept.
    """
    apart = lambda table: table.groupBy("shard").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("shard")
    held = rows.join(if_small(apart(rows).checkpoint()), "shard")
    part = F.floor(F.log("n") / math.log(100.1 / percent))
    held = held.withColumn("part", F.explode(F.array(part, part + 1))).withColumn("shard", F.xxhash64("shard", "part")).drop("part").checkpoint()
    held = held.join(apart(held), "shard").checkpoint()
    shards = held.groupBy("shard").agg(F.count("*").alias("size"), F.min("id").alias("first"), F.bit_xor(F.xxhash64("id")).alias("who"))
    return held.join(shards.groupBy("size", "first", "who").agg(F.min("shard").alias("shard")).select("shard"), "shard")


def deal_members(rows: DataFrame, every_pair: bool) -> DataFrame:
    """Put the documents of each shard (``shard``, ``id``, ``n``, ``label``) into a ``group``, or several if it is large.

    Large shards are cut into tiles. If ``every_pair`` of documents must meet, each pair of
    tiles gets a group; otherwise each tile does, together with the shard's first
    document, to which most copies are similar.
    """
    shards = rows.groupBy("shard").agg(F.ceil(F.sum("n") / TILE).alias("tiles"), F.min("id").alias("first"))
    met = rows.join(shards, "shard").withColumn("own", F.pmod(F.xxhash64("id"), F.col("tiles")))
    everywhere = F.lit(True) if every_pair else F.col("id") == F.col("first")
    met = met.withColumn("other", F.explode(F.when(everywhere, F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).otherwise(F.array("own"))))
    tile = F.xxhash64("shard", F.least("own", "other"), F.greatest("own", "other")) if every_pair else F.xxhash64("shard", "other")
    return met.select(F.when(F.col("tiles") == 1, F.col("shard")).otherwise(tile).alias("group"), "id", "label").checkpoint()


def similar_documents(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """Give each document the number of its five-word shingles and ``component_id``, the smallest id it is linked to.

    Documents are linked if the shingles they share are ``percent`` or more of all
    shingles in either; links are followed over any number of steps. A text of fewer
    words counts as one shingle. Texts without words, or null, have none and are linked
    with nothing. A document without an id takes the component of those with equal
    shingles and lends its own to none; rows that share an id are one document with each
    of their texts. Other columns are left out.
    """
    spark = docs.sparkSession
    path = f"{fresh_path(spark, 'shingle-join')}/sets"
    with_shingles(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))).write.parquet(path)
    sets = spark.read.parquet(path)
    ranks = rank_ranges(sets)
    # Equal sets are one class; only its first document is compared with others.
    classes = sets.where("digest is not null").groupBy("digest").agg(F.min("id").alias("first")).checkpoint()
    firsts = if_small(classes.where("first is not null").select(F.col("first").alias("id")).distinct().checkpoint())

    one_each = first_shingles(sets, ranks, percent, most=1).join(firsts, "id").select(F.col("shards")[0].alias("shard"), "id", "n", F.col("id").alias("label"))
    early = link_members(deal_members(mixed_shards(one_each, percent), every_pair=False), sets, percent).checkpoint()
    connected = if_small(connected_components(early).checkpoint())

    all_shards = first_shingles(sets, ranks, percent).join(firsts, "id").join(connected, F.col("id") == F.col("item"), "left")
    rows = all_shards.select(F.explode("shards").alias("shard"), "id", "n", F.coalesce("component", "id").alias("label"))
    possible = group_possible_partners(deal_members(mixed_shards(rows, percent), every_pair=True), sets, percent)
    about = sets.select("id", "n").join(if_small(possible.checkpoint()), "id").join(connected, F.col("id") == F.col("item"), "left")
    about = about.select("shard", "id", "n", F.coalesce("component", "id").alias("label")).distinct()
    late = link_members(deal_members(about, every_pair=True), sets, percent)
    components = connected_components(early.union(late))

    named = classes.join(components, F.col("first") == F.col("item"), "left").select("digest", F.coalesce("component", "first").alias("component_id"))
    found = sets.select("id", "n", "digest").join(named, "digest", "left")
    return found.select(F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def similar_stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group the stored documents that share four fifths of their five-word shingles."""
    return similar_documents(read_table(spark, folder, "documents"))

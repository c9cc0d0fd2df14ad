"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints within ``radius`` bits of each other agree in at least two of
``radius + 2`` bit blocks. So the distinct fingerprints are dealt into shards by every
choice of two blocks and their value, and each pair of neighbours meets in a shard. In
a shard the fingerprints form a BK-tree: each node's children are keyed by their
Hamming distance to it, and a search follows only edges that differ from the searched
distance by at most the radius. Trees live in the task that holds their shard; sending
every tree to every task would grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from recordflow.operators.components import connected_components
from recordflow.llm.text import binary_column, text_slices
from recordflow.sources.tables import read_table

SEED = 42
#: A shard with more fingerprints is cut into tiles that meet pairwise, each in its own group.
TILE = 200_000
#: Pairs of searched fingerprint and tree node that one step of a search holds at most, about.
FRONTIER = 1 << 20

BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def simhash(text: bytes, words_each: int) -> int:
    """64-bit majority of the hashes of all word shingles, repeats included; zero for no words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends][: max(1, len(words) - words_each + 1)]
    stops = ends[min(words_each, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a : b - 1], SEED) for a, b in zip(starts, stops, strict=True)), ">u8", len(starts))
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(8) * 256
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    return int.from_bytes(np.packbits(2 * counts.ravel() > len(hashes)).tobytes(), "big")


def with_fingerprint(docs: DataFrame, text: str = "text", words_each: int = 4) -> DataFrame:
    """Replace the text by its ``fingerprint`` as a signed long; null texts count as empty."""
    docs = docs.drop("fingerprint")
    kept = [name for name in docs.columns if name != text]

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            found = np.array([simhash(value, words_each) for value in binary_column(batch, text).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), pa.array(found.view(np.int64))], names=[*kept, "fingerprint"])

    return docs.mapInArrow(hashed, StructType([*(docs.schema[name] for name in kept), StructField("fingerprint", LongType())]))


def merged(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest label connected to each item, given earlier labels and new links."""
    held = np.flatnonzero(labels != np.arange(len(labels)))
    a, b = np.concatenate((a, held)), np.concatenate((b, labels[held]))
    while True:
        low = np.minimum(labels[a], labels[b])
        new = labels.copy()
        for end in (labels[a], labels[b], a, b):
            np.minimum.at(new, end, low)
        new = new[new]
        if np.array_equal(new, labels):
            return labels
        labels = new


def neighbour_labels(prints: np.ndarray, shard: np.ndarray, radius: int) -> np.ndarray:
    """Within each shard, the index of the first item that each item is linked to, over any number of links.

    Builds the BK-trees of all shards level by level. Distances met on the way down
    already give links, and later searches skip subtrees that belong to the searched
    item's component as a whole, so a dense group costs no work for each of its pairs.
    """
    n = len(prints)
    parent, edge, depth = np.full(n, -1), np.zeros(n, np.int64), np.zeros(n, np.int64)
    _, roots, tree = np.unique(shard, return_index=True, return_inverse=True)
    at, waiting, links, level = roots[tree], np.arange(n), [], 0
    placed = np.zeros(n, bool)
    placed[roots] = True
    waiting = waiting[~placed]
    at = at[waiting]
    while len(waiting):
        level += 1
        distance = np.bitwise_count(prints[waiting] ^ prints[at]).astype(np.int64)
        near = distance <= radius
        links.append((waiting[near], at[near]))
        _, first, child = np.unique(at * 65 + distance, return_index=True, return_inverse=True)
        nodes = waiting[first]
        parent[nodes], edge[nodes], depth[nodes] = at[first], distance[first], level
        rest = np.ones(len(waiting), bool)
        rest[first] = False
        waiting, at = waiting[rest], nodes[child[rest]]
    a, b = (np.concatenate([pair[k] for pair in links]) if links else np.zeros(0, np.int64) for k in (0, 1))
    labels = merged(np.arange(n), a, b)

    lowest, highest = labels.copy(), labels.copy()
    by_depth = np.argsort(-depth, kind="stable")
    for members in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1):
        inner = members[parent[members] >= 0]
        np.minimum.at(lowest, parent[inner], lowest[inner])
        np.maximum.at(highest, parent[inner], highest[inner])
    below = np.flatnonzero(parent >= 0)
    keys = parent[below] * 65 + edge[below]
    order = np.argsort(keys)
    keys, children = keys[order], below[order]

    found, sizes, start = [], np.bincount(tree)[tree], 0
    work = np.cumsum(sizes)
    while start < n:
        stop = max(start + 1, int(np.searchsorted(work, (work[start - 1] if start else 0) + FRONTIER)))
        asked = np.arange(start, stop)
        node = roots[tree[asked]]
        while len(asked):
            open_ = (lowest[node] != highest[node]) | (lowest[node] != labels[asked])
            asked, node = asked[open_], node[open_]
            distance = np.bitwise_count(prints[asked] ^ prints[node]).astype(np.int64)
            near = (distance <= radius) & (labels[asked] != labels[node])
            found.append((asked[near], node[near]))
            low = np.searchsorted(keys, node * 65 + np.maximum(distance - radius, 0))
            count = np.searchsorted(keys, node * 65 + np.minimum(distance + radius, 64), side="right") - low
            asked = np.repeat(asked, count)
            node = children[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
        start = stop
    return merged(labels, np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])) if found else labels


def whole_groups(batches: Iterable[pa.RecordBatch], group: str, least: int = 100_000) -> Iterator[pa.Table]:
    """Join batches that are sorted by ``group`` into tables of ``least`` rows or more that cut no group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) >= least:
            table = pa.Table.from_batches(held)
            groups = table.column(group).to_numpy()
            cut = int(np.searchsorted(groups, groups[-1]))
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` between the ``first`` documents of fingerprints, enough to connect all neighbours.

    ``prints`` has one row per ``fingerprint`` with ``first``, an id that stands for it.
    """
    blocks = radius + 2
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    masks = [sum(((1 << cuts[k + 1]) - (1 << cuts[k])) for k in pair) for pair in combinations(range(blocks), 2)]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    shards = F.array(*(F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(signed(mask)))) for k, mask in enumerate(masks)))
    dealt = prints.select("first", "fingerprint", F.explode(shards).alias("shard"))
    size = F.count("*").over(Window.partitionBy("shard"))
    tiles = F.ceil(F.col("size") / TILE)
    own = F.pmod(F.xxhash64("fingerprint"), tiles)
    other = F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1))
    met = dealt.withColumn("size", size).where("size > 1").withColumn("own", own).withColumn("other", other)
    group = F.when(F.col("size") <= TILE, F.col("shard")).otherwise(F.xxhash64("shard", F.least("own", "other"), F.greatest("own", "other")))
    met = met.select("first", "fingerprint", group.alias("shard")).repartition("shard").sortWithinPartitions("shard", "fingerprint")

    def linked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "shard"):
            labels = neighbour_labels(table.column("fingerprint").to_numpy().view(np.uint64), table.column("shard").to_numpy(), radius)
            items = np.flatnonzero(labels != np.arange(len(labels)))
            first = table.column("first").combine_chunks()
            yield pa.RecordBatch.from_arrays([first.take(pa.array(items)), first.take(pa.array(labels[items]))], names=["a", "b"])

    kind = prints.schema["first"].dataType
    return met.mapInArrow(linked, StructType([StructField("a", kind), StructField("b", kind)]))


def near_duplicate_groups(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", words_each: int = 4, radius: int = 4) -> DataFrame:
    """Give each document its ``fingerprint`` and ``component_id``, the smallest id it is linked to.

    Documents are linked where their fingerprints differ in ``radius`` bits or fewer;
    components follow links over any number of steps. Texts without words share the
    fingerprint zero. A document without an id takes the component of its fingerprint
    and lends its own id to none. Returns the id, fingerprint and component only.
    """
    marked = with_fingerprint(docs.select(doc_id, text), text, words_each).checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min(doc_id).alias("first"))
    components = connected_components(fingerprint_links(prints.where("first is not null"), radius))
    groups = prints.join(components, F.col("first") == F.col("item"), "left")
    groups = groups.select("fingerprint", F.coalesce("component", "first").alias("component_id"))
    return marked.join(groups, "fingerprint").select(doc_id, "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, *, words_each: int = 4, radius: int = 4) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and every document without an id."""
    groups = near_duplicate_groups(docs, words_each=words_each, radius=radius)
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group the stored corpus's near-duplicates: four-word shingles, fingerprints within four bits."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))

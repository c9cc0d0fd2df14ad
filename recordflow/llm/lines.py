"""Line de-duplication that can be taken back: reference counts behind cuckoo filters.

A ledger of signed references (+1 when a document that holds a line arrives, -1 when
it is withdrawn) gives exact counts of the documents that hold each line. Lines held
by enough documents also stand in cuckoo filters, one per shard of the key space, which
take insertions and deletions. The filters grow with the repeated lines up to a fixed
size, so every task can hold them: a task probes its lines there and only the few that may
be repeated travel to the exact counts. A filter that runs full answers "maybe" for every
line of its shard, which costs shuffled rows but never changes a result.

References are stored in the order of their keys. A small change therefore reads only the
parts of the ledger where its own lines stand.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from recordflow.llm.text import binary_column, text_slices
from recordflow.sources.tables import read_table
from recordflow.workspace import fresh_path, list_dir

#: Shards of the key space, and four-slot buckets in the filter of each: from 2 MB to 32 MB in all.
SHARDS = 64
BUCKETS = 1 << 12
MOST_BUCKETS = 1 << 16
SLOTS = 4
MAX_KICKS = 200
#: Share of the slots up to which a filter reliably takes another line.
LOAD = 0.8
#: A change with lines in at most this many of the 65,536 key ranges looks only these up.
LOOKED_UP = 256


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """128-bit key of a line without outer white space and in lower case (A-Z), or None if it is short."""
    line = line.strip()
    if len(line) < min_chars or not line.isascii() and len(line.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line.lower())


def buckets_for(n_lines: int) -> int:
    """Buckets for each shard's filter, a power of two, if so many lines are repeated."""
    buckets = BUCKETS
    while buckets < MOST_BUCKETS and n_lines > LOAD * SHARDS * SLOTS * buckets:
        buckets *= 2
    return buckets


def places(keys: np.ndarray, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shard, first bucket and 16-bit fingerprint (never zero) of each 16-byte key."""
    halves = keys.view(">u8").reshape(-1, 2).astype(np.uint64)
    shard = (halves[:, 0] % np.uint64(SHARDS)).astype(np.int64)
    bucket = (halves[:, 1] % np.uint64(buckets)).astype(np.int64)
    mark = ((halves[:, 1] >> np.uint64(40)) & np.uint64(0xFFFF)).astype(np.int64)
    return shard, bucket, np.maximum(mark, 1)


def other_bucket(bucket, mark, buckets: int):
    """The second bucket that may hold a fingerprint; its own inverse."""
    return bucket ^ (mark * 0x5BD1E995 % buckets)


def slots_of(saved: bytes) -> np.ndarray:
    """The buckets of a saved filter."""
    return np.frombuffer(saved, np.uint16, offset=2).reshape(-1, SLOTS)


class CuckooFilter:
    """The filter of one shard: fingerprints in buckets of four slots."""

    def __init__(self, saved: bytes | None = None, buckets: int = BUCKETS):
        self.full = bool(saved and saved[0])
        self.slots = slots_of(saved).copy() if saved else np.zeros((buckets, SLOTS), np.uint16)

    def saved(self) -> bytes:
        return bytes([self.full, 0]) + self.slots.tobytes()

    def insert(self, bucket: int, mark: int) -> None:
        """Add a fingerprint, moving others to their second buckets to make room."""
        if self.full:
            return
        for at in (bucket, other_bucket(bucket, mark, len(self.slots))):
            free = np.flatnonzero(self.slots[at] == 0)
            if len(free):
                self.slots[at, free[0]] = mark
                return
        at = other_bucket(bucket, mark, len(self.slots))
        for kick in range(MAX_KICKS):
            slot = kick % SLOTS
            moved, self.slots[at, slot] = int(self.slots[at, slot]), mark
            mark, at = moved, other_bucket(at, moved, len(self.slots))
            free = np.flatnonzero(self.slots[at] == 0)
            if len(free):
                self.slots[at, free[0]] = mark
                return
        self.full = True

    def delete(self, bucket: int, mark: int) -> None:
        """Take one copy of an inserted fingerprint out."""
        if self.full:
            return
        for at in (bucket, other_bucket(bucket, mark, len(self.slots))):
            held = np.flatnonzero(self.slots[at] == mark)
            if len(held):
                self.slots[at, held[0]] = 0
                return


def maybe_held(filters: dict[int, bytes], keys: np.ndarray) -> np.ndarray:
    """Which keys may stand in the filters; every inserted key does."""
    found = np.zeros(len(keys) // 16, bool)
    if filters:
        buckets = len(slots_of(next(iter(filters.values()))))
        shard, bucket, mark = places(keys, buckets)
        second = other_bucket(bucket, mark, buckets)
    for at, saved in filters.items():
        own, slots = np.flatnonzero(shard == at), slots_of(saved)
        held = (slots[bucket[own]] == mark[own, None]) | (slots[second[own]] == mark[own, None])
        found[own] = held.any(axis=1) | bool(saved[0])
    return found


def updated_filters(changes: Iterable[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Apply changes sorted by shard and step: 0 holds a saved filter, 1 inserts a key, 2 deletes one."""
    shard, current = None, None

    def done() -> pa.RecordBatch:
        columns = [pa.array([shard], pa.int64()), pa.array([buckets], pa.int32()), pa.array([current.full]), pa.array([current.saved()], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["shard", "buckets", "full", "saved"])

    for batch in changes:
        for at, step, value in zip(*(batch.column(name).to_pylist() for name in ("shard", "step", "value")), strict=True):
            if at != shard:
                if current is not None:
                    yield done()
                shard, current = at, CuckooFilter(buckets=buckets)
            if step == 0:
                current = CuckooFilter(value)
                continue
            _, bucket, mark = places(np.frombuffer(value, np.uint8), buckets)
            (current.insert if step == 1 else current.delete)(int(bucket[0]), int(mark[0]))
    if current is not None:
        yield done()


class LineLedger:
    """Which documents hold which lines, kept in a folder of Parquet tables.

    ``add`` and ``remove`` append one numbered version each: signed references, the new
    counts of those of its lines that are or were repeated, and the filters after it.
    Nothing is rewritten, and a version counts from the moment its filters are complete,
    so a failed call can be repeated. Each row of ``docs`` is a document; rows with one id
    share its fate.
    """

    def __init__(self, spark: SparkSession, root: str, *, doc_id: str = "doc_id", text: str = "text", min_chars: int = 40, min_docs: int = 5):
        self.spark, self.root, self.doc_id, self.text = spark, root.rstrip("/"), doc_id, text
        self.min_chars, self.min_docs = min_chars, min_docs

    def versions(self) -> list[str]:
        """Complete versions, oldest first, as folder names ``number-attempt``."""
        return sorted(v for v in list_dir(self.spark, self.root) if "_done" in list_dir(self.spark, f"{self.root}/{v}"))

    def add(self, docs: DataFrame) -> None:
        """Count the lines of these documents."""
        self._append(docs, 1)

    def remove(self, docs: DataFrame) -> None:
        """Take back documents that were added before, with the texts they had."""
        self._append(docs, -1)

    def _append(self, docs: DataFrame, change: int) -> None:
        before = self.versions()
        version = f"{len(before):08d}-{xxhash.xxh64_hexdigest(fresh_path(self.spark, 'v'))}"
        at = f"{self.root}/{version}"
        # Ranges of ids part the references to a line that very many documents hold.
        ordered = self._references(docs).withColumn("change", F.lit(change)).repartitionByRange("range", "doc").sortWithinPartitions("range")
        ordered.write.parquet(f"{at}/references")
        held = self._read([version], "references").withColumn("new", F.lit(True))
        if before:
            held = held.unionByName(self.earlier_references(before, held).withColumn("new", F.lit(False)))
        earlier = F.sum(F.when(F.col("new"), 0).otherwise(F.col("change")))
        by_doc = held.groupBy("key", "doc").agg(F.sum("change").alias("now"), earlier.alias("before"), F.max("new").alias("new"))
        last_doc = F.max(F.when(F.col("now") > 0, F.col("doc")))
        counts = by_doc.groupBy("key").agg(
            F.sum(F.greatest("now", F.lit(0))).alias("n_docs"), last_doc.alias("last_doc"), F.sum(F.greatest("before", F.lit(0))).alias("n_before"), F.max("new").alias("new")
        )
        is_repeated, was_repeated = (F.col(n) >= self.min_docs for n in ("n_docs", "n_before"))
        entered = is_repeated.cast("int") - was_repeated.cast("int")
        changed = counts.where(F.col("new") & (is_repeated | was_repeated))
        changed.select("key", "n_docs", "last_doc", entered.alias("entered"), F.lit(len(before)).alias("version")).write.parquet(f"{at}/repeated")
        self._filters(before, version).write.parquet(f"{at}/filters")
        self.spark.range(1, numPartitions=1).write.parquet(f"{at}/_done")

    def _read(self, versions: list[str], table: str) -> DataFrame:
        return self.spark.read.parquet(*(f"{self.root}/{v}/{table}" for v in versions))

    def earlier_references(self, versions: list[str], changed: DataFrame) -> DataFrame:
        """The references of these versions, at least those to lines that ``changed`` refers to.

        If those lie in few ranges of keys, the scan skips all other parts of the files.
        """
        held = self._read(versions, "references")
        ranges = [row.range for row in changed.select("range").distinct().limit(LOOKED_UP + 1).collect()]
        if len(ranges) > LOOKED_UP:
            return held
        # Written out, since a longer IN list would only be pushed down as its smallest and largest value.
        return held.where(reduce(or_, (F.col("range") == r for r in ranges), F.lit(False)))

    def _repeated(self, versions: list[str]) -> DataFrame:
        """The lines that enough documents hold after the last of these versions."""
        last = F.max_by(F.struct("n_docs", "last_doc"), "version").alias("last")
        return self._read(versions, "repeated").groupBy("key").agg(last).select("key", "last.*").where(F.col("n_docs") >= self.min_docs)

    def _references(self, docs: DataFrame) -> DataFrame:
        """One row for each line key and document that holds it, with the key's first 16 bits as its ``range``."""
        text, min_chars = self.text, self.min_chars

        def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, text):
                found, rows = [], []
                for row, value in enumerate(binary_column(batch, text).to_pylist()):
                    own = {line_key(line, min_chars) for line in value.split(b"\n")} - {None}
                    found += own
                    rows += [row] * len(own)
                ranges = np.frombuffer(b"".join(found), ">u2")[::8].astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(ranges), pa.array(found, pa.binary()), batch.column("doc").take(pa.array(rows, pa.int64()))], names=["range", "key", "doc"])

        source = docs.select(F.col(self.doc_id).alias("doc"), text)
        return source.mapInArrow(keys, StructType([StructField("range", IntegerType()), StructField("key", BinaryType()), source.schema["doc"]]))

    def _filters(self, before: list[str], version: str) -> DataFrame:
        """The filters after the newest version: the last ones, changed by lines that came to be repeated or ceased to be.

        They are built anew when they have to grow, or when one that ran full has room again.
        """
        n_lines = self._read([*before, version], "repeated").agg(F.sum("entered")).first()[0] or 0
        held, full = self._read(before[-1:], "filters").agg(F.max("buckets"), F.max("full")).first() if before else (None, None)
        buckets = max(buckets_for(n_lines), held or 0)
        anew = held != buckets or full and n_lines <= LOAD * SHARDS * SLOTS * buckets
        changed = self._repeated([*before, version]).withColumn("entered", F.lit(1)) if anew else self._read([version], "repeated").where("entered <> 0")
        shard = F.conv(F.substring(F.hex("key"), 15, 2), 16, 10).cast("long") % SHARDS
        changes = changed.select(shard.alias("shard"), F.when(F.col("entered") > 0, 1).otherwise(2).alias("step"), F.col("key").alias("value"))
        if not anew:
            changes = changes.unionByName(self._read(before[-1:], "filters").select("shard", F.lit(0).alias("step"), F.col("saved").alias("value")))
        update = lambda batches: updated_filters(batches, buckets)
        return changes.repartition("shard").sortWithinPartitions("shard", "step").mapInArrow(update, "shard long, buckets int, full boolean, saved binary")

    def clean(self, docs: DataFrame) -> DataFrame:
        """Drop repeated lines from each text, except in the document with the largest id that holds them.

        Adds ``n_lines`` (before dropping) and ``n_dropped``. Null texts count as empty;
        an empty text has one empty line.
        """
        docs = docs.drop("n_lines", "n_dropped")
        versions = self.versions()
        # At most SHARDS rows of bounded size.
        filters = {row.shard: row.saved for row in self._read(versions[-1:], "filters").collect()}
        text, min_chars, names = self.text, self.min_chars, docs.columns

        def candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, text):
                pairs = [(row, key) for row, value in enumerate(binary_column(batch, text).to_pylist()) for line in value.split(b"\n") if (key := line_key(line, min_chars))]
                keys = pa.array([key for _, key in pairs], pa.binary())
                held = np.flatnonzero(maybe_held(filters, np.frombuffer(b"".join(key for _, key in pairs), np.uint8)))
                rows = np.array([row for row, _ in pairs], np.int64)[held]
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(held)), batch.column("doc").take(pa.array(rows))], names=["key", "doc"])

        def rewritten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, text):
                kept, n_lines, n_dropped = [], [], []
                for value, drop in zip(binary_column(batch, text).to_pylist(), batch.column("_drop").to_pylist(), strict=True):
                    lines = value.split(b"\n")
                    stay = [line for line in lines if line_key(line, min_chars) not in drop] if drop else lines
                    kept.append(b"\n".join(stay))
                    n_lines.append(len(lines))
                    n_dropped.append(len(lines) - len(stay))
                columns = {name: batch.column(name) for name in names} | {text: pa.array(kept, pa.binary()).cast(pa.string())}
                yield pa.RecordBatch.from_pydict(columns | {"n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())})

        source = docs.select(F.col(self.doc_id).alias("doc"), text)
        found = source.mapInArrow(candidates, StructType([StructField("key", BinaryType()), source.schema["doc"]]))
        elsewhere = found.join(self._repeated(versions), "key").where(~F.col("doc").eqNullSafe(F.col("last_doc")))
        drops = elsewhere.groupBy("doc").agg(F.collect_set("key").alias("_drop"))
        marked = docs.join(drops, docs[self.doc_id].eqNullSafe(drops["doc"]), "left").drop(drops["doc"])
        schema = StructType([*docs.schema, StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
        return marked.mapInArrow(rewritten, schema)


def drop_repeated_lines(docs: DataFrame, *, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """De-duplicate the lines of one corpus through a new ledger under the shared folder."""
    spark = docs.sparkSession
    ledger = LineLedger(spark, fresh_path(spark, "line-ledger"), min_chars=min_chars, min_docs=min_docs)
    ledger.add(docs)
    return ledger.clean(docs)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the corpus's repeated lines; report each document's line counts and a digest of what stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

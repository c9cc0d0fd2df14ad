"""Ranked lexical search: the documents that score highest for each query text.

Every task holds the impacts of its documents' terms twice: as one list per term, highest
impact first, and by document. The Best Position Algorithm reads the lists of a query's
terms from the top and looks up each document it meets in all of them. It remembers which
positions it has seen either way. No unseen document can score more than the impacts at
the first unseen positions add up to, so a search ends once that sum is below its k-th
best score. Spark then merges the tasks' best documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from recordflow.llm.text import LOWER, binary_column, encoded, joined_bytes, text_slices
from recordflow.sources.tables import read_table
from recordflow.workspace import fresh_path, path_exists

#: Bytes that belong to terms: ASCII digits and letters, and everything beyond ASCII.
IN_TERM = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])

#: Terms of queries that are searched together; the driver and each task hold this many, or one longer query.
BLOCK_TERMS = 200_000
#: Postings that a task searches at once.
CHUNK = 4_000_000
#: Positions that a search reads from each list at first; every further step doubles them.
FIRST_STEP = 32

#: Weight of a document's length in hundredths, as in BM25's ``b``.
LENGTH_SHARE = 75


def terms_of(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The text that each term stands in, its code, and the terms that the codes stand for."""
    data, offsets = joined_bytes(texts)
    data = LOWER[data]
    inside = IN_TERM[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside))))
    codes, terms = encoded(data[inside], edges[1::2] - edges[::2])
    return np.searchsorted(offsets, edges[::2], side="right") - 1, codes, terms


def counted_terms(owner: np.ndarray, terms: np.ndarray, n_terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, term and number of occurrences, sorted by owner and term."""
    keys, counts = np.unique(owner * n_terms + terms, return_counts=True)
    return keys // n_terms, keys % n_terms, counts


def lists_of(owner: np.ndarray, values: np.ndarray, n: int) -> pa.ListArray:
    """``values`` as one list for each of ``n`` owners."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)), pa.array(values))


def query_blocks(queries: DataFrame) -> Iterator[list[tuple]]:
    """Queries as ``(id, terms, counts)`` in blocks of bounded size."""

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            owner, codes, terms = terms_of(binary_column(batch, "text"))
            owner, codes, counts = counted_terms(owner, codes, max(1, len(terms)))
            lists = [lists_of(owner, terms.take(pa.array(codes)), batch.num_rows), lists_of(owner, counts, batch.num_rows)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *lists], names=["id", "terms", "counts"])

    block, size = [], 0
    for row in queries.mapInArrow(split, "id long, terms array<binary>, counts array<long>").toLocalIterator():
        if block and size + len(row.terms) > BLOCK_TERMS:
            yield block
            block, size = [], 0
        block.append((row.id, [bytes(term) for term in row.terms], row.counts))
        size += len(row.terms)
    if block:
        yield block


def find_postings(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """For each document with terms: its ``id``, the number of all its ``n`` terms, and those in the vocabulary with their counts."""

    def posted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            owner, codes, terms = terms_of(binary_column(batch, "text"))
            sizes = np.bincount(owner, minlength=batch.num_rows)
            places = pc.fill_null(pc.index_in(terms, vocabulary), -1).to_numpy(zero_copy_only=False)[codes] if len(codes) else codes
            known = places >= 0
            owner, places, counts = counted_terms(owner[known], places[known], len(vocabulary))
            columns = [batch.column("id"), pa.array(sizes), lists_of(owner, places, batch.num_rows), lists_of(owner, counts, batch.num_rows)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "terms", "counts"]).filter(pa.array(sizes > 0))

    return docs.mapInArrow(posted, "id long, n long, terms array<long>, counts array<long>")


def document_counts(postings: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each term; each task adds up its own, so at most ``n_terms`` rows leave it."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms, np.int64)
        for batch in batches:
            held += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=n_terms)
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(held[found])], names=["term", "n"])

    total = postings.select("terms").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_terms, np.int64)
    counts[total.column("term").to_numpy()] = total.column("n").to_numpy()
    return counts


class ImpactLists:
    """The impacts of some documents' terms, by term from the highest down and by document."""

    def __init__(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_terms: int):
        self.ids, self.n_terms = ids, n_terms
        self.keys, self.impact = doc * n_terms + term, impact
        order = np.lexsort((-impact, term))
        self.listed_doc, self.listed_impact = doc[order], impact[order]
        self.starts = np.searchsorted(term[order], np.arange(n_terms + 1))
        self.position = np.empty(len(order), np.int64)
        self.position[order] = np.arange(len(order))
        self.seen_docs, self.seen = np.zeros(len(ids), bool), np.zeros(len(order) + 1, bool)

    def best(self, terms: np.ndarray, times: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents with the highest scores above 0 and these scores, ties to the smaller id."""
        top_ids, top_scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        first, end = self.starts[terms], self.starts[terms + 1]
        read, unseen, step, touched, met = first.copy(), first.copy(), FIRST_STEP, [], []
        while (unseen < end).any():
            # Positions that were seen through other lists needn't be read again.
            read = np.maximum(read, unseen)
            stop = np.minimum(read + step, end)
            docs = np.unique(np.concatenate([self.listed_doc[a:b] for a, b in zip(read, stop, strict=True)]))
            docs = docs[~self.seen_docs[docs]]
            self.seen_docs[docs] = True
            met.append(docs)

            wanted = docs[:, None] * self.n_terms + terms
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            held = self.keys[at] == wanted
            scores = np.where(held, self.impact[at], 0) @ times
            places = self.position[at[held]]
            self.seen[places] = True
            touched.append(places)

            ids, scores = np.concatenate((top_ids, self.ids[docs])), np.concatenate((top_scores, scores))
            order = np.lexsort((ids, -scores))[:k]
            top_ids, top_scores = ids[order], scores[order]
            read, step = stop, step * 2
            for i in np.flatnonzero(unseen < end):
                # The entry after the last one is never seen, so a search for the first unseen one ends.
                while unseen[i] < end[i] and self.seen[unseen[i]]:
                    run = self.seen[unseen[i] : min(end[i], unseen[i] + step)]
                    unseen[i] += len(run) if run.all() else np.argmin(run)
            rest = np.where(unseen < end, self.listed_impact[np.minimum(unseen, len(self.keys) - 1)], 0) @ times
            if len(top_scores) == k and rest < top_scores[-1]:
                break
        for places in touched:
            self.seen[places] = False
        for docs in met:
            self.seen_docs[docs] = False
        return top_ids[top_scores > 0], top_scores[top_scores > 0]


def search_block(postings: DataFrame, block: list[tuple], vocabulary: pa.Array, k: int) -> DataFrame:
    """Each task's best documents for every query of the block, as ``place`` (in the block), ``doc_id`` and ``score``."""
    n_docs, total = postings.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held_by = document_counts(postings, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held_by.tolist()], np.int64)
    places = {term: place for place, term in enumerate(vocabulary.to_pylist())}
    wanted = [(np.array([places[term] for term in terms], np.int64), np.array(counts, np.int64)) for _, terms, counts in block]

    def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column("terms").flatten())
            if size >= CHUNK:
                yield pa.Table.from_batches(held)
                held, size = [], 0
        if size:
            yield pa.Table.from_batches(held)

    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in chunks(batches):
            table = table.combine_chunks()
            terms, counts = (table.column(c).combine_chunks() for c in ("terms", "counts"))
            doc = np.repeat(np.arange(len(table)), pc.list_value_length(terms).to_numpy(zero_copy_only=False))
            term, count = terms.flatten().to_numpy(), counts.flatten().to_numpy()
            length = 100 - LENGTH_SHARE + LENGTH_SHARE * table.column("n").to_numpy() * n_docs // total
            impact = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * length[doc]))
            lists = ImpactLists(table.column("id").to_numpy(), doc, term, impact, len(vocabulary))
            for place, (asked, times) in enumerate(wanted):
                ids, scores = lists.best(asked, times, k)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), place)), pa.array(ids), pa.array(scores)], names=["place", "doc_id", "score"])

    return postings.mapInArrow(searched, "place long, doc_id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 10, *, doc_id: str = "doc_id", query_id: str = "item_id", text: str = "text") -> DataFrame:
    """Each query's ``k`` highest-scoring documents: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    Scores follow BM25 in whole numbers: rare terms weigh more, repeats count less and
    less, and long documents need more of them. Only scores above 0 count; ties go to the
    smaller id. Null texts have no terms, and documents without terms or id are never
    found. Equal query rows count once; queries that share an id but not the text are
    ranked each on its own. Documents that share an id are found separately.

    Queries are taken in blocks, each of which reads the documents once. A block's
    matches go to the shared folder, so the plan doesn't grow with the blocks.
    """
    spark, path = docs.sparkSession, fresh_path(docs.sparkSession, "ranked-search")
    docs = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    asked = queries.select(F.col(query_id).cast("long").alias("id"), F.col(text).alias("text")).distinct()
    schema = "item_id long, rank int, doc_id long, score long"
    for number, block in enumerate(query_blocks(asked)):
        vocabulary = pa.array(sorted({term for _, terms, _ in block for term in terms}), pa.large_binary())
        if not len(vocabulary):
            continue
        postings_path = f"{path}/postings-{number}"
        find_postings(docs, vocabulary).write.parquet(postings_path)
        found = search_block(spark.read.parquet(postings_path), block, vocabulary, k)
        rank = F.row_number().over(Window.partitionBy("place").orderBy(F.desc("score"), "doc_id"))
        best = found.withColumn("rank", rank).where(F.col("rank") <= k)
        ids = spark.createDataFrame([(place, query[0]) for place, query in enumerate(block)], "place long, item_id long")
        # The block's ids are bounded in number, as are its terms.
        best.join(F.broadcast(ids), "place").select("item_id", "rank", "doc_id", "score").write.mode("append").parquet(f"{path}/found")
    return spark.read.schema(schema).parquet(f"{path}/found") if path_exists(spark, f"{path}/found") else spark.createDataFrame([], schema)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten stored documents that come closest to each benchmark item, to find where benchmarks leak into a corpus."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

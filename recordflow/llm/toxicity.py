"""Toxicity of documents, learned from document labels by multiple-instance learning.

Labels say that a document is toxic, not which sentence. Every sentence gets a score from
its words, and the document's score is their noisy-or: it is toxic unless all of its
sentences are harmless. Fitting that to document labels pushes the blame to the
sentences that tell toxic documents apart, so the same scores locate them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from recordflow.llm.text import binary_column, byte_table, encoded, joined_bytes, text_slices
from recordflow.sources.tables import read_table

SLOTS = 1 << 18
#: Most labelled documents that the model is fitted on.
MAX_LABELLED = 20_000
#: Log-odds of a sentence without telling words. Such sentences add nothing to their document's score.
BASE = -10.0
#: Besides each whole word, its first bytes count, so that other forms of a word are known too.
PREFIXES = (4, 6, 8)
#: Labelled documents that must hold a word before it can tell anything, and its least log-ratio between toxic and other documents.
MIN_DOCUMENTS = 5
MIN_RATIO = 2.0

APART = byte_table(bytes(c for c in range(128) if not chr(c).isalnum()))
STOPS = byte_table(b".!?\n")
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)


def sentence_words(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash slots and sentence number of each word (and its prefixes), and the document of each sentence.

    Sentences end at ``.``, ``!``, ``?`` or a line's end. Every document has at least one.
    """
    data, offsets = joined_bytes(texts)
    data = LOWER[data]
    inside = ~APART[data]
    change = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False]))))
    starts, ends = change[::2], change[1::2]
    words, distinct = encoded(data[inside], ends - starts)
    digest, forms = xxhash.xxh32_intdigest, distinct.to_pylist()
    slots = np.array([[digest(word) % SLOTS, *(digest(word[:n], n) % SLOTS for n in PREFIXES)] for word in forms], np.int64).reshape(-1, 1 + len(PREFIXES))
    stops = np.flatnonzero(STOPS[data])
    sentence = np.repeat(np.searchsorted(stops, starts), slots.shape[1])
    return slots[words].ravel(), sentence, np.searchsorted(offsets, stops, side="right") - 1


@dataclass
class ToxicityModel:
    """Word weights and the share of toxic labels that no sentence explains, as a log term."""

    weights: np.ndarray
    unexplained: float

    def sentences(self, slots: np.ndarray, sentence: np.ndarray, n: int) -> np.ndarray:
        """Log-odds that each sentence is toxic."""
        return BASE + np.bincount(sentence, weights=self.weights[slots], minlength=n)


def blame(odds: np.ndarray) -> np.ndarray:
    """What sentences with these log-odds add to their document's evidence: -log of the chance that they are harmless, beyond that of one without telling words."""
    return np.maximum(np.logaddexp(0, odds) - np.logaddexp(0, BASE), 0)


def fit(slots: np.ndarray, sentence: np.ndarray, document: np.ndarray, toxic: np.ndarray, weights: np.ndarray, steps: int = 150, rate: float = 0.1, shrink: float = 0.4) -> ToxicityModel:
    """Fit word weights to document labels by proximal gradient steps on the noisy-or likelihood.

    ``weights`` are the first guess; ``shrink`` draws those that explain no label to zero.
    """
    n = len(toxic)
    unexplained, mean, square = 0.05, np.zeros(SLOTS), np.zeros(SLOTS)
    for step in range(1, steps + 1):
        odds = ToxicityModel(weights, unexplained).sentences(slots, sentence, len(document))
        evidence = np.bincount(document, weights=blame(odds), minlength=n) + unexplained
        # Slope of the negative log-likelihood by a document's evidence.
        slope = np.where(toxic, -1 / np.expm1(np.clip(evidence, 1e-9, 50)), 1.0) / n
        by_sentence = slope[document] / (1 + np.exp(-np.clip(odds, -50, 50)))
        gradient = np.bincount(slots, weights=by_sentence[sentence], minlength=SLOTS)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        scale = np.sqrt(square / (1 - 0.99**step)) + 1e-6
        weights = weights - rate * mean / (1 - 0.9**step) / scale
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * shrink, 0)
        unexplained = min(0.5, max(1e-4, unexplained * float(np.exp(-slope.sum()))))
    return ToxicityModel(weights, unexplained)


def sample_labels(labels: DataFrame, doc_id: str = "doc_id", size: int = MAX_LABELLED) -> DataFrame:
    """About ``size`` of the labels (``toxic`` is 0 or 1), chosen by a hash of the document's id; all where there are fewer."""
    labels = labels.where("toxic is not null").select(doc_id, "toxic")
    share = min(1.0, size / max(1, labels.count()))
    return labels.where(F.pmod(F.xxhash64(F.lit(3), doc_id), F.lit(1 << 20)) < int(share * (1 << 20)))


def train(labelled: DataFrame) -> ToxicityModel:
    """Fit a model to ``text`` and ``toxic`` of a bounded number of labelled documents.

    A first pass counts the documents that hold each word; only words that toxic
    documents hold much more often are sent to the driver, which fits their weights.
    Without documents of both labels nothing is toxic.
    """
    labelled = labelled.select("text", F.col("toxic").cast("long").alias("toxic"))

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, SLOTS + 1), np.int64)
        for batch in text_slices(batches, "text"):
            slots, sentence, document = sentence_words(binary_column(batch, "text"))
            toxic = batch.column("toxic").to_numpy()
            pairs = np.unique(document[sentence] * SLOTS + slots)
            np.add.at(counts, (toxic[pairs // SLOTS], pairs % SLOTS), 1)
            counts[:, SLOTS] += np.bincount(toxic, minlength=2)
        slots = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(slots), *(pa.array(n[slots]) for n in counts)], names=["slot", "clean", "toxic"])

    # One row per slot at most; the last slot counts the documents.
    totals = labelled.mapInArrow(counted, "slot long, clean long, toxic long").groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    counts = np.zeros((2, SLOTS + 1))
    counts[:, totals.column("slot").to_numpy()] = [totals.column("clean").to_numpy(), totals.column("toxic").to_numpy()]
    (clean, in_clean), (toxic, in_toxic) = ((n[SLOTS], n[:SLOTS]) for n in counts)
    if not clean or not toxic:
        return ToxicityModel(np.zeros(SLOTS), 0.0)
    share = toxic / (clean + toxic)
    ratio = np.log((in_toxic + 5 * share) / (in_clean + 5 * (1 - share)) * clean / toxic)
    telling = (in_clean + in_toxic >= MIN_DOCUMENTS) & (ratio >= MIN_RATIO)

    def worded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            slots, sentence, document = sentence_words(binary_column(batch, "text"))
            told = telling[slots]
            slots, sentence, n = slots[told], sentence[told], batch.num_rows
            first = np.searchsorted(document, np.arange(n))
            cuts = np.searchsorted(document[sentence], np.arange(n + 1)).astype(np.int32)
            by_text = lambda values: pa.ListArray.from_arrays(pa.array(cuts), pa.array(values.astype(np.int32)))
            columns = [by_text(slots), by_text(sentence - first[document[sentence]]), pa.array(np.bincount(document, minlength=n)), batch.column("toxic")]
            yield pa.RecordBatch.from_arrays(columns, names=["slots", "sentence", "n", "toxic"])

    found = labelled.mapInArrow(worded, "slots array<int>, sentence array<int>, n long, toxic long").toArrow().combine_chunks()
    slots, sentence = (found.column(name).combine_chunks() for name in ("slots", "sentence"))
    sizes, words = found.column("n").to_numpy(), slots.value_lengths().to_numpy()
    sentence = sentence.flatten().to_numpy() + np.repeat(np.cumsum(sizes) - sizes, words)
    labels = found.column("toxic").to_numpy() == 1
    return fit(slots.flatten().to_numpy(), sentence, np.repeat(np.arange(len(sizes)), sizes), labels, np.where(telling, 3 * ratio, 0.0))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_sentences``, the numbers (from 0) of the sentences to blame.

    Null and empty texts hold one harmless sentence. Columns of the same names are replaced.
    """
    docs = docs.drop("toxicity", "toxic_sentences")
    schema = StructType([*docs.schema, StructField("toxicity", DoubleType()), StructField("toxic_sentences", ArrayType(IntegerType()))])

    def judged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            slots, sentence, document = sentence_words(binary_column(batch, text))
            odds = model.sentences(slots, sentence, len(document))
            evidence = np.bincount(document, weights=blame(odds), minlength=batch.num_rows)
            blamed = np.flatnonzero(odds > 0)
            first = np.searchsorted(document, np.arange(batch.num_rows + 1))
            places = pa.ListArray.from_arrays(pa.array(np.searchsorted(blamed, first).astype(np.int32)), pa.array((blamed - first[document[blamed]]).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(-np.expm1(-evidence)), places], names=[*batch.schema.names, "toxicity", "toxic_sentences"])

    return docs.mapInArrow(judged, schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every stored document; a fifth of the labels, chosen by document id, is held out from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = sample_labels(read_table(spark, folder, "labels").where(~held_out))
    # The sample is bounded, so it goes to the texts instead of the other way round.
    scored = score_toxicity(docs, train(docs.join(F.broadcast(labels), "doc_id")))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "toxic_sentences",
    )

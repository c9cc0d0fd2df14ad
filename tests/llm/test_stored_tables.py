"""What the jobs over the stored tables return, compared with plain Python column by column."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest
import xxhash
from tokenizers import Tokenizer

from recordflow.llm import lines, near_duplicates, packing, repetition, shards, top_scores, toxicity

WORD = re.compile("[^\x20\x09-\x0d]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


@pytest.fixture(scope="module")
def texts(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    assert any(not row.text for row in rows)
    return {row.doc_id: row.text or "" for row in rows}


def test_packed_pieces(spark, odd_dir, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for doc_id, text in texts.items()}
    held, sequences = Counter(), defaultdict(list)
    for row in packing.packed_documents(spark, odd_dir).collect():
        piece = ids[row.doc_id][row.start : row.start + row.length]
        assert row.ids_crc32 == crc32(b"".join(i.to_bytes(4, "little") for i in piece)) and row.doc_tokens == len(ids[row.doc_id])
        held[row.doc_id] += row.length
        sequences[row.sequence_id].append((row.offset, row.length))
    assert held == {doc_id: len(i) for doc_id, i in ids.items()}
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))] and sum(n for _, n in parts) <= 2048


def test_base_figures_of_repetition(spark, odd_dir, texts):
    found = {row.doc_id: row for row in repetition.repetition_verdicts(spark, odd_dir).collect()}
    assert set(found) == set(texts)
    for doc_id, text in texts.items():
        words, seen, repeated = WORD.findall(text), set(), 0
        held = [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        counts, inside = Counter(windows), set()
        for i, window in enumerate(windows):
            if counts[window] > 1:
                inside.update(range(i, i + 5))
        repeated = len(inside)
        for line in held:
            seen.add(line)
        row = found[doc_id]
        failed = len(words) < 10 or 100 * repeated > 20 * len(words)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(held) - len(seen), repeated, failed
        )
        assert not (failed and row.kept)


def test_nearest_embeddings(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/embeddings.parquet").select("vec_id", "embedding").collect()
    vectors = {row.vec_id: [math.floor(256 * x) for x in row.embedding] for row in rows if row.embedding and all(x is not None and math.isfinite(x) for x in row.embedding)}
    want = set()
    for q in (i for i in vectors if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)}
    assert {(row.query_id, row.rank, row.vec_id, row.score) for row in top_scores.nearest_embeddings(spark, odd_dir).collect()} == want


def test_held_out_documents_and_verdicts_of_toxicity(spark, odd_dir, texts):
    found = toxicity.document_toxicity(spark, odd_dir).collect()
    assert sorted(row.doc_id for row in found) == sorted(texts)
    for row in found:
        assert row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) and 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.5)


def test_fingerprints_and_components(spark, odd_dir, texts):
    prints = {}
    for doc_id, text in texts.items():
        words = WORD.findall(lower(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
        prints[doc_id] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    label = {doc_id: doc_id for doc_id in prints}
    ids = sorted(prints)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if (prints[a] ^ prints[b]).bit_count() <= 4 and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    found = near_duplicates.near_duplicate_documents(spark, odd_dir).collect()
    assert sorted((row.doc_id, row.fingerprint, row.component_id) for row in found) == [(i, f"{prints[i]:016x}", label[i]) for i in ids]


def test_documents_without_repeated_lines(spark, odd_dir, texts):
    key = lambda line: lower(line.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(doc_id)
    want = []
    for doc_id, text in texts.items():
        held = text.split("\n")
        kept = [line for line in held if len(key(line)) < 40 or len(holders[key(line)]) < 5 or doc_id == max(holders[key(line)])]
        want.append((doc_id, len(held), len(held) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    found = lines.documents_without_repeated_lines(spark, odd_dir).collect()
    assert sorted((row.doc_id, row.n_lines, row.n_dropped, row.kept_sha256) for row in found) == sorted(want)


def test_shards(spark, odd_dir, texts):
    found = shards.document_shards(spark, odd_dir).collect()
    assert sorted(row.doc_id for row in found) == sorted(texts)
    slots = defaultdict(list)
    for row in found:
        data = texts[row.doc_id].encode()
        assert (row["size"], row.text_crc32, row.law, row.grown_shard) == (len(data) + 1, crc32(data), "rows", None)
        slots[row.shard].append(row.slot)
    assert sorted(slots) == list(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1

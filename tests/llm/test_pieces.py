"""Piece ids equal those of the SentencePiece library, and decoding gives the texts back."""

import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from recordflow.llm.pieces import MODEL, PieceModel, decode_pieces, encode_pieces, load_model


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def test_ids_equal_the_library(path):
    pick = random.Random(6)
    texts = ["", " ", "a", "  a   b\n\n\tc ", " " * 45 + "x", "漢字 é \U0001f600", "</s> <0x0A>", "\x00\r\n", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa"]
    for letters in ("etaoin shrdlu  xyé漢\n", "aab e  ", "the in er on re "):
        texts += ["".join(pick.choice(letters) for _ in range(pick.randrange(80))) for _ in range(1500)]
    ids = load_model(path).encode(pa.array([text.encode() for text in texts], pa.large_binary()))
    assert ids.to_pylist() == SentencePieceProcessor(model_file=path).encode(texts, num_threads=1)
    assert load_model(path).decode(ids).to_pylist() == texts


def test_runs_met_before_are_not_segmented_again(path, monkeypatch):
    model, segment, rows = PieceModel(path), PieceModel.segment, []
    monkeypatch.setattr(PieceModel, "segment", lambda self, codes, *more: rows.append(len(codes)) or segment(self, codes, *more))
    texts = pa.array([b"first words here", b"here words first", b"erst" * 100 + b" " + b"in" * 20], pa.large_binary())
    once = model.encode(texts)
    met = sum(rows)
    assert model.encode(texts) == once
    assert sum(rows) == met
    # A worker that has kept too much starts afresh and still finds the same ids.
    monkeypatch.setattr("recordflow.llm.pieces.KNOWN_BYTES", 0)
    assert model.encode(texts) == once
    assert sum(rows) == 2 * met


def test_tables_with_odd_texts(spark, path):
    rows = [(1, None), (2, ""), (3, "some text"), (3, "some text"), (None, "long " * 50_000)]
    # piece_ids clashes with a column that the operator adds.
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS piece_ids")
    found = decode_pieces(encode_pieces(docs, model=path), model=path).collect()
    assert [row.decoded for row in found] == [text or "" for _, text in rows]
    assert encode_pieces(docs.limit(0)).count() == 0

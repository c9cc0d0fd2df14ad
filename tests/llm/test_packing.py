"""Packed pieces give every document's tokens back, on invented texts."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from recordflow.llm.packing import hilbert_keys, pack_documents


def test_pieces_hold_every_token_once(spark):
    texts = [None, "", "a" + " " * 1_000_000 + "b", "\n" * 400_000, "a" * 300_000, "short", "a\n\n  b <|endoftext|> é漢", "many words here " * 900] + [f"text number {i} " * (i % 30) for i in range(60)]
    # offset clashes with a column of the result.
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, offset int")
    rows = pack_documents(docs, max_tokens=256).collect()
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert len(ids) == row.length > 0
        pieces[row.doc_id].append((row.start, ids))
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id, text in enumerate(texts):
        expected = [*reference.encode(text or "", add_special_tokens=False).ids, 1]
        assert [i for _, ids in sorted(pieces[doc_id]) for i in ids] == expected
    padding = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
        padding += 0 if end & (end - 1) == 0 else 256 - end
    assert padding == 0


def test_neighbours_on_the_curve_are_neighbours_in_space():
    side = np.arange(8)
    points = np.stack([axis.ravel() for axis in np.meshgrid(side, side, side)])
    keys = hilbert_keys(points, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[:, np.argsort(keys)], axis=1)).sum(axis=0) == 1).all()


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0

"""SentencePiece encoding and decoding of whole tables, in numpy.

Texts are cut wherever no piece of the model spans two neighbouring characters. A worker
keeps the ids of the runs it has met and segments only new ones. These advance together
through a Viterbi pass: at every position the hashes of all substrings that end there are looked up among
the sorted hashes of the pieces, the longest candidate that may stand there is
kept, and its start is stored as a backpointer.

For a BPE model piece scores are merge ranks and do not add up along a path. There a
candidate counts only if merging would have left the boundary to the piece before it
alone; exactly one candidate per position does, so the pass finds the model's own ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2

from recordflow.llm.text import binary_column, encoded, text_slices
from recordflow.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
SPACE = 0x2581
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
#: Stands for "never" among merge ranks.
LAST = np.iinfo(np.int64).max
#: Bytes of text encoded at once.
ENCODED_BYTES = 2 << 20
#: Bytes of runs, with their ids, that a worker keeps before it starts afresh.
KNOWN_BYTES = 48 << 20
#: Runs up to this length are segmented together; longer ones with those of similar length.
SHORT_RUN = 32


def substring_hash(prefixes: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Hashes of one column range of rows, from the hashes of their prefixes."""
    return prefixes[:, stop] - prefixes[:, start] * MULTIPLIER ** np.uint64(stop - start)


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes of each row of code points."""
    found = np.zeros((len(codes), codes.shape[1] + 1), np.uint64, order="F")
    for at in range(codes.shape[1]):
        found[:, at + 1] = found[:, at] * MULTIPLIER + codes[:, at].astype(np.uint64) + np.uint64(1)
    return found


def scattered(pairs: np.ndarray) -> np.ndarray:
    """20-bit hashes of pairs of piece ids."""
    return (pairs.astype(np.uint64) * MULTIPLIER) >> np.uint64(44)


class PieceModel:
    """The pieces of a SentencePiece model file, arranged for lookups over arrays."""

    def __init__(self, path: str):
        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            proto.ParseFromString(file.read())
        rules = proto.normalizer_spec
        if proto.trainer_spec.model_type != 2 or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not proto.trainer_spec.byte_fallback:
            raise ValueError("only BPE models with byte fallback that leave the text as it is are supported")
        self.dummy_prefix = rules.add_dummy_prefix
        texts = [piece.piece for piece in proto.pieces]
        kinds = [piece.type for piece in proto.pieces]
        self.byte_ids = np.zeros(256, np.int64)
        for at, (text, kind) in enumerate(zip(texts, kinds, strict=True)):
            if kind == BYTE:
                self.byte_ids[int(text[3:5], 16)] = at
        surface = {UNKNOWN: lambda text: " ⁇ ".encode(), CONTROL: lambda text: b"", BYTE: lambda text: bytes([int(text[3:5], 16)])}
        plain = lambda text: text.replace(chr(SPACE), " ").encode()
        self.surfaces = pa.array([surface.get(kind, plain)(text) for text, kind in zip(texts, kinds, strict=True)], pa.large_binary())

        ids = {text: at for at, (text, kind) in enumerate(zip(texts, kinds, strict=True)) if kind == NORMAL}
        # Runs of spaces all share one score and merge from the left; see join_spaces.
        self.space_runs = {len(text): at for text, at in ids.items() if not text.strip(chr(SPACE))}
        ids = {text: at for text, at in ids.items() if len(text) == 1 or text.strip(chr(SPACE))}
        scores = {text: proto.pieces[at].score for text, at in ids.items()}
        by_rank = sorted(ids, key=lambda text: -scores[text])
        self.rank = np.full(len(texts), -1, np.int64)
        self.left, self.right = np.full(len(texts), -1), np.full(len(texts), -1)
        usable = []
        for rank, text in enumerate(by_rank):
            halves = last_merge(text, scores)
            if halves is None:
                continue
            usable.append(text)
            # Single characters are there before any merge.
            self.rank[ids[text]] = rank if len(text) > 1 else -1
            if len(text) > 1:
                self.left[ids[text]], self.right[ids[text]] = (ids.get(half, -1) for half in halves)
        self.width = max(map(len, usable))
        self.keys, self.key_ids = self._hashed(usable, ids)
        # Most substrings are no piece; the first bits of their hashes tell that for nearly all of them.
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.keys >> np.uint64(44)] = True
        together = {text[at : at + 2] for text in usable for at in range(len(text) - 1)}
        # Characters that occur inside pieces are numbered from 1, so that a small table tells which pairs do.
        joining = sorted({letter for pair in together for letter in pair})
        self.letter = np.zeros(0x110000, np.uint16)
        self.letter[[ord(letter) for letter in joining]] = np.arange(1, len(joining) + 1)
        self.joinable = np.zeros((len(joining) + 1, len(joining) + 1), bool)
        for a, b in together:
            self.joinable[self.letter[ord(a)], self.letter[ord(b)]] = True
        # A pair of pieces may merge whenever its text is a piece, not only at that piece's own last merge.
        pairs = {(ids[t[:at]], ids[t[at:]]): self.rank[ids[t]] for t in usable for at in range(1, len(t)) if t[:at] in ids and t[at:] in ids}
        order = sorted(pairs)
        self.pairs = np.array([a << 32 | b for a, b in order], np.int64)
        self.pair_ranks = np.array([pairs[pair] for pair in order], np.int64)
        self.maybe_pair = np.zeros(1 << 20, bool)
        self.maybe_pair[scattered(self.pairs)] = True
        # The last answer of stay_apart for each hash of a pair: the pair, then one bit.
        self.answers = np.full(1 << 20, -1, np.int64)
        self.forget()

    def forget(self) -> None:
        """Drop the runs met so far."""
        self.runs, self.run_ids = pa.array([], pa.large_binary()), pa.array([], pa.list_(pa.int32()))

    @staticmethod
    def _hashed(texts: list[str], ids: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        hashes = np.array([prefix_hashes(np.array([[ord(c) for c in text]]))[0, -1] for text in texts], np.uint64)
        order = np.argsort(hashes)
        return hashes[order], np.array([ids[text] for text in texts])[order]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece ids of substring hashes, or -1."""
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, self.key_ids[at], -1)

    def stay_apart(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether merging leaves the boundary between two neighbouring pieces alone."""
        apart = np.ones(len(first), bool)
        known = np.flatnonzero((first >= 0) & (second >= 0))
        pairs = first[known] << 32 | second[known]
        slots = scattered(pairs)
        answers = self.answers[slots]
        new = np.flatnonzero(answers >> 1 != pairs)
        if len(new):
            answers[new] = pairs[new] << 1 | self._never_merge(first[known[new]], second[known[new]])
            self.answers[slots[new]] = answers[new]
        apart[known] = answers & 1
        return apart

    def _never_merge(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Work out ``stay_apart`` for pairs of pieces.

        Takes the merges inside both back, the latest first. If the two parts that then
        meet at the boundary could have merged before the merge just taken back, they
        would have, and the two pieces never come to stand side by side.
        """
        apart = np.ones(len(a), bool)
        open_, before = np.arange(len(a)), np.full(len(a), LAST)
        while len(open_):
            key = a << 32 | b
            rank = np.full(len(key), LAST)
            likely = np.flatnonzero(self.maybe_pair[scattered(key)])
            at = np.minimum(np.searchsorted(self.pairs, key[likely]), len(self.pairs) - 1)
            rank[likely] = np.where(self.pairs[at] == key[likely], self.pair_ranks[at], LAST)
            merged = rank < before
            apart[open_[merged]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            # Of equal merges the left one comes first, so the right one is taken back first.
            undo_left = rank_a > rank_b
            before = np.where(undo_left, rank_a, rank_b + 1)
            go_on = ~merged & (np.maximum(rank_a, rank_b) >= 0)
            a, b = np.where(undo_left, self.right[a], a), np.where(undo_left, b, self.left[b])
            go_on &= (a >= 0) & (b >= 0)
            open_, a, b, before = open_[go_on], a[go_on], b[go_on], before[go_on]
        return apart

    def segment(self, codes: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Token ids of each row of code points, of which the first ``lengths`` count; the longest rows come first."""
        n, length = codes.shape
        hashes = prefix_hashes(codes)
        # The pass works on columns.
        last = np.full((n, length + 1), -1, order="F")
        start = np.zeros((n, length + 1), np.int64, order="F")
        reached = np.zeros((n, length + 1), bool, order="F")
        reached[:, 0] = True
        for stop in range(1, length + 1):
            live = np.count_nonzero(lengths >= stop)
            best = np.zeros(live, np.int64)
            # One candidate at most is right, most often a long one, so a row is done once it has one.
            for size in range(min(self.width, stop), 0, -1):
                hashed = substring_hash(hashes[:live], stop - size, stop)
                rows = np.flatnonzero((best == 0) & reached[:live, stop - size] & (self.maybe[hashed >> np.uint64(44)] | (size == 1)))
                piece = self.find(hashed[rows])
                good = (piece >= 0) | (size == 1)
                if stop > size:
                    good[good] = self.stay_apart(last[rows[good], stop - size], piece[good])
                rows = rows[good]
                best[rows], last[rows, stop], start[rows, stop] = size, piece[good], stop - size
            reached[:live, stop] = best > 0
        tokens = np.full((n, length), -1)
        row, stop = np.arange(n), lengths
        ends = np.zeros((n, length), bool)
        while len(row):
            tokens[row, stop - 1], ends[row, stop - 1] = last[row, stop], True
            stop = start[row, stop]
            row, stop = row[stop > 0], stop[stop > 0]
        return self._with_bytes(tokens[ends], codes[ends], ends.sum(axis=1))

    def _with_bytes(self, tokens: np.ndarray, codes: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Spell characters without a piece (-1) as their UTF-8 bytes."""
        lengths = np.where(tokens < 0, 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF), 1)
        spelt = np.repeat(tokens, lengths)
        unknown = np.frombuffer(codes[tokens < 0].astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
        spelt[spelt < 0] = self.byte_ids[unknown]
        ends = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], np.cumsum(counts)))]
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(spelt.astype(np.int32)))

    def space_parts(self, n: int) -> list[int]:
        """Sizes of the pieces that ``n`` spaces in a row merge into, always the leftmost pair first."""
        parts: list[int] = []
        for _ in range(n):
            parts.append(1)
            while len(parts) > 1 and parts[-2] + parts[-1] in self.space_runs:
                parts[-2:] = [parts[-2] + parts[-1]]
        return parts

    def join_spaces(self, tokens: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge spaces that were left alone side by side in one text."""
        space = np.concatenate(([False], tokens == self.space_runs[1], [False]))
        same = np.concatenate(([False], owner[1:] == owner[:-1], [False]))
        first = np.flatnonzero(space[1:-1] & ~(space[:-2] & same[:-1]))
        size = np.flatnonzero(space[1:-1] & ~(space[2:] & same[1:])) - first + 1
        tokens, keep = tokens.copy(), ~space[1:-1]
        for n in np.unique(size):
            parts = self.space_parts(int(n))
            at = first[size == n][:, None] + np.arange(len(parts))
            tokens[at], keep[at] = [self.space_runs[part] for part in parts], True
        return tokens[keep], owner[keep]

    def ids_of_runs(self, runs: pa.LargeBinaryArray) -> pa.ListArray:
        """Token ids of distinct runs of UTF-32 text; only runs not met before are segmented."""
        if self.runs.nbytes + self.run_ids.nbytes > KNOWN_BYTES:
            self.forget()
        place = pc.index_in(runs, value_set=self.runs).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        new = np.flatnonzero(place < 0)
        if len(new):
            lengths = pc.binary_length(runs).to_numpy()[new] // 4
            by_length = np.argsort(-lengths, kind="stable")
            new, lengths = new[by_length], lengths[by_length]
            group = np.where(lengths <= SHORT_RUN, 0, np.ceil(np.log2(lengths)))
            members = [new[group == one] for one in np.unique(group)]
            order = np.concatenate(members)
            place[order] = len(self.runs) + np.arange(len(order))
            self.run_ids = pa.concat_arrays([self.run_ids, *(self._segmented(runs.take(pa.array(some))) for some in members)])
            self.runs = pa.concat_arrays([self.runs, runs.take(pa.array(order))])
        return self.run_ids.take(pa.array(place))

    def _segmented(self, runs: pa.LargeBinaryArray) -> pa.ListArray:
        lengths = pc.binary_length(runs).to_numpy() // 4
        codes = np.zeros((len(runs), lengths.max()), np.int64)
        codes[np.arange(codes.shape[1]) < lengths[:, None]] = np.frombuffer(b"".join(runs.to_pylist()), "<u4")
        return self.segment(codes, lengths)

    def encode(self, texts: pa.LargeBinaryArray) -> pa.ListArray:
        """Token ids of each text."""
        prefix = chr(SPACE) if self.dummy_prefix else ""
        spelt = [(prefix + text.decode("utf-8", "replace").replace(" ", chr(SPACE))).encode("utf-32-le") if text else b"" for text in texts.to_pylist()]
        codes = np.frombuffer(b"".join(spelt), "<u4")
        sizes = np.array([len(text) // 4 for text in spelt], np.int64)
        if not len(codes):
            return pa.array([[] for _ in spelt], pa.list_(pa.int32()))
        letters = self.letter[codes]
        begins = np.concatenate(([True], ~self.joinable[letters[:-1], letters[1:]]))
        begins[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
        starts = np.flatnonzero(begins)
        run, distinct = encoded(codes.view(np.uint8), 4 * np.diff(np.append(starts, len(codes))))
        tokens = self.ids_of_runs(distinct).take(pa.array(run))
        owner = np.repeat(np.repeat(np.arange(len(sizes)), sizes)[starts], tokens.value_lengths().to_numpy())
        ids, owner = self.join_spaces(tokens.flatten().to_numpy(), owner)
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(sizes) + 1)).astype(np.int32)), pa.array(ids.astype(np.int32)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Texts of lists of token ids; bytes that are not UTF-8 become replacement characters."""
        surfaces = self.surfaces.take(ids.flatten())
        offsets = np.concatenate(([0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())))
        texts = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(offsets), surfaces).cast(pa.list_(pa.large_binary())), pa.scalar(b"", pa.large_binary()))
        cut = 1 if self.dummy_prefix else 0
        return pa.array([(text[cut:] if text.startswith(b" ") else text).decode("utf-8", "replace") for text in texts.to_pylist()], pa.string())


def last_merge(text: str, scores: dict[str, float]) -> tuple[str, str] | None:
    """The two parts whose merge makes a piece, the text itself for one character, or None if merging never gets there."""
    parts = list(text)
    if len(parts) == 1:
        return text, text
    while len(parts) > 2:
        options = [(-scores[a + b], at) for at, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in scores]
        if not options:
            return None
        at = min(options)[1]
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


@cache
def load_model(path: str) -> PieceModel:
    """The model of a file, loaded once per worker process."""
    return PieceModel(path)


def _model(path: str | None) -> PieceModel:
    return load_model(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


def encode_pieces(docs: DataFrame, *, text: str = "text", ids: str = "piece_ids", model: str | None = None) -> DataFrame:
    """Add each text's token ids; null and empty texts have none.

    ``model`` is a file that every executor can open, by default the one in the folder
    that TOKENIZER_DIR names there. A column named like ``ids`` is replaced.
    """
    docs = docs.drop(ids)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text, ENCODED_BYTES):
            yield pa.RecordBatch.from_arrays([*batch.columns, _model(model).encode(binary_column(batch, text))], names=[*batch.schema.names, ids])

    return docs.mapInArrow(encode, StructType([*docs.schema, StructField(ids, ArrayType(IntegerType()))]))


def decode_pieces(docs: DataFrame, *, ids: str = "piece_ids", text: str = "decoded", model: str | None = None) -> DataFrame:
    """Add the text that each list of token ids stands for; null lists give empty texts."""
    docs = docs.drop(text)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, _model(model).decode(batch.column(ids))], names=[*batch.schema.names, text])

    return docs.mapInArrow(decode, StructType([*docs.schema, StructField(text, StringType())]))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every stored document; report its token count, a digest of the ids and whether the text came back."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    both = decode_pieces(encode_pieces(docs))
    return both.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.xxhash64("piece_ids").alias("ids_hash"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )

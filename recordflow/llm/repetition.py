"""Quality rules on how much a text repeats itself, found with suffix arrays.

A suffix array over the words of each text sorts all its suffixes; neighbours in that
order share the longest prefixes, so the intervals of long common prefixes are the
text's maximal repeated passages. The union of their spans gives the share of the text
that is repeated, and the longest common prefix is its longest repeat. Texts are
handled whole, many at a time, in numpy inside Spark tasks; no row leaves its task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from recordflow.llm.text import binary_column, byte_table, encoded, joined_bytes, text_slices, word_bounds
from recordflow.sources.tables import read_table

SYMBOLS = byte_table(b"#*$%&|<>")
WINDOW = 5
MIN_WORDS = 10
MAX_WINDOW_PERCENT = 20

#: Repeated passages count from this many words on if they make up a part of the text that language alone does not explain.
MIN_REPEAT = 3
#: That part: a short passage's words, over all of its places, as a share of the text's words.
MIN_SHARE = 0.01
#: Passages of this many words do not recur by chance; they count however rare they are.
LONG_REPEAT = 10
#: Most of a text's words that repeated passages may cover.
MAX_COVERED = 0.3
#: Most words that a passage found twice in a text may have.
MAX_REPEAT = 100

FIELDS = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "covered_words": "long",
    "longest_repeat": "long",
}


def repeat_lengths(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest passage from there that its text holds twice.

    ``words`` numbers the words of several texts in order and ``owner`` their texts.
    Suffixes are sorted by prefix doubling; a suffix whose rank is settled takes no
    part in later passes, so the work falls off with the length of the repeats.
    """
    n = len(words)
    if n == 0:
        return np.zeros(0, np.int64)
    key = owner * (int(words.max()) + 1) + words
    suffixes = np.argsort(key, kind="stable")
    rank = np.full(n + 1, -1, np.int32)
    places, members, levels, step = np.arange(n), suffixes, [], 1
    sorted_key = key[suffixes]
    while True:
        first = np.concatenate(([True], sorted_key[1:] != sorted_key[:-1]))
        starts = np.flatnonzero(first)
        sizes = np.diff(np.append(starts, len(first)))
        rank[members] = np.repeat(places[starts], sizes)
        levels.append(rank.copy())
        shared = np.repeat(sizes > 1, sizes)
        places, members = places[shared], members[shared]
        if not len(members):
            break
        after = np.minimum(members + step, n)
        follows = np.where(owner[np.minimum(after, n - 1)] == owner[members], rank[after], -1)
        sorted_key = rank[members].astype(np.int64) * (n + 2) + follows + 1
        order = np.argsort(sorted_key, kind="stable")
        sorted_key, members = sorted_key[order], members[order]
        suffixes[places] = members
        step *= 2
    left, right = suffixes[:-1], suffixes[1:]
    near = np.flatnonzero(levels[0][left] == levels[0][right])
    left, right = left[near], right[near]
    common = np.zeros(len(near), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        same = levels[level][np.minimum(left + common, n)] == levels[level][np.minimum(right + common, n)]
        common += same.astype(np.int64) << level
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, left, common)
    np.maximum.at(longest, right, common)
    return longest


def covered(lengths: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in a repeated passage of ``least`` words or more."""
    starts = np.flatnonzero(lengths >= least)
    change = np.zeros(len(lengths) + 1, np.int64)
    change[starts] += 1
    np.subtract.at(change, starts + lengths[starts], 1)
    return np.cumsum(change[:-1]) > 0


def telling(words: np.ndarray, owner: np.ndarray, lengths: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in a repeated passage that tells something about its text.

    Long texts repeat short phrases by chance, but each of them makes up the same small
    share of the text at any length. So passages of ``least`` words count if they are
    frequent for the text's length, and those of ``LONG_REPEAT`` words always.
    """
    starts = np.flatnonzero(lengths >= least)
    phrase = words[starts].astype(np.int64)
    for step in range(1, least):
        phrase = np.unique(phrase * (len(words) + 1) + words[starts + step], return_inverse=True)[1]
    _, phrase, places = np.unique(owner[starts] * (len(words) + 1) + phrase, return_inverse=True, return_counts=True)
    frequent = places[phrase] * least >= MIN_SHARE * np.bincount(owner)[owner[starts]]
    short = np.zeros(len(words), np.int64)
    short[starts[frequent]] = least
    return covered(short, least) | covered(lengths, max(least, LONG_REPEAT))


def measure(texts: pa.LargeBinaryArray, min_repeat: int = MIN_REPEAT) -> dict[str, np.ndarray]:
    """The figures of ``FIELDS`` for each text."""
    data, offsets = joined_bytes(texts)
    n = len(texts)
    inside, starts, ends = word_bounds(data)
    within = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])
    owner = np.searchsorted(offsets, starts, side="right") - 1
    words, _ = encoded(data[inside], ends - starts)
    lengths = repeat_lengths(words, owner)

    breaks = np.flatnonzero(data == 10)
    lines, _ = encoded(data[data != 10], np.diff(np.concatenate(([-1], breaks))) - 1)
    holds_word = np.diff(np.searchsorted(starts, np.concatenate(([0], breaks)))) > 0
    line_owner = (np.searchsorted(offsets, breaks, side="right") - 1)[holds_word]
    distinct = np.unique(line_owner * (len(breaks) + 1) + lines[holds_word]) // (len(breaks) + 1)

    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, owner, lengths)
    per_text = lambda flags: np.bincount(owner[flags], minlength=n)
    return {
        "n_words": np.bincount(owner, minlength=n),
        "word_chars": within(inside & ((data & 0xC0) != 0x80)),
        "n_symbols": within(SYMBOLS[data]),
        "n_dup_lines": np.bincount(line_owner, minlength=n) - np.bincount(distinct, minlength=n),
        "n_repeat_words": per_text(covered(lengths, WINDOW)),
        "covered_words": per_text(telling(words, owner, lengths, min_repeat)),
        "longest_repeat": longest,
    }


def with_repetition(docs: DataFrame, text: str = "text", min_repeat: int = MIN_REPEAT) -> DataFrame:
    """Add the figures of ``FIELDS`` to each document; null texts count as empty.

    Columns of ``docs`` with the same names as the figures are replaced.
    """
    docs = docs.drop(*FIELDS)
    names = docs.columns

    def figures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            found = measure(binary_column(batch, text), min_repeat)
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(found[k], pa.int64()) for k in FIELDS)], names=[*names, *FIELDS])

    schema = StructType([*docs.schema])
    for name, kind in FIELDS.items():
        schema = schema.add(name, kind)
    return docs.mapInArrow(figures, schema)


def judge_repetition(
    docs: DataFrame, text: str = "text", min_repeat: int = MIN_REPEAT, max_covered: float = MAX_COVERED, max_repeat: int = MAX_REPEAT
) -> DataFrame:
    """Add the repetition figures, ``base_failed`` and ``kept`` to each document.

    ``base_failed`` marks texts under ten words, and those with over a fifth of their
    words in five-word windows found twice. Of the others, ``kept`` is true where
    repeated passages cover at most ``max_covered`` of the words and none is longer than
    ``max_repeat`` words. Passages count from ``min_repeat`` words on if they are frequent
    for the text's length, and from ``LONG_REPEAT`` words on always. Empty and null texts fail.
    """
    judged = with_repetition(docs.drop("base_failed", "kept"), text, min_repeat)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_WINDOW_PERCENT * F.col("n_words"))
    within = (F.col("covered_words") <= max_covered * F.col("n_words")) & (F.col("longest_repeat") <= max_repeat)
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & within)


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document of the stored corpus by how much it repeats itself."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return judge_repetition(docs).drop("text")

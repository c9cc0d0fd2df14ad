"""Licence notices in documents: a trained paragraph classifier, confirmed against templates.

A paragraph is a line of text, or several lines that one notice is wrapped over. A
logistic regression over word one- and two-grams tells which licence family a paragraph
belongs to, or that it is none. It is trained on pieces of
the families' usual notices and on paragraphs of the corpus at hand. Its scores are
calibrated on examples kept aside, so that the class "unknown" gets an honest share. A
predicted family counts only if the paragraph also shares enough word pairs with one of
that family's templates. Other paragraphs that put a work under a licence are reported
as "unknown".
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from recordflow.llm.text import binary_column, byte_table, encoded, joined_bytes, text_slices
from recordflow.sources.tables import read_table

UNKNOWN = "unknown"

#: Usual notices of each licence family, in lower case and without punctuation marks that vary.
TEMPLATES = {
    "Apache-2.0": [
        "licensed under the apache license version 2.0",
        "licensed under the apache license version 2.0 the license you may not use this file except in compliance with the license you may obtain a copy of the license at http www.apache.org licenses license-2.0",
        "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    ],
    "MIT": [
        "released under the mit license",
        "licensed under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction",
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    ],
    "GPL": [
        "this work is licensed under the gnu general public license version 3",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
        "you should have received a copy of the gnu general public license along with this program",
    ],
    "LGPL": [
        "licensed under the gnu lesser general public license version 2.1",
        "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation",
    ],
    "AGPL": [
        "licensed under the gnu affero general public license version 3",
        "under the terms of the gnu affero general public license as published by the free software foundation",
    ],
    "BSD": [
        "licensed under the bsd 3-clause license",
        "use of this source code is governed by a bsd-style license that can be found in the license file",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    ],
    "MPL-2.0": [
        "licensed under the mozilla public license version 2.0",
        "this source code form is subject to the terms of the mozilla public license v 2.0 if a copy of the mpl was not distributed with this file you can obtain one at http mozilla.org mpl 2.0",
    ],
    "CC-BY-NC": [
        "licensed under cc by-nc 4.0",
        "this work is licensed under a creative commons attribution-noncommercial 4.0 international license",
    ],
    "CC-BY": [
        "licensed under cc by 4.0",
        "this work is licensed under a creative commons attribution 4.0 international license",
    ],
    "CC0": [
        "released under cc0 1.0",
        "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work cc0 1.0 universal",
    ],
    "CC-BY-SA": [
        "licensed under cc by-sa 4.0",
        "this work is licensed under a creative commons attribution-sharealike 4.0 international license",
    ],
    "CC-BY-ND": [
        "licensed under cc by-nd 4.0",
        "this work is licensed under a creative commons attribution-noderivatives 4.0 international license",
    ],
    "CC-BY-NC-SA": [
        "licensed under cc by-nc-sa 4.0",
        "this work is licensed under a creative commons attribution-noncommercial-sharealike 4.0 international license",
    ],
    "CC-BY-NC-ND": [
        "licensed under cc by-nc-nd 4.0",
        "this work is licensed under a creative commons attribution-noncommercial-noderivatives 4.0 international license",
    ],
    "ISC": [
        "licensed under the isc license",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "EPL": [
        "licensed under the eclipse public license version 2.0",
        "this program and the accompanying materials are made available under the terms of the eclipse public license 2.0",
    ],
    "BSL-1.0": ["distributed under the boost software license version 1.0"],
    "Unlicense": ["this is free and unencumbered software released into the public domain"],
}
#: Identifiers of the families in SPDX tags.
SPDX = {
    "Apache-2.0": "apache-2.0",
    "MIT": "mit",
    "GPL": "gpl-2.0 gpl-2.0-only gpl-2.0-or-later gpl-3.0 gpl-3.0-only gpl-3.0-or-later",
    "LGPL": "lgpl-2.1 lgpl-2.1-only lgpl-2.1-or-later lgpl-3.0 lgpl-3.0-only lgpl-3.0-or-later",
    "AGPL": "agpl-3.0 agpl-3.0-only agpl-3.0-or-later",
    "BSD": "bsd-2-clause bsd-3-clause",
    "MPL-2.0": "mpl-2.0",
    "CC-BY-NC": "cc-by-nc-4.0",
    "CC-BY": "cc-by-4.0",
    "CC0": "cc0-1.0",
    "CC-BY-SA": "cc-by-sa-4.0",
    "CC-BY-ND": "cc-by-nd-4.0",
    "CC-BY-NC-SA": "cc-by-nc-sa-4.0",
    "CC-BY-NC-ND": "cc-by-nc-nd-4.0",
    "ISC": "isc",
    "EPL": "epl-2.0",
    "BSL-1.0": "bsl-1.0",
    "Unlicense": "unlicense",
}
TEMPLATES = {family: [*notices, *(f"spdx-license-identifier {name}" for name in SPDX[family].split())] for family, notices in TEMPLATES.items()}
FAMILIES = [UNKNOWN, *TEMPLATES]

#: Corpus paragraphs used as examples of the class "unknown", about.
CORPUS_EXAMPLES = 2000
MIN_PROBABILITY = 0.5
#: Share of word pairs that a paragraph and a template must have in common, seen from the shorter one.
MIN_SHARED = 0.6

#: Words that a licence notice of any family holds, and the phrases, one of which puts a work under it.
LICENCE_WORD = re.compile(rb"(sub|re|dual-|un)?licen[sc]e|spdx-licen[sc]e")
PUTS_UNDER = re.compile(rb"\b(licen[sc]ed|released|distributed|published|available|provided) (only )?under\b|\b(governed|covered) by\b.*licen[sc]e|\bunder the terms\b|\bsubject to the (terms|.*licen[sc]e)|spdx-license-identifier")

SENTENCE_END = byte_table(b".!?")
APART = byte_table(b" \t\n\v\f\r,;:!?()[]{}<>\"'*/#|$%&")
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)


@dataclass
class Words:
    """All words of some texts: each one's number among the ``distinct`` ones, its line, and whether it may start a notice."""

    numbers: np.ndarray
    distinct: pa.Array
    line: np.ndarray
    fresh: np.ndarray
    owner: np.ndarray


def words_of(texts: pa.LargeBinaryArray) -> Words:
    """Read the words of texts; ``owner`` tells the text of each line.

    A word may start a notice if it is capitalised or follows the end of a sentence.
    """
    written, offsets = joined_bytes(texts)
    data = LOWER[written]
    inside = ~APART[data]
    # A full stop belongs to a word only inside it, as in "2.0".
    inside &= ~((data == ord(".")) & np.append(APART[data[1:]], True))
    change = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False]))))
    starts, ends = change[::2], change[1::2]
    numbers, distinct = encoded(data[inside], ends - starts)
    fresh = (written[starts] != data[starts]) | np.concatenate(([True], SENTENCE_END[data[ends[:-1]]]))[: len(starts)]
    breaks = np.flatnonzero(data == 10)
    return Words(numbers, distinct, np.searchsorted(breaks, starts), fresh, np.searchsorted(offsets, breaks, side="right") - 1)


@dataclass
class LicenceModel:
    """Weights of the grams that occur in templates; all other words only count by their share."""

    vocabulary: dict[bytes, int]
    pairs: np.ndarray
    openings: np.ndarray
    weights: np.ndarray
    templates: list[tuple[int, np.ndarray]]

    def known(self, words: Words) -> np.ndarray:
        """Each word's place in the vocabulary, or -1."""
        return np.array([self.vocabulary.get(word, -1) for word in words.distinct.to_pylist()] or [-1], np.int64)[words.numbers]

    def known_pairs(self, known: np.ndarray, paragraph: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of words that templates hold: where each one starts, and which it is."""
        single = np.flatnonzero(known >= 0)
        double = single[:-1][(np.diff(single) == 1) & (paragraph[single[:-1]] == paragraph[single[1:]])]
        key = known[double] * len(self.vocabulary) + known[double + 1]
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        held = self.pairs[at] == key
        return double[held], at[held]

    def paragraphs(self, words: Words, known: np.ndarray) -> np.ndarray:
        """The paragraph of each word, named by its first line.

        A line goes on with the paragraph of the line before if both consist mostly of words
        and word pairs of templates, unless it opens like a template.
        """
        if not len(known):
            return words.line
        place, pair = self.known_pairs(known, words.line)
        lines, heads, sizes = np.unique(words.line, return_index=True, return_counts=True)
        row = np.repeat(np.arange(len(lines)), sizes)
        wording = (2 * np.bincount(row[place], minlength=len(lines)) >= sizes - 1) & (2 * np.bincount(row, known >= 0, len(lines)) >= sizes)
        opens = np.zeros(len(known), bool)
        opens[place[np.isin(pair, self.openings)]] = True
        opens = (opens & words.fresh)[heads]
        goes_on = wording[1:] & wording[:-1] & ~opens[1:] & (np.diff(lines) == 1) & (np.diff(words.owner[lines]) == 0)
        first = np.concatenate(([True], ~goes_on))
        return lines[first][np.cumsum(first) - 1][row]

    def grams(self, known: np.ndarray, paragraph: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Known words and word pairs, and the paragraph of each."""
        single = np.flatnonzero(known >= 0)
        place, pair = self.known_pairs(known, paragraph)
        return np.concatenate([known[single], len(self.vocabulary) + pair]), np.concatenate([paragraph[single], paragraph[place]])

    def features(self, grams: np.ndarray, paragraph: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """One row per paragraph: its known grams, scaled by its length; the share of unknown words; one."""
        width = len(self.vocabulary) + len(self.pairs)
        rows = np.zeros((len(sizes), width + 2), np.float32)
        np.add.at(rows, (paragraph, grams), 1)
        rows[:, width] = 1 - rows[:, : len(self.vocabulary)].sum(axis=1) / np.maximum(sizes, 1)
        rows[:, :width] /= np.sqrt(np.maximum(sizes, 1))[:, None]
        rows[:, width + 1] = 1
        return rows

    def shared(self, grams: np.ndarray, size: int, family: int) -> float:
        """Largest share of word pairs in common with one of the family's templates, seen from the shorter text."""
        own = np.unique(grams[grams >= len(self.vocabulary)])
        return max((len(np.intersect1d(own, pairs)) / max(1, min(size - 1, len(pairs))) for at, pairs in self.templates if at == family), default=0.0)


def licence_notices(words: Words, paragraph: np.ndarray) -> np.ndarray:
    """The paragraphs that put a work under some licence, whatever its family."""
    telling = np.array([bool(LICENCE_WORD.match(word)) for word in words.distinct.to_pylist()] or [False])
    likely = np.unique(paragraph[telling[words.numbers]])
    starts, ends = np.searchsorted(paragraph, likely), np.searchsorted(paragraph, likely, side="right")
    joined = (b" ".join(words.distinct.take(pa.array(words.numbers[a:b])).to_pylist()) for a, b in zip(starts, ends, strict=True))
    return likely[np.array([bool(PUTS_UNDER.search(text)) for text in joined], bool)]


def chances(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probability of each family for rows of features."""
    scores = rows @ weights
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def examples(corpus: list[str], seed: int = 5) -> tuple[list[str], np.ndarray]:
    """Labelled paragraphs: whole and partial notices amid other words, and text that is none."""
    pick = np.random.default_rng(seed)
    texts, labels = [], []
    notice_words = [word for notices in TEMPLATES.values() for notice in notices for word in notice.split()]
    others = lambda least: [f"other{n}" for n in pick.integers(0, 99, int(pick.integers(least, 4)))]
    for family, notices in enumerate(TEMPLATES.values(), 1):
        for notice in notices:
            words = notice.split()
            for turn in range(40):
                # A few words out of a long notice are ordinary language.
                phrase = turn % 4 == 3 and len(words) > 12
                size = int(pick.integers(3, 7)) if phrase else len(words) if turn % 2 else int(pick.integers(min(9, len(words)), len(words) + 1))
                start = int(pick.integers(0, len(words) - size + 1))
                part = [word for word in words[start : start + size] if pick.random() > 0.05]
                texts.append(" ".join([*others(int(phrase)), *part, *others(0)]))
                labels.append(0 if phrase else family)
    for _ in range(600):
        texts.append(" ".join(pick.choice(notice_words, int(pick.integers(1, 30)))))
        labels.append(0)
    notice = re.compile("licen[sc]e|copyright|permission", re.IGNORECASE)
    plain = [text for text in corpus if not notice.search(text)]
    return [*texts, *plain], np.array([*labels, *([0] * len(plain))])


def train(corpus: list[str], steps: int = 300, rate: float = 0.05) -> LicenceModel:
    """Fit the classifier on templates and on ``corpus`` paragraphs, then calibrate it on a fifth kept aside."""
    notices = [(family, notice.split()) for family, texts in enumerate(TEMPLATES.values(), 1) for notice in texts]
    vocabulary = {word.encode(): at for at, word in enumerate(sorted({word for _, words in notices for word in words}))}
    number = lambda words: np.array([vocabulary[word.encode()] for word in words])
    keys = [number(words)[:-1] * len(vocabulary) + number(words)[1:] for _, words in notices]
    pairs = np.unique(np.concatenate(keys))
    templates = [(family, np.unique(len(vocabulary) + np.searchsorted(pairs, key))) for (family, _), key in zip(notices, keys, strict=True)]
    openings = np.unique(np.searchsorted(pairs, [key[0] for key in keys]))
    model = LicenceModel(vocabulary, pairs, openings, np.zeros((len(vocabulary) + len(pairs) + 2, len(FAMILIES)), np.float32), templates)

    texts, labels = examples(corpus)
    words = words_of(pa.array([text.replace("\n", " ").encode() for text in texts], pa.large_binary()))
    sizes = np.bincount(words.line, minlength=len(texts))
    rows, wanted = model.features(*model.grams(model.known(words), words.line), sizes), np.eye(len(FAMILIES), dtype=np.float32)[labels]
    aside = np.arange(len(labels)) % 5 == 0
    mean, square = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for step in range(1, steps + 1):
        slope = rows[~aside].T @ (chances(rows[~aside], model.weights) - wanted[~aside]) / (~aside).sum() + 1e-5 * model.weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        model.weights -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    loss = lambda scale: -np.log(np.maximum((chances(rows[aside], scale * model.weights) * wanted[aside]).sum(axis=1), 1e-12)).mean()
    model.weights *= min(np.linspace(0.2, 3, 29), key=loss)
    return model


def corpus_paragraphs(docs: DataFrame, text: str = "text", size: int = CORPUS_EXAMPLES) -> list[str]:
    """The first line with text of about ``size`` documents, chosen by a hash of the text."""
    share = min(1.0, size / max(1, docs.count()))
    lines = docs.where(F.pmod(F.xxhash64(F.lit(9), text), F.lit(1 << 20)) < int(share * (1 << 20)))
    lines = lines.select(F.substring(F.regexp_extract(text, r"(\S.*)", 1), 1, 1000).alias("line")).distinct().limit(2 * size)
    return sorted(row.line for row in lines.collect() if row.line)


def find_licences(docs: DataFrame, model: LicenceModel, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each licence notice: document id, ``paragraph`` (number of its first line, from 0), ``family``, ``probability``, ``shared``.

    Notices of no known family are reported as ``unknown``, with nothing ``shared``.
    Null and empty texts hold none; a notice that occurs twice is reported twice.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    fields = [StructField("paragraph", IntegerType()), StructField("family", StringType()), StructField("probability", DoubleType()), StructField("shared", DoubleType())]

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = words_of(binary_column(batch, "text"))
            known_words = model.known(words)
            places, owner = model.paragraphs(words, known_words), words.owner
            sizes = np.bincount(places, minlength=len(owner))
            grams, paragraph = model.grams(known_words, places)
            # A notice of a known family shares word pairs with a template; other paragraphs need no scoring.
            notices = licence_notices(words, places)
            likely = np.union1d(paragraph[grams >= len(model.vocabulary)], notices).astype(np.int64)
            inside = np.isin(paragraph, likely)
            grams, place = grams[inside], np.searchsorted(likely, paragraph[inside])
            order = np.argsort(place, kind="stable")
            grams, place = grams[order], place[order]
            hits = []
            for start in range(0, len(likely), 1000):
                low, high = np.searchsorted(place, [start, start + 1000])
                part = likely[start : start + 1000]
                odds = chances(model.features(grams[low:high], place[low:high] - start, sizes[part]), model.weights)
                known = (odds.argmax(axis=1) > 0) & (odds.max(axis=1) >= MIN_PROBABILITY)
                noticed = np.isin(part, notices)
                for at in np.flatnonzero(known | noticed):
                    family = int(odds[at].argmax())
                    a, b = np.searchsorted(place, [start + at, start + at + 1])
                    shared = model.shared(grams[a:b], int(sizes[part[at]]), family) if known[at] else 0.0
                    if shared >= MIN_SHARED:
                        hits.append((int(part[at]), FAMILIES[family], float(odds[at, family]), shared))
                    elif noticed[at]:
                        hits.append((int(part[at]), UNKNOWN, float(odds[at, 0]), 0.0))
            first = np.searchsorted(owner, np.arange(batch.num_rows))
            rows = np.array([owner[hit[0]] for hit in hits], np.int64)
            places = np.array([hit[0] for hit in hits], np.int64) - first[rows]
            columns = [pa.array([hit[k] for hit in hits], kind) for k, kind in ((1, pa.string()), (2, pa.float64()), (3, pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), pa.array(places.astype(np.int32)), *columns], names=["doc_id", *(f.name for f in fields)])

    return source.mapInArrow(found, StructType([source.schema["doc_id"], *fields]))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Report every licence notice in the stored corpus with its family."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_licences(docs, train(corpus_paragraphs(docs)))

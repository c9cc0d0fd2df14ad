"""Repetition figures against a count of every passage, on invented texts."""

import random
import re
from collections import Counter
from pydoc_data.topics import topics

from recordflow.llm.repetition import FIELDS, judge_repetition

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text, min_repeat=3):
    words = WORD.findall(text or "")
    lines, seen, copies = (text or "").split("\n"), set(), 0
    for line in lines:
        if WORD.search(line):
            copies += line in seen
            seen.add(line)

    def repeated(length):
        counts = Counter(tuple(words[i : i + length]) for i in range(len(words) - length + 1))
        return {j for i in range(len(words) - length + 1) if counts[tuple(words[i : i + length])] > 1 for j in range(i, i + length)}

    longest = max((k for k in range(1, len(words) + 1) if repeated(k)), default=0)
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (len(words), sum(map(len, words)), symbols, copies, len(repeated(5)), len(repeated(min_repeat)), longest)


def invented_texts():
    pick = random.Random(5)
    texts = [None, "", " \n\t ", "one", "a b c", "é " * 12, "spam " * 70, "x\n\nx\n x\nx", "#tag <b> & 100%\v|\f$"]
    for size in (12, 40, 90):
        texts += ["".join(pick.choice(["a", "b", "ç", "dd"]) + pick.choice([" ", "\n", "  "]) for _ in range(size)) for _ in range(6)]
        texts += [" ".join(str(pick.randrange(10**6)) for _ in range(size)) for _ in range(3)]
    return texts


def test_figures_match_a_count_of_all_passages(spark):
    rows = [(i, text, "extra") for i, text in enumerate(invented_texts())]
    # n_words and kept clash with columns that the operator adds.
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string").selectExpr("*", "'x' AS kept")
    found = {row.doc_id: row for row in judge_repetition(docs).collect()}
    assert len(found) == len(rows)
    for doc_id, text, _ in rows:
        assert tuple(found[doc_id][name] for name in FIELDS) == expected(text), text


def test_verdicts(spark):
    clean = " ".join(f"w{i}" for i in range(300))
    phrase = " ".join(f"buy now cheap x{i}" for i in range(40))
    passage = " ".join(f"p{i}" for i in range(110))
    long = passage + " " + " ".join(f"q{i}" for i in range(2000)) + " " + passage
    rows = [(1, clean), (2, "too short"), (3, clean + " " + clean), (4, phrase), (5, long), (6, None), (7, clean)]
    found = {row.doc_id: (row.base_failed, row.kept) for row in judge_repetition(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (False, True), 2: (True, False), 3: (True, False), 4: (False, False), 5: (False, False), 6: (True, False), 7: (False, True)}


def test_long_prose_is_kept_and_long_junk_is_not(spark):
    # Python's own manual: about 39,000 words of natural language, each paragraph once.
    prose = "\n".join(sorted({part for topic in topics.values() for part in topic.split("\n\n") if len(part.split()) >= 30}))
    phrases = ["buy now cheap", "order it today", "click this link"]
    junk = " ".join(f"{phrases[i % 3]} x{i}" for i in range(4000))
    found = judge_repetition(spark.createDataFrame([(1, prose), (2, junk)], "doc_id long, text string")).collect()
    assert {row.doc_id: (row.base_failed, row.kept) for row in found} == {1: (False, True), 2: (False, False)}


def test_empty_table(spark):
    assert judge_repetition(spark.createDataFrame([], "doc_id long, text string")).count() == 0

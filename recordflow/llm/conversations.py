"""Repair of conversations whose turns are missing, doubled, cut off or out of turn.

A sound conversation is an optional system turn and then pairs of user and assistant
turns, or nothing at all. Turns are kept, deleted, given another role or inserted, at the
least total cost. What an edit costs depends only on a turn's role and fault, so each
conversation is written as a signature, one letter per turn. The distinct signatures form
an automaton that shares equal endings: a node stands for one ending, and holds for each
state of the grammar what the rest costs at least and the edit to make first. Spark deals
the signatures out sorted from the end, so each task builds the nodes of its stretch once,
for all conversations that end alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from recordflow.operators.versions import with_neighbours

#: What separates words, and what ends a finished turn.
WHITE = " \t\n\v\f\r"
ENDS = [".", "!", "?"]

#: Initials of the roles that the grammar knows, with one sign for all others, and the faults of a turn.
ROLES = "sua?"
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
#: Two turns may follow each other if their roles start with these.
LEGAL = {"su", "ua", "au"}

#: States of the grammar: at the start, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that a role's turn leads to, where it is allowed.
FOLLOWS = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
#: The role that a changed or inserted turn gets in each state.
EXPECTED = ["user", "user", "assistant", "user"]

RENAME, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
IMPOSSIBLE = 1 << 60

PLAN = "signature string, cost long, audit string, illegal long, edits array<struct<position: long, role: string>>"


def with_inserts(best: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """For each state the least cost and first edit, once turns may also be inserted at this point."""
    for _ in EXPECTED:
        best = [min(own, (INSERT + best[FOLLOWS[state][EXPECTED[state][0]]][0], "I")) for state, own in enumerate(best)]
    return best


#: The node that stands for no further turns: a conversation may end at the start or after an assistant turn.
FINISHED = with_inserts([(0, ""), (IMPOSSIBLE, ""), (IMPOSSIBLE, ""), (0, "")])


def node_before(letter: str, after: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """The node for an ending that starts with the turn ``letter`` and goes on as the node ``after``.

    Costs come first in each pair, so equal ones are settled by the edit's letter; every
    edit of a state has a letter of its own, which makes the whole audit the least one.
    """
    role, fault = ROLES[ord(letter) - 65 >> 2], ord(letter) - 65 & 3
    best = []
    for state, follows in enumerate(FOLLOWS):
        edits = [(DELETE + after[state][0], "D")]
        if fault in (SOUND, TRUNCATED):
            extra = CUT_OFF if fault == TRUNCATED else 0
            edits.append((RENAME + extra + after[follows[EXPECTED[state][0]]][0], "R"))
            if role in follows:
                edits.append((extra + after[follows[role]][0], "K"))
        best.append(min(edits))
    return with_inserts(best)


def read_audit(signature: str, nodes: list[list[tuple[int, str]]]) -> tuple[str, list[dict]]:
    """Follow the best edits from the first turn on; ``nodes[k]`` stands for the last ``k`` turns."""
    state, position, audit, edits = START, 0, [], []
    while edit := nodes[len(signature) - position][state][1]:
        audit.append(edit)
        position += edit != "I"
        if edit == "D":
            continue
        role = None if edit == "K" else EXPECTED[state]
        edits.append({"position": None if edit == "I" else position, "role": role})
        state = FOLLOWS[state][role[0] if role else ROLES[ord(signature[position - 1]) - 65 >> 2]]
    return "".join(audit), edits


def planned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Plan the repair of signatures that come sorted from the end; only the nodes of the last one are held."""
    nodes, last = [FINISHED], ""
    for batch in batches:
        rows = []
        for signature in batch.column("signature").to_pylist():
            ending = signature[::-1]
            shared = next((k for k, (a, b) in enumerate(zip(ending, last)) if a != b), min(len(ending), len(last)))
            del nodes[shared + 1 :]
            for letter in ending[shared:]:
                nodes.append(node_before(letter, nodes[-1]))
            last = ending
            audit, edits = read_audit(signature, nodes)
            roles = [ROLES[ord(letter) - 65 >> 2] for letter in signature]
            illegal = sum(a + b not in LEGAL for a, b in zip(roles, roles[1:]))
            rows.append((signature, nodes[-1][START][0], audit, illegal, edits))
        kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.list_(pa.struct([("position", pa.int64()), ("role", pa.string())]))]
        columns = list(zip(*rows, strict=True)) or [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["signature", "cost", "audit", "illegal", "edits"])


def number_turns(turns: DataFrame) -> DataFrame:
    """Order each conversation's rows and name their faults: ``conv_id``, ``position`` (from 1), ``turn``, ``role``, ``text``, ``letter``.

    Rows go by ``turn``, nulls first, then by role and text. Null roles and texts count
    as empty; rows without a ``conv_id`` belong to no conversation and are left out. A
    long conversation is numbered in several tasks.
    """
    filled = turns.where("conv_id is not null").select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    numbered = with_neighbours(filled, "conv_id", ["turn", "role", "text"], []).select("conv_id", F.col("_version").alias("position"), "turn", "role", "text")
    first = numbered.groupBy("conv_id", "role", "text").agg(F.min("position").alias("position")).select("conv_id", "position", F.lit(True).alias("first"))
    trimmed = F.rtrim("text", F.lit(WHITE))
    fault = F.when(trimmed == "", BLANK).when(F.col("first").isNull(), DUPLICATE).when(~F.right(trimmed, F.lit(1)).isin(ENDS), TRUNCATED).otherwise(SOUND)
    role = F.position(F.substring("role", 1, 1), F.lit(ROLES[:3])) - 1
    letter = F.char(65 + 4 * F.when((F.col("role") == "") | (role < 0), 3).otherwise(role) + fault)
    return numbered.join(first, ["conv_id", "position"], "left").select("conv_id", "position", "turn", "role", "text", letter.alias("letter"))


def plan_repairs(numbered: DataFrame) -> DataFrame:
    """One row per conversation of ``number_turns``: its faults, the cheapest repair and the repair's ``edits``.

    ``gaps`` counts the turn numbers missing between the first and last one, ``illegal``
    the neighbours whose roles may not follow each other. ``audit`` has one letter per
    edit: K keeps a turn, R changes its role, D deletes and I inserts one. A
    conversation's letters are held in one row, as its audit is.
    """
    letters = F.transform(F.array_sort(F.collect_list(F.struct("position", "letter"))), lambda x: x["letter"])
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    conversations = numbered.groupBy("conv_id").agg(gaps.alias("gaps"), F.array_join(letters, "").alias("signature"))
    by_ending = conversations.select("signature").distinct().withColumn("ending", F.reverse("signature"))
    plans = by_ending.repartitionByRange("ending").sortWithinPartitions("ending").select("signature").mapInArrow(planned, PLAN)
    counted = lambda fault: F.length("signature") - F.length(F.translate("signature", "".join(chr(65 + 4 * role + fault) for role in range(4)), ""))
    faults = [counted(fault).cast("long").alias(name) for name, fault in [("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED)]]
    return conversations.join(plans, "signature").select("conv_id", "gaps", *faults, "illegal", "cost", "audit", "edits")


def apply_repairs(numbered: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place`` (from 1), ``role`` and ``text``, empty for inserted turns."""
    edits = plans.select("conv_id", F.posexplode("edits").alias("place", "edit"))
    edits = edits.select("conv_id", (F.col("place") + 1).alias("place"), F.col("edit.position").alias("position"), F.col("edit.role").alias("new_role"))
    kept = edits.join(numbered.select("conv_id", "position", "role", "text"), ["conv_id", "position"], "left")
    return kept.select("conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def digest_conversations(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines in order of ``place``; texts are streamed, not gathered."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        for conv_id, lines in groupby(rows, key=lambda row: row[0]):
            digest = hashlib.sha256(next(lines)[1].encode())
            for _, line in lines:
                digest.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "repaired_sha256": digest.hexdigest()}], pa.schema([("conv_id", kind), ("repaired_sha256", pa.string())]))

    kind = pa.int64() if dict(turns.dtypes)["conv_id"] == "bigint" else pa.string()
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", F.concat_ws(":", "role", "text").alias("line"))
    return ordered.mapInArrow(hashed, f"conv_id {dict(turns.dtypes)['conv_id']}, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired text of every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``conversations`` may
    name further ``conv_id`` values; those without turns have no faults, cost nothing
    and get the digest of an empty text.
    """
    numbered = number_turns(turns).checkpoint()
    plans = plan_repairs(numbered).checkpoint()
    report = plans.drop("edits").join(digest_conversations(apply_repairs(numbered, plans)), "conv_id", "left")
    if conversations is not None:
        report = conversations.where("conv_id is not null").select("conv_id").distinct().join(report, "conv_id", "left")
    zero: list[Column] = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    digest = F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    return report.select("conv_id", *zero, F.coalesce("audit", F.lit("")).alias("audit"), digest)

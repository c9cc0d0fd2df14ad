"""Repairs against a brute-force search over all edits. All turns here are made up for the test."""

import hashlib
import heapq
import random
import re

from recordflow.llm.conversations import apply_repairs, number_turns, plan_repairs, repair_report


def cheapest(rows):
    """Search all ways to edit the rows, cheapest first and then by audit; returns cost, audit, the repaired lines and the faults."""
    seen, faults, closed = set(), [], set()
    for role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    heap = [(0, "", 0, ())]
    while heap:
        cost, audit, at, lines = heapq.heappop(heap)
        initials = "".join(line[:1] for line in lines)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, lines, faults
        if not re.fullmatch("s?(ua)*u?", initials) or (at, initials[-1:]) in closed:
            continue
        # What may follow depends on the last role alone, so later visits are no better.
        closed.add((at, initials[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, audit + "I", at, (*lines, role + ":")))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, lines))
            if faults[at] not in ("blank", "duplicate"):
                extra = 3 * (faults[at] == "truncated")
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + extra + 3, audit + "R", at + 1, (*lines, f"{new}:{text}")))


def expected(conv_id, turns):
    ordered = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    rows = [(role or "", text or "") for _, role, text in ordered]
    cost, audit, lines, faults = cheapest(rows)
    held = [turn for turn, _, _ in turns if turn is not None]
    gaps = max(held) - min(held) + 1 - len(set(held)) if held else 0
    initials = [role[:1] for role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    counts = [faults.count(name) for name in ("blank", "duplicate", "truncated")]
    return (conv_id, gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repairs_equal_brute_force(spark):
    pick = random.Random(3)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None, "User"]
    texts = ["Fine.", "Why?", "cut off", "Done! \n", "", " \t\r", None, "é.", "a.b"]
    talks = {i: [(pick.choice([None, *range(7)]), pick.choice(roles), pick.choice(texts)) for _ in range(pick.randrange(1, 6))] for i in range(150)}
    talks |= {200 + i: [(turn, ("user", "assistant")[turn % 2], f"Turn {turn}.") for turn in range(6)] for i in range(3)}
    # cost and text_2 are no columns of the input; both are ignored.
    rows = [(i, *turn, 1, "x") for i, turns in talks.items() for turn in turns] + [(None, 1, "user", "lost.", 1, "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int, text_2 string")
    others = spark.createDataFrame([(999,), (0,), (None,)], "conv_id long")
    found = repair_report(table, table.select("conv_id").union(others)).collect()
    want = [expected(i, turns) for i, turns in talks.items()] + [(999, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())]
    by_id = {row[0]: row for row in want}
    for row in found:
        assert (*row[:7], row.audit, row.repaired_sha256) == by_id[row.conv_id]
    assert len(found) == len(want)
    assert repair_report(table.limit(0)).count() == 0


def test_a_long_conversation_is_repaired_turn_by_turn(spark):
    rows = [(1, turn, ("user", "assistant")[turn % 2], f"Turn {turn}.") for turn in range(30_000) if turn != 20_001]
    numbered = number_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    plans = plan_repairs(numbered).checkpoint()
    (plan,) = plans.collect()
    assert (plan.gaps, plan.illegal, plan.cost) == (1, 1, 3) and plan.audit == "K" * 20_001 + "I" + "K" * 9_998
    repaired = apply_repairs(numbered, plans).orderBy("place").collect()
    assert [row.role for row in repaired] == ["user", "assistant"] * 15_000 and repaired[20_001].text == ""

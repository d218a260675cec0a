"""Conversation repair against an exhaustive search and hand-worked cases. All turns are made up for the tests."""

from __future__ import annotations

import heapq
import random

from casework.llm.conversations import judge_turns, plan_repairs, repaired_turns
from casework.llm.repair_search import cheapest_edits

#: States: nothing yet, after a system, a user, an assistant turn.
FITS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def exhaustive(codes):
    """Cheapest path, then least in ASCII order, by trying all in order of cost."""
    heap, seen = [(0, "", 0, 0)], set()
    while True:
        cost, path, at, state = heapq.heappop(heap)
        if at == len(codes) and state in (0, 3):
            return cost, path
        if (at, state) in seen:
            continue
        seen.add((at, state))
        then = 3 if state == 2 else 2
        heapq.heappush(heap, (cost + 2, path + "I", at, then))
        if at < len(codes):
            heapq.heappush(heap, (cost + 3, path + "D", at + 1, state))
            if codes[at] != "x":
                cut = codes[at].isupper()
                heapq.heappush(heap, (cost + 2 + cut, path + "R", at + 1, then))
                if (state, codes[at].lower()) in FITS:
                    heapq.heappush(heap, (cost + cut, path + "K", at + 1, FITS[state, codes[at].lower()]))


def test_search_finds_the_least_of_the_cheapest_edits():
    rng = random.Random(2)
    for _ in range(5000):
        codes = "".join(rng.choices("suaouaSUAOxuaua", k=rng.randint(0, 9)))
        assert cheapest_edits(codes) == exhaustive(codes), codes


def test_search_handles_long_conversations():
    codes = "".join("x" if i % 11 == 5 else "ua"[i % 2] for i in range(20_000))
    assert cheapest_edits(codes) == exhaustive(codes)


def repaired(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string, code int")
    judged = judge_turns(turns).cache()
    plans = plan_repairs(judged).cache()
    after = {}
    for row in repaired_turns(judged, plans).orderBy("conv_id", "turn").collect():
        after.setdefault(row.conv_id, []).append((row.role, row.text))
    return {row.conv_id: row for row in plans.collect()}, after


def test_each_fault_and_its_repair(spark):
    rows = [(1, 0, "system", "Rules."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Yes."),
            (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 3, "assistant", "cut of"),
            (3, 0, "user", " \t"), (3, 1, "user", "First?"), (3, 2, "user", "Second?"), (3, 3, "assistant", "Both."),
            (4, None, None, None), (4, None, "user", None),
            (None, 5, "user", "No id?"), (None, 6, "assistant", "None.\n")]
    plans, after = repaired(spark, [(*row, "a clashing name", 1) for row in rows])
    facts = {key: tuple(row)[1:8] for key, row in plans.items()}
    # gaps, blank, duplicate, truncated, illegal, cost, edits
    assert facts[1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert facts[2] == (2, 0, 1, 1, 1, 4, "KDK")
    assert facts[3] == (0, 1, 0, 0, 2, 5, "DKIKK")
    assert facts[4] == (0, 2, 0, 0, 1, 6, "DD")
    assert facts[None] == (0, 0, 0, 0, 0, 0, "KK")
    assert after[2] == [("user", "One?"), ("assistant", "cut of")]
    assert after[3] == [("user", "First?"), ("assistant", ""), ("user", "Second?"), ("assistant", "Both.")]
    assert 4 not in after
    assert after[None] == [("user", "No id?"), ("assistant", "None.\n")]


def test_no_rows(spark):
    assert repaired(spark, []) == ({}, {})

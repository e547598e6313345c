"""Conversation repair against an exhaustive search. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from shoplake.llm import conversation_repair
from shoplake.llm.conversation_repair import cheapest_edits, repair_plans, repair_summary, repaired_turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit string, position int"


def exhaustive(turns: bytes) -> tuple[int, str]:
    """The least pair of cost and letters, found by trying all edits in the order of their cost."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, letters, i, last = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, letters
        if (i, last) in done:
            continue
        done.add((i, last))
        other = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 3, letters + "I", i, other))
        if i < len(turns):
            initial, fault = "-sua"[turns[i] >> 2], turns[i] & 3
            heapq.heappush(heap, (cost + 4, letters + "D", i + 1, last))
            if fault < 2:
                if initial in follows[last]:
                    heapq.heappush(heap, (cost + 3 * fault, letters + "K", i + 1, initial))
                heapq.heappush(heap, (cost + 3 * fault + 3, letters + "R", i + 1, other))


@pytest.mark.parametrize("stretch", [2, 5, 16])
def test_cheapest_edits(stretch, monkeypatch):
    monkeypatch.setattr(conversation_repair, "STRETCH", stretch)
    rng = random.Random(stretch)
    for _ in range(150):
        turns = bytes(4 * rng.choice([0, 1, 2, 2, 3, 3]) + rng.choice([0, 0, 0, 1, 2, 3]) for _ in range(rng.randrange(12)))
        assert cheapest_edits(turns) == exhaustive(turns)


def test_faults_and_repair(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
        (2, 0, "user", "One."), (2, 1, "user", "One."), (2, 4, "assistant", " \t"), (2, 5, "assistant", "cut of"),
        (3, None, None, None),
        (4, 7, "assistant", "An answer. \n"),
        (None, 1, "user", "Lost."),
    ]
    turns = spark.createDataFrame([(*r, "x", 9) for r in rows], SCHEMA)
    found = {r["conv_id"]: r.asDict() for r in repair_summary(turns).collect()}
    assert sorted(found) == [1, 2, 3, 4]
    assert (found[1]["cost"], found[1]["audit"]) == (0, "KKK")
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert tuple(found[2][n] for n in names) == (2, 1, 1, 1, 2, 11, "KDDK")
    assert tuple(found[3][n] for n in names) == (0, 1, 0, 0, 0, 4, "D")
    assert found[3]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
    assert (found[4]["cost"], found[4]["audit"]) == (3, "IK")
    assert found[4]["repaired_sha256"] == hashlib.sha256(b"user:\nassistant:An answer. \n").hexdigest()
    repaired = repaired_turns(turns, repair_plans(turns)).where("conv_id = 2").orderBy("position").collect()
    assert [(r["edit"], r["role"], r["text"]) for r in repaired] == [("K", "user", "One."), ("K", "assistant", "cut of")]


def test_long_and_empty(spark):
    long = "word " * 200_000
    rows = [(5, i, "user" if i % 2 == 0 else "assistant", f"{i}.", None, 0) for i in range(3000)] + [(6, 0, "user", long, None, 0)]
    found = {r["conv_id"]: r for r in repair_plans(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (found[5]["cost"], found[5]["audit"]) == (0, "K" * 3000)
    assert (found[6]["truncated"], found[6]["audit"]) == (1, "D")
    assert repair_summary(spark.createDataFrame([], SCHEMA)).collect() == []

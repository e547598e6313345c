"""Repairs conversations whose turns are blank, repeated, cut off or in the wrong order of roles.

A repaired conversation is empty or an optional system turn followed by pairs of a user and an assistant
turn. The cheapest way there is found with iterative-deepening A*: a depth-first search that tries edits in
the order of their letters, under a cost bound that grows until a path succeeds. The first path found is
therefore the cheapest one, and among equally cheap ones the first by letters.

Edits: D deletes a turn, I inserts an empty user or assistant turn, K keeps a turn, R gives it the other role.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import materialise

SPACE = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3
# What a turn is called by: the place of its role's first letter here (0: none of them), and its first fault.
INITIALS = "-sua"
FINE, TRUNCATED, DUPLICATE, BLANK = range(4)
# Where a repaired conversation can stand, and where a role's first letter leads from there.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT = [{1: AFTER_SYSTEM, 2: AFTER_USER}, {2: AFTER_USER}, {3: AFTER_ASSISTANT}, {2: AFTER_USER}]
COMPLETE = frozenset([START, AFTER_ASSISTANT])
# The role that an inserted turn or one with a new role gets at each place.
ROLE_AT = ["user", "user", "assistant", "user"]
INITIAL_AT = [2, 2, 3, 2]
# Longer conversations are searched in stretches of so many turns, which are then chained.
STRETCH = 16

PLAN = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
    "cost bigint, audit string"
)
REPAIRED = "conv_id bigint, position bigint, edit string, role string, text string"


@lru_cache(maxsize=1 << 16)
def search(turns: bytes, start: int, goals: frozenset[int], at_end: bool) -> tuple[int, str] | None:
    """The cost and letters of the cheapest edits that lead from place ``start`` through all turns to one of ``goals``.

    A turn is 4 * its initial + its fault. Turns are inserted before another turn, and after the last one
    only ``at_end``. None when no edits lead there.
    """
    system = any(turn >> 2 == 1 and turn & 3 < DUPLICATE for turn in turns)
    if (goals == {START} and start != START) or (goals == {AFTER_SYSTEM} and start != AFTER_SYSTEM and (start != START or not system)):
        return None
    count = len(turns)
    least = [0] * (count + 1)
    for i in range(count - 1, -1, -1):
        least[i] = least[i + 1] + (0, CUT_OFF, DELETE, DELETE)[turns[i] & 3]
    # Failed states: the smallest budget that could still succeed from there.
    needed: dict[tuple[int, int, int], int] = {}

    def visit(i: int, place: int, inserted: int, budget: int) -> tuple[str | None, int]:
        need = needed.get((i, place, inserted), least[i])
        if need > budget:
            return None, need
        if i == count and place in goals:
            return "", 0
        steps = []
        if i < count:
            steps.append(("D", DELETE, i + 1, place, 0))
        if (i < count or at_end) and inserted < 2:  # a third turn would lead back to where the first one led
            steps.append(("I", INSERT, i, NEXT[place][INITIAL_AT[place]], inserted + 1))
        if i < count and turns[i] & 3 < DUPLICATE:
            extra = CUT_OFF if turns[i] & 3 == TRUNCATED else 0
            if turns[i] >> 2 in NEXT[place]:
                steps.append(("K", extra, i + 1, NEXT[place][turns[i] >> 2], 0))
            steps.append(("R", REROLE + extra, i + 1, NEXT[place][INITIAL_AT[place]], 0))
        need = 1 << 60
        for letter, cost, *there in steps:
            rest, more = visit(*there, budget - cost)
            if rest is not None:
                return letter + rest, 0
            need = min(need, cost + more)
        needed[i, place, inserted] = need
        return None, need

    bound, highest = least[0], DELETE * count + 2 * INSERT
    while bound <= highest:
        edits, need = visit(0, start, 0, bound)
        if edits is not None:
            return bound, edits
        bound = max(need, bound + 1)
    return None


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of a whole conversation.

    The edits of a stretch end with its last turn, so no choice for a stretch is the beginning of another
    and the first one by letters also is first in the whole.
    """
    parts = [turns[i : i + STRETCH] for i in range(0, len(turns), STRETCH)] or [b""]
    # For each place at which a stretch may begin: the cost of all that follows, and the edits and end of the stretch.
    ahead = [search(parts[-1], place, COMPLETE, True) for place in range(4)]
    costs = [found[0] if found else None for found in ahead]
    chosen = [[(found[1], place) if found else None for place, found in enumerate(ahead)]]
    for part in reversed(parts[:-1]):
        best = [
            min(
                (
                    (found[0] + costs[end], found[1], end)
                    for end in range(4)
                    if costs[end] is not None and (found := search(part, place, frozenset([end]), False))
                ),
                default=None,
            )
            for place in range(4)
        ]
        costs = [b and b[0] for b in best]
        chosen.append([b and b[1:] for b in best])
    place, letters = START, []
    for choice in reversed(chosen):
        edits, place = choice[place]
        letters.append(edits)
    return costs[START], "".join(letters)


def _cleaned(turns: DataFrame) -> DataFrame:
    return turns.where("conv_id is not null").select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])


def _in_order() -> list[Column]:
    return [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation; its turns follow each other in order."""

    def planned(conv: int, turns: list[np.ndarray], codes: list[np.ndarray]) -> tuple:
        turn, code = np.concatenate(turns), np.concatenate(codes)
        faults = np.bincount(code & 3, minlength=4)
        pairs = (code[:-1] >> 2) * 4 + (code[1:] >> 2)
        illegal = len(pairs) - int(np.isin(pairs, [1 * 4 + 2, 2 * 4 + 3, 3 * 4 + 2]).sum())
        gaps = int(turn[-1]) - int(turn[0]) - int((turn[1:] != turn[:-1]).sum()) if len(turn) else 0
        return conv, gaps, *(int(faults[f]) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal, *cheapest_edits(code.tobytes())

    names = [column.split()[0] for column in PLAN.split(", ")]
    types = [pa.int64()] * 7 + [pa.string()]
    current, turns, codes = None, [], []
    for batch in batches:
        convs = batch.column(0).to_numpy(zero_copy_only=False)
        known = batch.column(1).is_valid().to_numpy(zero_copy_only=False)
        turn = batch.column(1).fill_null(0).to_numpy(zero_copy_only=False)
        code = batch.column(2).to_numpy(zero_copy_only=False).astype(np.uint8)
        edges = np.flatnonzero(np.concatenate([[True], convs[1:] != convs[:-1], [True]])) if len(convs) else []
        rows = []
        for begin, end in zip(edges[:-1], edges[1:], strict=True):
            if current is not None and convs[begin] != current:
                rows.append(planned(current, turns, codes))
                turns, codes = [], []
            current = int(convs[begin])
            turns.append(turn[begin:end][known[begin:end]])
            codes.append(code[begin:end])
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
    if current is not None:
        last = planned(current, turns, codes)
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(last, types, strict=True)], names)


def repair_plans(turns: DataFrame) -> DataFrame:
    """Faults and the cheapest edits of every conversation in (conv_id, turn, role, text).

    Turns are taken by number, those without one first, equal ones by role and text. A null role or text counts
    as empty; turns without conv_id are left out. ``blank``, ``duplicate`` (role and text seen earlier) and ``truncated`` (no end of a sentence) count
    each turn by its first fault; ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles do not
    follow each other. Only a byte and a number for each turn reach Python. An empty table gives no rows.
    """
    rows = _cleaned(turns).repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    shown = F.rtrim(F.col("text"), F.lit(SPACE))
    fault = (
        F.when(shown == "", BLANK)
        .when(F.col("seen"), DUPLICATE)
        .when(F.right(shown, F.lit(1)).isin(".", "!", "?"), FINE)
        .otherwise(TRUNCATED)
    )
    initial = F.when(F.col("role") == "", 0).otherwise(F.greatest(F.instr(F.lit(INITIALS[1:]), F.left("role", F.lit(1))), F.lit(0)))
    coded = rows.withColumn("seen", seen).sortWithinPartitions(*_in_order())
    return coded.select("conv_id", "turn", (initial * 4 + fault).cast("int").alias("code")).mapInArrow(_plans, PLAN)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Applies each conversation's edits, which come before its turns, to one turn after the other."""
    names = [column.split()[0] for column in REPAIRED.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
    conv, audit, at, place, position, rows = None, "", 0, START, 0, []

    def put(edit: str, role: str, text: str) -> None:
        nonlocal place, position
        place = NEXT[place][INITIALS.index(role[:1])]
        rows.append((conv, position, edit, role, text))
        position += 1

    def insert() -> None:
        nonlocal at
        while audit[at : at + 1] == "I":
            put("I", ROLE_AT[place], "")
            at += 1

    for batch in batches:
        for of, edits, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if edits is not None:
                insert()
                conv, audit, at, place, position = of, edits, 0, START, 0
                continue
            insert()
            edit = audit[at]
            at += 1
            if edit != "D":
                put(edit, ROLE_AT[place] if edit == "R" else role, text)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
            rows.clear()
    insert()
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of every repaired conversation: conv_id, position from 0, edit (I, K or R), role, text.

    ``plans`` are those of ``repair_plans`` for the same turns. Each conversation's turns follow each other in
    one partition and are edited one by one, so that none needs to fit in memory.
    """
    edits = plans.select("conv_id", "audit", *[F.lit(None).cast(t).alias(c) for c, t in (("turn", "bigint"), ("role", "string"), ("text", "string"))])
    rows = _cleaned(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "text")
    first, *rest = _in_order()
    stream = edits.unionByName(rows).repartition("conv_id").sortWithinPartitions(first, F.col("audit").isNull(), *rest)
    return stream.select("conv_id", "audit", "role", "text").mapInArrow(_repaired, REPAIRED)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def row(conv: int, digest: hashlib._Hash) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([conv], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "digest"])

    current, digest = None, None
    for batch in batches:
        for conv, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            turn = f"{role}:{text}".encode("utf-8", "surrogatepass")
            if conv == current:
                digest.update(b"\n" + turn)
            else:
                if digest:
                    yield row(current, digest)
                current, digest = conv, hashlib.sha256(turn)
    if digest:
        yield row(current, digest)


def repair_summary(turns: DataFrame) -> DataFrame:
    """``repair_plans`` with repaired_sha256, the digest of each repaired conversation's lines ``role:text``."""
    plans = materialise(repair_plans(turns), "repair-plans")
    digests = repaired_turns(turns, plans).select("conv_id", "role", "text").mapInArrow(_digests, "conv_id bigint, digest string")
    digest = F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")
    return plans.join(digests, "conv_id", "left").select(*plans.columns, digest)

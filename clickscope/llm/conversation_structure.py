"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or has at most one system turn and then pairs of
a user and an assistant turn. Each turn is kept, given another role or deleted,
and empty turns may be inserted. Dynamic programming finds the least cost to
finish from each state (who spoke last), going backward over the turns. These
costs are kept only at checkpoints about the square root of the length apart.
The edits are read off going forward, one recomputed block at a time.

One conversation may hold a large part of all turns. Turns are therefore sorted
into even ranges, without their texts, and the borders of ranges are checkpoints
too: ranges that share a conversation first report the least cost from each
state to each other, the small tables are chained, and then all ranges are read
off at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby, islice, pairwise
from math import isqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from clickscope.session import saved

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
#: States: nothing yet, or the last speaker is the system, the user or the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The speaker that an inserted turn, or one with a new role, has after each state.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = ("", "system", "user", "assistant")
#: Least cost to finish after the last turn, from each state, and the edits that do it.
END = (0, 2 * INSERT, INSERT, 0)
CLOSING = ("", "II", "I", "")
_FAR = 1 << 40
#: Edits made into one batch of rows.
ROWS_AT_ONCE = 50_000
#: Turns as numbers: 0 must be deleted; else its role's state (0: another role), plus 1, plus 4 if truncated.
MUST_GO = 0
BLANKS = " \t\n\x0b\f\r"
_NO_TURN = -(1 << 63)

Costs = tuple[int, int, int, int]
_EDITS = ("conv bigint, step bigint, edit string, role string, turn bigint, was_role string, fault string, said string, "
          "cost bigint, text_at bigint")
AUDIT = ["conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


@lru_cache(maxsize=1 << 16)
def _turn(after: Costs, turn: int) -> tuple[Costs, int, tuple[tuple[str, int, int], ...]]:
    """One step backward over a turn.

    Returns the costs before the turn, less their minimum, that minimum, and for
    each state the ASCII-least cheapest edits up to this turn, the state after
    them and what they cost. Few different cost vectors occur, so nearly every
    step is a lookup.
    """
    extra = TRUNCATED if turn > 4 else 0
    role = (turn - 1) % 4
    ways: list[tuple[int, str, int, int]] = []
    for state in range(4):
        options = [(DELETE + after[state], "D", state, DELETE)]
        if turn != MUST_GO:
            if (role == SYSTEM and state == START) or (role > SYSTEM and role == NEXT[state]):
                options.append((extra + after[role], "K", role, extra))
            options.append((REROLE + extra + after[NEXT[state]], "R", NEXT[state], REROLE + extra))
        ways.append(min(options))
    for _ in range(3):  # up to three turns inserted before this one
        for state in range(4):
            total, edits, to, cost = ways[NEXT[state]]
            ways[state] = min(ways[state], (total + INSERT, "I" + edits, to, cost + INSERT))
    least = min(total for total, *_ in ways)
    before = tuple(_FAR if total >= _FAR else total - least for total, *_ in ways)
    return before, least, tuple(way[1:] for way in ways)


def tight_edits(turns: bytes, state: int = START, after: Costs = END) -> Iterator[tuple[str, int, int]]:
    """(edits, state after them, cost) for each turn, given the costs to finish after the last one."""
    block = isqrt(len(turns)) + 1
    checkpoints = [after]
    for first in range((len(turns) - 1) // block * block, 0, -block):
        for turn in reversed(turns[first:first + block]):
            after = _turn(after, turn)[0]
        checkpoints.append(after)
    for first in range(0, len(turns), block):
        after, ways = checkpoints.pop(), []
        for turn in reversed(turns[first:first + block]):
            after, _, way = _turn(after, turn)
            ways.append(way)
        for way in reversed(ways):
            edits, state, cost = way[state]
            yield edits, state, cost


def _between(turns: bytes) -> list[int]:
    """Least cost from each state before the turns to each state after them."""
    table = []
    for end in range(4):
        costs, total = tuple(0 if state == end else _FAR for state in range(4)), 0
        for turn in reversed(turns):
            costs, least, _ = _turn(costs, turn)
            total += least
        table += [min(_FAR, cost + total) for cost in costs]
    return table


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables that hold whole conversations (within a range), from sorted batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        conv = batch.column("conv").to_numpy()
        if held and len(conv):
            new = int(np.searchsorted(conv, held[-1].column("conv")[-1].as_py(), "right"))
            held.append(batch.slice(0, new))
            batch, conv = batch.slice(new), conv[new:]
            if len(conv):
                yield pa.Table.from_batches(held)
                held = []
        if len(conv):
            last = int(np.searchsorted(conv, conv[-1], "left"))
            if last:
                yield pa.Table.from_batches([batch.slice(0, last)])
            held = [batch.slice(last)]
    if held:
        yield pa.Table.from_batches(held)


def _conversations(table: pa.Table) -> Iterator[tuple[int, int, int, bytes]]:
    """(conversation, its first and end row, its turns as numbers, each copy of a turn one more)."""
    conv, kinds, copies = (table.column(c).to_numpy() for c in ("conv", "kind", "copies"))
    edges = [0, *(np.flatnonzero(conv[1:] != conv[:-1]) + 1).tolist(), len(conv)]
    for a, b in pairwise(edges):
        turns = np.zeros(int(copies[a:b].sum()), dtype=np.uint8)  # further copies must go
        turns[np.cumsum(copies[a:b]) - copies[a:b]] = kinds[a:b]
        yield int(conv[a]), a, b, turns.tobytes()


def _report(measure: Callable[[int, int, bytes], list[int]]):
    """(part, conversation, measured numbers) for every conversation of a range."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _stretches(batches):
            part = table.column("part")[0].as_py()
            rows = [(conv, measure(part, conv, turns)) for conv, _, _, turns in _conversations(table)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(rows), pa.int32()), pa.array([r[0] for r in rows], pa.int64()),
                 pa.array([r[1] for r in rows], pa.list_(pa.int64()))], ["part", "conv", "numbers"])
    return run


def _crossings(turns: DataFrame) -> dict[tuple[int, int], tuple[int, Costs, bool]]:
    """State before, costs after and whether more follows, for each range's piece of a conversation in several ranges.

    Only the first and the last conversation of a range can be such a piece.
    """
    spans = turns.groupBy("part").agg(F.min("conv").alias("a"), F.max("conv").alias("b")).orderBy("part").collect()
    shared = {one.b for one, two in pairwise(spans) if one.b == two.a}
    if not shared:
        return {}
    pieces = turns.where(F.col("conv").isin(shared))

    def measured(measure: Callable[[int, int, bytes], list[int]]) -> list:
        found = pieces.mapInArrow(_report(measure), "part int, conv bigint, numbers array<bigint>").collect()
        return sorted(found, key=lambda r: (r.conv, r.part))

    after: dict[tuple[int, int], tuple[Costs, bool]] = {}
    costs, later = END, None
    for piece in reversed(measured(lambda part, conv, kinds: _between(kinds))):
        costs = costs if piece.conv == later else END
        after[piece.part, piece.conv] = (costs, piece.conv == later)
        before = (np.array(piece.numbers).reshape(4, 4) + np.array(costs)[:, None]).min(axis=0)
        costs, later = tuple((before - before.min()).tolist()), piece.conv

    def exits(part: int, conv: int, kinds: bytes) -> list[int]:
        return [list(tight_edits(kinds, state, after[part, conv][0]))[-1][1] for state in range(4)]

    out, state, earlier = {}, START, None
    for piece in measured(exits):
        state = state if piece.conv == earlier else START
        out[piece.part, piece.conv] = (state, *after[piece.part, piece.conv])
        state, earlier = piece.numbers[state], piece.conv
    return out


def _rows(table: pa.Table, crossings: dict[tuple[int, int], tuple[int, Costs, bool]]) -> Iterator[tuple]:
    """(conversation, edit, row it changes, whether that row is a further copy, state after it, cost) for every edit."""
    part, copies = table.column("part")[0].as_py(), table.column("copies").to_numpy()
    for conv, a, b, turns in _conversations(table):
        state, after, more = crossings.get((part, conv), (START, END, False))
        source, last = np.repeat(np.arange(a, b), copies[a:b]).tolist(), None
        for row, (edits, to, cost) in zip(source, tight_edits(turns, state, after), strict=True):
            for _ in edits[1:]:
                state = NEXT[state]
                yield conv, "I", None, False, state, INSERT
            yield conv, edits[-1], row, row == last, to, cost - INSERT * (len(edits) - 1)
            state, last = to, row
        for _ in "" if more else CLOSING[state]:
            state = NEXT[state]
            yield conv, "I", None, False, state, INSERT


def _edited(crossings: dict[tuple[int, int], tuple[int, Costs, bool]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = 0
        for table in _stretches(batches):
            rows = _rows(table, crossings)
            while some := list(islice(rows, ROWS_AT_ONCE)):
                convs, edits, source, again, states, costs = zip(*some, strict=True)
                old = table.select(["turn", "role", "fault", "said"]).take(pa.array(source, pa.int64())).to_pydict()
                steps = (table.column("part")[0].as_py() << 40) + np.arange(step, step + len(some))
                stays = [edit in "KR" for edit in edits]
                yield pa.RecordBatch.from_arrays([
                    pa.array(convs, pa.int64()), pa.array(steps), pa.array(edits),
                    pa.array([was if edit == "K" else None if edit == "D" else ROLES[state]
                              for edit, state, was in zip(edits, states, old["role"], strict=True)], pa.string()),
                    pa.array(old["turn"], pa.int64()), pa.array(old["role"], pa.string()),
                    pa.array(["duplicate" if copy and fault != "blank" else fault
                              for copy, fault in zip(again, old["fault"], strict=True)], pa.string()),
                    pa.array([said if s else None for s, said in zip(stays, old["said"], strict=True)], pa.string()),
                    pa.array(costs, pa.int64()),
                    pa.array([turn if s else at for s, turn, at in zip(stays, old["turn"], steps.tolist(), strict=True)],
                             pa.int64())],
                    ["conv", "step", "edit", "role", "turn", "was_role", "fault", "said", "cost", "text_at"])
                step += len(some)
    return run


def structure_edits(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                    text_col: str = "text") -> DataFrame:
    """One row per edit: (conversation, step, edit, role, text, turn, was_role, fault, cost).

    Turns are read in the order of turn (nulls first) and role. edit is K (keep),
    R (new role), D (delete) or I (insert an empty turn); by step, a
    conversation's edits are the cheapest and, among those, the ASCII-least.
    role and text are those of the repaired turn, null where it is deleted; turn,
    was_role and fault describe the turn it was, null where it is inserted. fault
    is the first that applies of blank (no text), duplicate (role and text came
    earlier) and truncated (not ended by `.`, `!` or `?`). Blank and duplicate
    turns are always deleted.

    Roles count by their first letter: s, u or a. Turns with another role, or
    null, get a new one or go. Null texts are blank. Turns without a conversation
    id belong to no conversation and are left out. Other columns are ignored.
    """
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (text_col, role_col))
    end = F.substring(F.rtrim(text, F.lit(BLANKS)), -1, 1)
    rows = turns.select(
        F.col(conv_col).cast("bigint").alias("conv"), F.coalesce(F.col(turn_col).cast("bigint"), F.lit(_NO_TURN)).alias("turn"),
        role.alias("role"), F.md5(F.concat(role, F.lit(":"), text)).alias("said"), text.alias("text"),
        F.when(end == "", "blank").when(~end.isin(".", "!", "?"), "truncated").alias("fault")).where("conv is not null")

    key = ["conv", "turn", "said"]
    single = rows.groupBy(*key, "role", "fault").agg(F.count("*").alias("copies"))
    first = single.groupBy("conv", "said").agg(F.min("turn").alias("turn")).withColumn("first", F.lit(True))
    fault = F.when((F.col("fault") == "blank") | F.col("first"), F.col("fault")).otherwise("duplicate")
    letter = F.substring("role", 1, 1)
    kind = (F.when(letter == "s", SYSTEM + 1).when(letter == "u", USER + 1).when(letter == "a", ASSISTANT + 1).otherwise(1)
            + F.when(F.col("fault") == "truncated", 4).otherwise(0))
    order = ["conv", "turn", "role", "said"]
    ordered = saved(
        single.join(first, key, "left").withColumn("fault", fault)
        .withColumn("kind", F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).otherwise(kind))
        .repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()))

    edits = ordered.mapInArrow(_edited(_crossings(ordered)), _EDITS)
    texts = rows.groupBy(*key).agg(F.any_value("text").alias("text")).withColumnRenamed("turn", "text_at")
    return edits.join(texts, ["conv", "text_at", "said"], "left").select(
        F.col("conv").alias(conv_col), "step", "edit", "role",
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"),
        F.nullif("turn", F.lit(_NO_TURN)).alias("turn"), "was_role", "fault", "cost")


def _summary(conv: int, rows: Iterator[tuple]) -> tuple:
    """The audit of one conversation; its edits pass by one at a time."""
    faults = {"blank": 0, "duplicate": 0, "truncated": 0, None: 0}
    edits, digest, between = bytearray(), hashlib.sha256(), ""
    cost = illegal = turns = 0
    first = latest = before = None
    for _, _, edit, role, text, turn, was_role, fault, price in rows:
        edits += edit.encode()
        cost += price
        if edit != "D":
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
        if edit != "I":
            faults[fault] += 1
            letter = was_role[:1]
            illegal += before is not None and before + letter not in ("su", "ua", "au")
            before = letter
            if turn is not None and turn != latest:
                first, latest, turns = turn if first is None else first, turn, turns + 1
    gaps = latest - first + 1 - turns if turns else 0
    return (conv, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, edits.decode(),
            digest.hexdigest())


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    found = (_summary(conv, edits) for conv, edits in groupby(rows, itemgetter(0)))
    while some := list(islice(found, 1000)):
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*some, strict=True)], AUDIT)


def structure_audit(edits: DataFrame) -> DataFrame:
    """One row per conversation of `structure_edits`: counted faults, edits in order, and a hash of the repaired turns.

    gaps counts the turn numbers missing between the first and the last; illegal
    counts neighbouring turns whose roles do not follow each other; cost adds up
    the edits. The hash is the SHA-256 of `role:text` of the repaired turns,
    joined by newlines. A hash over a conversation can only be taken in order, so
    its turns stream through one task, which holds one batch at a time.
    """
    conv = edits.columns[0]
    kinds = ("bigint",) * 6 + ("string",) * 2
    return (edits.repartition(conv).sortWithinPartitions(conv, "step")
            .mapInArrow(_audit, f"{AUDIT[0]} bigint, " + ", ".join(f"{c} {k}" for c, k in zip(AUDIT[1:], kinds, strict=True)))
            .withColumnRenamed(AUDIT[0], conv))

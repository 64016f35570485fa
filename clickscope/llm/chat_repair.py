"""Repair the roles of conversations at least cost, and render them.

A legal conversation has an optional system turn and then user and assistant
turns in alternation, the user first. Dynamic programming over this automaton
chooses for each turn whether to keep or change its role, to merge it into the
turn before, or to put an empty turn before it.

A conversation may be too long for one task. Turns are therefore sorted into
even ranges. Where a conversation crosses ranges, each range first reports the
least cost from every state it may start in to every state it may end in, and
these small tables are chained; then all ranges are decoded independently.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from clickscope.session import saved
from clickscope.sources.tables import load_table

MERGE, INSERT, RELABEL = 1, 2, 3
#: States: nothing yet, or the role of the last turn.
STATES = ("", "system", "user", "assistant")
START = 0
_ROLES = (1, 2, 3)
_FAR = 10 ** 15


def _steps() -> dict[int, list[tuple[int, int, str, tuple[int, ...]]]]:
    """For each state before a turn: (role given to it, cost, action, roles of empty turns put before it)."""
    out: dict[int, list[tuple[int, int, str, tuple[int, ...]]]] = {}
    follows = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
    for state in range(4):
        steps = [(role, 0, "keep", ()) for role in follows[state]]
        if state:
            steps.append((state, MERGE, "merge", ()))
        for empty in follows[state]:
            if empty != 1:
                steps += [(role, INSERT, "insert", (empty,)) for role in follows[empty]]
        out[state] = steps
    return out


STEPS = _steps()


def _relabel(role: str | None, to: int) -> int:
    """Changing a known role costs; an unknown one may be read as either speaker for free."""
    known = (role or "").strip().lower()
    return 0 if known == STATES[to] else RELABEL if known in STATES[1:] or to == 1 else 0


def _forward(costs: list[int], role: str | None) -> tuple[list[int], list[tuple | None]]:
    """Least cost of each state after a turn, and the step (state before, step) that reaches it."""
    new, back = [_FAR] * 4, [None] * 4
    for state, cost in enumerate(costs):
        if cost < _FAR:
            for step in STEPS[state]:
                total = cost + step[1] + _relabel(role, step[0])
                if total < new[step[0]]:
                    new[step[0]], back[step[0]] = total, (state, step)
    return new, back


def _starting(state: int) -> list[int]:
    return [0 if s == state else _FAR for s in range(4)]


def repair(roles: list[str | None], start: int = START, end: int | None = None) -> list[tuple]:
    """The steps (state before, (role, cost, action, empty turns)) of the cheapest repair between two states."""
    costs, backs = _starting(start), []
    for role in roles:
        costs, back = _forward(costs, role)
        backs.append(back)
    state, steps = min(range(4), key=costs.__getitem__) if end is None else end, []
    for back in reversed(backs):
        steps.append(back[state])
        state = back[state][0]
    return steps[::-1]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int | None, list[dict]]]:
    """(range, conversation, turns) for every stretch of a conversation in a sorted range."""
    turns: list[dict] = []
    for batch in batches:
        for turn in batch.to_pylist():
            if turns and turns[-1]["conv"] != turn["conv"]:
                yield turns[0]["part"], turns[0]["conv"], turns
                turns = []
            turns.append(turn)
    if turns:
        yield turns[0]["part"], turns[0]["conv"], turns


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and last stretch of a range, each with its least costs between all states."""
    kept: list[tuple] = []
    for part, conv, turns in _runs(batches):
        table = []
        for start in range(4):
            costs = _starting(start)
            for turn in turns:
                costs, _ = _forward(costs, turn["role"])
            table += costs
        kept = [*kept[:1], (part, conv, table)]
    yield pa.RecordBatch.from_arrays(
        [pa.array([k[i] for k in kept], kind) for i, kind in enumerate((pa.int32(), pa.int64(), pa.list_(pa.int64())))],
        ["part", "conv", "costs"])


def _crossings(edges: list) -> dict[tuple[int, int | None], tuple[int, int | None]]:
    """Start and end state of every stretch of the conversations that cross ranges."""
    out, chain = {}, []
    for edge in [*sorted(edges, key=lambda e: e.part), None]:
        if chain and (edge is None or edge.conv != chain[-1].conv or edge.part == chain[-1].part):
            costs, backs = _starting(START), []
            for one in chain:
                via = [min(range(4), key=lambda s, t=t: costs[s] + one.costs[4 * s + t]) for t in range(4)]
                costs = [min(_FAR, costs[s] + one.costs[4 * s + t]) for t, s in enumerate(via)]
                backs.append(via)
            state = min(range(4), key=costs.__getitem__)
            for one, via in zip(reversed(chain), reversed(backs), strict=True):
                out[one.part, one.conv] = (via[state], state)
                state = via[state]
            chain = []
        if edge is not None:
            chain.append(edge)
    return out


def _opened(role: int) -> str:
    return f"<|{STATES[role]}|>\n"


def _render(crossings: dict, last_parts: dict):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, conv, turns in _runs(batches):
            start, end = crossings.get((part, conv), (START, None))
            rows = []
            for turn, (before, (role, _, action, empty)) in zip(
                    turns, repair([t["role"] for t in turns], start, end), strict=True):
                text = (turn["text"] or "").replace("<|", "< |")
                close = "<|end|>\n" if before else ""
                lead = "\n" if action == "merge" else close + "".join(_opened(e) + "<|end|>\n" for e in empty) + _opened(role)
                if action == "keep" and _relabel(turn["role"], role):
                    action = "relabel"
                rows.append([conv, turn["turn"], STATES[role], action, lead + text])
            if last_parts.get(conv, part) == part:
                rows[-1][4] += "<|end|>\n"
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), (
                    pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()), strict=True)],
                ["conv", "turn", "role", "action", "rendered"])
    return run


def repaired_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """(conversation, turn, role, action, rendered) for every row of turns.

    role is the repaired role and action one of keep, relabel, merge and
    insert (an empty turn comes before). The rendered parts of a conversation,
    joined in the order of turn, role and text, give its whole transcript.
    Unknown and null roles are read as whichever speaker fits. Null texts are
    empty, `<|` in a text is broken up so it cannot pass for a marker, and rows
    without a conversation id form one conversation.
    """
    rows = turns.select(F.col(conv_col).cast("bigint").alias("conv"), F.col(turn_col).cast("bigint").alias("turn"),
                        F.col(role_col).cast("string").alias("role"), F.col(text_col).cast("string").alias("text"))
    order = ["conv", "turn", "role", "text"]
    rows = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()))
    edges = rows.drop("text", "turn").mapInArrow(_edges, "part int, conv bigint, costs array<bigint>").collect()  # two rows a range
    last_parts: dict = {}
    for edge in edges:
        last_parts[edge.conv] = max(edge.part, last_parts.get(edge.conv, 0))
    kinds = "conv bigint, turn bigint, role string, action string, rendered string"
    return (rows.mapInArrow(_render(_crossings(edges), last_parts), kinds)
            .withColumnsRenamed({"conv": conv_col, "turn": turn_col, "role": role_col}))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations with repaired roles, rendered turn by turn."""
    return repaired_turns(load_table(spark, data_dir, "conversations"))

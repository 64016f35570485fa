"""Role repair against an exhaustive search, and transcripts across range borders."""

from __future__ import annotations

import itertools

from clickscope.llm import chat_repair as cr


def cheapest(roles):
    """Least cost over all ways through the automaton, tried one by one."""
    best = None
    for choice in itertools.product(range(5), repeat=len(roles)):
        state, cost = cr.START, 0
        for role, pick in zip(roles, choice):
            if pick >= len(cr.STEPS[state]):
                break
            step = cr.STEPS[state][pick]
            cost += step[1] + cr._relabel(role, step[0])
            state = step[0]
        else:
            best = cost if best is None else min(best, cost)
    return best


def test_repair_costs_least():
    for n in (1, 2, 3, 4):
        for roles in itertools.product(["system", "user", "assistant", None], repeat=n):
            steps = cr.repair(list(roles))
            cost = sum(s[1] + cr._relabel(r, s[0]) for r, (_, s) in zip(roles, steps))
            assert cost == cheapest(roles), roles


def transcript(rows):
    return "".join(r.rendered for r in rows)


def test_long_conversation_crosses_ranges(spark):
    # Chat turns made up for this test; one conversation holds nearly all rows.
    roles = ["user", "assistant", "assistant", "user", "user", "system", None]
    turns = [(7, i, roles[i % 7], f"t{i}") for i in range(500)] + [(1, 0, "assistant", "hi"), (None, None, None, None)]
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    out = cr.repaired_turns(df).collect()
    assert len(out) == len(turns)
    long = sorted((r for r in out if r.conv_id == 7), key=lambda r: r.turn)
    whole = cr.repair([r for _, _, r, _ in turns[:500]])
    costs = lambda steps: sum(s[1] + cr._relabel(t[2], s[0]) for t, (_, s) in zip(turns, steps))
    opened = [part.split("|>")[0] for part in transcript(long).split("<|") if part and not part.startswith("end")]
    assert all(a != b for a, b in zip(opened, opened[1:]))
    assert transcript(long).count("<|end|>") == len(opened)
    assert costs(whole) == sum(
        {"merge": cr.MERGE, "insert": cr.INSERT}.get(r.action, 0) + cr._relabel(t[2], cr.STATES.index(r.role))
        for t, r in zip(turns, long))
    assert transcript([r for r in out if r.conv_id == 1]) == "<|user|>\n<|end|>\n<|assistant|>\nhi<|end|>\n"


def test_empty_table(spark):
    df = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string, conv string")
    assert cr.repaired_turns(df).collect() == []

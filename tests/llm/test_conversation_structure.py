"""Structure repair against a search of all edits, also where a conversation crosses ranges."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

from clickscope.llm import conversation_structure as cs

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest_edits(kinds):
    """(cost, edits) of the best repair of turns (first letter, fault), by trying every edit everywhere."""
    @cache
    def best(i, roles):
        found = []
        if i == len(kinds) and SOUND.fullmatch(roles):
            found.append((0, ""))
        add = lambda cost, edit, rest: found.append((cost + rest[0], edit + rest[1])) if rest else None
        if i < len(kinds):
            letter, fault = kinds[i]
            add(4, "D", best(i + 1, roles))
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault == "truncated" else 0
                add(extra, "K", follow(i + 1, roles, letter))
                for new in "ua":
                    add(3 + extra, "R", follow(i + 1, roles, new))
        if not roles.endswith("+"):
            for new in "ua":
                rest = follow(i, roles, new)
                add(3, "I", rest)
        return min(found) if found else None

    def follow(i, roles, new):
        """Go on if the roles can still become sound; only the last two of them matter."""
        roles += new
        if not re.fullmatch(r"s?(ua)*u?", roles) or len(roles) > 2 * len(kinds) + 3:
            return None
        return best(i, roles)
    return best(0, "")


def test_edits_are_cheapest_and_least():
    r = random.Random(5)
    faults = [None, None, None, "truncated", "duplicate"]
    for n in range(1, 6):
        for _ in range(150):
            kinds = tuple((r.choice("suuaax"), r.choice(faults)) for _ in range(n))
            numbers = bytes(0 if fault == "duplicate" else "xsua".index(letter) + 1 + 4 * (fault == "truncated")
                            for letter, fault in kinds)
            steps = list(cs.tight_edits(numbers))
            audit = "".join(edits for edits, _, _ in steps) + cs.CLOSING[steps[-1][1]]
            cost = sum(cost for *_, cost in steps) + 3 * len(cs.CLOSING[steps[-1][1]])
            assert (cost, audit) == cheapest_edits(kinds), kinds


def plain_audit(rows):
    """The audit of one conversation's turns (turn, role, text), in order, from plain Python."""
    seen, kinds = set(), []
    for _, role, text in rows:
        text, role = text or "", role or ""
        left = text.rstrip(cs.BLANKS)
        fault = "blank" if not left else "duplicate" if (role, text) in seen else None if left[-1] in ".!?" else "truncated"
        seen.add((role, text))
        kinds.append((role[:1] if role[:1] in ("s", "u", "a") else "x", fault))
    numbers = bytes(0 if fault in ("blank", "duplicate") else "xsua".index(letter) + 1 + 4 * (fault == "truncated")
                    for letter, fault in kinds)
    steps = list(cs.tight_edits(numbers))
    edits = "".join(e for e, _, _ in steps) + cs.CLOSING[steps[-1][1]]
    left, repaired = iter(rows), []
    for edit in edits:
        _, role, text = next(left) if edit != "I" else (None, None, "")
        if edit != "D":
            speaker = "user" if len(repaired) % 2 == (repaired[:1] != [] and repaired[0].startswith("system")) else "assistant"
            repaired.append(f"{role if edit == 'K' else speaker}:{text}")
    turns = {t for t, _, _ in rows if t is not None}
    roles = [(role or "")[:1] for _, role, _ in rows]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            *(sum(f == name for _, f in kinds) for name in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
            sum(c for *_, c in steps) + 3 * len(cs.CLOSING[steps[-1][1]]), edits,
            hashlib.sha256("\n".join(repaired).encode()).hexdigest())


def test_audit_of_long_and_odd_conversations(spark):
    # Chat turns made up for this test; conversation 7 crosses every range of the sort.
    r = random.Random(9)
    texts = ["Yes.", "No!", "well", " \n", None, "Why? ", "é?"]
    turn = lambda i: (i, r.choice(["user", "assistant", "system", "tool", None]), r.choice([*texts, f"Point {i}.", f"so {i}"]))
    talks = {7: [turn(i) for i in range(4000)], 1: [turn(i * 3) for i in range(9)], 2: [(None, "user", "Hi."), (None, "user", "Hi.")],
             3: [(5, "user", "a." * 50_000)], 4: [(1, "assistant", None)], 5: [(i, "user", f"Line {i}.") for i in range(300)]}
    rows = [(conv, *t, "x") for conv, turns in talks.items() for t in turns] + [(None, 1, "user", "lost", "x")]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, step string")
    got = {row[0]: tuple(row[1:]) for row in cs.structure_audit(cs.structure_edits(df)).collect()}
    assert got == {conv: plain_audit(turns) for conv, turns in talks.items()}


def test_one_turn_repeated_very_often(spark):
    df = spark.range(30_000).selectExpr("7L conv_id", "1L turn", "'user' role", "'Hi.' text")
    edits = cs.structure_edits(df.repartition(8))
    assert {(r.edit, r.fault): r.n for r in edits.groupBy("edit", "fault").agg({"*": "count"}).toDF("edit", "fault", "n").collect()} == {
        ("K", None): 1, ("D", "duplicate"): 29_999, ("I", None): 1}


def test_empty_table(spark):
    df = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert cs.structure_audit(cs.structure_edits(df)).collect() == []

"""Periodic runs against a search of every start and period."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from clickscope.llm import periodic_runs as pr


def all_runs(words):
    """Every run, by trying each period and each maximal stretch that keeps it."""
    found, n = {}, len(words)
    for p in range(1, n // 4 + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(6, 4 * p):
                found.setdefault((i, j + p - i), p)  # the smallest period of this stretch comes first
            i = j + 1
    return sorted((start, length, p) for (start, length), p in found.items())


def test_runs_match_brute_force():
    r = random.Random(11)
    cases = [[], [1], [1] * 5, [1] * 6, [1, 2] * 3, [1, 2] * 4, [1] * 200, [1, 1, 2] * 40 + [1, 1]]
    for _ in range(1500):
        parts = [r.choices(range(r.choice([2, 3, 9])), k=r.randint(1, 9)) * r.randint(1, 7) for _ in range(r.randint(1, 6))]
        cases.append([w for part in parts for w in part] * r.choice([1, 1, 1, 5]))
    for words in cases:
        assert pr.word_runs(np.array(words, dtype=np.int64)) == all_runs(words), words


def test_texts_are_searched_apart(documents, monkeypatch):
    monkeypatch.setattr(pr, "WORDS_AT_ONCE", 50)
    rows = [(1, "go " * 3), (2, "go " * 3), (3, None), (4, " \n"), (5, "a  b\tc " + "x y z " * 4 + "x d"),
            (5, "é " * 7), (None, "ha " * 90_000), (6, "a a a a a a b " * 5)]
    got = {(r.doc_id, r.collapsed): [tuple(x) for x in r.runs] for r in pr.periodic_runs(documents(rows)).collect()}
    assert got == {(1, "go go go"): [], (2, "go go go"): [], (3, ""): [], (4, ""): [], (5, "a b c x y z d"): [(3, 13, 3)],
                   (5, "é"): [(0, 7, 1)], (None, "ha"): [(0, 90_000, 1)],
                   (6, "a b"): [(0, 6, 1), (0, 35, 7), (7, 6, 1), (14, 6, 1), (21, 6, 1), (28, 6, 1)]}
    assert pr.periodic_runs(documents([])).collect() == []


def test_digest_names_the_most_repetitive_run(documents):
    rows = [(1, "q " + "x y z " * 4 + "x r " + "a b " * 5), (2, "a b"), (3, "c " * 6 + "d " * 6)]
    got = {r.doc_id: r for r in pr.run_digest(pr.periodic_runs(documents(rows))).collect()}
    assert got[1][1:6] == (2, 15, 10, 2, 5000)
    assert got[1].runs_sha256 == hashlib.sha256(b"1,13,3\n15,10,2\n").hexdigest()
    assert got[1].collapsed_sha256 == hashlib.sha256(b"q x y z r a b").hexdigest()
    assert got[2][1:6] == (0, None, None, None, None) and got[2].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[3][1:6] == (2, 0, 6, 1, 6000)

"""Personal data against plain regular expressions, and identifiers that only their context gives away."""

from __future__ import annotations

import hashlib
import random
import re

from clickscope.llm import personal_data as pd_

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "card":
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits))))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else True,
            "phone": 9 <= len(digits) <= 15}[kind]


def plain_spans(text):
    return [(kind, m.start(), m.end()) for kind, p in PLAIN.items() for m in re.finditer(p, text or "") if valid(kind, m[0])]


def found(df):
    return [(r[0], [(s.kind, s.start, s.end) for s in r.spans if s.strict], [(s.kind, s.start, s.end) for s in r.spans if not s.strict])
            for r in pd_.personal_data(df).collect()]


def test_strict_spans_match_plain_patterns(documents):
    # Addresses and numbers are made up for this test; the cards are public test numbers.
    r = random.Random(2)
    parts = ["a.b@c.de", "_x@y.z", "@", ".", "-", " ", "+1 (555) 010-9999", "+49", "4111 1111 1111 1111", "4111111111111112",
             "5500-0000-0000-0004", "1.2.3.4", "256.1.1.1", "0010.1.1.1", "7", "é", "🙂", "\n", "word", "%", "(", "12"]
    rows = [(i, "".join(r.choices(parts, k=r.randint(1, 14)))) for i in range(3000)]
    rows += [(None, "x@y.zz"), (None, None), (5, ""), (9000, "a" * 3000 + "." * 2000 + " a@b.c " + "1.2" * 900 + "+1" + " " * 999),
             (9001, "1.2.3.4 " * 20_000)]
    got = found(documents(rows))
    assert len(got) == len(rows)
    assert sorted((i or -1, s) for i, s, _ in got) == sorted((i or -1, plain_spans(t)) for i, t in rows)


def test_long_words_are_read_once(documents):
    text = "a" * 300_000 + "." * 300_000 + " " + "1" * 300_000 + "+1" + " " * 300_000 + "a@b.c"
    assert found(documents([(1, text)])) == [(1, [("email", len(text) - 5, len(text))], [])]


def test_context_gives_away_other_forms(documents):
    # Phone numbers and addresses are made up for this test.
    rows = [(i, f"Please call me at +1 555 010 {1000 + i}, thanks") for i in range(30)]
    rows += [(100 + i, f"order no {7000000 + i} from {['1.2.3.', '+1 555 010 22'][i % 2]}{10 + i}") for i in range(30)]
    rows += [(200 + i, f"mail to user{i}@mail.example") for i in range(20)]
    rows += [(300, "call me at 555 010 7777!"), (301, "order no 555 010 8888"), (302, "so 555 010 7777 it is"),
             (303, "mail to joe [at] example.com"), (304, "mail to 555 010 1234"), (305, "the 555 010 9999")]
    got = {i: (strict, more) for i, strict, more in found(documents(rows))}
    assert {i: more for i, (_, more) in got.items() if more} == {
        300: [("phone", 11, 23)], 302: [("phone", 3, 15)], 303: [("email", 8, 28)]}
    assert all(got[i][0] for i in range(30))


def test_digest_and_empty_table(documents, spark, monkeypatch):
    docs = documents([(1, "a@b.cd and 1.2.3.4"), (2, None)])
    monkeypatch.setattr(pd_, "load_table", lambda *_: docs)
    one, two = sorted(pd_.document_personal_data(spark, "").collect())
    assert tuple(one) == (1, 1, 1, 0, 0, hashlib.sha256(b"email:0:6,ip:11:18").hexdigest(), "email:0:6,ip:11:18")
    assert tuple(two) == (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
    assert pd_.personal_data(documents([])).collect() == []

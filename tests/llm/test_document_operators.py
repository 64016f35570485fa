"""Corpus operators on small tables with nulls, empty and long texts, ties and repeated rows."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from clickscope.llm import (byte_shards, decontamination, language_id, line_chunks, near_duplicates as nd,
                            source_mixing, toxicity)

WORDS = [a + b for a in "bcdfghjklm" for b in ("ane", "oto", "iru", "ule", "esk", "ab")]


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n))


def shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if len(words) >= k else {tuple(words)} - {()}


def near_copies():
    """Groups of texts with more and more changed words, so similarities lie on both sides of the limit."""
    rows, r = [(0, None), (1, ""), (2, " \n\t"), (3, "one"), (4, "ONE "), (5, "one two")], random.Random(3)
    for group in range(12):
        base = prose(group, 20 + 15 * group).split()
        for copy in range(12):
            words = list(base)
            for _ in range(copy * len(base) // 60):
                words[r.randrange(len(words))] = f"x{r.random()}"
            rows.append((len(rows), "  ".join(words)))
    return [*rows, (len(rows), prose(99, 30_000)), (rows[-1][0], rows[-1][1])]


@pytest.mark.parametrize("k", [2, 5])
def test_near_duplicates_match_brute_force(documents, monkeypatch, k):
    monkeypatch.setattr(nd, "BLOCK_ROWS", 5)  # groups of 12 are dealt out in several blocks
    rows = near_copies()
    sets = {i: shingles(t, k) for i, t in rows}
    component = {i: i for i in sets}
    linked = [(a, b) for a, b in itertools.combinations(sets, 2)
              if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in linked:
            component[a] = component[b] = min(component[a], component[b])
    got = nd.near_duplicates(documents(rows), k).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in sets}
    left = {r.doc_id for r in nd.one_of_each(documents(rows), k).collect()}
    assert left == {i for i in sets if component[i] == i}


def test_near_duplicates_without_rows_or_ids(documents):
    assert nd.near_duplicates(documents([])).collect() == []
    got = nd.near_duplicates(documents([(None, "a b"), (None, "a b")])).collect()
    assert [(r.component_id, r.kept) for r in got] == [(None, True)] * 2


def test_shards_are_contiguous_and_even(documents):
    rows = [(i, prose(i % 40, 1 + i % 90)) for i in range(600)] + [(None, None), (7, ""), (7, "")]
    got = byte_shards.shard_places(documents(rows), 7).collect()
    assert len(got) == len(rows)
    size = [sum(r.size for r in got if r.shard == s) for s in range(7)]
    assert max(size) - min(size) <= 2 * max(r.size for r in got)
    for s in range(7):
        assert sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got)))
    in_order = sorted(got, key=lambda r: (r.shard, r.slot))
    assert [r.rank for r in in_order] == sorted(r.rank for r in got)
    assert byte_shards.shard_places(documents([]), 7).collect() == []
    placed = byte_shards.with_shards(documents(rows), 7).where("doc_id > 7").collect()
    assert {(r.doc_id, r.shard) for r in placed} == {(r.id, r.shard) for r in got if (r.id or 0) > 7}


def test_equal_texts_share_a_shard(documents):
    rows = [(i, prose(i % 60, 40)) for i in range(600)] + [(1000 + i, "often " * 20) for i in range(900)] + [(5000, "x" * 120_000)]
    got = byte_shards.shard_places(documents(rows), 9).collect()
    texts, total = dict(rows), sum(r.size for r in got)
    where: dict = {}
    for r in got:
        where.setdefault(texts[r.id], set()).add(r.shard)
    assert {text[:6] for text, shards in where.items() if len(shards) > 1} == {"often "}
    assert len({r.shard for r in got}) < 9  # one text is larger than a shard, so some shards stay empty
    sizes = [sum(r.size for r in got if r.shard == s and r.id != 5000) for s in where["often " * 20]]
    assert max(sizes) <= total / 9 + 2 * 10 * 300
    placed = byte_shards.with_shards(documents(rows), 9).collect()
    assert {(r.doc_id, r.shard) for r in placed} == {(r.id, r.shard) for r in got}


def test_mix_reaches_targets(documents):
    rows = [(i, prose(i, 1 + i % 50), None, None if i % 7 == 0 else "s" + str(i % 3)) for i in range(2000)]
    rows += [(5000, None, None, "empty"), (None, None, None, None)]
    plan = source_mixing.mixing_plan(documents(rows), [5, 2, 1]).toPandas()
    by = plan.groupby("source", dropna=False).agg(total=("size", "sum"), target=("target", "first"), n=("source", "size"))
    taken = (plan["size"] * plan.times).groupby(plan.source, dropna=False).sum()
    assert (taken - by.target).abs().max() <= 25
    assert plan.times.between(0, 2).all() and (by.target <= 2 * by.total + 1e-6).all()
    assert by.target.sum() == pytest.approx(1.5 * by.total.sum())
    assert source_mixing.mixed(documents(rows), [5, 2, 1]).count() == plan.times.sum()
    assert source_mixing.mixed(documents([]), [5, 2, 1]).collect() == []


def test_decontamination_finds_items_in_long_texts(spark, documents):
    item = prose(1, 40)
    most = " ".join(item.split()[:36])  # 32 of 36 shingles
    half = " ".join(item.split()[:20])
    docs = documents([(1, prose(2, 9000) + " " + item.upper().replace(" ", ", ") + "! " + prose(3, 50)),
                      (2, most), (3, half), (4, None), (5, ""), (6, prose(4, 500)), (2, most), (None, item)])
    items = spark.createDataFrame([(10, item), (11, None), (12, "too short"), (13, prose(77, 15))], "item_id int, text string")
    got = {(r.doc_id, r.item_id, r.n_shared) for r in decontamination.leaked_items(docs, items).collect()}
    assert got == {(1, 10, 36), (2, 10, 32)}
    assert sorted(r.doc_id or 0 for r in decontamination.decontaminated(docs, items).collect()) == [0, 3, 4, 5, 6]
    assert decontamination.leaked_items(docs, items.limit(0)).collect() == []


def test_short_items_and_odd_texts_match_brute_force(spark, documents):
    r = random.Random(8)
    letters = lambda n: " ".join(r.choice("abcd") for _ in range(n))
    docs = [(i, letters(r.randint(0, 40))) for i in range(60)] + [(100, None), (101, "x")]
    items = [(i, letters(n)) for i, n in enumerate([1, 2, 3, 3, 4, 4, 5, 6, 8, 12, 30])] + [(50, "q q q"), (51, ""), (52, None)]
    held = {}
    for item, text in items:
        words = (text or "").split()
        k = min(5, len(words))
        grams = lambda t: {tuple(t[i:i + k]) for i in range(len(t) - k + 1)} if k else set()
        for doc, body in docs:
            shared = len(grams(words) & grams((body or "").split()))
            if shared and shared >= 0.8 * len(grams(words)):
                held[doc, item] = shared
    tests = spark.createDataFrame(items, "item_id int, text string")
    got = decontamination.leaked_items(documents(docs), tests).collect()
    assert {(r.doc_id, r.item_id): r.n_shared for r in got} == held and len(got) == len(held)


def test_full_sources_take_no_document_more_often(documents):
    rows = [(i, "a b", None, "small") for i in range(5)] + [(10, "", None, "small"), (11, None, None, "small")]
    rows += [(100 + i, prose(i, 50), None, "tall") for i in range(50)]
    plan = source_mixing.mixing_plan(documents(rows), [100, 1]).where("source = 'small'").collect()
    assert {r.times for r in plan} == {2}


def test_repeated_passages_go_once(documents):
    passage = "\n".join(prose(100 + i, 12) for i in range(12))
    texts = ["\n".join([prose(i, 5), prose(i + 50, 6), passage, prose(i + 70, 7)]) for i in range(5)]
    rows = [*enumerate(texts), (10, None), (11, ""), (12, "\n\n"), (None, texts[0])]
    got = {r.doc_id: r for r in line_chunks.without_repeated_chunks(documents(rows)).collect()}
    assert got[0].text == texts[0] and got[None].text == texts[0] and got[10].text is None and got[12].text == "\n\n"
    for i in range(1, 5):
        own = [line for line in texts[i].split("\n") if line not in passage]
        left = got[i].text.split("\n")
        assert [line for line in left if line in own] == own
        assert len(left) <= len(own) + 6 and got[i].removed_bytes > 0


@pytest.mark.parametrize("n", [2, 3, 4])
def test_short_repeated_passages_go_whole(documents, n):
    passages = [[prose(1000 * j + i, 6) for i in range(n)] for j in range(20)]
    own = lambda doc, j: prose(50_000 + 100 * doc + j, 7)
    texts = [[line for j, p in enumerate(passages) for line in (own(doc, j), *p)] + [own(doc, 99)] for doc in range(3)]
    got = {r.doc_id: r for r in line_chunks.without_repeated_chunks(
        documents([(i, "\n".join(lines)) for i, lines in enumerate(texts)])).collect()}
    assert got[0].text.split("\n") == texts[0]
    for doc in (1, 2):
        assert got[doc].text.split("\n") == [own(doc, j) for j in [*range(20), 99]]
        assert got[doc].removed_bytes == sum(len("\n".join(p)) for p in passages)


def test_first_occurrence_of_every_pair_of_lines_stays(documents):
    rows = [(1, "a\nb\nx"), (2, "a\nb\nc"), (3, "b\nc\ny"), (4, "d\nd\nd"), (5, "e\ne\ne\ne\ne"), (6, "x\ny")]
    got = {r.doc_id: r.text for r in line_chunks.without_repeated_chunks(documents(rows)).collect()}
    assert got == {1: "a\nb\nx", 2: "b\nc", 3: "y", 4: "d\nd\nd", 5: "e\ne", 6: "x\ny"}


def test_repeated_pairs_stand_once_and_nothing_is_lost(documents):
    r = random.Random(4)
    rows = [(i, "\n".join(r.choices("abcdefghij", k=r.randint(0, 12)))) for i in range(200)]
    pairs = lambda text: set(itertools.pairwise(text.split("\n"))) if text else set()
    seen = [p for _, t in rows for p in pairs(t)]
    left = {x.doc_id: x for x in line_chunks.without_repeated_chunks(documents(rows)).collect()}
    standing = {p for x in left.values() for p in pairs(x.text)}
    assert {p for p in seen if seen.count(p) > 1} <= standing
    assert {c for _, t in rows for c in t} == {c for x in left.values() for c in x.text}
    for i, text in rows:
        kept = iter(text.split("\n"))
        assert all(line in kept for line in left[i].text.split("\n") if left[i].text)  # in order
    assert sum(x.removed_bytes for x in left.values()) > 0.5 * sum(len(t) for _, t in rows)


def test_languages_are_told_apart(documents):
    # Two made-up languages that differ in their word endings.
    make = lambda i, end: " ".join(w + end for w in prose(i, 12).split())
    rows = [(i, make(i, "um" if i % 2 else "ity"), "aa" if i % 2 else "bb") for i in range(200)]
    model = language_id.fit_languages(documents(rows))
    tests = [(1000 + i, make(1000 + i, "um" if i % 2 else "ity")) for i in range(50)] + [(1, None), (2, ""), (3, "12 !")]
    got = {r.doc_id: r for r in language_id.identify_languages(documents(tests), model).collect()}
    assert all(got[1000 + i].lang_pred == ("aa" if i % 2 else "bb") for i in range(50))
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {got[i].lang_pred for i in (1, 2, 3)} == {"und"}
    assert language_id.fit_languages(documents([(1, None, "aa"), (2, "x", None)])) is None
    assert language_id.identify_languages(documents([(1, "abc")]), None).first().lang_pred == "und"


def test_toxicity_sees_through_disguise(spark, documents):
    # Insults are made up for this test.
    rows = [(i, prose(i, 30) + (" you snorgle " if i % 4 == 0 else " ") + prose(i + 9, 9)) for i in range(400)]
    hidden = ["sn0rgle", "s n o r g l e", "snooorgle", "$norgl3", "SNORGLE", "you are a s n o r g l e",
              "a 5 n 0 r g l e", "snorggle", "snoorgle", "s n o r r g l e"]
    rows += [(1000 + i, f"{prose(i, 20)} {h} {prose(i, 5)}") for i, h in enumerate(hidden)]
    rows += [(2000, prose(5, 40)), (2001, None), (2002, ""), (2003, "!!! 123")]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(1, None), (None, 1)], "doc_id int, toxic int")
    got = {r.doc_id: r.score for r in toxicity.toxicity_scores(documents(rows), labels).collect()}
    assert all(got[i] >= 0.5 for i in range(1000, 1000 + len(hidden)))
    assert all(got[i] < 0.5 for i in (1, 2000, 2001, 2002, 2003))
    kept = toxicity.without_toxic(documents(rows).withColumnRenamed("lang", "score"), labels)
    assert kept.columns == ["doc_id", "text", "score", "source", "n_chars"]
    assert {r.doc_id for r in kept.collect()} == {i for i, s in got.items() if s < 0.5}
    assert toxicity.toxicity_scores(documents([]), labels).collect() == []

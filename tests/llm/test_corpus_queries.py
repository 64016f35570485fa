"""The queries over a folder of tables, and the whole pipeline, on a small corpus with nulls, copies and repeated ids."""

from __future__ import annotations

import math
import random
import zlib

import pytest

import corpus_pipeline
from clickscope.llm import (byte_shards, inner_product_search, language_id, near_duplicates, source_mixing,
                            toxicity)

ITEM = "which of these seven made up words belongs to the longest question of all"
R = random.Random(12)
WORDS = ["".join(R.choice("bdfglmnprstv") + R.choice("aeiou") for _ in range(R.randint(1, 4))) for _ in range(900)]
# The insult and all other words are made up for this test.
RUDE = "you utter snorglewit"


def remainder(doc, n):
    return zlib.crc32(str(doc).encode()) % n


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    r = random.Random(1)
    texts = {i: " ".join(r.choices(WORDS, k=r.randint(20, 90))) for i in range(400)}
    for i in range(0, 400, 5):
        texts[i] += f" {RUDE} " + " ".join(r.choices(WORDS, k=5))
    texts |= {500 + i: texts[i] for i in range(1, 20)} | {600: f"{texts[3]} {ITEM} {texts[4]}", 601: None, 602: "", 603: "a" * 90_000}
    rows = [(i, t, ("aa", "bb", None)[i % 3], ("web", "books", None)[i % 3], 0) for i, t in texts.items()] + [(7, texts[7], "bb", "books", 0)]
    save = lambda name, data, schema: spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    save("documents", rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    save("labels", [(i, 1, int(i % 5 == 0)) for i in range(300)] + [(601, None, None)], "doc_id bigint, quality int, toxic int")
    save("benchmark", [(1, ITEM), (2, None)], "item_id bigint, text string")
    vectors = [[r.uniform(-1, 1) for _ in range(4)] for _ in range(90)]
    vectors[20], vectors[21], vectors[22], vectors[23] = None, [1.0, None, 0.0, 0.0], [math.nan, 0.0, 0.0, 0.0], [math.inf, 0.0, 0.0, 0.0]
    save("embeddings", list(enumerate(vectors)), "vec_id bigint, embedding array<float>")
    return folder, rows, vectors


def test_pipeline_keeps_what_it_should(spark, corpus):
    folder, rows, _ = corpus
    kept = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in kept}
    texts = {i: t for i, t, *_ in rows}
    assert not any(texts[i] and (RUDE in texts[i] or ITEM in texts[i]) for i in ids)
    assert not ids & {500 + i for i in range(1, 20)}
    clean = {i for i in range(400) if i % 5}
    assert len(ids & clean) > 0.5 * len(clean)
    assert {r.shard for r in kept} <= set(range(corpus_pipeline.SHARDS))


def test_held_out_documents_are_marked_by_their_id(spark, corpus):
    folder, rows, _ = corpus
    toxic = toxicity.document_toxicity(spark, folder).collect()
    assert len(toxic) == len(rows)
    assert all(r.held_out == (remainder(r.doc_id, 5) == 0) and r.predicted == (r.score >= 0.5) for r in toxic)
    assert {r.doc_id for r in toxic if r.predicted} == {i for i, t, *_ in rows if t and RUDE in t}
    languages = language_id.document_languages(spark, folder).collect()
    assert len(languages) == len(rows) and all(r.held_out == (remainder(r.doc_id, 4) == 2) for r in languages)


def test_shards_mix_and_copies_cover_every_document(spark, corpus):
    folder, rows, _ = corpus
    shards = byte_shards.document_shards(spark, folder).collect()
    raw = lambda t: (t or "").encode()
    assert sorted((r.doc_id, r.size) for r in shards) == sorted((i, len(raw(t)) + 16) for i, t, *_ in rows)
    assert all(r.text_crc32 == zlib.crc32(raw(t)) for r in shards for i, t, *_ in rows if i == r.doc_id and t is not None)
    mix = source_mixing.mixed_documents(spark, folder).collect()
    assert sorted((r.doc_id, r.size) for r in mix) == sorted((i, len(raw(t).split())) for i, t, *_ in rows)
    assert all(r.taken in (0, r.size, 2 * r.size) for r in mix)
    groups = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_documents(spark, folder).collect()}
    assert all(groups[500 + i] == i for i in range(1, 20)) and groups[601] == 601


def test_nearest_vectors_match_brute_force(spark, corpus):
    folder, _, vectors = corpus
    whole = {i: [math.floor(64 * float(x)) for x in as_float32(v)] for i, v in enumerate(vectors)
             if v and all(x is not None and math.isfinite(x) for x in v)}
    expected = set()
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:20], 1)}
    got = inner_product_search.nearest_embeddings(spark, folder).collect()
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in got} == expected and len(got) == len(expected)


def as_float32(vector):
    import numpy as np
    return np.array(vector, dtype=np.float32).astype(float).tolist()

"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to two bytes long. A byte that
was never seen in a context costs an escape to the next shorter one. The
counts are frozen after training, so a text's exact code length under a
language is a sum of table entries; the language that codes it shortest wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from clickscope.llm.shingles import byte_slices
from clickscope.sources.tables import load_table

#: Byte classes: 0 for ASCII other than letters, 1-26 for letters of either case, one for each byte of other characters.
CLASSES = 27 + 128
_CLASS = np.zeros(256, dtype=np.int64)
_CLASS[97:123] = _CLASS[65:91] = np.arange(1, 27)
_CLASS[128:] = np.arange(27, CLASSES)


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For every byte, its class after the classes of the two bytes before it in its text (0 at the start)."""
    c = _CLASS[data]
    one, two = np.zeros_like(c), np.zeros_like(c)
    one[1:], two[2:] = c[:-1], c[:-2]
    starts = offsets[:-1][np.diff(offsets) > 0]
    one[starts] = two[starts] = 0
    two[starts[starts + 1 < len(c)] + 1] = 0
    return (two * CLASSES + one) * CLASSES + c


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch.column(1)
        for lang in pc.unique(langs).to_pylist():
            for data, offsets in byte_slices(batch.column(0).filter(pc.equal(langs, lang))):
                gram, n = np.unique(_trigrams(data, offsets), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram), pa.string()), pa.array(gram), pa.array(n)],
                                                 ["lang", "gram", "n"])


class LanguageModel:
    """Code lengths, in nats, of every byte after its context, for each language."""

    def __init__(self, langs: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray):
        self.langs = langs
        size = len(langs)
        self.grams, row = np.unique(gram, return_inverse=True)
        three = np.zeros((len(self.grams), size))
        three[row, lang] = n
        pair, symbol = np.divmod(self.grams, CLASSES)
        two = np.zeros((CLASSES ** 2, size))  # counts of a byte after one other
        np.add.at(two, self.grams % CLASSES ** 2, three)
        one = np.zeros((CLASSES, size))
        np.add.at(one, symbol, three)
        zero = self._costs(one[None], np.full((1, CLASSES, size), np.log(CLASSES)))[0]
        shorter = self._costs(two.reshape(CLASSES, CLASSES, size), zero[None])
        self.two = shorter.reshape(CLASSES ** 2, size)
        total, kinds = np.zeros((CLASSES ** 2, size)), np.zeros((CLASSES ** 2, size))
        np.add.at(total, pair, three)
        np.add.at(kinds, pair, three > 0)
        self.escape = np.where(total > 0, np.log(np.maximum(total + kinds, 1)) - np.log(np.maximum(kinds, 1)), 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            seen = np.log((total + kinds)[pair]) - np.log(three)
        self.three = np.where(three > 0, seen, self.escape[pair] + self.two[self.grams % CLASSES ** 2])

    @staticmethod
    def _costs(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Costs of each symbol (axis 1) in each context (axis 0), escaping to shorter contexts where unseen."""
        total, kinds = counts.sum(axis=1, keepdims=True), (counts > 0).sum(axis=1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            seen = np.log(total + kinds) - np.log(counts)
            escape = np.where(total > 0, np.log(total + kinds) - np.log(kinds), 0)
        return np.where(counts > 0, seen, escape + shorter)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """One row a text, one column a language."""
        out = [np.empty((0, len(self.langs)))]
        for data, offsets in byte_slices(texts):
            gram = _trigrams(data, offsets)
            kinds, where = np.unique(gram, return_inverse=True)
            at = np.minimum(np.searchsorted(self.grams, kinds), len(self.grams) - 1)
            cost = np.where((self.grams[at] == kinds)[:, None], self.three[at],
                            self.escape[kinds // CLASSES] + self.two[kinds % CLASSES ** 2])
            owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            out.append(np.stack([np.bincount(owner, cost[where, i], len(offsets) - 1)
                                 for i in range(len(self.langs))], axis=1))
        return np.concatenate(out)


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Count contexts over all rows with text and language; None if there are none.

    A language has at most 155^3 contexts with their next byte, whatever the size of the table.
    """
    known = docs.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    counts = (known.dropna().mapInArrow(_count, "lang string, gram bigint, n bigint")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    if not len(counts):
        return None
    langs = sorted(counts.lang.unique())
    index = {lang: i for i, lang in enumerate(langs)}
    return LanguageModel(langs, counts.lang.map(index).to_numpy(), counts.gram.to_numpy(), counts.n.to_numpy())


def identify_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) for every row of docs.

    score is the language's share of the probability of the text. A null text
    or one without a letter, and every text under a missing model, is `und`
    with score 0. Ties go to the language that sorts first.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if model is None:
                langs, score = ["und"] * len(texts), np.zeros(len(texts))
            else:
                lengths = model.code_lengths(texts)
                best = lengths.argmin(axis=1) if len(lengths) else np.empty(0, dtype=int)
                longer = np.minimum(lengths - lengths.min(axis=1, keepdims=True), 700) if len(lengths) else lengths
                score = np.where(lettered, 1 / np.exp(-longer).sum(axis=1), 0)
                langs = [model.langs[b] if ok else "und" for b, ok in zip(best, lettered, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(score, pa.float64())],
                                             ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def _held_out(doc: Column) -> Column:
    return F.coalesce(F.crc32(doc.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents; a quarter of them is held out from learning."""
    docs = load_table(spark, data_dir, "documents")
    found = identify_languages(docs, fit_languages(docs.where(~_held_out(F.col("doc_id")))))
    return found.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")

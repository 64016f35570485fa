"""Toxicity scores of whole texts that see through disguised spelling.

A noisy-channel decoder first undoes leetspeak ("1d10t"), spaced-out letters
("i d i o t") and stretched letters ("idiooot"). Each disguised span becomes a
lattice of readings per character, and a Viterbi search takes the reading
that a character trigram model, counted over the whole corpus, finds likeliest.
Plain words have a single reading and are left alone. In a row of spaced-out
letters a word may begin at any of them. The restored text is scored by the
words and word beginnings that mark labelled toxic documents, once as it is and
once with every repeated letter written once ("idiiot"); the higher score counts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from clickscope.llm.frames import broadcast_within
from clickscope.llm.shingles import byte_slices, span_hasher, word_spans
from clickscope.sources.tables import load_table

#: Letters that a digit or sign can stand for.
READINGS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
            "@": "a", "$": "s", "!": "il", "|": "il", "+": "t"}
#: Word beginnings of these many bytes are features, beside whole words.
PREFIXES = (4, 5, 6, 7)
#: A feature marks toxicity if at least so many toxic documents have it, at least this share of them, and for each of
#: those at most so many clean ones. The share bounds the model: a text's features divided by it, however many labels there are.
LEAST_DOCS, LEAST_SHARE, MOST_CLEAN = 4, 0.001, 0.1
#: Log odds that the features of a text must add up to before it counts as toxic.
EVIDENCE = 4.5
#: Texts lower-cased at once, to bound a worker's memory.
TEXTS_AT_ONCE = 256
#: Letters of a word looked for among spaced-out letters: at least and at most.
SPACED_WORD = (3, 24)
#: Most label rows that are broadcast; beyond it texts and labels are shuffled.
BROADCAST_LABELS = 1_000_000

#: Byte classes of the character model: 0 between words, 1-26 for letters, 27 for bytes of other letters.
_CLASS = np.zeros(256, dtype=np.int64)
_CLASS[97:123] = _CLASS[65:91] = np.arange(1, 27)
_CLASS[128:] = 27
_BREAKS = _CLASS == 0
_LATIN = (_CLASS > 0) & (_CLASS < 27)
_SIGN = np.isin(np.arange(256), [ord(c) for c in READINGS])
_ENDING = np.isin(np.arange(256), [ord(c) for c in "0123456789@$"])


def _class(char: str) -> int:
    return ord(char) - 96 if "a" <= char <= "z" else 27 if char.isalpha() else 0


def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of byte-class trigrams over all texts of a partition."""
    total = np.zeros(28 ** 3, dtype=np.int64)
    for batch in batches:
        for data, _ in byte_slices(batch.column(0)):
            c = _CLASS[data]
            if len(c) > 2:
                total += np.bincount((c[:-2] * 28 + c[1:-1]) * 28 + c[2:], minlength=28 ** 3)
    at = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["trigram", "n"])


def character_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Costs (negative log probabilities) of a letter after two others, counted over all texts."""
    counts = (docs.select(F.col(text_col).cast("string")).mapInArrow(count_trigrams, "trigram bigint, n bigint")
              .groupBy("trigram").agg(F.sum("n").alias("n")).toPandas())  # at most 28^3 rows
    n = np.zeros(28 ** 3)
    n[counts.trigram.to_numpy(dtype=np.int64)] = counts.n
    n = n.reshape(28, 28, 28) + 0.05
    return -np.log(n / n.sum(axis=2, keepdims=True))


def decoder(costs: np.ndarray) -> Callable[[str], str]:
    """A function that restores one lower-case disguised span."""
    table = costs.tolist()

    @lru_cache(maxsize=50_000)
    def restore(span: str) -> str:
        slots: list[tuple[str, ...]] = []
        for run in re.finditer(r"(.)\1*", span):
            char, n = run[1], len(run[0])
            options = READINGS.get(char, char)
            if n > 2 or (n == 2 and not char.isalpha()):
                slots.append(tuple(x * times for x in options for times in (1, 2)))
            else:
                slots += [tuple(options)] * n
        best = {(0, 0): (0.0, "")}
        for options in slots:
            new: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (cost, text) in best.items():
                for option in options:
                    x, y, total = a, b, cost
                    for char in option:
                        z = _class(char)
                        total += table[x][y][z]
                        x, y = y, z
                    if (x, y) not in new or total < new[x, y][0]:
                        new[x, y] = (total, text + option)
            best = new
        return min((cost + table[a][b][0], text) for (a, b), (cost, text) in best.items())[1]
    return restore


def _between(flags: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether any of flags[first:last] is set."""
    sums = np.concatenate([[0], np.cumsum(flags)])
    return sums[np.maximum(first, last)] > sums[first]


def disguised_spans(data: np.ndarray, offsets: np.ndarray, any_start: bool = False) -> Iterator[tuple[int, bytes]]:
    """(text number, characters) of every span of a slice that more than one reading fits.

    These are runs that mix letters with signs standing for letters, runs with
    a letter three times in a row, and four or more single characters at most
    two places apart; with any_start, also the words that may begin inside those.
    """
    letter, sign = ~_BREAKS[data], _SIGN[data]
    first, last, starts = word_spans(data, offsets, _BREAKS & ~_SIGN)
    if not len(first):
        return
    mixed = np.zeros(len(data), dtype=bool)
    mixed[:-1] = sign[:-1] & letter[1:] | letter[:-1] & _ENDING[data[1:]] & sign[1:]
    triple = np.zeros(len(data), dtype=bool)
    triple[:-2] = letter[:-2] & (data[:-2] == data[1:-1]) & (data[:-2] == data[2:])
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    for run in np.flatnonzero(_between(mixed, first, last - 1) | _between(triple, first, last - 2)):
        yield int(owner[run]), data[first[run]:last[run]].tobytes()
    single = last - first == 1
    joined = np.zeros(len(first) + 1, dtype=bool)
    joined[1:-1] = single[1:] & single[:-1] & (first[1:] - last[:-1] <= 2) & (owner[1:] == owner[:-1])
    edges = np.diff(joined.astype(np.int8))
    for a, b in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1), strict=True):
        if b - a >= 3:
            letters = data[first[a:b + 1]].tobytes()
            yield int(owner[a]), letters
            if any_start:
                least, most = SPACED_WORD
                for at in range(1, len(letters) - least + 1):
                    yield int(owner[a]), letters[at:at + most]


def _word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first, last, starts = word_spans(data, offsets, _BREAKS)
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    hashed = span_hasher(data)
    values, owners = [hashed(first, last)], [owner]
    for k in PREFIXES:
        long = last - first > k
        values.append(hashed(first[long], first[long] + k))
        owners.append(owner[long])
    return np.concatenate(values).view(np.int64), np.concatenate(owners)


def _single_letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A slice of texts with every repeated letter written once."""
    again = np.zeros(len(data) + 1, dtype=bool)
    again[1:-1] = (data[1:] == data[:-1]) & _LATIN[data[1:]]
    again[offsets] = False
    gone = np.concatenate([[0], np.cumsum(again[:-1])])
    return data[~again[:-1]], offsets - gone[offsets]


def _features(texts: pa.Array, restore: Callable[[str], str],
              any_start: bool = False) -> Iterator[tuple[list[tuple[np.ndarray, np.ndarray]], int]]:
    """For each slice of texts: feature hashes and the number of their text in the slice, and the texts in it.

    They come twice, of the words as they are and with repeated letters written
    once. The words of restored spans count beside the words as written.
    """
    for first in range(0, len(texts), TEXTS_AT_ONCE):
        part = pc.utf8_lower(texts.slice(first, TEXTS_AT_ONCE))
        for data, offsets in byte_slices(part):
            spans = list(disguised_spans(data, offsets, any_start))
            hidden = pa.array([restore(span.decode("utf-8", "ignore")) for _, span in spans], pa.string())
            at = np.array([text for text, _ in spans], dtype=np.int64)
            pieces = [(data, offsets, np.arange(len(offsets) - 1))]
            for more, ends in byte_slices(hidden):
                pieces.append((more, ends, at[:len(ends) - 1]))
                at = at[len(ends) - 1:]
            both = []
            for single in (False, True):
                found = [_word_features(*(_single_letters(d, o) if single else (d, o))) for d, o, _ in pieces]
                values = np.concatenate([values for values, _ in found])
                owners = np.concatenate([texts_of[who] for (_, who), (_, _, texts_of) in zip(found, pieces, strict=True)])
                both.append((~values if single else values, owners))
            yield both, len(offsets) - 1


def _count_features(costs: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = decoder(costs)
        for batch in batches:
            toxic, at = batch.column(1).to_numpy(zero_copy_only=False), 0
            for both, n in _features(batch.column(0), restore):
                for values, owners in both:
                    pairs = np.unique(np.rec.fromarrays([values, owners]))
                    found, where = np.unique(pairs.f0, return_inverse=True)
                    marked = np.bincount(where, toxic[at:at + n][pairs.f1], len(found)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found), pa.array(marked), pa.array(np.bincount(where, minlength=len(found)) - marked)],
                        ["feature", "toxic", "clean"])
                at += n
    return run


def fit_markers(labelled: DataFrame, costs: np.ndarray, toxic: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted features that mark toxic texts and their log odds, from all rows (text, toxic 0 or 1), `toxic` of them 1."""
    least = max(LEAST_DOCS, LEAST_SHARE * toxic)
    counts = (labelled.select("text", F.col("toxic").cast("bigint"))
              .mapInArrow(_count_features(costs), "feature bigint, toxic bigint, clean bigint")
              .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where((F.col("toxic") >= least) & (F.col("clean") <= MOST_CLEAN * F.col("toxic")))
              .toPandas().sort_values("feature"))
    odds = np.log((counts.toxic.to_numpy(dtype=float) + 0.5) / (counts.clean.to_numpy(dtype=float) + 0.5))
    return counts.feature.to_numpy(dtype=np.int64), odds


def _score(costs: np.ndarray, markers: np.ndarray, odds: np.ndarray, text_at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = decoder(costs)
        for batch in batches:
            scores = [np.empty(0)]
            for both, n in _features(batch.column(text_at), restore, any_start=True):
                evidence = np.zeros(n)
                for values, owners in both if len(markers) else []:
                    at = np.minimum(np.searchsorted(markers, values), len(markers) - 1)
                    hit = markers[at] == values
                    pairs = np.unique(np.stack([owners[hit], at[hit]]), axis=1)
                    evidence = np.maximum(evidence, np.bincount(pairs[0], odds[pairs[1]], n))
                scores.append(1 / (1 + np.exp(EVIDENCE - np.minimum(evidence, 30))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores))],
                                             [*batch.schema.names, "score"])
    return run


def _scored(rows: DataFrame, docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> DataFrame:
    """rows, of which the last column is a text, with a last column `score`, learned from docs and labels."""
    costs = character_model(docs, text_col)
    known = (labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id"))
             .agg(F.max(label_col).alias("toxic")).where("id is not null"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    n, toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    markers, odds = fit_markers(texts.join(broadcast_within(known, n, BROADCAST_LABELS), "id"), costs, toxic)
    schema = StructType([*rows.schema.fields, StructField("score", DoubleType())])
    return rows.mapInArrow(_score(costs, markers, odds, len(rows.columns) - 1), schema)


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic") -> DataFrame:
    """(id, score) for every row of docs: the likelihood, 0 to 1, that the text is toxic.

    labels holds (id, 0 or 1) of the documents to learn from; rows with a null
    label or id are skipped. Null, empty and wordless texts score low, and so
    does everything when no word or word beginning is in four toxic documents. Ids may be null or
    repeated; each row is scored by its text alone.
    """
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    return _scored(rows, docs, labels, id_col, text_col, label_col).drop("text")


def without_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "toxic") -> DataFrame:
    """The rows of docs that score below one half, with all their columns."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col(text_col).cast("string").alias("text"))
    return _scored(rows, docs, labels, id_col, text_col, label_col).where("score < 0.5").select("row.*")


def _remainder(n: int):
    return F.crc32(F.col("doc_id").cast("string")) % n


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents; a fifth of the labelled ones is held out from learning."""
    docs, labels = (load_table(spark, data_dir, t) for t in ("documents", "labels"))
    scores = toxicity_scores(docs, labels.where(_remainder(5) != 0))
    return scores.select("doc_id", F.coalesce(_remainder(5) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))

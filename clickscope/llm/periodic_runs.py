"""Runs of words that repeat with a period, such as text caught in a loop.

A run is a stretch with smallest period p that spans at least four periods and
six words and that no neighbouring word extends. Runs are found by dyadic
catchers. Every completed block of 2^k words is a catcher for the periods from
2^k to 2^(k+1) - 1: while words are appended after it, it is compared with the
newest 2^k words. Where they agree, the comparison goes on over two periods,
and a repetition that stands is extended word by word to its run. Further
catches inside a known run merge into it.

Texts pass through one level of catchers together, as numpy arrays, with a mark
after each text that equals no word. n words cost n log n steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from clickscope.llm.shingles import mix

#: Least number of periods, and of words, in a run.
REPEATS, LEAST_WORDS = 4, 6
#: Texts are searched together up to about this many words; a longer text goes alone.
WORDS_AT_ONCE = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _catches(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each level, first words and periods of the stretches that repeat over three periods.

    Polynomial hashes stand for stretches of words, so a catcher meets all the
    words appended after it in one comparison.
    """
    newest, size = mix(words.astype(np.uint64)), 1
    power = np.full(len(words) + 1, _BASE, dtype=np.uint64)
    power[0] = 1
    power = np.cumprod(power, dtype=np.uint64)
    total = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(newest * power[:-1], out=total[1:])
    while REPEATS * size <= len(words):
        appended = newest[size:]
        caught = np.flatnonzero(appended == np.repeat(newest[::size], size)[:len(appended)])
        at = caught // size * size
        period = caught + size - at
        inside = at + 3 * period <= len(words)
        at, period = at[inside], period[inside]
        once, again = (total[first + 2 * period] - total[first] for first in (at, at + period))
        stands = once * power[period] == again
        yield at[stands], period[stands]
        newest = newest[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + newest[size:]
        size *= 2


def _agreeing(words: np.ndarray, others: np.ndarray) -> int:
    """How many first words of two stretches agree."""
    at, step = 0, 64
    while at < min(len(words), len(others)):
        n = min(step, len(words) - at, len(others) - at)
        differ = words[at:at + n] != others[at:at + n]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + n, 2 * step
    return at


def word_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of an array of word numbers, by start and period."""
    runs: list[tuple[int, int, int]] = []
    for at, period in _catches(words):
        if runs:  # a stretch inside a run of a shorter period only repeats that one
            starts, lengths, _ = np.array(sorted(runs)).T
            reach = np.concatenate([[0], np.maximum.accumulate(starts + lengths)])
            new = reach[np.searchsorted(starts, at, "right")] < at + 3 * period
            at, period = at[new], period[new]
        order = np.lexsort((at, period))
        at, period = at[order], period[order]
        merged = np.zeros(len(at), dtype=bool)
        merged[1:] = (period[1:] == period[:-1]) & (at[1:] - at[:-1] <= 2 * period[1:])
        for first, p in zip(at[~merged].tolist(), period[~merged].tolist(), strict=True):
            before = _agreeing(words[:first][::-1], words[:first + p][::-1])
            after = _agreeing(words[first:], words[first + p:])
            if before + after + p >= max(LEAST_WORDS, REPEATS * p):
                runs.append((first - before, before + after + p, p))
    return sorted(runs)


def _without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds after its first period."""
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        steps[start + period] += 1
        steps[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]


def _searched(texts: list[list[bytes]]) -> tuple[pa.Array, pa.Array]:
    """Runs and collapsed form of each text, given as its words."""
    numbers: dict[bytes, int] = {}
    ids: list[int] = []
    starts = [0]
    for i, words in enumerate(texts):
        ids += [numbers.setdefault(word, len(numbers)) for word in words]
        ids.append(-1 - i)
        starts.append(len(ids))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    runs = word_runs(np.array(ids, dtype=np.int64))
    owners = np.searchsorted(starts, [start for start, _, _ in runs], "right") - 1
    for (start, length, period), text in zip(runs, owners.tolist(), strict=True):
        found[text].append((start - starts[text], length, period))
    short = [b" ".join(_without_repeats(w, r) if r else w) for w, r in zip(texts, found, strict=True)]
    rows = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in r] for r in found]
    return pa.array(rows, _RUN_TYPE), pa.array(short, pa.binary()).cast(pa.string())


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts: list[list[bytes]] = []
        first = n = 0
        for i, text in enumerate(batch.column(1).cast(pa.large_binary())):
            texts.append((text.as_py() or b"").split())  # at 0x20 and 0x09 to 0x0D
            n += len(texts[-1])
            if n >= WORDS_AT_ONCE or i + 1 == batch.num_rows:
                ids = batch.column(0).slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, *_searched(texts)], ["id", "runs", "collapsed"])
                texts, first, n = [], i + 1, 0


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, runs, collapsed) for every row of docs.

    Words are runs of characters other than space and 0x09-0x0D, numbered from
    0. runs holds (start, length, period) by start, then period; runs of
    different periods may overlap. collapsed is the text with only the first
    period of each run, its words joined by one space. A null, empty or blank
    text has no runs and collapses to an empty one. Ids may be null or repeated,
    and other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_search, f"id {kind}, runs {_RUNS}, collapsed string").withColumnRenamed("id", id_col)


def run_digest(found: DataFrame) -> DataFrame:
    """The rows of `periodic_runs` summed up: number of runs, the most repetitive run, and hashes.

    That run has the largest length / period, compared exactly; ties go to the
    smaller start, then period. Without runs its columns are null.
    """
    most = F.reduce("runs", F.element_at("runs", 1), lambda best, r: F.when(
        r.length * best.period > best.length * r.period, r).otherwise(best))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    best = F.when(F.size("runs") > 0, most)
    out = found.withColumn("best", best)
    others = [c for c in found.columns if c not in ("runs", "collapsed")]
    return out.select(
        *others, F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

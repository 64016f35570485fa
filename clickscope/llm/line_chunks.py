"""Remove multi-line passages that repeat across documents.

Every two neighbouring lines are hashed together, and so is every long line
alone. Such a chunk that occurs more than once is compared byte for byte with
its first occurrence, and all but that one are marked. The chunks of a
repeated passage overlap, so together they cover it from its first line to its
last, whatever text is around it and from two lines on. The first occurrence
of every chunk stays whole, also where another repeated chunk overlaps it, so
no two neighbouring lines that are removed are lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from clickscope.llm.frames import broadcast_within
from clickscope.llm.shingles import byte_slices, span_hasher, word_spans
from clickscope.session import saved
from clickscope.sources.tables import load_table

#: Bytes from which a line alone counts as a passage.
LONG_LINE = 250
#: Repeated chunk hashes are broadcast up to this number; beyond it chunks are shuffled.
BROADCAST_CHUNKS = 1_000_000

_NEWLINE = np.arange(256) == 10


def line_chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text number, first byte, end byte and hash of every long line and every two neighbouring lines of a slice of texts.

    Two long lines need no chunk together, as each is one alone. Empty lines are skipped.
    """
    first, last, starts = word_spans(data, offsets, _NEWLINE)
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    long = last - first >= LONG_LINE
    alone = np.flatnonzero(long)
    pairs = np.flatnonzero((owner[1:] == owner[:-1]) & ~(long[1:] & long[:-1]))
    at, to = np.concatenate([alone, pairs]), np.concatenate([alone, pairs + 1])
    return owner[at], first[at], last[to], span_hasher(data)(first[at], last[to]).view(np.int64)


def _chunks(with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for data, offsets in byte_slices(batch.column("text")):
                owner, first, last, hashes = line_chunks(data, offsets)
                columns = [pa.array(hashes)]
                if with_text:
                    rows = pa.array(owner + row)
                    columns += [batch.column("id").take(rows), batch.column("mark").take(rows), pa.array(first - offsets[owner]),
                                pa.array([data[a:b].tobytes() for a, b in zip(first, last, strict=True)], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["chunk", "id", "mark", "at", "bytes"][:len(columns)])
                row += len(offsets) - 1
    return run


def repeated_chunks(texts: DataFrame) -> DataFrame:
    """(id, mark, at, length, first) of every occurrence of the repeated chunks of (id, mark, text).

    first tells the one that stays from those to remove. Where one line follows
    itself, a chunk that overlaps its first occurrence is no repetition.
    """
    seen = texts.select("text").mapInArrow(_chunks(False), "chunk bigint")
    repeated = saved(seen.groupBy("chunk").count().where("count > 1").select("chunk"))
    spelled = texts.mapInArrow(_chunks(True), "chunk bigint, id bigint, mark bigint, at bigint, bytes binary")
    spelled = saved(spelled.join(broadcast_within(repeated, repeated.count(), BROADCAST_CHUNKS), "chunk"))
    model = spelled.groupBy("chunk").agg(F.min(F.struct("id", "mark", "at", "bytes")).alias("first"))
    length = F.octet_length("bytes").cast("bigint")
    same_text = (F.col("id") == F.col("first.id")) & (F.col("mark") == F.col("first.mark"))
    stays = same_text & (F.col("at") == F.col("first.at"))
    overlaps = same_text & (F.col("at") < F.col("first.at") + length)
    return (spelled.join(model, "chunk").where((F.col("bytes") == F.col("first.bytes")) & (stays | ~overlaps))
            .select("id", "mark", "at", length.alias("length"), stays.alias("first")))


def _merged(chunks: list[dict]) -> list[list[int]]:
    """First and end byte of the passages that overlapping chunks make up, in order."""
    out: list[list[int]] = []
    for chunk in sorted(chunks, key=lambda c: c["at"]):
        end = chunk["at"] + chunk["length"]
        if out and chunk["at"] < out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([chunk["at"], end])
    return out


def _passages(chunks: list[dict] | None) -> list[tuple[int, int]]:
    """First and end byte of the passages to remove, without the lines of chunks that stay."""
    out, stay = [], _merged([c for c in chunks or [] if c["first"]])
    at = 0
    for first, end in _merged([c for c in chunks or [] if not c["first"]]):
        while at < len(stay) and stay[at][1] <= first:
            at += 1
        here = at
        while here < len(stay) and stay[here][0] < end:
            if first < stay[here][0]:
                out.append((first, stay[here][0] - 1))  # up to the line end before what stays
            first = stay[here][1] + 1
            here += 1
        if first < end:
            out.append((first, end))
    return out


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = [], []
        for text, cuts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            passages = _passages(cuts)
            removed.append(sum(end - first for first, end in passages))
            if passages:
                raw, at, kept = text.encode(), 0, []
                for first, end in passages:
                    kept.append(raw[at:first])
                    at = end + 1  # with the line end after the passage
                left = b"".join([*kept, raw[at:]])
                text = (left.removesuffix(b"\n") if at > len(raw) else left).decode()
            texts.append(text)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(removed, pa.int64())],
                                         ["id", "text", "removed_bytes"])


def without_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, removed_bytes) for every row of docs, without the passages that an earlier place has.

    The first occurrence, by id and then position, stays. Null texts stay null.
    Rows without an id are left as they are, and rows equal in id and text stay equal.
    """
    text = F.col(text_col).cast("string")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), text.alias("text"), F.xxhash64(text).alias("mark"))
    cuts = (repeated_chunks(texts.where("id is not null"))
            .groupBy("id", "mark").agg(F.collect_set(F.struct("at", "length", "first")).alias("cuts")))
    return (texts.join(cuts, ["id", "mark"], "left").select("id", "text", "cuts")
            .mapInArrow(_cut, "id bigint, text string, removed_bytes bigint").withColumnRenamed("id", id_col))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that other documents, or earlier lines, already have."""
    return without_repeated_chunks(load_table(spark, data_dir, "documents"))

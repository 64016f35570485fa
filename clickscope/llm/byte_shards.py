"""Contiguous shards of equal size from global prefix sums.

Documents are put in the order of a hash of their text, so each shard is a
random mix of the corpus and copies of a text lie together. The order is dealt
out over many partitions; each partition's total gives the offset at which the
next one starts, and the whole length is cut at equal targets. A cut that falls
into a group of equal texts moves to its nearer edge, unless the group is larger
than a shard. Only ids, hashes and sizes are sorted, never texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from clickscope.session import saved
from clickscope.sources.tables import load_table

#: Bytes that a document takes beside its text.
OVERHEAD = 16


def _rank(text: Column) -> Column:
    return F.xxhash64(text)


def _place(starts: dict[int, tuple[int, int]]):
    """Add the offset in bytes and in rows at which each row of the whole order starts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = offset = row = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if part is None:
                part = batch.column("part")[0].as_py()
                offset, row = starts[part]
            size = batch.column("size").to_numpy()
            ends = offset + np.cumsum(size)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(ends - size), pa.array(row + np.arange(len(size)))],
                [*batch.schema.names, "offset", "position"])
            offset, row = int(ends[-1]), row + len(size)
    return run


def _whole_groups(placed: DataFrame, total: int, shards: int) -> dict[int, int]:
    """The shard of each group of equal texts that a cut would split and that fits into a shard."""
    first = placed.groupBy("shard").agg(F.min_by("rank", "position").alias("rank"))
    at_cuts = [row.rank for row in first.collect()]  # one row a shard
    groups = (placed.where(F.col("rank").isin(at_cuts)).groupBy("rank")
              .agg(F.min("offset").alias("start"), F.sum("size").alias("size"))).collect()
    return {g.rank: (2 * g.start + g.size) * shards // (2 * total) for g in groups if g.size * shards <= total}


def shard_places(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, rank, shard, slot) for every row of docs.

    size is the text's UTF-8 bytes (null: none) plus a fixed overhead, shard
    counts from 0, and slot counts the rows of a shard from 0 without gaps.
    Equal texts share a shard unless they are more than a shard holds. At either
    end, a shard differs from the equal target by less than half a group of equal
    texts, or one document if that is more. Null ids and repeated rows are placed like any other; an empty table
    gives no rows.
    """
    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"),
                       (F.coalesce(F.octet_length(text), F.lit(0)) + OVERHEAD).cast("bigint").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), _rank(text).alias("rank"))
    rows = saved(rows.repartitionByRange("rank", "id").sortWithinPartitions("rank", "id", "size")
                 .withColumn("part", F.spark_partition_id()))
    totals = rows.groupBy("part").agg(F.sum("size"), F.count("*")).orderBy("part").collect()  # one row a partition
    starts, offset, position = {}, 0, 0
    for part, size, n in totals:
        starts[part] = (offset, position)
        offset, position = offset + size, position + n
    if not offset:
        return rows.select("id", "size", "text_crc32", "rank", F.lit(0).alias("shard"), F.lit(0).cast("bigint").alias("slot"))
    kinds = "id bigint, size bigint, text_crc32 bigint, rank bigint, part int, offset bigint, position bigint"
    # Decimals keep offset x shards exact for any corpus.
    shard = F.expr(f"cast(cast(offset as decimal(28, 0)) * {shards} div {offset} as int)")
    placed = rows.mapInArrow(_place(starts), kinds).withColumn("shard", shard)
    whole = _whole_groups(placed, offset, shards)
    if whole:
        own = F.create_map(*[F.lit(x) for pair in whole.items() for x in pair])
        placed = placed.withColumn("shard", F.coalesce(own[F.col("rank")], F.col("shard")).cast("int"))
    first = placed.groupBy("shard").agg(F.min("position").alias("first"))  # one row a shard
    return (placed.join(F.broadcast(first), "shard")
            .select("id", "size", "text_crc32", "rank", "shard", (F.col("position") - F.col("first")).alias("slot")))


def with_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                shard_col: str = "shard") -> DataFrame:
    """docs with the shard of each row; texts stay where they are, only the shards' first keys are passed on.

    A column that already has the name of shard_col is replaced. Identical rows
    across a cut go to the later shard.
    """
    firsts = (shard_places(docs, shards, id_col, text_col).where("slot = 0 and shard > 0")
              .select("rank", "id", "shard").collect())  # one row a shard
    rank, key = _rank(F.col(text_col).cast("string")), F.col(id_col).cast("bigint")
    reached = [F.when((rank > r) | ((rank == r) & (F.lit(True) if i is None else F.coalesce(key >= i, F.lit(False)))), shard)
               for r, i, shard in firsts]
    return docs.withColumn(shard_col, F.greatest(F.lit(0), F.lit(0), *reached))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    places = shard_places(load_table(spark, data_dir, "documents"), 40)
    return places.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

"""Exact top-k search by inner product with MaxScore pruning.

The dimensions of a query are its terms, and the column of a dimension over a
shard of vectors is the term's posting list. From the column extremes each
term has an upper bound. Once k results are known, the terms whose bounds
cannot add up to the difference are non-essential: only the essential columns
are read in full, the others are probed for vectors that can still compete.
Shards work independently and their results are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from clickscope.session import saved
from clickscope.sources.tables import load_table

#: Vectors of a shard and queries of a block, at most on average; a task holds one of each.
SHARD_VECTORS, BLOCK_QUERIES = 16_384, 4_096
#: Shards are made at least this many, so that small tables also use many tasks.
LEAST_SHARDS = 24
#: Vectors scored before the threshold is raised again.
STEP = 1_024


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; shorter ones are padded with zeros."""
    rows = column.to_pylist()
    out = np.zeros((len(rows), max(map(len, rows), default=0)))
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def best_of_shard(query: np.ndarray, own: int, ids: np.ndarray, vectors: np.ndarray, low: np.ndarray,
                  high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best vectors of a shard, ties to smaller ids; low and high bound its columns."""
    bounds = np.maximum(query * low, query * high)
    terms = np.argsort(-bounds, kind="stable")
    # rest[m]: the most that all terms after the first m can add.
    rest = np.concatenate([np.cumsum(bounds[terms][::-1])[::-1], [0]])
    spread = np.concatenate([[0], np.cumsum(bounds[terms])])
    top_ids, top = np.empty(0, dtype=np.int64), np.empty(0)
    for at in range(0, len(ids), STEP):
        part, names = vectors[at:at + STEP], ids[at:at + STEP]
        if len(top) < k:
            scores = part @ query
            maybe = np.flatnonzero(names != own)
        else:
            least = top[-1]
            # Essential terms: the fewest without which the others alone stay below the threshold.
            m = int(np.argmax(rest < least)) if (rest < least).any() else len(terms)
            if m == 0 and spread[-1] < least:
                break
            essential, others = terms[:m], terms[m:]
            scores = part[:, essential] @ query[essential]
            maybe = np.flatnonzero((scores + rest[m] >= least) & (names != own))
            scores[maybe] += part[np.ix_(maybe, others)] @ query[others]
        top_ids, top = np.concatenate([top_ids, names[maybe]]), np.concatenate([top, scores[maybe]])
        order = np.lexsort((top_ids, -top))[:k]
        top_ids, top = top_ids[order], top[order]
    return top_ids, top


def _search(k: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[np.empty(0, dtype=np.int64)] for _ in range(3)]
        if queries.num_rows and vectors.num_rows:
            ask, rows = _matrix(queries.column("vector")), _matrix(vectors.column("vector"))
            width = max(ask.shape[1], rows.shape[1])
            ask, rows = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (ask, rows))
            low, high = rows.min(axis=0), rows.max(axis=0)
            ids = vectors.column("id").to_numpy()
            for own, query in zip(queries.column("id").to_numpy(), ask, strict=True):
                found, scores = best_of_shard(query, own, ids, rows, low, high, k)
                for column, values in zip(out, (np.full(len(found), own), found, scores.astype(np.int64)), strict=True):
                    column.append(values)
        return pa.table([pa.array(np.concatenate(c)) for c in out], names=["query_id", "vec_id", "score"])
    return run


def top_inner_products(vectors: DataFrame, queries: Column, k: int, id_col: str = "vec_id",
                       vector_col: str = "vector") -> DataFrame:
    """(query_id, rank, vec_id, score): the k other rows with the largest inner product with each query row.

    vectors hold whole numbers; queries is the condition that a row asks. Rows
    with a null id, a null vector or a null component take no part; a shorter
    vector counts as padded with zeros. Ties rank by the smaller id, fewer than
    k candidates give fewer rows, and repeated ids count once.
    """
    whole = ~F.coalesce(F.exists(F.col(vector_col), lambda x: x.isNull()), F.lit(True))
    rows = saved(vectors.where(F.col(id_col).isNotNull() & whole)
                 .select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"),
                         queries.alias("asks")).dropDuplicates(["id"]))
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = max(LEAST_SHARDS, math.ceil(n / SHARD_VECTORS)), max(1, math.ceil(asking / BLOCK_QUERIES))
    every = lambda count, name: F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)
    part = lambda count, name: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(name)
    ask = rows.where("asks").select("id", "vector", part(blocks, "block"), every(shards, "shard"))
    held = rows.select("id", "vector", part(shards, "shard"), every(blocks, "block"))
    found = (ask.groupBy("block", "shard").cogroup(held.groupBy("block", "shard"))
             .applyInArrow(_search(k), "query_id bigint, vec_id bigint, score bigint"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others, on components in whole 64ths."""
    rows = load_table(spark, data_dir, "embeddings")
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    vectors = rows.where(finite).select("vec_id", F.transform(x, lambda v: F.floor(v * 64)).alias("vector"))
    return top_inner_products(vectors, F.col("vec_id") % 20 == 0, 20)

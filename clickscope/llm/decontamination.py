"""Find benchmark items inside long documents by size-partitioned MinHash.

A document counts as leaked if it holds at least a given share of an item's
word shingles. A long document and a short item are hardly similar as sets, so
the minima are taken of the item alone: items are partitioned by size, and
each partition keeps as many of an item's smallest shingle hashes as its
largest item may miss, plus one. Whatever holds enough of an item therefore
holds one of its minima, and no leak is lost. Documents look up their shingles
among these minima, and only the pairs found are compared in full, on the
words themselves. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from clickscope.llm.frames import broadcast_within
from clickscope.session import saved
from clickscope.sources.tables import load_table

#: Index rows, and leaked documents' ids, are broadcast up to this number; beyond it both sides are shuffled.
BROADCAST_ROWS = 500_000


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits: case, punctuation and spacing do not hide a leak."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: Column, length: Column, of) -> Column:
    """of(that many consecutive words) at every position; no elements for fewer words."""
    starts = F.when((length > 0) & (F.size(words) >= length), F.sequence(F.lit(1), F.size(words) - length + 1))
    return F.coalesce(F.transform(starts, lambda i: of(F.slice(words, i, length))), F.array())


def _own_length(k: int) -> Column:
    """Words in the shingles of an item: k, or all it has."""
    return F.least(F.size("words"), F.lit(k))


def _spelled(rows: DataFrame, key: str, lengths: list[Column]) -> DataFrame:
    """(key, shingle) with the texts' shingles of each length written out."""
    shingles = F.concat(*(_shingles(F.col("words"), n, lambda words: F.array_join(words, " ")) for n in lengths))
    return rows.select(key, _words(F.col("text")).alias("words")).select(key, F.explode(shingles).alias("shingle"))


def minimum_index(items: DataFrame, k: int, share: float) -> DataFrame:
    """(item, hash): the smallest shingle hashes of each (item, text), as many as its size partition asks for."""
    hashes = F.array_sort(F.array_distinct(_shingles(F.col("words"), _own_length(k), F.xxhash64)))
    sized = items.withColumn("words", _words(F.col("text"))).select("item", hashes.alias("hashes")).where("size(hashes) > 0")
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("hashes"))))  # partitions end at powers of two
    minima = (F.floor(largest * (1 - share) + 1e-9) + 1).cast("int")
    return sized.select("item", F.explode(F.slice("hashes", 1, minima)).alias("hash"))


def leaked_items(docs: DataFrame, items: DataFrame, k: int = 5, share: float = 0.8, id_col: str = "doc_id",
                 text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, item, n_shared, n_item, containment) for every document that holds an item.

    containment is the share of the item's distinct k-word shingles found in
    the document, at least `share`. An item of fewer than k words is one
    shingle, so only its whole sequence of words counts. Texts that are null or
    without words hold nothing and are found nowhere. Rows without an id are skipped;
    rows that share an id count as one document, and likewise for items.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null")
    tests = (items.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string").alias("text"))
             .where("item is not null"))
    index = saved(minimum_index(tests, k, share))
    found = tests.select(_words(F.col("text")).alias("words")).select(_own_length(k).alias("n")).where("n > 0").distinct()
    lengths = [F.lit(row.n) for row in found.orderBy("n").collect()] or [F.lit(k)]  # at most k rows
    hashes = F.concat(*(_shingles(F.col("words"), n, F.xxhash64) for n in lengths))
    looked_up = texts.select("id", _words(F.col("text")).alias("words")).select("id", F.explode(hashes).alias("hash"))
    pairs = saved(looked_up.join(broadcast_within(index, index.count(), BROADCAST_ROWS), "hash")
                  .select("id", "item").distinct())

    whole = _spelled(tests, "item", [_own_length(k)]).distinct()
    whole = saved(whole.withColumn("n_item", F.count("*").over(Window.partitionBy("item"))))
    ids = pairs.select("id").distinct()
    found = texts.join(broadcast_within(ids, ids.count(), BROADCAST_ROWS), "id", "left_semi")
    shared = (_spelled(found, "id", lengths).join(broadcast_within(whole, whole.count(), BROADCAST_ROWS), "shingle")
              .distinct().groupBy("id", "item", "n_item").agg(F.count("*").alias("n_shared")))
    return (shared.join(pairs, ["id", "item"], "left_semi")
            .withColumn("containment", F.col("n_shared") / F.col("n_item"))
            .where(F.col("containment") >= share)
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "n_shared", "n_item", "containment"))


def decontaminated(docs: DataFrame, items: DataFrame, k: int = 5, share: float = 0.8,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """docs without the documents that hold a benchmark item; rows without an id stay."""
    leaked = saved(leaked_items(docs, items, k, share, id_col, text_col).select(id_col).distinct())
    return docs.join(broadcast_within(leaked, leaked.count(), BROADCAST_ROWS), id_col, "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, over all documents and items."""
    return leaked_items(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))

"""Mix sources to target weights by hash thresholds.

Each document has a fixed hash, and a source gives all documents below a
threshold, once more for each whole time its target exceeds its size. The
thresholds come from histograms: words are summed by source and hash bucket,
the bucket in which the budget runs out is split into finer buckets, and so on
until it holds a single document. Nothing is sorted, a larger target only adds
documents, and reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from clickscope.llm.frames import broadcast_within
from clickscope.session import saved
from clickscope.sources.tables import load_table

#: Bits of the document hash, and bits by which each round refines the boundary bucket.
HASH_BITS, ROUND_BITS = 60, 12
#: Sources up to this number are broadcast to their documents; beyond it both sides are shuffled.
BROADCAST_SOURCES = 100_000


def _words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _hash(doc: Column, text: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc, text), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights: list[float], budget: float, most: float) -> DataFrame:
    """(source, total, target) from (source, total): the budget, a share of all words, split by weight.

    Sources take the weights in code-point order, null last, repeating. No
    target exceeds `most` times its source; what is left over is shared again
    by weight. There is one row a source, so this runs in one task.
    """
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("cap", F.col("total") * float(most))
    every = Window.partitionBy(F.lit(0))
    # Sources fill up in the order of cap / weight. level is the share per weight when all before one are full;
    # it rises as long as full sources pass on what they cannot use, so the highest is the final one.
    filling = every.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("total").over(every) * float(budget) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    rest = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / rest)
    return rows.select("source", "total", F.least("cap", F.max("level").over(every) * F.col("weight")).alias("target"))


def _thresholds(rows: DataFrame, targets: DataFrame, sources: int) -> DataFrame:
    """(source, total, target, whole, below): every document is taken `whole` times, and once more if its hash is below."""
    whole = F.when(F.col("total") > 0, F.floor(F.col("target") / F.col("total"))).otherwise(0).cast("bigint")
    edge = saved(targets.withColumn("whole", whole)
                 .withColumn("left", F.col("target") - F.col("whole") * F.col("total"))
                 .withColumn("base", F.lit(0).cast("bigint"))
                 .withColumn("last", F.when(F.col("left") <= 0, F.lit(0).cast("bigint"))))
    bits = HASH_BITS
    while bits > 0:
        bits -= ROUND_BITS
        open_edge = edge.where("last is null and total > 0").select(F.col("source").alias("s"), "base", "left")
        inside = (rows.join(broadcast_within(open_edge, sources, BROADCAST_SOURCES), F.col("source").eqNullSafe(F.col("s")))
                  .where((F.col("hash") >= F.col("base"))
                         & (F.shiftright(F.col("hash") - F.col("base"), bits + ROUND_BITS) == 0)))
        cells = (inside.groupBy("s", "base", "left", F.shiftright(F.col("hash") - F.col("base"), bits).alias("cell"))
                 .agg(F.sum("size").alias("size"), F.count("*").alias("n")))
        running = Window.partitionBy("s").orderBy("cell")
        cut = (cells.withColumn("before", F.sum("size").over(running) - F.col("size")).where("before <= left")
               .groupBy("s").agg(F.max_by(F.struct("cell", "before", "size", "n"), "cell").alias("cut")))
        step = F.shiftleft(F.col("cut.cell"), bits)
        remains = F.col("left") - F.col("cut.before")
        done = (F.col("cut.n") == 1) | F.lit(bits == 0)
        taken = F.when(remains * 2 >= F.col("cut.size"), F.lit(1 << bits)).otherwise(F.lit(0)).cast("bigint")
        edge = saved(edge.join(cut, F.col("source").eqNullSafe(F.col("s")), "left").select(
            "source", "total", "target", "whole",
            F.when(F.col("s").isNull(), F.col("left")).otherwise(remains).alias("left"),
            F.when(F.col("s").isNull(), F.col("base")).otherwise(F.col("base") + step).alias("base"),
            F.when(F.col("s").isNotNull() & done, F.col("base") + step + taken).otherwise(F.col("last")).alias("last")))
        if edge.where("last is null and total > 0").isEmpty():
            break
    return edge.select("source", "total", "target", "whole", F.coalesce("last", F.lit(0)).alias("below"))


def _taken(rows: DataFrame, thresholds: DataFrame, sources: int) -> DataFrame:
    marks = broadcast_within(thresholds.withColumnRenamed("source", "s"), sources, BROADCAST_SOURCES)
    return (rows.join(marks, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
            .withColumn("times", F.col("whole") + (F.col("hash") < F.col("below")).cast("int")))


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> tuple[Column, ...]:
    text = F.col(text_col).cast("string")
    return (F.col(source_col).cast("string").alias("source"), _words(text).alias("size"),
            _hash(F.col(id_col), text).alias("hash"))


def mixing_plan(docs: DataFrame, weights: list[float], budget: float = 1.5, most: float = 2.0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(id, source, size, hash, total, target, whole, below, times): how often each row of docs is taken.

    size counts the words of a text (null: 0), total those of its source, and
    times is at most `most` rounded up. Documents without words are taken as
    often as the others of their source. Null sources form a source of their
    own; identical rows are taken together.
    """
    rows = saved(docs.select(F.col(id_col).alias("id"), *_sized(docs, id_col, text_col, source_col)))
    totals = saved(rows.groupBy("source").agg(F.sum("size").alias("total")))
    sources = totals.count()
    thresholds = _thresholds(rows, source_targets(totals, weights, budget, most), sources)
    return _taken(rows, thresholds, sources)


def mixed(docs: DataFrame, weights: list[float], budget: float = 1.5, most: float = 2.0,
          id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows that the mix takes, repeated as often as it takes them, with the columns of docs."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       *_sized(docs, id_col, text_col, source_col))
    plan = mixing_plan(docs, weights, budget, most, id_col, text_col, source_col)
    thresholds = plan.groupBy("source").agg(*[F.first(c).alias(c) for c in ("whole", "below")])
    sources = thresholds.count()
    return (_taken(rows, thresholds, sources).where("times > 0")
            .withColumn("again", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).select("row.*"))


#: Weights that sources take in turn, in the order of their names.
WEIGHTS = [5, 2, 1]


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of half as many words again as there are takes."""
    plan = mixing_plan(load_table(spark, data_dir, "documents"), WEIGHTS)
    return plan.select(F.col("id").alias("doc_id"), "size", F.col("total").alias("source_size"), "target",
                       (F.col("size") * F.col("times")).alias("taken"))

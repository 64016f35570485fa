"""Scans in arrival order, distributed by blocks of the arrival sequence.

Rules such as "a row is late if any earlier-arriving row has a newer event
time" need, for every row, an aggregate over all rows that arrived before it.
A single global window would run in one task. Instead the sequence is cut into
fixed-width blocks: each block computes its own running aggregate in parallel,
a small table of per-block totals gives every block its carry-in from the
blocks before it, and the two are combined. The carry table has one row per
block (1/``block`` of the input), so it stays small as the data grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.timecols import floor_div

DEFAULT_BLOCK = 1 << 16
SUPER_BLOCK = 1 << 12


def block_carry(totals: DataFrame, blk: str, value_col: str, out_col: str,
                fanout: int = SUPER_BLOCK) -> DataFrame:
    """Per block, the max of ``value_col`` over all smaller blocks.

    Two levels keep every step parallel: blocks are grouped into super-blocks
    of ``fanout`` consecutive blocks, each super-block takes a running max of
    its own blocks, and only the table of super-block maxima (one row per
    ``fanout`` blocks) is scanned in order as a whole.
    """
    sup = "_super_block"
    grouped = totals.withColumn(sup, floor_div(F.col(blk), fanout))
    inner = grouped.select(
        sup, blk,
        F.max(value_col).over(Window.partitionBy(sup).orderBy(blk)
                              .rowsBetween(Window.unboundedPreceding, -1)).alias("_inner"))
    supers = grouped.groupBy(sup).agg(F.max(value_col).alias("_super_max"))
    outer = supers.select(
        sup,
        F.max("_super_max").over(Window.orderBy(sup).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_outer"))
    return (inner.join(outer, sup, "left")
            .select(blk, F.greatest("_inner", "_outer").alias(out_col)))


def prior_max(df: DataFrame, order_col: str, value_col: str, out_col: str,
              block: int = DEFAULT_BLOCK, distinct: bool = False) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over rows whose integer
    ``order_col`` is strictly smaller (null for the first row).

    Rows sharing an ``order_col`` value (redelivered copies) do not see each
    other; with ``distinct`` only one row per ``order_col`` value is kept,
    reusing the block partitioning instead of shuffling again. Work is
    partitioned by blocks of ``block`` consecutive order values.
    """
    blk = "_scan_block"
    keyed = df.withColumn(blk, floor_div(F.col(order_col), block))
    within = Window.partitionBy(blk).orderBy(F.col(order_col)).rangeBetween(
        Window.unboundedPreceding, -1)
    local = keyed.withColumn("_local", F.max(value_col).over(within))
    # A maximum needs neither the window nor de-duplication, so this branch
    # shuffles one row per block and task instead of the rows themselves.
    totals = keyed.groupBy(blk).agg(F.max(value_col).alias("_block_max"))
    carry = block_carry(totals, blk, "_block_max", "_carry")
    joined = local.join(carry, blk, "left")
    if distinct:
        joined = joined.dropDuplicates([blk, order_col])
    return (joined.withColumn(out_col, F.greatest("_carry", "_local"))
            .drop(blk, "_carry", "_local"))


def running_sum(df: DataFrame, partition_cols: list[str], order_col: str,
                value_col: str, out_col: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out_col`` = sum of ``value_col`` over rows of the same partition
    whose ``order_col`` is smaller or equal (a running total).

    Partitions are further split into blocks of the order column so one large
    partition (a busy hour) is spread over many tasks.
    """
    blk = "_scan_block"
    keyed = df.withColumn(blk, floor_div(F.col(order_col), block))
    totals = keyed.groupBy(*partition_cols, blk).agg(F.sum(value_col).alias("_block_sum"))
    carry = totals.select(
        *partition_cols, blk,
        F.sum("_block_sum").over(
            Window.partitionBy(*partition_cols).orderBy(blk)
            .rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    within = Window.partitionBy(*partition_cols, blk).orderBy(F.col(order_col)).rangeBetween(
        Window.unboundedPreceding, 0)
    local = keyed.withColumn("_local", F.sum(value_col).over(within))
    return (local.join(carry, [*partition_cols, blk], "left")
            .withColumn(out_col, F.coalesce("_carry", F.lit(0)) + F.col("_local"))
            .drop(blk, "_carry", "_local"))


def previous_row(df: DataFrame, key_cols: list[str], time_col: str, tie_col: str,
                 carry_cols: list[str], bucket: str = "10 minutes", prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each of ``carry_cols``: the values of the row
    before this one among rows with the same key, ordered by (time, tie).

    Rows are windowed per (key, time bucket), so a key with very many rows is
    spread over tasks; the first row of a bucket takes its predecessor from a
    small table holding the last row of every (key, bucket).
    """
    from clickscope.functions.timecols import duration_micros, micros

    blk = "_prev_bucket"
    keyed = df.withColumn(blk, floor_div(micros(F.col(time_col)), duration_micros(bucket)))
    order = [F.col(time_col), F.col(tie_col)]
    within = Window.partitionBy(*key_cols, blk).orderBy(*order)
    packed = F.struct(*[F.col(c).alias(c) for c in carry_cols])
    local = keyed.withColumn("_prev", F.lag(packed).over(within))
    lasts = keyed.groupBy(*key_cols, blk).agg(
        F.max_by(packed, F.struct(*order)).alias("_last"))
    handoff = lasts.select(
        *key_cols, blk,
        F.lag("_last").over(Window.partitionBy(*key_cols).orderBy(blk)).alias("_handoff"))
    joined = local.join(handoff, [*key_cols, blk], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_handoff"))
    return joined.select(
        *[c for c in df.columns],
        *[prev[c].alias(prefix + c) for c in carry_cols])

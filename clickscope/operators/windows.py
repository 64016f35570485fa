"""Event-time window counting.

Windows are half-open ``[start, end)``, aligned to the epoch and named by
their end. A sliding window of ``size`` with step ``slide`` holds
``size / slide`` consecutive panes of length ``slide``; a row lands in 12
windows for hours sliding by 5 minutes and in 120 for 10 minutes sliding by
5 seconds. Expanding every row into its windows and aggregating the copies
costs a large hash aggregation, so counting goes another way:

1. rows are counted per (key, pane) with a partial aggregate before the
   shuffle, which also collapses very popular keys;
2. a pane group of ``n`` rows raises its key's window count by ``n`` from the
   first window it counts in and lowers it again after the last, so a running
   sum of these steps, ordered by window, gives each key's count as a series
   of constant runs;
3. each run with a positive count is expanded into its windows, which are
   exactly the output rows.

A key's step table has at most two rows per pane of the time range, however
many rows the key has, so ordering it per key stays small even for a key that
holds a large share of the data. ``partitions`` says over how many tasks the
keys are dealt out. ``partitions_for`` finds a number that grows with the
table, so the rows that one task holds in memory do not.

A lateness rule is given as ``not_before``: a column holding, per row, a time
that a window's end must exceed for the row to count in that window (null
means no restriction). Because a row's windows are consecutive, the rule only
moves the first window the row counts in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.timecols import duration_micros, floor_div, from_micros, micros


#: Rows of the counted table for which one task holds the steps in memory.
ROWS_PER_TASK = 250_000


def partitions_for(table: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Partitions for counting a stored table; its rows are counted without reading any column."""
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // rows_per_task))


def count_runs(df: DataFrame, keys: list[str], ts_col: str, size: str, slide: str,
               not_before: Column | None = None, partitions: int | None = None) -> tuple[DataFrame, int]:
    """Per key, constant runs of its sliding-window count.

    Returns (runs, slide_us). A run row (*keys, _at, _until, _level) says the
    key's count is ``_level`` in the windows with end index ``_at`` up to
    ``_until - 1`` (window end = index * slide). Only positive runs are kept.
    """
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    if size_us % slide_us:
        raise ValueError("window size must be a multiple of the slide")
    panes_per_window = size_us // slide_us
    pane = floor_div(micros(F.col(ts_col)), slide_us)
    first = pane + 1
    if not_before is not None:
        # end = idx * slide must be > not_before  <=>  idx >= floor(nb / slide) + 1
        limit = floor_div(micros(not_before), slide_us) + 1
        first = F.greatest(first, F.coalesce(limit, first))
    staged = df.select(*keys, pane.alias("_pane"), first.alias("_first"))
    staged = staged.where(F.col("_first") <= F.col("_pane") + panes_per_window)
    per_pane = staged.groupBy(*keys, "_pane", "_first").agg(F.count(F.lit(1)).alias("_n"))
    steps = per_pane.select(*keys, F.explode(F.array(
        F.struct(F.col("_first").alias("at"), F.col("_n").alias("by")),
        F.struct((F.col("_pane") + panes_per_window + 1).alias("at"),
                 (-F.col("_n")).alias("by")))).alias("_step"))
    # One shuffle by key serves both the step merge and the running sum; a
    # key has at most two steps per pane, however many rows it has.
    merged = (steps.select(*keys, F.col("_step.at").alias("_at"), F.col("_step.by").alias("_by"))
              .repartition(*([partitions] if partitions else []), *keys).groupBy(*keys, "_at").agg(F.sum("_by").alias("_by")))
    by_window = Window.partitionBy(*keys).orderBy("_at")
    runs = merged.select(
        *keys, "_at",
        F.sum("_by").over(by_window.rowsBetween(Window.unboundedPreceding, 0)).alias("_level"),
        F.lead("_at").over(by_window).alias("_until"))
    return runs.where(F.col("_level") > 0), slide_us


def _expand(runs: DataFrame, keys: list[str], slide_us: int, count_col: str) -> DataFrame:
    expanded = runs.select(
        F.explode(F.sequence(F.col("_at"), F.col("_until") - 1)).alias("_end"), *keys, "_level")
    return expanded.select(from_micros(F.col("_end") * F.lit(slide_us)).alias("window_end"),
                           *keys, F.col("_level").cast("bigint").alias(count_col))


def sliding_counts(df: DataFrame, keys: list[str], ts_col: str, size: str, slide: str,
                   count_col: str = "view_count", not_before: Column | None = None,
                   partitions: int | None = None) -> DataFrame:
    """Rows per (window_end, *keys) over sliding windows; no row for empty windows.

    Output columns: window_end, *keys, ``count_col`` (BIGINT).
    """
    runs, slide_us = count_runs(df, keys, ts_col, size, slide, not_before, partitions)
    return _expand(runs, keys, slide_us, count_col)


def sliding_top_n(df: DataFrame, keys: list[str], ts_col: str, size: str, slide: str, n: int,
                  count_col: str = "view_count", not_before: Column | None = None,
                  block_windows: int | None = None, group_cols: list[str] | None = None,
                  partitions: int | None = None) -> DataFrame:
    """The n keys with the highest counts in every sliding window (and group),
    ties broken by the ranked keys ascending:
    window_end, *group_cols, rank, *ranked keys, ``count_col``.

    ``keys`` holds every counted key; ``group_cols`` (a subset) are ranked
    within separately, e.g. items within their category.

    Before runs are expanded into windows they are cut at blocks of
    ``block_windows`` consecutive windows. In each block, a key present in
    every window has at least its lowest level there in each of them, so the
    n-th largest such lowest level bounds every window's top n from below;
    pieces of runs below that bound cannot rank and are dropped unexpanded.
    Only the candidates are expanded and ranked.
    """
    from clickscope.operators.ranking import top_n

    runs, slide_us = count_runs(df, keys, ts_col, size, slide, not_before, partitions)
    width = block_windows or max(duration_micros(size) // duration_micros(slide), 1)
    first_block, last_block = floor_div(F.col("_at"), width), floor_div(F.col("_until") - 1, width)
    pieces = runs.select(*keys, "_at", "_until", "_level",
                         F.explode(F.sequence(first_block, last_block)).alias("_blk"))
    pieces = pieces.select(
        *keys, "_blk", "_level",
        F.greatest(F.col("_at"), F.col("_blk") * width).alias("_at"),
        F.least(F.col("_until"), (F.col("_blk") + 1) * width).alias("_until"))
    groups = list(group_cols or [])
    ranked_keys = [k for k in keys if k not in groups]
    presence = pieces.groupBy(*keys, "_blk").agg(
        F.sum(F.col("_until") - F.col("_at")).alias("_covered"), F.min("_level").alias("_floor"))
    full = presence.where(F.col("_covered") == width)
    bound = (top_n(full, ["_blk", *groups], [F.desc("_floor")], n, "_pos")
             .where(F.col("_pos") == n).select("_blk", *groups, F.col("_floor").alias("_bound")))
    if not groups:  # one row per block of the time range, so the runs can stay where they are
        bound = F.broadcast(bound)
    candidates = (pieces.join(bound, ["_blk", *groups], "left")
                  .where(F.col("_bound").isNull() | (F.col("_level") >= F.col("_bound")))
                  .drop("_bound", "_blk"))
    counts = _expand(candidates, keys, slide_us, count_col)
    order = [F.desc(count_col), *[F.asc(k) for k in ranked_keys]]
    ranked = top_n(counts, ["window_end", *groups], order, n)
    return ranked.select("window_end", *groups, "rank", *ranked_keys, count_col)


def with_window_end(df: DataFrame, ts_col: str, size: str, out_col: str = "window_end") -> DataFrame:
    """Add the end of the epoch-aligned tumbling window of ``size`` holding each row."""
    size_us = duration_micros(size)
    end = from_micros((floor_div(micros(F.col(ts_col)), size_us) + 1) * F.lit(size_us))
    return df.withColumn(out_col, end)


def counted_in_tumbling(ts_col: str, size: str, not_before: Column | None) -> Column:
    """True when a row still counts in its tumbling window under ``not_before``."""
    if not_before is None:
        return F.lit(True)
    size_us = duration_micros(size)
    end_us = (floor_div(micros(F.col(ts_col)), size_us) + 1) * F.lit(size_us)
    return not_before.isNull() | (end_us > micros(not_before))

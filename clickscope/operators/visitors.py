"""Page-view and visitor counting per tumbling window.

Inputs are page-view rows with ``window_end`` and ``user_id``. Distinct
counts go through a (window, user) aggregate first: it is partially
aggregated before the shuffle, so a crawler's many views collapse early, and
the bitmap hash is evaluated once per (window, user) instead of once per view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.functions.hashing import DEFAULT_BITS, visitor_offset
from clickscope.operators.ordering import running_sum


def hourly_visitor_counts(views: DataFrame, bits: int = DEFAULT_BITS) -> DataFrame:
    """window_end, pv_count, uv_count, bitmap_uv_count from page views."""
    per_user = views.groupBy("window_end", "user_id").agg(F.count(F.lit(1)).alias("_views"))
    return (per_user.groupBy("window_end").agg(
        F.sum("_views").alias("pv_count"),
        F.count(F.lit(1)).alias("uv_count"),
        F.countDistinct(visitor_offset(F.col("user_id"), bits)).alias("bitmap_uv_count")))


def page_view_counts(views: DataFrame) -> DataFrame:
    """window_end, pv_count."""
    return views.groupBy("window_end").agg(F.count(F.lit(1)).alias("pv_count"))


def unique_visitor_counts(views: DataFrame) -> DataFrame:
    """window_end, uv_count = distinct user_id."""
    return views.groupBy("window_end").agg(F.countDistinct("user_id").alias("uv_count"))


def bitmap_visitor_counts(views: DataFrame, bits: int = DEFAULT_BITS) -> DataFrame:
    """window_end, uv_count = distinct one-hash bitmap positions of viewers."""
    users = views.select("window_end", "user_id").distinct()
    return (users.groupBy("window_end")
            .agg(F.countDistinct(visitor_offset(F.col("user_id"), bits)).alias("uv_count")))


def visitor_bitmaps(viewers: DataFrame, group_col: str = "window_end", bits: int = DEFAULT_BITS) -> DataFrame:
    """(group, bucket, bitmap): the positions of each group's ``user_id`` values, packed 32,768 to a row.

    A group takes at most ``bits`` / 8 bytes, however many visitors it has, and
    bitmaps of several groups merge into those of a longer span.
    """
    place = visitor_offset(F.col("user_id"), bits) + 1  # buckets count from 1
    return (viewers.select(group_col, F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("_bit"))
            .groupBy(group_col, "bucket").agg(F.bitmap_construct_agg("_bit").alias("bitmap")))


def merged_bitmaps(bitmaps: DataFrame, group_col: str = "window_end") -> DataFrame:
    """One bitmap per group and bucket from several."""
    return bitmaps.groupBy(group_col, "bucket").agg(F.bitmap_or_agg("bitmap").alias("bitmap"))


def bitmap_counts(bitmaps: DataFrame, group_col: str = "window_end") -> DataFrame:
    """(group, uv_count): distinct positions, from any bitmaps of each group."""
    return merged_bitmaps(bitmaps, group_col).groupBy(group_col).agg(F.sum(F.bitmap_count("bitmap")).alias("uv_count"))


def running_bitmap_visitors(views: DataFrame, order_col: str = "msg_id",
                            bits: int = DEFAULT_BITS) -> DataFrame:
    """Per view: the window's count of distinct bitmap positions among views
    up to and including this one in ``order_col`` order.

    That count is the number of (window, position) pairs whose first view
    comes at or before this one. The first views are found by a grouped
    minimum (partially aggregated, so a frequent visitor collapses early),
    added as +1 markers to the views' own rows, and one block-distributed
    running sum per window counts them, so neither a popular visitor nor a
    busy hour lands in a single task.
    """
    with_pos = views.select(order_col, "window_end",
                            visitor_offset(F.col("user_id"), bits).alias("_pos"))
    firsts = (with_pos.groupBy("window_end", "_pos").agg(F.min(order_col).alias(order_col))
              .select(order_col, "window_end", F.lit(1).alias("_new"), F.lit(False).alias("_view")))
    marks = with_pos.select(order_col, "window_end", F.lit(0).alias("_new"),
                            F.lit(True).alias("_view"))
    counted = running_sum(marks.unionByName(firsts), ["window_end"], order_col, "_new", "uv_count")
    return counted.where(F.col("_view")).select(order_col, "window_end",
                                                F.col("uv_count").cast("bigint"))


def sketch_visitor_summaries(views: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One mergeable HyperLogLog summary of viewers per window (fixed size)."""
    return views.groupBy("window_end").agg(
        F.hll_sketch_agg(F.col("user_id"), lg_config_k).alias("sketch"))


def sketch_estimates(summaries: DataFrame, group_col: str) -> DataFrame:
    """Merge summaries per ``group_col`` and estimate distinct visitors."""
    return summaries.groupBy(group_col).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("uv_estimate"))

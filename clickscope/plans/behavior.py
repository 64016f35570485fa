"""Analytics over the raw behaviour-message table ``behavior_log``.

Page views are accepted records whose behaviour is exactly ``pv``, one per
msg_id. Live page-view counting stamps event time with zero tolerance for disorder:
reading in msg_id order, a view is dropped from a window once any earlier
record (any behaviour) has an event time at or after that window's end. That
rule is reproduced with a block-distributed prior maximum over msg_id; jobs
that recompute history count every view instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.hashing import DEFAULT_BITS, visitor_offset
from clickscope.functions.timecols import utc_day
from clickscope.operators import visitors
from clickscope.operators.ingest import (accepted_behavior, behavior_quarantine,
                                         behavior_records, parse_behavior)
from clickscope.operators.ordering import DEFAULT_BLOCK, prior_max
from clickscope.operators.ranking import leaderboard_text
from clickscope.operators.windows import (counted_in_tumbling, partitions_for, sliding_counts,
                                          sliding_top_n, with_window_end)
from clickscope.session import use_utc
from clickscope.sources.tables import load_table

PV = "pv"
HOUR = "1 hour"
ITEM_WINDOW, ITEM_SLIDE, ITEM_TOP = "1 hour", "5 minutes", 3


def behavior_log(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return load_table(spark, data_dir, "behavior_log")


def page_views(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Accepted ``pv`` records, one per msg_id, with ``columns``."""
    return behavior_records(raw, where=F.col("behavior") == PV, columns=columns)


def ordered_page_views(raw: DataFrame, columns: list[str],
                       block: int = DEFAULT_BLOCK) -> DataFrame:
    """Page views with ``prior_max_ts``: the newest event time among accepted
    records of any behaviour with a smaller msg_id (null for the first)."""
    records = (parse_behavior(raw).where(F.col("accepted"))
               .select("msg_id", "behavior", "ts", *[c for c in columns if c not in ("msg_id", "ts")]))
    scanned = prior_max(records, "msg_id", "ts", "prior_max_ts", block, distinct=True)
    return scanned.where(F.col("behavior") == PV).drop("behavior")


def surviving_hourly_views(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Page views kept by the zero-disorder rule in their hour, with window_end."""
    views = with_window_end(ordered_page_views(raw, columns), "ts", HOUR)
    return views.where(counted_in_tumbling("ts", HOUR, F.col("prior_max_ts")))


# --- ingest

def ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed behaviour records, one per accepted msg_id."""
    return behavior_records(behavior_log(spark, data_dir))


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed behaviour messages, one per msg_id, with the raw value."""
    return behavior_quarantine(behavior_log(spark, data_dir))


def even_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages at even offsets of their topic partition, unparsed."""
    raw = behavior_log(spark, data_dir)
    return (raw.where(F.pmod(F.col("msg_offset"), F.lit(2)) == 0)
            .select("msg_id", "topic_partition", "msg_offset", "value")
            .dropDuplicates(["msg_id"]))


# --- hot items

def hot_items(spark: SparkSession, data_dir: str, n: int = ITEM_TOP,
              size: str = ITEM_WINDOW, slide: str = ITEM_SLIDE) -> DataFrame:
    """Top n items per sliding window under the zero-disorder rule."""
    raw = behavior_log(spark, data_dir)
    return sliding_top_n(ordered_page_views(raw, ["item_id", "ts"]), ["item_id"], "ts", size, slide, n,
                         not_before=F.col("prior_max_ts"), partitions=partitions_for(raw))


def item_window_counts(spark: SparkSession, data_dir: str, size: str = ITEM_WINDOW,
                       slide: str = ITEM_SLIDE) -> DataFrame:
    """View counts of every item in every sliding window, late views included."""
    raw = behavior_log(spark, data_dir)
    return sliding_counts(page_views(raw, ["item_id", "ts"]), ["item_id"], "ts", size, slide,
                          partitions=partitions_for(raw))


def hot_items_all_views(spark: SparkSession, data_dir: str, n: int = ITEM_TOP,
                        size: str = ITEM_WINDOW, slide: str = ITEM_SLIDE) -> DataFrame:
    """Top n items per sliding window recomputed over all stored views."""
    raw = behavior_log(spark, data_dir)
    return sliding_top_n(page_views(raw, ["item_id", "ts"]), ["item_id"], "ts", size, slide, n,
                         partitions=partitions_for(raw))


def hot_items_per_category(spark: SparkSession, data_dir: str, n: int = ITEM_TOP,
                           size: str = ITEM_WINDOW, slide: str = ITEM_SLIDE) -> DataFrame:
    """Top n items within each category per sliding window, all views."""
    raw = behavior_log(spark, data_dir)
    return sliding_top_n(page_views(raw, ["item_id", "category_id", "ts"]), ["category_id", "item_id"], "ts",
                         size, slide, n, group_cols=["category_id"], partitions=partitions_for(raw))


def item_leaderboards(spark: SparkSession, data_dir: str, n: int = ITEM_TOP,
                      key_label: str = "item", count_label: str = "views",
                      rule_width: int = 40) -> DataFrame:
    """The hot-items ranking of each window rendered as a text board."""
    return leaderboard_text(hot_items(spark, data_dir, n), "item_id", "view_count",
                            key_label, count_label, rule_width)


# --- hourly traffic

def page_views_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    views = surviving_hourly_views(behavior_log(spark, data_dir), ["ts"])
    return visitors.page_view_counts(views)


def unique_visitors_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    views = surviving_hourly_views(behavior_log(spark, data_dir), ["user_id", "ts"])
    return visitors.unique_visitor_counts(views)


def bitmap_visitors_hourly(spark: SparkSession, data_dir: str,
                           bits: int = DEFAULT_BITS) -> DataFrame:
    views = surviving_hourly_views(behavior_log(spark, data_dir), ["user_id", "ts"])
    return visitors.bitmap_visitor_counts(views, bits)


def running_visitors(spark: SparkSession, data_dir: str, bits: int = DEFAULT_BITS) -> DataFrame:
    """After each surviving page view, its hour's bitmap visitor count so far."""
    views = surviving_hourly_views(behavior_log(spark, data_dir), ["user_id", "ts"])
    return visitors.running_bitmap_visitors(views, "msg_id", bits)


def dropped_late_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: all views and those the zero-disorder rule drops."""
    views = with_window_end(ordered_page_views(behavior_log(spark, data_dir), ["ts"]), "ts", HOUR)
    dropped = ~counted_in_tumbling("ts", HOUR, F.col("prior_max_ts"))
    return views.groupBy("window_end").agg(
        F.count(F.lit(1)).alias("all_views"),
        F.count(F.when(dropped, 1)).alias("dropped_views"))


def hourly_traffic_summary(spark: SparkSession, data_dir: str,
                           bits: int = DEFAULT_BITS) -> DataFrame:
    """PV, exact UV and bitmap UV per hour, counting every view."""
    views = with_window_end(page_views(behavior_log(spark, data_dir), ["user_id", "ts"]), "ts", HOUR)
    return visitors.hourly_visitor_counts(views, bits)


def visitor_offsets(spark: SparkSession, data_dir: str, bits: int = DEFAULT_BITS) -> DataFrame:
    """Bitmap position of every user with an accepted record."""
    users = accepted_behavior(behavior_log(spark, data_dir), ["user_id"])
    return (users.distinct()
            .select("user_id", visitor_offset(F.col("user_id"), bits).alias("bit_offset")))


def sketch_visitors_hourly(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct viewers per hour from fixed-size HLL summaries."""
    views = with_window_end(page_views(behavior_log(spark, data_dir), ["user_id", "ts"]), "ts", HOUR)
    return visitors.sketch_estimates(visitors.sketch_visitor_summaries(views, lg_config_k),
                                     "window_end")


def store_hourly_sketches(spark: SparkSession, data_dir: str, target: str,
                          lg_config_k: int = 14) -> None:
    """Write one mergeable viewer summary per hour to ``target`` (parquet)."""
    views = with_window_end(page_views(behavior_log(spark, data_dir), ["user_id", "ts"]), "ts", HOUR)
    (visitors.sketch_visitor_summaries(views, lg_config_k)
     .write.mode("overwrite").parquet(target))


def daily_visitors_from_sketches(spark: SparkSession, summaries_path: str) -> DataFrame:
    """Daily distinct-viewer estimates merged from stored hourly summaries."""
    use_utc(spark)
    hourly = spark.read.parquet(summaries_path)
    # An hour belongs to the day of its start (the window end minus one hour).
    days = hourly.withColumn("day", utc_day(F.col("window_end") - F.expr("INTERVAL 1 HOUR")))
    return visitors.sketch_estimates(days, "day")


# --- activity statistics

def _records(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return behavior_records(behavior_log(spark, data_dir), columns=columns)


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    # Only distinct users are counted, so redelivered copies need no removal.
    recs = (accepted_behavior(behavior_log(spark, data_dir), ["user_id", "behavior", "ts"])
            .withColumn("day", utc_day(F.col("ts"))))
    per_user = recs.groupBy("day", "user_id").agg(
        F.max(F.when(F.col("behavior") == PV, 1).otherwise(0)).alias("_viewed"))
    return per_user.groupBy("day").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.sum("_viewed").cast("bigint").alias("viewing_users"))


def behavior_mix_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = with_window_end(_records(spark, data_dir, ["behavior", "ts"]), "ts", HOUR)
    return recs.groupBy("window_end", "behavior").agg(F.count(F.lit(1)).alias("record_count"))


BEHAVIORS = ("pv", "cart", "fav", "buy")


def user_preference_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = _records(spark, data_dir, ["user_id", "category_id", "behavior"])
    recs = recs.where(F.col("behavior").isin(*BEHAVIORS))
    return recs.groupBy("user_id", "category_id").agg(
        *[F.count(F.when(F.col("behavior") == b, 1)).alias(f"{b}_count") for b in BEHAVIORS])


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = _records(spark, data_dir, ["user_id", "item_id", "category_id", "behavior", "ts"])
    per_category = recs.groupBy("user_id", "category_id").agg(F.count(F.lit(1)).alias("_n"))
    # Most frequent category, ties to the smallest id: max of (count, -id).
    top_category = per_category.groupBy("user_id").agg(
        F.max(F.struct(F.col("_n"), (-F.col("category_id").cast("bigint")).alias("_neg")))
        .alias("_best")).select("user_id", (-F.col("_best._neg")).cast("int").alias("top_category_id"))
    per_item = recs.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_first"), F.max("ts").alias("_last"),
        F.count(F.when(F.col("behavior") == "buy", 1)).alias("_buys"))
    summary = per_item.groupBy("user_id").agg(
        F.min("_first").alias("first_seen"), F.max("_last").alias("last_seen"),
        F.sum("_n").cast("bigint").alias("record_count"),
        F.count(F.lit(1)).alias("distinct_items"),
        F.sum("_buys").cast("bigint").alias("buy_count"))
    return summary.join(top_category, "user_id").select(
        "user_id", "first_seen", "last_seen", "record_count", "distinct_items",
        "top_category_id", "buy_count")


def conversion_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    # Only distinct users are counted, so redelivered copies need no removal.
    recs = accepted_behavior(behavior_log(spark, data_dir), ["user_id", "item_id", "behavior", "ts"])
    recs = recs.where(F.col("behavior").isin(*BEHAVIORS)).withColumn("day", utc_day(F.col("ts")))
    per_user = recs.groupBy("day", "item_id", "user_id").agg(
        *[F.max(F.when(F.col("behavior") == b, 1).otherwise(0)).alias(f"_{b}") for b in BEHAVIORS])
    names = {"pv": "viewers", "cart": "carters", "fav": "favers", "buy": "buyers"}
    return per_user.groupBy("day", "item_id").agg(
        *[F.sum(f"_{b}").cast("bigint").alias(names[b]) for b in BEHAVIORS])


def daily_visitors_via_hourly_sketches(spark: SparkSession, data_dir: str,
                                       summaries_path: str | None = None,
                                       lg_config_k: int = 14) -> DataFrame:
    """Store hourly viewer summaries, then estimate daily visitors from them."""
    from clickscope.session import scratch_path

    summaries_path = summaries_path or scratch_path(spark, "hourly-viewer-sketches")
    store_hourly_sketches(spark, data_dir, summaries_path, lg_config_k)
    return daily_visitors_from_sketches(spark, summaries_path)

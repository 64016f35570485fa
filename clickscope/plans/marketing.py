"""Marketing statistics: app-promotion events per channel, ad clicks per
province, hottest ads, and users clicking one ad abusively often."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.functions.timecols import utc_day
from clickscope.operators.ranking import top_n
from clickscope.operators.windows import with_window_end
from clickscope.session import use_utc
from clickscope.sources.tables import load_table


def app_marketing_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per (hour, channel, behaviour); copies of an event_id count once."""
    use_utc(spark)
    events = (load_table(spark, data_dir, "app_market_log")
              .select("event_id", "channel", "behavior", "event_time")
              .dropDuplicates(["event_id"]))
    return (with_window_end(events, "event_time", "1 hour")
            .groupBy("window_end", "channel", "behavior")
            .agg(F.count(F.lit(1)).alias("event_count")))


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return load_table(spark, data_dir, "ad_click_log")


def ad_clicks_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    clicks = with_window_end(_clicks(spark, data_dir).select("province", "user_id", "event_time"),
                             "event_time", "1 hour")
    per_user = clicks.groupBy("window_end", "province", "user_id").agg(
        F.count(F.lit(1)).alias("_n"))
    return per_user.groupBy("window_end", "province").agg(
        F.sum("_n").cast("bigint").alias("click_count"), F.count(F.lit(1)).alias("users"))


def hot_ads(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    clicks = with_window_end(_clicks(spark, data_dir).select("ad_id", "event_time"),
                             "event_time", "1 hour")
    counts = clicks.groupBy("window_end", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))
    ranked = top_n(counts, ["window_end"], [F.desc("click_count"), F.asc("ad_id")], n)
    return ranked.select("window_end", "rank", "ad_id", "click_count")


def ad_click_blacklist(spark: SparkSession, data_dir: str, threshold: int = 100) -> DataFrame:
    """(user, ad, day) groups with at least ``threshold`` clicks, with the time
    of the click that reached it.

    The reaching click is the ``threshold``-th in (event_time, click_id)
    order. ``row_number() <= threshold`` is planned as a group limit that keeps
    at most ``threshold`` rows per group in every task before the shuffle, so
    a click farm's huge group never reaches one task whole.
    """
    clicks = (_clicks(spark, data_dir).select("user_id", "ad_id", "click_id", "event_time")
              .withColumn("day", utc_day(F.col("event_time"))))
    keys = ["user_id", "ad_id", "day"]
    totals = clicks.groupBy(*keys).agg(F.count(F.lit(1)).alias("click_count")).where(
        F.col("click_count") >= threshold)
    w = Window.partitionBy(*keys).orderBy("event_time", "click_id")
    reached = (clicks.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= threshold)
               .where(F.col("_rn") == threshold)
               .select(*keys, F.col("event_time").alias("reached_at")))
    return totals.join(reached, keys).select(*keys, "click_count", "reached_at")

"""Analytics over the raw web-server request log ``access_log``.

Hot pages ranks URLs over 10-minute windows sliding every 5 seconds, with the
watermark of 1 s disorder plus 60 s allowed lateness: reading
in log_id order, a request still counts in a window while the newest earlier
event time is before the window end plus 61 s.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.timecols import utc_day
from clickscope.operators.frequent import frequent_values, value_summaries
from clickscope.operators.ingest import access_quarantine, access_requests
from clickscope.operators.lateness import classify_windows
from clickscope.operators.ordering import DEFAULT_BLOCK, prior_max
from clickscope.operators.ranking import leaderboard_text, top_n
from clickscope.operators.windows import sliding_counts, sliding_top_n, with_window_end
from clickscope.session import scratch_path, use_utc
from clickscope.sources.tables import load_table

PAGE_WINDOW, PAGE_SLIDE, PAGE_TOP = "10 minutes", "5 seconds", 5
DISORDER, LATENESS = "1 second", "60 seconds"


def access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return load_table(spark, data_dir, "access_log")


def ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed request rows, one per accepted log_id."""
    return access_requests(access_log(spark, data_dir))


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed log lines with log_id and the raw line."""
    return access_quarantine(access_log(spark, data_dir))


def ordered_requests(spark: SparkSession, data_dir: str, columns: list[str],
                     block: int = DEFAULT_BLOCK) -> DataFrame:
    """Accepted requests with ``prior_max_ts``, the newest earlier event time."""
    rows = access_requests(access_log(spark, data_dir), ["log_id", "ts", *columns])
    return prior_max(rows, "log_id", "ts", "prior_max_ts", block)


def url_window_counts(spark: SparkSession, data_dir: str, size: str = PAGE_WINDOW,
                      slide: str = PAGE_SLIDE) -> DataFrame:
    """Requests per URL in every sliding window, late rows included."""
    rows = access_requests(access_log(spark, data_dir), ["url", "ts"])
    return sliding_counts(rows, ["url"], "ts", size, slide)


def hot_pages_all_rows(spark: SparkSession, data_dir: str, n: int = PAGE_TOP) -> DataFrame:
    """Top n URLs per sliding window counting every request."""
    rows = access_requests(access_log(spark, data_dir), ["url", "ts"])
    return sliding_top_n(rows, ["url"], "ts", PAGE_WINDOW, PAGE_SLIDE, n)


def hot_pages(spark: SparkSession, data_dir: str, n: int = PAGE_TOP, size: str = PAGE_WINDOW,
              slide: str = PAGE_SLIDE, disorder: str = DISORDER,
              lateness: str = LATENESS) -> DataFrame:
    """Final top n URL boards per window under the disorder and lateness rule."""
    from clickscope.functions.timecols import duration_micros
    rows = ordered_requests(spark, data_dir, ["url"])
    horizon = duration_micros(disorder) + duration_micros(lateness)
    not_before = F.col("prior_max_ts") - F.expr(f"INTERVAL {horizon} MICROSECONDS")
    return sliding_top_n(rows, ["url"], "ts", size, slide, n, not_before=not_before)


def page_leaderboards(spark: SparkSession, data_dir: str, n: int = PAGE_TOP,
                      key_label: str = "URL", count_label: str = "views",
                      rule_width: int = 54) -> DataFrame:
    """Each window's final hot-pages ranking as a text board."""
    return leaderboard_text(hot_pages(spark, data_dir, n), "url", "view_count",
                            key_label, count_label, rule_width)


def late_row_classification(spark: SparkSession, data_dir: str, size: str = PAGE_WINDOW,
                            slide: str = PAGE_SLIDE, disorder: str = DISORDER,
                            lateness: str = LATENESS) -> DataFrame:
    """Per request: how many of its windows it reaches on time, late, or not at all."""
    rows = ordered_requests(spark, data_dir, [])
    on_time, late, dropped = classify_windows(F.col("ts"), F.col("prior_max_ts"),
                                              size, slide, disorder, lateness)
    return rows.select("log_id", "ts", on_time.alias("on_time_windows"),
                       late.alias("late_windows"), dropped.alias("dropped_windows"))


def url_hourly_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct client addresses per URL per hour."""
    rows = with_window_end(access_requests(access_log(spark, data_dir), ["url", "ip", "ts"]),
                           "ts", "1 hour")
    per_ip = rows.groupBy("window_end", "url", "ip").agg(F.count(F.lit(1)).alias("_n"))
    return per_ip.groupBy("window_end", "url").agg(
        F.sum("_n").cast("bigint").alias("requests"),
        F.count(F.lit(1)).alias("distinct_ips"))


def top_client_ips(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n busiest client addresses per hour."""
    rows = with_window_end(access_requests(access_log(spark, data_dir), ["ip", "ts"]),
                           "ts", "1 hour")
    counts = rows.groupBy("window_end", "ip").agg(F.count(F.lit(1)).alias("requests"))
    ranked = top_n(counts, ["window_end"], [F.desc("requests"), F.asc("ip")], n)
    return ranked.select("window_end", "rank", "ip", "requests")


def store_page_summaries(spark: SparkSession, data_dir: str, target: str) -> None:
    """Write one summary of the requested URLs per hour into ``target``, replacing its content."""
    rows = access_requests(access_log(spark, data_dir), ["url", "ts"]).withColumn("hour", F.date_trunc("hour", "ts"))
    value_summaries(rows, "hour", "url").write.mode("overwrite").parquet(target)


def top_pages_daily(spark: SparkSession, data_dir: str, n: int = 20, summaries: str | None = None) -> DataFrame:
    """The n busiest URLs of each day, estimated from stored hourly summaries of bounded size.

    ``summaries`` names a folder that ``store_page_summaries`` filled; by default it is filled first.
    """
    if summaries is None:
        summaries = scratch_path(spark, "page-summaries")
        store_page_summaries(spark, data_dir, summaries)
    use_utc(spark)
    days = spark.read.parquet(summaries).select(utc_day(F.col("hour")).alias("day"), "summary")
    return frequent_values(days, "day", "url", n, "request_estimate")

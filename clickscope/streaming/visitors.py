"""Unique visitors per hour on a stream: live bitmap counts, and exact counts of closed hours.

The live job keeps a keyed result table. An hour's count is the number of distinct one-hash bitmap positions of its
surviving page views (the zero-disorder rule in msg_id order, as in the batch
job). Positions are kept as packed bitmaps, at most 64 MiB an hour. Each
micro-batch merges its own into those it touches, and writes the changed hours' new
counts into its own partition of the result table; readers take the newest
row per hour. The exact job stores one row per hour, when the hour closes.
Positions and viewers of an hour are kept only while it is open: once the
newest event time reaches its end, no later view can count in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, LongType, StructField, StructType, TimestampType

from clickscope.functions.hashing import DEFAULT_BITS
from clickscope.operators.ingest import behavior_quarantine
from clickscope.operators.visitors import merged_bitmaps, visitor_bitmaps
from clickscope.operators.windows import counted_in_tumbling, with_window_end
from clickscope.streaming.batches import latest_per_key, read_batch, read_table, write_batch
from clickscope.streaming.hot_items import (advance_progress, new_records, read_progress,
                                            write_progress)
from clickscope.streaming.state import StateLog

BITMAPS_SCHEMA = StructType([StructField("window_end", TimestampType()),
                             StructField("bucket", LongType()),
                             StructField("bitmap", BinaryType())])
VIEWERS_SCHEMA = StructType([StructField("window_end", TimestampType()),
                             StructField("user_id", LongType())])
COUNTS_SCHEMA = StructType([StructField("window_end", TimestampType()),
                            StructField("uv_count", LongType())])


def surviving_viewers(records: DataFrame) -> DataFrame:
    """(window_end, user_id) of the page views that count under the zero-disorder rule, each pair once."""
    views = with_window_end(records.where(F.col("behavior") == "pv"), "ts", "1 hour")
    return (views.where(counted_in_tumbling("ts", "1 hour", F.col("prior_max_ts")))
            .select("window_end", "user_id").distinct())


def visitor_batch(state: str, result: str, bits: int):
    log = StateLog(f"{state}/bitmaps", BITMAPS_SCHEMA, merged_bitmaps)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        progress = read_progress(spark, state, batch_id)
        records = new_records(batch, progress).persist()
        fresh = visitor_bitmaps(surviving_viewers(records), bits=bits).persist()
        try:
            held = log.rows_after(spark, batch_id - 1).join(fresh, ["window_end", "bucket"], "left_semi")
            both = (held.withColumn("_held", F.lit(True)).unionByName(fresh.withColumn("_held", F.lit(False)))
                    .groupBy("window_end", "bucket").agg(
                        F.bitmap_count(F.bitmap_or_agg("bitmap")).alias("_now"),
                        F.bitmap_count(F.expr("bitmap_or_agg(bitmap) FILTER (WHERE _held)")).alias("_before")))
            gained = (both.groupBy("window_end").agg(F.sum(F.col("_now") - F.coalesce("_before", F.lit(0))).alias("_new"))
                      .where("_new > 0"))
            counts = read_batch(spark, f"{state}/open-counts", batch_id - 1, COUNTS_SCHEMA)
            updated = (gained.join(counts, "window_end", "left")
                       .select("window_end", (F.coalesce("uv_count", F.lit(0)) + F.col("_new"))
                               .cast("bigint").alias("uv_count")))
            write_batch(updated, result, batch_id)
            new_progress = advance_progress(records, progress)
            still_open = ~new_progress.passed(F.col("window_end"))
            all_counts = (counts.join(updated.withColumnRenamed("uv_count", "_u"), "window_end",
                                      "full_outer")
                          .select("window_end", F.coalesce("_u", "uv_count").alias("uv_count")))
            log.write(fresh, batch_id, needed=still_open)
            write_batch(all_counts.where(still_open), f"{state}/open-counts", batch_id)
            write_progress(spark, new_progress, state, batch_id)
        finally:
            fresh.unpersist()
            records.unpersist()
    return handle


def closed_hours_batch(state: str, result: str, quarantine: str | None):
    log = StateLog(f"{state}/viewers", VIEWERS_SCHEMA, DataFrame.distinct)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        progress = read_progress(spark, state, batch_id)
        if quarantine is not None:
            write_batch(behavior_quarantine(batch), quarantine, batch_id)
        records = new_records(batch, progress).persist()
        viewers = surviving_viewers(records).persist()
        try:
            new_progress = advance_progress(records, progress)
            closed, end = new_progress.passed(F.col("window_end")), F.col("window_end")
            held = log.rows_after(spark, batch_id - 1).where(~progress.passed(end))
            final = held.union(viewers).where(closed).distinct()
            write_batch(final.groupBy("window_end").agg(F.count("*").alias("uv_count")), result, batch_id)
            log.write(viewers, batch_id, needed=~closed)
            write_progress(spark, new_progress, state, batch_id)
        finally:
            viewers.unpersist()
            records.unpersist()
    return handle


def _start(stream: DataFrame, handle, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def start_closed_hour_visitors(stream: DataFrame, result: str, checkpoint: str, available_now: bool = True,
                               interval: str = "10 seconds", quarantine: str | None = None) -> StreamingQuery:
    """Exact unique visitors of each hour, stored once, when an accepted record at or after its end arrives.

    The hours equal those of the batch count. An hour that no later record closes
    is not reported. ``current_counts`` reads the result. Malformed messages go to
    the batch table ``quarantine``, if one is named.
    """
    handle = closed_hours_batch(f"{checkpoint.rstrip('/')}/viewer-state", result, quarantine)
    return _start(stream, handle, checkpoint, available_now, interval)


def start_live_visitors(stream: DataFrame, result: str, checkpoint: str,
                        bits: int = DEFAULT_BITS, available_now: bool = True,
                        interval: str = "10 seconds") -> StreamingQuery:
    """Run the live visitor count on a stream of raw behaviour messages."""
    handle = visitor_batch(f"{checkpoint.rstrip('/')}/visitor-state", result, bits)
    return _start(stream, handle, checkpoint, available_now, interval)


def current_counts(spark: SparkSession, result: str) -> DataFrame:
    """The keyed result table: one row per hour with its latest count."""
    table = read_table(spark, result, StructType(COUNTS_SCHEMA.fields +
                                                 [StructField("batch_id", LongType())]))
    if table is None:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return latest_per_key(table, ["window_end"])

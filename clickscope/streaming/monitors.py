"""Streaming login and order-timeout alerts under bounded disorder.

Events arrive in id order. An event is ignored when an earlier-arriving event
is more than ``disorder`` newer (the newest earlier time is carried from batch
to batch). Every later event that is not ignored is at most ``disorder``
older than the newest time ``M`` seen so far, so anything that depends only on
events up to ``M - disorder`` is final: an alert is emitted once, in the batch
in which it becomes final, and never revised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (BooleanType, LongType, StringType, StructField, StructType,
                               TimestampType)

from clickscope.functions.text import strip_controls
from clickscope.functions.timecols import duration_micros, micros
from clickscope.operators.ordering import prior_max
from clickscope.plans.monitoring import login_attempts, quick_failure_pairs
from clickscope.streaming.batches import read_batch, read_table, write_batch

CLOCK_SCHEMA = StructType([StructField("newest_us", LongType())])


def _clock(spark: SparkSession, state: str, batch_id: int) -> int | None:
    """The newest event time of earlier batches, in epoch microseconds."""
    row = read_batch(spark, f"{state}/clock", batch_id - 1, CLOCK_SCHEMA).first()
    return None if row is None else row["newest_us"]


def _kept(batch: DataFrame, order_col: str, time_col: str, newest, disorder: str) -> DataFrame:
    scanned = prior_max(batch, order_col, time_col, "_prior")
    if newest is not None:
        scanned = scanned.withColumn(
            "_prior", F.greatest("_prior", F.timestamp_micros(F.lit(newest))))
    late = (micros(F.col("_prior")) - micros(F.col(time_col))) > duration_micros(disorder)
    return scanned.where(F.col("_prior").isNull() | ~late).drop("_prior")


def _advance(spark, batch: DataFrame, time_col: str, newest, state: str, batch_id: int):
    top = batch.agg(F.max(micros(F.col(time_col)))).first()[0]
    now = max([v for v in (newest, top) if v is not None], default=None)
    write_batch(spark.createDataFrame([(now,)], CLOCK_SCHEMA), f"{state}/clock", batch_id)
    return now


def _start(stream, handle, checkpoint, available_now, interval) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)
    return writer.start()


ATTEMPT_SCHEMA = StructType([StructField("login_id", LongType()), StructField("user_id", LongType()),
                             StructField("ip", StringType()), StructField("event_time", TimestampType()),
                             StructField("failed", BooleanType()), StructField("fresh", BooleanType())])


def start_login_alerts(stream: DataFrame, alerts: str, checkpoint: str,
                       disorder: str = "5 seconds", max_gap: str = "2 seconds",
                       available_now: bool = True, interval: str = "5 seconds") -> StreamingQuery:
    """Alert on two consecutive quick failures of a user, each alert once.

    State keeps the attempts that a future attempt could still follow
    (event time at least ``M - disorder - max_gap``).
    """
    state = f"{checkpoint.rstrip('/')}/login-state"
    d_us, gap_us = duration_micros(disorder), duration_micros(max_gap)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = _clock(spark, state, batch_id)
        kept = _kept(batch.select("login_id", "user_id", "ip", "status", "event_time"),
                     "login_id", "event_time", newest, disorder)
        arrived = login_attempts(kept).withColumn("fresh", F.lit(True))
        held = read_batch(spark, f"{state}/attempts", batch_id - 1, ATTEMPT_SCHEMA).withColumn(
            "fresh", F.lit(False))
        attempts = held.unionByName(arrived).persist()
        try:
            now = _advance(spark, batch, "event_time", newest, state, batch_id)
            from clickscope.operators.ordering import previous_row
            with_prev = previous_row(attempts, ["user_id"], "event_time", "login_id",
                                     ["login_id", "event_time", "failed"])
            gap = micros(F.col("event_time")) - micros(F.col("prev_event_time"))
            settle = F.lit(now).cast("bigint") - d_us
            final_now = micros(F.col("event_time")) <= settle
            if newest is not None:
                before = F.lit(newest) - d_us
                final_now = final_now & ((micros(F.col("event_time")) > before) | F.col("fresh"))
            hits = with_prev.where(final_now & F.col("failed") & F.col("prev_failed")
                                   & (gap <= gap_us))
            write_batch(hits.select(
                "user_id", F.col("prev_login_id").alias("first_login_id"),
                F.col("login_id").alias("second_login_id"),
                F.col("prev_event_time").alias("first_time"),
                F.col("event_time").alias("second_time"), "ip"), alerts, batch_id)
            keep = micros(F.col("event_time")) >= settle - gap_us
            write_batch(attempts.where(keep).drop("fresh").withColumn("fresh", F.lit(False)),
                        f"{state}/attempts", batch_id)
        finally:
            attempts.unpersist()

    return _start(stream, handle, checkpoint, available_now, interval)


def login_alerts(spark: SparkSession, alerts: str, checkpoint: str, disorder: str = "5 seconds",
                 max_gap: str = "2 seconds") -> DataFrame:
    """All alerts so far: the stored ones, and the pairs among the newest
    attempts that a late attempt could still separate. Those are only read
    from the state, never stored, so a restart reports none of them twice."""
    columns = ["user_id", "first_login_id", "second_login_id", "first_time", "second_time", "ip"]
    state = f"{checkpoint.rstrip('/')}/login-state"
    clock = read_table(spark, f"{state}/clock")
    if clock is None:
        raise ValueError(f"no batch has run under {checkpoint}")
    last = clock.orderBy(F.desc("batch_id")).first()
    attempts = read_batch(spark, f"{state}/attempts", last["batch_id"], ATTEMPT_SCHEMA)
    settled = F.lit(last["newest_us"]).cast("bigint") - duration_micros(disorder)
    pending = quick_failure_pairs(attempts, max_gap).where(micros(F.col("second_time")) > settled)
    stored = read_table(spark, alerts)
    return pending.select(*columns) if stored is None else stored.select(*columns).unionByName(
        pending.select(*columns))


ORDER_SCHEMA = StructType([StructField("order_id", LongType()), StructField("created_at", TimestampType()),
                           StructField("creator", StructType([StructField("user_id", LongType())])),
                           StructField("_created_key", StructType([
                               StructField("event_time", TimestampType()),
                               StructField("event_id", LongType())])),
                           StructField("paid_at", TimestampType()),
                           StructField("decided", BooleanType())])


def start_order_alerts(stream: DataFrame, alerts: str, checkpoint: str,
                       disorder: str = "5 seconds", timeout: str = "15 minutes",
                       remember: str = "1 day", available_now: bool = True, interval: str = "5 seconds") -> StreamingQuery:
    """Alert once per order created without a payment within ``timeout``.

    State holds one row per order: its earliest creation (time, creator) and
    earliest payment. An order is decided once it is paid in time, or alerted
    when the newest event time reaches ``created_at + timeout + disorder``.
    Decided orders, and payments without a creation, stay for ``remember``
    after their last event, so repeated events of an order cause no second
    alert, and then leave the state.
    """
    state = f"{checkpoint.rstrip('/')}/order-state"
    t_us, d_us, keep_us = (duration_micros(x) for x in (timeout, disorder, remember))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = _clock(spark, state, batch_id)
        kept = _kept(batch.select("event_id", "order_id", "user_id", "event_type", "event_time"),
                     "event_id", "event_time", newest, disorder)
        kind = F.lower(strip_controls(F.col("event_type")))
        create_key = F.when(kind == "create", F.struct("event_time", "event_id"))
        fresh = kept.groupBy("order_id").agg(
            F.min(F.when(kind == "create", F.col("event_time"))).alias("created_at"),
            F.min_by(F.struct("user_id"), create_key).alias("creator"),
            F.min(create_key).alias("_created_key"),
            F.min(F.when(kind == "pay", F.col("event_time"))).alias("paid_at"),
            F.lit(False).alias("decided")).where("created_at IS NOT NULL OR paid_at IS NOT NULL")
        held = read_batch(spark, f"{state}/orders", batch_id - 1, ORDER_SCHEMA)
        merged = held.unionByName(fresh).groupBy("order_id").agg(
            F.min("created_at").alias("created_at"),
            F.min_by("creator", "_created_key").alias("creator"),
            F.min("_created_key").alias("_created_key"),
            F.min("paid_at").alias("paid_at"),
            F.max("decided").alias("decided")).persist()
        try:
            now = _advance(spark, batch, "event_time", newest, state, batch_id)
            created = micros(F.col("created_at"))
            paid_in_time = F.col("paid_at").isNotNull() & (micros(F.col("paid_at")) <= created + t_us)
            due = created + t_us + d_us <= F.lit(now).cast("bigint")
            alert = ~F.col("decided") & F.col("created_at").isNotNull() & ~paid_in_time & due
            decided = F.col("decided") | F.coalesce(paid_in_time | due, F.lit(False))
            last_event = micros(F.greatest("created_at", "paid_at"))
            held_on = (F.col("created_at").isNotNull() & ~decided) | (last_event + keep_us > F.lit(now))
            write_batch(merged.where(alert).select(
                "order_id", F.col("creator.user_id").alias("user_id"), "created_at"),
                alerts, batch_id)
            write_batch(merged.where(held_on).withColumn("decided", decided), f"{state}/orders", batch_id)
        finally:
            merged.unpersist()

    return _start(stream, handle, checkpoint, available_now, interval)


def stored_alerts(spark: SparkSession, alerts: str, columns: list[str]) -> DataFrame:
    table = read_table(spark, alerts)
    if table is None:
        raise ValueError(f"nothing has been written to {alerts}")
    return table.select(*columns)

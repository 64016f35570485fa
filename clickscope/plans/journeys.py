"""How users move through the site: visits and returns on later days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.functions.timecols import duration_micros, floor_div, micros, utc_day
from clickscope.operators.ingest import accepted_behavior, behavior_records
from clickscope.plans.behavior import behavior_log


def sessions(records: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Visits of (user_id, item_id, behavior, ts): a pause longer than ``gap`` starts a new one.

    Records within one aligned stretch as long as the gap always share a
    visit, so records are first summed up per user, stretch and item. Only the
    stretches of a user, whose number depends on the time covered and not on
    the traffic, are put in order.
    """
    gap_us = duration_micros(gap)
    per_item = (records.withColumn("stretch", floor_div(micros(F.col("ts")), gap_us))
                .groupBy("user_id", "stretch", "item_id")
                .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n"),
                     F.count_if(F.col("behavior") == "buy").alias("buys")))
    stretches = per_item.groupBy("user_id", "stretch").agg(F.min("first").alias("from"), F.max("last").alias("to"))
    in_order = Window.partitionBy("user_id").orderBy("stretch")
    pause = micros(F.col("from")) - micros(F.lag("to").over(in_order))
    starts = stretches.withColumn("start", F.when(F.coalesce(pause > gap_us, F.lit(True)), F.col("from")))
    visits = starts.select("user_id", "stretch",
                           F.last("start", ignorenulls=True).over(in_order).alias("session_start"))
    return (per_item.join(visits, ["user_id", "stretch"])
            .groupBy("user_id", "session_start", "item_id")
            .agg(F.max("last").alias("last"), F.sum("n").alias("n"), F.sum("buys").alias("buys"))
            .groupBy("user_id", "session_start")
            .agg(F.max("last").alias("session_end"), F.sum("n").alias("record_count"),
                 F.count(F.lit(1)).alias("distinct_items"), F.sum("buys").alias("buy_count")))


def user_sessions(spark: SparkSession, data_dir: str, gap: str = "30 minutes") -> DataFrame:
    """Every user's visits, with their length, items and purchases."""
    return sessions(behavior_records(behavior_log(spark, data_dir), columns=["user_id", "item_id", "behavior", "ts"]), gap)


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users active on each day, by the day they were first seen, beside the size of that cohort.

    Only distinct users are counted, so redelivered copies need no removal.
    """
    active = accepted_behavior(behavior_log(spark, data_dir), ["user_id", "ts"])
    days = active.groupBy("user_id").agg(F.collect_set(utc_day(F.col("ts"))).alias("days"))
    counts = (days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
              .groupBy("first_day", "day").agg(F.count(F.lit(1)).alias("users")))
    on_first_day = F.when(F.col("day") == F.col("first_day"), F.col("users"))
    return counts.withColumn("cohort_users", F.max(on_first_day).over(Window.partitionBy("first_day")))

"""Behaviour records joined with the product catalogue and category tree.

Side tables are joined by key and left to Catalyst and adaptive execution:
they are broadcast when their measured size is small, and otherwise joined by
a shuffle whose skewed partitions (one very popular item) are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.timecols import bucket_end, utc_day
from clickscope.operators.ingest import behavior_records
from clickscope.plans.behavior import PV, behavior_log
from clickscope.sources.tables import load_table

WEEK_START, WEEK_END = "2024-03-04 00:00:00", "2024-03-11 00:00:00"


def enrich(records: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Left-join product title and price and the category name onto records."""
    prod = products.select(F.col("product_id").alias("item_id"), "title", "price")
    cats = categories.select("category_id", F.col("name").alias("category_name"))
    joined = records.join(prod, "item_id", "left").join(cats, "category_id", "left")
    return joined.select("msg_id", "user_id", "item_id", "behavior", "ts", "title", "price",
                         "category_name")


def product_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    records = behavior_records(behavior_log(spark, data_dir),
                               columns=["user_id", "item_id", "category_id", "behavior", "ts"])
    return enrich(records, load_table(spark, data_dir, "products"),
                  load_table(spark, data_dir, "categories"))


def daily_item_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and revenue per item and UTC day; revenue null without a price."""
    buys = behavior_records(behavior_log(spark, data_dir), where=F.col("behavior") == "buy",
                            columns=["item_id", "ts"])
    counts = (buys.withColumn("day", utc_day(F.col("ts")))
              .groupBy("day", "item_id").agg(F.count(F.lit(1)).alias("buy_count")))
    prices = load_table(spark, data_dir, "products").select(
        F.col("product_id").alias("item_id"), "price")
    return (counts.join(prices, "item_id", "left")
            .select("day", "item_id", "buy_count",
                    (F.col("buy_count") * F.col("price")).alias("revenue")))


def category_hour_grid(spark: SparkSession, data_dir: str, start: str = WEEK_START,
                       end: str = WEEK_END) -> DataFrame:
    """Page views per category and hour over [start, end), zeros included.

    The grid is generated per category with ``sequence`` (no cross join) and
    the counts, aggregated per (category, hour) first, are left-joined onto it.
    """
    views = behavior_records(behavior_log(spark, data_dir), where=F.col("behavior") == PV,
                             columns=["category_id", "ts"])
    lo, hi = F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end))
    counts = (views.where((F.col("ts") >= lo) & (F.col("ts") < hi))
              .select("category_id", (bucket_end(F.col("ts"), "1 hour")
                                      - F.expr("INTERVAL 1 HOUR")).alias("hour_start"))
              .groupBy("category_id", "hour_start").agg(F.count(F.lit(1)).alias("pv_count")))
    grid = load_table(spark, data_dir, "categories").select(
        "category_id",
        F.explode(F.sequence(lo, hi - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR")))
        .alias("hour_start"))
    return (grid.join(counts, ["category_id", "hour_start"], "left")
            .select("category_id", "hour_start",
                    F.coalesce("pv_count", F.lit(0)).cast("bigint").alias("pv_count")))

"""Sales by order line: which ads bring orders, and which items' sales are inflated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.functions.text import strip_controls
from clickscope.functions.timecols import duration_micros, floor_div, micros
from clickscope.plans.monitoring import order_states
from clickscope.session import use_utc
from clickscope.sources.tables import load_table


def last_clicks(orders: DataFrame, clicks: DataFrame, within: str = "24 hours") -> DataFrame:
    """(order_id, ad_id): the ad each order's buyer clicked last, at most ``within`` before it.

    orders has order_id, user_id and created_at. Clicks and orders are put in
    order per user and hour; an order without a click in its hour takes the
    last one of the user's earlier hours. So a user with very many clicks is
    spread over tasks. Orders without such a click are left out.
    """
    click = F.struct(F.col("event_time").alias("at"), "click_id", "ad_id")
    events = (clicks.select("user_id", F.col("event_time").alias("time"), click.alias("click"), F.lit(None).cast("bigint").alias("order_id"))
              .unionByName(orders.select("user_id", F.col("created_at").alias("time"), "order_id"), allowMissingColumns=True)
              .where("user_id is not null and time is not null")
              .withColumn("hour", floor_div(micros(F.col("time")), duration_micros("1 hour"))))
    so_far = Window.partitionBy("user_id", "hour").orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (events.groupBy("user_id", "hour").agg(F.max("click").alias("latest"))
             .select("user_id", "hour", F.max("latest").over(earlier).alias("before")))
    found = (events.withColumn("click", F.max("click").over(so_far)).where("order_id is not null")
             .join(hours, ["user_id", "hour"]).withColumn("click", F.coalesce("click", "before")))
    return (found.where(micros(F.col("time")) - micros(F.col("click.at")) <= duration_micros(within))
            .select("order_id", "click.ad_id"))


def ad_order_attribution(spark: SparkSession, data_dir: str, within: str = "24 hours") -> DataFrame:
    """Clicks, credited paid orders and their revenue for every ad."""
    use_utc(spark)
    clicks = load_table(spark, data_dir, "ad_click_log")
    paid = order_states(load_table(spark, data_dir, "order_log")).where("paid_at is not null")
    price = F.coalesce(F.col("quantity") * F.col("unit_price"), F.lit(0.0))
    values = load_table(spark, data_dir, "order_items").groupBy("order_id").agg(F.sum(price).alias("revenue"))
    credited = last_clicks(paid, clicks, within).join(values, "order_id", "left")
    # Added up rather than joined by ad, so an ad with very many clicks is summed in every task.
    return (clicks.select("ad_id", F.lit(1).alias("click"), F.lit(0).alias("order"), F.lit(0.0).alias("revenue"))
            .union(credited.select("ad_id", F.lit(0), F.lit(1), F.coalesce("revenue", F.lit(0.0))))
            .groupBy("ad_id").agg(F.sum("click").alias("clicks"), F.sum("order").alias("orders"),
                                  F.sum("revenue").alias("revenue")))


def brushed_item_sales(spark: SparkSession, data_dir: str, least_orders: int = 3) -> DataFrame:
    """Items that some buyer ordered and paid at least ``least_orders`` times, with the suspect part of their sales."""
    use_utc(spark)
    is_pay = F.lower(strip_controls(F.col("event_type"))) == "pay"
    paid = (load_table(spark, data_dir, "order_log").where(is_pay).groupBy("order_id")
            .agg(F.min_by("user_id", F.struct("event_time", "event_id")).alias("buyer")))
    held = load_table(spark, data_dir, "order_items").groupBy("order_id", "item_id").agg(F.sum("quantity").alias("quantity"))
    per_buyer = (held.join(paid, "order_id").groupBy("item_id", "buyer")
                 .agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("quantity")))
    suspect = (F.col("orders") >= least_orders) & F.col("buyer").isNotNull()
    part = lambda value: F.sum(F.when(suspect, value).otherwise(0)).cast("bigint")
    return (per_buyer.groupBy("item_id")
            .agg(F.sum("orders").alias("paid_orders"), part(F.col("orders")).alias("suspect_orders"),
                 part(F.lit(1)).alias("suspect_buyers"), F.sum("quantity").alias("sold_quantity"),
                 part(F.col("quantity")).alias("suspect_quantity"))
            .where("suspect_buyers > 0"))

"""Risk monitoring: quick repeated login failures, unpaid orders, payment
reconciliation against provider receipts, and order brushing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.text import strip_controls
from clickscope.functions.timecols import duration_micros, micros, utc_day
from clickscope.operators.components import connected_components
from clickscope.operators.ingest import behavior_records
from clickscope.operators.ordering import previous_row
from clickscope.plans.behavior import behavior_log
from clickscope.session import saved, use_utc
from clickscope.sources.tables import load_table

ALERT_COLUMNS = ["user_id", "first_login_id", "second_login_id", "first_time",
                 "second_time", "ip"]


def _kind(col: str) -> F.Column:
    return F.lower(strip_controls(F.col(col)))


def quick_failure_pairs(attempts: DataFrame, max_gap: str = "2 seconds") -> DataFrame:
    """Consecutive failed attempts of a user at most ``max_gap`` apart.

    ``attempts`` has login_id, user_id, ip, event_time and a boolean
    ``failed``; per user they are ordered by (event_time, login_id), and any
    non-failure in between breaks a chain.
    """
    with_prev = previous_row(attempts, ["user_id"], "event_time", "login_id",
                             ["login_id", "event_time", "failed"])
    gap = micros(F.col("event_time")) - micros(F.col("prev_event_time"))
    hit = F.col("failed") & F.col("prev_failed") & (gap <= duration_micros(max_gap))
    return with_prev.where(hit).select(
        "user_id", F.col("prev_login_id").alias("first_login_id"),
        F.col("login_id").alias("second_login_id"),
        F.col("prev_event_time").alias("first_time"),
        F.col("event_time").alias("second_time"), "ip")


def login_attempts(logins: DataFrame) -> DataFrame:
    """Attempts with a known status; ``failed`` compares trimmed, any case."""
    return (logins.where(F.col("status").isNotNull())
            .select("login_id", "user_id", "ip", "event_time",
                    (_kind("status") == "fail").alias("failed")))


def malicious_logins(spark: SparkSession, data_dir: str, max_gap: str = "2 seconds") -> DataFrame:
    use_utc(spark)
    return quick_failure_pairs(login_attempts(load_table(spark, data_dir, "login_log")), max_gap)


def login_attack_groups(spark: SparkSession, data_dir: str, least_failures: int = 2) -> DataFrame:
    """Accounts under password attack, grouped by shared source addresses.

    An account belongs to an address it failed from at least ``least_failures``
    times. Each address ties its accounts to its smallest one, so an address
    with very many accounts adds one link per account, never their pairs.
    """
    use_utc(spark)
    failures = login_attempts(load_table(spark, data_dir, "login_log")).where("failed and ip is not null")
    links = (failures.groupBy("user_id", "ip").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") >= least_failures).select("user_id", "ip"))
    links = saved(links)
    addresses = links.groupBy("ip").agg(F.min("user_id").alias("first"))
    tied = links.join(addresses, "ip").select(F.col("user_id").alias("a"), F.col("first").alias("b"))
    groups = saved(connected_components(tied))

    def grouped(rows: DataFrame, account: str) -> DataFrame:
        return (rows.join(groups, rows[account] == groups["node"], "left")
                .withColumn("group_id", F.coalesce("component", account)))

    accounts = grouped(links.select("user_id").distinct(), "user_id").select("user_id", "group_id")
    sizes = accounts.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_accounts"))
    sources = grouped(addresses, "first").groupBy("group_id").agg(F.count(F.lit(1)).alias("group_addresses"))
    return (accounts.join(sizes.join(sources, "group_id"), "group_id")
            .select("user_id", "group_id", "group_accounts", "group_addresses"))


def order_states(events: DataFrame, timeout: str = "15 minutes") -> DataFrame:
    """Per order with a creation: creator, created_at, first payment, status."""
    kind = _kind("event_type")
    per_order = events.groupBy("order_id").agg(
        F.min(F.when(kind == "create", F.col("event_time"))).alias("created_at"),
        F.min_by(F.col("user_id"), F.when(kind == "create", F.struct("event_time", "event_id")))
        .alias("user_id"),
        F.min(F.when(kind == "pay", F.col("event_time"))).alias("paid_at"))
    limit = F.col("created_at") + F.expr(f"INTERVAL {duration_micros(timeout)} MICROSECONDS")
    paid = F.col("paid_at").isNotNull() & (F.col("paid_at") <= limit)
    return (per_order.where(F.col("created_at").isNotNull())
            .select("order_id", "user_id", "created_at", "paid_at",
                    F.when(paid, "paid").otherwise("timeout").alias("status")))


def order_timeouts(spark: SparkSession, data_dir: str, timeout: str = "15 minutes") -> DataFrame:
    use_utc(spark)
    return order_states(load_table(spark, data_dir, "order_log"), timeout)


def reconcile_payments(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Full outer match of payments and receipts by tx_id."""
    pays = (orders.where((_kind("event_type") == "pay") & F.col("tx_id").isNotNull())
            .groupBy("tx_id").agg(F.min("order_id").alias("order_id"),
                                  F.min("event_time").alias("paid_at")))
    recs = receipts.groupBy("tx_id").agg(
        F.min("event_time").alias("receipt_at"),
        F.min_by(F.col("pay_channel"), F.struct("event_time", "receipt_id")).alias("pay_channel"))
    joined = pays.join(recs, "tx_id", "full_outer")
    status = (F.when(F.col("paid_at").isNotNull() & F.col("receipt_at").isNotNull(), "matched")
              .when(F.col("paid_at").isNotNull(), "no_receipt").otherwise("no_payment"))
    return joined.select("tx_id", "order_id", "paid_at", "receipt_at", "pay_channel",
                         status.alias("status"))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return reconcile_payments(load_table(spark, data_dir, "order_log"),
                              load_table(spark, data_dir, "pay_receipts"))


def brushing_suspects(spark: SparkSession, data_dir: str, min_paid_orders: int = 2,
                      fast_payment: str = "30 seconds", max_views_per_order: float = 1.0,
                      timeout: str = "15 minutes") -> DataFrame:
    """Users and days whose paid orders look placed only to inflate sales.

    Brushing shows as several paid orders in a day, paid almost at once after
    creation, by a user who barely browses: per (user, day) the job counts
    created and paid orders, payments within ``fast_payment`` of creation, and
    the user's page views and purchases from the behaviour log. A (user, day)
    is reported when it has at least ``min_paid_orders`` paid orders and
    either most are fast payments or there are at most
    ``max_views_per_order`` page views per paid order. Output: user_id, day,
    orders, paid_orders, fast_payments, page_views, purchases, reason.
    """
    use_utc(spark)
    states = order_states(load_table(spark, data_dir, "order_log"), timeout)
    fast = (F.col("paid_at").isNotNull() &
            (micros(F.col("paid_at")) - micros(F.col("created_at")) <= duration_micros(fast_payment)))
    orders = (states.withColumn("day", utc_day(F.col("created_at")))
              .groupBy("user_id", "day").agg(
                  F.count(F.lit(1)).alias("orders"),
                  F.count(F.when(F.col("status") == "paid", 1)).alias("paid_orders"),
                  F.count(F.when(fast, 1)).alias("fast_payments")))
    activity = (behavior_records(behavior_log(spark, data_dir),
                                 columns=["user_id", "behavior", "ts"])
                .withColumn("day", utc_day(F.col("ts")))
                .groupBy("user_id", "day").agg(
                    F.count(F.when(F.col("behavior") == "pv", 1)).alias("page_views"),
                    F.count(F.when(F.col("behavior") == "buy", 1)).alias("purchases")))
    joined = (orders.where(F.col("paid_orders") >= min_paid_orders)
              .join(activity, ["user_id", "day"], "left")
              .fillna(0, ["page_views", "purchases"]))
    mostly_fast = F.col("fast_payments") * 2 > F.col("paid_orders")
    no_browsing = F.col("page_views") <= F.col("paid_orders") * F.lit(max_views_per_order)
    reason = F.concat_ws(",", F.when(mostly_fast, F.lit("fast_payments")),
                         F.when(no_browsing, F.lit("no_browsing")))
    return (joined.where(mostly_fast | no_browsing)
            .select("user_id", "day", "orders", "paid_orders", "fast_payments",
                    "page_views", "purchases", reason.alias("reason")))


def kept_in_arrival_order(events: DataFrame, order_col: str, time_col: str,
                          disorder: str) -> DataFrame:
    """Events not ignored by the disorder rule: an event is ignored when an
    earlier-arriving event (smaller ``order_col``) is more than ``disorder``
    newer than it."""
    from clickscope.operators.ordering import prior_max

    scanned = prior_max(events, order_col, time_col, "_prior")
    late = (micros(F.col("_prior")) - micros(F.col(time_col))) > duration_micros(disorder)
    return scanned.where(F.col("_prior").isNull() | ~late).drop("_prior")


def login_alerts_batch(spark: SparkSession, data_dir: str, disorder: str = "5 seconds",
                       max_gap: str = "2 seconds") -> DataFrame:
    """The final alerts of the login stream, computed over the whole table."""
    use_utc(spark)
    logins = load_table(spark, data_dir, "login_log")
    kept = kept_in_arrival_order(logins, "login_id", "event_time", disorder)
    return quick_failure_pairs(login_attempts(kept), max_gap)


def order_alerts_batch(spark: SparkSession, data_dir: str, disorder: str = "5 seconds",
                       timeout: str = "15 minutes") -> DataFrame:
    """The final alerts of the order-timeout stream over the whole table."""
    use_utc(spark)
    orders = load_table(spark, data_dir, "order_log")
    newest = orders.agg(F.max(micros(F.col("event_time")))).first()[0]
    kept = kept_in_arrival_order(orders, "event_id", "event_time", disorder)
    states = order_states(kept, timeout)
    due = (micros(F.col("created_at")) + duration_micros(timeout) + duration_micros(disorder)
           <= F.lit(newest))
    return (states.where((F.col("status") == "timeout") & due)
            .select("order_id", "user_id", "created_at"))

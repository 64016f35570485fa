"""Queries without an exact SQL statement: sketch error bounds, a brute-force
check of brushing suspects, and held-out accuracy of recommendations."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from clickscope.plans import behavior, monitoring


def test_sketch_estimates_within_five_percent(spark, dataset):
    exact = {r.window_end: r.uv_count for r in behavior.hourly_traffic_summary(spark, dataset).collect()}
    approx = {r.window_end: r.uv_estimate for r in behavior.sketch_visitors_hourly(spark, dataset).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_daily_pages_lie_within_their_error(spark, dataset):
    from clickscope.plans import access

    rows = access.ingest(spark, dataset).groupBy(F.to_date("ts").alias("day"), "url").count().collect()
    exact: dict = {}
    for r in rows:
        exact.setdefault(r.day, {})[r.url] = r["count"]
    got: dict = {}
    for r in access.top_pages_daily(spark, dataset).collect():
        got.setdefault(r.day, []).append(r)
    assert got.keys() == exact.keys()
    for day, urls in exact.items():
        board, error = sorted(got[day], key=lambda r: r.rank), max(1, 0.0002 * sum(urls.values()))
        last = sorted(urls.values(), reverse=True)[:20][-1] if len(urls) >= 20 else 0
        assert [r.rank for r in board] == list(range(1, min(20, len(urls)) + 1)) and len({r.url for r in board}) == len(board)
        assert all(abs(r.request_estimate - urls[r.url]) <= error and urls[r.url] >= last - 2 * error for r in board)
        assert {u for u, n in urls.items() if n > last + 2 * error} <= {r.url for r in board}


def test_frequent_values_survive_a_flood_of_unique_ones(spark):
    from clickscope.operators.frequent import frequent_values, value_summaries

    rows = spark.range(60_000).selectExpr(
        "id % 6 AS hour", "CASE WHEN id % 10 = 0 THEN concat('/hot/', id % 3) WHEN id = 7 THEN null ELSE concat('/scan/', id) END AS url")
    exact = {r.url: r.n for r in rows.where("url like '/hot/%'").groupBy("url").agg(F.count("*").alias("n")).collect()}
    days = value_summaries(rows, "hour", "url", tracked=384).select(F.lit(1).alias("day"), "summary")
    got = {r.url: r.n for r in frequent_values(days, "day", "url", 3, "n", tracked=384).collect()}
    error = 60_000 * 3.5 / 512
    assert got.keys() == exact.keys() and all(abs(got[u] - exact[u]) <= error for u in exact)


def test_daily_sketch_rollup_within_five_percent(spark, dataset):
    views = behavior.page_views(behavior.behavior_log(spark, dataset), ["user_id", "ts"])
    exact = {r.day: r.n for r in views.groupBy(F.to_date("ts").alias("day"))
             .agg(F.countDistinct("user_id").alias("n")).collect()}
    approx = {r.day: r.uv_estimate for r in behavior.daily_visitors_via_hourly_sketches(spark, dataset).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def _brushing_by_hand(orders: pd.DataFrame, events: pd.DataFrame) -> set:
    orders = orders.assign(kind=orders.event_type.str.strip().str.lower())
    flagged = set()
    for order_id, rows in orders.groupby("order_id"):
        creates = rows[rows.kind == "create"].sort_values(["event_time", "event_id"])
        if creates.empty:
            continue
        created = creates.event_time.iloc[0]
        pays = rows[rows.kind == "pay"].event_time
        paid = pays.min() if len(pays) else None
        orders.loc[rows.index, "_created"] = created
        orders.loc[rows.index, "_user"] = creates.user_id.iloc[0]
        orders.loc[rows.index, "_paid"] = paid
    per = orders.dropna(subset=["_created"]).drop_duplicates("order_id")
    per = per.assign(day=per._created.dt.date,
                     in_time=per._paid.notna() & (per._paid <= per._created + pd.Timedelta(minutes=15)),
                     fast=per._paid.notna() & (per._paid - per._created <= pd.Timedelta(seconds=30)))
    for (user, day), g in per.groupby(["_user", "day"]):
        paid = int(g.in_time.sum())
        if paid < 2:
            continue
        views = int(((events.user_id == user) & (events.day == day) & (events.behavior == "pv")).sum())
        if g.fast.sum() * 2 > paid or views <= paid:
            flagged.add((int(user), day))
    return flagged


def test_brushing_suspects_match_brute_force(spark, tmp_path):
    # Made-up orders: user 1 pays three orders within seconds and never browses;
    # user 2 pays two orders slowly but browses a lot; user 3 has one order.
    t = dt.datetime(2024, 3, 4, 10, 0, 0)
    s = dt.timedelta(seconds=1)
    orders = [(1, 11, 1, "create", None, t), (2, 11, 1, "pay", "a", t + 5 * s),
              (3, 12, 1, "create", None, t + 60 * s), (4, 12, 1, " PAY", "b", t + 70 * s),
              (5, 13, 1, "create", None, t + 120 * s), (6, 13, 1, "pay", "c", t + 125 * s),
              (7, 21, 2, "create", None, t), (8, 21, 2, "pay", "d", t + 600 * s),
              (9, 22, 2, "create", None, t + 60 * s), (10, 22, 2, "pay", "e", t + 700 * s),
              (11, 31, 3, "create", None, t), (12, 31, 3, "pay", "f", t + 2 * s)]
    spark.createDataFrame(orders, "event_id bigint, order_id bigint, user_id bigint, event_type string, "
                                  "tx_id string, event_time timestamp") \
        .write.mode("overwrite").parquet(f"{tmp_path}/order_log.parquet")
    secs = int(t.replace(tzinfo=dt.timezone.utc).timestamp())
    lines = [f"2,{100 + i},7,pv,{secs + i}" for i in range(10)] + [f"1,100,7,buy,{secs}"]
    spark.createDataFrame([(i, 0, i, t, v) for i, v in enumerate(lines)],
                          "msg_id bigint, topic_partition int, msg_offset bigint, received_at timestamp, value string") \
        .write.mode("overwrite").parquet(f"{tmp_path}/behavior_log.parquet")
    got = {(r.user_id, r.day) for r in monitoring.brushing_suspects(spark, str(tmp_path)).collect()}
    events = pd.DataFrame([(int(v.split(",")[0]), v.split(",")[3], t.date()) for v in lines],
                          columns=["user_id", "behavior", "day"])
    expected = _brushing_by_hand(pd.DataFrame(orders, columns=["event_id", "order_id", "user_id",
                                                               "event_type", "tx_id", "event_time"]), events)
    assert got == expected == {(1, t.date())}

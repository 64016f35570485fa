"""Repeated loads, visit limits and attack groups on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clickscope.operators.ingest import BEHAVIOR_COLUMNS, parse_behavior
from clickscope.plans import journeys, loads, monitoring, sales

START = dt.datetime(2024, 3, 4, 10, 0, 0)
MINUTE = dt.timedelta(minutes=1)


def test_repeated_load_adds_only_new_records(spark, tmp_path):
    lines = [(1, "5,6,7,pv,1709546400"), (1, "5,6,7,pv,1709546400"), (2, "5;6;7"), (3, "5,6,7,buy,1709632800"), (4, None)]
    table = str(tmp_path / "log")

    def load(rows):
        raw = spark.createDataFrame(rows, "msg_id bigint, value string").withColumn("received_at", F.lit(START))
        loads.load_by_day(parse_behavior(raw), BEHAVIOR_COLUMNS, "value", table)
        return sorted((r.msg_id, r.accepted == "true", str(r.day), r.behavior, r.raw) for r in spark.read.parquet(table).collect())

    first = load(lines)
    assert first == [(1, True, "2024-03-04", "pv", None), (2, False, "None", None, "5;6;7"),
                     (3, True, "2024-03-05", "buy", None), (4, False, "None", None, None)]
    assert load(lines) == first
    assert load([*lines, (9, "5,6,7,pv,1709546400")]) == [*first, (9, True, "2024-03-04", "pv", None)]


def test_visit_continues_after_exactly_the_gap(spark):
    times = [0, 30, 30, 61, 200]  # minutes: 30 after the first continues, 31 after the second does not
    rows = [(1, i % 2, "buy" if t == 61 else "pv", START + t * MINUTE) for i, t in enumerate(times)]
    found = journeys.sessions(spark.createDataFrame(rows, "user_id bigint, item_id bigint, behavior string, ts timestamp"))
    got = sorted((r.session_start, r.session_end, r.record_count, r.distinct_items, r.buy_count) for r in found.collect())
    assert got == [(START, START + 30 * MINUTE, 3, 2, 0), (START + 61 * MINUTE, START + 61 * MINUTE, 1, 1, 1),
                   (START + 200 * MINUTE, START + 200 * MINUTE, 1, 1, 0)]


def test_last_click_within_a_day_both_ends_included(spark):
    day = 24 * 60
    orders = [(1, 7, START), (2, 7, START + day * MINUTE), (3, 7, START + (day + 1) * MINUTE), (4, 8, START)]
    clicks = [(1, 7, 50, START), (2, 7, 51, START), (3, 8, 52, START + MINUTE)]
    found = sales.last_clicks(spark.createDataFrame(orders, "order_id bigint, user_id bigint, created_at timestamp"),
                              spark.createDataFrame(clicks, "click_id bigint, user_id bigint, ad_id bigint, event_time timestamp"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 51), (2, 51)]


def test_attack_groups_follow_chains_of_addresses(spark, tmp_path):
    pairs = [(3, "a"), (4, "a"), (4, "b"), (9, "b"), (5, "c")]
    fails = [(user, ip, " FAIL") for user, ip in pairs for _ in range(2)] + [(6, "a", "fail"), (7, "a", None), (7, "a", None)]
    rows = [(i, *row, START) for i, row in enumerate(fails)]
    (spark.createDataFrame(rows, "login_id bigint, user_id bigint, ip string, status string, event_time timestamp")
     .write.parquet(f"{tmp_path}/login_log.parquet"))
    found = sorted(tuple(r) for r in monitoring.login_attack_groups(spark, str(tmp_path)).collect())
    assert found == [(3, 3, 3, 2), (4, 3, 3, 2), (5, 5, 1, 1), (9, 3, 3, 2)]

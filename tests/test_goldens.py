"""Small hand-built inputs with known answers: window edges, ties, hash
collisions, malformed lines, tokenising and the lateness rules."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from clickscope.functions.hashing import visitor_offset
from clickscope.functions.text import space_tokens
from clickscope.operators.ingest import (behavior_quarantine, behavior_records, member_records,
                                         parse_access)
from clickscope.plans import access, behavior

T0 = 1704067200  # 2024-01-01 00:00:00 UTC

# (user, item, behaviour, seconds after T0) in arrival order; msg_id is the position.
EVENTS = [(1, 10, "pv", 0), (2, 10, "pv", 60), (1, 20, "pv", 120), (3, 30, "buy", 180),
          (10, 30, "pv", 240), (1, 40, "pv", 299), (2, 40, "pv", 300), (3, 40, "pv", 3599),
          (1, 10, "pv", 3600)]


def behavior_table(spark, folder, values):
    rows = [Row(msg_id=i, topic_partition=0, msg_offset=i,
                received_at=dt.datetime(2024, 1, 1), value=v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, "msg_id bigint, topic_partition int, msg_offset bigint, "
                                "received_at timestamp, value string") \
        .write.mode("overwrite").parquet(f"{folder}/behavior_log.parquet")
    return folder


def event_lines(events):
    return [f"{u},{i},7,{b},{T0 + s}" for u, i, b, s in events]


def ts(seconds):
    return dt.datetime.fromtimestamp(T0 + seconds, dt.timezone.utc).replace(tzinfo=None)


def test_hot_items_window_edges_and_ties(spark, tmp_path):
    folder = behavior_table(spark, str(tmp_path), event_lines(EVENTS))
    rows = behavior.hot_items(spark, folder).collect()
    assert len(rows) == 59
    assert len({r.window_end for r in rows}) == 24
    boards = {}
    for r in rows:
        boards.setdefault(r.window_end, []).append((r.rank, r.item_id, r.view_count))
    assert sorted(boards[ts(300)]) == [(1, 10, 2), (2, 20, 1), (3, 30, 1)]
    assert sorted(boards[ts(600)]) == [(1, 10, 2), (2, 40, 2), (3, 20, 1)]
    assert sorted(boards[ts(3600)]) == [(1, 40, 3), (2, 10, 2), (3, 20, 1)]
    assert sorted(boards[ts(3900)]) == [(1, 40, 2), (2, 10, 1)]
    assert sorted(boards[ts(7200)]) == [(1, 10, 1)]


def test_hourly_visitors_and_bitmap_collision(spark, tmp_path):
    folder = behavior_table(spark, str(tmp_path), event_lines(EVENTS))
    summary = {r.window_end: r for r in behavior.hourly_traffic_summary(spark, folder, bits=4).collect()}
    first, second = summary[ts(3600)], summary[ts(7200)]
    assert (first.pv_count, first.uv_count, first.bitmap_uv_count) == (7, 4, 3)
    assert (second.pv_count, second.uv_count, second.bitmap_uv_count) == (1, 1, 1)
    running = [r.uv_count for r in behavior.running_visitors(spark, folder).orderBy("msg_id").collect()]
    assert running == [1, 2, 2, 3, 3, 3, 4, 1]


def test_zero_disorder_rule_drops_views_behind_time(spark, tmp_path):
    # A view of hour 0 arriving after a record of hour 1 is dropped from hour 0.
    events = [(1, 10, "pv", 10), (2, 10, "buy", 3700), (3, 10, "pv", 20), (4, 10, "pv", 3710)]
    folder = behavior_table(spark, str(tmp_path), event_lines(events))
    pv = {r.window_end: r.pv_count for r in behavior.page_views_hourly(spark, folder).collect()}
    assert pv == {ts(3600): 1, ts(7200): 1}
    dropped = {r.window_end: (r.all_views, r.dropped_views)
               for r in behavior.dropped_late_views(spark, folder).collect()}
    assert dropped == {ts(3600): (2, 1), ts(7200): (1, 0)}


@pytest.mark.parametrize("user,offset", [(0, 48), (42, 3222), (543462, 398203944),
                                         (9223372036854775807, 206843804), (-1, 2794)])
def test_visitor_offsets(spark, user, offset):
    got = spark.range(1).select(visitor_offset(F.lit(user).cast("bigint")).alias("o")).first().o
    assert got == offset


def test_behavior_ingest_edge_cases(spark, tmp_path):
    values = [" 1 ,\t10, 7 , pv\t,1704067200 ",      # padded: accepted and trimmed
              "1,10,7,pv,1704067200,extra",         # extra field ignored
              "1,10,7,PV,1704067200",               # parsed, not a page view
              "1,10,7,pv", "x,10,7,pv,1", "user_id,item_id,category_id,behavior,timestamp",
              "", None, "1;10;7;pv;1704067200", "1,10,7,pv,1704067200.5",
              "99999999999999999999,10,7,pv,1",    # user id overflows BIGINT
              "1,10,7,pv,1704067200"]               # a later copy of an id is a different record
    folder = behavior_table(spark, str(tmp_path), values)
    raw = spark.read.parquet(f"{folder}/behavior_log.parquet")
    good = {r.msg_id: r for r in behavior_records(raw).collect()}
    assert sorted(good) == [0, 1, 2, 11]
    assert good[0].behavior == "pv" and good[0].user_id == 1 and good[0].category_id == 7
    assert good[2].behavior == "PV"
    assert good[0].ts == ts(0)
    bad = sorted(r.msg_id for r in behavior_quarantine(raw).collect())
    assert bad == [3, 4, 5, 6, 7, 8, 9, 10]


def test_redelivered_copies_count_once(spark, tmp_path):
    line = event_lines([(1, 10, "pv", 0)])[0]
    rows = [Row(msg_id=5, topic_partition=0, msg_offset=5, received_at=dt.datetime(2024, 1, 1), value=line)] * 2
    spark.createDataFrame(rows).write.mode("overwrite").parquet(f"{tmp_path}/behavior_log.parquet")
    assert [r.pv_count for r in behavior.page_views_hourly(spark, str(tmp_path)).collect()] == [1]


def test_access_log_time_parsing(spark):
    lines = ["192.0.2.1 - - 1/1/2024:0:00:03 +0000 GET /home",
             "192.0.2.1 - - 01/Jan/2024:00:00:03 +0000 GET /home",
             "192.0.2.1 - - 32/01/2024:00:00:03 +0000 GET /home",
             "192.0.2.1 - - 31/02/2024:00:00:03 +0000 GET /home",
             "192.0.2.1 7 - 01/01/2024:00:00:03",
             "192.0.2.1 -  - 01/01/2024:00:00:03 +0000 GET /home",
             "192.0.2.1 7 - 01/01/2024:00:00:03 +0000 get /Cart?x=1 trailing",
             "192.0.2.1  - 01/01/2024:00:00:03 +0000 GET /home"]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "log_id bigint, line string")
    parsed = {r.log_id: r for r in parse_access(df).collect()}
    assert parsed[0].accepted and parsed[0].ts == dt.datetime(2024, 1, 1, 0, 0, 3)
    assert [parsed[i].accepted for i in range(1, 6)] == [False] * 5
    assert parsed[6].accepted and parsed[6].method == "get" and parsed[6].url == "/Cart?x=1"
    # Two spaces make an empty token; here the time still lands on token 4.
    assert parsed[7].accepted and parsed[7].user_id == "" and parsed[7].url == "/home"


@pytest.mark.parametrize("line,tokens", [("a  b ", ["a", "", "b"]), ("   ", []), ("", []),
                                         (" a", ["", "a"]), ("a\tb c", ["a\tb", "c"])])
def test_tokenising(spark, line, tokens):
    got = spark.range(1).select(space_tokens(F.lit(line)).alias("t")).first().t
    assert got == tokens


def test_member_lines(spark):
    lines = ["7,Anna Müller,31", " 8 , Bo ,  40 ", "9,,22", "10,Cy,n/a", "11,Di,31.0",
             "id,name,age", "", "12;Ed;30", "13,Fy", "14,Gu,-5,extra"]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id bigint, line string")
    got = {r.line_id: (r.id, r.name, r.age) for r in member_records(df).collect()}
    assert got == {0: (7, "Anna Müller", 31), 1: (8, " Bo ", 40), 2: (9, "", 22),
                   9: (14, "Gu", -5)}


def test_hot_pages_lateness(spark, tmp_path):
    # Rows in log_id order; the third row is 70 s behind the newest earlier row,
    # so it misses the windows that ended more than 61 s before that time.
    def line(sec):
        t = dt.datetime.fromtimestamp(T0 + sec, dt.timezone.utc)
        return f"192.0.2.1 - - {t:%d/%m/%Y:%H:%M:%S} +0000 GET /a"
    rows = [(1, "web-1", line(0)), (2, "web-1", line(100)), (3, "web-1", line(30))]
    spark.createDataFrame(rows, "log_id bigint, server string, line string") \
        .write.mode("overwrite").parquet(f"{tmp_path}/access_log.parquet")
    classes = {r.log_id: (r.on_time_windows, r.late_windows, r.dropped_windows)
               for r in access.late_row_classification(spark, str(tmp_path)).collect()}
    # Row 3 (t=30) lies in the windows ending at 35..630; m = 100. On time if
    # end > 99 (100..630: 107), late if 39 < end <= 99 (40..95: 12), dropped if
    # end <= 39 (35: 1).
    assert classes[1] == (120, 0, 0)
    assert classes[3] == (107, 12, 1)


def test_previous_row_across_buckets_matches_shift(spark):
    import random

    from clickscope.operators.ordering import previous_row

    rng = random.Random(3)
    t = dt.datetime(2024, 3, 4)
    rows = [(i, rng.choice([1, 2, 3]), t + dt.timedelta(milliseconds=rng.randrange(20_000)))
            for i in range(300)]
    df = spark.createDataFrame(rows, "login_id bigint, user_id bigint, event_time timestamp")
    got = {r.login_id: r.prev_login_id
           for r in previous_row(df, ["user_id"], "event_time", "login_id", ["login_id"],
                                 bucket="1 second").collect()}
    frame = pd.DataFrame(rows, columns=["login_id", "user_id", "event_time"]).sort_values(
        ["user_id", "event_time", "login_id"])
    frame["prev"] = frame.groupby("user_id").login_id.shift()
    expected = {r.login_id: (None if pd.isna(r.prev) else int(r.prev)) for r in frame.itertuples()}
    assert got == expected


def test_prior_max_across_blocks_matches_running_max(spark):
    from clickscope.operators.ordering import prior_max

    rows = [(i, (i * 7919) % 1000) for i in range(500)] + [(10, 999)]  # id 10 appears twice
    df = spark.createDataFrame(rows, "id bigint, v bigint")
    got = {(r.id, r.v): r.m for r in prior_max(df, "id", "v", "m", block=16).collect()}
    for (i, v), m in got.items():
        earlier = [w for j, w in rows if j < i]
        assert m == (max(earlier) if earlier else None)


def test_block_carry_two_levels(spark):
    from clickscope.operators.ordering import block_carry

    maxima = [(b, (b * 37) % 101) for b in range(0, 60, 2)]  # blocks with gaps
    totals = spark.createDataFrame(maxima, "blk bigint, top bigint")
    got = {r.blk: r.carry for r in block_carry(totals, "blk", "top", "carry", fanout=4).collect()}
    for b, _ in maxima:
        earlier = [m for c, m in maxima if c < b]
        assert got[b] == (max(earlier) if earlier else None)


def test_running_sum_across_blocks(spark):
    from clickscope.operators.ordering import running_sum

    rows = [(g, i, (i % 3) + 1) for g in ("a", "b") for i in range(0, 200, 3)]
    df = spark.createDataFrame(rows, "g string, id bigint, v bigint")
    got = {(r.g, r.id): r.total for r in running_sum(df, ["g"], "id", "v", "total", block=8).collect()}
    for g, i, _ in rows:
        assert got[(g, i)] == sum(v for h, j, v in rows if h == g and j <= i)


def test_utc_helpers_ignore_the_session_zone(spark):
    from clickscope.functions.timecols import bucket_end, utc_day, utc_text

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 2024-03-04 02:30:00 UTC is still 2024-03-03 in New York.
        row = spark.range(1).select(
            F.timestamp_seconds(F.lit(1709519400)).alias("t")).select(
            utc_day(F.col("t")).alias("day"), utc_text(F.col("t"), "yyyy-MM-dd HH:mm:ss").alias("text"),
            F.unix_seconds(bucket_end(F.col("t"), "1 hour")).alias("end")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.day == dt.date(2024, 3, 4)
    assert row.text == "2024-03-04 02:30:00"
    assert row.end == 1709521200


def test_hourly_bitmaps_merge_into_days(spark):
    from clickscope.functions.hashing import visitor_offset
    from clickscope.operators import visitors

    views = spark.range(9000).selectExpr("id % 5 AS window_end", "id % 5 DIV 3 AS day", "(id * 7919) % 2500 AS user_id")
    bits = 1 << 17
    expect = lambda col: {r[0]: r[1] for r in views.groupBy(col).agg(
        F.countDistinct(visitor_offset(F.col("user_id"), bits))).collect()}
    hours = visitors.visitor_bitmaps(views, bits=bits)
    assert hours.groupBy("window_end").count().agg(F.max("count")).first()[0] <= bits / 32768
    assert {r.window_end: r.uv_count for r in visitors.bitmap_counts(hours).collect()} == expect("window_end")
    days = hours.withColumn("day", F.floor(F.col("window_end") / 3))
    assert {r.day: r.uv_count for r in visitors.bitmap_counts(days, "day").collect()} == expect("day")

"""Streaming jobs on small made-up message files: redeliveries, late records
and restarts give the same final result as the batch definitions."""

from __future__ import annotations

import datetime as dt

from clickscope.plans import behavior
from clickscope.sources.tables import SCHEMAS
from clickscope.streaming import ingest

T0 = 1704067200  # 2024-01-01 00:00:00 UTC

# Made-up behaviour messages in arrival order: (msg_id, user, item, behaviour, seconds after T0).
FILES = [
    [(0, 1, 10, "pv", 0), (1, 2, 10, "pv", 60), (2, 1, 20, "pv", 120)],
    [(3, 3, 30, "buy", 3700), (4, 10, 30, "pv", 240),       # late for the first hour
     (1, 2, 10, "pv", 60)],                                  # a redelivered copy
    [(5, 1, 40, "pv", 3650), (6, 2, 40, "bad line", None), (7, 3, 40, "pv", 7300)],
]


def write_file(spark, folder, rows):
    values = [(m, 0, m, dt.datetime(2024, 1, 1),
               f"{u},{i},7,{b},{T0 + s}" if s is not None else b) for m, u, i, b, s in rows]
    spark.createDataFrame(values, SCHEMAS["behavior_log"]).coalesce(1) \
        .write.mode("append").parquet(folder)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_only_touched_id_ranges_are_read(spark, tmp_path):
    import os

    from clickscope.streaming.known import KnownIds

    known = KnownIds(str(tmp_path / "ids"), "id", width=10)
    frame = lambda ids: spark.createDataFrame([(i,) for i in ids], "id bigint")
    new = lambda ids, batch: sorted(r.id for r in known.unseen(frame(ids), batch).collect())
    assert new([1, 1, 25], 0) == [1, 25]
    known.add(frame([1, 25]), 0)
    known.add(frame([2, 11, -3]), 1)
    assert new([1, 2, 3, -3, 99], 2) == [3, 99]
    assert new([2, 11], 1) == [2, 11]  # the same batch again
    known.add(frame([2, 11, -3]), 1)
    assert new([11, 12], 2) == [12] and new([], 2) == []
    os.rename(tmp_path / "ids" / "id_range=2", tmp_path / "away")
    assert new([1, 12], 2) == [12]


def test_last_login_failures_alert_once(spark, tmp_path):
    from clickscope.streaming import monitors

    schema = "login_id bigint, user_id bigint, ip string, status string, event_time timestamp"
    at = lambda s: dt.datetime(2024, 1, 1, 0, 0, s)
    folder, out, ckpt = (str(tmp_path / x) for x in ("in", "out", "c"))
    for rows in ([(1, 7, "a", "fail", at(1)), (2, 7, "a", "fail", at(2))], [(3, 8, "b", "success", at(40))]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        run(monitors.start_login_alerts(spark.readStream.schema(schema).parquet(folder), out, ckpt))
        assert [(r.first_login_id, r.second_login_id) for r in monitors.login_alerts(spark, out, ckpt).collect()] == [(1, 2)]


def test_board_labels_may_hold_percent_signs(spark):
    from clickscope.operators.ranking import leaderboard_text

    ranked = spark.createDataFrame([(dt.datetime(2024, 1, 1), 1, 5, 2)], "window_end timestamp, rank int, item bigint, n bigint")
    assert "No.1: 100%d=5 views=2" in leaderboard_text(ranked, "item", "n", "100%d").first().board

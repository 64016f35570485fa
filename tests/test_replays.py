"""Streaming jobs fed from stored logs equal the independent SQL and their batch counterparts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickscope.plans import (access, access_sql, behavior_sql, catalog_sql, members_sql, monitoring, replays, search,
                              search_sql)
from tests.oracle import assert_same_rows, duckdb_result

STREAMED = {
    replays.hot_item_boards: behavior_sql.HOT_ITEMS_CLOSED_WINDOWS,
    replays.hot_item_boards_to_end: behavior_sql.HOT_ITEMS_FROM_FILE,
    replays.hot_item_boards_in_database: behavior_sql.HOT_ITEMS_CLOSED_WINDOWS,
    replays.live_visitors: behavior_sql.BITMAP_UNIQUE_VISITORS,
    replays.closed_hour_visitors: behavior_sql.UNIQUE_VISITORS_CLOSED_HOURS,
    replays.behavior_table: behavior_sql.BEHAVIOR_INGEST,
    replays.enriched_behavior: catalog_sql.BEHAVIOR_PRODUCT_ENRICHMENT,
    replays.ingest_counts: behavior_sql.INGEST_COUNTS,
    replays.access_table: access_sql.ACCESS_LOG_INGEST,
    replays.members_in_database: members_sql.MEMBER_RECORDS_TO_TABLE,
    replays.lines_by_minute: search_sql.TIME_BUCKETED_LINE_SINK,
    replays.line_messages: search_sql.LINE_STREAM_TO_TOPIC,
    replays.final_page_boards: access_sql.HOT_PAGES_CLOSED_WINDOWS,
}


@pytest.mark.parametrize("job", STREAMED, ids=lambda job: job.__name__)
def test_replayed_log_matches_sql(spark, sf001, job):
    assert_same_rows(job(spark, sf001), duckdb_result(sf001, STREAMED[job]))


def test_corrections_keep_boards_right_at_every_step(spark, sf0001, tmp_path):
    changes = replays.page_board_corrections(spark, sf0001).collect()
    log, shown = access.access_log(spark, sf0001), {}
    steps = sorted({c.as_of for c in changes})
    assert len(steps) > 1
    for as_of in steps:
        now = [c for c in changes if c.as_of == as_of]
        for c in (c for c in now if c.op == "withdraw"):
            assert shown.pop((c.window_end, c.rank)) == (c.url, c.view_count)
        for c in (c for c in now if c.op == "add"):
            assert shown.setdefault((c.window_end, c.rank), (c.url, c.view_count)) == (c.url, c.view_count)
        part = str(tmp_path / str(as_of))
        log.where(log.log_id <= as_of).write.parquet(f"{part}/access_log.parquet")
        newest = access.ingest(spark, part).agg(F.max("ts")).first()[0]
        due = access.hot_pages(spark, part).where(F.col("window_end") + F.expr("INTERVAL 1 SECOND") <= F.lit(newest))
        assert shown == {(r.window_end, r.rank): (r.url, r.view_count) for r in due.collect()}


def test_alert_streams_equal_batch_definitions(spark, sf001):
    for stream, batch in ((replays.login_alerts, monitoring.login_alerts_batch),
                          (replays.order_alerts, monitoring.order_alerts_batch)):
        expected = batch(spark, sf001)
        assert sorted(map(tuple, stream(spark, sf001).select(expected.columns).collect())) == sorted(map(tuple, expected.collect()))


def test_live_word_counts_add_up(spark, sf001):
    got = replays.word_counts(spark, sf001).groupBy("word").sum("word_count")
    expected = search.words(search.search_lines(spark, sf001)).groupBy("word").count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_newest_page_boards_match_sql(spark, sf001):
    boards = replays.page_board_updates(spark, sf001).persist()
    assert boards.select("revision").distinct().count() > 1
    assert_same_rows(boards.drop("revision"), duckdb_result(sf001, access_sql.HOT_PAGES))

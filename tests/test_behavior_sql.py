"""Behaviour analytics compared with their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from clickscope.plans import behavior as B
from clickscope.plans import behavior_sql as S
from tests.oracle import assert_same_rows, duckdb_result

CASES = [
    (B.ingest, S.BEHAVIOR_INGEST),
    (B.hot_items, S.HOT_ITEMS_FROM_FILE),
    (B.hot_items_all_views, S.HOT_ITEMS_BATCH),
    (B.item_window_counts, S.ITEM_WINDOW_COUNTS),
    (B.hot_items_per_category, S.HOT_ITEMS_PER_CATEGORY),
    (B.page_views_hourly, S.PAGE_VIEWS_HOURLY),
    (B.unique_visitors_hourly, S.UNIQUE_VISITORS_HOURLY),
    (B.bitmap_visitors_hourly, S.BITMAP_UNIQUE_VISITORS),
    (B.running_visitors, S.RUNNING_UNIQUE_VISITORS),
    (B.dropped_late_views, S.DROPPED_LATE_VIEWS),
    (B.hourly_traffic_summary, S.HOURLY_TRAFFIC_SUMMARY),
    (B.visitor_offsets, S.VISITOR_OFFSETS),
    (B.even_offsets, S.EVEN_OFFSET_SAMPLE),
    (B.daily_active_users, S.DAILY_ACTIVE_USERS),
    (B.behavior_mix_hourly, S.BEHAVIOR_MIX_HOURLY),
    (B.user_preference_stats, S.USER_PREFERENCE_STATS),
    (B.user_profile, S.USER_PROFILE),
    (B.conversion_funnel_daily, S.CONVERSION_FUNNEL_DAILY),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, dataset, job, sql):
    assert_same_rows(job(spark, dataset), duckdb_result(dataset, sql))

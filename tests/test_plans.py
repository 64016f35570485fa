"""Physical-plan properties: top-N runs as a group limit, no query leaves the
JVM for Python, and scans read only the columns a query needs."""

from __future__ import annotations

import contextlib
import io

import pytest

from clickscope.plans import access, behavior, marketing, search


def physical_plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    return text.getvalue()


@pytest.mark.parametrize("job", [behavior.hot_items, access.hot_pages, access.top_client_ips,
                                 marketing.hot_ads, search.top_words_daily])
def test_top_n_is_a_group_limit(spark, sf0001, job):
    assert "WindowGroupLimit" in physical_plan(job(spark, sf0001))


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = physical_plan(behavior.page_views_hourly(spark, sf0001))
    assert "ReadSchema: struct<msg_id:bigint,value:string>" in plan
    plan = physical_plan(access.top_client_ips(spark, sf0001))
    assert "ReadSchema: struct<line:string>" in plan

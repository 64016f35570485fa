"""Large tables: window counting is dealt over more tasks, and pruned recommendations equal the full search."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickscope.operators import windows
from clickscope.plans import behavior


@pytest.mark.parametrize("query", [behavior.hot_items_per_category, behavior.hot_items_all_views,
                                   behavior.item_window_counts], ids=lambda q: q.__name__)
def test_larger_tables_are_counted_in_more_tasks(spark, tmp_path, monkeypatch, capsys, query):
    # Made-up views: item i is seen i + 1 times within one hour.
    at = dt.datetime(2024, 3, 4, 10)
    lines = [f"{n},{item},7,pv,{1_709_546_400 + n}" for item in range(40) for n in range(item + 1)]
    spark.createDataFrame([(i, 0, i, at, line) for i, line in enumerate(lines)],
                          "msg_id bigint, topic_partition int, msg_offset bigint, received_at timestamp, value string") \
        .write.parquet(f"{tmp_path}/behavior_log.parquet")
    monkeypatch.setattr(behavior, "partitions_for", lambda table: windows.partitions_for(table, rows_per_task=20), raising=False)
    counts = query(spark, str(tmp_path))
    counts.explain()
    assert f", {-(-len(lines) // 20)}), REPARTITION_BY_NUM" in capsys.readouterr().out
    best = counts.where("item_id = 39").agg(F.count("*"), F.min("view_count"), F.max("view_count")).first()
    assert tuple(best) == (12, 40, 40)

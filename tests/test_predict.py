"""Purchase scores against what users did on the following day."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from clickscope.plans import behavior, predict
from clickscope.sinks.files import write_text_counted


def area_under_curve(score: pd.Series, bought: pd.Series) -> float:
    ranks = score.rank()
    n = int(bought.sum())
    return (ranks[bought].sum() - n * (n + 1) / 2) / (n * (len(bought) - n))


def test_scores_rank_and_count_buyers(spark, sf001):
    data = os.path.join(os.path.dirname(sf001), "sf0.1")
    records = behavior.behavior_records(behavior.behavior_log(spark, data), columns=["user_id", "behavior", "ts"])
    cut, end = F.lit(predict.DEFAULT_CUT), F.lit(predict.DEFAULT_CUT + dt.timedelta(days=1))
    seen = records.groupBy("user_id").agg(
        F.count_if(F.col("ts") < cut).alias("before"),
        (F.count_if((F.col("ts") >= cut) & (F.col("ts") < end) & (F.col("behavior") == "buy")) > 0).alias("bought"))
    users = seen.where("before > 0").join(predict.purchase_prediction(spark, data), "user_id", "full").toPandas()
    assert users.notna().all(axis=None) and users.score.between(0, 1).all()
    bought = users.bought.astype(bool)
    assert bought.sum() >= 500
    assert area_under_curve(users.score, bought) >= area_under_curve(users.before, bought) - 0.02
    assert abs(users.score.mean() / bought.mean() - 1) <= 0.25


def test_later_records_and_missing_history(spark):
    at = lambda day, hour=12: dt.datetime(2024, 1, day, hour)
    rows = [(u, "buy" if (u + d) % 3 == 0 else "pv", at(d)) for u in range(30) for d in range(1, 8)]
    frame = lambda rows: spark.createDataFrame(rows, "user_id bigint, behavior string, ts timestamp")
    scores = lambda rows, cut: {r.user_id: r.score for r in predict.purchase_scores(frame(rows), cut).collect()}
    first = scores(rows, at(8, 0))
    again = scores([*rows, (1, "buy", at(8, 0)), (99, "buy", at(9))], at(8, 0))
    assert first.keys() == again.keys() == set(range(30))
    assert all(abs(first[u] - again[u]) < 1e-6 for u in first)
    assert scores([(1, "pv", at(1))], at(2, 0)) == {1: 0.0} and scores([], at(2)) == {}


def test_scores_after_a_counted_write(spark, scratch):
    assert write_text_counted(spark.createDataFrame([("a",)], "value string"), f"{scratch}/lines", 1) == 1
    rows = [(u, "buy" if u % 2 and d > 1 else "pv", dt.datetime(2024, 1, d, 12)) for u in range(10) for d in range(1, 4)]
    scores = predict.purchase_scores(spark.createDataFrame(rows, "user_id bigint, behavior string, ts timestamp"),
                                     dt.datetime(2024, 1, 4))
    assert {r.user_id for r in scores.collect() if r.score > 0.5} == {1, 3, 5, 7, 9}

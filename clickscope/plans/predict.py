"""How likely each user is to buy on the coming day.

A logistic regression learns from the day before the cut-off: its features
describe each user up to 24 hours before the cut-off, and its labels say who
bought in those 24 hours. The same features up to the cut-off then give the
scores. Features look back over fixed spans, so both days are described alike.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators.ingest import behavior_records
from clickscope.plans.behavior import behavior_log
from clickscope.session import scratch_path

BEHAVIORS = ("pv", "fav", "cart", "buy")
#: Days that features look back over.
SPANS = (1, 3, 5)
DEFAULT_CUT = dt.datetime(2024, 3, 10, tzinfo=dt.timezone.utc)


def _day_before(end: F.Column, days: int) -> F.Column:
    return end - F.expr(f"INTERVAL {days} DAYS")


def user_features(records: DataFrame, end: F.Column) -> DataFrame:
    """(user_id, features) of every user with a record before ``end``: how often they did what in each span.

    Counts are taken as logarithms, so that a crawler's do not outweigh all others.
    """
    past = records.where(F.col("ts") < end)
    counts = {f"{behavior}_{days}": (F.col("behavior") == behavior) & (F.col("ts") >= _day_before(end, days))
              for behavior in BEHAVIORS for days in SPANS}
    active = F.count_distinct(F.when(F.col("ts") >= _day_before(end, max(SPANS)), F.unix_date(F.to_date("ts"))))
    users = past.groupBy("user_id").agg(*[F.log1p(F.count_if(rule)).alias(name) for name, rule in counts.items()],
                                        active.cast("double").alias("active_days"))
    return (VectorAssembler(inputCols=[*counts, "active_days"], outputCol="features").transform(users)
            .select("user_id", "features"))


def _without_summary(spark: SparkSession, model: LogisticRegressionModel) -> LogisticRegressionModel:
    """The model saved and loaded again, which leaves out its training summary.

    The summary holds the session, which cannot be sent to tasks once a job has observed a metric.
    """
    path = scratch_path(spark, "purchase-model")
    model.save(path)
    return LogisticRegressionModel.load(path)


def purchase_scores(records: DataFrame, cut: dt.datetime) -> DataFrame:
    """(user_id, score) for every user in (user_id, behavior, ts) before ``cut``.

    score is the estimated chance of a purchase in the 24 hours from ``cut``. No
    later record is read. Where the day before has no purchase, or nobody was
    seen before it, all scores are the share of that day's users who bought.
    """
    end = F.lit(cut)
    records = records.where(F.col("ts") < end)
    buyers = (records.where((F.col("ts") >= _day_before(end, 1)) & (F.col("behavior") == "buy"))
              .select("user_id").distinct().withColumn("label", F.lit(1.0)))
    learned = (user_features(records, _day_before(end, 1)).join(buyers, "user_id", "left")
               .fillna(0.0, ["label"]).persist())
    try:
        share = learned.agg(F.avg("label")).first()[0]
        scored = user_features(records, end)
        if not share or share == 1:
            return scored.select("user_id", F.lit(float(share or 0)).alias("score"))
        model = LogisticRegression(regParam=1e-3, maxIter=50).fit(learned)
    finally:
        learned.unpersist()
    model = _without_summary(records.sparkSession, model)
    return model.transform(scored).select("user_id", vector_to_array("probability")[1].alias("score"))


def purchase_prediction(spark: SparkSession, data_dir: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Each user's chance to buy in the 24 hours from the cut-off, learned from all records before it."""
    return purchase_scores(behavior_records(behavior_log(spark, data_dir), columns=["user_id", "behavior", "ts"])
                           .select("user_id", "behavior", "ts"), cut)

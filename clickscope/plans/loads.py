"""Load the raw logs into typed tables laid out by day, with malformed input set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.timecols import utc_day
from clickscope.operators.ingest import ACCESS_COLUMNS, BEHAVIOR_COLUMNS, parse_access, parse_behavior
from clickscope.plans.access import access_log
from clickscope.plans.behavior import behavior_log
from clickscope.session import scratch_path
from clickscope.sources.tables import stored_rows


def load_by_day(parsed: DataFrame, columns: list[str], raw_col: str, table: str) -> None:
    """Add the records of a parsed log that ``table`` does not hold yet, from one scan.

    ``parsed`` has ``accepted`` and ``columns``, the record's id first. Accepted
    records go to ``accepted=true/day=<UTC date>``, malformed ones, with id and
    raw text, to ``accepted=false``. A repeated or restarted load adds only what
    is missing. Busy days are written by several tasks, quiet ones by one.
    """
    key, accepted = columns[0], F.col("accepted")

    def where_accepted(value: Column, name: str) -> Column:
        return F.when(accepted, value).alias(name)

    rows = parsed.select(key, *[where_accepted(F.col(c), c) for c in columns[1:]],
                         F.when(~accepted, F.col(raw_col)).alias("raw"), "accepted",
                         where_accepted(utc_day(F.col("ts")), "day")).dropDuplicates([key])
    stored = stored_rows(parsed.sparkSession, table, f"{key} bigint, accepted boolean, day date")
    if stored is not None:
        rows = rows.join(stored.select(key), key, "left_anti")
    rows.hint("rebalance", "day").write.mode("append").partitionBy("accepted", "day").parquet(table)


def load_report(spark: SparkSession, source: str, table: str) -> DataFrame:
    """(source, day, accepted_rows, quarantined_rows) of a loaded table; quarantined rows have no day."""
    stored = spark.read.schema("accepted boolean, day date").parquet(table)
    return (stored.groupBy("day").agg(F.count_if("accepted").alias("accepted_rows"),
                                      F.count_if(~F.col("accepted")).alias("quarantined_rows"))
            .select(F.lit(source).alias("source"), "day", "accepted_rows", "quarantined_rows"))


def daily_log_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load both raw logs under ``target`` (default: a new folder) and report what is stored there."""
    target = target or scratch_path(spark, "daily-logs")
    load_by_day(parse_behavior(behavior_log(spark, data_dir)), BEHAVIOR_COLUMNS, "value", f"{target}/behavior_log")
    load_by_day(parse_access(access_log(spark, data_dir)), ACCESS_COLUMNS, "line", f"{target}/access_log")
    return (load_report(spark, "behavior_log", f"{target}/behavior_log")
            .union(load_report(spark, "access_log", f"{target}/access_log")))

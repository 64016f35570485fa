"""Frequent values from mergeable summaries of bounded size.

A summary holds at most a fixed number of values with their counts. Counts of
values it had to let go are subtracted from the others, so an estimate may be
off, by at most 3.5 / (4/3 * tracked) of the rows summed up. Summaries of hours
merge into those of days without reading the rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.operators.ranking import top_n

#: Values one summary tracks by default: estimates within 0.01 per cent of the rows.
TRACKED = 50_000


def value_summaries(rows: DataFrame, by: str, value: str, tracked: int = TRACKED) -> DataFrame:
    """(by, summary): one mergeable summary of a text column's values per group. Null values are skipped."""
    return (rows.where(F.col(value).isNotNull()).groupBy(by)
            .agg(F.expr(f"approx_top_k_accumulate(`{value}`, {tracked})").alias("summary")))


def frequent_values(summaries: DataFrame, by: str, value: str, n: int, count_col: str, tracked: int = TRACKED) -> DataFrame:
    """(by, rank, value, count): the n most frequent values of each group, from all its summaries.

    Ties go to the smaller value among those estimated highest.
    """
    merged = summaries.groupBy(by).agg(F.expr(f"approx_top_k_combine(summary, {tracked})").alias("summary"))
    # Some more than n, so that ties at the end are settled by value as far as they were found.
    found = merged.select(by, F.explode(F.expr(f"approx_top_k_estimate(summary, {min(tracked, 4 * n)})")).alias("found"))
    found = found.select(by, F.col("found.item").alias(value), F.col("found.count").cast("bigint").alias(count_col))
    return top_n(found, [by], [F.desc(count_col), F.asc(value)], n).select(by, "rank", value, count_col)

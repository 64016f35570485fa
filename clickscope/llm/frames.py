"""Small helpers on DataFrames that several operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def broadcast_within(df: DataFrame, rows: int, limit: int) -> DataFrame:
    """A join side marked for broadcast if its counted rows are within the limit; else as it is."""
    return F.broadcast(df) if rows <= limit else df

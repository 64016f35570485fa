"""Lateness of (row, window) pairs under a watermark with allowed lateness.

With a watermark trailing the newest event by ``disorder`` and windows kept
open ``lateness`` longer, a row is judged against ``m``, the newest event
time among rows that arrived before it. For a window ending at ``end`` the
pair is on time if ``m < end + disorder``, late but counted if
``m < end + disorder + lateness``, and dropped otherwise. A row's sliding
windows are consecutive, so each class is a contiguous run of them and the
three counts follow from integer arithmetic, without expanding windows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickscope.functions.timecols import duration_micros, floor_div, micros


def windows_after(ts: Column, limit: Column, size: str, slide: str) -> Column:
    """How many of the sliding windows holding ``ts`` end strictly after
    ``limit`` (all of them when ``limit`` is null)."""
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    per_row = size_us // slide_us
    pane = floor_div(micros(ts), slide_us)
    first = F.greatest(pane + 1, floor_div(micros(limit), slide_us) + 1)
    n = pane + per_row - first + 1
    clipped = F.least(F.greatest(n, F.lit(0)), F.lit(per_row))
    return F.when(limit.isNull(), F.lit(per_row)).otherwise(clipped).cast("int")


def classify_windows(ts: Column, prior_max: Column, size: str, slide: str,
                     disorder: str, lateness: str) -> tuple[Column, Column, Column]:
    """(on_time, late, dropped) window counts for each row."""
    d_us = duration_micros(disorder)
    total_us = d_us + duration_micros(lateness)
    per_row = duration_micros(size) // duration_micros(slide)
    on_time = windows_after(ts, prior_max - F.expr(f"INTERVAL {d_us} MICROSECONDS"), size, slide)
    counted = windows_after(ts, prior_max - F.expr(f"INTERVAL {total_us} MICROSECONDS"), size, slide)
    return on_time, (counted - on_time).cast("int"), (F.lit(per_row) - counted).cast("int")

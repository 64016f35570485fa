"""Event-time arithmetic on epoch microseconds.

Windows are identified by their exclusive end. Working on whole microseconds
keeps window assignment exact and independent of the session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {"microsecond": 1, "millisecond": 1000, "second": 1_000_000,
          "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def duration_micros(text: str | int) -> int:
    """``"5 minutes"``, ``"1 hour"``, ``"61 seconds"`` (or an int) to microseconds."""
    if isinstance(text, int):
        return text
    match = re.fullmatch(r"\s*(\d+)\s*([a-z]+?)s?\s*", text.lower())
    if not match or match.group(2) not in MICROS:
        raise ValueError(f"unsupported duration: {text!r}")
    return int(match.group(1)) * MICROS[match.group(2)]


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounding towards negative infinity."""
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("bigint")


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def from_micros(us: Column) -> Column:
    return F.timestamp_micros(us)


def bucket_end(ts: Column, size: str | int) -> Column:
    """End of the epoch-aligned tumbling bucket of length ``size`` holding ``ts``."""
    size_us = duration_micros(size)
    return from_micros((floor_div(micros(ts), size_us) + 1) * F.lit(size_us))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of ``ts``, whatever the session zone."""
    return F.date_from_unix_date(floor_div(micros(ts), MICROS["day"]).cast("int"))


def utc_text(ts: Column, pattern: str) -> Column:
    """``ts`` formatted in UTC with a datetime pattern."""
    wall_clock = F.convert_timezone(F.current_timezone(), F.lit("UTC"),
                                    ts.cast("timestamp_ntz"))
    return F.date_format(wall_clock, pattern)

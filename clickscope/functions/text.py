"""Text-field expressions used by the line parsers and tokenisers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character up to U+0020: the set a JVM String.trim removes.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))


def strip_controls(col: Column) -> Column:
    """Trim every character up to U+0020 (spaces, tabs, control characters)
    from both ends, as a JVM ``String.trim`` does."""
    return F.trim(col, F.lit(CONTROL_AND_SPACE))


def space_tokens(line: Column) -> Column:
    """Tokens of a line split at every single space after trailing spaces are
    removed: two adjacent spaces give an empty token, a leading space a leading
    empty token, and an empty or all-space line no token. Tabs stay in words."""
    trimmed = F.regexp_replace(line, " +$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1))

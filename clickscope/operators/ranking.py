"""Top-N per group and the text leaderboards built from it.

``row_number`` over a group with ``rank <= n`` is planned by Catalyst as a
``WindowGroupLimit``: every task keeps only its local top n per group before
the shuffle, so the exchange carries at most n rows per group and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.timecols import utc_text


def top_n(df: DataFrame, group_cols: list[str], order: list[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep ranks 1..n per group by ``order`` (which must be a total order,
    so ties are broken deterministically and reruns agree)."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= n))


def leaderboard_text(ranked: DataFrame, key_col: str, count_col: str,
                     key_label: str, count_label: str = "views", rule_width: int = 40,
                     time_label: str = "Time: ", rank_label: str = "No.") -> DataFrame:
    """One text board per window from ranked rows (window_end, rank, key, count).

    Lines: ``Time: <window_end as yyyy-MM-dd HH:mm:ss.S UTC>``, then per rank
    ``No.<rank>: <key_label>=<key> <count_label>=<count>``, then a rule of
    ``rule_width`` '=' characters; joined by newlines with none at the end.
    A group holds at most n ranked rows, so collecting them is bounded.
    """
    line = F.format_string("%s%d: %s=%s %s=%d", F.lit(rank_label), F.col("rank"), F.lit(key_label),
                           F.col(key_col).cast("string"), F.lit(count_label), F.col(count_col))
    boards = ranked.groupBy("window_end").agg(
        F.sort_array(F.collect_list(F.struct(F.col("rank"), line.alias("text")))).alias("_lines"))
    header = F.concat(F.lit(time_label), utc_text(F.col("window_end"), "yyyy-MM-dd HH:mm:ss.S"))
    body = F.transform("_lines", lambda x: x["text"])
    text = F.array_join(
        F.concat(F.array(header), body, F.array(F.lit("=" * rule_width))), "\n")
    return boards.select("window_end", text.alias("board"))

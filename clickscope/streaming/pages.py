"""Hot-page boards that are shown early and corrected while late requests arrive.

Both jobs count as the final boards do: by window, with 1 s disorder and 60 s
lateness. One stores a window's whole board each time it changes. The other
stores the changes alone, as a log that keeps a consumer's copy right.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickscope.functions.timecols import duration_micros
from clickscope.streaming.batches import read_table
from clickscope.streaming.hot_items import (HOT_PAGES, BoardSpec, Step, boards_to_files, ranked_boards,
                                            start_boards)


def revised_boards(step: Step, spec: BoardSpec) -> DataFrame:
    """The whole boards of the windows whose ranking or counts a batch changes."""
    boards = ranked_boards(step.counts, spec)
    changed = boards.subtract(ranked_boards(step.held, spec)).select("window_end").distinct()
    return boards.join(changed, "window_end")


def board_corrections(disorder: str) -> Callable[[Step, BoardSpec], DataFrame]:
    """What a batch changes on the boards shown so far, as rows to withdraw and to add.

    A board is shown from the moment the newest event time is ``disorder`` past
    its window. Columns: as_of (largest arrival id read), op, and those of boards.
    """
    shown_from = F.col("window_end") + F.expr(f"INTERVAL {duration_micros(disorder)} MICROSECONDS")

    def report(step: Step, spec: BoardSpec) -> DataFrame:
        read = step.batch.agg(F.max(spec.id_col)).first()[0]
        as_of = max((i for i in (read, *step.after.offsets.values()) if i is not None), default=None)
        old = ranked_boards(step.held.where(step.before.passed(shown_from)), spec)
        new = ranked_boards(step.counts.where(step.after.passed(shown_from)), spec)
        changes = (old.subtract(new).withColumn("op", F.lit("withdraw"))
                   .union(new.subtract(old).withColumn("op", F.lit("add"))))
        return changes.select(F.lit(as_of).cast("bigint").alias("as_of"), "op", *new.columns)
    return report


def _pages(n: int, size: str, slide: str, horizon: str) -> BoardSpec:
    return BoardSpec(**{**HOT_PAGES.__dict__, "n": n, "size": size, "slide": slide, "horizon": horizon})


def start_page_board_updates(lines: DataFrame, boards: str, checkpoint: str, n: int = 5,
                             size: str = "10 minutes", slide: str = "5 seconds", horizon: str = "61 seconds",
                             available_now: bool = True, interval: str = "5 seconds") -> StreamingQuery:
    """Store the board of every window in the batch table ``boards`` each time a batch changes it.

    Boards appear with their window's first request and are final once the newest
    event time is ``horizon`` past its end. ``current_boards`` reads the newest ones.
    """
    return start_boards(lines, boards_to_files(boards), checkpoint, _pages(n, size, slide, horizon), available_now,
                        interval, report=revised_boards)


def start_page_corrections(stream: DataFrame, deliver: Callable[[DataFrame, int], None], checkpoint: str,
                           n: int = 5, size: str = "10 minutes", slide: str = "5 seconds",
                           disorder: str = "1 second", horizon: str = "61 seconds", available_now: bool = True,
                           interval: str = "5 seconds", quarantine: str | None = None) -> StreamingQuery:
    """Hot-page boards as a log of corrections: each batch gives the rows to withdraw from the
    boards shown so far and the rows to add. Applied in order of as_of, withdrawals first, they
    keep a copy of the boards right while late requests still change them."""
    return start_boards(stream, deliver, checkpoint, _pages(n, size, slide, horizon), available_now, interval,
                        quarantine, board_corrections(disorder))


def current_boards(spark: SparkSession, boards: str) -> DataFrame:
    """The newest board of every window, with the batch that last revised it."""
    table = read_table(spark, boards)
    if table is None:
        return spark.createDataFrame([], "window_end timestamp, rank int, url string, "
                                         "view_count bigint, revision int")
    newest = table.groupBy("window_end").agg(F.max("batch_id").alias("batch_id"))
    return (table.join(newest, ["window_end", "batch_id"])
            .select("window_end", "rank", "url", "view_count",
                    F.col("batch_id").cast("int").alias("revision")))

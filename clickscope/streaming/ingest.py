"""Streaming ingest into keyed tables.

Each micro-batch is parsed with the batch parsers. Accepted rows go to the
typed table and malformed ones to a quarantine table, each keyed by the record
id: rows whose id is already stored (a replayed or redelivered record) are
skipped, so the tables hold one row per id however often the source repeats
itself. Stored ids are looked up in ranges, so a batch reads only the few it touches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickscope.operators.ingest import (ACCESS_COLUMNS, BEHAVIOR_COLUMNS, parse_access,
                                         parse_behavior)
from clickscope.operators.windows import with_window_end
from clickscope.streaming.batches import read_batch, read_table, write_batch
from clickscope.streaming.known import KnownIds


COUNTS = ["received", "accepted", "malformed", "repeated", "late"]


def _tallied(rows: DataFrame, column: str, late: Column | None = None) -> DataFrame:
    """(window_end, received, accepted, malformed, late) per hour of arrival, counting rows in one column."""
    hours = with_window_end(rows, "received_at", "1 hour").groupBy("window_end")
    late = F.count_if(late) if late is not None else F.lit(0)
    return hours.agg(*[F.count("*").alias(c) if c == column else F.lit(0).alias(c)
                       for c in ("received", "accepted", "malformed")], late.alias("late"))


def keyed_ingest_batch(parse: Callable[[DataFrame], DataFrame], key: str,
                       columns: list[str], raw_columns: list[str], table: str,
                       quarantine: str, known: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                       counts: str | None = None, late_after: str = "60 seconds"):
    """A ``foreachBatch`` function storing accepted and malformed rows by key.

    With ``counts``, a batch table of that name gets the batch's rows per hour of
    arrival, counted from the rows being written.
    """
    stored, rejected = KnownIds(f"{known}/stored", key), KnownIds(f"{known}/rejected", key)

    only_raw = [c for c in raw_columns if c not in columns]

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Accepted and malformed rows share one shuffle; only malformed ones carry their raw text.
        new = parse(batch).select("accepted", *columns, *[F.when(~F.col("accepted"), F.col(c)).alias(c) for c in only_raw])
        new = new.dropDuplicates([key, "accepted"])
        for ids, accepted in ((stored, True), (rejected, False)):
            seen = ids.before(batch, batch_id)
            if seen is not None:
                new = new.join(seen.withColumn("accepted", F.lit(accepted)), [key, "accepted"], "left_anti")
        new = new.persist()
        good, bad = new.where(F.col("accepted")), new.where(~F.col("accepted"))
        files = batch.sparkSession.sparkContext.defaultParallelism  # for ids and malformed rows, which are small
        try:
            typed = good.select(*columns)
            write_batch(typed if transform is None else transform(typed), table, batch_id)
            write_batch(bad.select(*raw_columns).coalesce(files), quarantine, batch_id)
            if counts is not None:
                late = F.col("received_at") > F.col("ts") + F.expr(f"INTERVAL {late_after}")
                write_batch(_tallied(batch, "received").union(_tallied(good, "accepted", late))
                            .union(_tallied(bad, "malformed")), counts, batch_id)
            stored.add(good.coalesce(files), batch_id)
            # Adding ids drops the kept rows, which were compared with them, so these come from the quarantine.
            rejected.add(read_batch(batch.sparkSession, quarantine, batch_id, bad.select(*raw_columns).schema), batch_id)
        finally:
            new.unpersist()
    return handle


def hourly_counts(spark: SparkSession, counts: str) -> DataFrame:
    """Rows per hour of arrival over all batches: received, accepted, malformed, repeated and late."""
    table = read_table(spark, counts)
    if table is None:
        return spark.createDataFrame([], "window_end timestamp, " + ", ".join(f"{c} bigint" for c in COUNTS))
    sums = table.groupBy("window_end").agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTS if c != "repeated"])
    repeated = F.col("received") - F.col("accepted") - F.col("malformed")
    return sums.withColumn("repeated", repeated).select("window_end", *COUNTS)


def start_behavior_ingest(stream: DataFrame, table: str, quarantine: str, checkpoint: str,
                          transform: Callable[[DataFrame], DataFrame] | None = None,
                          available_now: bool = True, interval: str = "10 seconds",
                          counts: str | None = None, late_after: str = "60 seconds") -> StreamingQuery:
    """Stream behaviour messages into a typed table keyed by msg_id.

    ``transform`` (for example a side-table enrichment) is applied to the new
    accepted rows before they are stored. With ``counts``, the rows of each batch
    are also counted per hour of arrival (``hourly_counts`` sums them up); a record
    is late if it arrives more than ``late_after`` after its event time.
    """
    handle = keyed_ingest_batch(parse_behavior, "msg_id", BEHAVIOR_COLUMNS, ["msg_id", "value"], table, quarantine,
                                f"{checkpoint.rstrip('/')}/known-ids", transform, counts, late_after)
    return _start(stream, handle, checkpoint, available_now, interval)


def start_access_ingest(stream: DataFrame, table: str, quarantine: str, checkpoint: str,
                        available_now: bool = True, interval: str = "10 seconds") -> StreamingQuery:
    """Stream access-log lines into a typed table keyed by log_id."""
    handle = keyed_ingest_batch(parse_access, "log_id", ACCESS_COLUMNS,
                                ["log_id", "line"], table, quarantine, f"{checkpoint.rstrip('/')}/known-ids")
    return _start(stream, handle, checkpoint, available_now, interval)


def _start(stream: DataFrame, handle, checkpoint: str, available_now: bool,
           interval: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)
    return writer.start()


def stored_rows(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    """The content of a keyed ingest table."""
    df = read_table(spark, table)
    if df is None:
        raise ValueError(f"nothing has been written to {table}")
    return df.select(*columns)

"""Line streams: per-minute folders, topic publishing and live word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from clickscope.functions.text import space_tokens
from clickscope.functions.timecols import utc_text
from clickscope.streaming.batches import latest_per_key, read_table, write_batch

BUCKET_PATTERN = "yyyy-MM-dd--HHmm"


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)


def start_time_buckets(lines: DataFrame, target: str, checkpoint: str,
                       time_col: str = "arrived_at", line_col: str = "line",
                       roll_every: str = "2 seconds", available_now: bool = False) -> StreamingQuery:
    """Write each non-null line into the folder of its minute (``bucket=``
    ``yyyy-MM-dd--HHmm`` in UTC). Every trigger rolls new files; the file
    sink's log makes the output exactly once across restarts."""
    rows = (lines.where(F.col(line_col).isNotNull())
            .select(F.col(line_col).alias("value"),
                    utc_text(F.col(time_col), BUCKET_PATTERN).alias("bucket")))
    writer = (rows.writeStream.format("text").partitionBy("bucket")
              .option("checkpointLocation", checkpoint).option("path", target))
    return _trigger(writer, available_now, roll_every).start()


def read_time_buckets(spark: SparkSession, target: str) -> DataFrame:
    """Lines written by ``start_time_buckets`` with their folder's bucket."""
    schema = StructType([StructField("value", StringType()), StructField("bucket", StringType())])
    return spark.read.schema(schema).text(target).select("bucket", F.col("value").alias("line"))


def line_messages(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One message per non-null line, value unchanged."""
    return lines.where(F.col(line_col).isNotNull()).select(F.col(line_col).alias("value"))


def start_publish_lines(lines: DataFrame, checkpoint: str, fmt: str = "kafka",
                        available_now: bool = False, interval: str = "1 second",
                        **options: str) -> StreamingQuery:
    """Publish lines as they arrive. With ``fmt="kafka"`` pass
    ``kafka.bootstrap.servers`` and ``topic``; other formats write files to
    ``path`` (useful to inspect the payload)."""
    writer = (line_messages(lines).writeStream.format(fmt)
              .option("checkpointLocation", checkpoint).options(**options))
    return _trigger(writer, available_now, interval).start()


WORD_COUNT_SCHEMA = ["window_end", "word", "word_count"]


def start_live_word_count(lines: DataFrame, result: str, checkpoint: str,
                          size: str = "5 seconds", line_col: str = "value",
                          available_now: bool = False, interval: str = "5 seconds"
                          ) -> StreamingQuery:
    """Count words of a live line stream per window of processing time.

    Each micro-batch stamps its lines with the current time, so a window's
    words are those arriving while it is open and its counts leave the state
    once the watermark passes its end; changed counts are written to a
    keyed result table (``read_word_counts`` gives the latest per key).
    """
    words = (lines.where(F.col(line_col).isNotNull())
             .select(F.current_timestamp().alias("seen_at"),
                     F.explode(space_tokens(F.col(line_col))).alias("word")))
    counts = (words.withWatermark("seen_at", "0 seconds")
              .groupBy(F.window("seen_at", size), "word").agg(F.count(F.lit(1)).alias("word_count"))
              .select(F.col("window.end").alias("window_end"), "word", "word_count"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, result, batch_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def read_word_counts(spark: SparkSession, result: str) -> DataFrame:
    table = read_table(spark, result)
    if table is None:
        return spark.createDataFrame([], "window_end timestamp, word string, word_count bigint")
    return latest_per_key(table, ["window_end", "word"]).select(*WORD_COUNT_SCHEMA)

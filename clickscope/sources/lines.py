"""Line-oriented inputs: text files, watched folders and message topics.

A topic is read with Spark's Kafka source; message values are decoded as
UTF-8 text. A folder that keeps receiving files can stand in for a topic or a
socket; ``maxFilesPerTrigger`` bounds each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the files under ``path``: column ``value``."""
    return spark.read.text(path)


def stream_text(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Unbounded text lines from files arriving in ``folder``."""
    return (spark.readStream.option("maxFilesPerTrigger", files_per_batch)
            .text(folder))


def stream_table(spark: SparkSession, folder: str, schema: StructType,
                 files_per_batch: int = 1, fmt: str = "parquet") -> DataFrame:
    """Rows of files arriving in ``folder``, oldest file first."""
    return (spark.readStream.schema(schema).format(fmt)
            .option("maxFilesPerTrigger", files_per_batch)
            .load(folder))


def stream_topic(spark: SparkSession, servers: str, topic: str,
                 starting_offsets: str = "latest", **options: str) -> DataFrame:
    """Messages of a topic with their coordinates and the value as text.

    Columns: topic_partition, msg_offset, received_at, value. The start
    position defaults to the latest offset, so a new job starts with new messages;
    pass ``"earliest"`` to replay the topic.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in options.items():
        reader = reader.option(key, value)
    return decode_messages(reader.load())


def decode_messages(messages: DataFrame) -> DataFrame:
    """Kafka rows to (topic_partition, msg_offset, received_at, value)."""
    return messages.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("value"))


def numbered_messages(messages: DataFrame) -> DataFrame:
    """Decoded messages with ``msg_id``, unique across the topic's partitions.

    Ids follow the offsets and, at equal offsets, the partitions, so within a
    partition they keep its order. A topic may have up to 65,536 partitions.
    """
    return messages.withColumn("msg_id", F.shiftleft(F.col("msg_offset"), 16) + F.col("topic_partition"))

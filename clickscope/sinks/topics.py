"""Message-topic outputs through Spark's Kafka sink.

A message is a row with a string ``value`` (and optionally ``key``); Spark's
Kafka writer publishes it. Ordering within a source partition is kept by
writing each source partition's rows in offset order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish(messages: DataFrame, servers: str, topic: str, **options: str) -> None:
    """Publish a batch of messages (column ``value``, optionally ``key`` and ``partition``)."""
    (messages.write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).options(**options).save())


def publish_stream(messages: DataFrame, servers: str, topic: str, checkpoint: str,
                   **options: str):
    """Continuously publish a streaming frame of messages; returns the query."""
    return (messages.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("topic", topic).option("checkpointLocation", checkpoint)
            .options(**options).start())


def behavior_messages(raw: DataFrame, writers: int | None = None,
                      strict_order: bool = True, with_partition: bool = False) -> DataFrame:
    """One message per distinct msg_id with a non-null raw value.

    The value is the line unchanged (malformed lines included); the key is
    empty. With ``strict_order`` every source partition is sent by one writer
    in offset order, which is what keeps a partition's order in the topic
    (concurrent writers to one partition interleave). Without it, rows are
    range-partitioned on (partition, offset) so a very large source partition
    is spread over several writers, each sending a contiguous offset range in
    order. ``with_partition`` adds the source's ``partition``, which the
    topic's writer then keeps; the topic needs at least as many partitions.
    """
    distinct = (raw.where(F.col("value").isNotNull())
                .select("msg_id", "topic_partition", "msg_offset", "value")
                .dropDuplicates(["msg_id"]))
    if strict_order:
        spread = (distinct.repartition(writers, "topic_partition") if writers
                  else distinct.repartition("topic_partition"))
    else:
        spread = (distinct.repartitionByRange(writers, "topic_partition", "msg_offset") if writers
                  else distinct.repartitionByRange("topic_partition", "msg_offset"))
    return spread.sortWithinPartitions("topic_partition", "msg_offset").select(
        "value", *([F.col("topic_partition").cast("int").alias("partition")] if with_partition else []))

"""Round trips through the text, file and message helpers."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from clickscope.sinks.files import with_label, write_results, write_text, write_text_counted
from clickscope.sinks.topics import behavior_messages
from clickscope.sources.lines import decode_messages, read_text, stream_text


def test_text_round_trip_with_writers(spark, tmp_path):
    lines = spark.createDataFrame([(f"line {i}",) for i in range(10)] + [("",), ("\ttab",)], "value string")
    target = str(tmp_path / "out")
    assert write_text_counted(lines, target, writers=3) == 12
    back = sorted(r.value for r in read_text(spark, target).collect())
    assert back == sorted(r.value for r in lines.collect())
    write_text(lines.limit(2), target, writers=1)  # overwrite replaces the folder's content
    assert read_text(spark, target).count() == 2


def test_line_stream_from_folder(spark, tmp_path):
    folder = tmp_path / "incoming"
    folder.mkdir()
    (folder / "a.txt").write_text("x y\nz\n")
    (folder / "b.txt").write_text("w\n")
    stream = stream_text(spark, str(folder))
    query = stream.writeStream.format("memory").queryName("lines_in").trigger(availableNow=True) \
        .option("checkpointLocation", str(tmp_path / "ckpt")).start()
    query.awaitTermination()
    assert sorted(r.value for r in spark.table("lines_in").collect()) == ["w", "x y", "z"]


def test_labelled_results_reach_file_sinks(spark, tmp_path):
    rows = spark.createDataFrame([(dt.datetime(2024, 3, 4, 1), 5)], "window_end timestamp, pv_count bigint")
    labelled = with_label(rows, "pv count")
    assert labelled.columns == ["label", "window_end", "pv_count"]
    write_results(labelled, "json", str(tmp_path / "json"))
    back = spark.read.schema(labelled.schema).json(str(tmp_path / "json")).collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in labelled.collect()]
    assert with_label(rows, None).first().label is None


def test_topic_rows_decode_to_text(spark):
    # Rows shaped like Spark's Kafka source output (made up for the test).
    rows = spark.createDataFrame(
        [(b"k", bytearray("1,2,3,pv,4".encode()), "t", 0, 7, dt.datetime(2024, 3, 4), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int")
    decoded = decode_messages(rows).first()
    assert (decoded.topic_partition, decoded.msg_offset, decoded.value) == (0, 7, "1,2,3,pv,4")


def test_behavior_messages_keep_offset_order(spark):
    raw = spark.createDataFrame(
        [(3, 1, 2, "c"), (1, 1, 0, "a"), (2, 1, 1, None), (4, 0, 0, "d"), (1, 1, 0, "a")],
        "msg_id bigint, topic_partition int, msg_offset bigint, value string")
    msgs = behavior_messages(raw, writers=2)
    per_task = msgs.rdd.glom().collect()
    assert sorted(v.value for task in per_task for v in task) == ["a", "c", "d"]
    for task in per_task:
        # Partition 1 holds "a" (offset 0) and "c" (offset 2): one writer, in order.
        from_partition_1 = [r.value for r in task if r.value in ("a", "c")]
        assert from_partition_1 in ([], ["a", "c"])


def test_console_sink_prints_every_row(spark, capsys):
    rows = spark.createDataFrame([(i, None if i == 2 else f"v{i}") for i in range(5)], "k int, v string")
    write_results(rows.repartition(3), "console")
    printed = capsys.readouterr().out.splitlines()
    assert printed[0] == "k | v" and len(printed) == 6 and "2 | " in printed

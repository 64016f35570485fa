"""Stored logs replayed through the streaming jobs.

A replay delivers a table in consecutive ranges of its arrival id. After each
range the job stops and later goes on from its checkpoint, as a job does that is
started every few minutes. Use it to fill a streaming job's result from history
before the job follows the live topic, or to run the job again after a fix.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickscope.plans.catalog import enrich
from clickscope.plans.exports import embedded_database
from clickscope.session import scratch_path, use_utc
from clickscope.sinks.jdbc import JdbcTarget
from clickscope.sinks.jdbc import read_table as read_jdbc
from clickscope.sources.tables import load_table
from clickscope.streaming import hot_items, ingest, lines, members, monitors, pages, visitors
from clickscope.streaming.batches import read_table

ARRIVAL = {"behavior_log": "msg_id", "access_log": "log_id", "member_lines": "line_id",
           "search_lines": "line_id", "login_log": "login_id", "order_log": "event_id"}
BOARD = ["window_end", "rank", "item_id", "view_count"]


def replay(spark: SparkSession, data_dir: str, table: str, job: Callable[[DataFrame], StreamingQuery],
           ranges: int = 4, first_id: int | None = None) -> None:
    """Run ``job`` over a table's rows, range by range, from ``first_id`` on (default: all).

    ``job`` starts a query on the stream it gets, with the same checkpoint each
    time, and processes what is there. Each range arrives as one micro-batch.
    """
    use_utc(spark)
    rows, order = load_table(spark, data_dir, table), F.col(ARRIVAL[table])
    if first_id is not None:
        rows = rows.where(order >= first_id)
    low, high = rows.agg(F.min(order), F.max(order)).first()
    if low is None:
        return
    folder, step = scratch_path(spark, f"replayed-{table}"), (high - low) // ranges + 1
    for start in range(low, high + 1, step):
        rows.where((order >= start) & (order < start + step)).write.mode("append").parquet(folder)
        query = job(spark.readStream.schema(rows.schema).parquet(folder))
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def _folders(spark: SparkSession, *names: str) -> list[str]:
    return [scratch_path(spark, name) for name in names]


def hot_item_boards(spark: SparkSession, data_dir: str, first_id: int | None = None,
                    quarantine: str | None = None) -> DataFrame:
    """Top 3 items of every window that a later record closed; malformed messages go to ``quarantine``."""
    out, bad, checkpoint = _folders(spark, "hot-item-boards", "malformed-messages", "hot-items-checkpoint")
    replay(spark, data_dir, "behavior_log", lambda stream: hot_items.start_hot_items(
        stream, hot_items.boards_to_files(out), checkpoint, quarantine=quarantine or bad), first_id=first_id)
    return read_table(spark, out).select(BOARD)


def hot_item_boards_to_end(spark: SparkSession, data_dir: str, first_id: int | None = None,
                           quarantine: str | None = None) -> DataFrame:
    """The same, with the windows still open where the log ends."""
    out, bad, checkpoint = _folders(spark, "hot-item-boards", "malformed-messages", "hot-items-checkpoint")
    replay(spark, data_dir, "behavior_log", lambda stream: hot_items.start_hot_items(
        stream, hot_items.boards_to_files(out), checkpoint, quarantine=quarantine or bad), first_id=first_id)
    return read_table(spark, out).select(BOARD).union(hot_items.open_boards(spark, checkpoint))


def hot_item_boards_in_database(spark: SparkSession, data_dir: str, target: JdbcTarget | None = None) -> DataFrame:
    """Hot-item boards in a relational table, one row per window and rank."""
    if target is None:
        database = embedded_database(spark, "boards-db")
        target = JdbcTarget(database.url, "HOT_ITEMS", database.properties)
    bad, checkpoint = _folders(spark, "malformed-messages", "hot-items-checkpoint")
    replay(spark, data_dir, "behavior_log", lambda stream: hot_items.start_hot_items(
        stream, hot_items.boards_to_table(target), checkpoint, quarantine=bad))
    return read_jdbc(spark, target).select(BOARD)


def live_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bitmap unique visitors per hour from the live, keyed result table."""
    out, checkpoint = _folders(spark, "live-visitors", "live-visitors-checkpoint")
    replay(spark, data_dir, "behavior_log", lambda stream: visitors.start_live_visitors(stream, out, checkpoint))
    return visitors.current_counts(spark, out)


def closed_hour_visitors(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Exact unique visitors of every hour that a later record closed; malformed messages go to ``quarantine``."""
    out, bad, checkpoint = _folders(spark, "closed-hours", "malformed-messages", "closed-hours-checkpoint")
    replay(spark, data_dir, "behavior_log", lambda stream: visitors.start_closed_hour_visitors(
        stream, out, checkpoint, quarantine=quarantine or bad))
    return visitors.current_counts(spark, out)


def behavior_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed behaviour records, one per msg_id, ingested as a stream."""
    table, bad, checkpoint = _folders(spark, "behavior-table", "malformed-messages", "behavior-checkpoint")
    replay(spark, data_dir, "behavior_log", lambda stream: ingest.start_behavior_ingest(stream, table, bad, checkpoint))
    return ingest.stored_rows(spark, table, ingest.BEHAVIOR_COLUMNS)


def enriched_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour records with product and category details, added while they are ingested."""
    products, categories = (load_table(spark, data_dir, t) for t in ("products", "categories"))
    table, bad, checkpoint = _folders(spark, "enriched-table", "malformed-messages", "enriched-checkpoint")
    replay(spark, data_dir, "behavior_log", lambda stream: ingest.start_behavior_ingest(
        stream, table, bad, checkpoint, transform=lambda rows: enrich(rows, products, categories)))
    return ingest.stored_rows(spark, table, ["msg_id", "user_id", "item_id", "behavior", "ts",
                                             "title", "price", "category_name"])


def access_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed requests, one per log_id, ingested as a stream."""
    table, bad, checkpoint = _folders(spark, "request-table", "malformed-lines", "requests-checkpoint")
    replay(spark, data_dir, "access_log", lambda stream: ingest.start_access_ingest(stream, table, bad, checkpoint))
    return ingest.stored_rows(spark, table, ingest.ACCESS_COLUMNS)


def members_in_database(spark: SparkSession, data_dir: str, target: JdbcTarget | None = None) -> DataFrame:
    """Member lines inserted into a relational table as they arrive."""
    target = target or embedded_database(spark, "member-stream-db")
    checkpoint = scratch_path(spark, "members-checkpoint")
    replay(spark, data_dir, "member_lines", lambda stream: members.start_members_to_table(stream, target, checkpoint))
    return members.table_rows(spark, target)


def lines_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search lines in one folder per minute of arrival."""
    out, checkpoint = _folders(spark, "minute-folders", "minute-folders-checkpoint")
    replay(spark, data_dir, "search_lines", lambda stream: lines.start_time_buckets(
        stream, out, checkpoint, available_now=True))
    return lines.read_time_buckets(spark, out)


def line_messages(spark: SparkSession, data_dir: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """The messages published for search lines; by default into a folder that stands in for a topic."""
    out, checkpoint = _folders(spark, "line-messages", "line-messages-checkpoint")
    replay(spark, data_dir, "search_lines", lambda stream: lines.start_publish_lines(
        stream, checkpoint, fmt=fmt, available_now=True, **{"path": out, **options}))
    return spark.read.format(fmt).options(**options).load(options.get("path", out)).select("value")


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of search lines by the time they were processed."""
    out, checkpoint = _folders(spark, "live-words", "live-words-checkpoint")
    replay(spark, data_dir, "search_lines", lambda stream: lines.start_live_word_count(
        stream.select(F.col("line").alias("value")), out, checkpoint, available_now=True))
    return lines.read_word_counts(spark, out)


def login_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quick repeated login failures, reported as they arrive."""
    out, checkpoint = _folders(spark, "login-alerts", "login-alerts-checkpoint")
    replay(spark, data_dir, "login_log", lambda stream: monitors.start_login_alerts(stream, out, checkpoint))
    return monitors.login_alerts(spark, out, checkpoint)


def order_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders not paid within 15 minutes, reported once that time has passed."""
    out, checkpoint = _folders(spark, "order-alerts", "order-alerts-checkpoint")
    replay(spark, data_dir, "order_log", lambda stream: monitors.start_order_alerts(stream, out, checkpoint))
    return monitors.stored_alerts(spark, out, ["order_id", "user_id", "created_at"])


def page_board_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest revision of every hot-pages board."""
    out, checkpoint = _folders(spark, "page-boards", "page-boards-checkpoint")
    replay(spark, data_dir, "access_log", lambda stream: pages.start_page_board_updates(stream, out, checkpoint))
    return pages.current_boards(spark, out)


def final_page_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 pages of every window that no later request can change."""
    out, checkpoint = _folders(spark, "final-page-boards", "final-pages-checkpoint")
    replay(spark, data_dir, "access_log", lambda stream: hot_items.start_hot_pages(
        stream, hot_items.boards_to_files(out), checkpoint))
    return read_table(spark, out).select("window_end", "rank", "url", "view_count")


def page_board_corrections(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Every change of the hot-page boards while the log arrives; malformed lines go to ``quarantine``."""
    out, bad, checkpoint = _folders(spark, "page-corrections", "malformed-lines", "page-corrections-checkpoint")
    replay(spark, data_dir, "access_log", lambda stream: pages.start_page_corrections(
        stream, hot_items.boards_to_files(out), checkpoint, quarantine=quarantine or bad))
    return read_table(spark, out).select("as_of", "op", "window_end", "rank", "url", "view_count")


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour records received, stored, rejected, repeated and late per hour, counted by the ingest stream."""
    table, bad, counts, checkpoint = _folders(spark, "behavior-table", "malformed-messages", "ingest-counts", "counted-checkpoint")
    replay(spark, data_dir, "behavior_log", lambda stream: ingest.start_behavior_ingest(
        stream, table, bad, checkpoint, counts=counts))
    return ingest.hourly_counts(spark, counts)

"""Parquet tables of the clickstream dataset.

The project's own tables are read with declared schemas, so no file footer
has to be inspected to plan a query (with thousands of files, inference is a
job of its own) and column types are fixed by contract rather than by data.
Other tables are read with their stored schema.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "behavior_log": "msg_id bigint, topic_partition int, msg_offset bigint, "
                    "received_at timestamp, value string",
    "access_log": "log_id bigint, server string, line string",
    "products": "product_id bigint, category_id int, title string, brand string, "
                "price double, listed_at timestamp",
    "categories": "category_id int, name string, parent_id int, level int",
    "member_lines": "line_id bigint, line string",
    "member_cities": "member_id bigint, city string",
    "search_lines": "line_id bigint, arrived_at timestamp, line string",
    "login_log": "login_id bigint, user_id bigint, ip string, status string, "
                 "event_time timestamp",
    "order_log": "event_id bigint, order_id bigint, user_id bigint, event_type string, "
                 "tx_id string, event_time timestamp",
    "pay_receipts": "receipt_id bigint, tx_id string, pay_channel string, event_time timestamp",
    "ad_click_log": "click_id bigint, user_id bigint, ad_id bigint, province string, "
                    "city string, event_time timestamp",
    "app_market_log": "event_id bigint, user_id bigint, channel string, behavior string, "
                      "event_time timestamp",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table (``<data_dir>/<name>.parquet``); columns are pruned lazily."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def stored_rows(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """Rows that earlier runs wrote to a folder; None if it does not exist. Other read errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None

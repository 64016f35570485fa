"""Reference SQL (DuckDB dialect) for ``clickscope.plans.catalog``."""

from clickscope.plans.behavior_sql import ACCEPTED_RECORDS

BEHAVIOR_PRODUCT_ENRICHMENT = ACCEPTED_RECORDS + """
SELECT a.msg_id, a.user_id, a.item_id, a.behavior, a.ts, p.title, p.price, c.name AS category_name
FROM accepted a LEFT JOIN products p ON p.product_id = a.item_id
LEFT JOIN categories c ON c.category_id = a.category_id
"""

DAILY_ITEM_REVENUE = ACCEPTED_RECORDS + """
, buys AS (
  SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, item_id, count(*) AS buy_count
  FROM accepted WHERE behavior = 'buy' GROUP BY 1, 2)
SELECT b.day, b.item_id, b.buy_count, b.buy_count * p.price AS revenue
FROM buys b LEFT JOIN products p ON p.product_id = b.item_id
"""

CATEGORY_HOUR_GRID = ACCEPTED_RECORDS + """
, hours AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2024-03-04 00:00:00+00',
                                TIMESTAMPTZ '2024-03-10 23:00:00+00', INTERVAL 1 HOUR)) AS hour_start
), counts AS (
  SELECT category_id, to_timestamp(floor(secs / 3600)::BIGINT * 3600) AS hour_start, count(*) AS n
  FROM pv GROUP BY 1, 2)
SELECT c.category_id, h.hour_start, coalesce(n, 0)::BIGINT AS pv_count
FROM categories c, hours h
LEFT JOIN counts k ON k.category_id = c.category_id AND k.hour_start = h.hour_start
"""

"""Reference SQL (DuckDB dialect) for ``clickscope.plans.sales``."""

_EVENTS = r"""
WITH events AS (
  SELECT *, lower(regexp_replace(event_type, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS kind FROM order_log
)
"""

AD_ORDER_ATTRIBUTION = _EVENTS + """
, orders AS (
  SELECT order_id, min(event_time) FILTER (WHERE kind = 'create') AS created_at,
         arg_min(user_id, (event_time, event_id)) FILTER (WHERE kind = 'create') AS buyer
  FROM events GROUP BY order_id
  HAVING count(*) FILTER (WHERE kind = 'create') > 0 AND count(*) FILTER (WHERE kind = 'pay') > 0
), credited AS (
  SELECT order_id, arg_max(ad_id, (event_time, click_id)) AS ad_id
  FROM orders JOIN ad_click_log ON user_id = buyer
       AND event_time BETWEEN created_at - INTERVAL 24 HOUR AND created_at
  GROUP BY order_id
), worth AS (
  SELECT order_id, sum(coalesce(quantity * unit_price, 0)) AS value FROM order_items GROUP BY order_id
), per_ad AS (
  SELECT ad_id, count(*) AS orders, sum(coalesce(value, 0)) AS revenue
  FROM credited LEFT JOIN worth USING (order_id) GROUP BY ad_id
), clicked AS (SELECT ad_id, count(*) AS clicks FROM ad_click_log GROUP BY ad_id)
SELECT ad_id, clicks, coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS revenue
FROM clicked LEFT JOIN per_ad USING (ad_id)
"""

BRUSHED_ITEM_SALES = _EVENTS + """
, paid AS (
  SELECT order_id, arg_min(user_id, (event_time, event_id)) AS buyer FROM events WHERE kind = 'pay' GROUP BY order_id
), held AS (
  SELECT item_id, order_id, buyer, sum(quantity) AS quantity
  FROM order_items JOIN paid USING (order_id) GROUP BY ALL
), marked AS (
  SELECT *, count(*) OVER (PARTITION BY item_id, buyer) >= 3 AS suspect FROM held
)
SELECT item_id, count(*) AS paid_orders, count(*) FILTER (WHERE suspect) AS suspect_orders,
       count(DISTINCT buyer) FILTER (WHERE suspect) AS suspect_buyers,
       CAST(sum(quantity) AS BIGINT) AS sold_quantity,
       CAST(sum(quantity) FILTER (WHERE suspect) AS BIGINT) AS suspect_quantity
FROM marked GROUP BY item_id HAVING count(*) FILTER (WHERE suspect) > 0
"""

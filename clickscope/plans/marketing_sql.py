"""Reference SQL (DuckDB dialect) for ``clickscope.plans.marketing``."""

APP_MARKETING_BY_CHANNEL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM app_market_log ORDER BY event_id)
SELECT to_timestamp((floor(epoch_us(event_time) / 3600000000)::BIGINT + 1) * 3600) AS window_end,
       channel, behavior, count(*) AS event_count
FROM e GROUP BY 1, 2, 3
"""

AD_CLICKS_BY_PROVINCE = """
SELECT to_timestamp((floor(epoch_us(event_time) / 3600000000)::BIGINT + 1) * 3600) AS window_end,
       province, count(*) AS click_count, count(DISTINCT user_id) AS users
FROM ad_click_log GROUP BY 1, 2
"""

HOT_ADS = """
WITH c AS (
  SELECT (floor(epoch_us(event_time) / 3600000000)::BIGINT + 1) * 3600 AS end_s, ad_id,
         count(*) AS click_count FROM ad_click_log GROUP BY 1, 2)
SELECT to_timestamp(end_s) AS window_end, rank, ad_id, click_count FROM (
  SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY click_count DESC, ad_id)::INTEGER AS rank
  FROM c) WHERE rank <= 5
"""

AD_CLICK_BLACKLIST = """
WITH c AS (
  SELECT *, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day FROM ad_click_log
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, day ORDER BY event_time, click_id) AS rn,
         count(*) OVER (PARTITION BY user_id, ad_id, day) AS click_count
  FROM c)
SELECT user_id, ad_id, day, click_count, event_time AS reached_at FROM r
WHERE rn = 100 AND click_count >= 100
"""

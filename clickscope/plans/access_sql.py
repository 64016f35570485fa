"""Reference SQL (DuckDB dialect) for the access-log analytics in
``clickscope.plans.access``."""

# Accepted request rows with whole-second times and the newest earlier time.
ACCEPTED_REQUESTS = r"""
WITH tok AS (
  SELECT log_id, server, line, string_split(line, ' ') AS t FROM access_log
), typed AS (
  SELECT log_id, server, len(t) AS n,
         regexp_replace(t[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ip,
         regexp_replace(t[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_id,
         CASE WHEN regexp_full_match(t[4], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}:[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
              THEN try_strptime(t[4], '%d/%m/%Y:%H:%M:%S') END AS local_ts,
         regexp_replace(t[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS method,
         regexp_replace(t[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS url
  FROM tok
), accepted AS (
  SELECT log_id, server, ip, user_id, timezone('UTC', local_ts) AS ts,
         epoch(local_ts)::BIGINT AS secs, method, url
  FROM typed WHERE n >= 7 AND local_ts IS NOT NULL
), ordered AS (
  SELECT *, max(secs) OVER (ORDER BY log_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_secs
  FROM accepted
)
"""

ACCESS_LOG_INGEST = ACCEPTED_REQUESTS + """
SELECT log_id, server, ip, user_id, ts, method, url FROM accepted
"""

_URL_WINDOWS = """
, url_windows AS (
  SELECT url, prior_secs, (floor(secs / 5)::BIGINT + i) * 5 AS end_s
  FROM ordered, range(1, 121) AS r(i)
)
"""

URL_WINDOW_COUNTS = ACCEPTED_REQUESTS + _URL_WINDOWS + """
SELECT to_timestamp(end_s) AS window_end, url, count(*) AS view_count
FROM url_windows GROUP BY end_s, url
"""

HOT_PAGES_ALL_ROWS = ACCEPTED_REQUESTS + _URL_WINDOWS + """
, counts AS (SELECT end_s, url, count(*) AS view_count FROM url_windows GROUP BY end_s, url)
SELECT to_timestamp(end_s) AS window_end, rank, url, view_count FROM (
  SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY view_count DESC, url COLLATE "binary")::INTEGER AS rank
  FROM counts) WHERE rank <= 5
"""

HOT_PAGES = ACCEPTED_REQUESTS + _URL_WINDOWS + """
, counts AS (SELECT end_s, url, count(*) AS view_count FROM url_windows
             WHERE prior_secs IS NULL OR prior_secs < end_s + 61 GROUP BY end_s, url)
SELECT to_timestamp(end_s) AS window_end, rank, url, view_count FROM (
  SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY view_count DESC, url COLLATE "binary")::INTEGER AS rank
  FROM counts) WHERE rank <= 5
"""

LATE_ROW_CLASSIFICATION = ACCEPTED_REQUESTS + """
, pairs AS (
  SELECT log_id, ts, prior_secs, (floor(secs / 5)::BIGINT + i) * 5 AS end_s
  FROM ordered, range(1, 121) AS r(i)
)
SELECT log_id, any_value(ts) AS ts,
  count(*) FILTER (WHERE prior_secs IS NULL OR prior_secs < end_s + 1)::INTEGER AS on_time_windows,
  count(*) FILTER (WHERE prior_secs >= end_s + 1 AND prior_secs < end_s + 61)::INTEGER AS late_windows,
  count(*) FILTER (WHERE prior_secs >= end_s + 61)::INTEGER AS dropped_windows
FROM pairs GROUP BY log_id
"""

URL_HOURLY_VISITORS = ACCEPTED_REQUESTS + """
SELECT to_timestamp((floor(secs / 3600)::BIGINT + 1) * 3600) AS window_end, url,
       count(*) AS requests, count(DISTINCT ip) AS distinct_ips
FROM accepted GROUP BY 1, 2
"""

TOP_CLIENT_IPS = ACCEPTED_REQUESTS + """
, counts AS (
  SELECT (floor(secs / 3600)::BIGINT + 1) * 3600 AS end_s, ip, count(*) AS requests
  FROM accepted GROUP BY 1, 2)
SELECT to_timestamp(end_s) AS window_end, rank, ip, requests FROM (
  SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY requests DESC, ip COLLATE "binary")::INTEGER AS rank
  FROM counts) WHERE rank <= 10
"""

PAGE_LEADERBOARD_TEXT = HOT_PAGES.replace(
    "SELECT to_timestamp(end_s) AS window_end, rank, url, view_count FROM (",
    ", ranked AS (SELECT end_s, rank, url, view_count FROM (", 1) + """)
SELECT to_timestamp(end_s) AS window_end,
       'Time: ' || strftime(to_timestamp(end_s) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('No.' || rank || ': URL=' || url || ' views=' || view_count, chr(10) ORDER BY rank)
       || chr(10) || repeat('=', 54) AS board
FROM ranked GROUP BY end_s
"""

# Final boards of the streaming job: windows whose end plus 61 s some
# accepted row has reached.
HOT_PAGES_CLOSED_WINDOWS = HOT_PAGES.replace(
    "FROM counts) WHERE rank <= 5",
    "FROM counts) WHERE rank <= 5 AND end_s + 61 <= (SELECT max(secs) FROM accepted)")

"""Reference SQL (DuckDB dialect) for the behaviour analytics.

Each constant states independently what the matching job in
``clickscope.plans.behavior`` returns, over the tables registered as views
under their own names. Tests run both and compare row for row.
"""

# Accepted behaviour records, one per msg_id.
ACCEPTED_RECORDS = r"""
WITH parts AS (
  SELECT msg_id, received_at, value, string_split(value, ',') AS p FROM behavior_log
), trimmed AS (
  SELECT msg_id, received_at, len(p) AS n,
         regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
         regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
         regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3,
         regexp_replace(p[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f4,
         regexp_replace(p[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f5
  FROM parts WHERE value IS NOT NULL
), typed AS (
  SELECT msg_id, received_at, n,
         CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS item_id,
         CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+') THEN TRY_CAST(f3 AS INTEGER) END AS category_id,
         f4 AS behavior,
         CASE WHEN regexp_full_match(f5, '[+-]?[0-9]+') THEN TRY_CAST(f5 AS BIGINT) END AS secs
  FROM trimmed
), accepted AS (
  SELECT DISTINCT ON (msg_id) msg_id, user_id, item_id, category_id, behavior,
         to_timestamp(secs) AS ts, secs, received_at
  FROM typed
  WHERE n >= 5 AND user_id IS NOT NULL AND item_id IS NOT NULL
    AND category_id IS NOT NULL AND behavior IS NOT NULL AND secs IS NOT NULL
  ORDER BY msg_id
), ordered AS (
  SELECT *, max(secs) OVER (ORDER BY msg_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_secs
  FROM accepted
), pv AS (
  SELECT * FROM ordered WHERE behavior = 'pv'
)
"""

BEHAVIOR_INGEST = ACCEPTED_RECORDS + """
SELECT msg_id, user_id, item_id, category_id, behavior, ts, received_at FROM accepted
"""

# Rows received, stored, rejected, repeated and late per hour of arrival.
INGEST_COUNTS = ACCEPTED_RECORDS + """
, seen AS (
  SELECT b.msg_id, b.received_at, any_value(a.msg_id) IS NOT NULL AS good,
         any_value(b.received_at > a.ts + INTERVAL 60 SECOND) AS late, count(*) AS copies
  FROM behavior_log b LEFT JOIN accepted a ON a.msg_id = b.msg_id GROUP BY b.msg_id, b.received_at
)
SELECT date_trunc('hour', received_at) + INTERVAL 1 HOUR AS window_end, sum(copies)::BIGINT AS received,
       count(*) FILTER (good) AS accepted, count(*) FILTER (NOT good) AS malformed,
       (sum(copies) - count(*))::BIGINT AS repeated, count(*) FILTER (good AND late) AS late
FROM seen GROUP BY 1
"""

# Hour windows: end = (secs div 3600 + 1) * 3600; a view survives its hour
# when no earlier record has an event time at or after that end.
_HOURLY = """
, hourly AS (
  SELECT *, (floor(secs / 3600)::BIGINT + 1) * 3600 AS end_s,
         (prior_secs IS NULL OR prior_secs < (floor(secs / 3600)::BIGINT + 1) * 3600) AS kept
  FROM pv
)
"""

PAGE_VIEWS_HOURLY = ACCEPTED_RECORDS + _HOURLY + """
SELECT to_timestamp(end_s) AS window_end, count(*) AS pv_count
FROM hourly WHERE kept GROUP BY end_s
"""

UNIQUE_VISITORS_HOURLY = ACCEPTED_RECORDS + _HOURLY + """
SELECT to_timestamp(end_s) AS window_end, count(DISTINCT user_id) AS uv_count
FROM hourly WHERE kept GROUP BY end_s
"""

# Hours of the streaming count: those that some accepted record has closed.
UNIQUE_VISITORS_CLOSED_HOURS = UNIQUE_VISITORS_HOURLY.replace(
    "WHERE kept", "WHERE kept AND end_s <= (SELECT max(secs) FROM accepted)")

# The offset hash, step by step over the decimal text of the id.
_OFFSET = """list_reduce(list_prepend(0::BIGINT, list_transform(string_split(CAST({col} AS VARCHAR), ''),
  lambda c: ascii(c)::BIGINT)), lambda h, c: (h * 61 + c) % 536870912)"""

BITMAP_UNIQUE_VISITORS = ACCEPTED_RECORDS + _HOURLY + f"""
SELECT to_timestamp(end_s) AS window_end,
       count(DISTINCT {_OFFSET.format(col='user_id')}) AS uv_count
FROM hourly WHERE kept GROUP BY end_s
"""

RUNNING_UNIQUE_VISITORS = ACCEPTED_RECORDS + _HOURLY + f"""
, kept_views AS (
  SELECT msg_id, end_s, {_OFFSET.format(col='user_id')} AS pos FROM hourly WHERE kept
), firsts AS (
  SELECT end_s, pos, min(msg_id) AS first_id FROM kept_views GROUP BY end_s, pos
)
SELECT v.msg_id, to_timestamp(v.end_s) AS window_end,
       sum(CASE WHEN v.msg_id = f.first_id THEN 1 ELSE 0 END)
         OVER (PARTITION BY v.end_s ORDER BY v.msg_id ROWS UNBOUNDED PRECEDING)::BIGINT AS uv_count
FROM kept_views v JOIN firsts f USING (end_s, pos)
"""

DROPPED_LATE_VIEWS = ACCEPTED_RECORDS + _HOURLY + """
SELECT to_timestamp(end_s) AS window_end, count(*) AS all_views,
       count(*) FILTER (WHERE NOT kept) AS dropped_views
FROM hourly GROUP BY end_s
"""

HOURLY_TRAFFIC_SUMMARY = ACCEPTED_RECORDS + _HOURLY + f"""
SELECT to_timestamp(end_s) AS window_end, count(*) AS pv_count,
       count(DISTINCT user_id) AS uv_count,
       count(DISTINCT {_OFFSET.format(col='user_id')}) AS bitmap_uv_count
FROM hourly GROUP BY end_s
"""

VISITOR_OFFSETS = ACCEPTED_RECORDS + f"""
SELECT user_id, {_OFFSET.format(col='user_id')} AS bit_offset
FROM (SELECT DISTINCT user_id FROM accepted)
"""

# Sliding windows: 1 hour sliding 5 minutes = 12 panes of 300 s.
_ITEM_WINDOWS = """
, item_windows AS (
  SELECT item_id, category_id, prior_secs, (floor(secs / 300)::BIGINT + i) * 300 AS end_s
  FROM pv, range(1, 13) AS r(i)
)
"""

ITEM_WINDOW_COUNTS = ACCEPTED_RECORDS + _ITEM_WINDOWS + """
SELECT to_timestamp(end_s) AS window_end, item_id, count(*) AS view_count
FROM item_windows GROUP BY end_s, item_id
"""

HOT_ITEMS_BATCH = ACCEPTED_RECORDS + _ITEM_WINDOWS + """
, counts AS (SELECT end_s, item_id, count(*) AS view_count FROM item_windows GROUP BY end_s, item_id)
SELECT to_timestamp(end_s) AS window_end, rank, item_id, view_count FROM (
  SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY view_count DESC, item_id)::INTEGER AS rank
  FROM counts) WHERE rank <= 3
"""

HOT_ITEMS_FROM_FILE = ACCEPTED_RECORDS + _ITEM_WINDOWS + """
, counts AS (
  SELECT end_s, item_id, count(*) AS view_count FROM item_windows
  WHERE prior_secs IS NULL OR prior_secs < end_s GROUP BY end_s, item_id)
SELECT to_timestamp(end_s) AS window_end, rank, item_id, view_count FROM (
  SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY view_count DESC, item_id)::INTEGER AS rank
  FROM counts) WHERE rank <= 3
"""

HOT_ITEMS_PER_CATEGORY = ACCEPTED_RECORDS + _ITEM_WINDOWS + """
, counts AS (SELECT end_s, category_id, item_id, count(*) AS view_count FROM item_windows
             GROUP BY end_s, category_id, item_id)
SELECT to_timestamp(end_s) AS window_end, category_id, rank, item_id, view_count FROM (
  SELECT *, row_number() OVER (PARTITION BY end_s, category_id
                               ORDER BY view_count DESC, item_id)::INTEGER AS rank
  FROM counts) WHERE rank <= 3
"""

EVEN_OFFSET_SAMPLE = """
SELECT DISTINCT ON (msg_id) msg_id, topic_partition, msg_offset, value
FROM behavior_log WHERE msg_offset % 2 = 0 ORDER BY msg_id
"""

DAILY_ACTIVE_USERS = ACCEPTED_RECORDS + """
SELECT CAST(to_timestamp(secs) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS viewing_users
FROM accepted GROUP BY 1
"""

BEHAVIOR_MIX_HOURLY = ACCEPTED_RECORDS + """
SELECT to_timestamp((floor(secs / 3600)::BIGINT + 1) * 3600) AS window_end, behavior,
       count(*) AS record_count
FROM accepted GROUP BY 1, 2
"""

USER_PREFERENCE_STATS = ACCEPTED_RECORDS + """
SELECT user_id, category_id,
       count(*) FILTER (WHERE behavior = 'pv') AS pv_count,
       count(*) FILTER (WHERE behavior = 'cart') AS cart_count,
       count(*) FILTER (WHERE behavior = 'fav') AS fav_count,
       count(*) FILTER (WHERE behavior = 'buy') AS buy_count
FROM accepted WHERE behavior IN ('pv', 'cart', 'fav', 'buy') GROUP BY 1, 2
"""

USER_PROFILE = ACCEPTED_RECORDS + """
, cats AS (
  SELECT user_id, category_id, count(*) AS n FROM accepted GROUP BY 1, 2
), best AS (
  SELECT user_id, arg_max(category_id, (n, -category_id)) AS top_category_id FROM cats GROUP BY 1
)
SELECT a.user_id, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS record_count,
       count(DISTINCT item_id) AS distinct_items, any_value(b.top_category_id) AS top_category_id,
       count(*) FILTER (WHERE behavior = 'buy') AS buy_count
FROM accepted a JOIN best b USING (user_id) GROUP BY a.user_id
"""

CONVERSION_FUNNEL_DAILY = ACCEPTED_RECORDS + """
SELECT CAST(to_timestamp(secs) AT TIME ZONE 'UTC' AS DATE) AS day, item_id,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS viewers,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'cart') AS carters,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'fav') AS favers,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buyers
FROM accepted WHERE behavior IN ('pv', 'cart', 'fav', 'buy') GROUP BY 1, 2
"""

ITEM_LEADERBOARD_TEXT = HOT_ITEMS_FROM_FILE.replace(
    "SELECT to_timestamp(end_s) AS window_end, rank, item_id, view_count FROM (",
    ", ranked AS (SELECT end_s, rank, item_id, view_count FROM (", 1) + """)
SELECT to_timestamp(end_s) AS window_end,
       'Time: ' || strftime(to_timestamp(end_s) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('No.' || rank || ': item=' || item_id || ' views=' || view_count, chr(10) ORDER BY rank)
       || chr(10) || repeat('=', 40) AS board
FROM ranked GROUP BY end_s
"""

# Boards of the streaming job: the same ranking, for windows whose end some
# accepted record has reached.
HOT_ITEMS_CLOSED_WINDOWS = HOT_ITEMS_FROM_FILE.replace(
    "FROM counts) WHERE rank <= 3",
    "FROM counts) WHERE rank <= 3 AND end_s <= (SELECT max(secs) FROM accepted)")

HOURLY_VIEWS_TEXT_EXPORT = PAGE_VIEWS_HOURLY.replace(
    "SELECT to_timestamp(end_s) AS window_end, count(*) AS pv_count",
    "SELECT strftime(to_timestamp(end_s) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || ',' || count(*) AS line")

LABELLED_RESULT_OUTPUT = PAGE_VIEWS_HOURLY.replace(
    "SELECT to_timestamp(end_s) AS window_end, count(*) AS pv_count",
    "SELECT 'pv count' AS label, to_timestamp(end_s) AS window_end, count(*) AS pv_count")

BEHAVIOR_TOPIC_LOADER = """
SELECT value FROM (SELECT DISTINCT ON (msg_id) msg_id, value FROM behavior_log
                   WHERE value IS NOT NULL ORDER BY msg_id)
"""

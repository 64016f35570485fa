"""Reference SQL (DuckDB dialect) for ``clickscope.plans.journeys``."""

from clickscope.plans.behavior_sql import ACCEPTED_RECORDS

USER_SESSIONS = ACCEPTED_RECORDS + """
, gaps AS (
  SELECT *, secs - lag(secs) OVER (PARTITION BY user_id ORDER BY secs, msg_id) AS pause FROM accepted
), numbered AS (
  SELECT *, sum(CASE WHEN pause > 1800 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY secs, msg_id) AS visit
  FROM gaps
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS record_count,
       count(DISTINCT item_id) AS distinct_items, count(*) FILTER (WHERE behavior = 'buy') AS buy_count
FROM numbered GROUP BY user_id, visit
"""

USER_RETENTION = ACCEPTED_RECORDS + """
, days AS (
  SELECT DISTINCT user_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM accepted
), firsts AS (SELECT user_id, min(day) AS first_day FROM days GROUP BY user_id),
cohorts AS (SELECT first_day, count(*) AS cohort_users FROM firsts GROUP BY first_day)
SELECT first_day, day, count(*) AS users, any_value(cohort_users) AS cohort_users
FROM days JOIN firsts USING (user_id) JOIN cohorts USING (first_day) GROUP BY first_day, day
"""

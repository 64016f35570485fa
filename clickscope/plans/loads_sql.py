"""Reference SQL (DuckDB dialect) for ``clickscope.plans.loads``."""

from clickscope.plans.access_sql import ACCESS_LOG_INGEST
from clickscope.plans.behavior_sql import BEHAVIOR_INGEST

DAILY_LOG_LOAD = f"""
WITH views AS ({BEHAVIOR_INGEST}), requests AS ({ACCESS_LOG_INGEST}), loaded AS (
  SELECT 'behavior_log' AS source, msg_id AS id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM views
  UNION ALL
  SELECT 'access_log', log_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) FROM requests
), known AS (
  SELECT DISTINCT 'behavior_log' AS source, msg_id AS id FROM behavior_log
  UNION ALL
  SELECT DISTINCT 'access_log', log_id FROM access_log
)
SELECT source, day, count(day) AS accepted_rows, count(*) - count(day) AS quarantined_rows
FROM known LEFT JOIN loaded USING (source, id) GROUP BY source, day
"""

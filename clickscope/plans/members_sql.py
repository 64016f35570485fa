"""Reference SQL (DuckDB dialect) for ``clickscope.plans.members``."""

ACCEPTED_MEMBERS = r"""
WITH parts AS (SELECT line_id, string_split(line, ',') AS p FROM member_lines),
typed AS (
  SELECT line_id, len(p) AS n,
    CASE WHEN regexp_full_match(regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS id,
    p[2] AS name,
    CASE WHEN regexp_full_match(regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS age
  FROM parts),
accepted AS (SELECT line_id, id, name, age FROM typed WHERE n >= 3 AND id IS NOT NULL AND age IS NOT NULL),
latest AS (SELECT id, arg_max(name, line_id) AS name, arg_max(age, line_id) AS age,
                  max(line_id) AS line_id FROM accepted GROUP BY id)
"""

MEMBER_RECORD_INGEST = ACCEPTED_MEMBERS + "SELECT line_id, id, name, age FROM accepted"

MEMBER_RECORDS_TO_TABLE = ACCEPTED_MEMBERS + "SELECT id, name, age FROM accepted"

MEMBER_LATEST_UPSERT = ACCEPTED_MEMBERS + "SELECT id, name, age, line_id FROM latest"

MEMBER_CITY_JOIN = ACCEPTED_MEMBERS + """
SELECT l.id, l.name, c.city FROM latest l JOIN member_cities c ON c.member_id = l.id
"""

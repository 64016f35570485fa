"""Reference SQL (DuckDB dialect) for ``clickscope.plans.search``."""

_TOKENS = r"""
WITH trimmed AS (
  SELECT arrived_at, regexp_replace(line, ' +$', '') AS s FROM search_lines WHERE line IS NOT NULL
), tokens AS (
  SELECT arrived_at, unnest(string_split(s, ' ')) AS word FROM trimmed WHERE s <> ''
)
"""

WINDOWED_WORD_COUNT = _TOKENS + """
SELECT to_timestamp((floor(epoch_us(arrived_at) / 5000000)::BIGINT + 1) * 5) AS window_end,
       word, count(*) AS word_count
FROM tokens GROUP BY 1, 2
"""

TOP_SEARCH_WORDS_DAILY = _TOKENS + """
, counts AS (
  SELECT CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS day, word, count(*) AS word_count
  FROM tokens WHERE word <> '' GROUP BY 1, 2)
SELECT day, rank, word, word_count FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY word_count DESC, word COLLATE "binary")::INTEGER AS rank
  FROM counts) WHERE rank <= 20
"""

RECORD_COUNT_WHILE_WRITING = "SELECT count(line) AS records_written FROM search_lines"

LINE_STREAM_TO_TOPIC = "SELECT line AS value FROM search_lines WHERE line IS NOT NULL"

TIME_BUCKETED_LINE_SINK = """
SELECT strftime(arrived_at AT TIME ZONE 'UTC', '%Y-%m-%d--%H%M') AS bucket, line
FROM search_lines WHERE line IS NOT NULL
"""

"""Reference SQL (DuckDB dialect) for ``clickscope.plans.monitoring``."""

MALICIOUS_LOGIN_DETECTION = r"""
WITH a AS (
  SELECT login_id, user_id, ip, event_time,
         lower(regexp_replace(status, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) = 'fail' AS failed
  FROM login_log WHERE status IS NOT NULL
), p AS (
  SELECT *, lag(login_id) OVER w AS prev_id, lag(event_time) OVER w AS prev_time,
         lag(failed) OVER w AS prev_failed
  FROM a WINDOW w AS (PARTITION BY user_id ORDER BY event_time, login_id)
)
SELECT user_id, prev_id AS first_login_id, login_id AS second_login_id,
       prev_time AS first_time, event_time AS second_time, ip
FROM p WHERE failed AND prev_failed AND epoch_us(event_time) - epoch_us(prev_time) <= 2000000
"""

ORDER_TIMEOUT_DETECTION = r"""
WITH e AS (
  SELECT *, lower(regexp_replace(event_type, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS kind
  FROM order_log
), o AS (
  SELECT order_id,
         min(event_time) FILTER (WHERE kind = 'create') AS created_at,
         arg_min(user_id, (event_time, event_id)) FILTER (WHERE kind = 'create') AS user_id,
         min(event_time) FILTER (WHERE kind = 'pay') AS paid_at
  FROM e GROUP BY order_id
)
SELECT order_id, user_id, created_at, paid_at,
       CASE WHEN paid_at IS NOT NULL AND paid_at <= created_at + INTERVAL 15 MINUTE
            THEN 'paid' ELSE 'timeout' END AS status
FROM o WHERE created_at IS NOT NULL
"""

PAYMENT_RECONCILIATION = r"""
WITH pays AS (
  SELECT tx_id, min(order_id) AS order_id, min(event_time) AS paid_at FROM order_log
  WHERE lower(regexp_replace(event_type, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) = 'pay'
    AND tx_id IS NOT NULL GROUP BY tx_id
), recs AS (
  SELECT tx_id, min(event_time) AS receipt_at,
         arg_min(pay_channel, (event_time, receipt_id)) AS pay_channel
  FROM pay_receipts GROUP BY tx_id
)
SELECT coalesce(p.tx_id, r.tx_id) AS tx_id, p.order_id, p.paid_at, r.receipt_at, r.pay_channel,
       CASE WHEN p.tx_id IS NOT NULL AND r.tx_id IS NOT NULL THEN 'matched'
            WHEN p.tx_id IS NOT NULL THEN 'no_receipt' ELSE 'no_payment' END AS status
FROM pays p FULL OUTER JOIN recs r ON p.tx_id = r.tx_id
"""

LOGIN_ATTACK_GROUPS = r"""
WITH RECURSIVE links AS (
  SELECT user_id, ip FROM login_log
  WHERE lower(regexp_replace(status, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) = 'fail'
  GROUP BY user_id, ip HAVING count(*) >= 2
), reached AS (
  SELECT DISTINCT user_id, user_id AS other FROM links
  UNION
  SELECT r.user_id, b.user_id FROM reached r JOIN links a ON a.user_id = r.other JOIN links b ON b.ip = a.ip
), grouped AS (SELECT user_id, min(other) AS group_id FROM reached GROUP BY user_id),
sizes AS (
  SELECT group_id, count(DISTINCT user_id) AS group_accounts, count(DISTINCT ip) AS group_addresses
  FROM grouped JOIN links USING (user_id) GROUP BY group_id
)
SELECT user_id, group_id, group_accounts, group_addresses FROM grouped JOIN sizes USING (group_id)
"""

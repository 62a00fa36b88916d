-- Calls per user on each of the 7 UTC days ending 2026-03-31, zero when quiet.
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2026-03-25', DATE '2026-03-31', INTERVAL 1 DAY)) AS DATE) AS day),
users AS (SELECT DISTINCT user_id FROM sys_log WHERE user_id IS NOT NULL),
c AS (
  SELECT user_id, DATE '1970-01-01' + CAST(floor(epoch_us(gmt_create) / 86400000000) AS INTEGER) AS day, count(*) AS calls
  FROM sys_log WHERE user_id IS NOT NULL AND gmt_create IS NOT NULL GROUP BY ALL
)
SELECT u.user_id, d.day, coalesce(c.calls, 0) AS calls
FROM users u CROSS JOIN days d LEFT JOIN c ON c.user_id = u.user_id AND c.day = d.day

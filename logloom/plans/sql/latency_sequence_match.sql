-- Green, yellow, red, danger calls after each start within 10 minutes, per user.
WITH r AS (
  SELECT id, user_id, gmt_create AS ts, time FROM sys_log WHERE user_id IS NOT NULL AND gmt_create IS NOT NULL
), n AS (
  SELECT *,
    first_value(CASE WHEN time IS NULL OR time < 100 THEN id END IGNORE NULLS) OVER w AS g,
    first_value(CASE WHEN time > 100 AND time <= 500 THEN id END IGNORE NULLS) OVER w AS y,
    first_value(CASE WHEN time > 500 AND time <= 1000 THEN id END IGNORE NULLS) OVER w AS rd,
    first_value(CASE WHEN time > 1000 THEN id END IGNORE NULLS) OVER w AS d
  FROM r WINDOW w AS (PARTITION BY user_id ORDER BY ts, id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT s.id AS start_id, s.user_id, s.g AS green_id, gy.y AS yellow_id, yr.rd AS red_id, rd.d AS danger_id,
       s.ts AS start_ts, dd.ts AS end_ts
FROM n s JOIN n gy ON gy.id = s.g JOIN n yr ON yr.id = gy.y JOIN n rd ON rd.id = yr.rd JOIN n dd ON dd.id = rd.d
WHERE dd.ts < s.ts + INTERVAL 10 MINUTE

WITH calls AS (
  SELECT user_id, gmt_create, lag(gmt_create) OVER (PARTITION BY user_id ORDER BY gmt_create) AS before
  FROM sys_log WHERE user_id IS NOT NULL AND gmt_create IS NOT NULL
), numbered AS (
  SELECT user_id, gmt_create,
         sum(CASE WHEN gmt_create - before <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
           OVER (PARTITION BY user_id ORDER BY gmt_create) AS session
  FROM calls
)
SELECT user_id, min(gmt_create) AS session_start, max(gmt_create) AS session_end, count(*) AS calls,
       (epoch_us(max(gmt_create)) - epoch_us(min(gmt_create))) // 1000000 AS duration_seconds
FROM numbered GROUP BY user_id, session

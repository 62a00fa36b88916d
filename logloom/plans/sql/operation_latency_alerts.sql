WITH calls AS (
  SELECT coalesce(operation, '空操作') AS operation, date_trunc('hour', gmt_create) AS hour, coalesce(time, 0) AS time
  FROM sys_log WHERE gmt_create IS NOT NULL
), hourly AS (
  SELECT hour, operation, count(*) AS calls, sum(time) AS total FROM calls GROUP BY ALL
), compared AS (
  SELECT h.hour, h.operation, h.calls, h.total, count(*) AS baseline_calls, sum(c.time) AS baseline_total
  FROM hourly h JOIN calls c ON c.operation = h.operation AND c.hour < h.hour AND c.hour >= h.hour - INTERVAL 168 HOUR
  GROUP BY ALL
)
SELECT hour, operation, calls, round_even(total / calls, 4) AS avg_time,
       baseline_calls, round_even(baseline_total / baseline_calls, 4) AS baseline_avg
FROM compared
WHERE calls >= 5 AND total * baseline_calls > 2 * baseline_total * calls

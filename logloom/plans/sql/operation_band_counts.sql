-- Rows per UTC hour, defaulted operation and latency band.
WITH t AS (
  SELECT to_timestamp(floor(epoch_us(gmt_create) / 3600000000) * 3600) AS hour,
         coalesce(operation, '空操作') AS operation, coalesce(time, 0) AS time
  FROM sys_log WHERE gmt_create IS NOT NULL
)
SELECT hour, operation,
       CASE WHEN time < 100 THEN 'green' WHEN time <= 500 THEN 'yellow'
            WHEN time <= 10000 THEN 'red' ELSE 'exception' END AS band,
       count(*) AS rows
FROM t WHERE time <> 100 GROUP BY ALL

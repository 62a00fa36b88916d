-- Latency band per row; a missing duration counts as 99999, exactly 100 has no band.
WITH t AS (SELECT id, operation, coalesce(time, 99999) AS time, type FROM sys_log)
SELECT id, operation, time, type,
       CASE WHEN time < 100 THEN 'green' WHEN time > 100 AND time <= 500 THEN 'yellow'
            WHEN time > 500 AND time <= 10000 THEN 'red' ELSE 'exception' END AS band
FROM t WHERE time <> 100

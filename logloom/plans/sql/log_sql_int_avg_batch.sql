-- Integer mean duration, truncated toward zero, and row count per named operation.
WITH g AS (
  SELECT operation, CAST(sum(coalesce(time, 0)) AS BIGINT) AS s, count(*) AS n
  FROM sys_log WHERE operation IS NOT NULL GROUP BY operation
)
SELECT operation, CAST(sign(s) * (abs(s) // n) AS INTEGER) AS avg_time, n AS visit_count FROM g

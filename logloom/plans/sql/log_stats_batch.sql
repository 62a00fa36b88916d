-- Visits and half-even mean duration (4 places) per defaulted operation.
WITH g AS (
  SELECT coalesce(operation, '空操作') AS operation, count(*) AS n,
         CAST(sum(coalesce(time, 0)) AS HUGEINT) AS s
  FROM sys_log GROUP BY 1
), q AS (
  SELECT operation, n, s, abs(s) * 10000 // n AS q, abs(s) * 10000 % n AS r FROM g
)
SELECT operation, CAST(n AS BIGINT) AS sum_count,
       CAST(sign(s) * (q + CASE WHEN 2 * r > n OR (2 * r = n AND q % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 10000 AS avg_time
FROM q

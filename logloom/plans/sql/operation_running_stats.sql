-- Running count, total and half-even mean per defaulted operation in id order.
WITH t AS (
  SELECT id, coalesce(operation, '空操作') AS operation, coalesce(time, 0) AS time FROM sys_log
), w AS (
  SELECT id, operation,
         count(*) OVER (PARTITION BY operation ORDER BY id ROWS UNBOUNDED PRECEDING) AS n,
         CAST(sum(time) OVER (PARTITION BY operation ORDER BY id ROWS UNBOUNDED PRECEDING) AS HUGEINT) AS s
  FROM t
), q AS (SELECT *, abs(s) * 10000 // n AS q, abs(s) * 10000 % n AS r FROM w)
SELECT id, operation, n AS running_count, CAST(s AS BIGINT) AS running_total,
       CAST(sign(s) * (q + CASE WHEN 2 * r > n OR (2 * r = n AND q % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 10000 AS running_avg
FROM q

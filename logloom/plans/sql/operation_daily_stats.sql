-- Dense daily visits and half-even mean per operation over the data's day range.
WITH r AS (
  SELECT DATE '1970-01-01' + CAST(floor(epoch_us(gmt_create) / 86400000000) AS INTEGER) AS day,
         coalesce(operation, '空操作') AS operation, coalesce(time, 0) AS time
  FROM sys_log WHERE gmt_create IS NOT NULL
), days AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM r
), ops AS (SELECT DISTINCT operation FROM r),
g AS (SELECT day, operation, count(*) AS n, CAST(sum(time) AS HUGEINT) AS s FROM r GROUP BY ALL),
q AS (SELECT *, abs(s) * 10000 // n AS q, abs(s) * 10000 % n AS rr FROM g)
SELECT d.day, o.operation, coalesce(q.n, 0) AS visits,
       CAST(sign(q.s) * (q.q + CASE WHEN 2 * q.rr > q.n OR (2 * q.rr = q.n AND q.q % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 10000 AS avg_time
FROM days d CROSS JOIN ops o LEFT JOIN q ON q.day = d.day AND q.operation = o.operation

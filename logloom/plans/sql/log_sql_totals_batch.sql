-- Summed duration and row count per named operation.
SELECT operation, CAST(sum(coalesce(time, 0)) AS BIGINT) AS total_time, count(*) AS visit_count
FROM sys_log WHERE operation IS NOT NULL GROUP BY operation
